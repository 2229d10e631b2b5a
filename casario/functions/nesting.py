"""Vectorized fast path that parses the well-formed pages of a batch without a Python loop over every tag.

A page qualifies only if none of the recovery rules in ``markup`` could apply to it, so both parsers emit the same events.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casario.functions.markup import (
    CLOSE,
    COMMENT,
    HEAD_TAGS,
    HEADING_TAGS,
    TEXT_AND_MARKUP,
    VOID_TAGS,
    Outline,
    decoded,
)

# One-character role for each markup token. Other start and end tags are "(" and ")", a comment is "!", an end tag that
# browsers ignore is "-", and anything that needs error recovery is "?".
_TAG_ROLES = {name: "m" if name in HEAD_TAGS else "v" for name in VOID_TAGS}
_TAG_ROLES |= {
    "html": "R",
    "head": "H",
    "body": "B",
    "script": "s",
    "style": "s",
    "title": "t",
}
# Matches a whole page encoded as roles, each followed by "x" if non-whitespace text comes next and by a space otherwise.
_WELL_FORMED_PAGE = r"^(! )*R (! )*H ([!m-] |[st].\) )*B.([!mv()-].|[st].\).)*$"
# Bit flag for each kind of element that a later start tag can implicitly close.
_TAG_KIND_BITS = {
    "p": 1,
    "a": 2,
    "li": 4,
    "option": 8,
    "button": 16,
    "dd": 32,
    "dt": 32,
    **dict.fromkeys(HEADING_TAGS, 64),
}
# Matches a comment, or a script or style up to its end tag or a nested comment. Both may contain tag-like text.
_COMMENT_OR_RAW_TEXT = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|((script|style)(?:\s[^<>]*+)?>)((?:[^<]++|<(?!!--|/\2[\s/>]))*+))",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)


class ParsedPages(NamedTuple):
    """Parser output: page indices (``pages``), their ``events``, and text fragments (``pieces``) in event order."""

    pages: np.ndarray
    events: np.ndarray
    pieces: pa.Array


class _MarkupInfo(NamedTuple):
    """Parallel arrays with each markup token's role, code, name, kind and the kinds it would implicitly close."""

    roles: np.ndarray
    codes: np.ndarray
    names: np.ndarray
    kinds: np.ndarray
    ended_kinds: np.ndarray

    def are(self, role_chars: str) -> np.ndarray:
        return np.isin(np.arange(128), list(role_chars.encode()))[self.roles]


def _classify_markup(source: str, outline: Outline) -> tuple[int, ...]:
    token = TEXT_AND_MARKUP.match(f"<{source}> ")
    is_complete = token.end() == len(source) + 2
    if not (is_complete and token[2]):
        return ord("!" if is_complete else "?"), 0, 0, 0, 0
    tag = outline[source]
    name_code = outline[tag.name].code
    kind = _TAG_KIND_BITS.get(tag.name, 0)
    if tag.is_end:
        return (
            ord("-" if tag.name in ("html", "head", "body") else ")"),
            0,
            name_code,
            kind,
            0,
        )
    role = _TAG_ROLES.get(tag.name, "?" if tag.is_irregular and not kind else "(")
    return (
        ord(role),
        tag.code,
        name_code,
        kind,
        kind | (_TAG_KIND_BITS["p"] if tag.ends_p else 0),
    )


def _has_valid_structure(
    tokens: _MarkupInfo, texts: pa.Array, bounds: np.ndarray
) -> np.ndarray:
    is_blank = pc.binary_length(pc.ascii_ltrim(texts, " \t\n\f")).to_numpy() == 0
    role_chars = np.column_stack(
        [tokens.roles, np.where(is_blank, ord(" "), ord("x"))]
    ).astype(np.uint8)
    role_strings = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(2 * bounds), pa.py_buffer(role_chars.tobytes())
    )
    return pc.match_substring_regex(role_strings, _WELL_FORMED_PAGE).to_numpy(
        zero_copy_only=False
    )


def _is_nested(
    tokens: _MarkupInfo, page_indices: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return, for each page, whether every element is closed by its own end tag and never implicitly before it."""
    is_start = tokens.are("(st")
    is_end = tokens.are(")")
    page_starts = bounds[page_indices]
    depths = np.cumsum(is_start) - np.cumsum(is_end)
    open_kinds = np.bitwise_xor.accumulate(tokens.kinds) ^ tokens.kinds
    depths = depths - depths[page_starts]
    open_kinds = open_kinds ^ open_kinds[page_starts]
    is_nested = depths[bounds[1:] - 1] == 0
    is_nested[page_indices[(depths < 0) | (open_kinds & tokens.ended_kinds > 0)]] = (
        False
    )
    # Within one depth, start and end tags alternate.
    tag_indices = np.flatnonzero((is_start | is_end) & is_nested[page_indices])
    starts, ends = (
        tag_indices[np.argsort((depths + is_end)[tag_indices], kind="stable")]
        .reshape(-1, 2)
        .T
    )
    is_nested[page_indices[starts[tokens.names[starts] != tokens.names[ends]]]] = False
    return is_nested


def _mask_raw_text(opaque: re.Match) -> str:
    """Replace a comment with an empty one, or mask each "<" inside a script or style with NUL."""
    return "<" + opaque[1] + opaque[3].replace("<", "\0") if opaque[1] else "<!>"


def _rewrite_matching_texts(
    texts: pa.Array, eligible: np.ndarray, substring: str, rewrite: Callable[[str], str]
) -> pa.Array:
    """Apply ``rewrite`` to the eligible texts that contain ``substring``, calling it once per distinct value."""
    mask = pc.and_(pc.match_substring(texts, substring), pa.array(eligible))
    encoded = texts.filter(mask).dictionary_encode()
    rewritten = pa.array(
        [rewrite(text) for text in encoded.dictionary.to_numpy(zero_copy_only=False)],
        pa.string(),
    )
    return pc.replace_with_mask(texts, mask, rewritten.take(encoded.indices))


def parse_well_formed_pages(pages: Sequence[str], outline: Outline) -> ParsedPages:
    """Parse the pages that need no error recovery, using the outline's tag codes.

    The pages must not contain carriage returns or NULs.
    """
    # Wrap each page in two empty comments, which act as placeholders for its opening and closing events.
    segments = pc.split_pattern(
        pa.array(
            [
                f"!>{_COMMENT_OR_RAW_TEXT.sub(_mask_raw_text, page)}<!>"
                for page in pages
            ],
            pa.string(),
        ),
        "<",
    )
    bounds = segments.offsets.to_numpy()
    page_indices = pc.list_parent_indices(segments).to_numpy()
    tag_text_pairs = pc.split_pattern(segments.values, ">", max_splits=1)
    pair_offsets = tag_text_pairs.offsets.to_numpy()
    sources = tag_text_pairs.values.take(pair_offsets[:-1]).dictionary_encode()
    texts = tag_text_pairs.values.take(pair_offsets[1:] - 1)
    classified = [
        _classify_markup(source, outline)
        for source in sources.dictionary.to_numpy(zero_copy_only=False)
    ]
    tokens = _MarkupInfo(
        *np.array(classified, np.int32)
        .reshape(-1, len(_MarkupInfo._fields))
        .T.take(sources.indices, axis=1)
    )
    tokens.roles[np.diff(pair_offsets) < 2] = ord("?")
    is_well_formed = _has_valid_structure(tokens, texts, bounds) & _is_nested(
        tokens, page_indices, bounds
    )

    # One row per markup token: up to two events for the token itself, and one for the text that follows it.
    is_included = is_well_formed[page_indices]
    is_body = tokens.are("B")
    events = np.zeros((len(page_indices), 3), np.int64)
    events[:, 0] = np.select(
        [tokens.are("!"), tokens.are(")B")], [COMMENT, CLOSE], tokens.codes
    )
    events[:, 1] = np.where(is_body, tokens.codes, CLOSE)
    event_mask = np.column_stack(
        [~tokens.are("RH-"), tokens.are("mvB"), pc.binary_length(texts).to_numpy() > 0]
    )
    first_rows = bounds[:-1][is_well_formed]
    last_rows = bounds[1:][is_well_formed] - 1
    events[first_rows, :2], events[last_rows, :2] = (
        tokens.codes[is_included & tokens.are("RH")].reshape(-1, 2),
        CLOSE,
    )
    event_mask[first_rows, :2] = event_mask[last_rows, :2] = True
    event_mask[~is_included] = False
    fragments = texts.filter(event_mask[:, 2])
    is_raw = tokens.are("s")[event_mask[:, 2]]
    fragments = _rewrite_matching_texts(fragments, ~is_raw, "&", decoded)
    fragments = _rewrite_matching_texts(
        fragments, is_raw, "\0", lambda text: text.replace("\0", "<")
    )
    return ParsedPages(np.flatnonzero(is_well_formed), events[event_mask], fragments)
