"""Parse HTML pages into flat element and text arrays that can be queried with array functions, generators and joins.

All arrays are in document order and zero-indexed. Each element has:

- ``tag`` (lowercase), ``classes``, and a map of the requested ``attributes``, null if it has none of them;
- its own ``index``, and ``stop``: its descendants are the elements strictly between the two;
- the index of its ``parent``, null for the root, and its ``depth``, the number of ancestors;
- ``text_start`` and ``text_count``, the range of its descendant text nodes;
- ``own_text``, its first direct text node, null if it has none.

``class_names`` is the flattened list of all elements' classes, and ``class_owners`` holds the element index for each.
"""

import re
import sys
from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from casario.functions import markup, nesting
from casario.functions.markup import CLOSE, FIRST_CODE, Outline
from casario.functions.nesting import ParsedPages, parse_well_formed_pages

# Pickle the UDF's helper modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(nesting)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_TYPE = """
    elements array<struct<
        tag: string, classes: array<string>, attributes: map<string, string>,
        index: int, stop: int, parent: int, depth: int, text_start: int, text_count: int, own_text: string
    >>,
    texts array<string>,
    class_names array<string>,
    class_owners array<int>
"""

_MAX_BATCH_PAGES = 500
_MAX_BATCH_BYTES = 1 << 20
_CLASS_TOKEN = re.compile(r"[^ \t\n\f\r]+")


def _build_tag_columns(outline: Outline, attributes: Collection[str]) -> pa.RecordBatch:
    """Build a lookup table with one row per tag code in the outline."""
    classes = [
        _CLASS_TOKEN.findall(dict(tag_key[1:]).get("class", ""))
        for tag_key in outline.codes
    ]
    attribute_pairs = [
        [pair for pair in tag_key[1:] if pair[0] in attributes] or None
        for tag_key in outline.codes
    ]
    return pa.record_batch(
        {
            "tag": pa.array([tag_key[0] for tag_key in outline.codes], pa.string()),
            "classes": pa.array(classes, pa.list_(pa.string())),
            "attributes": pa.array(attribute_pairs, pa.map_(pa.string(), pa.string())),
        }
    )


def _to_list_array(values: pa.Array, start_offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.append(start_offsets, len(values)), pa.int32()), values
    )


def _parse_with_repair(
    sources: Sequence[str], pages: np.ndarray, outline: Outline
) -> ParsedPages:
    for page_index in pages:
        outline.add(sources[page_index])
    events = np.array(outline.events, np.int64)
    return ParsedPages(
        pages, events, pa.array(outline.texts, pa.string()).take(events[events >= 0])
    )


def _read(pages: Sequence[str], outline: Outline) -> ParsedPages:
    """Parse all pages, returning the well-formed ones first, followed by those that need error recovery."""
    sources = [
        page.replace("\r\n", "\n").replace("\r", "\n") if "\r" in page else page
        for page in pages
    ]
    sources = [source.replace("\0", "") for source in sources]
    well_formed = parse_well_formed_pages(sources, outline)
    repaired = _parse_with_repair(
        sources, np.setdiff1d(np.arange(len(sources)), well_formed.pages), outline
    )
    page_indices, events, fragments = zip(well_formed, repaired)
    return ParsedPages(
        np.concatenate(page_indices),
        np.concatenate(events),
        pa.concat_arrays(fragments),
    )


def _build_page_structs(parsed: ParsedPages, tags: pa.RecordBatch) -> pa.Array:
    _, events, fragments = parsed
    is_fragment = events >= 0
    is_text_start = is_fragment & ~np.roll(is_fragment, 1)
    texts = pc.binary_join(
        _to_list_array(fragments, np.flatnonzero(is_text_start[is_fragment])), ""
    )

    events = events[is_text_start | (events == CLOSE) | (events <= FIRST_CODE)]
    is_start = events <= FIRST_CODE
    is_end = events == CLOSE
    is_text = events >= 0
    element_cumsum = np.cumsum(is_start)
    text_cumsum = np.cumsum(is_text)
    depths = element_cumsum - np.cumsum(is_end) + is_end - 1
    # Within one depth, a start event is followed by that element's direct text nodes and then by its end event.
    depth_order = np.argsort(depths, kind="stable")
    start_positions = np.flatnonzero(is_start[depth_order])
    starts_by_depth = depth_order[start_positions]
    document_order = np.argsort(starts_by_depth)
    starts = starts_by_depth[document_order]
    ends = depth_order[is_end[depth_order]][document_order]
    next_events = depth_order[start_positions + 1][document_order]
    sort_keys = depths * len(events) + np.arange(len(events))
    parents = starts_by_depth[
        np.searchsorted(sort_keys[starts_by_depth], sort_keys[starts] - len(events)) - 1
    ]

    is_root = depths[starts] == 0
    roots = starts[is_root][np.cumsum(is_root) - 1]
    first_element = element_cumsum[roots]
    first_text = text_cumsum[roots]
    position_columns = {
        "index": element_cumsum[starts] - first_element,
        "stop": element_cumsum[ends] - first_element + 1,
        "parent": np.ma.array(element_cumsum[parents] - first_element, mask=is_root),
        "depth": depths[starts],
        "text_start": text_cumsum[starts] - first_text,
        "text_count": text_cumsum[ends] - text_cumsum[starts],
    }
    elements = tags.take(FIRST_CODE - events[starts])
    for name, values in position_columns.items():
        elements = elements.append_column(name, pa.array(values.astype(np.int32)))
    own_texts = texts.take(
        pa.array(text_cumsum[next_events] - 1, mask=is_end[next_events])
    )
    elements = elements.append_column("own_text", own_texts)

    page_starts = np.flatnonzero(is_root)
    classes = elements["classes"]
    class_starts = classes.offsets.to_numpy()[page_starts]
    owner_indices = pc.list_parent_indices(classes)
    page_columns = {
        "elements": _to_list_array(elements.to_struct_array(), page_starts),
        "texts": _to_list_array(texts, first_text[is_root]),
        "class_names": _to_list_array(classes.values, class_starts),
        "class_owners": _to_list_array(
            elements["index"].take(owner_indices), class_starts
        ),
    }
    return pa.record_batch(page_columns).to_struct_array()


def _iter_page_batches(pages: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive batches within the page count and byte limits. An oversized page gets its own batch."""
    byte_offsets = np.append(
        0, np.cumsum(pc.binary_length(pages).fill_null(0).to_numpy())
    )
    start = 0
    while start < len(pages):
        num_within_limit = (
            np.searchsorted(
                byte_offsets, byte_offsets[start] + _MAX_BATCH_BYTES, "right"
            )
            - 1
            - start
        )
        batch_size = min(max(int(num_within_limit), 1), _MAX_BATCH_PAGES)
        yield pages.slice(start, batch_size)
        start += batch_size


def _parse_page_batch(pages: pa.Array, attributes: Collection[str]) -> pa.Array:
    encoded = pages.fill_null("").dictionary_encode()
    outline = Outline({"class", *attributes})
    parsed = _read(encoded.dictionary.to_pylist(), outline)
    return _build_page_structs(parsed, _build_tag_columns(outline, attributes)).take(
        np.argsort(parsed.pages)[encoded.indices]
    )


def parse_page_elements(html: Column | str, attributes: Collection[str] = ()) -> Column:
    """Parse HTML into a ``PAGE_TYPE`` struct, decoding entities and dropping comments and template content.

    Null HTML is treated as an empty page. Pages are parsed and returned in batches of about 1 MB, because the parsed
    elements take several times the memory of their HTML; duplicates within a batch are parsed once. Assign the result
    to its own column before reusing it, as each use of the expression parses the page again.
    """
    attribute_names = frozenset(name.lower() for name in attributes)

    def list_elements(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _parse_page_batch(pages, attribute_names)
            for batch in batches
            for pages in _iter_page_batches(batch)
        )

    # Mark the UDF nondeterministic, or Spark inlines it into filters on its result and parses every page twice.
    return arrow_udf(list_elements, PAGE_TYPE).asNondeterministic()(
        make_valid_utf8(html)
    )
