"""Per-page HTML parser behind ``parse_page_elements``: emits balanced tag and text events, nested as in a browser.

It follows the HTML standard's error recovery rules for raw text, void elements, inline SVG, implied and unmatched end
tags, misnested formatting, content misplaced in tables and truncated input. It does not build a tree, evaluate
selectors or run scripts.
"""

import re
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Collection, Iterator
from html import unescape
from html.entities import html5 as NAMED_ENTITIES
from operator import attrgetter
from sys import intern

# An event is a text index (>= 0), a ``CLOSE`` or ``COMMENT`` marker, or a tag code (<= ``FIRST_CODE``).
CLOSE, COMMENT, FIRST_CODE = -1, -2, -3


def _names(names: str) -> frozenset[str]:
    return frozenset(map(intern, names.split()))


# Element categories from the HTML standard.
_DOCUMENT_TAGS = _names("html head body")
VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
HEAD_TAGS = _names("base link meta noscript script style template title")
_FORMATTING_TAGS = _names("a b big code em font i nobr s small strike strong tt u")
HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
_TABLE_PART_TAGS = _names("caption colgroup tbody td tfoot th thead tr")
_TABLE_STRUCTURE_TAGS = _names("table tbody tfoot thead tr")
_ALLOWED_TABLE_CHILD_TAGS = _TABLE_PART_TAGS | _names("col script style template")
_RAW_TEXT_TAGS = _names("iframe noembed noframes script style textarea title xmp")
_FOREIGN_TAGS = _names("math svg")
_HTML_INTEGRATION_TAGS = _names("desc foreignobject mi mn mo ms mtext title")
_FOREIGN_BREAKOUT_TAGS = HEADING_TAGS | _names(
    "b big blockquote body br center code dd div dl dt em embed head hr i img li listing menu meta nobr ol p pre ruby "
    "s small span strike strong sub sup table tt u ul var"
)
_TABLE_SCOPE_TAGS = _names("table template")
_SCOPE_TAGS = _TABLE_SCOPE_TAGS | _names("applet caption marquee object td th")
_BLOCK_TAGS = HEADING_TAGS | _names(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr li listing main menu nav ol p pre search section summary table ul xmp"
)
_SPECIAL_TAGS = (
    _BLOCK_TAGS | _SCOPE_TAGS | _TABLE_PART_TAGS | _names("button noscript select")
)

# Scope boundaries for each end tag: the search for its open element stops at these elements.
_END_TAG_SCOPES = {
    **dict.fromkeys(_SPECIAL_TAGS | _FORMATTING_TAGS, _SCOPE_TAGS),
    **dict.fromkeys(_TABLE_PART_TAGS | {"table"}, _TABLE_SCOPE_TAGS),
    "p": _SCOPE_TAGS | {"button"},
    "li": _SCOPE_TAGS | {"ol", "ul"},
    "template": (),
}
# Start tags that implicitly close an open element of the same kind, mapped to (tags they close, scope boundaries).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SPECIAL_TAGS - _names("address div p")),
    **dict.fromkeys(
        ("dd", "dt"), ({"dd", "dt"}, _SPECIAL_TAGS - _names("address div p"))
    ),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, _TABLE_SCOPE_TAGS)),
    **dict.fromkeys(
        ("tbody", "tfoot", "thead"), ({"tbody", "tfoot", "thead"}, _TABLE_SCOPE_TAGS)
    ),
    "tr": ({"tr"}, _TABLE_SCOPE_TAGS),
    "table": ({"table"}, _SCOPE_TAGS),
    "option": ({"option"}, _SPECIAL_TAGS),
    "button": ({"button"}, _SCOPE_TAGS),
}
# Start tags that always need special handling instead of simply being nested in the current element.
_IRREGULAR_TAGS = (
    _DOCUMENT_TAGS
    | VOID_TAGS
    | _RAW_TEXT_TAGS
    | _FOREIGN_TAGS
    | _TABLE_PART_TAGS
    | HEADING_TAGS
    | _names("dd dt pre table template")
)

_TAG_REST = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+"""
_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE
TEXT_AND_MARKUP = re.compile(
    rf"""([^<]*+(?:<(?![a-z!?]|/.)[^<]*+)*+)
         (?: <((?:/[a-z]|([a-z][^\s/>]*+)){_TAG_REST})>  # a tag,
             (?(3)(?:([^<]++)</\3>)?)                    # with its text and end tag if nothing else is inside
           | <!--(?:-?>|.*?(?:--!?>|\Z))                 # a comment
           | </?[a-z].*                                  # a tag that is cut off
           | <[^>]*+>?                                   # a declaration
           | \Z
         )""",
    _FLAGS,
)
# Inside a comment in a script, a nested script start tag consumes the next end tag (the double-escaped state).
_SCRIPT_END = r"</script[\s/>]"
_SCRIPT_COMMENT_CHAR = rf"(?:(?!-->|{_SCRIPT_END}).)"
_SCRIPT_COMMENT = rf"<!(?=--)(?:<script[\s/>]{_SCRIPT_COMMENT_CHAR}*+(?:{_SCRIPT_END})?|{_SCRIPT_COMMENT_CHAR})*+|"
_RAW_CONTENT = {
    name: re.compile(
        rf"((?:[^<]++|{_SCRIPT_COMMENT if name == 'script' else ''}<(?!/{name}[\s/>]))*+)(?:</{_TAG_REST}>?)?",
        _FLAGS,
    )
    for name in _RAW_TEXT_TAGS
}
_TAG_NAME = re.compile(r"/?([^\s/]+)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ATTRIBUTE_ENTITY = re.compile(
    r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z0-9]++(?:;|(?!=)))"
)


def decoded(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. Truncate to eight, which is still out of Unicode range.
        return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def _decode_attribute_entity(match: re.Match) -> str:
    """Decode an entity in an attribute value. Only complete names are decoded, which keeps ``?a=1&copy=2`` intact."""
    return (
        decoded(match[0])
        if match[1].startswith("#")
        else NAMED_ENTITIES.get(match[1], match[0])
    )


class _Tag:
    """A start or end tag, parsed from the text between its angle brackets."""

    def __init__(self, source: str, outline: "Outline"):
        name_match = _TAG_NAME.match(source)
        attributes = {}
        self.name = intern(name_match[1].lower())
        self.is_end = source[0] == "/"
        self.self_closing = source[-1] == "/"
        self.is_special, self.is_irregular = (
            self.name in _SPECIAL_TAGS,
            self.name in _IRREGULAR_TAGS,
        )
        self.ends_p = self.name in _BLOCK_TAGS
        self.ends = (
            self.name if self.name in _IMPLIED_END_TAGS or self.name == "a" else None
        )
        for key, *value_groups in _ATTRIBUTE.findall(source, name_match.end()):
            if key.lower() in outline.attributes:
                attributes.setdefault(
                    key.lower(),
                    _ATTRIBUTE_ENTITY.sub(
                        _decode_attribute_entity, "".join(value_groups)
                    ),
                )
        tag_key = (self.name, *sorted(attributes.items()))
        self.has_attributes = bool(attributes)
        self.code = outline.codes.setdefault(tag_key, FIRST_CODE - len(outline.codes))


class Outline(dict):
    """Accumulates the ``events`` and ``texts`` of added pages, and the ``codes`` for each ``(name, *attributes)``.

    Only the given ``attributes`` are kept, so tags that differ only in other attributes share a code. The mapping itself
    caches parsed tags by source text: pages from one site repeat most tags, so each is parsed only once.
    """

    def __init__(self, attributes: Collection[str]):
        self.attributes = attributes
        self.events = []
        self.texts = []
        self.codes = {}

    def __missing__(self, source: str) -> _Tag:
        tag = self[source] = _Tag(source, self)
        return tag

    def add(self, html: str) -> None:
        """Append a page, which must have no carriage returns or NULs. Its events form exactly one root element."""
        self.events += _TagBalancer(self).events_of(html)


class _OpenElement:
    """An entry on the stack of open elements. Its start event is ``home[at]``, and its content is appended to ``sink``.

    ``level`` counts the special elements from the root down to it, and is used to detect scope boundaries inside it.
    """

    __slots__ = "tag", "level", "sink", "home", "at"

    def __init__(self, tag: _Tag, level: int, sink: list):
        self.tag = tag
        self.level = level
        self.sink = sink
        self.home = sink
        self.at = len(sink)


def _flatten_events(events: list) -> Iterator[int]:
    stack = [events]
    while stack:
        if type(event := stack.pop()) is list:
            stack += reversed(event)
        else:
            yield event


class _TagBalancer:
    """Parses one page. Events that must precede already emitted ones go into a nested list at the insertion point."""

    def __init__(self, outline: Outline):
        self._tags, self._texts = outline, outline.texts
        self._open = [_OpenElement(outline["html"], 0, [])]
        self._open_by_name = defaultdict(list)
        self._interrupted: list[_Tag] = []
        self._alike: dict[int, int] = defaultdict(int)
        self._foreign: set[_OpenElement] = set()
        self._in_head, self._is_nested = True, False

    def events_of(self, html: str) -> list[int]:
        events, position = self._open[0].sink, 0
        events.append(self._open[0].tag.code)
        self._push(self._tags["head"])
        while position < len(html):
            position = self._read(html, position)
        for element in reversed(self._open):
            element.sink.append(CLOSE)
        return list(_flatten_events(events)) if self._is_nested else events

    def _read(self, html: str, position: int) -> int:
        """Parse through the next raw text element or ``pre`` tag and return the resume position. Common cases are inlined."""
        tags = self._tags
        texts = self._texts
        stack = self._open
        open_by_name = self._open_by_name
        current, is_plain = stack[-1], self._is_plain()
        for token in TEXT_AND_MARKUP.finditer(html, position):
            text, source, _, leaf_text = token.groups()
            sink = current.sink
            if text and is_plain:
                sink.append(len(texts))
                texts.append(decoded(text) if "&" in text else text)
            elif text:
                self._text(decoded(text))
            if not source:
                stack[-1].sink.append(COMMENT)
                continue
            tag = tags[source]
            name = tag.name
            if tag.is_end:
                if is_plain and name is current.tag.name and name != "body":
                    sink.append(CLOSE)
                    del stack[-1], open_by_name[name][-1]
                    current = stack[-1]
                    continue
                self._end(name)
            elif is_plain and not (
                tag.is_irregular
                or open_by_name[tag.ends]
                or (tag.ends_p and open_by_name["p"])
            ):
                if leaf_text:
                    sink += tag.code, len(texts), CLOSE
                    texts.append(decoded(leaf_text) if "&" in leaf_text else leaf_text)
                else:
                    current = _OpenElement(tag, current.level + tag.is_special, sink)
                    sink.append(tag.code)
                    stack.append(current)
                    open_by_name[name].append(current)
                continue
            elif self._start(tag) and (name in _RAW_TEXT_TAGS or name == "pre"):
                return self._read_raw(name, html, token.end(2) + 1)
            elif leaf_text:
                self._text(decoded(leaf_text))
                self._end(name)
            current, is_plain = stack[-1], self._is_plain()
        return len(html)

    def _is_plain(self) -> bool:
        return not (
            self._in_head
            or self._interrupted
            or self._open_by_name["table"]
            or self._foreign
        )

    def _read_raw(self, name: str, html: str, position: int) -> int:
        position += name in ("pre", "textarea") and html.startswith("\n", position)
        if name == "pre":
            return position
        content = _RAW_CONTENT[name].match(html, position)
        self._write_text(
            decoded(content[1]) if name in ("title", "textarea") else content[1], True
        )
        self._pop()
        return content.end()

    def _text(self, text: str) -> None:
        is_blank = not text.strip(" \t\n\f")
        if not is_blank:
            self._leave_head()
        if not (is_blank and self._open[-1].tag.name in _TABLE_STRUCTURE_TAGS):
            self._resume_formatting()
        self._write_text(text, is_blank)

    def _leave_head(self) -> None:
        if self._in_head and not self._open_by_name["template"]:
            self._in_head = False
            self._close(self._open[1])
            self._push(self._tags["body"])

    def _start(self, tag: _Tag) -> bool:
        """Process a start tag and return whether it opened an HTML element."""
        name = tag.name
        while name in _FOREIGN_BREAKOUT_TAGS and self._open[-1] in self._foreign:
            self._pop()
        is_foreign = self._open[-1] in self._foreign
        opens_element = (
            name not in _TABLE_PART_TAGS if is_foreign else self._make_room(tag)
        )
        if not opens_element:
            return False
        self._push(tag)
        is_foreign = is_foreign or name in _FOREIGN_TAGS
        is_empty = tag.self_closing if is_foreign else name in VOID_TAGS
        if is_empty:
            self._pop()
        elif is_foreign and name not in _HTML_INTEGRATION_TAGS:
            self._foreign.add(self._open[-1])
        return not is_foreign

    def _make_room(self, tag: _Tag) -> bool:
        """Close the elements that a start tag implicitly ends, and return whether it opens a new element."""
        name = tag.name
        if name not in HEAD_TAGS and name not in ("html", "head"):
            self._leave_head()
        if name in _DOCUMENT_TAGS:
            for element in self._open[:2]:
                if (
                    element.tag.name == name
                    and tag.has_attributes
                    and not self._open_by_name["template"]
                ):
                    element.home[element.at] = tag.code
            return False
        if name in _IMPLIED_END_TAGS:
            self._close(self._find_open(*_IMPLIED_END_TAGS[name]))
        if name in _BLOCK_TAGS:
            self._close(self._find_open(("p",), _END_TAG_SCOPES["p"]))
            if name in HEADING_TAGS and self._open[-1].tag.name in HEADING_TAGS:
                self._pop()
        elif name in _TABLE_PART_TAGS:
            if not self._find_open(("table",), _TABLE_SCOPE_TAGS):
                return False
            while self._open[-1].tag.name not in _TABLE_STRUCTURE_TAGS:
                self._pop()
        elif name not in HEAD_TAGS:
            if name == "a":
                self._end("a")
            self._resume_formatting()
        return True

    def _end(self, name: str) -> None:
        for tag in reversed(self._interrupted):
            if tag.name == name:
                self._alike[tag.code] -= 1
                return self._interrupted.remove(tag)
        target_names = (
            HEADING_TAGS
            if name in HEADING_TAGS
            else () if name in _DOCUMENT_TAGS else (name,)
        )
        element = self._find_open(
            target_names, _END_TAG_SCOPES.get(name, _SPECIAL_TAGS)
        )
        if element and name in _FORMATTING_TAGS:
            self._end_formatting(element)
        elif element:
            self._close(element)
        elif name in ("p", "br") and not self._in_head:
            self._push(self._tags[name])
            self._pop()

    def _end_formatting(self, element: _OpenElement) -> None:
        """Close a formatting element using the adoption agency algorithm.

        Each block still open inside it is moved out and gets a clone of it as a child, up to the standard's limit of eight.
        """
        stack = self._open
        open_by_name = self._open_by_name
        level = attrgetter("level")
        for _ in range(8):
            if stack[-1].level == element.level:
                return self._close(element)
            start = stack.index(element, bisect_left(stack, element.level, key=level))
            stop = bisect_right(stack, element.level, key=level)
            *ancestors, block = stack[start : stop + 1]
            for node in ancestors:
                open_by_name[node.tag.name].remove(node)
            wrappers = [
                _OpenElement(node.tag, node.level, node.sink)
                for node in ancestors[1:][-3:]
                if node.tag.name in _FORMATTING_TAGS
            ]
            element = _OpenElement(element.tag, block.level, block.sink)
            block.home[block.at] = new_events = [CLOSE] * len(ancestors) + [
                node.tag.code for node in (*wrappers, block, element)
            ]
            block.home, block.at, self._is_nested = (
                new_events,
                len(new_events) - 2,
                True,
            )
            for clone in (*wrappers, element):
                insort(open_by_name[clone.tag.name], clone, key=level)
            stack[start : stop + 1] = *wrappers, block, element

    def _find_open(self, target_names, scope_tags) -> _OpenElement | None:
        """Return the innermost open element with a target name, or None if absent or a scope tag is open inside it."""
        open_by_name, found = self._open_by_name, None
        for name in target_names:
            if open_by_name[name] and (
                not found or open_by_name[name][-1].level > found.level
            ):
                found = open_by_name[name][-1]
        if not found or found.level == self._open[-1].level:
            return found
        return (
            None
            if any(
                open_by_name[name] and open_by_name[name][-1].level > found.level
                for name in scope_tags
            )
            else found
        )

    def _close(self, element: _OpenElement | None) -> None:
        """Close an element and its descendants. Implicitly closed formatting reopens later, up to three identical tags."""
        closed = None
        while closed is not element:
            closed = self._pop()
            if closed.tag.name in _SCOPE_TAGS:
                self._forget_formatting()
            elif (
                closed.tag.name in _FORMATTING_TAGS
                and closed is not element
                and self._alike[closed.tag.code] < 3
            ):
                self._interrupted.insert(0, closed.tag)
                self._alike[closed.tag.code] += 1

    def _resume_formatting(self) -> None:
        for tag in self._interrupted:
            self._push(tag)
        self._forget_formatting()

    def _forget_formatting(self) -> None:
        self._interrupted.clear()
        self._alike.clear()

    def _sink(self, allowed_in_table: bool) -> list:
        """Return the event list to append to. Content misplaced in a table goes before that table (foster parenting)."""
        parent = self._open[-1]
        tables = self._open_by_name["table"]
        if tables and not allowed_in_table and parent.tag.name in _TABLE_STRUCTURE_TAGS:
            return tables[-1].home[tables[-1].at - 1]
        return parent.sink

    def _write_text(self, text: str, allowed_in_table: bool) -> None:
        if text:
            self._sink(allowed_in_table).append(len(self._texts))
            self._texts.append(text)

    def _push(self, tag: _Tag) -> None:
        sink = self._sink(tag.name in _ALLOWED_TABLE_CHILD_TAGS)
        if tag.name == "table":
            sink.append([])
            self._is_nested = True
        element = _OpenElement(tag, self._open[-1].level + tag.is_special, sink)
        sink.append(tag.code)
        if tag.name == "template":
            # Template content is not part of the page, so write it to a list that is discarded.
            sink.append(CLOSE)
            element.sink = []
        self._open.append(element)
        self._open_by_name[tag.name].append(element)

    def _pop(self) -> _OpenElement:
        element = self._open.pop()
        element.sink.append(CLOSE)
        self._open_by_name[element.tag.name].pop()
        self._foreign.discard(element)
        return element
