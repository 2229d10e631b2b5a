"""CSS-style selectors over the output of ``parse_page_elements``, built on Spark array functions with no Python UDFs.

Element arrays are always in document order and free of duplicates. No step compares all pairs of elements, so matching
takes roughly linear time regardless of the number of matches or their nesting depth.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_position,
    array_repeat,
    array_union,
    coalesce,
    concat,
    flatten,
    get,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

_SELECTOR_STEP = re.compile(
    r"(?:\*|([a-zA-Z][\w-]*))?((?:\.[\w-]+)*)(?:\[([\w-]+)(?:\*='([^']+)')?\])?"
)


class _SelectorStep(NamedTuple):
    """The conditions that one selector step places on an element. Empty fields match any element."""

    tag: str
    classes: list[str]
    attribute: str
    part: str

    def fitting(self, elements: Column) -> Column:
        def is_match(element: Column) -> Column:
            conditions = [
                array_contains(element["classes"], name) for name in self.classes
            ]
            if self.tag:
                conditions.insert(0, element["tag"] == self.tag)
            if self.attribute:
                conditions.append(
                    get_attribute(element, self.attribute).contains(self.part)
                )
            return reduce(and_, conditions)

        return F.filter(elements, is_match) if any(self) else elements


def _parse_selector(css: str) -> list[_SelectorStep]:
    matches = [_SELECTOR_STEP.fullmatch(step) for step in css.split()]
    if not matches or not all(matches):
        raise ValueError(f"Unsupported selector {css!r}")
    groups = (step.groups("") for step in matches)
    return [
        _SelectorStep(tag.lower(), classes.split(".")[1:], name.lower(), part)
        for tag, classes, name, part in groups
    ]


@dataclass(frozen=True)
class Selection:
    """Specifies which elements to select on a page and what to extract from them. Validated on construction.

    :param css: steps of the form ``tag.class[attribute*='part']``, separated by spaces (the descendant combinator).
    :param containing: keep only elements whose first direct text node contains one of these strings.
    :param inner: read from each match's first descendant that matches this selector; null if there is none.
    :param read: ``"text"`` for the element's full, untrimmed text; ``"tag"``; or ``"@name"`` for an attribute.
    :param every: return an array of values for all matches instead of the first match's value (null if none match).
    """

    css: str = "*"
    containing: tuple[str, ...] = ()
    inner: str | None = None
    read: str = "text"
    every: bool = False

    def __post_init__(self):
        for css in (self.css, self.inner or "*"):
            _parse_selector(css)
        if self.read not in ("text", "tag") and not self.read.startswith("@"):
            raise ValueError(f"Cannot read {self.read!r} from an element")

    @property
    def classes(self) -> set[str]:
        """The CSS classes that this selection references."""
        return {
            name
            for step in _parse_selector(f"{self.css} {self.inner or ''}")
            for name in step.classes
        }

    @property
    def attributes(self) -> set[str]:
        """The attributes that must be parsed from a page to evaluate this selection."""
        selector_attributes = {
            step.attribute for step in _parse_selector(f"{self.css} {self.inner or ''}")
        }
        return (selector_attributes | {self.read.partition("@")[2].lower()}) - {""}


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often it is referenced."""
    return transform(array(value), lambda bound: func(bound))[0]


def get_attribute(element: Column, name: str) -> Column:
    """Return the value of a parsed attribute, or null if the element does not have it."""
    return try_element_at(element["attributes"], lit(name.lower()))


def get_element_text(page: Column, element: Column) -> Column:
    """Concatenate all text within an element, untrimmed and without separators. Return null for a null element."""
    return array_join(
        F.slice(page["texts"], element["text_start"] + 1, element["text_count"]), ""
    )


def get_descendants(page: Column, ancestors: Column) -> Column:
    """Return the descendants of any of the given elements.

    Pairing the start indices with the sorted stop indices covers the same elements as the original ranges, but without
    nesting. Clipping each range at the next start then makes the ranges disjoint.
    """

    def collect_descendants(elements: Column) -> Column:
        def slice_range(stop: Column, i: Column) -> Column:
            start = get(elements, i)["index"]
            next_start = get(elements, i + 1)["index"]
            return F.slice(
                page["elements"], start + 2, least(stop - 1, next_start) - start
            )

        return flatten(transform(sort_array(elements["stop"]), slice_range))

    return bind_once(ancestors, collect_descendants)


def first_descendants(outer: Column, inner: Column) -> Column:
    """Return each ``outer`` element's first descendant in ``inner``, or null if it has none.

    The arrays are merged by element index. An outer element's merged position minus its position in ``outer`` is the
    count of inner elements up to it, which is also the position in ``inner`` of the first element that follows it.
    """

    def find_first(outers: Column, inners: Column) -> Column:
        outer_keys = transform(outers, lambda element: 2 * element["index"] + 1)
        merged = sort_array(
            concat(outer_keys, transform(inners, lambda element: 2 * element["index"]))
        )
        positions = array_compact(
            transform(merged, lambda key, pos: when(key % 2 == 1, pos))
        )
        candidates = transform(positions, lambda pos, i: get(inners, pos - i))
        return zip_with(
            outers,
            candidates,
            lambda ancestor, first: when(first["index"] < ancestor["stop"], first),
        )

    return bind_once(
        outer,
        lambda outers: bind_once(inner, lambda inners: find_first(outers, inners)),
    )


def ancestor_classes(page: Column, element: Column) -> Column:
    """Return the distinct classes of an element's ancestors, nearest ancestor first."""

    def visit_parent(acc: Column, _: Column) -> Column:
        parent = get(page["elements"], acc["parent"])
        seen = when(
            size(parent["classes"]) > 0, array_union(acc["seen"], parent["classes"])
        )
        return struct(
            parent["parent"].alias("parent"), seen.otherwise(acc["seen"]).alias("seen")
        )

    initial = struct(
        element["parent"].alias("parent"), array().cast("array<string>").alias("seen")
    )
    return aggregate(array_repeat(lit(0), element["depth"]), initial, visit_parent)[
        "seen"
    ]


def ancestor_classes_per_element(page: Column, elements: Column) -> Column:
    """Return ``ancestor_classes`` for each element, computed once per distinct parent.

    Each parent's result is forward-filled up to the next parent's index, so elements can look it up by position.
    """

    def build_lookup(parents: Column) -> Column:
        def forward_fill(parent: Column, i: Column) -> Column:
            first_child = get(page["elements"], parent + 1)
            length = get(parents, i + 1) - parent
            return array_repeat(
                ancestor_classes(page, first_child), coalesce(length, lit(1))
            )

        return flatten(transform(parents, forward_fill))

    def look_up_classes(parents: Column) -> Column:
        lookup = bind_once(
            sort_array(array_union(array(lit(-1)), parents)), build_lookup
        )
        return bind_once(
            lookup,
            lambda classes: transform(parents, lambda parent: get(classes, parent + 1)),
        )

    return bind_once(
        transform(elements, lambda element: coalesce(element["parent"], lit(-1))),
        look_up_classes,
    )


def matching(page: Column, css: str) -> Column:
    """Return all elements that match a selector."""
    first, *rest = _parse_selector(css)
    return reduce(
        lambda acc, step: step.fitting(get_descendants(page, acc)),
        rest,
        first.fitting(page["elements"]),
    )


def select_first(page: Column, css: str) -> Column:
    """Return the first element that matches a selector, or null. A single class or tag skips the per-element filter."""
    match _parse_selector(css):
        case [_SelectorStep("", [name], "", "")]:
            index = get(
                page["class_owners"],
                array_position(page["class_names"], name).cast("int") - 1,
            )
        case [_SelectorStep(tag, [], "", "")] if tag:
            index = array_position(page["elements"]["tag"], tag).cast("int") - 1
        case _:
            return get(matching(page, css), 0)
    return get(page["elements"], index)


def mentioning(elements: Column, phrases: Sequence[str]) -> Column:
    """Filter to the elements whose first direct text node contains any of the phrases."""
    return F.filter(
        elements,
        lambda element: reduce(
            or_, map(element["own_text"].contains, phrases), lit(False)
        ),
    )


def selected(page: Column, selection: Selection) -> Column:
    """Evaluate a selection on a page. The page must have been parsed with the selection's ``attributes``."""

    def extract_value(element: Column) -> Column:
        if selection.read == "text":
            return get_element_text(page, element)
        return (
            element["tag"]
            if selection.read == "tag"
            else get_attribute(element, selection.read[1:])
        )

    if selection.containing:
        matches = mentioning(matching(page, selection.css), selection.containing)
        matches = matches if selection.every else F.slice(matches, 1, 1)
    elif selection.every:
        matches = matching(page, selection.css)
    else:
        matches = array(select_first(page, selection.css))
    if selection.inner:
        matches = first_descendants(matches, matching(page, selection.inner))
    values = transform(matches, extract_value)
    return values if selection.every else get(values, 0)
