"""Operators that replace an ``html`` column with values extracted by selectors.

Each operator parses a page into an element array once and evaluates selectors against it in the JVM. None of them
shuffle, so they all support streaming DataFrames. Spark does not push filters below the parsing step, so filter first.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    get,
    inline_outer,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from casario.functions.elements import parse_page_elements
from casario.functions.selection import (
    Selection,
    matching,
    mentioning,
    bind_once,
    selected,
    get_element_text,
)
from casario.functions.text import (
    cleaned,
    coalesce_or_empty,
    truncate_text,
    trim_whitespace,
)
from casario.site import TextField

_PAGE_COLUMN = "_page"


@lru_cache(maxsize=256)
def _cached_page_expression(
    expression: Callable[..., Column], wanted: Selection | TextField
) -> Column:
    """Build and cache a page expression. Each takes hundreds of JVM calls, and streams need it for every micro-batch."""
    return expression(col(_PAGE_COLUMN), wanted)


def select_from_elements(
    pages: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    attributes: Collection[str] = (),
) -> DataFrame:
    """Replace ``html`` with columns computed from the output of ``parse_page_elements``."""
    parsed = pages.withColumn(
        _PAGE_COLUMN, parse_page_elements("html", attributes)
    ).drop("html")
    return parsed.withColumns(dict(build_columns(col(_PAGE_COLUMN)))).drop(_PAGE_COLUMN)


def get_required_attributes(selections: Collection[Selection]) -> set[str]:
    """Return the HTML attributes that any of the selections matches on or reads."""
    return {name for selection in selections for name in selection.attributes}


def explode_elements(
    pages: DataFrame, css: str = "*", attributes: Collection[str] = ()
) -> DataFrame:
    """Return one row per element matching the selector, for joins and aggregations over the markup of many pages.

    Replaces ``html`` with the element's ``tag``, ``classes``, ``attributes``, ``index``, ``stop``, ``parent``,
    ``depth`` and ``own_text``, as defined by ``parse_page_elements``, and its full, untrimmed ``text``.
    """

    def build_columns(page: Column) -> dict[str, Column]:
        def with_text(element: Column) -> Column:
            return element.withField(
                "text", get_element_text(page, element)
            ).dropFields("text_start", "text_count")

        return {"_elements": transform(matching(page, css), with_text)}

    matched = select_from_elements(
        pages, build_columns, {*attributes, *Selection(css).attributes}
    )
    return (
        matched.select("*", inline_outer("_elements"))
        .where("index IS NOT NULL")
        .drop("_elements")
    )


def select_html(pages: DataFrame, selections: Mapping[str, Selection]) -> DataFrame:
    """Replace ``html`` with one column per selection."""
    return select_fields(pages, {}, also=selections)


def first_text(page: Column, field: TextField) -> Column:
    """Return the first non-empty trimmed text among a field's selections, untruncated. Later ones are not evaluated."""
    return coalesce_or_empty(
        *(
            bind_once(selected(page, selection), cleaned)
            for selection in field.selections
        )
    )


def truncate_for_field(text: Column, field: TextField) -> Column:
    """Truncate the text to the field's ``max_chars``, if set."""
    return (
        text
        if field.max_chars is None
        else truncate_text(text, field.max_chars, field.ellipsis)
    )


def select_fields(
    pages: DataFrame,
    fields: Mapping[str, TextField],
    also: Mapping[str, Selection] | None = None,
) -> DataFrame:
    """Replace ``html`` with text fields (``""`` when missing from the page) and the raw selections in ``also``."""
    also = also or {}
    columns = {
        name: _cached_page_expression(selected, selection)
        for name, selection in also.items()
    }
    columns |= {
        name: _cached_page_expression(first_text, field)
        for name, field in fields.items()
    }
    selections = [
        *also.values(),
        *(selection for field in fields.values() for selection in field.selections),
    ]
    truncated = {
        name: truncate_for_field(col(name), field)
        for name, field in fields.items()
        if field.max_chars is not None
    }
    return select_from_elements(
        pages, lambda _: columns, get_required_attributes(selections)
    ).withColumns(truncated)


def find_elements_mentioning(pages: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Replace ``html`` with ``matches``: the ``(tag, text)`` of each element that contains one of the phrases.

    Only an element's first direct text node is searched; ``text`` is its full text, trimmed.
    """

    def build_columns(page: Column) -> dict[str, Column]:
        def to_match(element: Column) -> Column:
            return struct(
                element["tag"].alias("tag"),
                trim_whitespace(get_element_text(page, element)).alias("text"),
            )

        return {"matches": transform(mentioning(page["elements"], phrases), to_match)}

    return select_from_elements(pages, build_columns)


def probe_selectors(
    pages: DataFrame, selectors: Sequence[str], sample_chars: int = 50
) -> DataFrame:
    """Replace ``html`` with ``page_title`` and ``probes``.

    ``probes`` holds ``(selector, matches, first_text, second_text)`` for each selector that matches on the page. Text
    is only computed for the first two matches.
    """

    def build_columns(page: Column) -> dict[str, Column]:
        def build_probe(selector: Column, elements: Column) -> Column:
            first, second = (
                truncate_text(
                    trim_whitespace(get_element_text(page, get(elements, i))),
                    sample_chars,
                )
                for i in (0, 1)
            )
            count_fields = selector.alias("selector"), size(elements).alias("matches")
            return when(
                size(elements) > 0,
                struct(
                    *count_fields,
                    first.alias("first_text"),
                    second.alias("second_text")
                ),
            )

        # The last entry is a placeholder that sets the array's type when there are no selectors.
        matches = F.slice(
            array(*(matching(page, css) for css in selectors), page["elements"]),
            1,
            len(selectors),
        )
        probes = array_compact(
            zip_with(lit(list(selectors)).cast("array<string>"), matches, build_probe)
        )
        return {"page_title": first_text(page, TextField(("title",))), "probes": probes}

    return select_from_elements(
        pages,
        build_columns,
        get_required_attributes([Selection(css) for css in selectors]),
    )
