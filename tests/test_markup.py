"""HTML parsing tests, with expected values derived by hand from the HTML standard. Malformed markup is synthetic."""

import time
from functools import cache
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import transform

from casario.functions.elements import parse_page_elements
from casario.functions.markup import CLOSE, FIRST_CODE, Outline
from casario.functions.selection import (
    Selection,
    ancestor_classes,
    ancestor_classes_per_element,
    matching,
)
from casario.operators.html import (
    explode_elements,
    select_from_elements,
    probe_selectors,
    select_fields,
    select_html,
)
from casario.plans import extraction
from casario.site import TextField
from tests.plain_html import Node
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    run_reference_sql,
    values,
)

SELECTOR_TEXT_CASES = [
    ("<p>a<p>b<div>c</div>", "p", ["a", "b"]),
    ("<div>a</p>b</div>", "p", [""]),
    ("<p>a<button><p>b</button>c", "p", ["abc", "b"]),
    ("<ul><li>a<ul><li>b<li>c</ul><li>d</ul>", "li", ["abc", "b", "c", "d"]),
    ("<li><div>a<li>b", "li", ["a", "b"]),
    ("<dl><dt>a<dd>b<dt>c</dl>", "dd", ["b"]),
    ("<table><tr><td>a<td>b<tr><td>c</table>d", "tr", ["ab", "c"]),
    ("<div><table><tr><td>a</div>b</table>c</div>d", "div", ["abc"]),
    ("<td>a</td>", "td", []),
    ("<select><option>a<option>b</select>", "option", ["a", "b"]),
    ("<h1>a</h2>b", "h1", ["a"]),
    ("<h1>a<h2>b</h2>", "h1", ["a"]),
    ("<span>a<div>b</span>c</div>d</span>e", "span", ["abcd"]),
    ("<div>a</span></section>b</div>", "div", ["ab"]),
    ("<div/>a", "div", ["a"]),
    ("<svg><path/>a</svg>", "path", [""]),
    ("<p>a<br>b<img src=x>c</p>", "br", [""]),
    ("<body><div>a</body></html>b", "div", ["ab"]),
    ("<p><b>a<p>b</b>c", "b", ["a", "b"]),
    ("<b>a<i>b</b>c</i>d", "i", ["b", "c"]),
    ("<b><p>a</b>c</p>d", "p", ["ac"]),
    ("<a>a<a>b</a>c", "a", ["a", "b"]),
    ("<table><tr><td><b>a</td><td>b</td></table>c", "b", ["a"]),
    ("<p>a<!-- <p>b --><!---->c<!-->d<?x?>e<!DOCTYPE x>f</ g>h", "p", ["acdefh"]),
    (
        "<p>a<script>'</p><p>&amp;</scripts>'</SCRIPT >b",
        "p",
        ["a'</p><p>&amp;</scripts>'b"],
    ),
    ("<title>a <b> &amp; c</title>", "title", ["a <b> & c"]),
    ("<div><template><p>a</p></template>b</div>", "div", ["b"]),
    ("<pre>\n\na</pre><textarea>\n<b></textarea>", "body", ["\na<b>"]),
    ("<p>a\r\nb\rc\0", "p", ["a\nb\nc"]),
    ("<p>1 < 2 <3 &lt &notit; &#x80; &#0; &am", "p", ["1 < 2 <3 < ¬it; € � &am"]),
    (f"<p>&#{'9' * 5000};", "p", ["�"]),
    ("<p title='>'>a<i x=\">\">b", "p", ["ab"]),
    ("<p>a<span class='b>c</p>", "p", ["a"]),
    ("<p>a<!-- b", "p", ["a"]),
    ("<p>a<", "p", ["a<"]),
    ("<p>a</", "p", ["a</"]),
    ("<p>a<script>b", "p", ["ab"]),
    ("plain", "body", ["plain"]),
    ("<body class=x>a", ".x", ["a"]),
    (
        "<P CLASS=a class=b>1<p class='A ab'>2<p class='b\ta'>3<p class='b\xa0a'>4",
        "p.a",
        ["1", "3"],
    ),
    ("<p class='a b'>1<p class=a>2", ".a.b", ["1"]),
    (
        "<div class=a><div class=a><i class=b>1</i></div></div><i class='a b'>2</i>",
        ".a .b",
        ["1"],
    ),
    ("<div><p><b>1</b></p></div><p><b>2</b></p><div><b>3</b></div>", "div p b", ["1"]),
    ("<p class=old-price>1<p class=Price>2<p id=price>3", "[class*='price']", ["1"]),
    ("<svg><title/></svg><p>5 €", "p", ["5 €"]),
    ("<svg><style/><script/></svg><p>5 €", "p", ["5 €"]),
    ("<svg><title>a<b>c</b></title><g><p>d", "svg", ["ac"]),
    (
        "<svg><foreignObject><style><p>a</style><p>b</p></foreignObject></svg>",
        "svg p",
        ["b"],
    ),
    ("<title/><p>a", "title", ["<p>a"]),
    ("<template><template></template><p>0 €</p></template><p>5 €", "p", ["5 €"]),
    ("<div>a<template></div><td><table></template>b</div>c", "div", ["ab"]),
    ("<script><!--<script>x</script><p>0 €</p>--></script><p>5 €", "p", ["5 €"]),
    (
        "<script><!-- x</script><p>a</p><script><!--><script></script><p>b",
        "p",
        ["a", "b"],
    ),
    (
        "<table><tr><td class=a>80 m²</td></tr><div class=a>90 m²</div></table>",
        ".a",
        ["90 m²", "80 m²"],
    ),
    ("<div>a<table> <tr>b<td>c</td><i>d<tr><td>e</table></div>", "div", ["abd ce"]),
    ("<table><tr><td>a</td></tr><table><tr><td>b</table>", "table", ["a", "b"]),
    ("<table><td>a<table>b<td>c</table></table>", "td", ["abc", "c"]),
    ("<b class=price>1<p>2</b>3</p>", ".price", ["1", "2"]),
    ("<b>1<i>2<div>3<p>4</b>5</p></div>6", "b", ["12", "3", "4"]),
    ("<b>1<i>2<div>3<p>4</b>5</p></div>6", "i", ["2", "3456"]),
    ("<div>" * 600 + "<p><span>5</span> €", "p", ["5 €"]),
    ("<b><i><p>1</i>2</b>3", "b", ["", "12"]),
    ("<table><b>1<p>2</b>3<td>4</table>", "p", ["23"]),
    ("<p data-x>1<p DATA-X=ab>2<p>3", "p[data-x]", ["1", "2"]),
    ("<p data-x>1<p DATA-X=ab>2<p>3", "[Data-X*='b']", ["2"]),
]
AREA_MENTION_CASES = [
    ("<p>Area <b>90</b> m²</p>", []),
    ("<p><b>90</b> m²</p>", ["p"]),
    ("<p>90<!-- -->m²</p>", []),
    ("<p>90 m</span>&sup2;</p>", ["p"]),
    ("<p title='m²'><!-- m² --></p>", []),
    ("<title>m²</title><script>'m²'</script>m²", ["title", "script", "body"]),
    ("<p><b>a<p>m²", ["b"]),
]


def make_pages_df(spark, html_pages):
    return spark.createDataFrame(
        pa.table(
            {"page": range(len(html_pages)), "html": pa.array(html_pages, pa.string())}
        )
    )


def apply_selections(spark, html_pages, selections):
    """Return one dict per page that maps each selection to its result."""
    selections_by_column = {
        f"found_{i}": selection for i, selection in enumerate(selections)
    }
    rows = sorted(
        collect_rows(
            select_html(make_pages_df(spark, html_pages), selections_by_column)
        ),
        key=lambda row: row["page"],
    )
    return [
        {selection: row[name] for name, selection in selections_by_column.items()}
        for row in rows
    ]


def select(spark, html, css="*", **options):
    [[matches]] = map(
        dict.values,
        apply_selections(spark, [html], [Selection(css, every=True, **options)]),
    )
    return matches


AREA_MENTION_SELECTION = Selection(containing=("m²",), read="tag", every=True)


@cache
def worked_cases(spark):
    html_pages = [html for html, *_ in SELECTOR_TEXT_CASES + AREA_MENTION_CASES]
    selections = {
        Selection(css, every=match_all)
        for _, css, _ in SELECTOR_TEXT_CASES
        for match_all in (True, False)
    }
    return dict(
        zip(
            html_pages,
            apply_selections(spark, html_pages, [*selections, AREA_MENTION_SELECTION]),
        )
    )


@pytest.mark.parametrize(
    ("html", "css", "texts"), SELECTOR_TEXT_CASES, ids=lambda value: ascii(value)[:50]
)
def test_selector_returns_text_of_matches(spark, html, css, texts):
    results = worked_cases(spark)[html]
    assert results[Selection(css, every=True)] == texts
    assert results[Selection(css)] == next(iter(texts), None)


@pytest.mark.parametrize(("html", "tags"), AREA_MENTION_CASES)
def test_only_the_first_direct_text_node_is_searched(spark, html, tags):
    assert worked_cases(spark)[html][AREA_MENTION_SELECTION] == tags


def test_page_is_parsed_into_flat_element_and_text_arrays(spark):
    pages_df = make_pages_df(
        spark, ["<p class='a  b' id=x>1<!-- -->2<a href=u>3</a></i>&lt;<br>"]
    )
    page = pages_df.select(parse_page_elements("html", ["href"])).first()[0]
    assert (page.texts, page.class_names, page.class_owners) == (
        ["1", "2", "3", "<"],
        ["a", "b"],
        [3, 3],
    )
    assert list(map(tuple, page.elements)) == [
        ("html", [], None, 0, 6, None, 0, 0, 4, None),
        ("head", [], None, 1, 2, 0, 1, 0, 0, None),
        ("body", [], None, 2, 6, 0, 1, 0, 4, None),
        ("p", ["a", "b"], None, 3, 6, 2, 2, 0, 4, "1"),
        ("a", [], {"href": "u"}, 4, 5, 3, 3, 2, 1, "3"),
        ("br", [], None, 5, 6, 3, 3, 4, 0, None),
    ]


def test_explode_elements_does_not_shuffle(spark):
    elements_df = explode_elements(
        make_pages_df(spark, ["<ul><li id=a>1<b>2</b><li>3</ul><li id=c>", None, ""]),
        "ul li",
        ["id"],
    )
    actual = values(elements_df, "page", "attributes.id", "depth", "own_text", "text")
    assert actual == [(0, None, 3, "3", "3"), (0, "a", 3, "1", "12")]
    assert get_executed_plan(elements_df).count(
        "EvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(elements_df)


def test_ancestor_classes(spark):
    def build_columns(page):
        return {
            "around": transform(
                page["elements"], lambda element: ancestor_classes(page, element)
            )
        }

    pages_df = make_pages_df(
        spark, ["<div class='a b'><p><b class='c a'><i class=d></i></b></div><hr>"]
    )
    assert values(select_from_elements(pages_df, build_columns), "around") == [
        [[]] * 4 + [["a", "b"]] * 2 + [["c", "a", "b"], []]
    ]


@pytest.mark.parametrize("css", ["*", ".a", "i", "table"])
def test_batched_ancestor_classes_match_individual_lookups(spark, css):
    def build_columns(page):
        matches = matching(page, css)
        individual_lookups = transform(
            matches, lambda element: ancestor_classes(page, element)
        )
        return {
            "shared": ancestor_classes_per_element(page, matches),
            "one_by_one": individual_lookups,
        }

    nested_html = "<div class='a b'><p><b class='c a'><i class=d></i><i></i></b></div><hr><u class=e><i class=a>"
    rows = collect_rows(
        select_from_elements(
            make_pages_df(
                spark, [nested_html, f"<html class=a>{nested_html * 3}", None]
            ),
            build_columns,
        )
    )
    assert len(rows) == 3 and all(row["shared"] == row["one_by_one"] for row in rows)


def test_field_uses_first_selector_with_non_blank_text(spark):
    pages_df = make_pages_df(
        spark,
        ["<h1>\xa0</h1><h1>a</h1><h2> long text </h2>", "<h1>a</h1><h2>b</h2>", None],
    )
    fields = {
        "heading": TextField(("h1", "h2"), max_chars=4, ellipsis="…"),
        "nothing": TextField(()),
    }
    assert values(select_fields(pages_df, fields), "page", *fields) == [
        (0, "long…", ""),
        (1, "a", ""),
        (2, "", ""),
    ]


def test_probes_count_all_matches_and_sample_two(spark):
    pages_df = make_pages_df(
        spark, ["<title> T </title>" + "<div class=old-price> abc" * 3_000]
    )
    probes_df = probe_selectors(
        pages_df, ["[class*='price']", ".price", "title"], sample_chars=5
    )
    expected = [("[class*='price']", 3_000, "abc a", "abc a"), ("title", 1, "T", None)]
    assert values(probes_df, "page_title", "probes") == [("T", expected)]
    assert values(probe_selectors(pages_df, []), "probes") == [[]]


def test_attributes_preserve_query_parameters_that_look_like_entities(spark):
    html = '<a href=" ?a=1&amp;b=2&copy=3&section=4&#233;&reg">'
    assert select(spark, html, "a", read="@href") == [" ?a=1&b=2&copy=3&section=4é®"]


def test_inner_selection_returns_one_entry_per_outer_match(spark):
    html = "<li><a href=1></a><a href=2></a><li><li><a></a><a href=3></a><li><ul><li><a href=4>"
    assert select(spark, html, "li", inner="a", read="@href") == [
        "1",
        None,
        None,
        "4",
        "4",
    ]
    first_match_selection = Selection("li", inner="a", read="@href")
    results = apply_selections(
        spark, [html, "<a href=1>", "<li><li><a href=1>"], [first_match_selection]
    )
    assert [page[first_match_selection] for page in results] == ["1", None, None]


@pytest.mark.parametrize(
    "options",
    [{"css": "a > b"}, {"css": "#id"}, {"css": ""}, {"read": "html"}, {"inner": "a,b"}],
)
def test_unsupported_selections_are_rejected(options):
    with pytest.raises(ValueError):
        Selection(**options)


@pytest.mark.parametrize(
    "unit",
    [
        "<a ",
        "<a b='",
        "<!--",
        "<",
        "&a",
        "<p><b>x",
        "<div>",
        "<li><span>",
        "</i>x",
        "<script ",
    ]
    + [
        "<div class=b>",
        "<p><button>",
        "<b><div></b>",
        "<table>x<td>",
        "<svg><g>",
        "<template>",
        "<script><!--",
    ]
    + ["<div class='a b'>", "<p class=a><i class=b>x</i>", "<p><font color={}>x</p>"],
)
def test_repetitive_markup_is_parsed_within_time_limit(spark, unit):
    selections = [
        Selection(".a .b", every=True),
        Selection(".a", inner=".b", every=True),
    ]
    worked_cases(spark)
    start_time = time.perf_counter()
    apply_selections(spark, ["".join(map(unit.format, range(30_000)))], selections)
    assert time.perf_counter() - start_time < 5


TAGS = "a b p li ul td tr table div span h1 br svg head body html title script noscript select option".split()
TAGS += "i template tbody caption desc".split()
MARKUP_FRAGMENTS = (
    [f"<{tag}>" for tag in TAGS]
    + [f"</{tag}>" for tag in TAGS]
    + [f"<{tag}/>" for tag in TAGS]
)


def build_event_tree(html):
    """Build a node tree from a page's parser events, so selectors can be evaluated by tree traversal."""
    outline = Outline({"class"})
    stack = [Node("document")]
    outline.add(html)
    element_kinds = list(outline.codes)
    for event in outline.events:
        if event >= 0:
            stack[-1].children.append(outline.texts[event])
        elif event <= FIRST_CODE:
            tag, *attributes = element_kinds[FIRST_CODE - event]
            stack[-1].children.append(Node(tag, attributes))
            stack.append(stack[-1].children[-1])
        elif event == CLOSE:
            stack.pop()
    [document] = stack
    return document


@given(
    st.lists(
        st.sampled_from(MARKUP_FRAGMENTS) | st.text("<>/!-='\" &#;ax\0", max_size=5),
        max_size=30,
    )
)
@settings(max_examples=2000, deadline=None, database=None)
def test_arbitrary_markup_parses_to_single_well_formed_tree(fragments):
    [root] = build_event_tree("".join(fragments)).children
    assert root.tag == "html" and root.children[0].tag == "head"


def test_index_range_selection_matches_tree_traversal(spark):
    rng = Random(0)
    tags_with_classes = [
        f"<{tag} class='{names}'>"
        for tag in ("div", "b", "li", "td")
        for names in ("a", "b", "b a", "ab")
    ]
    fragments = MARKUP_FRAGMENTS + 3 * tags_with_classes + [*"0123456789 <&"] * 3
    html_pages = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(2_000)
    ]
    simple_selections = [
        Selection(css, every=True)
        for css in (".a .b", "div .a.b b", ".a .a .a", "[class*='b']", "body li")
    ]
    nested_selection = Selection(".a", inner="div .b", every=True)
    for html, results in zip(
        html_pages,
        apply_selections(spark, html_pages, [*simple_selections, nested_selection]),
    ):
        tree = build_event_tree(html)
        assert [results[selection] for selection in simple_selections] == [
            [node.text for node in tree.select(selection.css)]
            for selection in simple_selections
        ]
        inner_matches = tree.select(nested_selection.inner)
        first_inner_texts = [
            next(
                (node.text for node in outer.descendants() if node in inner_matches),
                None,
            )
            for outer in tree.select(".a")
        ]
        assert results[nested_selection] == first_inner_texts


def test_selections_match_reference_sql_over_element_table(spark, data_dir, tmp_path):
    elements = extraction.listing_page_elements(
        spark, data_dir, str(tmp_path)
    ).toArrow()
    for job in (
        extraction.listing_fields,
        extraction.find_elements_by_text,
        extraction.probe_price_selectors,
    ):
        expected = run_reference_sql(
            data_dir, job.__name__, listing_page_elements=elements
        )
        assert expected.num_rows > 0
        assert_same_rows(job(spark, data_dir), expected.to_pylist())
