"""Well-formed pages must parse exactly as they do with the error-recovering parser. All markup is synthetic."""

from random import Random

import pytest

from casario.functions.markup import COMMENT, Outline
from casario.functions.nesting import parse_well_formed_pages
from casario.functions.selection import Selection
from casario.operators.html import select_html
from tests.support import table_rows, values

COMMON_TAGS = (
    "div span p a b li ul h1 h2 dl dd dt select option button noscript DIV".split()
)
RARE_TAGS = "table td svg pre template textarea iframe title script style body html head".split()
LEAF_NODES = [
    "x",
    " ",
    "\n",
    "a &amp; é",
    "1 > 0",
    "&#1;",
    "<br>",
    "<hr>",
    "<img src=x/>",
    "<meta>",
]
LEAF_NODES += ["<!-- <p> -->", "<!x>"]
LEAF_NODES += [
    "<script>'<p>&lt;</p>'</script>",
    "<STYLE a>b>i{}</style >",
    "<title>&lt;</title>",
    "</body>",
    "</head>",
]
ATTRIBUTES = ["", " class='a b'", " href=&amp;", "/", ' href="a>b"', " href='<!--'"]
CORRUPTION_FRAGMENTS = [
    "<",
    ">",
    "'",
    '"',
    "x",
    "<p>",
    "</p>",
    "</br>",
    "<li>",
    "<!--",
    "-->",
    "<script>",
    "</script>",
    "<!-->",
    "/",
]


def wrap_in_document(body: str, head: str = "") -> str:
    return f"<!DOCTYPE html>\n<html class=r>\n<head>{head}</head>\n<body class=b>{body}</body></html>\n"


def random_markup(rng: Random, depth: int) -> str:
    if not depth or rng.random() < 0.3:
        return rng.choice(LEAF_NODES)
    tag = rng.choice(RARE_TAGS if rng.random() < 0.05 else COMMON_TAGS)
    attributes = rng.choices(ATTRIBUTES, [9, 9, 9, 2, 1, 1])
    content = "".join(random_markup(rng, depth - 1) for _ in range(rng.randrange(3)))
    return f"<{tag}{attributes[0]}>{content}</{tag}>"


def random_page(rng: Random) -> str:
    page = wrap_in_document(
        random_markup(rng, 4) + random_markup(rng, 2),
        rng.choice(["", "", *LEAF_NODES[9:]]),
    )
    offset = rng.randrange(len(page))
    return rng.choice(
        [
            page,
            page,
            page[:offset],
            page[:offset] + rng.choice(CORRUPTION_FRAGMENTS) + page[offset:],
        ]
    )


def normalize_events(events, text_fragments) -> list:
    """Return tag events and text, merging text fragments that are not separated by a tag or comment."""
    normalized = [COMMENT]
    text_fragments = iter(text_fragments)
    for event in events:
        if event >= 0 and isinstance(normalized[-1], str):
            normalized[-1] += next(text_fragments)
        else:
            normalized.append(next(text_fragments) if event >= 0 else event)
    return [event for event in normalized if event not in (COMMENT, "")]


def check_well_formed_share(pages: list[str]) -> float:
    outline = Outline({"class", "href"})
    well_formed = parse_well_formed_pages(pages, outline)
    for page_index in well_formed.pages:
        outline.add(pages[page_index])
    text_fragments = (outline.texts[event] for event in outline.events if event >= 0)
    assert normalize_events(
        well_formed.events.tolist(), well_formed.pieces.to_pylist()
    ) == normalize_events(outline.events, text_fragments)
    return len(well_formed.pages) / len(pages)


@pytest.mark.parametrize("seed", range(4))
def test_fast_path_matches_error_recovering_parser_on_random_pages(seed):
    rng = Random(seed)
    assert 0.3 < check_well_formed_share([random_page(rng) for _ in range(4_000)]) < 0.7


@pytest.mark.parametrize(
    "table", ["detail_pages", "result_pages", "redesigned_pages", "saved_pages"]
)
def test_most_captured_pages_are_well_formed(sample_dir, table):
    pages = [
        row["html"]
        for row in table_rows(sample_dir, table)
        if row["html"] and "\r" not in row["html"]
    ]
    assert check_well_formed_share(pages) > 0.5


@pytest.mark.parametrize(
    "body",
    [
        "<p><div></div></p>",
        "<a><b><a></a></b></a>",
        "<b><i></b></i>",
        "<li>",
        "</p><p>",
        "<h1><h2></h2></h1>",
        "1 < 2",
    ]
    + [
        "<table></table>",
        "<script><!--<script></script>--></script>",
        "<title><b></b></title>",
        "<a href='>'></a>",
    ],
)
def test_possibly_malformed_page_is_skipped_without_affecting_adjacent_pages(body):
    pages = [
        wrap_in_document("<p>a</p>"),
        wrap_in_document(body),
        wrap_in_document("<div><a>b</a></div>"),
    ]
    assert parse_well_formed_pages(pages, Outline(())).pages.tolist() == [0, 2]


def test_well_formed_and_malformed_pages_stay_aligned_with_input_rows(spark):
    rows = [
        (n, wrap_in_document(f"<p>{n % 700}" + "</p>" * (n % 3)) if n % 50 else None)
        for n in range(1_500)
    ]
    pages_df = spark.createDataFrame(rows, "page int, html string").coalesce(1)
    result = select_html(pages_df, {"text": Selection("p")}).selectExpr(
        "page", "int(text) AS number"
    )
    assert values(result, "page", "number") == [
        (n, html and n % 700) for n, html in rows
    ]
