"""Python workers hold only a few parsed pages in memory, regardless of input batch size. All markup is synthetic."""

import pyarrow as pa
from pyspark.sql.functions import expr, length

from casario.functions import elements
from casario.functions.selection import Selection
from casario.operators.html import select_html
from tests.support import values


def test_page_batches_respect_byte_and_page_limits_and_preserve_all_pages():
    pages = (
        ["a" * 400_000] * 3
        + ["b" * 2_000_000]
        + [None, "", "c"] * 200
        + ["é" * 400_000] * 2
    )
    batches = [
        batch.to_pylist() for batch in elements._iter_page_batches(pa.array(pages))
    ]
    assert list(map(len, batches)) == [2, 1, 1, 500, 101, 1]
    assert sum(batches, []) == pages
    assert not list(elements._iter_page_batches(pa.array([], pa.string())))


def test_large_pages_are_parsed_in_batches_of_at_most_one_megabyte(spark, monkeypatch):
    original_read = elements._read
    parsed_count = spark.sparkContext.accumulator(0)

    def read_with_size_check(pages, outline):
        assert sum(map(len, pages)) <= 1 << 20
        parsed_count.add(len(pages))
        return original_read(pages, outline)

    monkeypatch.setattr(elements, "_read", read_with_size_check)
    pages_df = spark.range(0, 100, 1, 1).withColumn(
        "html", expr("'<h1>' || id || '</h1><p>' || repeat('x', 100000)")
    )
    result = select_html(pages_df, {"heading": Selection("h1"), "text": Selection("p")})
    assert values(result, "id", "heading", length("text")) == [
        (n, str(n), 100_000) for n in range(100)
    ]
    assert parsed_count.value == 100
