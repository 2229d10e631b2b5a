"""Test helpers for building input tables and comparing results."""

import math
import os
import time
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from casario.plain_sql import load_sql
from casario.schemas import TABLE_SCHEMAS

ORIGIN = "https://listings.example"
SEARCH = {"operation": "sale", "property_type": "homes", "city": "alfa"}


def at(seconds: float = 0, days: int = 0) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=days, seconds=seconds)


def listing_url(listing_id: int | str) -> str:
    return f"{ORIGIN}/en/imovel/{listing_id}/"


def make_result_page(*listing_ids: int, next_href: str | None = None) -> str:
    card_template = '<article class="item"><a class="item-link" href="/en/imovel/{}/">Home</a></article>'
    cards = "".join(map(card_template.format, listing_ids))
    return cards + (
        f'<li class="next"><a href="{next_href}">on</a></li>' if next_href else ""
    )


def make_listing_page(title: str, price: str = "1,000 €") -> str:
    return f'<span class="main-info__title-main">{title}</span><span class="info-data-price">{price}</span>'


def make_capture(
    capture_id: int,
    run_id: str,
    url: str,
    html: str | None,
    seconds: float | None = None,
    **overrides,
) -> dict:
    fetched_at = at(capture_id if seconds is None else seconds)
    row = {
        "capture_id": capture_id,
        "run_id": run_id,
        "url": url,
        "fetched_at": fetched_at,
        "html": html,
    }
    return row | SEARCH | overrides


def make_bronze_row(
    listing_id: int | str, run: int, seconds: float = 0, **overrides
) -> dict:
    key_fields = {
        "listing_id": str(listing_id),
        "url": listing_url(listing_id),
        "run_id": f"r{run:03d}",
    }
    return key_fields | {"scraped_at": at(seconds, days=7 * run)} | SEARCH | overrides


def backdate(file: Path, days: int) -> None:
    os.utime(file, (time.time() - days * 86_400,) * 2)


def add_parquet_file(
    folder: Path, table_name: str, rows: Iterable[Mapping], days_old: int = 0
) -> None:
    """Append one Parquet file to a table, filling missing columns with nulls."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name])
    )
    file = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(arrow_table, file)
    backdate(file, days_old)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables to ``folder`` and return its path. Unspecified tables are written with no rows."""
    for name in TABLE_SCHEMAS:
        add_parquet_file(folder, name, tables.get(name, ()))
    return str(folder)


@cache
def table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_reference_sql(data_dir: str, name: str, **views: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        for view_name, arrow_table in views.items():
            connection.register(view_name, arrow_table)
        return connection.sql(load_sql(name)).to_arrow_table()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect a sorted list of values for a single column, or of tuples for multiple columns."""
    rows = sorted((tuple(row) for row in df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.7g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Mapping] | DataFrame
) -> None:
    """Assert that the rows match on the columns of ``actual``, ignoring row order but counting duplicates."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    columns = table.column_names
    datasets = table.to_pylist(), (
        collect_rows(expected) if isinstance(expected, DataFrame) else expected
    )
    actual_rows, expected_rows = (
        sorted((tuple(row[name] for name in columns) for row in rows), key=_sort_key)
        for rows in datasets
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def files_under(folder: Path) -> dict[str, bytes]:
    """Return the contents of all part files under ``folder``, keyed by path."""
    return {str(path): path.read_bytes() for path in folder.rglob("part-*")}


def get_executed_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
