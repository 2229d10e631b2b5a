"""Parse legacy CSV snapshots, given as ``(file_path, content)`` rows.

The schema drifted over time and some headers are wrong, so columns are mapped by record width (field count), never by
header name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    size,
    transform,
    try_element_at,
    when,
)

from casario.functions.csv_text import split_csv_fields, split_csv_records, csv_value
from casario.functions.times import parse_iso_timestamp
from casario.functions.urls import extract_run_id
from casario.schemas import BRONZE_SCHEMA

# Column names of each record layout, keyed by field count.
LAYOUTS = {
    17: BRONZE_SCHEMA.names,
    18: [*BRONZE_SCHEMA.names[:15], "completion_year", "agency", "energy_certificate"],
    19: [
        *BRONZE_SCHEMA.names[:14],
        "status",
        "completion_year",
        "agency",
        "contact_phone",
        "features",
    ],
}
COLUMNS = (*BRONZE_SCHEMA.names, "completion_year", "status")
RECORD_KEYS = ("file_path", "record_num")
_NUMERIC_COLUMNS = ("bedrooms", "bathrooms", "completion_year")


def _split_lines(files: DataFrame) -> DataFrame:
    """Split ``content`` into ``lines`` and parse the first line as ``header``, which is null if there are no lines."""
    lines = files.select("file_path", split_csv_records("content").alias("lines"))
    return lines.withColumn("header", split_csv_fields(get("lines", 0)))


def _data_lines() -> Column:
    return F.slice("lines", 2, size("lines"))


def _explode_records(files: DataFrame) -> DataFrame:
    with_metadata = _split_lines(files).withColumns(
        {"run_id": extract_run_id("file_path"), "header_width": size("header")}
    )
    records = posexplode(_data_lines()).alias("index", "record")
    return with_metadata.select("file_path", "run_id", "header_width", records)


def _evaluate_once(value: Column) -> Column:
    """Wrap the value in a generator so that Spark does not inline and re-evaluate it in every downstream filter."""
    return explode(array(value))


def _column_positions() -> Column:
    """Return the index of each of ``COLUMNS`` for the row's ``width``; missing columns get an out-of-range index."""
    positions_by_layout = [
        when(
            col("width") == width,
            lit([names.index(name) if name in names else width for name in COLUMNS]),
        )
        for width, names in LAYOUTS.items()
    ]
    return coalesce(*positions_by_layout)


def read_records(files: DataFrame) -> DataFrame:
    """Parse each data record into a row with its file path, ``record_num``, raw text and typed values.

    ``reason`` is null for valid records and otherwise names the first failed check. Records are rebalanced across
    partitions before parsing, so one very large file does not cause a straggler task.
    """
    parsed = (
        _explode_records(files)
        .hint("rebalance", "file_path", "index")
        .withColumn("fields", _evaluate_once(split_csv_fields("record")))
        .withColumn("width", size("fields"))
        .withColumn(
            "values",
            _evaluate_once(
                transform(
                    _column_positions(),
                    lambda position: csv_value(get("fields", position)),
                )
            ),
        )
        .selectExpr(
            "*",
            *[
                f"get(values, {position}) AS {name}"
                for position, name in enumerate(COLUMNS)
            ],
        )
        .withColumn("scraped_at", parse_iso_timestamp(col("scraped_at")))
    )
    reason = (
        when(col("values").isNull(), "unknown_width")
        .when(col("width") < col("header_width"), "narrower_than_header")
        .when(col("scraped_at").isNull(), "bad_scraped_at")
    )
    for name in _NUMERIC_COLUMNS:
        reason = reason.when(~col(name).rlike(r"\A[0-9]{1,9}\z"), f"bad_{name}")
    typed_columns = [
        f"try_cast({name} AS int) AS {name}" if name in _NUMERIC_COLUMNS else name
        for name in COLUMNS
    ]
    validated = parsed.withColumn("reason", reason)
    return validated.selectExpr(
        "file_path",
        "index + 1 AS record_num",
        "run_id",
        *typed_columns,
        "reason",
        "record",
    )


def accepted(records: DataFrame) -> DataFrame:
    """Return the valid records as typed rows."""
    return records.where(col("reason").isNull()).select(
        *RECORD_KEYS, "run_id", *COLUMNS
    )


def rejected(records: DataFrame) -> DataFrame:
    """Return the invalid records with their rejection reason and raw text."""
    return records.where(col("reason").isNotNull()).select(
        *RECORD_KEYS, "run_id", "reason", "record"
    )


def ledger(files: DataFrame, records: DataFrame) -> DataFrame:
    """Count ``accepted`` and ``rejected`` records per file, with the ``last_scraped_at`` of the accepted ones."""
    is_valid = col("reason").isNull()
    counts = records.groupBy("file_path").agg(
        count_if(is_valid).alias("accepted"),
        count("reason").alias("rejected"),
        F.max(when(is_valid, col("scraped_at"))).alias("last_scraped_at"),
    )
    all_files = files.select("file_path", extract_run_id("file_path").alias("run_id"))
    return all_files.join(counts, "file_path", "left").fillna(
        0, ["accepted", "rejected"]
    )


def audit_layouts(files: DataFrame) -> DataFrame:
    """Classify each file's layout and compare its record widths with its header width."""
    header_width = col("header_width")
    widths = _split_lines(files).select(
        "file_path",
        coalesce(array_size("header"), lit(0)).alias("header_width"),
        csv_value(try_element_at("header", lit(-1))).alias("last_name"),
        transform(_data_lines(), lambda record: size(split_csv_fields(record))).alias(
            "widths"
        ),
    )
    layout = (
        when(header_width == 0, "empty")
        .when(header_width == 5, "A")
        .when(header_width == 19, "B")
        .when(header_width == 18, when(col("last_name").isNull(), "D1").otherwise("C"))
        .when(
            header_width == 17, when(array_contains("widths", 18), "D2").otherwise("E")
        )
        .otherwise("unknown")
    )
    return widths.select(
        "file_path",
        layout.alias("layout"),
        "header_width",
        size("widths").cast("long").alias("records"),
        size(array_remove("widths", header_width)).cast("long").alias("mismatched"),
        array_min("widths").alias("min_width"),
        array_max("widths").alias("max_width"),
    )
