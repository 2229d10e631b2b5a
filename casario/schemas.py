"""Table schemas and key columns shared across jobs."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A bronze row holds the raw text extracted from one listing page. Column order matches the snapshot files.
BRONZE_SCHEMA = _build_schema(
    listing_id=_TEXT,
    url=_TEXT,
    scraped_at=_TIME,
    operation=_TEXT,
    property_type=_TEXT,
    city=_TEXT,
    title=_TEXT,
    price=_TEXT,
    area=_TEXT,
    bedrooms=_INT,
    bathrooms=_INT,
    location=_TEXT,
    description=_TEXT,
    property_type_detail=_TEXT,
    update_date=_TEXT,
    agency=_TEXT,
    energy_certificate=_TEXT,
)
RUN_BRONZE_SCHEMA = StructType([StructField("run_id", _TEXT), *BRONZE_SCHEMA])
CAPTURE_BRONZE_SCHEMA = StructType(
    [StructField("capture_id", _LONG), *RUN_BRONZE_SCHEMA]
)

# The three search parameters that together identify a market.
MARKET_KEYS = ("operation", "property_type", "city")

# A page is identified by its exact URL within one run.
PAGE_KEYS = ("run_id", "url")

# Tables loaded from archived CSV files: valid records, quarantined records, and a ledger with one row per file.
_ARCHIVE_RECORD_SCHEMA = _build_schema(file_path=_TEXT, record_num=_INT, run_id=_TEXT)
ARCHIVE_BRONZE_SCHEMA = StructType(
    [
        *_ARCHIVE_RECORD_SCHEMA,
        *BRONZE_SCHEMA,
        *_build_schema(completion_year=_INT, status=_TEXT),
    ]
)
ARCHIVE_QUARANTINE_SCHEMA = StructType(
    [*_ARCHIVE_RECORD_SCHEMA, *_build_schema(reason=_TEXT, record=_TEXT)]
)
ARCHIVE_LEDGER_SCHEMA = _build_schema(
    file_path=_TEXT, run_id=_TEXT, accepted=_LONG, rejected=_LONG, last_scraped_at=_TIME
)

TABLE_SCHEMAS = {
    "crawl_runs": _build_schema(run_id=_TEXT, started_at=_TIME),
    "site_configs": _build_schema(profile=_TEXT, file_name=_TEXT, content=_TEXT),
    "search_targets": _build_schema(
        run_id=_TEXT, search_url=_TEXT, operation=_TEXT, property_type=_TEXT, city=_TEXT
    ),
    "result_pages": _build_schema(
        capture_id=_LONG, run_id=_TEXT, url=_TEXT, fetched_at=_TIME, html=_TEXT
    ),
    "detail_pages": _build_schema(
        capture_id=_LONG,
        run_id=_TEXT,
        url=_TEXT,
        fetched_at=_TIME,
        operation=_TEXT,
        property_type=_TEXT,
        city=_TEXT,
        html=_TEXT,
    ),
    "seen_links": _build_schema(run_id=_TEXT, url=_TEXT),
    "saved_pages": _build_schema(file_path=_TEXT, url=_TEXT, html=_TEXT),
    "bronze_files": _build_schema(file_path=_TEXT, content=_TEXT),
    "bronze_listings": RUN_BRONZE_SCHEMA,
    "scraper_logs": _build_schema(log_path=_TEXT, line_no=_LONG, line=_TEXT),
    "pages": _build_schema(page_id=_LONG, url=_TEXT, html=_TEXT),
}
TABLE_SCHEMAS["redesigned_pages"] = TABLE_SCHEMAS["detail_pages"]

FAILED_CAPTURES_SCHEMA = StructType(
    [field for field in TABLE_SCHEMAS["detail_pages"] if field.name != "html"]
)
