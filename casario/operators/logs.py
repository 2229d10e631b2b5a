"""Parse and sessionize crawler logs. A single file can be very large, so lines are sorted in chunks, never per file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    lit,
    min_by,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    trim,
    try_divide,
    when,
)

from casario.functions.text import extract_group
from casario.functions.times import TIME_PATTERN, DATE_PATTERN, seconds_between
from casario.lineage import checkpoint_df
from casario.operators.ordered import with_nearest

# Prefix of a record's first line: timestamp, logger and level. The message follows.
_RECORD_START_PATTERN = (
    rf"\A({DATE_PATTERN} {TIME_PATTERN},[0-9]{{3}}) - [^ ]++ - [^ ]++ - "
)

# Message prefixes that mark the start of a session and the opening and closing of its output file.
SESSION_START = "Logger setup completed"
FILE_OPENED = "CSV created:"
FILE_CLOSED = "CSV file closed"

_CHUNK_LINES = 10_000


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse lines into one row per log record, appending continuation lines to the preceding record's message."""
    line_no = col("line_no")
    logged_at = replace(
        extract_group("line", _RECORD_START_PATTERN), lit(","), lit(".")
    ).try_cast("timestamp_ntz")
    timestamped = lines.distinct().withColumn("logged_at", logged_at)
    start_line_no = when(col("logged_at").isNotNull(), line_no)
    record_text = array_join(
        sort_array(collect_list(struct("line_no", "line")))["line"], "\n"
    )
    return (
        with_nearest(
            timestamped,
            ["log_path"],
            ["line_no"],
            floor(line_no / _CHUNK_LINES),
            {"last_start": start_line_no},
        )
        .withColumn("start", coalesce(start_line_no, "last_start"))
        .dropna(subset="start")
        .groupBy("log_path", "start")
        .agg(
            F.min("logged_at").alias("logged_at"),
            split(record_text, " - ", 4).alias("parts"),
        )
        .withColumns(
            {
                name: col("parts")[index]
                for index, name in enumerate(("logger", "level", "message"), 1)
            }
        )
        .withColumnRenamed("start", "line_no")
        .drop("parts")
    )


def _sessionize(records: DataFrame) -> DataFrame:
    line_no = col("line_no")
    message = col("message")
    is_session_start, is_file_opened, is_file_closed = map(
        message.startswith, (SESSION_START, FILE_OPENED, FILE_CLOSED)
    )
    is_error = col("level") == "ERROR"
    events = checkpoint_df(
        records.where(
            is_session_start | is_file_opened | is_file_closed | is_error
        ).drop("logger")
    )
    markers = {
        "last_start": when(is_session_start, line_no),
        "last_opening": when(is_file_opened, line_no),
    }
    opened_line_no = when(is_file_opened, line_no)
    closed_line_no = when(
        is_file_closed & (col("last_opening") > col("session")), line_no
    )
    return (
        with_nearest(
            events, ["log_path"], ["line_no"], floor(line_no / _CHUNK_LINES), markers
        )
        .withColumn(
            "session", when(is_session_start, line_no).otherwise(col("last_start"))
        )
        .dropna(subset="session")
        .groupBy("log_path", "session")
        .agg(
            min_by("logged_at", line_no).alias("started_at"),
            min_by("logged_at", opened_line_no).alias("opened_at"),
            min_by(message, opened_line_no).alias("opening"),
            min_by("logged_at", closed_line_no).alias("closed_at"),
            count_if(is_error).alias("errors"),
        )
    )


def log_sessions(records: DataFrame) -> DataFrame:
    """Return one row per crawler session with its run, startup and work durations, error count and output file outcome."""
    started_at, opened_at, closed_at = map(
        col, ("started_at", "opened_at", "closed_at")
    )
    outcome = (
        when(closed_at.isNotNull(), "closed")
        .when(opened_at.isNotNull(), "unclosed")
        .otherwise("not_opened")
    )
    return _sessionize(records).select(
        "log_path",
        col("session").alias("line_no"),
        started_at,
        extract_group("opening", "/run_([^/]*+)/").alias("run_id"),
        seconds_between(started_at, opened_at).alias("startup_s"),
        seconds_between(opened_at, closed_at).alias("work_s"),
        "errors",
        outcome.alias("outcome"),
    )


def reconcile_files(records: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile the files opened by sessions with ``files(file_path, records)``, returning a ``status`` per ``path``.

    Paths are normalised by collapsing each sequence of slashes and backslashes into one slash. If several sessions
    opened the same path, the latest is used.
    """

    def normalise_path(raw_path: Column) -> Column:
        return regexp_replace(raw_path, r"[/\\]+", "/").alias("path")

    logged_path = trim(
        substr(substring_index("opening", "\n", 1), lit(len(FILE_OPENED) + 1))
    )
    work_seconds = seconds_between(col("opened_at"), col("closed_at")).alias("work_s")
    latest_session = F.max(
        struct("started_at", "log_path", "session", work_seconds)
    ).alias("latest")
    sessions = _sessionize(records).dropna(subset="opening")
    logged_files = sessions.groupBy(normalise_path(logged_path)).agg(
        count("*").alias("sessions"), latest_session
    )
    archived_files = files.groupBy(normalise_path(col("file_path"))).agg(
        F.sum("records").alias("records")
    )
    paths = (
        logged_files.join(archived_files, "path", "full")
        .where("path <> ''")
        .fillna(0, ["sessions"])
    )
    status = (
        when(col("sessions") == 0, "unlogged")
        .when(col("records").isNull(), "no_file")
        .when(col("latest.work_s").isNull(), "unfinished")
        .when(col("records") == 0, "empty")
        .otherwise("complete")
        .alias("status")
    )
    seconds_per_record = try_divide("latest.work_s", "records").alias(
        "seconds_per_record"
    )
    return paths.select(
        "path",
        status,
        "sessions",
        "latest.started_at",
        "latest.work_s",
        "records",
        seconds_per_record,
    )
