"""Deduplicate runs of lines using only built-in Spark expressions.

Texts are split by content-defined chunking, with boundaries at the local minima of a rolling hash over the line hashes.
A boundary depends only on a few nearby lines, so a repeated passage is split the same way wherever it occurs and its
interior chunks match exactly.

The first pass finds duplicate chunks. This misses the edges of a passage, and often the whole of a short one, so a
second pass compares minimum-length runs of lines that include a remaining line. Both passes operate on line hashes.
Only chunks and runs with a duplicate hash are then read from the source texts and compared byte by byte.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    inline,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from casario.llm.exact_dedup import mark_duplicates
from casario.llm.frames import row_key, salted_join, materialize
from casario.operators.skew import lookup_join


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute a cyclic polynomial hash over each line and the preceding ``window - 1`` lines."""

    def hash_window(_: Column, position: Column) -> Column:
        window_hashes = (
            coalesce(get(hashes, position - lag), lit(0)) for lag in range(window)
        )
        return reduce(
            lambda acc, value: _rotate_left(acc, 1).bitwiseXOR(value), window_hashes
        )

    return transform(hashes, hash_window)


def _chunk_boundaries(rolling_hashes: Column, min_lines: int) -> Column:
    """Return chunk boundaries as line offsets, from 0 to the line count.

    Boundaries are placed at strict local minima, so they are at least ``min_lines`` apart.
    """
    n_lines = size(rolling_hashes)

    def get_boundary(value: Column, position: Column) -> Column:
        neighbors = [
            get(rolling_hashes, position + offset)
            for offset in range(1 - min_lines, min_lines)
            if offset
        ]
        in_bounds = (position + 1).between(min_lines, n_lines - min_lines)
        return when(
            reduce(and_, (value < neighbor for neighbor in neighbors), in_bounds),
            position + 1,
        )

    return concat(
        array(lit(0)),
        array_compact(transform(rolling_hashes, get_boundary)),
        array(n_lines),
    )


def _is_non_blank(line: Column) -> Column:
    return btrim(line, lit(" \t\r")) != ""


def _non_blank_line_numbers(lines: Column) -> Column:
    """Return the line numbers of the non-blank lines. A line's index in this array is its *rank*."""
    return array_compact(
        transform(
            lines, lambda line, line_number: when(_is_non_blank(line), line_number)
        )
    )


def _hash_lines(texts: DataFrame, short_line_words: int) -> DataFrame:
    """Return each ``row`` with the ``hashes`` of its non-blank lines and the ranks of its ``long`` lines."""

    def rank_if_long(line: Column, rank: Column) -> Column:
        has_enough_bytes = octet_length(line) > 2 * short_line_words
        return when(
            has_enough_bytes
            & line.rlike(rf"^\s*+(?:\S++\s++){{{short_line_words}}}+\S"),
            rank,
        )

    lines = texts.select(
        "row", F.filter(split("text", "\n"), _is_non_blank).alias("lines")
    )
    hashes = transform("lines", lambda line: xxhash64(line))
    long_ranks = transform("lines", rank_if_long)
    return materialize(
        lines.select(
            "row", hashes.alias("hashes"), array_compact(long_ranks).alias("long")
        )
    )


def _line_span(rank: Column, length: Column | int) -> Column:
    """Build a ``(rank, length, hash)`` struct for the ``length`` lines starting at ``rank``."""
    digest = xxhash64(F.slice("hashes", rank + 1, length))
    return struct(rank.alias("rank"), lit(length).alias("length"), digest.alias("hash"))


def _find_candidate_chunks(lines: DataFrame, window: int, min_lines: int) -> DataFrame:
    """Find the ``chunks`` with a duplicate hash, grouped by ``row``.

    The ``go`` column holds the ranks of the lines in chunks that are not the first occurrence.
    """

    def to_spans(boundaries: Column) -> Column:
        return transform(
            F.slice(boundaries, 2, size(boundaries)),
            lambda end, i: _line_span(boundaries[i], end - boundaries[i]),
        )

    boundaries = _bind_once(
        _rolling_hashes(col("hashes"), window),
        lambda hashes: _chunk_boundaries(hashes, min_lines),
    )
    chunks = lines.where(size("hashes") >= min_lines).select(
        "row", inline(_bind_once(boundaries, to_spans))
    )
    location = struct("row", "rank")
    duplicate_hashes = (
        chunks.groupBy("hash")
        .agg(F.min(location).alias("earliest"), count("*").alias("uses"))
        .where("uses > 1")
    )
    duplicates = salted_join(
        chunks.withColumn("place", location),
        materialize(duplicate_hashes),
        ["hash"],
        "uses",
        "place",
    )
    duplicate_ranks = when(
        ~col("place").eqNullSafe(col("earliest")),
        expr("sequence(rank, rank + length - 1)"),
    )
    aggregations = collect_set(struct("rank", "length")).alias("chunks"), flatten(
        collect_set(duplicate_ranks)
    ).alias("go")
    return materialize(duplicates.groupBy("row").agg(*aggregations))


def _find_candidate_runs(
    lines: DataFrame, chunks: DataFrame, min_lines: int
) -> DataFrame:
    """Find the ``runs`` with a duplicate hash, grouped by ``row``.

    Only runs that include a line remaining after the chunk pass are compared.
    """
    n_lines = size("hashes")
    duplicate_ranks = coalesce("go", array())
    ranks = sequence(lit(0), n_lines - 1)
    covering_starts = transform(
        array_except(ranks, duplicate_ranks),
        lambda rank: sequence(rank - min_lines + 1, rank),
    )
    run_starts = when(
        size(duplicate_ranks) > 0, array_distinct(flatten(covering_starts))
    ).otherwise(ranks)
    multi_line_runs = transform(
        F.filter(run_starts, lambda rank: rank.between(0, n_lines - min_lines)),
        lambda rank: _line_span(rank, min_lines),
    )
    single_line_runs = transform(
        array_except("long", duplicate_ranks), lambda rank: _line_span(rank, 1)
    )
    runs = _shuffle_join_by_row(lines.where(n_lines > 0), chunks.drop("chunks")).select(
        "row", inline(concat(multi_line_runs, single_line_runs))
    )
    duplicate_hashes = materialize(
        runs.groupBy("hash").agg(count("*").alias("uses")).where("uses > 1")
    )
    duplicates = salted_join(
        runs.withColumn("place", struct("row", "rank")),
        duplicate_hashes,
        ["hash"],
        "uses",
        "place",
    )
    return materialize(
        duplicates.groupBy("row").agg(
            collect_set(struct("rank", "length")).alias("runs")
        )
    )


def _shuffle_join_by_row(
    df: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join on ``row`` with a sort-merge hint.

    Arrays of line numbers are far larger in memory than in storage, so their size estimate must not trigger a broadcast.
    """
    return lookup_join(df, lookup_df.hint("merge"), ["row"], how)


def _verify_duplicates(
    texts: DataFrame, candidates: DataFrame, keep_first: bool
) -> DataFrame:
    """Compare candidates byte by byte and return the spans to remove, grouped by ``row``.

    The ``removed`` column holds the ``first`` and ``last`` line number of each confirmed duplicate chunk or run.
    """

    def extract_spans(lines: Column, non_blank: Column, is_chunk: bool) -> Column:
        def with_content(span: Column) -> Column:
            line_numbers = F.slice(non_blank, span["rank"] + 1, span["length"])
            bounds = array_min(line_numbers).alias("first"), array_max(
                line_numbers
            ).alias("last")
            # Prefix the content with the is_chunk flag so that chunks and runs never match each other.
            content = concat_ws(
                "\n", lit(str(is_chunk)), transform(line_numbers, lambda i: lines[i])
            )
            location = struct("row", *bounds, lit(is_chunk).alias("is_chunk"))
            return struct(location.alias("place"), content.alias("text"))

        return transform(
            coalesce("chunks" if is_chunk else "runs", array()), with_content
        )

    def extract_all_spans(lines: Column) -> Column:
        return _bind_once(
            _non_blank_line_numbers(lines),
            lambda non_blank: concat(
                *(
                    extract_spans(lines, non_blank, is_chunk)
                    for is_chunk in (True, False)
                )
            ),
        )

    contents = materialize(
        _shuffle_join_by_row(texts, candidates, "inner").select(
            inline(_bind_once(split("text", "\n"), extract_all_spans))
        )
    )
    duplicates = mark_duplicates(contents, "place").where(
        ~col("kept") if keep_first else col("group_size") > 1
    )
    return materialize(
        duplicates.groupBy("place.row").agg(
            collect_set(col("place").dropFields("row")).alias("removed")
        )
    )


def remove_repeated_chunks(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 2,
    min_lines: int = 2,
    keep_first: bool = True,
    short_line_words: int = 50,
) -> DataFrame:
    """Remove duplicate chunks and runs of lines.

    Returns one row per input row with ``doc_id``, the deduplicated ``text``, the original ``n_lines``, and removal counts.

    The first pass removes chunks that are byte-identical to another chunk in the same or any other text, and reports
    them in ``n_removed_chunks`` and ``n_chunk_lines``. Chunks have at least ``min_lines`` lines, and about
    ``2 * min_lines - 1`` on average.

    The second pass compares every run of ``min_lines`` consecutive lines that is not fully covered by later occurrences
    of duplicate chunks. Any uncovered line with more than ``short_line_words`` words also counts as a run on its own.
    The additional lines removed are reported in ``n_run_lines``, and ``n_removed_lines`` is the total of both passes.

    With ``keep_first``, a span is only removed if it occurs earlier, ordered by id and then position, so every line is
    kept at least once. Blank lines are ignored for chunking and comparison, and are only removed when they fall inside a
    removed chunk or run.

    Null text stays null and, like empty text, has zero lines. Long texts are never truncated. Null ids sort last.
    Duplicate rows get the same result: if one holds the first occurrence, they all do. Other columns are ignored, and
    empty input returns no rows.
    """
    if window < 1 or min_lines < 2:
        raise ValueError("window must be at least 1 and min_lines at least 2")
    texts = docs.select(
        row_key(id_column, text_column).alias("row"), col(text_column).alias("text")
    )
    hashed = _hash_lines(texts, short_line_words)
    chunks = _find_candidate_chunks(hashed, window, min_lines)
    candidates = chunks.drop("go").join(
        _find_candidate_runs(hashed, chunks, min_lines), "row", "full"
    )
    removals = _verify_duplicates(texts, candidates, keep_first)

    def get_line_numbers(spans: Column) -> Column:
        return array_distinct(
            flatten(
                transform(spans, lambda span: sequence(span["first"], span["last"]))
            )
        )

    all_lines = split("text", "\n")
    removed_lines = get_line_numbers(col("removed"))
    removed_chunks = F.filter("removed", lambda span: span["is_chunk"])

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), removed_lines)
        return array_join(transform(line_numbers, lambda i: lines[i]), "\n")

    def size_or_zero(items: Column) -> Column:
        return coalesce(array_size(items), lit(0)).cast("long")

    return _shuffle_join_by_row(texts, removals).select(
        "row.doc_id",
        when(col("removed").isNull(), col("text"))
        .otherwise(_bind_once(all_lines, join_remaining_lines))
        .alias("text"),
        size_or_zero(when(col("text") != "", all_lines)).alias("n_lines"),
        size_or_zero(removed_lines).alias("n_removed_lines"),
        size_or_zero(removed_chunks).alias("n_removed_chunks"),
        size_or_zero(get_line_numbers(removed_chunks)).alias("n_chunk_lines"),
        (
            size_or_zero(removed_lines) - size_or_zero(get_line_numbers(removed_chunks))
        ).alias("n_run_lines"),
    )
