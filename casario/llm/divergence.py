"""Audit how term distributions differ between the sources of a corpus, per language.

A *group* is a (language, source) pair. Its *share* of each term in the language's vocabulary is a smoothed relative
frequency in integer parts per billion, so results are exact and independent of summation order. Groups are compared by
the L1 distance between their shares: about 0 for a mirror, and about two billion for sources with no terms in common.

Terms are hash-partitioned into blocks and sources into tiles. Each task compares two tiles on one block using a
``CountForest``, and Spark sums over the blocks, so no task holds a language's full vocabulary or all of its sources.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    stack,
    struct,
    xxhash64,
)

from casario.llm.count_trees import CountForest
from casario.llm.frames import materialize, sanitize_text
from casario.llm.term_counts import GROUP_KEYS, count_common_terms
from casario.operators.skew import lookup_join, top_per_key

TERMS_PER_BLOCK = 3_800
SOURCES_PER_TILE = 64


@dataclass(frozen=True)
class ShareSmoothing:
    """Additive smoothing of a term's share: ``1 + floor(scale * (count + prior) / (total + prior * n_terms))``."""

    scale: int = 1_000_000_000
    prior: int = 5

    def mass(self, total_column: str) -> Column:
        """Return the smoothed denominator. Requires an ``n_terms`` column."""
        return col(total_column) + self.prior * col("n_terms")

    def column(self, count_column: str, total_column: str) -> Column:
        """Compute the share with decimal arithmetic, since the product may overflow 64 bits."""
        scaled = (col(count_column) + self.prior).cast("decimal(19, 0)") * self.scale
        return 1 + call_function("div", scaled, self.mass(total_column))

    def array(self, counts: np.ndarray, denominators: np.ndarray) -> np.ndarray:
        """Compute the share with Python's arbitrary-precision integers."""
        return 1 + (
            (counts + self.prior).astype(object)
            * self.scale
            // denominators.astype(object)
        ).astype(np.int64)


class TermCounts(NamedTuple):
    """Materialized vocabulary counts. A term's ID is its ``block`` and ``slot``; slots are in descending count order.

    :param groups: ``(lang, source, total, n_terms, lang_total)`` for every group, including those with no terms.
    :param vocabulary: ``(lang, term, lang_uses, block, slot)``.
    :param uses: the vocabulary columns plus ``source`` and ``uses``, for each term that occurs in a group.
    """

    groups: DataFrame
    vocabulary: DataFrame
    uses: DataFrame


def count_terms(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
    min_docs: int = 30,
) -> TermCounts:
    """Count the terms that appear in at least ``min_docs`` documents of their language, and assign term IDs."""
    column_map = {"lang": lang_column, "source": source_column, "text": text_column}
    texts = docs.select(
        *(
            sanitize_text(col(column).cast("string")).alias(name)
            for name, column in column_map.items()
        )
    )
    group_sizes = materialize(
        texts.groupBy(*GROUP_KEYS).agg(F.sum(octet_length("text")).alias("size"))
    )
    group_counts = materialize(
        count_common_terms(
            texts, group_sizes.agg(F.sum("size")).first()[0] or 0, min_docs
        )
    )
    lang_counts = materialize(
        group_counts.groupBy("lang", "term").agg(F.sum("uses").alias("lang_uses"))
    )
    lang_stats = lang_counts.groupBy("lang").agg(
        count("*").alias("n_terms"), F.sum("lang_uses").alias("lang_total")
    )

    block = pmod(xxhash64("term"), ceil(col("n_terms") / TERMS_PER_BLOCK)).alias(
        "block"
    )
    slot = (
        row_number().over(
            Window.partitionBy("lang", "block").orderBy(desc("lang_uses"), "term")
        )
        - 1
    )
    vocabulary = materialize(
        lookup_join(lang_counts, lang_stats, ["lang"])
        .select(*lang_counts.columns, block)
        .withColumn("slot", slot)
    )

    indexed_counts = materialize(group_counts.join(vocabulary, ["lang", "term"]))
    all_groups = group_sizes.select(*GROUP_KEYS, lit(0).alias("uses")).union(
        group_counts.select(*GROUP_KEYS, "uses")
    )
    totals = all_groups.groupBy(*GROUP_KEYS).agg(F.sum("uses").alias("total"))
    return TermCounts(
        materialize(lookup_join(totals, lang_stats, ["lang"], "left").fillna(0)),
        vocabulary,
        indexed_counts,
    )


def _compute_block_distances(table: pa.Table, smoothing: ShareSmoothing) -> pa.Table:
    """Compute one block's partial distances within a tile or between two tiles. Each pair has ``source < other``."""
    rows = table.sort_by("source")
    leaves = rows["leaves"].combine_chunks()
    counts = np.zeros((len(rows), rows["width"][0].as_py()), np.int64)
    entries = leaves.flatten()
    counts[
        pc.list_parent_indices(leaves).to_numpy(), entries.field("slot").to_numpy()
    ] = entries.field("uses")
    forest = CountForest(counts)
    denominators = rows["mass"].to_numpy()
    tiles = rows["tile"].to_numpy()
    is_same_tile = rows["low_tile"][0] == rows["high_tile"][0]
    left_rows, right_rows = np.nonzero(
        np.triu((tiles[:, None] != tiles) | is_same_tile, 1)
    )

    distances = np.zeros(len(left_rows), np.int64)
    for start in range(0, len(left_rows), SOURCES_PER_TILE):
        batch = slice(start, start + SOURCES_PER_TILE)
        # The cost of a pair of counts depends on both groups' denominators, so those form the cost key.
        pairs, cost_keys = np.unique(
            [denominators[left_rows[batch]], denominators[right_rows[batch]]],
            axis=1,
            return_inverse=True,
        )

        def abs_share_diff(
            left: np.ndarray, right: np.ndarray, cost_key: np.ndarray
        ) -> np.ndarray:
            return np.abs(
                smoothing.array(left, pairs[0, cost_key])
                - smoothing.array(right, pairs[1, cost_key])
            )

        distances[batch] = forest.prices(
            left_rows[batch], right_rows[batch], cost_keys.ravel(), abs_share_diff
        )
    sources = {
        "source": rows["source"].take(left_rows),
        "other": rows["source"].take(right_rows),
    }
    return pa.table(
        {"lang": rows["lang"].take(left_rows), **sources, "distance": distances}
    )


def compute_source_distances(
    counts: TermCounts, smoothing: ShareSmoothing = ShareSmoothing()
) -> DataFrame:
    """Return ``(lang, source, other, distance)`` per ordered source pair in a language; 0 if its vocabulary is empty."""
    block_widths = counts.vocabulary.groupBy("lang", "block").agg(
        count("*").alias("width")
    )
    tile_counts = counts.groups.groupBy("lang").agg(
        ceil(count("*") / SOURCES_PER_TILE).alias("tiles")
    )
    leaves = counts.uses.groupBy(*GROUP_KEYS, "block").agg(
        collect_list(struct("slot", "uses")).alias("leaves")
    )
    blocks = lookup_join(
        counts.groups,
        tile_counts.join(block_widths, "lang", "left").fillna(0),
        ["lang"],
    )
    vectors = blocks.join(leaves, [*GROUP_KEYS, "block"], "left").select(
        *GROUP_KEYS,
        "block",
        "width",
        coalesce("leaves", F.array()).alias("leaves"),
        smoothing.mass("total").alias("mass"),
        pmod(xxhash64("source"), "tiles").alias("tile"),
        explode(sequence(lit(0), col("tiles") - 1)).alias("partner"),
    )
    keyed = vectors.withColumns(
        {"low_tile": least("tile", "partner"), "high_tile": greatest("tile", "partner")}
    )
    task_keys = "lang", "block", "low_tile", "high_tile"

    def compare_tiles(table: pa.Table) -> pa.Table:
        return _compute_block_distances(table, smoothing)

    # These partitions are small but compute-heavy, so set an explicit count to stop AQE from coalescing them by size.
    grouped = keyed.repartition(
        int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions")), *task_keys
    ).groupBy(*task_keys)
    partial_distances = grouped.applyInArrow(
        compare_tiles, "lang string, source string, other string, distance long"
    )
    distances = partial_distances.groupBy(*GROUP_KEYS, "other").agg(
        F.sum("distance").alias("distance")
    )
    symmetric_pairs = stack(lit(2), "source", "other", "other", "source").alias(
        "source", "other"
    )
    return distances.select("lang", symmetric_pairs, "distance")


def find_overrepresented_terms(
    counts: TermCounts, smoothing: ShareSmoothing = ShareSmoothing()
) -> DataFrame:
    """Return ``(lang, source, term, excess)`` for terms occurring in a group with a higher share than language-wide."""
    excess = smoothing.column("uses", "total") - smoothing.column(
        "lang_uses", "lang_total"
    )
    return (
        lookup_join(counts.uses, counts.groups, GROUP_KEYS)
        .select(*GROUP_KEYS, "term", excess.alias("excess"))
        .where("excess > 0")
    )


def audit_sources(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
    min_docs: int = 30,
    top_terms: int = 50,
    smoothing: ShareSmoothing = ShareSmoothing(),
) -> DataFrame:
    """Return ``(lang, source, part, item, value, rank)`` with two rankings per group, by descending ``value`` from 1.

    Part ``pair`` contains all of the group's rows from ``compute_source_distances``, and part ``term`` its first
    ``top_terms`` rows from ``find_overrepresented_terms``. Ties are broken by the UTF-8 bytes of ``item``. A term is a
    run of ASCII letters and non-ASCII characters, with only A-Z lowercased. It is included in the vocabulary if it
    appears in at least ``min_docs`` documents of its language.

    A null text, language or source is treated as an empty string. Texts are never truncated, and duplicate rows are
    counted each time. A group with no vocabulary terms gets a uniform distribution. Other columns are ignored, and
    empty input produces empty output.
    """
    counts = count_terms(docs, text_column, lang_column, source_column, min_docs)
    order_by = (desc("value"), "item")
    pairs = compute_source_distances(counts, smoothing).toDF(
        *GROUP_KEYS, "item", "value"
    )
    terms = find_overrepresented_terms(counts, smoothing).toDF(
        *GROUP_KEYS, "item", "value"
    )
    rank = row_number().over(Window.partitionBy(*GROUP_KEYS).orderBy(*order_by))
    ranked_pairs = pairs.withColumns({"rank": rank, "part": lit("pair")})
    ranked_terms = top_per_key(
        terms, GROUP_KEYS, order_by, top_terms, "rank"
    ).withColumn("part", lit("term"))
    return ranked_pairs.unionByName(ranked_terms).select(
        *GROUP_KEYS, "part", "item", "value", "rank"
    )
