"""An exact, size-aware Jaccard similarity join on word shingles.

The join uses prefix filtering: with shingles in one global order, the first common shingle of two similar sets lies
in a short prefix of each, and the first two lie in a prefix one element longer. Small sets enumerate the two-element
subsets of that prefix and join on equal subsets. Large sets, which would have too many subsets, scan the posting lists
of their prefix. The size boundary between the two minimizes the estimated cost (Deng, Tao and Li, "Overlap Set
Similarity Joins with Theoretical Guarantees", 2018). Every candidate pair is then verified against the full sets.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from casario.llm.frames import (
    deduplicate_by_key,
    row_key,
    salted_join,
    materialize,
    sanitize_text,
    unique_column_name,
)
from casario.llm.shingles import compute_shingle_set_stats, find_shared_shingles
from casario.operators.graphs import connected_components
from casario.operators.skew import lookup_join

TILE_SIDE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and cost model settings for the similarity join.

    :param threshold: the minimum Jaccard similarity of the shingle sets, compared as an exact fraction.
    :param shingle_words: words per shingle. Words are separated by ASCII whitespace, and A-Z is lowercased.
    :param row_cost: the number of posting list entries that can be scanned in the time it takes to shuffle one row.
        It moves the boundary between small and large sets and never affects the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    row_cost: float = 200.0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must lie in (0, 1] and shingle_words be at least 1"
            )

    @property
    def _fraction(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def reached(self, overlap: Column, size_sum: Column) -> Column:
        """Return whether two sets with this overlap, whose sizes add up to ``size_sum``, meet the threshold."""
        numerator, denominator = self._fraction
        return overlap.cast("long") * denominator >= (size_sum - overlap) * numerator

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap a set needs with any match, which is also the minimum size of that match."""
        numerator, denominator = self._fraction
        return ceil(size.cast("long") * numerator / denominator)


def _prefix_shingles(similarity: SimilarityConfig, extra: int = 0) -> Column:
    """Return the prefix that must contain the first ``1 + extra`` shingles a set shares with any match."""
    return F.slice(
        "shingles",
        1,
        (col("shared") - similarity.least_overlap(col("size")) + 1 + extra).cast("int"),
    )


def size_boundary(sets: DataFrame, similarity: SimilarityConfig) -> int:
    """Return the maximum size of a small set: one less than the power of two with the largest estimated savings.

    A small set avoids scanning the posting lists of its prefix, but pays for extra rows and for joining to sets with
    equal subsets. These costs are estimated from pairs of adjacent shingles. Among near-duplicates such pairs are as
    frequent as single shingles, so a large cluster of near-duplicates is never treated as small.
    """
    position = col("at")
    large_set_cost = struct(
        col("pair")[0].alias("key"), lit(1).alias("scans"), lit(0).alias("rows")
    )
    small_set_cost = struct(
        xxhash64("pair").alias("key"),
        (-1 - position).alias("scans"),
        position.alias("rows"),
    )
    adjacent_pairs = transform(
        _prefix_shingles(similarity),
        lambda shingle, i: array(shingle, get("shingles", i + 1)),
    )
    prefixes = sets.select("size", posexplode(adjacent_pairs).alias("at", "pair"))
    costs = prefixes.select(
        length(F.bin("size")).alias("bits"),
        inline(array(large_set_cost, small_set_cost)),
    )

    cost_totals = costs.groupBy("key", "bits").agg(
        *map(expr, ("count(*) sets", "sum(scans) scans", "sum(rows) rows"))
    )
    costs_by_size = collect_list(struct("bits", "scans", "rows"))
    list_stats = cost_totals.groupBy("key").agg(
        F.sum("sets").cast("double").alias("length"), costs_by_size.alias("cells")
    )
    net_savings = F.sum(
        col("scans") * col("length") - col("rows") * similarity.row_cost
    )
    savings_by_bits = dict(
        list_stats.select("length", inline("cells"))
        .groupBy("bits")
        .agg(net_savings)
        .collect()
    )
    cumulative_savings = list(
        accumulate(savings_by_bits.get(bits, 0) for bits in range(32))
    )
    return 2 ** cumulative_savings.index(max(cumulative_savings)) - 1


def _build_signatures(
    sets: DataFrame, similarity: SimilarityConfig, max_small_size: int
) -> DataFrame:
    """Return ``(key, entry)`` per subset of a small set and per prefix shingle of a set that can match a large one.

    An entry's ``reach`` is an upper bound on its overlap with any set whose first common key is this one. ``parity``
    has one bit for each of 64 shingle buckets, so the Hamming distance between two parities is a lower bound on the
    number of shingles in which the sets differ.
    """
    size, shared = col("size"), col("shared")
    parity = expr(
        "aggregate(shingles, 0L, (bits, shingle) -> bits ^ shiftleft(1L, int(shingle & 63)))"
    )
    sets = sets.withColumn("parity", parity)
    entry_columns = ["set_id", "size", "shared", "parity"]

    def build_entry(max_overlap: Column) -> Column:
        return struct(*entry_columns, max_overlap.alias("reach")).alias("entry")

    subset_signatures = (
        sets.where(size <= max_small_size)
        .select(*entry_columns, _prefix_shingles(similarity, extra=1).alias("prefix"))
        .select("*", posexplode("prefix").alias("at", "second"))
        .select(
            *entry_columns,
            "at",
            "second",
            explode(F.slice("prefix", 1, col("at"))).alias("first"),
        )
        .select(
            xxhash64("first", "second").alias("key"),
            build_entry(shared - col("at") + 1),
        )
    )
    can_match_large = size >= similarity.least_overlap(lit(max_small_size + 1))
    prefix_signatures = (
        sets.where(can_match_large | (similarity.least_overlap(size) < 2))
        .select(
            *entry_columns, posexplode(_prefix_shingles(similarity)).alias("at", "key")
        )
        .select("key", build_entry(shared - col("at")))
    )
    return subset_signatures.unionByName(prefix_signatures)


def _build_inverted_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(key, entry, leader)`` for entries that may match in their posting list, led by its most central set."""
    signatures = _build_signatures(sets, similarity, size_boundary(sets, similarity))
    entry = col("entry")
    leader = max_by(entry, struct(entry["reach"] / entry["size"], entry["set_id"]))
    aggregations = (
        count("*").alias("length"),
        F.min(entry["size"]).alias("least"),
        leader.alias("leader"),
    )
    list_stats = materialize(
        signatures.groupBy("key").agg(*aggregations).where("length > 1")
    )
    entries = salted_join(signatures, list_stats, ["key"], "length", "entry")
    can_match = similarity.reached(entry["reach"], entry["size"] + col("least"))
    return materialize(entries.where(can_match).select("key", "entry", "leader"))


def _is_candidate_pair(
    entry: Column, other: Column, similarity: SimilarityConfig
) -> Column:
    hamming_distance = bit_count(entry["parity"].bitwiseXOR(other["parity"]))
    max_overlap = least(
        entry["reach"],
        other["reach"],
        shiftright(entry["shared"] + other["shared"] - hamming_distance, 1),
    )
    return similarity.reached(max_overlap, entry["size"] + other["size"])


def _generate_candidate_pairs(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs ``(a, b)`` from ``entries(key, entry, group)`` with the same key but different groups.

    Each posting list is probed by all entries outside its largest group. Long lists are split into tiles of about
    ``TILE_SIDE`` entries per side, which are distributed across tasks.
    """
    aggregations = (
        "sum(count) AS length",
        "sum(count) - max(count) AS scanners",
        "max_by(group, count) AS largest",
    )
    list_stats = (
        entries.groupBy("key", "group")
        .count()
        .groupBy("key")
        .agg(*map(expr, aggregations))
    )
    entries_with_stats = materialize(
        salted_join(
            entries,
            materialize(list_stats.where("scanners > 0")),
            ["key"],
            "length",
            "entry",
        )
    )

    def assign_tiles(
        df: DataFrame, partition_axis: str, replicate_axis: str
    ) -> DataFrame:
        tile_index = pmod(col("entry.set_id"), ceil(col(partition_axis) / TILE_SIDE))
        all_tile_indices = explode(
            sequence(lit(0), ceil(col(replicate_axis) / TILE_SIDE) - 1)
        )
        return df.withColumn(partition_axis, tile_index).withColumn(
            replicate_axis, all_tile_indices
        )

    probe_side = assign_tiles(
        entries_with_stats.where("group <> largest"), "scanners", "length"
    ).alias("a")
    index_side = assign_tiles(entries_with_stats, "length", "scanners").alias("b")
    is_canonical_order = expr("a.group < b.group OR b.group = b.largest")
    joined = probe_side.join(index_side, ["key", "scanners", "length"])
    candidates = joined.where(
        is_canonical_order
        & _is_candidate_pair(col("a.entry"), col("b.entry"), similarity)
    )
    id_columns = "a.entry.set_id", "b.entry.set_id"
    return candidates.select(
        least(*id_columns).alias("a"), greatest(*id_columns).alias("b")
    ).distinct()


def _verified(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs that meet the threshold as a materialized ``(a, b, jaccard)`` table."""
    candidates = materialize(candidates)
    pair_counts = (
        candidates.select(explode(array("a", "b")).alias("set_id"))
        .groupBy("set_id")
        .count()
    )
    candidate_sets = materialize(
        sets.join(pair_counts, "set_id").select("set_id", "size", "shingles", "count")
    )
    pairs = salted_join(
        candidates,
        candidate_sets.toDF("a", "size_a", "set_a", "uses_a"),
        ["a"],
        "uses_a",
        "b",
    )
    pairs = salted_join(
        pairs,
        candidate_sets.toDF("b", "size_b", "set_b", "uses_b"),
        ["b"],
        "uses_b",
        "a",
    )
    overlap = F.size(array_intersect("set_a", "set_b"))
    size_sum = col("size_a") + col("size_b")
    matches = pairs.where(similarity.reached(overlap, size_sum))
    return materialize(
        matches.select("a", "b", (overlap / (size_sum - overlap)).alias("jaccard"))
    )


def _relabel_with_components(
    rows: DataFrame, column: str, labels: DataFrame
) -> DataFrame:
    """Replace the set ids in ``column`` with their component ids from ``labels(node, component)``, where present."""
    joined = lookup_join(rows, labels.toDF(column, "label"), [column], "left")
    return joined.withColumn(column, coalesce("label", column)).drop("label")


def _find_connected_components(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(set_id, component)`` for matched sets, excluding the root set of each component.

    Each set is first compared with one leader from its posting lists, which connects most of a large near-duplicate
    cluster in linear time. The subsequent scan is exhaustive but skips pairs that are already connected.
    """
    entries = _build_inverted_index(sets, similarity)
    entry, leader = col("entry"), col("leader")
    leader_candidates = entries.where(
        (entry["set_id"] != leader["set_id"])
        & _is_candidate_pair(entry, leader, similarity)
    )
    overlap_score = least(entry["reach"], leader["reach"]) / (
        entry["size"] + leader["size"]
    )
    best_leader = max_by(
        leader["set_id"],
        struct(leader["shared"] / leader["size"], overlap_score, leader["set_id"]),
    )
    seed_pairs = leader_candidates.groupBy(entry["set_id"].alias("a")).agg(
        best_leader.alias("b")
    )
    seed_labels = materialize(
        connected_components(_verified(seed_pairs, sets, similarity))
    )

    labeled_entries = materialize(
        _relabel_with_components(
            entries.selectExpr("key", "entry", "entry.set_id AS group"),
            "group",
            seed_labels,
        )
    )
    edges = _verified(
        _generate_candidate_pairs(labeled_entries, similarity), sets, similarity
    )
    merged_labels = materialize(
        connected_components(
            _relabel_with_components(
                _relabel_with_components(edges, "a", seed_labels), "b", seed_labels
            )
        )
    )
    return (
        _relabel_with_components(seed_labels, "component", merged_labels)
        .unionByName(merged_labels)
        .withColumnRenamed("node", "set_id")
    )


def _build_members_and_sets(
    docs: DataFrame, id_column: str, text_column: str, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return ``(row, set_id, size)`` for every row, and the sets with enough shared shingles to possibly match."""
    texts = docs.select(
        row_key(id_column, text_column).alias("row"),
        sanitize_text(text_column).alias("text"),
    )
    set_stats = compute_shingle_set_stats(texts, similarity.shingle_words)
    sets = find_shared_shingles(texts, set_stats, similarity.shingle_words)
    return set_stats.drop("frequent"), materialize(
        sets.where(col("shared") >= similarity.least_overlap(col("size")))
    )


def _find_component_representatives(
    docs: DataFrame, id_column: str, text_column: str, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(row, size, first_row)`` for every row, where ``first_row`` is the smallest row key in its component."""
    members, sets = _build_members_and_sets(docs, id_column, text_column, similarity)
    non_empty_members = members.where("size > 0")
    distinct_sets = non_empty_members.groupBy("set_id").agg(
        F.min("row").alias("least"), count("*").alias("copies")
    )
    distinct_sets = distinct_sets.join(
        _find_connected_components(sets, similarity), "set_id", "left"
    )
    distinct_sets = materialize(
        distinct_sets.withColumn("component", coalesce("component", "set_id"))
    )
    representatives = materialize(
        distinct_sets.groupBy("component").agg(
            F.min("least").alias("first_row"), count("*").alias("classes")
        )
    )
    distinct_sets = materialize(
        salted_join(
            distinct_sets.drop("least"),
            representatives,
            ["component"],
            "classes",
            "set_id",
        )
    )
    assignments = salted_join(
        non_empty_members, distinct_sets, ["set_id"], "copies", "row"
    ).select("row", "size", "first_row")
    return assignments.unionByName(
        members.where("size = 0").select("row", "size", col("row").alias("first_row"))
    )


def find_similar_sets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Return all matches as ``members(doc_id, set_id, n_shingles)`` and ``edges(a, b, jaccard)`` between distinct sets.

    Rows with the same ``set_id`` all match each other. Each edge appears once. A cluster of near-duplicates has a
    quadratic number of edges, which ``cluster_near_duplicates`` avoids computing. Null, empty and duplicate inputs are
    handled as in that function.
    """
    members, sets = _build_members_and_sets(docs, id_column, text_column, similarity)
    entries = _build_inverted_index(sets, similarity).selectExpr(
        "key", "entry", "entry.set_id AS group"
    )
    edges = _verified(_generate_candidate_pairs(entries, similarity), sets, similarity)
    return (
        members.select("row.doc_id", "set_id", col("size").alias("n_shingles")),
        edges,
    )


def cluster_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` per input row, labeling each component with its smallest id.

    A text with fewer words than a shingle forms a single shingle. A text that is null or has no words has no shingles
    and matches nothing. Rows with duplicate or null ids are each compared by their own text, and ``component_id`` is
    null only if every id in the component is null. Texts are never truncated. Other columns are ignored, and empty
    input returns no rows.
    """
    assignments = _find_component_representatives(
        docs, id_column, text_column, similarity
    )
    return assignments.selectExpr(
        "row.doc_id", "size AS n_shingles", "first_row.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_near_duplicates`` cluster, with all its columns unchanged.

    A duplicated row is kept at most once, even if it has no words, and empty input returns no rows. The input is joined
    only to the keys of dropped or duplicated rows, so its text is not shuffled as long as Spark considers that table
    small enough to broadcast.
    """
    key_column = unique_column_name("row", docs)
    grouped_by_key = _find_component_representatives(
        docs, id_column, text_column, similarity
    ).groupBy("row")
    retained_counts = grouped_by_key.agg(
        count_if(col("row") == col("first_row")).alias("staying")
    )
    affected_keys = materialize(
        retained_counts.where("staying <> 1").withColumnRenamed("row", key_column)
    )
    keyed_docs = docs.withColumn(key_column, row_key(id_column, text_column))
    duplicate_keys = affected_keys.where("staying > 1")
    deduplicated = keyed_docs.join(affected_keys.select(key_column), key_column, "anti")
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            deduplicate_by_key(
                keyed_docs.join(duplicate_keys.select(key_column), key_column, "semi"),
                [key_column],
                [],
                text_column,
            )
        )
    return deduplicated.drop(key_column)
