"""Exact deduplication using only native Spark expressions.

Rows are grouped by a 128-bit hash of their text and then by the raw bytes, so a hash collision never merges different
texts. Duplicates are reduced to one row map-side before the shuffle, and text is shuffled only once.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    md5,
    unhex,
)

from casario.llm.frames import (
    deduplicate_by_key,
    salted_join,
    materialize,
    unique_column_name,
)

KeepStrategy = Literal["smallest", "largest"]
ContentHash = Callable[[Column], Column]


def md5_bytes(content: Column) -> Column:
    """Return the 16-byte MD5 digest, the default content hash."""
    return unhex(md5(content))


def _with_content_key(
    docs: DataFrame, text_column: str, content_hash: ContentHash
) -> tuple[DataFrame, str, str]:
    """Add columns for the text's hash and raw bytes. Return the DataFrame and the two column names."""
    hash_column = unique_column_name("digest", docs)
    bytes_column = unique_column_name("content", docs)
    text_bytes = coalesce(col(text_column).cast("binary"), lit(b""))
    return (
        docs.withColumns(
            {hash_column: content_hash(text_bytes), bytes_column: text_bytes}
        ),
        hash_column,
        bytes_column,
    )


def mark_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: KeepStrategy = "smallest",
    content_hash: ContentHash = md5_bytes,
) -> DataFrame:
    """Annotate each row with ``keep_id`` (the ID retained for its text), ``group_size`` and ``kept``.

    Null text is treated as empty, and texts are compared in full regardless of length. Identical rows are each counted
    and returned, with the same values. A null ID is retained only if its group has no non-null ID. Existing columns
    with these three names are overwritten, and empty input produces empty output. Drop the text column from the result
    if it is not needed, to avoid shuffling it a second time.
    """
    keyed, hash_column, bytes_column = _with_content_key(
        docs, text_column, content_hash
    )
    keyed = keyed.drop("keep_id", "group_size", "kept")
    select_id = {"smallest": F.min, "largest": F.max}[keep]

    def aggregate_groups(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(hash_column, bytes_column)
        return grouped.agg(
            select_id(id_column).alias("keep_id"), count("*").alias("group_size")
        )

    aggs = (
        select_id("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        count("*").alias("texts"),
    )
    hash_stats = materialize(aggregate_groups(keyed).groupBy(hash_column).agg(*aggs))
    marked = salted_join(
        keyed,
        hash_stats.where("texts = 1").drop("texts"),
        [hash_column],
        "group_size",
        id_column,
    )

    # A hash that maps to a single text is a sufficient join key. Only collisions require joining on the raw bytes.
    collisions = hash_stats.where("texts > 1").select(hash_column, "group_size")
    if not collisions.isEmpty():
        colliding = materialize(
            salted_join(keyed, collisions, [hash_column], "group_size", id_column).drop(
                "group_size"
            )
        )
        resolved = salted_join(
            colliding,
            materialize(aggregate_groups(colliding)),
            [hash_column, bytes_column],
            "group_size",
            id_column,
        )
        marked = marked.unionByName(resolved)
    return marked.drop(hash_column, bytes_column).withColumn(
        "kept", col(id_column).eqNullSafe(col("keep_id"))
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: KeepStrategy = "smallest",
    content_hash: ContentHash = md5_bytes,
) -> DataFrame:
    """Return exactly one row per distinct text, the one that ``mark_duplicates`` keeps, with its columns unchanged.

    Ties on ID are broken by the remaining columns, so the result does not depend on input order. Identical rows are
    returned once, and empty input produces empty output.
    """
    keyed, hash_column, bytes_column = _with_content_key(
        docs, text_column, content_hash
    )
    id_order = {"smallest": asc_nulls_last, "largest": desc_nulls_last}[keep](id_column)
    return deduplicate_by_key(
        keyed, [hash_column, bytes_column], [id_order], text_column
    ).drop(hash_column, bytes_column)
