"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from casario.lineage import written
from casario.operators.skew import top_per_key
from casario.session import default_settings

ROWS_PER_SALT = 256
MAX_SALTS = 65_536
MAX_HOT_KEYS = 10_000


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at just under 8 MB instead of 64 MB, unless the session sets its own limit.

    Each task holds several copies of a batch at once, all outside the executor's heap.
    """
    return default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "7680k"}
    )


def sanitize_text(column: str | Column) -> Column:
    """Prepare a text column for Python tasks: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``(doc_id, text)``, so other input columns cannot collide with an operator's own columns."""
    return docs.select(
        col(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )


def build_keyed_schema(df: DataFrame, key_column: str, fields_ddl: str) -> StructType:
    """Build a schema from ``key_column``, with its original type, followed by the fields in ``fields_ddl``."""
    return StructType([df.schema[key_column], *StructType.fromDDL(fields_ddl)])


def row_key(id_column: str, text_column: str) -> Column:
    """Build a key that distinguishes rows with duplicate or null ids by their text. Sorts by id, nulls last."""
    doc_id = col(id_column)
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(text_column).alias("variant"),
    )


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is not used in any of the DataFrames."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], text_column: str
) -> DataFrame:
    """Keep the first row per key, reducing before the shuffle. Ties are broken by the remaining non-text columns."""
    rank_column = unique_column_name("rank", df)
    tiebreakers = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name not in (*keys, text_column)
    ]
    return top_per_key(
        df, keys, [*order_by, struct(*tiebreakers).cast("string")], 1, rank_column
    ).drop(rank_column)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and have Spark clean up its upstream shuffle files immediately."""
    with default_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True},
    ):
        return written(df)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    count_column: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table with one row per key, without relying on adaptive query execution.

    ``count_column`` in ``lookup_df`` gives the number of rows in ``df`` with each key. Lookup rows are replicated in
    proportion, and rows in ``df`` get their salt from a hash of the ``salt_by`` column. Only the ``MAX_HOT_KEYS`` most
    frequent keys are broadcast and salted; any other hot key holds less than ``1 / MAX_HOT_KEYS`` of the rows.
    ``lookup_df`` is read twice, so it should be materialized.
    """
    salt_column = unique_column_name("salt", df, lookup_df)
    num_salts_column = unique_column_name("salts", df, lookup_df)
    num_salts = least(
        greatest(ceil(col(count_column) / ROWS_PER_SALT), lit(1)), lit(MAX_SALTS)
    )
    hot_keys_df = (
        lookup_df.where(col(count_column) > ROWS_PER_SALT)
        .orderBy(desc(count_column), *keys)
        .limit(MAX_HOT_KEYS)
    )
    annotated_df = df.join(
        broadcast(hot_keys_df.select(*keys, num_salts.alias(num_salts_column))),
        list(keys),
        "left",
    )
    salted_df = annotated_df.withColumn(
        salt_column, pmod(xxhash64(salt_by), coalesce(num_salts_column, lit(1)))
    )
    replicated_df = lookup_df.withColumn(
        salt_column, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, salt_column], how).drop(
        salt_column, num_salts_column
    )
