"""Window functions over groups that are too large for one task.

Each group is cut into chunks by an expression that never decreases along the order, such as the second of a time.
Windows run within chunks, and only one summary row per chunk passes through a window over the whole group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    floor,
    last,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from casario.operators.skew import lookup_join


def with_nearest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    values: Mapping[str, Column],
    *,
    following: bool = False,
    chunks_per_block: int | None = None,
) -> DataFrame:
    """Add, for each of ``values``, its nearest non-null value among the earlier rows of the same group.

    With ``following``, the later rows are searched instead. A row never supplies its own value. Keys must not be null.
    Where a group can have very many chunks, ``chunks_per_block`` treats their summary rows in the same way again.
    """
    direction, outermost = (desc, min_by) if following else (asc, max_by)

    def nearest(
        value: Column | str, partition: Sequence[str], by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition).orderBy(*map(direction, by))
        return last(value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    chunk_keys = [*keys, "_chunk"]
    # The join would add this filter to one side only; with it on both, they share the work that comes before.
    chunked = rows.withColumn("_chunk", chunk).where("_chunk IS NOT NULL")
    place = struct(*order) if len(order) > 1 else col(*order)
    ends = chunked.groupBy(chunk_keys).agg(
        *[
            outermost(value, when(value.isNotNull(), place)).alias(name)
            for name, value in values.items()
        ]
    )
    if chunks_per_block:
        summaries = ends.toDF(*keys, "_step", *(f"_{name}" for name in values))
        own = {name: col(f"_{name}") for name in values}
        block = floor(col("_step") / chunks_per_block)
        found = with_nearest(
            summaries, keys, ["_step"], block, own, following=following
        )
        carried = found.select(*keys, col("_step").alias("_chunk"), *values)
    else:
        carried = ends.select(
            *chunk_keys,
            *[nearest(name, keys, ["_chunk"]).alias(name) for name in values],
        )
    filled = {
        name: coalesce(nearest(value, chunk_keys, order), name)
        for name, value in values.items()
    }
    return chunked.join(carried, chunk_keys).withColumns(filled).drop("_chunk")


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    chunk: Column,
    name: str,
    size: str,
) -> DataFrame:
    """Number the rows of each group from 1 in the column ``name``, and give the group's row count in ``size``."""
    chunk_keys = [*keys, "_chunk"]
    chunked = rows.withColumn("_chunk", chunk)
    group = Window.partitionBy(*keys)
    offsets = (
        chunked.groupBy(chunk_keys)
        .count()
        .select(
            *chunk_keys,
            (F.sum("count").over(group.orderBy("_chunk")) - col("count")).alias(name),
            F.sum("count").over(group).alias(size),
        )
    )
    within_chunk = row_number().over(Window.partitionBy(chunk_keys).orderBy(*order))
    return (
        lookup_join(chunked, offsets, chunk_keys)
        .withColumn(name, col(name) + within_chunk)
        .drop("_chunk")
    )
