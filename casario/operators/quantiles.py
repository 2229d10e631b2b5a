"""Exact quantiles for groups of any size.

Spark's ``percentile`` buffers all distinct values of a group in the memory of one task, so it is used only for groups
with a small row count. For larger groups, a histogram with narrow logarithmic bins locates the bins that contain the
target ranks, and only the distinct values in those bins are sorted.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    log1p,
    percentile,
    posexplode,
    signum,
    when,
)

from casario.lineage import checkpoint_df, written
from casario.operators.skew import lookup_join

SMALL_GROUP_ROWS = 20_000

# Bins are about 0.4% wide, so a group has at most 7,100 bins for values from 0 to 10^12.
_BINS_PER_LOG_UNIT = 256


class Quantile(NamedTuple):
    """The value at position ``p * (n - 1)`` among the sorted non-null values of a column, interpolated linearly."""

    column: str
    p: float = 0.5


def _bin_covers_quantile(p: float) -> Column:
    """Check whether the rank range ``[_start, _stop)`` contains the floor or ceiling of the quantile's position."""
    position = (col("_total") - 1) * p
    return (ceil(position) >= col("_start")) & (floor(position) < col("_stop"))


def _quantiles_by_histogram(
    rows: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    columns = sorted({quantile.column for quantile in quantiles.values()})
    bin_keys = [*keys, "_column", "_bin"]
    value = col("_value")
    numeric_values = array(*[col(column).cast("double") for column in columns])
    binned = (
        rows.select(*keys, posexplode(numeric_values).alias("_column", "_value"))
        .where(value.isNotNull())
        .withColumn(
            "_bin", floor(signum(value) * log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
        )
    )
    histogram_window = Window.partitionBy(*keys, "_column")
    target_bins = written(
        binned.groupBy(bin_keys)
        .agg(count("*").alias("_size"))
        .withColumn("_stop", F.sum("_size").over(histogram_window.orderBy("_bin")))
        .withColumns(
            {
                "_start": col("_stop") - col("_size"),
                "_total": F.sum("_size").over(histogram_window),
            }
        )
        .where(
            array_contains(
                array(
                    *[
                        _bin_covers_quantile(quantile.p)
                        for quantile in quantiles.values()
                    ]
                ),
                True,
            )
        )
    )
    ranked = (
        lookup_join(binned, target_bins, bin_keys)
        .groupBy(*bin_keys, "_start", "_total", value)
        .agg(count("*").alias("_size"))
        .withColumn(
            "_stop",
            col("_start")
            + F.sum("_size").over(Window.partitionBy(bin_keys).orderBy(value)),
        )
        .withColumn("_start", col("_stop") - col("_size"))
    )

    def interpolate(column: str, p: float) -> Column:
        is_neighbour = (col("_column") == columns.index(column)) & _bin_covers_quantile(
            p
        )
        neighbour = when(is_neighbour, value)
        fraction = F.max(when(is_neighbour, (col("_total") - 1) * p % 1))
        return F.min(neighbour) + (F.max(neighbour) - F.min(neighbour)) * fraction

    return ranked.groupBy(*keys).agg(
        *[interpolate(*quantile).alias(name) for name, quantile in quantiles.items()]
    )


def aggregate(
    rows: DataFrame, keys: Sequence[str], **measures: Column | Quantile
) -> DataFrame:
    """Group by ``keys`` and compute both standard aggregates and exact quantiles, in the order given.

    The input is checkpointed, so pass only the columns that are needed.
    """
    quantiles = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, Quantile)
    }

    def aggregate_groups(df: DataFrame, is_small: Column) -> DataFrame:
        percentile_exprs = {
            name: percentile(when(is_small, col(column)), p)
            for name, (column, p) in quantiles.items()
        }
        return df.groupBy(*keys).agg(
            *[
                measure.alias(name)
                for name, measure in (measures | percentile_exprs).items()
            ]
        )

    rows = checkpoint_df(rows)
    large_groups = (
        rows.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .where(col("_rows") > SMALL_GROUP_ROWS)
    )
    if large_groups.isEmpty():
        return aggregate_groups(rows, lit(True))

    flagged = lookup_join(rows, written(large_groups), keys, "left")
    is_small = col("_rows").isNull()
    large_group_quantiles = _quantiles_by_histogram(
        flagged.where(~is_small), keys, {f"_{name}": q for name, q in quantiles.items()}
    )
    combined = lookup_join(
        aggregate_groups(flagged, is_small), large_group_quantiles, keys, "left"
    )
    return combined.withColumns(
        {name: coalesce(name, f"_{name}") for name in quantiles}
    ).select(*keys, *measures)
