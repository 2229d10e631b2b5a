"""Graph algorithms implemented as iterative joins. The number of iterations is logarithmic in the path length."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    size,
    struct,
    try_element_at,
    when,
)

from casario.lineage import checkpoint_df, written
from casario.operators.skew import lookup_join

BlockingFunction = Callable[[Column], Column]


def _paths_within_blocks(
    starts: DataFrame,
    edges: DataFrame,
    scope: str,
    max_nodes: int,
    blocking_fn: BlockingFunction,
) -> DataFrame:
    """Build the ``path`` from each start node and block entry node, up to the first node outside its block."""
    node = col("node")
    successor = col("successor")
    entry_nodes = edges.where(blocking_fn(node) != blocking_fn(successor)).select(
        scope, successor.alias("node")
    )
    blocks = (
        edges.unionByName(entry_nodes, allowMissingColumns=True)
        .unionByName(
            starts.select(scope, "start", col("start").alias("node")),
            allowMissingColumns=True,
        )
        .groupBy(scope, blocking_fn(node).alias("block"))
        .agg(
            map_from_entries(
                collect_list(when(successor.isNotNull(), struct(node, successor)))
            ).alias("edges"),
            collect_set(when(successor.isNull(), node)).alias("heads"),
            collect_set("start").alias("starts"),
        )
    )

    def extend_path(path: Column, _: Column) -> Column:
        next_node = try_element_at("edges", element_at(path, -1))
        return when(next_node.isNull(), path).otherwise(array_append(path, next_node))

    steps = array_repeat(lit(0), least(size("edges"), lit(max_nodes)))
    return (
        blocks.withColumn("head", explode("heads"))
        .withColumn(
            "path", aggregate(steps, array("head").cast("array<string>"), extend_path)
        )
        .withColumn("is_start", array_contains("starts", col("head")))
        .withColumn("is_open", blocking_fn(element_at("path", -1)) != col("block"))
        .select(scope, "head", "path", "is_start", "is_open")
    )


def traverse_paths(
    starts: DataFrame,
    edges: DataFrame,
    scope: str,
    max_nodes: int,
    blocking_fn: BlockingFunction,
) -> DataFrame:
    """Traverse ``edges(scope, node, successor)`` from each distinct ``starts(scope, start)``.

    Each node must have at most one outgoing edge. Returns ``(scope, start, step, node)`` with zero-based steps. A
    traversal stops at a node with no outgoing edge, before revisiting a node, or after ``max_nodes`` nodes.

    ``blocking_fn`` maps each node (a string) to a block of bounded size. Edges within a block are traversed in one
    iteration, and each further iteration doubles the number of blocks that a path spans. The result does not depend on
    ``blocking_fn``; keeping adjacent nodes in the same block only reduces the number of iterations.
    """

    def truncate_and_checkpoint(paths: DataFrame) -> DataFrame:
        distinct_nodes = array_distinct("path")
        can_extend = (
            col("is_open")
            & (size("path") < max_nodes)
            & (size("path") == size(distinct_nodes))
        )
        return checkpoint_df(
            paths.withColumns(
                {"path": F.slice(distinct_nodes, 1, max_nodes), "is_open": can_extend}
            )
        )

    paths = truncate_and_checkpoint(
        _paths_within_blocks(starts, edges, scope, max_nodes, blocking_fn)
    )
    active_paths = paths.where("is_open")
    while not active_paths.where("is_start").isEmpty():
        prefixes = active_paths.drop("is_open").withColumn(
            "last", element_at("path", -1)
        )
        suffixes = paths.selectExpr(
            scope, "head AS last", "slice(path, 2, size(path)) AS rest", "is_open"
        )
        joined = lookup_join(prefixes, suffixes, [scope, "last"]).withColumn(
            "path", concat("path", "rest")
        )
        extended_paths = truncate_and_checkpoint(joined.select(paths.columns))
        paths, active_paths = paths.where("NOT is_open").union(
            extended_paths
        ), extended_paths.where("is_open")
    return paths.where("is_start").selectExpr(
        scope, "head AS start", "posexplode(path) AS (step, node)"
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root, depth)`` for every non-root node of the forest ``edges(node, parent)``.

    Uses pointer jumping: each iteration doubles the length of the paths that may not have reached their root yet.
    """
    paths = active_paths = edges.selectExpr("node", "parent AS root", "1 AS depth")
    path_length = 1
    while not active_paths.isEmpty():
        suffixes = paths.selectExpr("node AS root", "root AS beyond", "depth AS extra")
        joined = lookup_join(active_paths, suffixes, ["root"], "left")
        extended_paths = written(
            joined.selectExpr(
                "node", "nvl(beyond, root) AS root", "depth + nvl(extra, 0) AS depth"
            )
        )
        paths = paths.where(col("depth") < path_length).union(extended_paths)
        path_length *= 2
        active_paths = extended_paths.where(col("depth") == path_length)
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected graph ``edges(a, b)`` with the minimum node of its connected component.

    Returns ``(node, component)`` for all nodes except each component's minimum. Each iteration links every node to its
    smallest neighbour, if smaller than itself, and contracts the resulting trees into their roots. Every two iterations
    at least halve the number of remaining nodes.
    """

    def replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
        joined = lookup_join(
            df, roots.select(col("node").alias(column), "root"), [column], "left"
        )
        return joined.withColumn(column, coalesce("root", column)).drop("root")

    def canonicalize_edges(pairs: DataFrame) -> DataFrame:
        without_self_loops = pairs.where(col("a") != col("b"))
        return written(
            without_self_loops.select(
                greatest("a", "b").alias("a"), least("a", "b").alias("b")
            ).distinct()
        )

    edges = canonicalize_edges(edges)
    labels = edges.toDF("node", "component").limit(0)
    while not edges.isEmpty():
        roots = find_roots(
            checkpoint_df(
                edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("parent"))
            )
        )
        labels = replace_with_roots(labels, "component", roots).union(
            roots.select("node", "root")
        )
        edges = canonicalize_edges(
            replace_with_roots(replace_with_roots(edges, "a", roots), "b", roots)
        )
    return labels
