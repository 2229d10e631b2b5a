import pytest
from pyspark.sql.functions import count, length, spark_partition_id

from casario.llm import queries
from casario.llm.exact_dedup import drop_exact_duplicates, mark_duplicates, md5_bytes
from casario.llm.frames import salted_join, materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    run_duckdb_query,
)
from tests.support import assert_same_rows, get_executed_plan, settings, values


def colliding_hash(content):
    return length(content) % 3


def reference_mark_duplicates(rows, choose):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = choose(
            (member_id for member_id in group_ids if member_id is not None),
            default=None,
        )
        yield {
            "doc_id": doc_id,
            "text": text,
            "keep_id": keep_id,
            "group_size": len(group_ids),
            "kept": doc_id == keep_id,
        }


@pytest.mark.parametrize(
    ("keep", "choose", "content_hash"),
    [("largest", max, md5_bytes), ("smallest", min, colliding_hash)],
)
def test_groups_edge_case_rows_by_content_despite_hash_collisions(
    spark, keep, choose, content_hash
):
    docs = make_edge_case_documents(spark)
    expected = list(reference_mark_duplicates(EDGE_CASE_ROWS, choose))
    assert_same_rows(
        mark_duplicates(docs, keep=keep, content_hash=content_hash).select(
            *expected[0]
        ),
        expected,
    )

    deduplicated = drop_exact_duplicates(docs, keep=keep, content_hash=content_hash)
    assert deduplicated.schema == docs.schema
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        {row["text"] or "": row for row in expected if row["kept"]}.values(),
    )


def test_empty_table(spark):
    assert (
        mark_duplicates(make_documents(spark, [])).isEmpty()
        and drop_exact_duplicates(make_documents(spark, [])).isEmpty()
    )


def test_query_matches_duckdb_and_uses_no_python_udfs(spark, sample_dir):
    result = queries.exact_duplicates(spark, sample_dir)
    expected = run_duckdb_query(sample_dir, queries.EXACT_DUPLICATES_SQL)
    assert (
        result.toArrow().schema.types == expected.schema.types
        and result.columns == expected.column_names
    )
    assert_same_rows(result, expected.to_pylist())
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)


def test_salted_join_spreads_hot_key_across_partitions_without_aqe(spark):
    skewed_df = spark.range(90_000).selectExpr("id", "if(id % 3 > 0, 0, id) AS key")
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        joined = salted_join(
            skewed_df,
            materialize(skewed_df.groupBy("key").count()),
            ["key"],
            "count",
            "id",
        )
        partition_sizes = values(
            joined.groupBy(spark_partition_id()).agg(count("*").alias("rows")), "rows"
        )
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 0.2 * sum(
        partition_sizes
    )
