"""Test the shuffle plans used only for very large corpora by forcing them on small inputs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from casario.llm import exchange
from casario.llm.lm_scoring import fit_models, score_texts
from casario.llm.shingles import compute_shingle_set_stats, find_shared_shingles
from casario.llm.tally import DistributedCounter, decode_replies
from tests.llm.corpus import make_documents, generate_prose
from tests.support import get_executed_plan, collect_rows

ROWS = [
    (
        n,
        f"{generate_prose(n % 7, 60)} {generate_prose(n % 11, 30)} {generate_prose(100 + n, 5)}",
    )
    for n in range(90)
] + [(90, None)]


@pytest.fixture
def narrow(monkeypatch):
    def force_two_stage_shuffle():
        monkeypatch.setattr(exchange, "MAX_FAN_OUT", 3)
        monkeypatch.setattr(exchange, "MAX_TASKS", 4)

    return force_two_stage_shuffle


def test_two_stage_shuffle_routes_values_to_their_buckets_in_packed_rows(spark, narrow):
    narrow()
    numbers = np.random.default_rng(0).integers(-(2**63), 2**63, (200, 30))
    num_buckets = exchange.choose_bucket_count(spark, numbers.size, per_bucket=210)
    batches = [
        exchange.pack_by_bucket(
            batch, exchange.first_stage_bucket_count(num_buckets), numbers=batch
        )
        for batch in numbers
    ]
    packed_df = spark.createDataFrame(pa.Table.from_batches(batches))
    rows = collect_rows(
        exchange.rebucket(packed_df, num_buckets, lambda columns: columns["numbers"])
    )

    assignments = [
        (number, row["bucket"])
        for row in rows
        for number in np.frombuffer(row["numbers"], np.int64).tolist()
    ]
    assert sorted(assignments) == sorted(
        (number, number % num_buckets) for number in numbers.ravel().tolist()
    )
    assert num_buckets == 30 and len(rows) <= numbers.size / 20


@pytest.mark.parametrize("hops", [1, 2])
def test_each_sender_receives_global_totals_for_its_keys(spark, narrow, hops):
    if hops == 2:
        narrow()
    rng = np.random.default_rng(0)
    counter = DistributedCounter(key_bits=10, buckets=30)
    keys = [np.unique(rng.integers(0, 1_024, 200)) for _ in range(40)]
    counts = [rng.integers(0, 2**40, (2, len(sender_keys))) for sender_keys in keys]
    totals = np.zeros((2, 1_024), np.int64)
    for sender_keys, sender_counts in zip(keys, counts):
        totals[:, sender_keys] += sender_counts
    requests = pa.Table.from_batches(map(counter.packer(), range(40), keys, counts))
    replies = counter.replies(spark.createDataFrame(requests)).toArrow()
    assert len(requests) == len(replies) <= 40 * exchange.first_stage_bucket_count(30)
    for sender, sender_keys in enumerate(keys):
        assert (
            decode_replies(replies.filter(pc.field("sender") == sender))
            == totals[:, sender_keys]
        ).all()


def test_shared_shingles_match_for_one_and_two_stage_shuffles(spark, narrow):
    texts = make_documents(spark, ROWS).selectExpr(
        "doc_id AS row", "nvl(text, '') AS text"
    )
    set_stats = compute_shingle_set_stats(texts, 5)
    one_stage = find_shared_shingles(texts, set_stats, 5)
    narrow()
    two_stage = find_shared_shingles(texts, set_stats, 5)
    assert "FlatMapGroupsInArrow" in get_executed_plan(
        two_stage
    ) and "FlatMapGroupsInArrow" not in get_executed_plan(one_stage)
    expected = collect_rows(one_stage.orderBy("set_id"))
    assert len(expected) == 90 and collect_rows(two_stage.orderBy("set_id")) == expected


def test_scores_match_for_one_and_two_stage_shuffles(spark, narrow):
    docs = make_documents(spark, ROWS)

    def compute_scores():
        return collect_rows(
            score_texts(docs, fit_models(docs.where("doc_id < 40"), docs)).orderBy(
                "doc_id"
            )
        )

    one_stage_scores = compute_scores()
    narrow()
    assert compute_scores() == one_stage_scores
