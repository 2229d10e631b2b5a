"""Tests for the corpus pipeline. The low-quality text and the email address in these documents are synthetic."""

import subprocess
import sys
from pathlib import Path

import numpy as np
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from casario.llm.frames import materialize
from casario.llm.queries import BYTE_TOKENIZER_FILE, resolve_tokenizer_path
from tests.brute_force import group_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_rows, values


def test_each_stage_takes_effect_and_preserves_schema(spark):
    extra_rows = [
        (20, generate_prose(20).replace(" ", "### ")),
        (21, generate_prose(21)),
        (22, generate_prose(21)),
        (23, generate_prose(21) + " More words."),
    ]
    extra_rows += [(24, f"{generate_prose(24)} Write to ana@post.example soon.")]
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS + extra_rows).withColumn(
            "n_chars", length("text")
        )
    )
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs = materialize(stage(spark, docs, "unused"))
        assert (
            docs.dtypes == input_dtypes
            and docs.where("n_chars <> length(text)").isEmpty()
        )
        doc_ids_by_stage.append(values(docs, "doc_id"))
    assert doc_ids_by_stage == [
        [None, None, -9, 7, 7, 8, 8, 21, 22, 23, 24],
        [None, -9, 8, 8, 22, 23, 24],
        [None, -9, 8, 8, 22, 24],
        [None, -9, 8, 8, 22, 24],
    ]
    segments_by_doc = group_rows(
        collect_rows(pack(spark, docs, "unused").orderBy("start")), "doc_id"
    )
    token_ids = np.frombuffer(
        b"".join(segment["ids"] for segment in segments_by_doc[24]), "<u4"
    ).tolist()
    assert (
        Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_TOKENIZER_FILE))).decode(
            token_ids[:-1]
        )
        == f"{generate_prose(24)} Write to [EMAIL] soon."
    )


def test_empty_input_returns_empty_output_and_preserves_session_config(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_runs_without_package_on_executors_and_writes_to_checkpoint_dir(
    tiny_dir, tmp_path
):
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": f"{tmp_path}/shared",
    }
    script = f"""
import sys
sys.path.insert(0, {str(Path(__file__).parents[2])!r})
import corpus_pipeline
from casario.llm import queries
from casario.llm.periodic_runs import collapse_runs
from casario.session import build_session
pieces = corpus_pipeline.run(build_session("local[2]", {settings!r}), {tiny_dir!r})
assert pieces.count() and all("/shared/" in path for path in pieces.inputFiles())
for query in (queries.document_licenses, queries.cross_entropy_scores, queries.source_divergence):
    assert query(pieces.sparkSession, {tiny_dir!r}).collect()
assert queries.document_languages(pieces.sparkSession, {tiny_dir!r}).collect()
assert collapse_runs(queries.read_corpus_table(pieces.sparkSession, {tiny_dir!r})).collect()
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, check=True, timeout=600
    )
