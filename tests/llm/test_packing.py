import zlib
from collections import Counter
from dataclasses import astuple
from itertools import accumulate, pairwise
from operator import itemgetter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casario.llm import queries
from casario.llm.packing import (
    SequenceLimits,
    Piece,
    assemble_sequences,
    fill_sequences,
    pack_conversations,
    pack_documents,
)
from casario.llm.tokens import BatchTokenizer
from tests.brute_force import group_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, table_rows, values

PATH = queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER_FILE)
SPACES = [
    *map(
        chr, (0x09, 0x0A, 0x0D, 0x1C, 0x20, 0x85, 0xA0, 0x1680, 0x2003, 0x2028, 0x3000)
    ),
    "  ",
]
FRAGMENTS = st.sampled_from(
    [*SPACES, *"'éà好1.,×", "'s", "<|endoftext|>", "the", "aaa", "яΩ"]
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(PATH))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(
    scope="module", params=[queries.BYTE_TOKENIZER_FILE, "word_bpe_49k.json"]
)
def tokenizers(request):
    tokenizer_json = queries.resolve_tokenizer_path(request.param).read_text()
    return BatchTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def example(doc_id, num_tokens, num_loss_tokens):
    return Piece(
        doc_id,
        num_tokens,
        0,
        np.zeros(num_tokens, "<u4"),
        np.arange(num_tokens) >= num_tokens - num_loss_tokens,
    )


def check_layout(pieces, limits=SequenceLimits()):
    """Assert that every sequence is contiguous and within all limits, and return the padding ratio."""
    sequences = group_rows(
        sorted(pieces, key=itemgetter("offset")), "sequence_id"
    ).values()
    for sequence in sequences:
        *offsets, length = accumulate(
            (piece["length"] for piece in sequence), initial=0
        )
        assert [piece["offset"] for piece in sequence] == offsets and all(
            piece["length"] for piece in sequence
        )
        assert np.less_equal(
            (length, len(sequence), sum(piece["loss_tokens"] for piece in sequence)),
            astuple(limits),
        ).all()
    return 1 - sum(piece["length"] for piece in pieces) / (
        limits.tokens * len(sequences)
    )


def count_placed_tokens(pieces, *keys):
    return Counter(
        (*(piece[key] for key in keys), position, token, bool(has_loss))
        for piece in pieces
        for position, (token, has_loss) in enumerate(
            zip(np.frombuffer(piece["ids"], "<u4"), piece["loss_mask"]), piece["start"]
        )
    )


@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=3), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
@settings(max_examples=400, database=None, deadline=None)
def test_per_word_tokenization_matches_reference_tokenizer(tokenizers, texts):
    ids, offsets = tokenizers[0].encode(pa.array(texts))
    expected = [
        tokenizers[1].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


def test_packs_examples_with_complementary_demands_together():
    examples = [example("prompt", 50, 5)] * 10 + [example("answer", 45, 45)] * 10
    sequences = list(
        fill_sequences(examples, SequenceLimits(tokens=100, segments=4, loss_tokens=50))
    )
    assert [sorted(piece.doc_id for piece in sequence) for sequence in sequences] == [
        ["answer", "prompt"]
    ] * 10


@pytest.mark.parametrize("max_gap", [None, 0])
@pytest.mark.parametrize(
    "limits",
    [SequenceLimits(64, 3, 64), SequenceLimits(64, 64, 10), SequenceLimits(1, 1, 1)],
)
def test_respects_all_limits_and_preserves_token_counts(limits, max_gap):
    rng = Random(0)
    examples = [
        example(n, size := rng.choice([2, 9, 30, 70]), rng.randint(0, size))
        for n in range(1_200)
    ]
    demands = [
        np.sum([piece.demand() for piece in pieces], axis=0)
        for pieces in fill_sequences(examples, limits, max_gap)
    ]
    assert np.less_equal(demands, astuple(limits)).all()
    assert np.array_equal(
        np.sum(demands, axis=0)[::2],
        np.sum([example.demand() for example in examples], axis=0)[::2],
    )


def test_edge_case_rows_and_empty_table(spark, ids_of):
    pieces = collect_rows(
        pack_documents(make_edge_case_documents(spark), PATH, end_id=1)
    )
    check_layout(pieces)
    expected = Counter(
        (doc_id, *token, True)
        for doc_id, text in EDGE_CASE_ROWS
        for token in enumerate(ids_of(text))
    )
    assert count_placed_tokens(pieces, "doc_id") == expected
    assert pack_documents(make_documents(spark, []), PATH, end_id=1).isEmpty()


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(n // 2, generate_prose(n, 5 * n)) for n in range(60)]
    assert_same_rows(
        *(
            pack_documents(
                make_documents(spark, ordered_rows).coalesce(1), PATH, end_id=1
            )
            for ordered_rows in (rows, rows[::-1])
        )
    )


def test_loss_mask_covers_only_assistant_turns_and_conversations_that_fit_are_not_split(
    spark, ids_of
):
    # Synthetic chat turns.
    turns = [
        (n // 4, n % 4, ("user", "assistant")[n % 2], generate_prose(n, 3 + n % 17))
        for n in range(200)
    ]
    turns += [
        (50, None, None, None),
        (50, 1, "assistant", "Yes."),
        (None, 0, "assistant", generate_prose(0, 900)),
    ]
    turns_df = spark.createDataFrame(
        turns[::-1] + turns[:9], "conv_id long, turn int, role string, text string"
    )
    limits = SequenceLimits(tokens=512, segments=4, loss_tokens=256)
    pieces = collect_rows(
        pack_conversations(with_conflicting_columns(turns_df), PATH, 1, limits)
    )
    check_layout(pieces, limits)
    assert all(
        piece["length"] == piece["doc_tokens"]
        for piece in pieces
        if piece["conv_id"] is not None
    )

    expected = Counter()
    for conv_id, conv_turns in group_rows(turns, 0).items():
        tokens = [
            (token, role == "assistant")
            for *_, role, text in conv_turns
            for token in ids_of(text)
        ]
        expected.update(
            (conv_id, position, *token) for position, token in enumerate(tokens)
        )
    assert count_placed_tokens(pieces, "conv_id") == expected


def test_turns_with_null_conv_id_or_turn_number_are_split_across_examples(spark):
    # Synthetic chat turns.
    turns = spark.range(900).selectExpr(
        "if(id < 300, NULL, 7) AS conv_id", "int(NULL) AS turn", "'user' AS role", "id"
    )
    pieces = pack_conversations(
        turns.withColumn("text", F.hex("id")), PATH, 1, turns_per_example=20
    )
    example_counts = (
        pieces.select("conv_id", "share").distinct().groupBy("conv_id").count()
    )
    assert values(example_counts, "conv_id", "count") == [(None, 300), (7, 30)]
    assert (
        sum(
            np.frombuffer(ids, "<u4").tolist().count(1) for ids in values(pieces, "ids")
        )
        == 900
    )
    assert pack_conversations(
        turns.withColumn("text", lit("")).limit(0), PATH, 1
    ).isEmpty()


def test_query_packs_every_conversation_within_all_limits(spark, sample_dir, ids_of):
    pieces = queries.packed_conversations(spark, sample_dir)
    expected = []
    for conv_id, turns in group_rows(
        table_rows(sample_dir, "conversations"), "conv_id"
    ).items():
        sizes = [
            (len(ids_of(turn["text"])), turn["role"] == "assistant") for turn in turns
        ]
        expected.append(
            (
                conv_id,
                sum(size for size, _ in sizes),
                sum(size * has_loss for size, has_loss in sizes),
            )
        )
    agg_exprs = (
        F.sum("length").alias("tokens"),
        F.sum("loss_tokens").alias("loss"),
        count("*").alias("segments"),
    )
    assert values(
        pieces.groupBy("conv_id").agg(*agg_exprs), "conv_id", "tokens", "loss"
    ) == sorted(expected)
    assert (
        pieces.groupBy("sequence_id")
        .agg(*agg_exprs)
        .where("tokens > 2048 OR loss > 1536 OR segments > 16")
        .isEmpty()
    )


def test_assemble_sequences_concatenates_pieces_in_order_and_right_pads(spark):
    rows = [(None, None), *((n, generate_prose(n, 7 * n)) for n in range(20))]
    pieces = pack_documents(
        make_documents(spark, rows), PATH, end_id=1, limits=SequenceLimits(256, 4, 200)
    )
    expected = []
    for sequence_id, sequence_pieces in group_rows(
        collect_rows(pieces.orderBy("offset")), "sequence_id"
    ).items():
        lengths = [piece["length"] for piece in sequence_pieces]
        ids = (
            b"".join(piece["ids"] for piece in sequence_pieces)
            + np.full(256 - sum(lengths), 50_256, "<u4").tobytes()
        )
        mask = b"\1" * sum(lengths) + b"\0" * (256 - sum(lengths))
        expected.append((sequence_id, sum(lengths), lengths, ids, mask))

    sequences = assemble_sequences(pieces.repartition(5), pad_id=50_256, tokens=256)
    assert sorted(tuple(row.values()) for row in collect_rows(sequences)) == sorted(
        expected
    )
    assert assemble_sequences(pieces.limit(0), pad_id=0).isEmpty()
    with pytest.raises(Exception, match="exceeds 100 tokens"):
        assemble_sequences(pieces, pad_id=0, tokens=100).collect()


def test_query_packs_every_token_once_with_low_padding(spark, sample_dir, ids_of):
    result = queries.packed_documents(spark, sample_dir)
    columns = "doc_id start length ids_crc32 doc_tokens sequence_id offset".split()
    assert result.dtypes[:7] == [(column, "bigint") for column in columns]
    pieces = collect_rows(result.orderBy("start"))
    assert check_layout(pieces) < 0.005
    pieces_by_doc = group_rows(pieces, "doc_id")
    for doc in table_rows(sample_dir, "documents"):
        ids = np.array(ids_of(doc["text"]), "<u4")
        position = 0
        for piece in pieces_by_doc[doc["doc_id"]]:
            checksum = zlib.crc32(ids[position : position + piece["length"]])
            assert (piece["start"], piece["doc_tokens"], piece["ids_crc32"]) == (
                position,
                len(ids),
                checksum,
            )
            position += piece["length"]
        assert position == len(ids)
