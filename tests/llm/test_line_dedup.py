import time
from collections import defaultdict
from itertools import filterfalse, pairwise
from random import Random

import pytest
import xxhash

from casario.llm import queries
from casario.llm.line_dedup import remove_repeated_chunks
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    table_rows,
    values,
)


def chunk_ranges(lines, window, min_lines):
    non_blank = [line_no for line_no, line in enumerate(lines) if line.strip(" \t\r")]
    hashes = [0] * window + [
        xxhash.xxh64_intdigest(lines[line_no].encode(), 42) for line_no in non_blank
    ]
    rolling_hashes = []
    for end in range(window, len(hashes)):
        window_hash = 0
        for line_hash in hashes[end : end - window : -1]:
            window_hash = ((window_hash << 1 | window_hash >> 63) % 2**64) ^ line_hash
        rolling_hashes.append(window_hash - 2**64 * (window_hash >> 63))
    cut_points = [
        pos + 1
        for pos in range(min_lines - 1, len(non_blank) - min_lines)
        if all(
            rolling_hashes[pos] < rolling_hashes[neighbor]
            for neighbor in range(pos - min_lines + 1, pos + min_lines)
            if neighbor != pos
        )
    ]
    boundaries = [0, *cut_points, len(non_blank)] if len(non_blank) >= min_lines else []
    return [non_blank[start:stop] for start, stop in pairwise(boundaries)]


def find_duplicate_ranges(lines_by_doc, get_spans, keep_first):
    """Return each document's duplicated line ranges, excluding first occurrences if `keep_first` is set."""
    occurrences_by_content = defaultdict(list)
    duplicate_ranges = defaultdict(list)
    for doc_id, lines in lines_by_doc.items():
        for line_numbers in get_spans(doc_id, lines):
            occurrences_by_content[
                tuple(lines[line_no] for line_no in line_numbers)
            ].append((doc_id, line_numbers))
    for occurrences in occurrences_by_content.values():
        for doc_id, line_numbers in (
            occurrences[1:] if keep_first or len(occurrences) == 1 else occurrences
        ):
            duplicate_ranges[doc_id].append(
                range(line_numbers[0], line_numbers[-1] + 1)
            )
    return duplicate_ranges


def reference_line_dedup(rows, window=2, min_lines=2, keep_first=True):
    def get_chunks(_, lines):
        return chunk_ranges(lines, window, min_lines)

    def get_remaining_runs(doc_id, lines):
        non_blank = [
            line_no for line_no, line in enumerate(lines) if line.strip(" \t\r")
        ]
        runs = [
            non_blank[start : start + min_lines]
            for start in range(len(non_blank) - min_lines + 1)
        ]
        runs += [
            [line_no] for line_no in non_blank if len(plain.words(lines[line_no])) > 50
        ]
        return filterfalse(set().union(*duplicate_chunks[doc_id]).issuperset, runs)

    lines_by_doc = {
        doc_id: text.split("\n") if text else [] for doc_id, text in sorted(rows)
    }
    duplicate_chunks = find_duplicate_ranges(lines_by_doc, get_chunks, True)
    removed_chunks = find_duplicate_ranges(lines_by_doc, get_chunks, keep_first)
    removed_runs = find_duplicate_ranges(lines_by_doc, get_remaining_runs, keep_first)
    for doc_id, lines in lines_by_doc.items():
        chunk_lines = set().union(*removed_chunks[doc_id])
        removed_lines = chunk_lines.union(*removed_runs[doc_id])
        yield {
            "doc_id": doc_id,
            "text": "\n".join(
                line
                for line_no, line in enumerate(lines)
                if line_no not in removed_lines
            ),
            "n_lines": len(lines),
            "n_removed_lines": len(removed_lines),
            "n_removed_chunks": len(removed_chunks[doc_id]),
            "n_chunk_lines": len(chunk_lines),
            "n_run_lines": len(removed_lines - chunk_lines),
        }


@pytest.mark.parametrize(
    "options", [{}, {"window": 3, "min_lines": 3, "keep_first": False}]
)
def test_matches_brute_force(spark, options):
    rng = Random(0)
    lines = ["a", "b", "é", "A", "a ", "", " \r"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(30)))) for n in range(300)]
    assert_same_rows(
        remove_repeated_chunks(make_documents(spark, rows), **options),
        reference_line_dedup(rows, **options),
    )


def test_removes_duplicate_passage_at_any_offset_but_keeps_single_duplicate_line(spark):
    passage = generate_prose(0, 40 * 20)
    footer = "The same last line."
    rows = [
        (
            n,
            f"{generate_prose(n, 20 * n)}\n{passage}\n{generate_prose(100 + n, 60)}\n{footer}",
        )
        for n in range(1, 9)
    ]
    first, *others = collect_rows(
        remove_repeated_chunks(make_documents(spark, rows)).orderBy("doc_id")
    )
    assert first["text"] == rows[0][1]
    for row in others:
        assert row["n_removed_lines"] == 40 and row["n_chunk_lines"] > 30
        assert row["text"].startswith(
            generate_prose(row["doc_id"], 20 * row["doc_id"])
        ) and row["text"].endswith(footer)


@pytest.mark.parametrize("keep_first", [True, False])
def test_fully_removes_short_duplicate_passages_at_every_offset(spark, keep_first):
    rows, expected = [], []
    for num_lines in range(1, 7):
        words_per_line = 50 // num_lines + 1
        passage = generate_prose(num_lines, num_lines * words_per_line, words_per_line)
        for offset in range(7):
            unique_lines = generate_prose(100 + len(rows)).split("\n")
            text = "\n".join([*unique_lines[:offset], passage, *unique_lines[offset:]])
            expected.append(
                {
                    "doc_id": len(rows),
                    "text": (
                        text if keep_first and not offset else "\n".join(unique_lines)
                    ),
                }
            )
            rows.append((len(rows), text))
    result = remove_repeated_chunks(make_documents(spark, rows), keep_first=keep_first)
    assert_same_rows(result.select("doc_id", "text"), expected)


def test_removes_single_duplicate_line_only_above_fifty_words(spark):
    rows = list(
        enumerate(
            f" {generate_prose(num_words, num_words, num_words)} "
            for num_words in (50, 50, 51, 51)
        )
    )
    assert values(
        remove_repeated_chunks(make_documents(spark, rows)).where(
            "n_removed_lines > 0"
        ),
        "doc_id",
    ) == [3]


def test_edge_case_rows_and_empty_table(spark):
    duplicate_rows = [(8, generate_prose(1)), (None, generate_prose(2))]
    expected = [
        {"doc_id": row[0], "text": "" if row in duplicate_rows else row[1]}
        for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        remove_repeated_chunks(make_edge_case_documents(spark)).select(
            "doc_id", "text"
        ),
        expected,
    )
    assert remove_repeated_chunks(make_documents(spark, [])).isEmpty()


def test_deduplicates_text_with_many_lines_in_linear_time(spark):
    text = "\n".join(map(str, range(100_000)))
    start_time = time.perf_counter()
    assert values(
        remove_repeated_chunks(make_documents(spark, [(1, text), (2, text)])), "text"
    ) == ["", text]
    assert time.perf_counter() - start_time < 60


def test_query_matches_brute_force_and_uses_no_python_udfs(spark, sample_dir):
    result = queries.repeated_line_chunks(spark, sample_dir)
    assert_same_rows(
        result,
        reference_line_dedup(
            (doc["doc_id"], doc["text"]) for doc in table_rows(sample_dir, "documents")
        ),
    )
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)
