"""Reference implementations of the corpus operators, written for clarity rather than speed."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = words((text or "").translate(ASCII_LOWER))
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, 1))
        if tokens
    )


def find_similar_pairs(
    sets: list[frozenset], threshold: float = 0.75
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair of sets that meets the threshold, keyed by their indices."""
    inverted_index = defaultdict(list)
    exact_threshold = Fraction(str(threshold))
    for position, members in enumerate(sets):
        for member in members:
            inverted_index[member].append(position)
    overlaps = Counter()
    for positions, count in Counter(map(tuple, inverted_index.values())).items():
        overlaps.update(dict.fromkeys(combinations(positions, 2), count))
    unions = {
        (a, b): len(sets[a]) + len(sets[b]) - overlap
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: overlaps[pair] / union
        for pair, union in unions.items()
        if overlaps[pair] * exact_threshold.denominator
        >= union * exact_threshold.numerator
    }


def similarity_groups(
    rows: list[tuple], threshold: float = 0.75, width: int = 5
) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text in rows]
    clusters = [{position} for position in range(len(rows))]
    for a, b in find_similar_pairs(shingle_sets, threshold):
        if clusters[a] is not clusters[b]:
            merged = clusters[a] | clusters[b]
            for position in merged:
                clusters[position] = merged
    min_ids = [
        min((rows[i][0] for i in cluster if rows[i][0] is not None), default=None)
        for cluster in clusters
    ]
    return [
        (doc_id, len(members), min_id)
        for (doc_id, _), members, min_id in zip(rows, shingle_sets, min_ids)
    ]


def base_signals(text: str | None) -> dict:
    tokens = words(text)
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 10
        or 100 * len(repeated_positions) > 20 * len(tokens),
    }


def pattern_spans(text: str | None) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(char) for char in match if char.isdigit()]

    def luhn_checksum(match: str) -> int:
        return (
            sum(
                int(char)
                for i, digit in enumerate(extract_digits(match)[::-1])
                for char in str(digit * (1 + i % 2))
            )
            % 10
        )

    detectors = (
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and luhn_checksum(match) == 0,
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    )
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in detectors
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def match_url_rule(
    url: str | None, rules: dict[str, str]
) -> tuple[str, str, str | None]:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.translate(ASCII_LOWER)

    def matches_url(rule: str) -> bool:
        domain = rule.split("/")[0]
        return (host == domain or host.endswith("." + domain)) and path.startswith(
            rule[len(domain) :]
        )

    return host, path, max(filter(matches_url, rules), key=len, default=None)


def periodic_runs(
    sequence: list[str], min_length: int = 12
) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for each periodic run by comparing the sequence with itself at every lag."""
    ids = np.unique(np.array(sequence, object), return_inverse=True)[1]
    min_periods = {}
    for lag in range(1, len(ids) // 2 + 1):
        bounds = np.flatnonzero(
            np.diff(ids[lag:] == ids[:-lag], prepend=False, append=False)
        ).reshape(-1, 2)
        for start, stop in bounds[
            bounds[:, 1] - bounds[:, 0] + lag >= max(min_length, 2 * lag)
        ].tolist():
            min_periods.setdefault((start, stop + lag - start), lag)
    return sorted(
        ((*span, lag) for span, lag in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repeated_runs(
    sequence: list[str], runs: list[tuple[int, int, int]]
) -> list[str]:
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(sequence) if i not in dropped_positions]
