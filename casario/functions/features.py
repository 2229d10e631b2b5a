"""Extract listing features from free text. Matching ignores word boundaries, so "penthouse" counts as a house."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array_compact, get, transform, when

from casario.functions.text import (
    WHITESPACE_PATTERN,
    extract_group,
    extract_first_match,
    first_keyword,
    literal_pattern,
)
from casario.site import Vocabulary

# Makes \s match Unicode whitespace, and prevents matches from starting mid-number so long numbers take linear time.
_COUNT_PREFIX = r"(?U)(?![0-9](?<=[0-9]{2}))"


def extract_room_count(text: Column, patterns: Iterable[str]) -> Column:
    """Extract the number captured by the first matching pattern, or null if none matches or it overflows an int."""
    return extract_first_match(
        text, [_COUNT_PREFIX + pattern for pattern in patterns]
    ).try_cast("int")


def completion_year(text: Column, min_year: int, max_year: int) -> Column:
    """Extract the first four consecutive digits as a year, or null if out of range. Later digits are ignored."""
    year = extract_group(text, "([0-9]{4})").cast("int")
    return when(year.between(min_year, max_year), year)


def build_feature_columns(text: Column, vocabulary: Vocabulary) -> dict[str, Column]:
    """Build all feature expressions for lowercased feature text, keyed by column name."""
    return {
        "bedrooms": extract_room_count(text, vocabulary.bedrooms),
        "bathrooms": extract_room_count(text, vocabulary.bathrooms),
        "property_type_detail": first_keyword(text, vocabulary.dwelling_types),
        "completion_year": completion_year(text, *vocabulary.completion_years),
        "status": first_keyword(text, vocabulary.conditions),
    }


def extract_energy_grade(text: Column, vocabulary: Vocabulary) -> Column:
    """Extract the letter and optional sign after the first matching energy label. Labels ignore case; grades keep it."""
    labels = map(literal_pattern, vocabulary.energy_labels)
    # Matching the colon first and using a lookbehind is several times faster than trying each label at every position.
    return extract_first_match(
        text,
        [
            f":(?<=(?iu:{label}):){WHITESPACE_PATTERN}*+([A-Za-z][+-]?)"
            for label in labels
        ],
    )


def first_energy_grade(texts: Column, vocabulary: Vocabulary) -> Column:
    """Return the first energy grade found in an array of texts."""
    return get(
        array_compact(
            transform(texts, lambda text: extract_energy_grade(text, vocabulary))
        ),
        0,
    )
