"""String column expressions. Whitespace follows the Unicode definition throughout, so it includes no-break spaces."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_like,
    substring,
    when,
)

# The characters with the Unicode White_Space property, and the equivalent Java regex.
_UNICODE_SPACE_CODE_POINTS = (
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE_CHARS = "\t\n\v\f\r \x85\xa0" + "".join(map(chr, _UNICODE_SPACE_CODE_POINTS))
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE_CHARS))


def non_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def coalesce_or_empty(*texts: Column | str) -> Column:
    """Return the first non-null value, or an empty string if all are null."""
    return coalesce(*texts, lit(""))


def cleaned(text: Column | str) -> Column:
    """Trim whitespace and return null if the result is empty."""
    return non_empty(trim_whitespace(text))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return coalesce_or_empty(trim_whitespace(text)) == ""


def is_digits(text: Column | str) -> Column:
    """Check whether the text consists of one or more ASCII digits."""
    return regexp_like(text, lit(r"\A[0-9]++\z"))


def truncate_text(text: Column, max_chars: int, ellipsis: str = "") -> Column:
    """Truncate the text to ``max_chars`` code points, then append ``ellipsis`` if anything was removed."""
    prefix = substring(text, 1, max_chars)
    if not ellipsis:
        return prefix
    return when(length(text) > max_chars, concat(prefix, lit(ellipsis))).otherwise(text)


def literal_pattern(text: str) -> str:
    """Escape the text for use as a literal in a Java regex."""
    return "".join(char if char.isalnum() else f"\\{char}" for char in text)


def extract_group(text: Column | str, pattern: str) -> Column:
    """Return capture group 1 of the first regex match, or null if there is no match."""
    return get(regexp_extract_all(text, lit(pattern)), 0)


def extract_first_match(text: Column | str, patterns: Iterable[str]) -> Column:
    """Return capture group 1 of the first pattern that matches, or null if none does."""
    return coalesce(
        *[extract_group(text, pattern) for pattern in patterns],
        lit(None).cast("string"),
    )


def first_keyword(text: Column, keywords: Iterable[str]) -> Column:
    """Return the first entry of ``keywords`` that the text contains, or null if it contains none."""
    matches = [when(text.contains(keyword), keyword) for keyword in keywords]
    return coalesce(*matches, lit(None).cast("string"))
