"""Parse raw listing text into typed values. Malformed input returns null and never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    find_in_set,
    lit,
    regexp_extract,
    substring_index,
    translate,
    when,
)

from casario.functions.text import (
    WHITESPACE_PATTERN,
    extract_group,
    cleaned,
    literal_pattern,
)

MONTHS = "January February March April May June July August September October November December".split()
THOUSANDS_SEPARATORS = ",. \xa0"

_NUMBER = f"[0-9]{{1,3}}(?:[{THOUSANDS_SEPARATORS}][0-9]{{3}}){{1,3}}|[0-9]{{1,12}}"
_NONZERO_LOOKAHEAD = f"(?=[0{THOUSANDS_SEPARATORS}]*+[1-9])"
_UPDATE_NOTE = rf"\AListing updated on ([0-9]{{1,2}}) (?:{'|'.join(MONTHS)})\z"


def _parse_amount(text: Column | str, unit: str) -> Column:
    number = extract_group(
        text,
        rf"\A{WHITESPACE_PATTERN}*+{_NONZERO_LOOKAHEAD}({_NUMBER}){WHITESPACE_PATTERN}*+{literal_pattern(unit)}",
    )
    return translate(number, THOUSANDS_SEPARATORS, "").cast("long")


def price_eur(price: Column | str) -> Column:
    """The whole, positive number of euros that starts the text, as in ``291,000 €`` or ``1.010 €/month``."""
    return _parse_amount(price, "€")


def area_m2(area: Column | str) -> Column:
    """Parse a leading positive integer area in square metres, as in ``1,400 m² built``."""
    return _parse_amount(area, "m²")


def after_last_comma(text: Column | str) -> Column:
    """Return the cleaned text after the last comma, or the whole cleaned text if there is no comma."""
    return cleaned(substring_index(text, ",", -1))


def before_last_comma(text: Column | str) -> Column:
    """Return the cleaned text before the last comma, or null if there is no comma."""
    return cleaned(regexp_extract(text, r"(?s)\A(.*),", 1))


def parse_update_day(note: Column | str) -> Column:
    """The day of the month in a note such as ``Listing updated on 3 May``."""
    return extract_group(note, _UPDATE_NOTE).cast("int")


def parse_update_month(note: Column | str) -> Column:
    """Parse the note's trailing English month name into a month number, or 0 if it is not recognized."""
    return find_in_set(substring_index(note, " ", -1), lit(",".join(MONTHS)))


def infer_latest_date(month: Column, day: Column, not_after: Column) -> Column:
    """Return the latest date with this month and day on or before ``not_after``, or null if no such date exists."""
    occurred_this_year = month * 100 + day <= F.month(not_after) * 100 + dayofmonth(
        not_after
    )
    year = F.year(not_after) - when(occurred_this_year, 0).otherwise(1)
    leap_candidate = year - year % 4
    leap_year = leap_candidate - when(
        (leap_candidate % 100 == 0) & (leap_candidate % 400 != 0), 4
    ).otherwise(0)
    year = when((month == 2) & (day == 29), leap_year).otherwise(year)
    return concat(year, lit("-"), month, lit("-"), day).try_cast("date")
