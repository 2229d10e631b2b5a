"""Column expressions for parsing CSV text stored in a column.

Spark's CSV reader requires a fixed column count per scan and cannot distinguish a missing field from an empty one.
Archives with schema drift need both variable widths and that distinction, so these expressions split the text
themselves. All regex quantifiers are possessive, so matching takes linear time and cannot overflow the stack on long
values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'


def split_csv_records(content: Column | str) -> Column:
    """Split file content into an array of records, skipping blank lines. An unclosed quote extends to end of file."""
    records = regexp_extract_all(
        content, lit(rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"), 1
    )
    return array_remove(records, "")


def split_csv_fields(record: Column | str) -> Column:
    """Split a record into an array of raw fields, preserving their quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def csv_value(field: Column) -> Column:
    """Return a field's value with outer quotes removed and doubled quotes unescaped, or null if it is empty."""
    quoted_pattern = rf'(?s)\A"({_QUOTED_CONTENT})"?+(.*)'
    unescaped = replace(regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"'))
    return (
        when(field.isin("", '"', '""'), None)
        .when(
            field.startswith('"'),
            concat(unescaped, regexp_extract(field, quoted_pattern, 2)),
        )
        .otherwise(field)
    )
