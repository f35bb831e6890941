"""Strict parsing of CSV fields, numbers and timestamps.

Spark's casts and CSV reader accept padding, `NaN`, `1e3`, partial timestamps and stray quotes. Such
values indicate a malformed source file, so these expressions return null for them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Required text format for each data type.
_TYPE_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}",
    "double": r"-?[0-9]++(?:\.[0-9]++)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# Matches a quoted field with inner quotes doubled, or an unquoted field. Possessive quantifiers make
# Java match iteratively; a backtracking pattern overflows the stack on long fields.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def parse_as(text: Column, data_type: str) -> Column:
    """Parse `text` as `data_type`, returning null unless it exactly matches the required format."""
    value = text.try_cast(data_type)
    if data_type not in _TYPE_PATTERNS:
        return value
    return F.when(text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), value)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, returning null if its quoting is malformed."""
    is_well_formed = line.rlike(
        rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"
    )
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD_PATTERN})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)
