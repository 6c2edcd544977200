"""Split CSV lines into fields and parse them as typed values.

Using column expressions allows files with different headers to be read in a single batch or
streaming scan, while preserving each line's field count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_DELIMITED_FIELD_PATTERN = rf"({_QUOTED_FIELD_PATTERN}|[^,]*+),"

# Accepted format for each type. Casts alone are too lenient, e.g. a bare year casts to a timestamp.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "boolean": r"(?i:true|false)",
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether all of ``text`` matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, with a fast path for lines without quotes."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_DELIMITED_FIELD_PATTERN)
    )
    unquoted = F.transform(raw_fields, _unquote)
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def quote(text: Column) -> Column:
    """Format ``text`` as a CSV field, quoting only when needed. Null becomes an empty field."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike(r'[",\r\n]'), quoted), text, F.lit(""))


def parse(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is empty, malformed or out of range."""
    if data_type == "string":
        return F.when(text != "", text)
    return F.when(
        is_full_match(text, _TYPE_PATTERNS[data_type]), text.try_cast(data_type)
    )
