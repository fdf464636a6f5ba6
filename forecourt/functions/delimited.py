r"""Strict parsing for the CSV dialect of delivered files.

Fields are comma-separated and may be double-quoted. Inside quotes, ``\"`` is a quote, ``\\`` is a
backslash and any other backslash is literal. Spark's CSV reader tolerates malformed quoting and
missing fields, so lines are validated with these strict expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Possessive quantifiers never backtrack, so matching takes linear time and constant stack space.
_FIELD = r'(?:"(?:[^"\\]++|\\.)*+"|[^",]*+)'
_WELL_QUOTED_LINE = rf"(?s)\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_AND_COMMA = rf"(?s)({_FIELD}),"
_NUMBER = r"\A *+[+-]?[0-9]++(?:\.[0-9]++)? *+\z"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted field values; null if its quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    unquoted = F.when(line.rlike(_WELL_QUOTED_LINE), F.transform(fields, _unquote))
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse and truncate a decimal string; null if it is not numeric or overflows ``data_type``."""
    return F.when(
        text.rlike(_NUMBER), F.substring_index(text, ".", 1).try_cast(data_type)
    )


def _unquote(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.regexp_replace(content, r'\\(["\\])', "$1")
    return (
        F.when(~field.startswith('"'), field)
        .when(field.contains("\\"), unescaped)
        .otherwise(content)
    )
