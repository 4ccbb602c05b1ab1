"""Column expressions for splitting a CSV line into fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_AND_COMMA = rf"({_QUOTED}|[^,]*+),"


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    unquoted = replace(inner, lit('""'), lit('"'))
    return when(field.rlike(rf"\A{_QUOTED}\z"), unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into an array of untrimmed string fields, using RFC 4180 quoting.

    Unlike ``from_csv``, this distinguishes empty fields from missing ones and preserves the field
    count. A field with malformed quoting is kept verbatim, up to the next comma.
    """
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )
