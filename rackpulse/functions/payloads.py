"""JSON payload expressions.

Nearly all payloads are simple: exactly the expected keys, in order, with no escapes. A fast path
extracts their values as substrings in about half the time of a full parse. All other payloads are
parsed into a variant, which distinguishes a missing key from a null value and the string "12" from
the number 12.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    lit,
    ltrim,
    regexp_replace,
    schema_of_variant,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_JSON_WHITESPACE = " \t\r\n"
_END_KEY = "_end_of_payload"

_UNESCAPED_STRING = r'"[^"\\\x00-\x1f]*+"'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?+\d++)?+"

# Match everything through the next nested object, which may contain up to eight more levels.
_NO_BRACES = r'[^{}"]++|"(?:[^"\\]++|\\.)*+"'
_NESTED_OBJECT = rf"\{{(?:{_NO_BRACES}|" * 8 + rf"\{{(?:{_NO_BRACES}" + r")*+\}" * 9
_UP_TO_NESTED_OBJECT = rf"\G((?:\A\s*+\{{|{_NO_BRACES})*+){_NESTED_OBJECT}"


def is_simple_payload(
    payload: Column, string_keys: Sequence[str], number_keys: Sequence[str]
) -> Column:
    """Check for an object with exactly these string keys, then number keys; null for null input."""
    members = [f'"{key}": ?+{_UNESCAPED_STRING}' for key in string_keys]
    members += [f'"{key}": ?+{_NUMBER}' for key in number_keys]
    return payload.rlike(r"\A\{" + ", ?+".join(members) + r"\}\z")


def extract_simple_string(payload: Column, position: int) -> Column:
    """Extract the string value at a 1-based position in a simple payload.

    Each string key-value pair contains exactly four quote characters.
    """
    return substring_index(substring_index(payload, '"', 4 * position), '"', -1)


def extract_simple_number(payload: Column, key: str) -> Column:
    """Extract a key's numeric value from a simple payload."""
    member = substring_index(substring_index(payload, f'"{key}":', -1), ",", 1)
    return substring_index(member, "}", 1).try_cast("double")


def _wrap_with_end_marker(text: Column, payload: Column) -> Column:
    """Wrap the text in a JSON array with an end marker whose payload hash prevents spoofing."""
    end_marker = concat(
        lit(f',{{"{_END_KEY}":'), xxhash64(payload).cast("string"), lit("}]")
    )
    return concat(lit("["), text, end_marker)


def _deduplicate_keys(payload: Column, keys: Iterable[str]) -> Column:
    """Re-serialize the payload and end marker with the last value per key; null if malformed.

    Nested objects are emptied because they may also have duplicate keys and are never read.
    """

    def parse(text: Column, field_names: Iterable[str]) -> Column:
        fields = ", ".join(f"`{name}` variant" for name in (*field_names, _END_KEY))
        record = concat(
            lit('{"objects":'), _wrap_with_end_marker(text, payload), lit("}")
        )
        return from_json(
            record, f"objects array<struct<{fields}>>, damaged string", _STRICT_JSON
        )

    pruned = parse(regexp_replace(payload, _UP_TO_NESTED_OBJECT, "$1{}"), keys)
    return when(parse(payload, ())["damaged"].isNull(), to_json(pruned["objects"]))


def parse_payload(payload: Column, keys: Iterable[str]) -> Column:
    """Parse a payload into a variant from which this module's accessors can read ``keys``.

    Spark ignores trailing content after the first JSON value, so the payload is parsed as the
    first element of an array with a known end marker. Variants cannot hold duplicate keys, so the
    rare payload that has them falls back to a parser that keeps the last value.
    """
    candidates = _wrap_with_end_marker(payload, payload), _deduplicate_keys(
        payload, keys
    )
    return when(
        ltrim(payload, lit(_JSON_WHITESPACE)).startswith("{"),
        coalesce(*map(try_parse_json, candidates)),
    )


def is_json_object(parsed: Column, payload: Column) -> Column:
    """Return whether the payload is exactly one JSON object; never null."""
    return try_variant_get(parsed, f"$[1].{_END_KEY}", "bigint").eqNullSafe(
        xxhash64(payload)
    )


def _get_json_value(parsed: Column, key: str, target_type: str) -> Column:
    return try_variant_get(parsed, f"$[0].{key}", target_type)


def json_type(parsed: Column, key: str) -> Column:
    """Return a top-level key's type (e.g. STRING, or VOID for JSON null); SQL null if missing."""
    return schema_of_variant(_get_json_value(parsed, key, "variant"))


def json_text(parsed: Column, key: str) -> Column:
    """Return a top-level key's value if it is a JSON string, otherwise null."""
    return when(
        json_type(parsed, key) == "STRING", _get_json_value(parsed, key, "string")
    )


def json_number(parsed: Column, key: str) -> Column:
    """Return a top-level key's value as a double if it is a JSON number, otherwise null."""
    return when(
        ~json_type(parsed, key).isin("STRING", "BOOLEAN"),
        _get_json_value(parsed, key, "double"),
    )
