"""Strict JSON parsing.

``from_json`` alone does not reliably detect malformed input: it ignores text after the first value,
returns partial results for a truncated body, and accepts an object as a single-element array.
Here a body is *valid* only if it is exactly one well-formed value of the expected top-level type.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    struct,
    transform,
    when,
)

_MAX_INT_STRING = str(2**31 - 1)
# The key is random so that input cannot forge the sentinel elements wrapped around it.
_WRAPPER_KEY = f"frame_{secrets.token_hex(8)}"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damaged",
    "maxNestingDepth": _MAX_INT_STRING,
    "maxStringLen": _MAX_INT_STRING,
}


def parse_strict(body: Column, schema: str) -> Column:
    """Parse a body that is exactly one JSON object matching a struct or string map schema; otherwise return null."""
    # The sentinels end up as the first and third array elements only if the body is a single well-formed value.
    sentinel = f'{{"{_WRAPPER_KEY}":""}}'
    envelope = concat(lit(f'{{"values":[{sentinel},'), body, lit(f",{sentinel}]}}"))
    is_struct = schema.startswith("struct<")
    fields = schema.removeprefix("struct<").removesuffix(">") if is_struct else ""
    element_schema = (
        f"struct<{', '.join(filter(None, [fields, f'{_WRAPPER_KEY}: string']))}>"
        if is_struct
        else schema
    )
    parsed = from_json(
        envelope, f"values array<{element_schema}>, _damaged string", _JSON_OPTIONS
    )

    def extract_payload(record: Column) -> Column:
        values = record["values"]
        has_sentinels = (
            get(values, 0)[_WRAPPER_KEY].isNotNull()
            & get(values, 2)[_WRAPPER_KEY].isNotNull()
        )
        payload = get(values, 1).dropFields(_WRAPPER_KEY) if fields else get(values, 1)
        return when(record["_damaged"].isNull() & has_sentinels, payload)

    return transform(array(parsed), extract_payload)[0]


def parse_fields(text: Column, schema: str) -> Column:
    """Parse JSON that is known to be well formed. Fields with a type mismatch become null."""
    return from_json(text, schema, _JSON_OPTIONS)


def parse_elements(json_strings: Column, schema: str) -> Column:
    """Parse each JSON string in an array separately. Non-object elements become null."""
    return transform(
        json_strings,
        lambda text: when(text.startswith("{"), parse_fields(text, schema)),
    )


def parse_object(body: Column, schema: str) -> Column:
    """Parse a JSON object. The result is null if and only if the body is invalid."""
    return _parse_with_fallback(body, schema, parse_fields(body, schema))


def parse_listing(body: Column, field: str, element_schema: str) -> Column:
    """Parse a JSON object with an array of records under ``field`` into a struct with only that field.

    The struct is null if and only if the body is invalid. The field is null unless it is an array.
    """
    json_strings = parse_fields(body, f"struct<{field}: array<string>>")[field]
    fallback = struct(parse_elements(json_strings, element_schema).alias(field))
    return _parse_with_fallback(
        body, f"struct<{field}: array<{element_schema}>>", fallback
    )


def _parse_with_fallback(body: Column, schema: str, fallback: Column) -> Column:
    """Parse strictly, using ``fallback`` for valid bodies with a schema mismatch. Matching bodies are parsed once."""
    return coalesce(
        parse_strict(body, schema),
        when(parse_strict(body, "struct<>").isNotNull(), fallback),
    )
