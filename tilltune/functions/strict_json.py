"""Strict JSON parsing that requires the entire input to be a single valid JSON value.

On its own, `from_json` ignores trailing content and may return partial results for truncated input.
To detect both, the input is wrapped in an envelope and followed by a sentinel marker.
The sentinel and corrupt-record field names are random, so input cannot close the envelope early and spoof them.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, when
from pyspark.sql.types import StructType

from tilltune.functions.arrays import evaluate_once

_MARKER, _FLAW = (f"_{uuid4().hex}" for _ in range(2))
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _FLAW,
    # JSON itself has no such limits, so raise the parser's defaults to avoid rejecting valid input.
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type; false for null.

    Only a single value is well formed both as an object's field value and as the contents of an array.
    """

    def is_valid_when_wrapped(prefix: str, suffix: str) -> Column:
        envelope = _parse_wrapped(
            f'{{"skipped":{prefix}', text, f'{suffix},"{_MARKER}":true}}', "BOOLEAN"
        )
        return evaluate_once(
            envelope,
            lambda parsed: parsed[_FLAW].isNull() & parsed[_MARKER].isNotNull(),
        )

    return is_valid_when_wrapped("", "") & is_valid_when_wrapped("[", "]")


def json_extract(text: Column, schema: str, *path: str) -> Column:
    """Parse the text with the DDL `schema` and return the field at `path`, by default the whole struct.

    Invalid JSON returns null. Fields not in the schema are ignored; missing fields and fields with
    a type mismatch are read as null.
    """
    schema_with_marker = StructType.fromDDL(schema).add(_MARKER, "boolean").toDDL()
    envelope = _parse_wrapped(
        f'{{"{_MARKER}":[',
        text,
        f',{{"{_MARKER}":true}}]}}',
        f"ARRAY<STRUCT<{schema_with_marker}>>",
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        elements = parsed[_MARKER]
        is_fully_parsed = parsed[_FLAW].isNull() & get(elements, 1)[_MARKER].isNotNull()
        # Type mismatches are flagged as corrupt just like syntax errors; only flagged records are reparsed.
        return when(
            is_fully_parsed | is_json(text), get(elements, 0).dropFields(_MARKER)
        )

    value = evaluate_once(envelope, unwrap_if_valid)
    for name in path:
        value = value[name]
    return value


def _parse_wrapped(prefix: str, text: Column, suffix: str, marker_type: str) -> Column:
    return from_json(
        concat(lit(prefix), text, lit(suffix)),
        f"{_MARKER} {marker_type}, {_FLAW} STRING",
        _STRICT_JSON_OPTIONS,
    )
