"""JSON schemas and strict parsers for feed responses."""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    ltrim,
    map_contains_key,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from stumpline.schemas import TEXT, make_struct

# Leaf fields are read as strings and cast later, because the feed quotes numbers and booleans inconsistently.
FEED_INNINGS_SCHEMA = make_struct(inning=TEXT, r=TEXT, w=TEXT, o=TEXT)
FEED_MATCH_SCHEMA = make_struct(
    id=TEXT,
    teams=ArrayType(TEXT),
    name=TEXT,
    matchType=TEXT,
    status=TEXT,
    date=TEXT,
    venue=TEXT,
    city=TEXT,
    dateTimeGMT=TEXT,
    matchStarted=TEXT,
    matchEnded=TEXT,
    score=ArrayType(FEED_INNINGS_SCHEMA),
)
# Minimal schema for counting listings: the parser validates their syntax without materializing the other fields.
MATCH_ID_SCHEMA = make_struct(id=TEXT)

# Randomly generated per process and never persisted, so no payload can contain it. No result depends on its value.
_MARKER = f"m{secrets.token_hex(8)}"
_END_MARKER = f"end {_MARKER}"
_SENTINEL_ITEM = f'{{"status":"{_END_MARKER}"}}'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unfit",
    "maxStringLen": str(2**31 - 1),
}
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
# Group 1 runs through the opening quote of the next non-key string; group 2 is the rest of that string.
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|"{_REST_OF_STRING}\s*+:)*+")({_REST_OF_STRING})'
_STRING_ARRAY = ArrayType(TEXT)


def _wrap_payload(payload: Column) -> Column:
    """Wrap the payload and a trailing sentinel in a JSON array keyed by the marker.

    Spark's JSON parsers stop after the first value. Finding the sentinel as the second item confirms
    that the payload is exactly one value, with no trailing content.
    """
    return concat(lit(f'{{"{_MARKER}":['), payload, lit(f",{_SENTINEL_ITEM}]}}"))


def parse_envelope(payload: Column, item_schema: StructType) -> Column:
    """Parse a payload whose ``data`` items have the given schema. Pass the result to `extract_response`."""
    # The variant type distinguishes an ``error`` key with a null value from a missing key.
    response_schema = make_struct(
        status=TEXT,
        reason=VariantType(),
        error=VariantType(),
        data=ArrayType(item_schema),
    )
    return from_json(
        _wrap_payload(payload),
        make_struct(**{_MARKER: ArrayType(response_schema)}, unfit=TEXT),
        _STRICT_JSON_OPTIONS,
    )


def extract_response(
    envelope: Column, payload: Column, item_schema: StructType
) -> Column:
    """Return ``status``, ``has_error``, ``reason`` and ``data``, or null unless the payload is one well-formed object.

    The reason is the first non-empty string under ``reason`` or ``error``. ``from_json`` discards a
    whole array when one item does not match the schema. Those few payloads are reparsed level by level,
    which nulls only the mismatched value. Neither path limits string length.
    """
    body, sentinel = (get(envelope[_MARKER], index) for index in (0, 1))
    reasons = (
        when(schema_of_variant(body[key]) == "STRING", body[key].cast(TEXT))
        for key in ("reason", "error")
    )
    is_single_object = body.isNotNull() & (sentinel["status"] == _END_MARKER)
    response = when(
        is_single_object,
        _build_response_struct(body, body["error"].isNotNull(), *reasons),
    )
    return when(envelope["unfit"].isNull(), response).otherwise(
        _parse_response_lenient(payload, item_schema)
    )


def mark_strings(payload: Column) -> Column:
    """Prefix every string value in a JSON document with the marker.

    Spark can read any JSON value as a string, so the marker distinguishes ``"[1]"`` from ``[1]``.
    The functions below parse this marked JSON without a schema.
    """
    return regexp_replace(payload, _NEXT_STRING_VALUE, f"$1{_MARKER}$2")


def json_type(value: Column) -> Column:
    """Return the type name of a marked JSON value."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def json_items(value: Column) -> Column:
    """Return the items of a marked JSON array, or null for any other value."""
    return from_json(
        when(value.startswith("["), value), _STRING_ARRAY, _STRICT_JSON_OPTIONS
    )


def json_members(value: Column) -> Column:
    """Parse a marked JSON object as a map, returning null for any other value."""
    return from_json(_object_or_null(value), MapType(TEXT, TEXT), _STRICT_JSON_OPTIONS)


def json_fields(value: Column, *names: str) -> Column:
    """Return a marked object's named fields as a struct, or null for non-objects. Duplicate keys use the last value."""
    return from_json(
        _object_or_null(value),
        make_struct(**dict.fromkeys(names, TEXT)),
        _STRICT_JSON_OPTIONS,
    )


def _object_or_null(value: Column) -> Column:
    return when(ltrim(value, lit(" \t\r\n")).startswith("{"), value)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to a value, evaluating the value once however often it is referenced. Nulls propagate."""
    return get(transform(array_compact(array(value)), func), 0)


def _coerce_to_schema(value: Column, schema: DataType) -> Column:
    """Convert a marked value to a string, or to arrays and structs of strings, nulling parts that mismatch the schema."""
    if isinstance(schema, ArrayType):
        return transform(
            json_items(value), lambda item: _coerce_to_schema(item, schema.elementType)
        )
    if isinstance(schema, StructType):
        return _evaluate_once(
            json_fields(value, *schema.names),
            lambda fields: _coerce_fields(fields, schema),
        )
    return replace(value, lit(_MARKER))


def _coerce_fields(fields: Column, schema: StructType) -> Column:
    return struct(
        *(
            _coerce_to_schema(fields[field.name], field.dataType).alias(field.name)
            for field in schema
        )
    )


def _parse_response_lenient(payload: Column, item_schema: StructType) -> Column:
    def unwrap_payload(envelope: Column) -> Column:
        return when(
            envelope["unfit"].isNull() & (get(envelope[_MARKER], 1) == _SENTINEL_ITEM),
            get(envelope[_MARKER], 0),
        )

    def parse_body(body: Column) -> Column:
        def build_response(fields: Column) -> Column:
            raw_reasons = (fields[key] for key in ("reason", "error"))
            reasons = (
                when(value.startswith(_MARKER), _coerce_to_schema(value, TEXT))
                for value in raw_reasons
            )
            content = {
                "status": _coerce_to_schema(fields["status"], TEXT),
                "data": _coerce_to_schema(fields["data"], ArrayType(item_schema)),
            }
            # The parser has normalized all keys, so a substring check avoids another parse for most payloads.
            has_error = body.contains('"error":') & map_contains_key(
                json_members(body), "error"
            )
            return _build_response_struct(content, has_error, *reasons)

        return _evaluate_once(
            json_fields(body, "status", "reason", "error", "data"), build_response
        )

    envelope = from_json(
        _wrap_payload(mark_strings(payload)),
        make_struct(**{_MARKER: _STRING_ARRAY}, unfit=TEXT),
        _STRICT_JSON_OPTIONS,
    )
    return _evaluate_once(_evaluate_once(envelope, unwrap_payload), parse_body)


def _build_response_struct(
    content: Column | dict[str, Column], has_error: Column, *reasons: Column
) -> Column:
    reason = coalesce(*(when(text != "", text) for text in reasons))
    fields = {
        "status": content["status"],
        "has_error": has_error,
        "reason": reason,
        "data": content["data"],
    }
    return struct(*(value.alias(name) for name, value in fields.items()))
