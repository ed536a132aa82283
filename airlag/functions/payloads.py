"""Decode message payloads in Arrow batches.

A payload is either a JSON object or a malformed version of it, where an upstream pretty-printer
has produced an array with one line per element: `[{"{": "\\"year\\" : 2024"}, ...]`.

Spark's built-in JSON parser is unsuitable here: it ignores trailing content after the first value,
and it does not distinguish a string from the JSON text of a non-string value.
"""

import json
import re
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from airlag.functions.coercion import NUMBER_PATTERN, WHITE_SPACE
from airlag.schema import NUMERIC_FIELDS, TEXT_FIELDS

# Pickle this module's code with the UDF so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRING_FIELDS = ["id", *TEXT_FIELDS]
_RECORD_TYPE = pa.struct(
    dict.fromkeys(["reason", *_STRING_FIELDS], pa.string())
    | dict.fromkeys(NUMERIC_FIELDS, pa.float64())
)
_NULL_FIELDS = [None] * (len(_STRING_FIELDS) + len(NUMERIC_FIELDS))
_NUMBER = re.compile(NUMBER_PATTERN, re.ASCII)


class _InvalidPayloadError(Exception):
    """Raised when a JSON document contains no record. The message is the rejection reason."""


def _strip_quotes(text: str) -> str:
    return text.strip(WHITE_SPACE).strip('"').strip(WHITE_SPACE)


def _parse_malformed_array(elements: list) -> dict[str, str]:
    """Parse the `name : value` lines stored under `{` and `}` keys, keeping the last value for duplicate names."""
    entries = (
        entry
        for element in elements
        if isinstance(element, dict)
        for entry in element.items()
    )
    lines = (
        line
        for key, line in entries
        if isinstance(line, str) and key.strip(WHITE_SPACE) in ("{", "}")
    )
    fields = {
        _strip_quotes(name): _strip_quotes(value)
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    }
    fields.pop("", None)
    return fields


def _extract_fields(document: object) -> dict:
    if isinstance(document, dict):
        return document
    if not isinstance(document, list):
        raise _InvalidPayloadError("not_a_record")
    if fields := _parse_malformed_array(document):
        return fields
    raise _InvalidPayloadError("no_fields" if document else "empty_array")


def _to_compact_json(value: object) -> str:
    """Serialise to compact JSON, preserving the original formatting of numbers at any depth."""
    if isinstance(value, bytes):
        return value.decode()
    if isinstance(value, list):
        return "[" + ",".join(map(_to_compact_json, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                map(
                    ":".join,
                    zip(
                        map(_to_compact_json, value),
                        map(_to_compact_json, value.values()),
                    ),
                )
            )
            + "}"
        )
    return json.dumps(value, ensure_ascii=False)


def _to_text(value: object) -> str | None:
    """Pass strings and None through, and serialise any other value as JSON."""
    if value is None:
        return None
    if not isinstance(value, str):
        value = _to_compact_json(value)
    # JSON allows unpaired surrogates, which cannot be stored in a UTF-8 column.
    return value if value.isascii() else value.encode("utf-8", "replace").decode()


def _to_number(value: object) -> float | None:
    if isinstance(value, bytes):
        return float(value)
    number_match = isinstance(value, str) and _NUMBER.fullmatch(
        value.strip(WHITE_SPACE)
    )
    return float(number_match[0]) if number_match else None


def _parse_record(document: object) -> tuple:
    get_field = _extract_fields(document).get
    return (
        None,
        *map(_to_text, map(get_field, _STRING_FIELDS)),
        *map(_to_number, map(get_field, NUMERIC_FIELDS)),
    )


def _repair_document(document: object) -> dict[str, str]:
    fields = _parse_malformed_array(document) if isinstance(document, list) else {}
    return {_to_text(name): _to_text(value) for name, value in fields.items()}


def _decode(
    payload: Column | str,
    convert: Callable,
    on_error: Callable,
    result_type: pa.DataType,
) -> Column:
    """Parse each payload as JSON and apply `convert`, or call `on_error` with the rejection reason."""

    def decode_payload(decoder: json.JSONDecoder, content: bytes | None) -> object:
        try:
            return (
                on_error("no_payload")
                if content is None
                else convert(decoder.decode(content.decode()))
            )
        except UnicodeDecodeError:
            return on_error("bad_encoding")
        except (ValueError, RecursionError):
            return on_error("bad_json")
        except _InvalidPayloadError as error:
            return on_error(str(error))

    @F.arrow_udf(from_arrow_type(result_type))
    def decode_payloads(payloads: pa.Array) -> pa.Array:
        # Keep numbers as bytes to preserve their formatting. `int` rejects NaN and Infinity, which are invalid JSON.
        decoder = json.JSONDecoder(
            parse_int=str.encode, parse_float=str.encode, parse_constant=int
        )
        return pa.array(
            [decode_payload(decoder, content) for content in payloads.to_pylist()],
            result_type,
        )

    return decode_payloads(payload)


def decode_record(payload: Column | str) -> Column:
    """Decode a payload into a struct of `id` and the report fields (strings and doubles), or a rejection `reason`."""
    return _decode(
        payload, _parse_record, lambda reason: (reason, *_NULL_FIELDS), _RECORD_TYPE
    )


def repair_array(payload: Column | str) -> Column:
    """Recover the fields of a malformed array as a map. Any other payload yields an empty map."""
    return _decode(
        payload, _repair_document, lambda _: {}, pa.map_(pa.string(), pa.string())
    )
