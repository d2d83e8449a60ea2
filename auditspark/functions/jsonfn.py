"""JSON helpers over loosely typed records.

Log records carry ids and times as strings or numbers, so the type decides
both truthiness and meaning (``0`` and ``""`` are not ids; a number is Unix
seconds, text is ISO 8601). Records are parsed once into a ``variant`` and
inspected with ``schema_of_variant``; everything stays a JVM expression
except the canonical-JSON hash, which must reproduce Python's serialization
and runs as an Arrow-batched helper on rows that need it only.
"""

from __future__ import annotations

import sys

import hashlib
import json

import pandas as pd
from pyspark.sql import Column
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from .times import col_of

# Functions here run inside Python workers; ship them by value so workers
# need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_END_MARK = "\u241cend of record\u241c"
_NUMERIC = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def strict_object(line) -> Column:
    """The line parsed as a variant when it is one strict JSON object, else null.

    The parser stops after a complete value and ignores the rest, so the line is
    read as the first item of an array that must go on with an end mark: text
    after the object then breaks the array or moves the mark.
    """
    items = F.try_parse_json(F.concat(F.lit("["), col_of(line), F.lit(f',"{_END_MARK}"]')))
    record = F.try_variant_get(items, "$[0]", "variant")
    whole = F.try_variant_get(items, "$[1]", "string") == _END_MARK
    return F.when(whole & F.schema_of_variant(record).startswith("OBJECT"), record)


def field(v: Column, name: str) -> Column:
    """A top-level field of a variant object, as a variant (null when absent)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """The JSON type of a variant value: STRING, BIGINT, DECIMAL(..), VOID, ..."""
    return F.schema_of_variant(value)


def is_number(value: Column) -> Column:
    k = kind(value)
    return k.isin(*_NUMERIC) | k.startswith("DECIMAL")


def truthy(value: Column) -> Column:
    """Python truthiness of a JSON value: not null, not empty, not zero, not false."""
    k = kind(value)
    as_text = F.try_variant_get(value, "$", "string")
    return (
        F.when(value.isNull() | (k == "VOID"), F.lit(False))
        .when(k == "STRING", as_text != F.lit(""))
        .when(k == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
        .when(is_number(value), F.try_variant_get(value, "$", "double") != F.lit(0.0))
        .when(k.startswith("OBJECT") | k.startswith("ARRAY"), ~F.to_json(value).isin("{}", "[]"))
        .otherwise(F.lit(True))
    )


def as_text(value: Column) -> Column:
    """A JSON scalar as text (integers without a decimal point)."""
    return F.try_variant_get(value, "$", "string")


def text_field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "string")


def _canonical_digest(text: str | None) -> str | None:
    if text is None:
        return None
    try:
        record = json.loads(text)
    except ValueError:
        return None
    canonical = json.dumps(record, sort_keys=True, separators=(",", ":"), ensure_ascii=True)
    return hashlib.sha256(canonical.encode("utf-8")).hexdigest()[:32]


@F.pandas_udf(StringType())
def canonical_digest(lines: pd.Series) -> pd.Series:
    """First 32 hex digits of SHA-256 over the record as canonical JSON
    (sorted keys, ``,``/``:`` separators, non-ASCII escaped)."""
    return lines.map(_canonical_digest)


def json_key(name: Column) -> Column:
    """A JSON-escaped object key, quotes included."""
    return F.regexp_extract(F.to_json(F.struct(name.alias("k"))), r'^\{"k":(.*)\}$', 1)


def json_string(value: Column) -> Column:
    """A string column as a JSON string literal (``null`` when null)."""
    return F.when(value.isNull(), F.lit("null")).otherwise(json_key(value))


_JSON_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _fields(text: str | None) -> list[dict]:
    found, todo = set(), [("", json.loads(text, parse_int=float, strict=False))] if text else []
    while todo:
        path, value = todo.pop()
        if isinstance(value, dict):
            below = [(f"{path}/{key.replace('~', '~0').replace('/', '~1')}", item) for key, item in value.items()]
        elif isinstance(value, list):
            below = [(f"{path}/*", item) for item in value]
        else:
            continue
        found.update((name, _JSON_TYPES[type(item)]) for name, item in below)
        todo += below
    return [{"path": name.encode("utf-8", "replace").decode(), "json_type": kind} for name, kind in found]


@F.pandas_udf(ArrayType(StructType().add("path", StringType()).add("json_type", StringType())))
def json_fields(documents: pd.Series) -> pd.Series:
    """The distinct fields at any depth of a JSON document, as JSON Pointers with ``*`` for array elements."""
    return documents.map(_fields)
