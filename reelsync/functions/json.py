"""Documents as JSON text, as a search index receives them."""

from __future__ import annotations

import json
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KEEP_NULLS = {"ignoreNullFields": "false"}


def document_source(fields: list[str]) -> Column:
    """JSON object of ``fields`` in order; NULL values are written as ``null``, at every depth."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), KEEP_NULLS)


def index_action(index: Column, doc_id: Column) -> Column:
    """The action line of a bulk request: ``{"index":{"_index":...,"_id":...}}``."""
    return F.to_json(F.struct(F.struct(index.alias("_index"), doc_id.alias("_id")).alias("index")))


def delete_action(index: Column, doc_id: Column) -> Column:
    """The line of a bulk request that deletes a document."""
    return F.to_json(F.struct(F.struct(index.alias("_index"), doc_id.alias("_id")).alias("delete")))


def _normal(value) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{_normal(value[k])}" for k in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ",".join(sorted(map(_normal, value))) + "]"
    return str((value + 0).normalize()) if isinstance(value, Decimal) else json.dumps(value)


def normal_text(text: str | None) -> str | None:
    """One text for all JSON of equal content: lists in any order, fields too, numbers by value.

    None for None and for text that is not JSON.
    """
    try:
        return None if text is None else _normal(json.loads(text, parse_int=Decimal, parse_float=Decimal))
    except ValueError:
        return None


def normal_json(source: Column | str) -> Column:
    """:func:`normal_text` of a column."""
    return F.arrow_udf(lambda texts: pa.array(map(normal_text, texts.to_pylist()), pa.string()), "string")(source)
