"""Strict mappings of the search index, made from the declared document schemas.

A strict index refuses documents with fields that its mapping does not declare, at
every level. The mapping has to exist before the first document, or the index guesses
one that accepts anything.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from collections.abc import Callable

from pyspark.sql import types as T

from reelsync.sources.schemas import DOCUMENTS

#: How long a new document may take to show in searches.
SETTINGS = {"refresh_interval": "1s"}
#: Texts that results are sorted by; an index sorts by their unanalysed form ``raw``.
SORTED = ("title", "name")


def properties(schema: T.StructType) -> dict:
    """``dynamic`` and the properties of an object with these fields."""
    return {"dynamic": "strict", "properties": {f.name: _field(f.name, f.dataType) for f in schema.fields}}


def _field(name: str, kind: T.DataType) -> dict:
    if isinstance(kind, T.ArrayType):  # an index field holds one value or many
        return _field("", kind.elementType)
    if isinstance(kind, T.StructType):
        return {"type": "nested", **properties(kind)}
    if isinstance(kind, T.DoubleType):
        return {"type": "float"}
    if not isinstance(kind, T.StringType):
        raise TypeError(f"no index type for {kind.simpleString()}")
    if name == "id":
        return {"type": "keyword"}
    return {"type": "text", "fields": {"raw": {"type": "keyword"}}} if name in SORTED else {"type": "text"}


def index_mapping(collection: str) -> dict:
    """What an index for the documents of ``collection`` is created with."""
    return {"settings": SETTINGS, "mappings": properties(DOCUMENTS[collection])}


def request(method: str, url: str, body: bytes | None = None) -> int:
    """The status of an answer."""
    asked = urllib.request.Request(url, data=body, method=method, headers={"Content-Type": "application/json"})
    try:
        with urllib.request.urlopen(asked, timeout=60) as answer:
            return answer.status
    except urllib.error.HTTPError as error:
        return error.code


def create_indexes(url: str, send: Callable[..., int] = request) -> None:
    """Create the index of each collection that has none yet."""
    for collection in DOCUMENTS:
        address = f"{url.rstrip('/')}/{collection}"
        if send("HEAD", address) == 404:
            status = send("PUT", address, json.dumps(index_mapping(collection)).encode())
            if status >= 300:
                raise RuntimeError(f"index {collection} was not created: status {status}")
