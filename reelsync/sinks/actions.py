"""Index actions and bulk NDJSON export.

An index action carries the target collection, the document id and the
document (without its bookkeeping ``modified``) as JSON text. The bulk export
writes the two-line form a search index's bulk endpoint takes, one folder per
collection, straight from the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.functions.json import delete_action, document_source, index_action
from reelsync.sources.schemas import DOCUMENTS


def to_actions(docs: DataFrame, collection: str) -> DataFrame:
    """_index, _id, _source for each document of ``collection`` (``modified`` left out)."""
    fields = DOCUMENTS[collection].fieldNames()
    return docs.select(F.lit(collection).alias("_index"), F.col("id").alias("_id"),
                       document_source(fields).alias("_source"))


def bulk_lines(actions: DataFrame) -> DataFrame:
    """One text row per action holding its NDJSON lines: action and source, or a deletion without a source."""
    target = F.col("_index"), F.col("_id")
    action = F.when(F.col("_source").isNull(), delete_action(*target)).otherwise(index_action(*target))
    return actions.select("_index", F.concat_ws("\n", action, F.col("_source")).alias("value"))


def write_bulk_files(actions: DataFrame, path: str) -> None:
    """Write bulk NDJSON under ``path/_index=<collection>/``, one folder per collection."""
    bulk_lines(actions).write.mode("overwrite").partitionBy("_index").text(path)
