"""Quality classifier by Bradley-Terry pairwise ranking.

Each document has a worth, linear in features of its style. The chance that one
document is preferred to another is the logistic function of the difference of
their worths, so the weights are fitted by logistic loss on feature differences
of pairs: a document labelled good is preferred to one labelled bad. Every labelled
document is in a pair, and those of the rarer class take turns. The cut between good
and bad is a quantile of the worths of all labelled documents: the share of bad labels.

Null and empty texts get the score of an empty text. Without labels of both kinds
every document scores the cut itself. Repeated documents score alike.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.llm.labelled import given_labels, remainder, sigmoid
from reelsync.llm.words import arrow_udf, table
from reelsync.operators.ordering import rows_before
from reelsync.sinks.staging import stage_result

#: The score at the cut: a document is predicted good from here on.
CUT = 0.7

_BYTE_GROUPS = (range(65, 91), range(48, 58), b".,;:?'\"()-", b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~")
_GROUP = np.zeros((256, len(_BYTE_GROUPS)))
for _i, _members in enumerate(_BYTE_GROUPS):
    _GROUP[list(_members), _i] = 1


def style(text: str | None) -> np.ndarray:
    """Features of a text: shares of kinds of characters and of repeated words and lines.

    Each share also counts as its root and as a mark for more than a trace, as a
    little junk tells more than its share.
    """
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [line for line in data.split(b"\n") if line.strip()]
    n = max(len(words), 1)
    shares = np.array([*(seen @ _GROUP) / max(len(data), 1),
                       sum(map(eq, words, words[1:])) / n,
                       1 - len(set(words)) / n,
                       1 - len(set(lines)) / max(len(lines), 1)])
    return np.concatenate([shares, np.sqrt(shares), shares > 0.01, shares > 0.05,
                           [np.log1p(len(words)) / 10, min(len(data) / n / 20, 2), not words]])


@dataclass
class Ranking:
    """Weights of the features and the worth at the cut."""

    weights: np.ndarray
    cut: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(features @ self.weights - self.cut + np.log(CUT / (1 - CUT)))


def features(text: str) -> Column:
    """:func:`style` of a column."""
    def styles(texts: pa.Array) -> pa.Array:
        return pa.array([style(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    return arrow_udf(styles, "array<double>")(text).alias("features")


def pair_up(rows: DataFrame, bad: int, good: int) -> DataFrame:
    """``features, label``: each document of the larger class against one of the other, as a difference.

    ``rows`` has ``features``, ``label`` and ``before``, the number of rows before it with bad ones
    first. Every second pair is turned round, with label 0.
    """
    turn = F.col("before") - F.when(F.col("label") == 1, bad).otherwise(0)
    one, other = (rows.where(F.col("label") == label).select(
        (turn % min(bad, good)).alias("turn"), turn.alias(f"n{label}"), F.col("features").alias(f"x{label}"))
        for label in (1, 0))
    first = F.greatest("n0", "n1") % 2
    difference = F.zip_with("x1", "x0", lambda x, y: (x - y) * (2 * first - 1))
    return one.join(other, "turn").select(array_to_vector(difference).alias("features"), first.cast("double").alias("label"))


def fit_ranking(rows: DataFrame, penalty: float = 1e-4) -> Ranking:
    """Fits a ranking to the ``features, label`` of all ``rows``."""
    # the row's own number spreads many copies of a text over tasks
    keyed = rows.withColumns({"key": F.xxhash64("features"), "copy": F.monotonically_increasing_id()})
    numbered = stage_result(lambda: rows_before(keyed, ["label", "key", "copy"]), "labelled")
    sizes = {r["label"]: r["count"] for r in numbered.groupBy("label").count().collect()}
    bad, good = sizes.get(0, 0), sizes.get(1, 0)
    if not good or not bad:
        return Ranking(np.zeros(len(style(None))), 0.0)
    model = LogisticRegression(fitIntercept=False, standardization=False, regParam=penalty, maxIter=300)
    weights = model.fit(pair_up(numbered, bad, good)).coefficients.toArray()

    def worth(found: pa.Array) -> pa.Array:
        return pa.array(found.flatten().to_numpy().reshape(-1, len(weights)) @ weights)

    worths = numbered.select(arrow_udf(worth, "double")("features").alias("worth"))
    last = worths.select(F.percentile_approx("worth", (bad - 0.5) / (bad + good), 100_000)).first()[0]
    following = worths.where(F.col("worth") > last).select(F.min("worth")).first()[0]
    return Ranking(weights, last if following is None else (last + following) / 2)


def train(labelled: DataFrame, **options) -> Ranking:
    """Fits a ranking to ``text, label``."""
    return fit_ranking(labelled.select(features("text"), "label"), **options)


def score(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1."""
    def worth(texts: pa.Array) -> pa.Array:
        return pa.array(ranking.score(np.array([style(t) for t in texts.to_pylist()])
                                      .reshape(-1, len(ranking.weights))))

    return docs.withColumn("score", arrow_udf(worth, "double")("text"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a quarter of the labels is held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = given_labels(table(spark, tables_dir, "labels").where(remainder("doc_id", 4) != 2), "quality")
    # only features meet the labels, so no text is shuffled
    known = docs.where(remainder("doc_id", 4) != 2).select("doc_id", features("text"))
    ranking = fit_ranking(known.join(labels, "doc_id").select("features", "label"))
    return score(docs, ranking).select(
        "doc_id", F.coalesce(remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= CUT).cast("int").alias("predicted"))
