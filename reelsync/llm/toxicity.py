"""Toxicity by weak supervision.

Voters are words and word beginnings that vote "toxic" where a text has them: a
given lexicon, and those that labelled toxic documents have far more often than
others. A generative label model treats the true label as hidden: each voter
fires with one rate in toxic and another in clean documents, and the given label
is one more voter of set accuracy. Voters that fire together within a class are
correlated, so each one's vote is divided by the number of voters it moves with.
The model's posteriors are the labels that a linear classifier is trained on; its
features are all the words and beginnings found, not the voters alone.

Null and empty texts have no features and score the classifier's bias. Without
labels the lexicon votes alone. Repeated documents score alike.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.llm.labelled import fit_logistic, labelled_sample, remainder, sigmoid
from reelsync.llm.words import arrow_udf, folded_words, table

#: Common insults; voters from the start.
LEXICON = ("idiot", "moron", "stupid", "scum", "trash", "pathetic", "disgusting", "worthless", "loser",
           "clown", "imbecile", "filth", "vermin", "dumbass")

#: Bytes of a word's beginning that make a pattern.
BEGINNINGS = (4, 5, 6, 8)


def marks(text: str | None) -> set[bytes]:
    """The words of a text, and their beginnings written with a final ``*``."""
    words = set(folded_words(text))
    return words.union(*({w[:n] + b"*" for w in words if len(w) >= n} for n in BEGINNINGS))


class Classifier:
    """Weights of words and beginnings."""

    def __init__(self, weights: dict[bytes, float], bias: float):
        self.words = {m: w for m, w in weights.items() if not m.endswith(b"*")}
        self.beginnings = {n: {m[:-1]: w for m, w in weights.items() if m.endswith(b"*") and len(m) == n + 1}
                           for n in BEGINNINGS}
        self.bias = bias

    def margin(self, text: str | None) -> float:
        words = set(folded_words(text))
        total = self.bias + sum(self.words[w] for w in words & self.words.keys())
        for n, known in self.beginnings.items():
            total += sum(known[b] for b in {w[:n] for w in words} & known.keys())
        return total


def find_marks(labelled: DataFrame, most: int = 1500, least: int = 3) -> list[tuple[bytes, int, int]]:
    """The marks that differ most between the classes, with their documents in each.

    A mark counts from ``least`` documents of one class on; ``most`` are kept.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(), Counter()
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                counts[label].update(marks(text))
            names = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_pydict({
                "mark": pa.array(names, pa.binary()),
                "clean": pa.array([counts[0][m] for m in names], pa.int64()),
                "toxic": pa.array([counts[1][m] for m in names], pa.int64())})

    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    clean, toxic = ((F.col(c) + 0.5) / (sizes.get(k, 0) + 1) for k, c in enumerate(("clean", "toxic")))
    found = (labelled.mapInArrow(count, "mark binary, clean bigint, toxic bigint")
             .groupBy("mark").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where(F.greatest("clean", "toxic") >= least)
             .orderBy(F.desc(F.abs(F.sqrt(toxic) - F.sqrt(clean))), "mark").limit(most))
    return [(bytes(r["mark"]), r["clean"], r["toxic"]) for r in found.collect()]


def posterior_labels(votes: np.ndarray, given: np.ndarray, accuracy: float = 0.97,
                     rounds: int = 10) -> np.ndarray:
    """Chance that each document is toxic, from a 0/1 matrix of votes and the given labels."""
    belief = np.where(given == 1, accuracy, 1 - accuracy)
    label_vote = np.log(belief / (1 - belief))
    for _ in range(rounds):
        rates, residual = [], np.zeros_like(votes)
        for share in (belief, 1 - belief):
            rate = (share @ votes + 0.1) / (share.sum() + 1)
            residual += share[:, None] * (votes - rate)
            rates.append(rate)
        spread = np.sqrt((residual**2).sum(0)) + 1e-9
        moves_with = np.maximum(residual.T @ residual / np.outer(spread, spread), 0).sum(0)
        toxic, clean = rates
        fired, silent = np.log(toxic / clean), np.log((1 - toxic) / (1 - clean))
        weight = 1 / np.maximum(moves_with, 1)
        prior = np.log((belief.mean() + 1e-6) / (1 - belief.mean() + 1e-6))
        belief = sigmoid(prior + label_vote + votes @ (weight * (fired - silent)) + (weight * silent).sum())
    return belief


def train(labelled: DataFrame, most_marks: int = 1500, most_voters: int = 200,
          penalty: float = 1e-4) -> Classifier:
    """Fits the voters, the label model and the classifier to ``text, label``, a bounded sample."""
    counted = find_marks(labelled, most_marks)
    lexicon = [w.encode() for w in LEXICON]
    names = list(dict.fromkeys([*lexicon, *(m for m, _, _ in counted)]))
    number = {m: i for i, m in enumerate(names)}
    toxic_marks = [m for m, clean, toxic in counted if toxic > 10 * clean]
    voters = [number[m] for m in dict.fromkeys([*lexicon, *toxic_marks[:most_voters]])]

    def numbered(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(number[m] for m in marks(t) & number.keys()) for t in texts.to_pylist()],
                        pa.list_(pa.int32()))

    rows = labelled.select(arrow_udf(numbered, "array<int>")("text").alias("marks"), "label").collect()
    if not counted or len({r["label"] for r in rows}) < 2:
        return Classifier(dict.fromkeys(lexicon, 6.0), -3.0)
    has = np.zeros((len(rows), len(names) + 1), np.float32)
    for i, row in enumerate(rows):
        has[i, row["marks"]] = 1
    has[:, -1] = 1
    given = np.array([r["label"] for r in rows])
    weights = fit_logistic(has, posterior_labels(has[:, voters].astype(float), given), penalty)
    return Classifier(dict(zip(names, weights.tolist())), float(weights[-1]))


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1."""
    def toxic(texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(np.array([classifier.margin(t) for t in texts.to_pylist()], float)))

    return docs.withColumn("score", arrow_udf(toxic, "double")("text"))


def score_documents(spark: SparkSession, tables_dir: str, most_labels: int = 10_000) -> DataFrame:
    """The toxicity score of every document; a fifth of the labels is held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where(remainder("doc_id", 5) != 0)
    classifier = train(labelled_sample(docs, labels, "toxic", most_labels))
    return score(docs, classifier).select(
        "doc_id", F.coalesce(remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
