"""Quality rules: word limits, repetition, and divergence from a language's usual text.

Every text is measured once per pass: its words, symbols, repeated lines and
repeated five-word windows, and two histograms, one of character classes and one
of common words. The histograms of each language are added up over the documents
that pass the base rules; a document is rejected where its histograms lie too
far (Jensen-Shannon distance) from those of its language and every other. Short texts say
little about either, so each histogram counts only from a minimum length.

Nulls and empty texts have no words and fail the base rules. Where a language has
too few words for a reference, the base rules decide alone. So they do where ``lang``
is null: such a text may be in a language that no reference is known for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.llm.words import FOLD, arrow_udf, number_words, table, window_keys

SYMBOLS = b"#*$%&|<>"

#: The commonest words of four languages.
COMMON_WORDS = """
the of and to in is that it for was on are as with be at by this have from or had not
der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an
de la le et les des en un du une que est pour qui dans par plus pas au sur ne se
el los las del y por con para su al lo como más o pero sus una son entre está cuando
""".split()

#: Bytes of each character class; a character beyond ASCII counts by its first byte.
CLASSES = (range(97, 123), range(65, 91), range(48, 58), (32, *range(9, 14)), b".,;:!?'\"()-",
           b"#$%&*+/<=>@[\\]^_`{|}~", range(192, 256))

_NUMBER = {w.encode(): i + 1 for i, w in enumerate(dict.fromkeys(COMMON_WORDS))}
_CLASS_OF = np.zeros((256, len(CLASSES)), np.int64)
for _i, _members in enumerate(CLASSES):
    _CLASS_OF[list(_members), _i] = 1
HISTOGRAM = len(CLASSES) + 1 + len(_NUMBER)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words that lie in a window of ``size`` words found twice or more in the text."""
    keys = window_keys(number_words(words), size) if len(words) > size else np.empty(0, np.int64)
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    again = np.isin(keys, twice)
    covered = np.zeros(len(words), bool)
    for k in range(size):
        covered[k:k + len(again)] |= again
    return int(covered.sum())


def measure(text: str | None) -> tuple[list[int], np.ndarray]:
    """The ``MEASURES`` of a text, and its histogram of character classes and common words."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    bytes_seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces = int(bytes_seen[9:14].sum() + bytes_seen[32])
    counts = [len(words), len(text) - spaces, int(bytes_seen[list(SYMBOLS)].sum()),
              len(lines) - len(set(lines)), repeated_words(words)]
    number = _NUMBER.get
    common = np.bincount([number(w, 0) for w in data.translate(FOLD).split()] or [0],
                         minlength=len(_NUMBER) + 1)
    return counts, np.concatenate([bytes_seen @ _CLASS_OF, common])


def base_failed(n_words, n_repeat_words, min_words: int = 10, max_repeated: float = 0.2):
    return (n_words < min_words) | (n_repeat_words > max_repeated * n_words)


def language_references(docs: DataFrame, least_words: int = 10_000) -> dict[str, np.ndarray]:
    """The histogram of every language with at least ``least_words`` words, whatever its share of ``docs``.

    All documents that pass the base rules are counted.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                counts, histogram = measure(text)
                if not base_failed(counts[0], counts[4]):
                    sums[lang] = sums.get(lang, 0) + np.append(histogram, counts[0])
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array(list(sums), pa.string()),
                "counts": pa.array([x.tolist() for x in sums.values()], pa.list_(pa.int64()))})

    parts = docs.where("lang IS NOT NULL").select("lang", "text").mapInArrow(
        add_up, "lang string, counts array<bigint>")
    summed = parts.groupBy("lang").agg(F.array(*[
        F.sum(F.col("counts")[i]) for i in range(HISTOGRAM + 1)]).alias("counts"))
    rows = summed.where(F.col("counts")[HISTOGRAM] >= least_words).collect()
    return {r["lang"]: np.array(r["counts"][:HISTOGRAM], float) for r in rows}


def divergence(histograms: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of every histogram to the reference."""
    def shares(x):
        return x / np.maximum(x.sum(-1, keepdims=True), 1)

    def entropy(x):
        return -(x * np.log2(np.where(x > 0, x, 1))).sum(-1)

    p, q = shares(histograms), shares(reference)
    return np.sqrt(np.maximum(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0))


def judge(docs: DataFrame, references: dict[str, np.ndarray], max_class_distance: float = 0.2,
          max_word_distance: float = 0.36, min_chars: int = 200, min_words: int = 100) -> DataFrame:
    """``docs`` with a struct ``rules``: the ``MEASURES``, both distances, ``base_failed`` and ``kept``."""
    kinds = len(CLASSES)

    def rules(texts: pa.Array, langs: pa.Array) -> pa.Array:
        measured = [measure(t) for t in texts.to_pylist()]
        counts = np.array([m[0] for m in measured], np.int64).reshape(-1, len(MEASURES))
        histograms = np.array([m[1] for m in measured], float).reshape(-1, HISTOGRAM)
        failed = base_failed(counts[:, 0], counts[:, 4])
        of_class, of_words = np.zeros(len(counts)), np.zeros(len(counts))
        langs = np.array(langs.to_pylist(), object)
        parts = (of_class, slice(kinds)), (of_words, slice(kinds, None))
        for lang in references.keys() & set(langs):
            own = langs == lang
            for distance, part in parts:
                distance[own] = divergence(histograms[own, part], references[lang][part])
        far = (of_class > max_class_distance) | (of_words > max_word_distance)
        for reference in references.values():
            for distance, part in parts:
                distance[far] = np.minimum(distance[far], divergence(histograms[far, part], reference[part]))
        odd = (((counts[:, 1] >= min_chars) & (of_class > max_class_distance))
               | ((counts[:, 0] >= min_words) & (of_words > max_word_distance)))
        return pa.StructArray.from_arrays(
            [*map(pa.array, counts.T.copy()), pa.array(of_class), pa.array(of_words),
             pa.array(failed), pa.array(~failed & ~odd)],
            [*MEASURES, "class_distance", "word_distance", "base_failed", "kept"])

    kind = ("struct<" + ",".join(f"{m}:bigint" for m in MEASURES)
            + ",class_distance:double,word_distance:double,base_failed:boolean,kept:boolean>")
    return docs.withColumn("rules", arrow_udf(rules, kind)("text", "lang"))


def apply_rules(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` with the struct ``rules`` of :func:`judge`, against references from ``docs`` itself."""
    return judge(docs, language_references(docs), **limits)


def check_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of every document and whether the rules keep it."""
    judged = apply_rules(table(spark, tables_dir, "documents").select("doc_id", "lang", "text"))
    return judged.select("doc_id", "rules.*")
