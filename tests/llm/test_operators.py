"""Each operator on small made-up rows: nulls, empty texts, ties, repeated rows, no rows."""

from __future__ import annotations

import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelsync.llm import (decontamination, html_extraction, mixing, near_duplicates, quality_classifier,
                          quality_rules, sharding, toxicity, warc)
from reelsync.session import fresh_workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, hits string"
draw = random.Random(1)


def prose(n: int) -> str:
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, 8))) for _ in range(n))


PASSAGE, BASE = prose(60), prose(200).split()
TEXTS = [None, "", "one two three", "one two three", " ".join(BASE), " ".join(BASE), " ".join(["changed", *BASE[1:]]),
         f"{prose(40)} {PASSAGE} {prose(30)}", f"{prose(20)} {PASSAGE} {prose(50)}", prose(20_000), prose(80)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with clashing extra columns, null ids, languages and sources."""
    rows = [(i, t, None if i % 3 else "en", None if i == 4 else f"s{i % 2}", None, 1, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "a null id", None, None, None, 1, "x"), rows[-1]], SCHEMA)


def test_near_duplicates(docs):
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {**{i: i for i in [*range(len(TEXTS)), None]}, 3: 2, 5: 4, 6: 4}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, -1, 1, 2, 4, 7, 8, 9, 10]
    assert kept.columns == docs.columns


def test_large_nodes_branch_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_DOCUMENTS", 70)
    monkeypatch.setattr(near_duplicates, "NODE_SHINGLES", 20_000)
    copies = [" ".join(w if k != i % 200 else f"w{i}" for k, w in enumerate(BASE)) for i in range(150)]
    rows = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates.near_duplicates(rows).collect()} == {0}


def test_all_documents_of_a_large_node_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_DOCUMENTS", 70)
    monkeypatch.setattr(near_duplicates, "DEPTH", 0)
    sets = spark.range(300).selectExpr("cast(cast(id as string) as binary) set_id", "10L n_shingles",
                                       "cast(repeat('same', 64) as binary) tokens")
    nodes: dict[int, list[bytes]] = {}
    for row in near_duplicates.small_nodes(sets).collect():
        nodes.setdefault(row["node"], []).append(bytes(row["set_id"]))
    met = {(a, b) for members in nodes.values() for a in members for b in members if a < b}
    assert len(met) == 300 * 299 // 2 and max(map(len, nodes.values())) < 140


def test_contamination_equals_a_plain_search(spark, docs):
    items = [(1, PASSAGE), (2, "two THREE"), (3, None), (4, ""), (1, PASSAGE), (None, " ".join(BASE[50:70]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 100):  # one block and several
        found = decontamination.with_verdict(decontamination.find_contamination(docs, benchmark, block_bytes))
        rows = {r["doc_id"]: (r["n_hit"], r["hits"]["items"], r["contaminated"]) for r in found.collect()}
        assert rows[7] == rows[8] == (60, ["1"], True) and rows[2] == (2, ["2"], True)
        assert rows[4] == (20, [], True) and rows[0] == rows[1] == rows[10] == (0, [], False)


def test_rules(docs):
    found = {r["doc_id"]: r["rules"] for r in quality_rules.apply_rules(docs).collect()}
    assert found[0]["n_words"] == 0 and found[0]["base_failed"] and not found[2]["kept"]
    assert found[9]["n_words"] == 20_000 and found[10]["kept"]
    words = b"a b c d e x a b c d e f".split()
    assert quality_rules.repeated_words(words) == 10
    assert quality_rules.repeated_words([b"a"] * 6) == 6 and quality_rules.repeated_words(words[:5]) == 0


def test_rare_languages_are_judged_by_their_own_text(spark):
    def greek(n):
        return " ".join("".join(draw.choices("αβγδεζηθικ", k=draw.randint(3, 8))) for _ in range(n))

    rows = [*[("en", prose(5000)) for _ in range(300)], *[("el", greek(1000)) for _ in range(12)],
            ("el", " ".join(str(draw.randrange(10**6)) for _ in range(200))), ("ka", greek(200)), (None, greek(200))]
    docs = spark.createDataFrame(rows, "lang string, text string")
    kept = [r["rules"]["kept"] for r in quality_rules.apply_rules(docs).collect()]
    assert kept == [True] * 312 + [False, True, True]


def test_mixture_targets(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 0)], "source string, source_size long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert targets[None] == 0 and targets["a"] == 20
    assert targets["b"] + targets["c"] == pytest.approx(295) and targets["b"] == pytest.approx(196.6667, abs=1e-3)


def test_mixture_and_shards(docs):
    taken = mixing.mix(docs)
    assert taken.columns == docs.columns and max(Counter(r["doc_id"] for r in taken.collect()).values()) <= 4
    rows = sharding.interleave(docs, 4).collect()
    slots = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)]
    assert all(x == list(range(len(x))) for x in slots) and sorted(map(len, slots)) == [3, 3, 3, 4]


def test_classifiers_learn_from_labels_and_do_without(spark, docs):
    texts = [(f"{prose(30)} {'!! ### &&' if i % 2 else ''} {'grobnik' if i % 2 else ''}", i % 2) for i in range(80)]
    labelled = spark.createDataFrame(texts, "text string, label int")
    toxic = toxicity.score(labelled, toxicity.train(labelled)).collect()
    assert all((r["score"] > 0.5) == (r["label"] == 1) for r in toxic)
    ranking = quality_classifier.train(labelled.withColumn("label", 1 - F.col("label")))
    good = quality_classifier.score(labelled, ranking).collect()
    assert sum((r["score"] >= 0.7) == (r["label"] == 0) for r in good) >= 78
    none = labelled.limit(0)
    assert toxicity.score(docs, toxicity.train(none)).where("score between 0 and 1").count() == docs.count()
    assert quality_classifier.score(docs, quality_classifier.train(none)).where("score >= 0.69").count() == docs.count()


def test_quality_is_learned_from_every_label(spark, tmp_path):
    """One good document in 30,000 is in capitals, as no bad one is: its label must count."""
    rows = spark.range(30_000).select("id", (F.col("id") % 2).cast("int").alias("label"))
    mark = F.when(F.col("id") == 29_999, "GOOD WORDS IN CAPITALS").when(F.col("label") == 1, "plain words").otherwise("plain! words!")
    labelled = rows.select(mark.alias("text"), "label")
    seen = quality_classifier.train(labelled).weights
    without = quality_classifier.train(labelled.where("text NOT LIKE 'GOOD%'")).weights
    assert seen[0] > 0 and without[0] == 0


def test_main_text_of_unseen_pages():
    model = html_extraction.train(html_extraction.labelled_pages())
    page = ("<body><div id='header'><a href=/>Home</a></div><div class='post'><h1>A title</h1><p>A long paragraph, "
            "which tells &amp; tells.<script>x('<p>')</script><p>And\n more&nbsp;text. <div class='ad'>Buy now.</div></div>"
            "<section id='comments'><div class='comment'><p>I like this story.</p></div></section><footer>x</footer>")
    assert model.extract(page) == "A title\n\nA long paragraph, which tells & tells.\n\nAnd more text."
    assert model.extract(None) == model.extract("") == model.extract("<p></p><!-- open") == ""


def test_stray_end_tags_in_nested_pages_take_linear_time():
    def seconds(n: int) -> float:
        start = time.perf_counter()
        page = html_extraction.Page("<div>" * n + "</section>" * n + "text" + "</div>" * n)
        assert page.texts == [(n, "text")]
        return time.perf_counter() - start

    assert seconds(20_000) < 30 * min(seconds(2_000) for _ in range(3))


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archive_round_trip(spark, compression):
    html = "<p>" + "ä" * 100
    pages = spark.createDataFrame([(3, "u3", html), (1, "u\n1", html), (2, None, "short"), (4, "u4", "short"),
                                   (5, "u5", None)], "page_id long, url string, html string")
    path = fresh_workspace(spark, "warc-test")
    warc.write_archive(warc.page_records(pages), path, compression=compression)
    rows = {r["record_id"][9:]: r for r in warc.read_archive(spark, path).collect()}
    assert {k: r["record_type"] for k, r in rows.items()} == dict.fromkeys("1245", "response") | {"3": "revisit"}
    assert rows["3"]["refers_to"] == "urn:page:1" and rows["3"]["payload_bytes"] == 203
    assert rows["1"]["payload"].decode() == html and rows["5"]["payload"] == b"" and rows["1"]["target_uri"] == "u 1"
    filtered = warc.read_archive(spark, path).where("record_type = 'revisit'")
    assert filtered.count() == 1 and " Filter " not in filtered._jdf.queryExecution().executedPlan().toString()


def test_stages_on_odd_and_no_rows(spark, docs, tmp_path):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for rows in (docs, docs.limit(0)):
        for _, apply in corpus_pipeline.STAGES[:-1]:
            rows = apply(spark, rows, str(tmp_path))
            assert rows.columns == docs.columns
        left = {r["doc_id"] for r in corpus_pipeline.deal_shards(spark, rows, str(tmp_path)).collect()}
        assert left <= {4, 9, 10}


def test_texts_without_a_language_are_kept(spark):
    # made-up texts: many words of one alphabet make a reference, a few of another have none
    greek = " ".join("".join(draw.choices("αβγδεζηθικλ", k=5)) for _ in range(150)) + "."
    rows = [(i, prose(400) + ".", "en") for i in range(40)] + [(40, greek, None), (41, greek, "el"), (42, "word " * 50, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"]: r["rules"]["kept"] for r in quality_rules.apply_rules(docs).where("doc_id >= 40").collect()}
    assert kept == {40: True, 41: True, 42: False}
