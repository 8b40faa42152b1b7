"""Both networks on held-out rows of small made-up tables, and their gradients."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pricepulse.llm.language import LanguageNetwork, _gradients, document_languages, learn_languages
from pricepulse.llm.quality import good_documents, quality_scores
from pricepulse.llm.text_arrays import text_rows
from pricepulse.llm.training import examples, held_out

SYLLABLES = {"xa": "ka to mi ru se no ha".split(), "xb": "sch ung ver lich keit ein".split(), "xc": "éau oux ier lle çon tre".split()}


def prose(seed: int, lang: str, words: int) -> str:
    own = random.Random(seed)
    return " ".join("".join(own.choices(SYLLABLES[lang], k=own.randint(1, 3))) for _ in range(words))


def tables(spark):
    rows, labels = [], []
    for i in range(400):
        lang, good = sorted(SYLLABLES)[i % 3], i % 4 != 0
        text = prose(i, lang, 20 + i % 80)
        rows.append((i, text if good else text.replace(" ", " $$## "), None if i % 11 == 0 else lang, 0.0))
        labels.append((i, int(good)))
    rows += [(1000, None, "xa", 0.0), (1001, "", "xb", 0.0), (1002, "12 34 !?", "xc", 0.0), (1003, prose(1, "xb", 30_000), None, 0.0)]
    return (spark.createDataFrame(rows, "doc_id long, text string, lang string, score double"),
            spark.createDataFrame([*labels, (1001, None), (7777, 1)], "doc_id long, quality int"))


def test_quality(spark):
    documents, labels = tables(spark)
    rows = {r["doc_id"]: r for r in quality_scores(documents, labels).collect()}
    truth = {r["doc_id"]: r["quality"] for r in labels.collect() if r["doc_id"] < 400}
    assert len(rows) == 404 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows.values())
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in rows.items())
    tested = [i for i in truth if rows[i]["held_out"]]
    assert np.mean([rows[i]["predicted"] == truth[i] for i in tested]) > 0.95
    again = {r["doc_id"]: r["score"] for r in quality_scores(documents.repartition(3), labels).collect()}
    assert all(abs(again[i] - r["score"]) < 1e-5 for i, r in rows.items())
    kept = good_documents(documents, labels)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in rows.items() if r["predicted"]}
    assert {r["score"] for r in quality_scores(documents, labels.limit(0)).collect()} == {0.5}
    assert quality_scores(documents.limit(0), labels).count() == 0


def test_languages(spark):
    documents, _ = tables(spark)
    rows = {r["doc_id"]: r for r in document_languages(documents).collect()}
    tested = [i for i in range(400) if rows[i]["held_out"]]
    assert np.mean([rows[i]["lang_pred"] == sorted(SYLLABLES)[i % 3] for i in tested]) > 0.95
    assert [rows[i]["lang_pred"] for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "xb"]
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    assert {r["lang_pred"] for r in document_languages(documents.drop("lang").selectExpr("*", "string(null) as lang")).collect()} == {"und"}
    assert document_languages(documents.limit(0)).count() == 0


def test_backpropagation_matches_differences():
    texts = [prose(i, "xb", 9) for i in range(4)]
    network = learn_languages(texts, np.array([0, 1, 0, 1]), ["a", "b"], steps=1, batch=4)
    network = LanguageNetwork(network.names, {k: w.astype(np.float64) for k, w in network.weights.items()})
    codes = np.random.default_rng(1).integers(1, 255, (6, 3)).astype(np.uint8)
    length, truth = np.array([6, 4, 6]), np.array([0, 1, 1])

    def loss() -> float:
        answers = network.position_answers(codes).astype(float)
        chance = answers - np.log(np.exp(answers).sum(axis=1, keepdims=True))
        inside = np.arange(6)[:, None] < length
        return -(chance[:, truth, np.arange(3)] * inside).sum() / length.sum()

    found = _gradients(network, codes, length, truth)
    for name, place in (("on_state", (3, 2)), ("back_state", (20, 1)), ("on_in", (9, codes[2, 0])), ("back_out", (1, 3))):
        weight = network.weights[name]
        weight[place] += 1e-2
        above = loss()
        weight[place] -= 2e-2
        below = loss()
        weight[place] += 1e-2
        assert abs((above - below) / 2e-2 - found[name][place]) < 1e-4


def test_scores_do_not_depend_on_the_batch():
    texts = [prose(i, "xc", 5 + 9 * i) for i in range(8)] + ["", "a"]
    network = learn_languages(texts[:8], np.arange(8) % 2, ["a", "b"], steps=2)
    together = network.score(*text_rows(pa.array(texts)))
    alone = np.concatenate([network.score(*text_rows(pa.array([text]))) for text in texts])
    assert np.allclose(together, alone, atol=1e-5)


def test_long_labelled_texts_are_learned_from(spark):
    rows = [(i, (prose(i, "xa", 6000) + " ") if i % 2 else prose(i, "xb", 6000).replace(" ", " $$## ")) for i in range(60)]
    assert min(len(text) for _, text in rows) > 20_000
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality_scores(documents, labels).collect()}
    assert all((score > 0.5) == (i % 2 == 1) for i, score in scores.items())


def test_a_dominant_label_is_cut_to_the_same_first_rows(spark):
    documents = spark.range(30_000).selectExpr("id as doc_id", "concat('text ', id) as text")
    labels = documents.selectExpr("doc_id", "if(doc_id % 1000 = 0, 'rare', 'common') as label")
    texts, truth, names = examples(documents, labels, 100)
    wanted = (labels.where(~held_out()).withColumn("h", F.xxhash64("doc_id")).orderBy("h").toPandas()
              .groupby("label").head(100))
    assert sorted(texts) == sorted("text " + wanted["doc_id"].astype(str))
    assert names == ["common", "rare"] and (truth == 0).sum() == 100
