"""Classifiers on held-out rows; searches and groups against brute force."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from assayflow.llm import corpus, language, neighbours, quality, simhash, toxicity


def test_language_of_held_out_texts(documents):
    model = language.fit(documents.where(~corpus.held_out(F.col("doc_id"))))
    rows = language.identify(documents, model).collect()
    assert len(rows) == documents.count() and model.languages == ("de", "en")
    assert all(r["lang_pred"] == r["lang"] for r in rows if r["doc_id"] < 100)
    assert all(r["lang_pred"] == "und" and r["rejected"] for r in rows if r["doc_id"] in (100, 101, 102))
    nothing = language.fit(documents.limit(0))
    assert {r["lang_pred"] for r in language.identify(documents, nothing).collect()} == {"und"}


@pytest.fixture(scope="module")
def judged(spark):
    """Made-up prose; toxic rows hold made-up insults, bad ones shout."""
    r = random.Random(5)
    syllables = [a + b for a, b in itertools.product("bdfglmnprst", ("a", "en", "is", "or", "u"))]
    word = lambda: "".join(r.choice(syllables) for _ in range(r.randint(1, 4)))
    rows = []
    for i in range(900):
        words = [word() for _ in range(r.randint(40, 120))]
        toxic, good = int(i % 5 == 0), int(i % 7 != 0)
        for _ in range(4 * toxic):
            words.insert(r.randrange(len(words)), r.choice(("wretchling", "scoundrelish", "nitwitted")))
        text = " ".join(words)
        rows.append((i, text if good else text.upper().replace(" ", "!! "), toxic, good))
    rows += [(1000, None, 0, 1), (1001, "", 0, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    return df.select("doc_id", "text"), df.select("doc_id", "toxic", "quality")


@pytest.mark.parametrize("module, label", [(toxicity, "toxic"), (quality, "quality")])
def test_held_out_accuracy(judged, module, label):
    docs, labels = judged
    model = module.fit(docs, labels)
    rows = module.score(docs, model).join(labels, "doc_id").where(corpus.held_out(F.col("doc_id"))).collect()
    assert len(rows) > 100 and all(0 <= r["score"] <= 1 for r in rows)
    assert np.mean([r["predicted"] == r[label] for r in rows]) > 0.93
    empty = module.fit(docs, labels.limit(0))
    assert module.score(docs, empty).where("score != 0.5").count() == 0


def test_insults_that_ordinary_texts_quote_are_found(spark):
    """Made-up prose; some ordinary rows also hold a made-up insult, once."""
    r = random.Random(8)
    syllables = [a + b for a, b in itertools.product("bdfglmnprst", ("a", "en", "is", "or", "u"))]
    rows = []
    for i in range(900):
        words = ["".join(r.choice(syllables) for _ in range(r.randint(1, 4))) for _ in range(60)]
        toxic = int(i % 5 == 0)
        for at in (5, 20, 31, 45) if toxic else (31,) if i % 40 == 1 else ():
            words[at] = "scoundrelish"
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert b"scoundrel" in model.toxic and b"scoundrel" not in model.ordinary
    found = toxicity.score(docs, model).where(corpus.held_out(F.col("doc_id"))).toPandas()
    assert found["predicted"][found["toxic"] == 1].mean() > 0.9 and found["predicted"][found["toxic"] == 0].mean() < 0.05


def test_nearest_neighbours_recall_and_odd_vectors(spark):
    x = np.random.default_rng(3).normal(size=(400, 16)).astype(np.float32)
    x[7] = x[3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (950, [0.0] * 16), (1000, [float("nan")] * 16), (1050, [1.0, None] * 8), (1100, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(df, df.where("vec_id % 50 = 0 or vec_id = 7"), 5).toPandas()
    y = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    hits = 0
    for q in [7, *range(0, 400, 50)]:
        near = y @ y[q]
        near[q] = -2
        want = np.lexsort((np.arange(400), -near))[:5]
        got = found[found["query_id"] == q].sort_values("rank")
        assert np.allclose(got["score"], near[got["vec_id"]]) and len(got) == 5
        hits += len(set(want) & set(got["vec_id"]))
    assert hits >= 0.9 * 45 and found["query_id"].max() < 400
    few = neighbours.nearest(df.where("vec_id < 3"), df.where("vec_id = 0"), 5)
    assert few.count() == 2


def test_repeated_vectors_take_no_places(spark):
    x = np.random.default_rng(6).normal(size=(60, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] * 6, "vec_id long, embedding array<double>")
    one_bucket = neighbours.Hashing(tables=1, directions=1, width=1e6, probes=3)
    found = neighbours.nearest(df, df.where("vec_id < 5"), 5, hashing=one_bucket).toPandas()
    y = x / np.linalg.norm(x, axis=1)[:, None]
    for q in range(5):
        near = y @ y[q]
        near[q] = -2
        assert found[found["query_id"] == q].sort_values("rank")["vec_id"].tolist() == np.argsort(-near)[:5].tolist()


def test_rows_are_sent_once_to_many_queries(spark, monkeypatch):
    vector = F.array(F.sin("id").cast("float"), F.cos("id").cast("float")).alias("v")
    rows = spark.range(6000).select("id", vector, F.lit(1).cast("long").alias("bucket"))
    assert neighbours._deal(rows, rows).count() == 12000
    monkeypatch.setattr(neighbours, "BLOCK_NUMBERS", 4000)
    dealt = neighbours._deal(rows, rows)
    assert dealt.count() == 6000 * 3 * 2 and dealt.select("key").distinct().count() == 9
    best = neighbours._compare(rows, rows, 1).groupBy("query_id").agg(F.max_by("vec_id", "score").alias("vec_id"))
    # Steps of 710 are almost whole turns.
    assert best.where("abs(vec_id - query_id) % 710 != 0").count() == 0 and best.count() == 6000


def _groups(ids, fp, bits):
    root = list(range(len(fp)))
    for i, j in itertools.combinations(range(len(fp)), 2):
        if (int(fp[i]) ^ int(fp[j])).bit_count() <= bits and root[i] != root[j]:
            a, b = root[i], root[j]
            root = [a if x == b else x for x in root]
    return [min(ids[j] for j in range(len(fp)) if root[j] == root[i]) for i in range(len(fp))]


def test_near_duplicate_groups_equal_all_pairs(spark):
    r = random.Random(4)
    base = [" ".join(r.choice("red green blue black white pink".split()) + str(r.randint(0, 40)) for _ in range(60)) for _ in range(30)]
    texts = base + [t.replace(t.split()[k], "other", 1) for t in base[:12] for k in (1, 30, 58)] + ["", None, "a b", "A  b", "a b"]
    ids = r.sample(range(1000), len(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, component_id string")
    got = {x["doc_id"]: x for x in simhash.near_duplicates(docs, max_bits=6).collect()}
    fp = [simhash.fingerprint(t) for t in texts]
    assert [got[i]["fingerprint"] for i in ids] == [f"{f:016x}" for f in fp] and fp[-5] == fp[-4] == 0
    assert [got[i]["component_id"] for i in ids] == _groups(ids, fp, 6)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert simhash.one_per_group(docs, max_bits=6).count() == len(set(_groups(ids, fp, 6)))


def test_one_large_key_is_linked_without_all_pairs():
    r = np.random.default_rng(0)
    fp = np.unique(np.uint64(12345) ^ (np.uint64(1) << r.integers(0, 64, (600, 2)).astype(np.uint64)).sum(1, dtype=np.uint64))
    a, b = simhash.key_links(np.zeros(len(fp), np.int64), fp, simhash.reference_fingerprints(8), 4)
    assert len(a) < len(fp)
    position = {int(f): i for i, f in enumerate(fp)}
    root = list(range(len(fp)))
    for x, y in zip(a, b):
        old, new = root[position[int(y)]], root[position[int(x)]]
        root = [new if k == old else k for k in root]
    want = _groups(list(range(len(fp))), fp, 4)
    assert len(set(zip(root, want))) == len(set(root)) == len(set(want))
