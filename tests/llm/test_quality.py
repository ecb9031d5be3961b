"""Counts against plain Python and held-out accuracy on labelled documents."""

import os
import random
import re

from pyspark.sql import functions as F

from scoreline.llm.quality import judge_quality, keep_good_documents, train_quality_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _expected(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_counts_equal_plain_python(spark):
    rng = random.Random(1)
    parts = ["a", "é", "b#", "\n", " ", "\r", "x y z", "🙂", "one two three four five six seven eight nine\n", "\x0b", "|"]
    texts = [None, "", "\n\n", "a\na", *(" ".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: tuple(r)[1:7] for r in judge_quality(docs, None).collect()}
    assert got == {i: _expected(t) for i, t in enumerate(texts)}


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(3)) == 0
    model = train_quality_model(docs, labels.where(~held))
    label = labels.where(held).select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").otherwise("bad").alias("label"))
    got = judge_quality(docs, model).join(label, "doc_id").where("not base_failed")
    kept = F.avg(F.col("kept").cast("int")).alias("kept")
    rates = {r.label: (r.kept, r.p) for r in got.groupBy("label").agg(kept, F.avg("quality").alias("p")).collect()}
    assert rates["good"][0] > 0.99 and rates["bad"][0] < 0.1 and rates["toxic"][0] < 0.25
    assert rates["good"][1] > 0.9 > 0.2 > rates["bad"][1]


def test_toxic_words_count_in_long_texts(spark):
    """Made-up words: 'zorg' marks toxic texts, and one among hundreds of others is enough."""
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=rng.choice([30, 800])) + ["zorg"] * (i % 4 == 0)
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(i % 7 > 0), int(i % 4 == 0) or None))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    model = train_quality_model(table, table.drop("text"))
    got = {r.doc_id: r.toxicity >= 0.5 for r in judge_quality(table, model).collect()}
    assert got == {i: i % 4 == 0 for i in range(600)}
    assert not any(r.toxicity for r in judge_quality(table, train_quality_model(table, table.select("doc_id", "quality"))).collect())


def test_odd_tables(spark):
    schema = "doc_id long, text string, kept string, quality int"
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, quality int")
    empty = spark.createDataFrame([], schema)
    assert train_quality_model(empty, labels) is None
    assert judge_quality(empty, None).collect() == [] == keep_good_documents(empty, None).collect()
    long = " ".join(map(str, range(400_000)))
    rows = [(None, long, "a", 1), (1, long, "a", 1), (1, long, "a", 1), (2, None, None, None)]
    docs = spark.createDataFrame(rows, schema)
    assert train_quality_model(docs, labels) is None
    assert [tuple(r) for r in keep_good_documents(docs, None).collect()] == rows[:3]
