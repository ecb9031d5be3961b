"""Mixing against a plain statement of its targets; the rows are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from scoreline.llm.mixing import mix_sources, schedule_mix
from scoreline.llm.ordering import running_total

SCHEMA = "doc_id long, text string, source string, round int"


def _targets(sizes, weights, epochs, repeats):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), epochs * sum(sizes.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > repeats * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = repeats * sizes[s]
            left -= target[s]
        open_ -= full
    return target


@pytest.mark.parametrize("seed", [1, 2])
def test_takes_reach_the_targets(spark, seed):
    rng = random.Random(seed)
    names = [None, "B", "a", "é", "", "one-document", "empty"]
    rows = [(i, "word\t" * rng.randrange(60), rng.choice(names[:5]), 7) for i in range(400)]
    rows += [(900, "w " * 35, "one-document", 7), (901, None, "empty", 7)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = schedule_mix(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes = {s: sum((t or "").split().__len__() for _, t, x, _ in rows if x == s) for s in names}
    expected = _targets(sizes, (3, 1, 2), 1.5, 2)
    for s in names:
        own = [r for r in got if r.source == s]
        assert own[0].target == pytest.approx(expected[s])
        assert {r.source_size for r in own} == {sizes[s]}
        assert sum(r.taken for r in own) == round(expected[s])
        assert all(0 <= r.taken <= r.size for r in own)


def test_mix_repeats_whole_rows_and_reruns_agree(spark):
    rows = [(i, f"text {i} " * 5, "ab"[i % 9 == 0], None) for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    first, again = mix_sources(docs).collect(), mix_sources(docs.repartition(7)).collect()
    assert first == again
    assert {tuple(r) for r in first} <= set(rows)
    assert max(sum(r.doc_id == i for r in first) for i in range(200)) == 2


def test_sources_that_are_full_at_once(spark):
    rows = [(i, "word " * 10, "a", 0) for i in range(30)] + [(100 + i, "word " * 10, "b", 0) for i in range(10)]
    got = schedule_mix(spark.createDataFrame(rows, SCHEMA)).groupBy("source_size").agg(F.first("target"), F.sum("taken")).collect()
    assert sorted(map(tuple, got)) == [(100, 150, 150), (300, 450, 450)]


def test_rows_without_id_stay_in_the_mix(spark):
    rows = [(None, f"text {i}", "a", i) for i in range(50)] + [(i, f"text {i}", "a", i) for i in range(50)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in got} == set(rows)


def test_very_long_text(spark):
    rows = [(1, "word " * 2_000_000, "a", 0), (2, "word", "b", 0)]
    got = schedule_mix(spark.createDataFrame(rows, SCHEMA)).groupBy("doc_id").agg(F.sum("taken")).collect()
    assert dict(map(tuple, got))[1] == 3_000_000


def test_odd_tables(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(1, "a b", "x", 1), (1, "a b", "x", 1), (None, "c", "x", 1), (2, None, None, None)]
    got = schedule_mix(spark.createDataFrame(rows, SCHEMA)).groupBy("doc_id").agg(F.sum("taken"), F.first("source_size")).collect()
    assert {r[0]: r[2] for r in got} == {1: 3, None: 3, 2: 0}


def test_running_total_covers_each_group_once(spark):
    rows = [(i % 3 == 0, i, i % 5) for i in range(1000)]
    got = running_total(spark.createDataFrame(rows, "g boolean, id long, v long"), ["g"], ["id"], "v", "before").collect()
    for g in (True, False):
        own = sorted((r.before, r.before + r.v) for r in got if r.g == g)
        assert own[0][0] == 0 and all(a[1] == b[0] for a, b in zip(own, own[1:]))
