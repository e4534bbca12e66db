"""Ranked search and hard negatives against plain versions that score every row."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunelens.llm import hard_negatives, search
from tunelens.llm.hard_negatives import SortedLists, mine_hard_negatives, whole_vectors
from tunelens.llm.search import rank_documents, share_sums

from .support import ODD_TEXTS, documents, random_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def plain_ranking(docs, items, best):
    """Scores every document for every item by the formula."""
    counted = [(key, Counter(TERM.findall((text or "").translate(LOWER)))) for key, text in docs]
    counted = [(key, c) for key, c in counted if c]
    total, length = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        asked = set(TERM.findall((text or "").translate(LOWER)))
        scores = []
        for key, c in counted:
            damp = 10 + (90 * sum(c.values()) * total) // length
            score = 0
            for t in asked & set(c):
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
                score += weight * ((1_000_000_000 * c[t]) // (1000 * c[t] + 8 * damp))
            if score > 0:
                scores.append((-score, key is None, key or 0, key))
        for rank, (score, _, _, key) in enumerate(sorted(scores)[:best], 1):
            found.append((item, rank, key, -score))
    return Counter(found)


@pytest.mark.parametrize("block_terms,chunk", [(1 << 15, 1024), (40, 3)])
def test_ranking_equals_plain_scores(spark, monkeypatch, block_terms, chunk):
    monkeypatch.setattr(search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(search, "CHUNK", chunk)
    words = ["one", "Two", "three3", "é", "FOUR", "x", "İ", "five-six", "seven", "\U0001f600"]
    texts = ODD_TEXTS + random_texts(words, 80, 30, 5)
    docs = documents(spark, texts + texts[-3:]).withColumn("score", F.lit("clash"))
    docs = docs.withColumn("doc_id", F.expr("nullif(doc_id, 20)"))
    asked = ["one two", "one two three3 seven", "Two THREE3 one x x", None, "", "unknown", "é seven one two", "one two"]
    asked += random_texts(words, 12, 9, 6)
    items = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(asked)], "item_id long, text string, rank int")
    rows = Counter(tuple(r) for r in rank_documents(docs, items, best=7).collect())
    plain = plain_ranking([(r["doc_id"], r["text"]) for r in docs.collect()], [(i // 2, t) for i, t in enumerate(asked)], 7)
    assert rows == plain


def test_ranking_of_empty_tables(spark):
    docs, items = documents(spark, ["a b", None]), spark.createDataFrame([], "item_id long, text string")
    assert rank_documents(docs, items).count() == 0
    asked = spark.createDataFrame([(1, "a")], items.schema)
    assert rank_documents(docs.where("false"), asked).count() == 0
    assert rank_documents(docs, asked).columns == ["item_id", "rank", "doc_id", "score"]


def test_shared_sums_add_up_with_less_work():
    rng = random.Random(3)
    queries = [set(rng.sample(range(30), 12)) | {40, 41, 42, 43} for _ in range(40)] + [set(), {50}]
    plan = share_sums(queries, 51)
    values = np.random.default_rng(1).integers(0, 100, (51, 7))
    for query, scores in zip(queries, plan.scores(values), strict=True):
        assert (scores == values[sorted(query)].sum(axis=0)).all()
    additions = plan.size - 51 + sum(max(0, len(p) - 1) for p in plan.parts)
    assert additions < 0.6 * sum(max(0, len(q) - 1) for q in queries)


def plain_negatives(rows, positives=5, negatives=10):
    """Mines by scoring all rows for each anchor. ``rows`` are (id, label, vector)."""
    kept = []
    for at, (own, label, vector) in enumerate(rows):
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            kept.append((own, (label + 1) % 10 if own % 7 == 0 else label, [math.floor(256 * x) for x in vector], at))
    found = []
    for own, label, vector, at in kept:
        if own % 100:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, n, other) for i, other, v, n in kept if n != at)
        for p, p_id, *_ in [s for s in scored if s[3] == label][:positives]:
            fit = [s for s in scored if s[3] != label and 30 * -p <= 100 * -s[0] <= 90 * -p]
            found += [(own, p_id, rank, s[1], -p, -s[0]) for rank, s in enumerate(fit[:negatives], 1)]
    return Counter(found)


@pytest.mark.parametrize("block,group,depth", [(4096, 1024, 16), (60, 2, 1)])
def test_negatives_equal_plain_search(spark, monkeypatch, block, group, depth):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", group)
    monkeypatch.setattr(hard_negatives, "FIRST_DEPTH", depth)
    rng = random.Random(9)
    rows = [(i, rng.randrange(10), [rng.gauss(0, 0.3) for _ in range(6)]) for i in range(500)]
    rows += [(i, i % 4, [0.5, 0.25, 0.0, 0.0, 0.0, 0.0]) for i in range(500, 560)]  # equal vectors tie
    rows += [(600, None, [1.0] * 6), (700, 1, None), (800, 2, [0.0] * 6), (801, 3, [float("nan")] + [1.0] * 5)]
    rows += [(802, 3, [None] + [1.0] * 5), (803, 3, [float("-inf")] + [1.0] * 5)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("rank", F.lit(1))
    label = F.expr("if(vec_id % 7 = 0, (label + 1) % 10, label)")
    mined = mine_hard_negatives(whole_vectors(table.repartition(5), "vec_id", "embedding", label), F.col("id") % 100 == 0)
    assert Counter(tuple(r) for r in mined.collect()) == plain_negatives(rows)


def test_negatives_of_odd_tables(spark):
    schema = "vec_id long, label int, embedding array<double>"
    empty = whole_vectors(spark.createDataFrame([], schema), "vec_id", "embedding", F.col("label"))
    assert mine_hard_negatives(empty, F.col("id") % 100 == 0).count() == 0
    # A repeated row is a row of its own, and a short vector ends in zeros.
    rows = [(100, 1, [1.0, 1.0]), (100, 1, [1.0, 1.0]), (3, 2, [1.0]), (4, None, [1.0, 0.0])]
    table = whole_vectors(spark.createDataFrame(rows, schema), "vec_id", "embedding", F.col("label"))
    found = mine_hard_negatives(table, F.col("id") % 100 == 0).collect()
    assert [tuple(r) for r in found] == [(100, 100, 1, 3, 2 * 256**2, 256**2)] * 2


def test_search_stops_early_where_dimensions_differ():
    rng = np.random.default_rng(4)
    vectors = (rng.pareto(1.2, (20000, 4)) * 100).astype(np.int64)
    lists, anchor = SortedLists(vectors), np.array([5, 3, 1, 2])
    best = np.sort(vectors @ anchor)[-10]
    read = 0
    for new, _, threshold in lists.read(anchor):
        read += len(new)
        if threshold < best:
            break
    assert read < 2000
