"""Near copies by MinHash against a comparison of all pairs of sets."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tunelens.llm import minhash
from tunelens.llm.minhash import group_near_copies

from .support import ODD_TEXTS, documents, keyed
from .test_grouping import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def plain_set(text):
    tokens = WORD.findall((text or "").translate(LOWER))
    return set(zip(tokens, tokens[1:], strict=False)) if len(tokens) > 1 else set(tokens)


def plain_components(texts):
    sets = [plain_set(t) for t in texts]
    links = []
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                links.append((i, j))
    return sets, components(range(len(texts)), links)


def edited(rng, tokens, edits):
    tokens = list(tokens)
    for _ in range(edits):
        tokens[rng.randrange(len(tokens))] = f"new{rng.randrange(10**6)}"
    return " ".join(tokens)


@pytest.mark.parametrize("part_shingles", [1 << 18, 400])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, part_shingles):
    monkeypatch.setattr(minhash, "PART_SHINGLES", part_shingles)
    rng = random.Random(8)
    texts = list(ODD_TEXTS) + ["one", "ONE", "one two", "two one", "a b c d e f", "a b c d e g", "a b c d e f h"]
    for size in (12, 40, 60):  # made-up texts with copies around the limit
        origin = [f"w{rng.randrange(10**4)}" for _ in range(size)]
        texts += [edited(rng, origin, rng.randrange(0, size // 7)) for _ in range(60)]
    texts += [texts[-1]] * 5
    rng.shuffle(texts)
    docs = documents(spark, texts).withColumn("n", F.lit("clash")).withColumn("node", F.lit(0))
    rows = keyed(group_near_copies(docs))
    sets, expected = plain_components(texts)
    for i in range(len(texts)):
        found = rows[i]["near_copies"]
        assert (found["n_shingles"], found["component_id"]) == (len(sets[i]), expected[i])
        assert found["kept"] == (expected[i] == i)
        assert (rows[i]["text"], rows[i]["n"], rows[i]["node"]) == (texts[i], "clash", 0)


def test_keys_may_be_null_or_repeat_and_tables_empty(spark):
    rows = [(None, "a b c"), (5, "a b c"), (5, "a b c"), (3, "x y"), (None, "only nulls"), (None, "only nulls"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = group_near_copies(docs).select("doc_id", "text", "near_copies.component_id", "near_copies.kept").collect()
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(
        map(
            str,
            [
                (None, "a b c", 5, False),
                (5, "a b c", 5, True),
                (5, "a b c", 5, True),
                (3, "x y", 3, True),
                (None, "only nulls", None, True),
                (None, "only nulls", None, True),
                (None, None, None, True),
            ],
        )
    )
    assert group_near_copies(docs.where("false")).count() == 0
