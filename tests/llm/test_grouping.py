"""Near duplicates, shards and the source mix against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tunelens.llm import components as star_components
from tunelens.llm import sharding, simhash
from tunelens.llm.components import component_centres
from tunelens.llm.mixing import mix_sources
from tunelens.llm.sharding import assign_shards
from tunelens.llm.simhash import fingerprint_links, group_near_duplicates

from .support import ODD_TEXTS, documents, keyed, random_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(nodes, links):
    """Smallest node that each node can reach."""
    least = {n: n for n in nodes}

    def root(n):
        while least[n] != n:
            n = least[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        least[b] = a
    return {n: root(n) for n in nodes}


def plain_fingerprint(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_copies(n):
    base = random_texts([f"w{i}" for i in range(300)], n, 250, 7)
    rng = random.Random(8)
    return base + base[: n // 2] + [t.upper() + f" end{i}" for i, t in enumerate(base)] + [t[rng.randint(0, 9) :] for t in base]


def test_near_duplicate_groups(spark):
    texts = ODD_TEXTS + near_copies(80)
    prints = [plain_fingerprint(t) for t in texts]
    close = [(i, j) for j in range(len(texts)) for i in range(j) if (prints[i] ^ prints[j]).bit_count() <= 4]
    expected = components(range(len(texts)), close)
    found = keyed(group_near_duplicates(documents(spark, texts)))
    for i in range(len(texts)):
        assert found[i].near_duplicates.fingerprint == f"{prints[i]:016x}", texts[i]
        assert found[i].near_duplicates.component_id == expected[i]


@pytest.mark.parametrize("part_size", [8, 4096])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, part_size):
    """Crowded neighbourhoods, cut into many parts: no component may fall apart."""
    monkeypatch.setattr(simhash, "PART_SIZE", part_size)
    rng = random.Random(9)
    prints = {0, 2**64 - 1, 1 << 63}
    for spread in (1, 2, 3, 5, 8):
        centre = rng.getrandbits(64)
        for _ in range(60):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), spread)))
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    table = spark.createDataFrame([(p,) for p in signed], "fp long")
    links = {(r.a, r.b) for r in fingerprint_links(table).collect()}
    apart = lambda a, b: ((a ^ b) % (1 << 64)).bit_count()
    assert all(apart(a, b) <= 64 for a, b in links)
    close = [(a, b) for j, b in enumerate(signed) for a in signed[:j] if apart(a, b) <= 4]
    assert components(signed, links) == components(signed, close)


@pytest.mark.parametrize("large", [star_components.LARGE, 3])
def test_component_centres_of_chains_and_stars(spark, monkeypatch, large):
    monkeypatch.setattr(star_components, "LARGE", large)
    rng = random.Random(10)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(7, 7)]
    edges += [(rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(120)]
    rng.shuffle(edges)
    found = {r.node: r.centre for r in component_centres(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = components({n for e in edges for n in e}, edges)
    assert found == {n: c for n, c in expected.items() if n != c}


@pytest.mark.parametrize("part_rows", [sharding.PART_ROWS, 20])
@pytest.mark.parametrize("shards", [1, 5, 16])
def test_shards_are_equal_and_slots_gapless(spark, monkeypatch, shards, part_rows):
    monkeypatch.setattr(sharding, "PART_ROWS", part_rows)  # with 20, repeated keys are numbered in parts
    docs = documents(spark, [str(i) for i in range(400)])
    hot = docs.withColumn("doc_id", F.when(F.col("doc_id") < 150, 7).when(F.col("doc_id") < 170, None).otherwise(F.col("doc_id")))
    slots = defaultdict(list)
    for row in assign_shards(hot, shards=shards).collect():
        slots[row.placement.shard].append(row.placement.slot)
    sizes = [len(slots[s]) for s in range(shards)]
    assert sum(sizes) == 400 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_one_more_shard_moves_few_rows(spark):
    docs = documents(spark, [str(i) for i in range(3000)])
    before, after = (keyed(assign_shards(docs, shards=n)) for n in (10, 11))
    moved = sum(before[i].placement.shard != after[i].placement.shard for i in before)
    assert moved < 1200  # dealing by remainder would move about 2700


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, epochs=2):
    """Water-filling by repetition: clamp who is above the cap, share the rest out again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    targets, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > epochs * sizes[s]}
        if not over:
            return targets | {s: left * weight[s] / total for s in free}
        targets |= {s: epochs * sizes[s] for s in over}
        left -= sum(epochs * sizes[s] for s in over)
        free -= over
    return targets


def test_mix_meets_its_targets(spark):
    rng = random.Random(11)
    sources = [rng.choice(["web"] * 9 + ["Books", "é", "\U0001f600", "", None]) for _ in range(1500)]
    texts = random_texts(["a", "bb"], 1500, 120, 12)
    docs = documents(spark, texts, sources)
    sizes, taken = Counter(), Counter()
    first, again = (keyed(mix_sources(docs.repartition(n))) for n in (2, 5))
    for i, text in enumerate(texts):
        n = len(WORD.findall(text))
        assert first[i].mix.size == n and 0 <= first[i].mix.copies <= 2
        assert first[i].mix == again[i].mix
        sizes[sources[i]] += n
        taken[sources[i]] += n * first[i].mix.copies
    targets = plain_targets(sizes)
    for i, row in first.items():
        assert row.mix.source_size == sizes[sources[i]]
        assert row.mix.target == pytest.approx(targets[sources[i]])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 120


@pytest.mark.parametrize("seed", range(3))
def test_long_documents_of_a_small_source_do_not_spoil_its_target(spark, seed):
    texts = ["a " * 3000, "b " * 2500] + ["c " * n for n in range(20, 120)] + ["d " * 700] * 20
    docs = documents(spark, texts, ["small"] * 102 + ["other"] * 20)
    rows = mix_sources(docs, seed=seed, weights=(1.0, 1.0), share=1.9).select("source", "mix.*").collect()
    for source in ("small", "other"):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 400
    assert sum(r["size"] for r in rows) == sum(len(t.split()) for t in texts)


@pytest.mark.parametrize("operator", [group_near_duplicates, assign_shards, mix_sources])
def test_odd_tables(spark, operator):
    docs = documents(spark, ODD_TEXTS)
    assert operator(docs.where("doc_id < 0")).count() == 0
    doubled = docs.union(docs).selectExpr("*", "1 as fp", "2 as mark", "3 as size", "4 as cell", "5 as `a.b`", "6 as result")
    result = operator(doubled, into="result")
    assert sorted(result.columns) == sorted(doubled.columns)
    assert result.count() == 2 * len(ODD_TEXTS)


def test_close_pairs_is_complete_within_a_tree():
    rng = np.random.default_rng(13)
    fps = np.sort(rng.integers(0, 1 << 12, 300))
    tree = simhash._Tree(np.zeros(300, np.int64), fps)
    top = np.arange(len(tree.ones[-1]))
    pairs = [p for a, b in simhash.close_pairs(tree, tree, (top, top), 2) for p in zip(a.tolist(), b.tolist(), strict=True)]
    expected = [(i, j) for i in range(300) for j in range(i + 1, 300) if int(fps[i] ^ fps[j]).bit_count() <= 2]
    assert sorted(pairs) == expected


@pytest.mark.parametrize("whole", [False, True])
def test_parts_that_do_not_hang_together_keep_all_their_links(monkeypatch, whole):
    monkeypatch.setattr(simhash, "FRONTIER", simhash.FANOUT**2)  # close pairs come in many batches
    fps, other = np.random.default_rng(14).integers(-(1 << 63), (1 << 63) - 1, (2, 160))
    near = fps[:: simhash.FANOUT]
    other[:: simhash.FANOUT] = near ^ 1  # one link below each node
    row = {"fps": fps.tolist(), "whole": whole, "other_fps": other.tolist(), "other_whole": True}
    links = [x for batch in simhash._link_across(2)([pa.RecordBatch.from_pylist([row])]) for x in batch.to_pylist()]
    found = {frozenset(link.values()) for link in links}
    assert found <= {frozenset((f, f ^ 1)) for f in near.tolist()}
    assert len(found) == (1 if whole else len(near))
