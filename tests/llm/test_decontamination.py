"""Benchmark passages: planted copies are found, also damaged ones, and nothing else."""

from __future__ import annotations

import random

import pytest

from tunelens.llm import decontamination
from tunelens.llm.decontamination import find_overlaps

from .support import ODD_TEXTS, documents, random_texts

VOCABULARY = [f"word{i}" for i in range(4000)]


def benchmark_table(spark, items):
    return spark.createDataFrame(list(enumerate(items)), "item_id long, text string")


@pytest.mark.parametrize("block", [50, 1_000_000])
def test_planted_passages(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    rng = random.Random(1)
    items = [" ".join(rng.choices(VOCABULARY, k=rng.randint(12, 40))) for _ in range(30)]
    texts, expected = list(ODD_TEXTS), {}
    for i, item in enumerate(items):
        words = item.split()
        before = rng.choices(VOCABULARY, k=rng.randint(0, 60))
        replaced = range(4, len(words), 8) if i % 2 else ()
        for at in replaced:
            words[at] = "other"
        expected[len(texts), i] = (len(before), (len(words) - len(replaced)) / len(words))
        texts.append(" ".join(before + words + rng.choices(VOCABULARY, k=20)).upper().replace(" ", ", \n"))
    texts += [" ".join(rng.choices(VOCABULARY, k=300)) for _ in range(50)]
    for i, item in enumerate(items):
        words = item.split()
        half = len(words) // 2
        if half >= 13:  # long enough to count by itself
            expected[len(texts), i] = (0, half / len(words))
        texts.append(" ".join(words[:half]))
    docs = documents(spark, texts)
    found = find_overlaps(docs.union(docs), benchmark_table(spark, [*items, None, "", "one two"])).collect()
    assert len(found) == len(expected)
    assert {(r.doc_id, r.item_id): (r.start_word, pytest.approx(r.overlap)) for r in found} == expected


def test_parts_of_an_item_and_copies_with_a_word_more_or_less(spark):
    words = random.Random(4).sample(VOCABULARY, 60)
    texts = [words[:45], words[15:], [*words[:30], "more", *words[30:]], words[:29] + words[30:], words[20:32]]
    found = find_overlaps(documents(spark, [" ".join(t) for t in texts]), benchmark_table(spark, [" ".join(words)]))
    places = {r.doc_id: (r.start_word, round(r.overlap * 60)) for r in found.collect()}
    assert places == {0: (0, 45), 1: (-15, 45), 2: (0, 30), 3: (-1, 30)}


def best_overlap(words, passage):
    """The largest share of ``passage`` found in ``words`` at any place that a seed can name."""

    def agree(at, k):
        return 0 <= at + k < len(words) and words[at + k] == passage[k]

    n, best = len(passage), 0
    if n < 5:
        return int(n and any(words[i : i + n] == passage for i in range(len(words))))
    for at in range(-n, len(words)):
        if any(all(k + i < n and agree(at, k + i) for i in mask) for k in range(n) for mask in decontamination.MASKS):
            for left, right in ((at, at), (at, at + 1), (at, at - 1), (at + 1, at), (at - 1, at)):
                best = max(best, *(sum(agree(left if k < cut else right, k) for k in range(n)) / n for cut in range(1, n)))
    return best


@pytest.mark.parametrize("n", [14, 15, 25, 31])
def test_short_items_with_a_word_put_in_or_left_out_anywhere(spark, n):
    item = random.Random(n).sample(VOCABULARY, n)
    texts = [[*item[:i], "more", *item[i:]] for i in range(n + 1)] + [item[:i] + item[i + 1 :] for i in range(n)]
    docs = documents(spark, ["before it " + " ".join(words) + " and after" for words in texts])
    found = find_overlaps(docs, benchmark_table(spark, [" ".join(item)]))
    assert sorted(r.doc_id for r in found.collect()) == list(range(2 * n + 1))


def test_items_of_few_words_stand_as_they_are(spark):
    docs = documents(spark, ["A b, c d e", "b c", "a c b d", None, "", "b c b c"])
    items = benchmark_table(spark, ["b c", "d", "a b c d", "", None, "a b c d e f"])
    found = {(r.doc_id, r.item_id, r.start_word, r.overlap) for r in find_overlaps(docs, items).collect()}
    whole = {(0, 0, 1), (1, 0, 0), (5, 0, 0), (0, 1, 3), (2, 1, 3), (0, 2, 0)}
    assert found == {(*place, 1.0) for place in whole} | {(0, 5, 0, 5 / 6)}
    assert {r.item_id for r in find_overlaps(docs, items, min_words=5).collect()} == {5}


def test_repetitive_texts_match_the_exhaustive_comparison(spark):
    texts, items = random_texts(["a ", "b ", "c "], 40, 40, 2), random_texts(["a ", "b ", "c "], 20, 14, 3)
    found = {(r.doc_id, r.item_id): r.overlap for r in find_overlaps(documents(spark, texts), benchmark_table(spark, items)).collect()}
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            best = best_overlap(text.split(), item.split())
            assert found.get((i, j)) == (pytest.approx(best) if best >= 0.8 else None)


def test_empty_tables(spark):
    docs, items = documents(spark, ["one two three four five six"]), benchmark_table(spark, ["one two three four five six"])
    assert find_overlaps(docs, items).count() == 1
    assert find_overlaps(docs.where("doc_id < 0"), items).count() == 0
    assert find_overlaps(docs, items.where("item_id < 0")).count() == 0
    clashing = docs.selectExpr("*", "1 as words", "2 as item", "3 as seed", "4 as at", "5 as `a.b`")
    assert find_overlaps(clashing, items).count() == 1
