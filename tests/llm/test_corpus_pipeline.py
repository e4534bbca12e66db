"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_benchmark_text, keep_good_text, keep_one_of_each_group, mix, run, shard

PASSAGE = "one two three four five six seven eight nine ten"
ODD_COLUMNS = ["shard", "SLOT", "mark", "result", "document", "a.b", "_input_row", "_m", "fp"]


@pytest.fixture
def tables(spark, tmp_path):
    """A folder with made-up documents: prose, near copies, repeated and null rows, benchmark text."""
    rng = random.Random(1)
    common = "the of and to in is that for it with as was on be at by this have from or".split()
    names = [f"{a}{b}ing" for a in "brcldfgpst" for b in ("ar", "en", "il", "ow", "um")]

    def prose(n):
        return " ".join(rng.choice(common if rng.random() < 0.45 else names) for _ in range(n))

    texts = [prose(120) for _ in range(40)]
    texts += [texts[0], texts[1] + " more", None, "", "too short", f"{prose(60)} {PASSAGE} {prose(60)}"]
    rows = [(None if i % 9 == 4 else i, t, "en", ("web", "books", None)[i % 3], 1) for i, t in enumerate(texts)]
    rows += [rows[2]] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for i, name in enumerate(ODD_COLUMNS):
        docs = docs.withColumn(name, F.lit(i))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_every_stage_keeps_whole_rows(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = rows_of(docs)
    good = rows_of(keep_good_text(spark, docs, tables))
    assert good and good <= before and not any(r[1] in (None, "", "too short") for r in good)
    single = rows_of(keep_one_of_each_group(spark, docs, tables))
    assert single <= before and max(single.values()) == 1
    texts = [r[1] for r in single]
    assert len(texts) == len(set(texts)) and sum(bool(t) and t.endswith(" more") for t in texts) == 0
    clean = rows_of(drop_benchmark_text(spark, docs, tables))
    assert before - clean == Counter(r for r in before.elements() if r[1] and PASSAGE in r[1])
    mixed = rows_of(mix(spark, docs, tables))
    assert all(r in before and n <= 2 * before[r] for r, n in mixed.items())
    placed = shard(spark, docs, tables)
    assert placed.columns == [*docs.columns, "shard_", "slot_"]
    assert rows_of(placed.select([f"`{c}`" for c in docs.columns])) == before


def test_whole_run(spark, tables, tmp_path):
    columns = spark.read.parquet(f"{tables}/documents.parquet").columns
    found = run(spark, tables)
    assert found.columns == [*columns, "shard_", "slot_"]
    texts = {r["text"] for r in found.select("text").collect()}
    assert texts and not any(t is None or PASSAGE in t or len(t.split()) < 20 for t in texts)


def test_empty_tables_stay_empty(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("false")
    for _, stage in STAGES:
        assert stage(spark, docs, tables).count() == 0


def test_only_the_document_with_benchmark_text_goes(spark, tmp_path):
    passage = PASSAGE
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, passage), (None, "clean a"), (None, None), (7, f"so {passage}"), (7, "clean b"), (8, "clean c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_benchmark_text(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {rows[i] for i in (1, 2, 4, 5)}
