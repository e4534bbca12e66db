"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"

#: Texts that break careless code. Addresses and numbers in them are made up.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\x0b\x0c\r",
    "a",
    "İstanbul Kelvin MITİ ß \U0001f600\U0001f600 é",
    "same same same same same same same same same same same same same same same same same same same same",
    "line one\nline one\n\n \nline one \r\nline two\nline two",
    " nbsp wide\x1c\x85 \x00 nul",
]


def random_texts(words: list[str], n: int, longest: int, seed: int) -> list[str]:
    """``n`` texts over few ``words``, so that repeats and near misses are frequent."""
    rng = random.Random(seed)
    gaps = [" ", " ", " ", "\n", "  ", "\t", ""]
    return ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, longest))) for _ in range(n)]


def documents(spark: SparkSession, texts: list, sources=("web", "books", None)) -> DataFrame:
    """A documents table with one row per text; languages and sources take turns."""
    langs = ("en", "de", None, "xx")
    rows = [
        (i, t, langs[i % 4], sources[i % len(sources)], None if t is None else len(t)) for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3)


def keyed(df: DataFrame, key: str = "doc_id") -> dict:
    """Rows by key; fails on repeated keys."""
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found
