"""License notices in texts, by an exact set-similarity join of text blocks with templates.

A template is a set of words and a threshold: a block of text matches if it contains at least that
share of them. To find every match without comparing each block with each template, the words are
put in one global order, rarest in the corpus first. A match must share a word with the template's
first few words in this order (its prefix), must have enough words at all (length), and must have
enough left after the first shared word on both sides (position). What passes is counted exactly.

Blocks start every ``STRIDE`` words and run on for ``REACH`` more, so whatever is no longer than that
lies whole in the block where it starts. Templates that are phrases must match completely, and then
the places where their words stand side by side are located.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelens.llm.corpus import corpus_table, let, row_of, saved, unpack

STRIDE = 64
REACH = 64


@dataclass(frozen=True)
class Template:
    """``words`` of a license notice. ``phrase``: they stand side by side, in this order.

    ``counted``: the places of the phrase are counted and reported.
    """

    label: str
    words: str
    threshold: float = 0.8
    phrase: bool = False
    counted: bool = False


PHRASES = (
    Template("gpl", "gnu general public license", 1.0, True, True),
    Template("apache", "apache license", 1.0, True, True),
    Template("cc-by", "cc by", 1.0, True, True),
    Template("mit", "mit license", 1.0, True, True),
)
#: Names, versions and identifiers as notices write them.
NAMES = {
    "gpl-3": ("gnu general public license version 3", "gnu general public license v3", "license identifier gpl 3"),
    "gpl-2": ("gnu general public license version 2", "gnu general public license v2", "license identifier gpl 2"),
    "lgpl": ("gnu lesser general public license", "license identifier lgpl"),
    "apache-2": ("apache license version 2", "license identifier apache 2"),
    "cc-by-nc": ("cc by nc",),
    "cc-by-sa": ("cc by sa",),
    "mit": ("license identifier mit",),
    "mpl": ("mozilla public license", "license identifier mpl"),
}
NOTICES = (
    *(Template(label, words, 1.0, True) for label, names in NAMES.items() for words in names),
    Template("mit-text", "permission granted charge person obtaining copy software associated documentation restriction"),
    Template("bsd", "redistribution source binary forms modification permitted provided conditions met"),
    Template("all-rights-reserved", "rights reserved", 1.0, True),
)


def _words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters above ASCII, in lower case."""
    # Lower-casing would turn the Kelvin sign into a plain k.
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212A"), F.lit("\u212B")))
    return F.array_remove(F.split(F.regexp_replace(plain, "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", " "), " "), "")


def _ranked_templates(spark: SparkSession, templates: Sequence[Template], counts: DataFrame) -> DataFrame:
    """One row per template word with its rank (rarest first) and what the template needs."""
    rows = []
    for i, t in enumerate(templates):
        words = t.words.split()
        need = math.ceil(t.threshold * len(set(words)) - 1e-9)
        rows += [(i, t.label, w, words, need, t.phrase, t.counted) for w in dict.fromkeys(words)]
    listed = spark.createDataFrame(
        rows, "template int, label string, word string, words array<string>, need int, phrase boolean, counted boolean"
    )
    order = Window.partitionBy("template").orderBy(F.coalesce("n", F.lit(0)), "word")
    return listed.join(counts, "word", "left").withColumn("place", F.row_number().over(order) - 1)


def _blocks(known: DataFrame, counts: DataFrame) -> DataFrame:
    """Blocks ``(mark, block, items)``: the known words of each block with frequency and place."""
    word = known.select("mark", F.explode("known").alias("item")).select("mark", "item.*")
    at = F.col("at")
    here = F.floor(at / STRIDE).cast("int")
    before = F.when((here > 0) & (at % STRIDE < REACH), here - 1)
    placed = word.join(F.broadcast(counts), "word")  # one row per template word at most
    item = F.struct("n", "word", "at").alias("item")
    placed = placed.select("mark", F.explode(F.array_compact(F.array(here, before))).alias("block"), item)
    return placed.groupBy("mark", "block").agg(F.collect_set("item").alias("items"))


def _places(items: Column, words: Column, block: Column) -> Column:
    """Starts of a phrase among a block's items; each start belongs to one block only."""

    def stands_at(item: Column) -> Column:
        following = F.transform(words, lambda w, i: F.struct((item["at"] + i).alias("at"), w.alias("word")))
        own = (item["at"] >= block * STRIDE) & (item["at"] < (block + 1) * STRIDE)
        there = F.transform(items, lambda x: F.struct(x["at"], x["word"]))
        return own & (F.size(F.array_except(following, there)) == 0)

    return F.transform(F.filter(items, stands_at), lambda i: i["at"])


def template_matches(known: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES) -> DataFrame:
    """Every block of ``known`` (``mark``, ``known`` words with places) that matches a template.

    Returns ``mark``, ``label``, ``phrase``, ``counted``, ``containment`` and ``places`` (of phrases; else null).
    """
    counts = known.select(F.explode("known.word").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ranked = _ranked_templates(known.sparkSession, templates, counts)
    ranked = saved(ranked.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("template"))), "licenses")
    prefix = ranked.where(F.col("place") <= F.col("size") - F.col("need"))
    in_order = F.sort_array(F.array_distinct(F.transform("items", lambda i: F.struct(i["n"], i["word"]))))
    blocks = _blocks(known, counts).withColumn("set", F.transform(in_order, lambda i: i["word"]))
    # Template words left from the shared word on are enough within the prefix; the block's must be too.
    candidates = (
        blocks.select("*", F.posexplode("set").alias("before", "word"))
        .join(F.broadcast(prefix), "word")
        .where(F.size("set") - F.col("before") >= F.col("need"))
        .dropDuplicates(["mark", "block", "template"])
    )
    shared = F.size(F.array_intersect("set", "words"))
    places = F.when(F.col("phrase"), _places(F.col("items"), F.col("words"), F.col("block")))
    return candidates.where(shared >= F.col("need")).select(
        "mark", "label", "phrase", "counted", (shared / F.col("size")).alias("containment"), places.alias("places")
    )


def find_licenses(
    docs: DataFrame,
    text: str = "text",
    into: str = "licenses",
    columns: Sequence[str] | None = None,
    templates: Sequence[Template] = PHRASES + NOTICES,
) -> DataFrame:
    """``docs`` with a struct column ``into``.

    Its fields: ``n_words``; ``n_places``, ``first_word`` and ``last_word`` of all phrase places (null
    if there are none); ``phrases`` and ``labels``, sorted arrays of the labels of counted phrases and of
    all labels; ``score``, the largest containment. Null and empty texts have no words and no labels;
    repeated rows get the same result. An input column named ``into`` is replaced. An empty table
    gives an empty result. ``columns`` names the input columns to return, all by default.
    """
    vocabulary = sorted({w for t in templates for w in t.words.split()})
    tokens = _words(F.col(text))

    def described(words: Column) -> Column:
        placed = F.transform(words, lambda w, i: F.when(w.isin(vocabulary), F.struct(w.alias("word"), i.alias("at"))))
        return F.struct(F.size(words).cast("long").alias("n_words"), F.array_compact(placed).alias("known"))

    # Texts with equal marks are the same text, so copies are searched once.
    mark = F.struct(F.xxhash64(F.col(text)), F.length(F.col(text))).alias("mark")
    read = saved(docs.select(row_of(docs, columns), mark, let(tokens, described).alias("t")), "licenses")
    known = read.where(F.size("t.known") > 0).groupBy("mark").agg(F.first("t.known").alias("known"))
    found = template_matches(saved(known, "licenses"), templates)
    real = found.where(~F.col("phrase") | (F.size("places") > 0))
    places = F.explode_outer(F.when(F.col("counted"), F.col("places"))).alias("place")
    place = real.select("mark", "label", "counted", "containment", places)
    per_text = place.groupBy("mark").agg(
        F.count("place").alias("n_places"),
        F.min("place").cast("long").alias("first_word"),
        F.max("place").cast("long").alias("last_word"),
        F.sort_array(F.collect_set(F.when(F.col("counted"), F.col("label")))).alias("phrases"),
        F.sort_array(F.collect_set("label")).alias("labels"),
        F.max("containment").alias("score"),
    )
    none = F.array().cast("array<string>")
    value = F.struct(
        "t.n_words",
        F.coalesce("n_places", F.lit(0)).alias("n_places"),
        "first_word",
        "last_word",
        F.coalesce("phrases", none).alias("phrases"),
        F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
    return unpack(read.join(per_text, "mark", "left"), into, value)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = find_licenses(corpus_table(spark, tables_dir, "documents"), columns=["doc_id"])
    at = "licenses."
    return found.select(
        "doc_id",
        f"{at}n_words",
        F.col(f"{at}n_places").alias("n_base"),
        f"{at}first_word",
        f"{at}last_word",
        F.array_join(f"{at}phrases", ",").alias("base_labels"),
        F.array_join(f"{at}labels", ",").alias("labels"),
        f"{at}score",
    )
