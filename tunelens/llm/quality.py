"""Quality rules: count-based rules, then the distance of a text's histograms from its language's.

A text is compared with the reference of its language by the shares of character classes (capitals,
digits, blanks, punctuation, symbols, all others), by the shares of the language's most common words,
and by the share of all these words together. References are averages over all documents of the corpus that pass the
count-based rules. The distance is the Jensen-Shannon distance, from 0 (same shares) to 1 (nothing
in common). Short texts have noisy histograms: over ``k`` bins and ``n`` words, chance alone gives a
squared distance of about chi-square(k - 1) / (8 n ln 2). The limits allow for that and so fall with
the length of the text. Few bins have little noise, which is why the last comparison tells even short
texts apart.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.corpus import ROW, blanks_only, corpus_table, let, row_of, saved, unpack

#: Frequent function words of each language that has a reference, by the codes of the ``lang`` column.
COMMON_WORDS = {
    "en": "the of and to a in is that for it was on with be as by are this at from".split(),
    "de": "der die und in den von zu das mit auf sich des für ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un une du que est pour qui dans par pas au sur avec".split(),
    "es": "de la que el en y los se del las por un no con una su es para al lo".split(),
}
SYMBOLS = "[#*$%&|<>]"
WORD_CHARACTER = "[^\\x20\\x09-\\x0D]"
#: Character classes counted by pattern; symbols, blanks and all remaining characters complete them.
COUNTED_CLASSES = ("[A-Z]", "[0-9]", "[.,;:!?'\"()-]")
WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; a text on a limit passes."""

    min_words: int = 20
    #: Largest share, in percent, of words that lie in 8-word windows found twice or more.
    max_repeated_percent: int = 30
    #: Distance from its language that a good text may have whatever its length.
    own_distance: float = 0.15
    #: Sampling noise allowed on top, in standard deviations above its mean.
    noise_deviations: float = 4.0


def _pairs(items: Column, apart: int) -> Column:
    """A hash of each element and the one ``apart`` places later."""
    n = F.greatest(F.size(items) - apart, F.lit(0))
    return F.zip_with(F.slice(items, 1, n), F.slice(items, F.lit(apart + 1), n), lambda a, b: F.xxhash64(a, b))


def _covered(windows: Column) -> Column:
    """Number of words inside windows whose hash occurs more than once."""

    def same(rows: Column, i: Column, j: Column) -> Column:
        return F.coalesce(F.get(rows, i)["h"] == F.get(rows, j)["h"], F.lit(False))

    by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = let(
        by_hash,
        lambda rows: F.sort_array(
            F.transform(F.filter(rows, lambda _, i: same(rows, i, i - 1) | same(rows, i, i + 1)), lambda e: e["i"])
        ),
    )
    steps = let(
        starts,
        lambda p: F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))),
    )
    return F.aggregate(steps, F.lit(0), lambda total, n: total + n)


def _repeated(tokens: Column) -> Column:
    """Words in 8-word windows found twice or more. Hashes of 4 words, then of 8, join neighbours.

    An 8-word window can only repeat where its first 4 words do, so most texts stop there.
    """

    def again(hashes: Column) -> Column:
        return F.size(F.array_distinct(hashes)) < F.size(hashes)

    def eights(fours: Column) -> Column:
        return let(_pairs(fours, 4), lambda h: F.when(again(h), _covered(h)).otherwise(0))

    pairs = let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda h: _pairs(h, 1))
    return let(let(pairs, lambda h: _pairs(h, 2)), lambda h: F.when(again(h), eights(h)).otherwise(0))


def _repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(WORD_CHARACTER))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _class_counts(n_chars: Column, n_blanks: Column, marked: Column) -> Column:
    """Characters of each class. ``marked`` holds the text's characters other than a-z and blanks."""
    counts = [F.regexp_count(marked, F.lit(p)) for p in (*COUNTED_CLASSES, SYMBOLS)]
    rest = n_chars - n_blanks - reduce(lambda a, b: a + b, counts)
    return F.array(*[c.cast("double") for c in (*counts, n_blanks, rest)])


def _word_counts(tokens: Column, lang: Column) -> Column:
    """Occurrences of each common word of the text's language and of all other words."""

    def occurrences(found: Column, word: str) -> Column:
        return F.size(F.filter(found, lambda w: w == word)).cast("double")

    def count(common: list[str]) -> Column:
        found = F.filter(tokens, lambda w: w.isin(common))
        return let(
            found,
            lambda f: F.array(
                *[occurrences(f, word) for word in common],
                (F.size(tokens) - F.size(f)).cast("double"),
            ),
        )

    return reduce(lambda other, code: F.when(lang == code, count(COMMON_WORDS[code])).otherwise(other), COMMON_WORDS, F.lit(None))


def _shares(counts: Column) -> Column:
    def divided(c: Column) -> Column:
        total = F.aggregate(c, F.lit(0.0), lambda a, x: a + x)
        return let(total, lambda n: F.transform(c, lambda x: F.when(n > 0, x / n).otherwise(0.0)))

    return let(counts, divided)


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares; null if either is null."""

    def part(x: Column, middle: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, (a + b) / 2) + part(b, (a + b) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def measures(text: Column, lang: Column) -> Column:
    """Everything the rules need to know of one text, as a struct."""

    def of(spaced: Column, tokens: Column, marked: Column, word_chars: Column) -> Column:
        n_chars = F.length(spaced)
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            word_chars.cast("long").alias("word_chars"),
            F.regexp_count(marked, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            _repeated_lines(text).cast("long").alias("n_dup_lines"),
            _repeated(tokens).cast("long").alias("n_repeat_words"),
            lang.alias("lang"),
            _shares(_class_counts(n_chars, n_chars - word_chars, marked)).alias("classes"),
            _shares(_word_counts(tokens, lang)).alias("common"),
        )

    return let(
        blanks_only(text),
        lambda spaced: let(
            F.struct(
                F.array_remove(F.split(spaced, " "), "").alias("tokens"),
                F.regexp_replace(spaced, "[a-z ]+", "").alias("marked"),
                F.length(F.replace(spaced, F.lit(" "), F.lit(""))).alias("word_chars"),
            ),
            lambda p: of(spaced, p["tokens"], p["marked"], p["word_chars"]),
        ),
    )


def _base_failed(m: Column, rules: QualityRules) -> Column:
    return (m["n_words"] < rules.min_words) | (100 * m["n_repeat_words"] > rules.max_repeated_percent * m["n_words"])


def language_references(measured: DataFrame, column: str, rules: QualityRules) -> DataFrame:
    """Mean shares per language over the texts that pass the count-based rules.

    One row per language in ``COMMON_WORDS`` at most, whatever the size of the corpus.
    """
    m = F.col(column)
    lengths = {"classes": len(COUNTED_CLASSES) + 3, "common": max(map(len, COMMON_WORDS.values())) + 1}
    means = [
        F.array_compact(F.array(*[F.avg(F.get(m[kind], F.lit(i))) for i in range(n)])).alias(f"mean_{kind}")
        for kind, n in lengths.items()
    ]
    good = measured.where(m["lang"].isin(list(COMMON_WORDS)) & ~_base_failed(m, rules))
    return good.groupBy(m["lang"].alias("reference_lang")).agg(*means)


def _beyond(found: Column, bins: int, n_words: Column, rules: QualityRules) -> Column:
    """Whether a distance over ``bins`` shares is more than good texts of ``n_words`` words have."""
    free = bins - 1
    noise = (free + rules.noise_deviations * math.sqrt(2 * free)) / (8 * math.log(2))
    return F.coalesce(found * found > rules.own_distance**2 + noise / F.greatest(n_words, F.lit(1)), F.lit(False))


def _common_or_not(shares: Column) -> Column:
    """Shares of common words together and of all others, which come last in ``shares``."""
    return let(F.element_at(shares, -1), lambda others: F.array(1 - others, others))


def rate_quality(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    into: str = "quality",
    columns: Sequence[str] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """``docs`` with a struct column ``into``: the counts, both distances, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails. A text in a language without a reference (or with
    a null language) is judged by its counts alone. Repeated rows get the same verdict; an input
    column named ``into`` is replaced; an empty table gives an empty result. ``columns`` names the
    input columns to return, all by default.
    """
    measured = saved(docs.select(row_of(docs, columns), measures(F.col(text), F.col(lang)).alias("_m")), "quality")
    references = F.broadcast(language_references(measured, "_m", rules))
    joined = measured.join(references, F.col("_m.lang") == F.col("reference_lang"), "left")
    m = F.col("_m")
    by_class = distance(m["classes"], F.col("mean_classes"))
    by_word = distance(m["common"], F.col("mean_common"))
    by_share = distance(_common_or_not(m["common"]), _common_or_not(F.col("mean_common")))
    judged = joined.select(
        ROW, "_m", by_class.alias("_by_class"), by_word.alias("_by_word"), by_share.alias("_by_share")
    )
    bins = {"_by_class": len(COUNTED_CLASSES) + 3, "_by_word": max(map(len, COMMON_WORDS.values())) + 1, "_by_share": 2}
    unlike = reduce(lambda a, b: a | b, [_beyond(F.col(c), n, m["n_words"], rules) for c, n in bins.items()])
    failed = _base_failed(m, rules)
    counts = [m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    verdict = F.struct(
        *counts,
        F.col("_by_class").alias("class_distance"),
        F.col("_by_word").alias("word_distance"),
        failed.alias("base_failed"),
        (~failed & ~unlike).alias("kept"),
    )
    return unpack(judged, into, verdict)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document of the corpus."""
    rated = rate_quality(corpus_table(spark, tables_dir, "documents"), columns=["doc_id"])
    return rated.select("doc_id", "quality.*")
