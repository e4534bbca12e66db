"""Word frequencies in the titles of played songs.

Titles are split once per distinct ``(cohort, title)`` rather than once per play: plays are
counted per song and cohort first, multiplied by how often the song occurs in ``songs`` and
``song_info`` (bag semantics), and only then exploded into words. A title that is thousands of
characters long is therefore split a handful of times, not once per play.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.cohorts import Cohort
from tunelens.functions.text import is_plain_title, split_words, title_words
from tunelens.operators.listening import cohort_keys, play_counts
from tunelens.operators.ranking import top_k


def plain_title_weights(
    plays: DataFrame, members: DataFrame, songs: DataFrame, song_info: DataFrame, cohort: Cohort
) -> DataFrame:
    """``(cohort, name, weight)``: titled listens rows per cohort and plain title.

    ``weight`` equals the number of rows of the four-table join (plays, song_info, songs,
    members) whose gender or age falls in the cohort and whose title is plain.
    """
    keys, keep = cohort_keys(cohort)
    per_song = (
        play_counts(plays)
        .join(members.where(keep).select("msno", *[c.alias(n) for n, c in keys.items()]), "msno")
        .groupBy("song_id", "cohort")
        .agg(F.sum("plays").alias("plays"))
    )
    copies = songs.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.count(F.lit(1)).alias("copies"))
    names = song_info.where(is_plain_title("name")).select("song_id", "name")
    return (
        per_song.join(copies, "song_id")
        .join(names, "song_id")
        .groupBy("cohort", "name")
        .agg(F.sum(F.col("plays") * F.col("copies")).alias("weight"))
    )


def explode_words(df: DataFrame, col: str = "name", alias: str = "word") -> DataFrame:
    """One row per single-space-separated piece of ``col`` (a flat map), other columns kept."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.explode(split_words(col)).alias(alias))


def word_weights(title_weights: DataFrame) -> DataFrame:
    """``(cohort, word, weight)``: one row per word occurrence piece of each weighted title."""
    return title_weights.select("cohort", F.explode(title_words("name")).alias("word"), "weight")


def title_word_counts(
    plays: DataFrame, members: DataFrame, songs: DataFrame, song_info: DataFrame, cohort: Cohort
) -> DataFrame:
    """``(cohort, word, occurrences)``: exact word frequencies in played plain titles.

    Words are raw: case kept, no stop list, tabs stay inside words, and two spaces in a row give
    an empty word, which is counted.
    """
    words = word_weights(plain_title_weights(plays, members, songs, song_info, cohort))
    return words.groupBy("cohort", "word").agg(F.sum("weight").alias("occurrences"))


def top_title_words(word_counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words per cohort, ties by word in code-point order, with ``rank``."""
    return top_k(word_counts, "occurrences", ["word"], k, per=["cohort"]).select(
        "cohort", "word", "occurrences", "rank"
    )


def _frequent_items(counters: int):
    """Per-partition weighted Misra-Gries summary with at most ``counters`` words per cohort.

    When a cohort holds more than ``counters`` words, the (counters+1)-th largest count is
    subtracted from all of them and words at or below zero are dropped. Each word's count is then
    under its true partition count by at most (partition weight) / (counters + 1).
    """

    def summarize(batches):
        kept: dict[str, pd.Series] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for cohort, group in pdf.groupby("cohort", sort=False):
                counts = group.groupby("word", sort=False)["weight"].sum()
                current = kept.get(cohort)
                if current is not None:
                    counts = current.add(counts, fill_value=0)
                if len(counts) > counters:
                    cut = counts.nlargest(counters + 1).iloc[-1]
                    counts = counts - cut
                    counts = counts[counts > 0]
                kept[cohort] = counts
        for cohort, counts in kept.items():
            yield pd.DataFrame(
                {"cohort": cohort, "word": counts.index.astype(object), "estimate": counts.to_numpy().astype("int64")}
            )

    return summarize


def approx_top_title_words(word_weights_df: DataFrame, k: int = 100, relative_error: float = 0.0005) -> DataFrame:
    """Estimated top-``k`` words per cohort in bounded memory.

    Every partition keeps at most ``ceil(1 / relative_error)`` counters per cohort; the summaries
    are summed per word across partitions (a distributed aggregation of at most that many rows per
    partition). Estimates never exceed the true count and fall short of it by at most
    ``relative_error`` times the cohort's total occurrences.
    """
    counters = int(-(-1 // relative_error))
    summaries = word_weights_df.mapInPandas(
        _frequent_items(counters), "cohort string, word string, estimate long"
    )
    estimates = summaries.groupBy("cohort", "word").agg(F.sum("estimate").alias("occurrences"))
    return top_title_words(estimates, k)
