"""Cheaper estimates of listening reports: sketches instead of exact distinct sets, and samples.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``): each task keeps a
fixed-size sketch per group and only sketches are shuffled, so memory does not grow with the
number of listeners or songs. Plays collapse to distinct listener-song pairs before any join, so a
listener or song with a large share of the plays is no burden there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.functions.cohorts import gender_prefix
from tunelens.operators import listening as L
from tunelens.operators.ranking import sort_by_metric
from tunelens.sources.tables import read_tables

# Relative standard deviation of the sketches; 0.01 keeps the error well inside 5%.
SKETCH_RSD = 0.01

SAMPLE_FRACTION = 0.1


def approx_listeners_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct male and female listeners (gender by prefix); always both rows."""
    plays, members, songs = read_tables(spark, tables_dir, "plays", "members", "songs")
    cohort = gender_prefix()
    heard = plays.select("msno", "song_id").distinct().join(songs.select("song_id"), "song_id", "left_semi")
    m = members.where(cohort.expr.isNotNull()).select("msno", cohort.expr.alias("cohort"))
    counts = (
        heard.join(m, "msno")
        .groupBy("cohort")
        .agg(F.approx_count_distinct("msno", SKETCH_RSD).alias("listeners"))
    )
    return L.complete_labels(counts, cohort, ["listeners"])


def approx_distinct_songs_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct songs played per song language (null a group of its own)."""
    plays, members, songs = read_tables(spark, tables_dir, "plays", "members", "songs")
    heard = plays.select("msno", "song_id").distinct().join(members.select("msno"), "msno", "left_semi")
    return (
        heard.join(songs.select("song_id", "language"), "song_id")
        .groupBy("language")
        .agg(F.approx_count_distinct("song_id", SKETCH_RSD).alias("songs"))
    )


def sampled_genre_share_by_gender(spark: SparkSession, tables_dir: str, seed: int = 17) -> DataFrame:
    """Genre shares of male and female plays estimated from a one-in-ten Bernoulli sample of plays.

    Sampling happens on the plays, before any join, so the joins and aggregates only see a tenth
    of the data.
    """
    plays, members, songs = read_tables(spark, tables_dir, "plays", "members", "songs")
    sample = plays.sample(withReplacement=False, fraction=SAMPLE_FRACTION, seed=seed)
    shares = L.cohort_share(sample, members, songs, {"cohort": gender_prefix()}, "genre_ids")
    shares = shares.withColumnRenamed("plays", "sampled_plays")
    return sort_by_metric(shares, "sampled_plays", ["genre_ids"], per=["cohort"])
