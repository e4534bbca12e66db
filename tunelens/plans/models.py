"""Models of taste, popularity and repeat listening over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.functions.numeric import utc_day
from tunelens.operators import repeats, taste
from tunelens.operators.clustering import AUDIO_FEATURES, LABEL_SOURCE
from tunelens.operators.listening import genre_affinity
from tunelens.operators.regression import linear_fit
from tunelens.sources.tables import publish, read_table, read_tables, run_folder, stored


def popularity_audio_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the six audio measures explain a track's popularity, and what each adds."""
    return linear_fit(read_table(spark, tables_dir, "audio_features"), LABEL_SOURCE, AUDIO_FEATURES)


def listener_taste_segments(spark: SparkSession, tables_dir: str, k: int = 4, min_plays: int = 10) -> DataFrame:
    """The taste segment of each listener with at least ``min_plays``.

    The table ``taste_segment_profiles`` says how large each segment is and what it listens to.
    """
    plays, songs = read_tables(spark, tables_dir, "plays", "songs")
    affinity = stored(genre_affinity(plays, songs, min_plays), "genre_affinity")
    segments = stored(taste.taste_segments(affinity, k), "taste_segments")
    publish(taste.segment_profiles(affinity, segments), "taste_segment_profiles")
    return segments


def song_recommendations(spark: SparkSession, tables_dir: str, n: int = 10, segments: int = 20) -> DataFrame:
    """``n`` songs for each listener that they haven't played but listeners of similar taste have.

    Similar listeners are those of the same taste segment, out of ``segments``.
    """
    plays, songs = read_tables(spark, tables_dir, "plays", "songs")
    affinity = stored(genre_affinity(plays, songs, 1), "genre_affinity")
    similar = stored(taste.taste_segments(affinity, segments), "taste_segments")
    known = songs.select("song_id").distinct()
    heard = stored(plays.select("msno", "song_id").distinct().join(known, "song_id"), "heard")
    return taste.unheard_favourites(heard, similar, n)


def repeat_listen_predictions(spark: SparkSession, tables_dir: str, days: int = 14) -> DataFrame:
    """The chance of a repeat listen for each play of the last ``days`` days, learned from those before.

    The fitted model stays in the storage folder; the table ``repeat_listen_model`` holds its path, which
    ``PipelineModel.load`` reads to score new plays. Without earlier plays every chance is one half.
    """
    plays = read_table(spark, tables_dir, "plays").where("played_at is not null")
    last = plays.agg(F.max(utc_day("played_at"))).first()[0]
    if last is None:
        return plays.select("msno", "song_id", "played_at", "target", F.lit(0.5).alias("probability"))
    first = F.lit(last - dt.timedelta(days=days - 1))
    earlier, later = plays.where(utc_day("played_at") < first), plays.where(utc_day("played_at") >= first)
    if earlier.where("target is not null").isEmpty():
        return later.select("msno", "song_id", "played_at", "target", F.lit(0.5).alias("probability"))
    model, path = repeats.fit_repeats(earlier), run_folder(spark, "repeat_listen_model")
    model.save(path)
    publish(spark.createDataFrame([(path,)], "path string"), "repeat_listen_model")
    return repeats.score_repeats(model, later)
