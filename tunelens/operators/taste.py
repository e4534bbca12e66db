"""Listeners grouped by the genres they play, and songs recommended from what such a group plays."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelens.operators.clustering import fit_clusters
from tunelens.sources.tables import stored


def taste_vectors(affinity: DataFrame) -> DataFrame:
    """``(msno, features)``: a listener's share of plays per genre, as a sparse vector.

    Genres, null among them, are the coordinates; their list is part of the model and small. A vector is
    made from the listener's own genres alone, however many there are in all.
    """
    indexer = StringIndexer(inputCol="genre_ids", outputCol="at", handleInvalid="keep").fit(affinity)
    size = len(indexer.labels) + 1

    @F.udf(VectorUDT())
    def sparse(shares):
        return Vectors.sparse(size, [(s["at"], s["share"]) for s in shares])

    shares = F.collect_list(F.struct(F.col("at").cast("int").alias("at"), "share"))
    return indexer.transform(affinity).groupBy("msno").agg(shares.alias("shares")).select("msno", sparse("shares").alias("features"))


def taste_segments(affinity: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """``(msno, segment)``: k-means over the genre shares; segment 0 has the most listeners.

    Ties in size go to the segment with the smallest ``msno``. Without listeners there are no segments.
    """
    if affinity.isEmpty():
        return affinity.select("msno", F.lit(0).alias("segment"))
    vectors = stored(taste_vectors(affinity), "taste_vectors")
    clustering = fit_clusters(vectors, k=k, seed=seed)
    placed = clustering.model.transform(vectors).select("msno", "prediction")
    sizes = placed.groupBy("prediction").agg(F.count(F.lit(1)).alias("n"), F.min("msno").alias("first"))
    number = F.row_number().over(Window.orderBy(F.desc("n"), "first")) - 1
    numbers = sizes.select("prediction", number.alias("segment"))  # k rows at most
    return placed.join(F.broadcast(numbers), "prediction").select("msno", "segment")


def segment_profiles(affinity: DataFrame, segments: DataFrame) -> DataFrame:
    """``(segment, listeners, genre_ids, mean_share)``: what each segment listens to."""
    sizes = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("listeners"))  # one row per segment
    shares = affinity.join(segments, "msno").groupBy("segment", "genre_ids").agg(F.sum("share").alias("total"))
    mean = (F.col("total") / F.col("listeners")).alias("mean_share")
    return shares.join(F.broadcast(sizes), "segment").select("segment", "listeners", "genre_ids", mean)


def unheard_favourites(heard: DataFrame, segments: DataFrame, n: int) -> DataFrame:
    """``(msno, rank, song_id, listeners)``: the ``n`` songs most heard in a listener's segment but not by them.

    ``heard`` has one row per listener and song. Songs are ranked once per segment. A listener's songs
    leave gaps in that ranking, and the first ``n`` gaps are the recommendations, so listeners and songs
    are never paired up. ``listeners`` counts who heard the song in the segment; ties go to the smaller
    ``song_id``. A segment that knows too few songs gives fewer.
    """
    placed = heard.join(segments, "msno")
    most = heard.groupBy("msno").count().agg(F.max("count")).first()[0] or 0
    counts = placed.groupBy("segment", "song_id").agg(F.count(F.lit(1)).alias("listeners"))
    best = Window.partitionBy("segment").orderBy(F.desc("listeners"), "song_id")
    # Nobody's first n gaps lie further down, so each task can drop the rest before the shuffle.
    ranked = counts.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most + n)
    known = placed.join(ranked.select("segment", "song_id", "place"), ["segment", "song_id"], "left")
    taken = known.groupBy("msno", "segment").agg(F.collect_set("place").alias("taken"))
    gaps = F.array_except(F.sequence(F.lit(1), F.size("taken") + n), F.col("taken"))
    wanted = taken.select("msno", "segment", F.posexplode(F.slice(gaps, 1, n)).alias("rank", "place"))
    found = wanted.join(ranked, ["segment", "place"])
    return found.select("msno", (F.col("rank") + 1).alias("rank"), "song_id", "listeners")
