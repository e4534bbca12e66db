"""Audio clustering reports over ``audio_features``.

One run indexes the popularity labels, assembles the six unscaled measures of the complete rows,
fits k-means (k = 4 by default) and scores the same rows. Each report below performs its own run
with a fixed seed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tunelens.operators import clustering as K
from tunelens.sources.tables import read_table

K_DEFAULT = 4
SEED = 42


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    tracks = read_table(spark, tables_dir, "audio_features")
    return K.assemble_features(K.complete_rows(tracks), K.index_label(tracks))


def _run(spark: SparkSession, tables_dir: str, k: int = K_DEFAULT) -> tuple[DataFrame, DataFrame]:
    vectors = _vectors(spark, tables_dir)
    clustering = K.fit_clusters(vectors, k=k, seed=SEED)
    return vectors, K.assign_clusters(clustering, vectors)


def hotness_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct popularity value with its row count and frequency-rank label."""
    return K.index_label(read_table(spark, tables_dir, "audio_features"))


HOTNESS_LABEL_INDEX_SQL = """SELECT Hotttness AS hotttness, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(Hotttness AS VARCHAR)) - 1 AS DOUBLE) AS label
FROM audio_features WHERE Hotttness IS NOT NULL GROUP BY Hotttness"""


def audio_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete tracks with their label and the six unscaled measures as an array."""
    return K.feature_arrays(_vectors(spark, tables_dir))


AUDIO_FEATURE_VECTORS_SQL = f"""WITH l AS ({HOTNESS_LABEL_INDEX_SQL})
SELECT a.track_id, l.label,
       [a.Duration, a.KeySignature, a.KeySignatureConfidence, a.Tempo, a.TimeSignature, a.TimeSignatureConfidence] AS features
FROM audio_features a JOIN l ON a.Hotttness = l.hotttness
WHERE a.Duration IS NOT NULL AND a.KeySignature IS NOT NULL AND a.KeySignatureConfidence IS NOT NULL
  AND a.Tempo IS NOT NULL AND a.TimeSignature IS NOT NULL AND a.TimeSignatureConfidence IS NOT NULL"""


def audio_kmeans_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four audio clusters: each one's size and centre, ids by ascending centre."""
    return K.cluster_centroids(_run(spark, tables_dir)[1])


def audio_cluster_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete track with its label and nearest of the four fitted clusters."""
    return _run(spark, tables_dir)[1].drop("features")


def cluster_mismatch_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole clustering job: how often a track's label differs from its cluster id."""
    return K.mismatch_rate(_run(spark, tables_dir)[1])


def mismatched_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tracks whose label differs from their cluster id."""
    return K.mismatches(_run(spark, tables_dir)[1].drop("features"))


def cluster_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tracks of each label fall in each cluster."""
    return K.label_agreement(_run(spark, tables_dir)[1])


def kmeans_k_sweep(
    spark: SparkSession, tables_dir: str, ks: range = range(2, 9), parallelism: int = 4
) -> DataFrame:
    """Within-cluster cost and non-empty clusters for k = 2..8, to choose k.

    The vectors are cached once for all fits and released afterwards; up to ``parallelism`` fits
    run at the same time, each as its own distributed MLlib job.
    """

    def fit(k: int) -> tuple[int, int, float]:
        summary = K.fit_clusters(vectors, k=k, seed=SEED).model.summary
        return k, sum(1 for s in summary.clusterSizes if s > 0), float(summary.trainingCost)

    vectors = _vectors(spark, tables_dir).persist()
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            rows = list(pool.map(fit, ks))
    finally:
        vectors.unpersist()
    return spark.createDataFrame(rows, "k int, clusters int, cost double")
