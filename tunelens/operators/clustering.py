"""Audio clustering with MLlib: popularity labels, feature vectors, k-means, and label agreement.

Features are the six audio measures, unscaled, so the widest ones (duration, tempo) dominate the
Euclidean distances. The label is a frequency rank of the popularity value, not a bin; comparing
it with a cluster id on the training rows is a rough signal of agreement, not an accuracy.

Only the k centroids of a fitted model live on the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelens.functions.numeric import ratio
from tunelens.sources.tables import stored

LABEL_SOURCE = "Hotttness"
AUDIO_FEATURES = (
    "Duration",
    "KeySignature",
    "KeySignatureConfidence",
    "Tempo",
    "TimeSignature",
    "TimeSignatureConfidence",
)
CENTRE_COLUMNS = tuple(name.lower() for name in AUDIO_FEATURES)
#: Centres rest once they move by less than this part of a typical row's length.
ROUNDING = 1e-11


def index_label(df: DataFrame, col: str = LABEL_SOURCE) -> DataFrame:
    """``(hotttness, rows, label)``: each distinct value, how many rows carry it, and its frequency rank.

    The most frequent value is 0, ties by text ascending (a double becomes its shortest decimal form, so
    '10.0' sorts before '2.0'). Null gets no label. Values are sorted over many tasks; each task numbers
    its own, and the tasks' counts say where its numbers begin, so any number of values will do.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    ordered = counts.orderBy(F.desc("rows"), F.col(col).cast("string"))
    # The id holds the task's number above its 33 low bits and the row's place in the task below them.
    placed = stored(ordered.withColumn("id", F.monotonically_increasing_id()), "labels")
    task, place = F.shiftright("id", 33), F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = placed.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("n"))
    begins = sizes.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("begin"))
    numbered = placed.withColumn("task", task).join(F.broadcast(begins), "task")
    return numbered.select(F.col(col).alias(col.lower()), "rows", (F.col("begin") + place).cast("double").alias("label"))


def complete_rows(df: DataFrame, cols=(LABEL_SOURCE, *AUDIO_FEATURES)) -> DataFrame:
    """Rows whose label source and six measures are all present."""
    cond: Column | None = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def assemble_features(df: DataFrame, labels: DataFrame, handle_invalid: str = "error") -> DataFrame:
    """``(track_id, label, features)`` with ``features`` an MLlib vector of the six measures, unscaled.

    ``labels`` comes from ``index_label``. ``handle_invalid`` is the assembler's policy for null
    measures: "error" fails, "skip" drops the row. Callers pass complete rows (``complete_rows``).
    """
    assembler = VectorAssembler(inputCols=list(AUDIO_FEATURES), outputCol="features", handleInvalid=handle_invalid)
    by_value = labels.select(F.col(LABEL_SOURCE.lower()).alias("_value"), "label")
    labelled = df.join(by_value, F.col(LABEL_SOURCE) == F.col("_value"))
    return assembler.transform(labelled).select("track_id", "label", "features")


def feature_arrays(vectors: DataFrame) -> DataFrame:
    """Vectors flattened to ``array<double>`` so results carry plain values."""
    from pyspark.ml.functions import vector_to_array

    return vectors.select("track_id", "label", vector_to_array("features").alias("features"))


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model and the renumbering of its clusters."""

    model: KMeansModel
    order: tuple[int, ...]  # order[model_id] = cluster id, by ascending lexicographic centre

    def cluster_column(self, prediction: str = "prediction") -> Column:
        ids = F.array(*[F.lit(i) for i in self.order])
        return F.element_at(ids, F.col(prediction) + 1).cast("int")


def _resting(vectors: DataFrame) -> float:
    """The move of a centre that is rounding alone.

    Sums over many tasks are added up in any order, so a centre's last digits differ from pass to pass even
    when no row changes its cluster. A row that does change moves a centre by far more.
    """
    count, norms = vectors.select(Summarizer.metrics("count", "normL2").summary(vectors.features).alias("s")).first()[0]
    move = ROUNDING * float(norms.norm(2)) / math.sqrt(count) if count else 0.0
    return move if math.isfinite(move) else 0.0


def _fit_filled(vectors: DataFrame, k: int, seed: int, max_iter: int, tries: int = 10) -> KMeansModel:
    """A converged model without empty clusters, from the first seed that gives one.

    Fewer distinct rows than ``k`` give as many clusters as distinct rows.
    """
    resting = _resting(vectors)
    for attempt in range(tries):
        kmeans = KMeans(k=k, seed=seed + attempt, maxIter=max_iter, tol=resting)
        model = kmeans.fit(vectors)
        if model.summary.numIter >= max_iter:
            raise RuntimeError(f"k-means did not converge within {max_iter} passes")
        filled = sum(size > 0 for size in model.summary.clusterSizes)
        if filled == k or (attempt == 0 and filled == vectors.select("features").distinct().limit(k).count()):
            return model
    raise RuntimeError(f"k-means left a cluster empty with {tries} seeds")


def fit_clusters(vectors: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 1000) -> Clustering:
    """Euclidean k-means run until only rounding moves the centres, clusters numbered by sorted centres.

    A seed alone does not fix the numbering (it changes with partitioning), so ids 0..k-1 are given
    to the centres in ascending lexicographic order of their coordinates. A fit that is still moving
    after ``max_iter`` passes is an error. No cluster is empty.
    """
    model = _fit_filled(vectors, k, seed, max_iter)
    centres = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    ranked = sorted(range(len(centres)), key=lambda i: centres[i])
    order = [0] * len(centres)
    for new_id, old_id in enumerate(ranked):
        order[old_id] = new_id
    return Clustering(model, tuple(order))


def assign_clusters(clustering: Clustering, vectors: DataFrame) -> DataFrame:
    """``(track_id, label, cluster, features)``: each row with the id of its nearest centre."""
    scored = clustering.model.transform(vectors)
    return scored.select("track_id", "label", clustering.cluster_column().alias("cluster"), "features")


def cluster_centroids(assignments: DataFrame) -> DataFrame:
    """``(cluster, size, <six centre coordinates>)``: size and mean of each cluster's rows."""
    from pyspark.ml.functions import vector_to_array

    values = assignments.select("cluster", vector_to_array("features").alias("x"))
    means = [F.avg(F.col("x")[i]).alias(name) for i, name in enumerate(CENTRE_COLUMNS)]
    return values.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), *means)


def mismatches(df: DataFrame, left: str = "label", right: str = "cluster") -> DataFrame:
    """Rows whose two columns differ as numbers."""
    return df.where(F.col(left).cast("double") != F.col(right).cast("double"))


def mismatch_rate(assignments: DataFrame) -> DataFrame:
    """``(mismatches, total, rate)`` in one pass; rate is null when there are no rows.

    This compares a frequency rank with an arbitrary cluster number on the training rows; it is
    not an accuracy, and labels of 4 or more never match a cluster of a 4-cluster model.
    """
    differ = F.col("label") != F.col("cluster").cast("double")
    counts = assignments.agg(F.count_if(differ).alias("mismatches"), F.count(F.lit(1)).alias("total"))
    return counts.select("mismatches", "total", ratio("mismatches", "total").alias("rate"))


def label_agreement(assignments: DataFrame) -> DataFrame:
    """``(label, cluster, rows)``: how the labels spread over the clusters."""
    return assignments.groupBy("label", "cluster").agg(F.count(F.lit(1)).alias("rows"))
