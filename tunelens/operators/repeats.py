"""The chance that a play leads to another listen within a month, learned from earlier plays."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOURCES = ("source_system_tab", "source_screen_name", "source_type")
#: Estimates stay this far from 0 and 1.
MARGIN = 1e-6


def fit_repeats(plays: DataFrame) -> PipelineModel:
    """A logistic regression of ``target`` on where in the app a play started.

    Sources are hashed into a fixed number of features, so new and missing values need no care. Equal
    plays are counted first: the fit reads one weighted row for each combination of sources and target.
    """
    counted = plays.where("target is not null").groupBy(*SOURCES, "target").agg(F.count(F.lit(1)).alias("weight"))
    hasher = FeatureHasher(inputCols=list(SOURCES), outputCol="features", numFeatures=1 << 12)
    model = LogisticRegression(labelCol="target", weightCol="weight", regParam=1e-4)
    return Pipeline(stages=[hasher, model]).fit(counted)


def score_repeats(model: PipelineModel, plays: DataFrame) -> DataFrame:
    """``(msno, song_id, played_at, target, probability)`` for every row of ``plays``."""
    chance = F.greatest(F.least(vector_to_array("probability")[1], F.lit(1 - MARGIN)), F.lit(MARGIN))
    return model.transform(plays).select("msno", "song_id", "played_at", "target", chance.alias("probability"))
