"""Models with Spark ML: a loss-line classifier and customer value segments."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sinks.storage import ensure_checkpoint_dir

MISSING_NUMBER = -1.0
LEAST_BINS = 64


#: Different examples in one task of a fit, about.
EXAMPLES_PER_TASK = 200_000


def counted(examples: DataFrame) -> DataFrame:
    """Each different example once, with the number of its copies as ``weight``.

    A model fitted on these with their weights has seen every example.  They are
    stored, in as many parts as their number asks for.
    """
    ensure_checkpoint_dir(examples.sparkSession)
    groups = examples.groupBy(*examples.columns).agg(F.count(F.lit(1)).cast("double").alias("weight")).checkpoint()
    return groups.repartition(max(1, math.ceil(groups.count() / EXAMPLES_PER_TASK)))


def feature_pipeline(categorical: Sequence[str], numeric: Sequence[str]) -> Pipeline:
    """Index text features (NULL and unseen values get their own index) and join all into one vector."""
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in categorical
    ]
    assembler = VectorAssembler(
        inputCols=[f"{c}_idx" for c in categorical] + [f"{c}_num" for c in numeric],
        outputCol="features", handleInvalid="keep",
    )
    return Pipeline(stages=[*indexers, assembler])


def with_numeric_features(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Numeric features as doubles with NULL replaced by a sentinel the trees can split on."""
    return df.select(
        "*", *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING_NUMBER)).alias(f"{c}_num") for c in numeric]
    )


def fit_classifier(train: DataFrame, categorical: Sequence[str], numeric: Sequence[str], label: str) -> PipelineModel:
    """Boosted trees on every row of ``train``; equal examples count as one with their number as its weight."""
    prepared = counted(with_numeric_features(train, numeric).select(
        *categorical, *[f"{c}_num" for c in numeric], F.col(label).cast("double").alias(label)))
    features = feature_pipeline(categorical, numeric).fit(prepared)
    # Trees need a bin for every value of a text feature, and one for unseen values.
    values = [len(indexer.labels) + 1 for indexer in features.stages[:len(categorical)]]
    trees = GBTClassifier(labelCol=label, featuresCol="features", weightCol="weight", maxDepth=5, maxIter=20,
                          maxBins=max([LEAST_BINS, *values]), seed=7)
    return PipelineModel([*features.stages, trees.fit(features.transform(prepared))])


def predict(model: PipelineModel, rows: DataFrame, numeric: Sequence[str]) -> DataFrame:
    return model.transform(with_numeric_features(rows, numeric))


def segment(df: DataFrame, features: Sequence[str], k: int, seed: int = 11) -> DataFrame:
    """K-means segments on standardized ``features``; adds an int ``segment``.

    Segments are renumbered by the mean of the first feature, highest first,
    so segment 0 is the most valuable whatever the random start.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="_raw", handleInvalid="skip")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(df)
    clustered = model.transform(df)
    # One row per cluster, so ranking them in a single window is tiny.
    ranks = (clustered.groupBy("_cluster").agg(F.avg(features[0]).alias("_mean"))
             .select("_cluster", F.row_number().over(Window.orderBy(F.col("_mean").desc())).alias("_rank")))
    return (clustered.join(F.broadcast(ranks), "_cluster")
            .withColumn("segment", (F.col("_rank") - 1).cast("int"))
            .drop("_raw", "_features", "_cluster", "_rank"))
