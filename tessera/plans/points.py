"""Jobs on labelled points: training and applying a two-class linear support vector machine."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.common import new_output
from tessera.sources.tables import table_path

N_FEATURES = 8


def usable_points(points: DataFrame) -> DataFrame:
    """Points with exactly eight finite features; ``label`` is kept only if it names a class."""
    finite = F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return points.where((F.size("features") == N_FEATURES) & finite).select(
        "point_id",
        (F.col("point_id") % 5 == 0).alias("held_out"),
        F.when(F.col("label").isin(1, -1), F.col("label")).cast("int").alias("label"),
        array_to_vector("features").alias("features"),
    )


def svm_train(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Train a linear support vector machine and classify every usable point.

    Features are scaled to unit deviation. Every fifth point is held out from training; the share of
    them that is classified right is stored in ``accuracy`` and the model in ``model``, both in a new
    run folder below ``out``. ``margin`` is the decision function's value.
    """
    folder = new_output(spark, "svm_train", out)
    points = usable_points(spark.read.parquet(table_path(base, "labelled_points")))
    training = points.where(~F.col("held_out") & F.col("label").isNotNull()).withColumn("target", (F.col("label") > 0).cast("double"))
    scale = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
    machine = LinearSVC(featuresCol="scaled", labelCol="target", rawPredictionCol="raw", predictionCol="class", regParam=1e-3, maxIter=100)
    Pipeline(stages=[scale, machine]).fit(training).save(f"{folder}/model")
    model = PipelineModel.load(f"{folder}/model")  # unlike the fitted one, free of a summary that holds the session
    margin = F.get(vector_to_array("raw"), F.lit(1))
    result = model.transform(points).select("point_id", "held_out", "label", margin.alias("margin"), F.when(margin > 0, 1).otherwise(-1).alias("prediction"))
    right = F.avg((F.col("prediction") == F.col("label")).cast("double"))
    result.where("held_out AND label IS NOT NULL").agg(right.alias("held_out_accuracy"), F.count("*").alias("points")).write.parquet(f"{folder}/accuracy")
    return result
