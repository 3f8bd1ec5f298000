"""Weather regimes from k-means clustering of hourly station observations."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.functions.times import hour_start
from apron.operators.current import get_current_observations
from apron.schemas import MODEL_MEASURES
from apron.sources.tables import read_input
from apron.workspace import materialize, resolve_output_folder


def _clustering_sort_key(model: KMeansModel) -> tuple[int, float]:
    """Return a key that sorts models by most non-empty clusters, then lowest training cost."""
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )


def weather_regimes(
    weather: DataFrame,
    model_folder: str,
    num_regimes: int = 6,
    starts: int = 3,
    max_steps: int = 1000,
) -> DataFrame:
    """Assign a ``regime`` to each station's hourly mean temperature, humidity, pressure and wind.

    Runs k-means on the standardized means with ``starts`` different seeds and keeps the best model.
    The scaler and model are saved in ``model_folder`` as one pipeline that can label new data.
    Raises ``ArithmeticError`` if any run does not converge in fewer than ``max_steps`` iterations.
    """
    hourly_means = materialize(
        get_current_observations(weather)
        .dropna(subset=MODEL_MEASURES)
        .groupBy("S", hour_start("observed_at").alias("hour_start"))
        .agg(*[F.avg(name).alias(name) for name in MODEL_MEASURES])
    )
    if hourly_means.isEmpty():
        return hourly_means.withColumn("regime", F.lit(0))

    assembler = VectorAssembler(inputCols=list(MODEL_MEASURES), outputCol="means")
    vectors = assembler.transform(hourly_means)
    scaler = StandardScaler(inputCol="means", outputCol="features", withMean=True).fit(
        vectors
    )
    scaled_vectors = scaler.transform(vectors)
    k_means = KMeans(k=num_regimes, predictionCol="regime", maxIter=max_steps, tol=5e-3)
    models = [
        k_means.fit(scaled_vectors, {k_means.seed: seed}) for seed in range(starts)
    ]
    if any(model.summary.numIter >= max_steps for model in models):
        raise ArithmeticError(
            f"The weather regimes didn't converge in {max_steps} steps"
        )

    pipeline = PipelineModel([assembler, scaler, min(models, key=_clustering_sort_key)])
    pipeline.save(f"{model_folder}/{pipeline.uid}")
    return pipeline.transform(hourly_means).select(*hourly_means.columns, "regime")


def run_weather_regimes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster hourly station observations into six weather regimes."""
    model_folder = f"{resolve_output_folder(spark, output_dir)}/models/weather_regimes"
    return weather_regimes(read_input(spark, input_dir, "weather_infor"), model_folder)
