"""Caller segmentation using k-means on each phone's call count, inbound share and mean talk time."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.calls import is_conversation, is_inbound
from ringledger.functions.text import has_text
from ringledger.session import run_concurrently
from ringledger.sources.tables import read_table
from ringledger.storage.workspace import materialize

# Cell width in standard deviations. K-means runs on weighted grid cells to avoid iterating over every phone.
GRID_CELL_WIDTH = 0.1

# About one in three initialisations converges to a clearly worse local optimum.
NUM_INITIALISATIONS = 4


def segment_callers(
    calls: DataFrame, num_segments: int = 4, seed: int = 42
) -> DataFrame:
    """Return each phone's call count, inbound share, mean talk time and `segment`, numbered by ascending volume."""
    phone_stats = materialize(
        calls.filter(has_text("phonenumber"))
        .groupBy("phonenumber")
        .agg(
            F.count("*").alias("call_count"),
            (F.count_if(is_inbound()) / F.count("*")).alias("inbound_share"),
            F.coalesce(
                F.avg(F.when(is_conversation(), F.col("callduration"))), F.lit(0.0)
            ).alias("mean_talk_seconds"),
        )
    )
    features = _standardise(
        phone_stats,
        [F.ln("call_count"), F.col("inbound_share"), F.log1p("mean_talk_seconds")],
    )
    if features is None:
        return phone_stats.withColumn("segment", F.lit(0))
    cells = phone_stats.groupBy(
        F.array(*(F.floor(feature / GRID_CELL_WIDTH) for feature in features)).alias(
            "cell"
        )
    ).agg(
        array_to_vector(F.array(*map(F.avg, features))).alias("features"),
        F.count("*").alias("phones"),
    )
    squared_distances = [
        F.struct(
            sum((feature - coord) ** 2 for feature, coord in zip(features, centre)),
            F.lit(segment_id).alias("segment"),
        )
        for segment_id, centre in enumerate(
            _fit_cluster_centres(materialize(cells), num_segments, seed)
        )
    ]
    return phone_stats.withColumn(
        "segment", F.array_min(F.array(*squared_distances))["segment"]
    )


def caller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each phone to one of four segments based on calling behaviour."""
    return segment_callers(read_table(spark, data_dir, "calls"))


def _standardise(df: DataFrame, features: list[Column]) -> list[Column] | None:
    """Scale each feature to zero mean and unit variance, or to 0 if constant. Return None if no feature varies."""
    moments = df.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    if not any(stddev for _, stddev in moments):
        return None
    return [
        (feature - mean) / stddev if stddev else feature * 0
        for feature, (mean, stddev) in zip(features, moments)
    ]


def _fit_cluster_centres(
    cells: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    def fit_kmeans(run: int) -> KMeansModel:
        return KMeans(
            k=num_segments,
            seed=seed * NUM_INITIALISATIONS + run,
            weightCol="phones",
            maxIter=50,
            tol=0.01,
        ).fit(cells)

    models = [
        future.result()
        for future in run_concurrently(
            cells.sparkSession, fit_kmeans, range(NUM_INITIALISATIONS)
        )
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centre.tolist() for centre in best_model.clusterCenters())
