"""Logistic regression models for call outcomes.

Feature hashing handles null and unseen categories and keeps the model size fixed.
Calls with identical features are pre-aggregated, and their counts are used as sample weights.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.calls import call_day, is_outbound
from ringledger.functions.text import has_text
from ringledger.functions.times import to_calendar_date
from ringledger.operators.lookups import (
    flag_success,
    lookup_disposition,
    deduplicate_lookup,
)
from ringledger.operators.ordered import preceding_window
from ringledger.operators.relational import count_by, filter_not_null
from ringledger.operators.skew import lookup_join
from ringledger.plans.defaults import FIRST_SCORED_DAY
from ringledger.sources.tables import read_tables
from ringledger.storage.workspace import materialize, create_scratch_folder

NUM_HASHED_FEATURES = 2**12

# Training stops when the loss converges within this tolerance, and fails if it reaches the iteration limit.
TOLERANCE, MAX_ITERATIONS = 1e-4, 2_000

# Regularisation strength, in units of one call's loss. Shrinks rare categories toward the average.
L2_PENALTY = 10.0

# Smooths each phone's historical success and failure rates by adding this many calls to the denominator.
SMOOTHING_PSEUDOCOUNT = 5

_MIN_PROBABILITY = 1e-6
_DIAL_CATEGORIES = ["campid", "hour"]
_DIAL_NUMBERS = ["past_wins", "past_losses"]
_CATEGORICAL_FEATURES = ["campid", "calltype", "shape"]


def label_dials(calls: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Return outbound calls that have a start time and a known disposition, labelled with `succeeded`."""
    dials = filter_not_null(calls, "callstartdate").filter(is_outbound())
    dials = dials.select(
        "uniqueid", "phonenumber", "campid", "callstartdate", "dispoid"
    )
    matched_dials = lookup_join(
        dials, dispositions.selectExpr("id AS dispoid"), ["dispoid"], "semi"
    )
    return flag_success(matched_dials, dispositions, dials).drop("dispoid")


def train_success_model(dials: DataFrame, path: str) -> None:
    """Train a success classifier on campaign, hour and phone history features, and save it to `path`."""
    examples = _build_dial_features(dials, dials).withColumn(
        "label", F.col("succeeded").cast("double")
    )
    weighted_examples = materialize(
        count_by(examples, [*_DIAL_CATEGORIES, *_DIAL_NUMBERS, "label"], "calls")
    )
    _fit_and_save_model(
        _hash_features(weighted_examples, _DIAL_CATEGORIES, _DIAL_NUMBERS), path
    )


def predict_success(dials: DataFrame, history: DataFrame, path: str) -> DataFrame:
    """Add a success `probability` from the model at `path`, using only labelled `history` before each dial's day."""
    scored = _score(
        _hash_features(
            _build_dial_features(dials, history), _DIAL_CATEGORIES, _DIAL_NUMBERS
        ),
        path,
    )
    probability = F.greatest(F.col("chances")[1], F.lit(_MIN_PROBABILITY))
    return scored.select(
        *dials.columns,
        F.least(probability, F.lit(1 - _MIN_PROBABILITY)).alias("probability"),
    )


def infer_outcome_types(
    calls: DataFrame, dispositions: DataFrame, first_scored_day: date
) -> DataFrame:
    """Train on labelled calls before `first_scored_day` and predict the outcome type of all other dated calls."""
    dated_calls = filter_not_null(calls, "callstartdate").withColumn(
        "shape", _agent_duration_bucket()
    )
    dated_calls = dated_calls.select(
        "uniqueid", "callstartdate", "dispoid", *_CATEGORICAL_FEATURES
    )
    enriched = lookup_disposition(
        dated_calls, deduplicate_lookup(dispositions)
    ).withColumnRenamed("disposition_type", "known_type")
    in_training_set = F.isnotnull("known_type") & (
        to_calendar_date("callstartdate") < first_scored_day
    )

    examples = materialize(
        count_by(
            enriched.filter(in_training_set),
            [*_CATEGORICAL_FEATURES, "known_type"],
            "calls",
        )
    )
    if dated_calls.isEmpty():
        return enriched.selectExpr(
            "uniqueid",
            "callstartdate",
            "known_type",
            "'' AS predicted_type",
            "1D AS confidence",
        )
    classes = F.lit(
        examples.agg(F.sort_array(F.collect_set("known_type"))).first()[0]
    ).cast("array<string>")
    labelled = examples.withColumn(
        "label", F.array_position(classes, F.col("known_type")) - 1.0
    )
    path = f"{create_scratch_folder(calls.sparkSession, 'model')}/outcomes"
    _fit_and_save_model(_hash_features(labelled, _CATEGORICAL_FEATURES), path)
    return _score(
        _hash_features(enriched.filter(~in_training_set), _CATEGORICAL_FEATURES), path
    ).select(
        "uniqueid",
        "callstartdate",
        "known_type",
        F.element_at(
            classes, F.array_position("chances", F.array_max("chances")).cast("int")
        ).alias("predicted_type"),
        F.array_max("chances").alias("confidence"),
    )


def outbound_success_model(
    spark: SparkSession,
    data_dir: str,
    first_scored_day: date = FIRST_SCORED_DAY,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save the success model on outbound calls before `first_scored_day`, then score from that day on."""
    dials = label_dials(*read_tables(spark, data_dir, "calls", "dispositions"))
    in_scoring_set = to_calendar_date("callstartdate") >= first_scored_day
    if dials.isEmpty():
        return dials.withColumn("probability", F.lit(0.5))
    path = model_path or f"{create_scratch_folder(spark, 'model')}/success"
    train_success_model(dials.filter(~in_scoring_set), path)
    return predict_success(dials.filter(in_scoring_set), dials, path)


def missing_disposition_model(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict the outcome type for calls without a usable disposition, and for all holdout calls as validation."""
    return infer_outcome_types(
        *read_tables(spark, data_dir, "calls", "dispositions"), first_scored_day
    )


def _build_dial_features(dials: DataFrame, history: DataFrame) -> DataFrame:
    """Add hour and phone history features. History is pre-aggregated by day to bound the window partition size."""
    phone_day_keys = ["phonenumber", "call_day"]
    target_dials = dials.select("*", call_day(), F.hour("callstartdate").alias("hour"))
    daily_counts = (
        history.select("phonenumber", call_day(), "succeeded")
        .unionByName(target_dials.select(*phone_day_keys), allowMissingColumns=True)
        .filter(has_text("phonenumber"))
        .groupBy(*phone_day_keys)
        .agg(
            F.count_if("succeeded").alias("wins"),
            F.count_if(~F.col("succeeded")).alias("losses"),
        )
    )
    prior_days_window = preceding_window(["phonenumber"], ["call_day"], inclusive=False)
    successes = F.sum("wins").over(prior_days_window)
    failures = F.sum("losses").over(prior_days_window)
    scale = SMOOTHING_PSEUDOCOUNT / (successes + failures + SMOOTHING_PSEUDOCOUNT)
    features = daily_counts.select(
        *phone_day_keys,
        (successes * scale).alias("past_wins"),
        (failures * scale).alias("past_losses"),
    )
    return lookup_join(target_dials, features, phone_day_keys).fillna(
        0.0, _DIAL_NUMBERS
    )


def _agent_duration_bucket() -> Column:
    """Cross agent presence with a log-scale duration bucket (two per doubling, capped at about an hour)."""
    bucket = F.least(
        F.floor(2 * F.log2(F.greatest("callduration", F.lit(-1)) + 2)), F.lit(24)
    )
    return F.concat_ws(
        "/", F.isnull("agentid"), F.when(F.isnotnull("callduration"), bucket)
    )


def _hash_features(
    df: DataFrame, categorical_cols: list[str], numeric_cols: Sequence[str] = ()
) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=[*categorical_cols, *numeric_cols],
        outputCol="features",
    )
    return hasher.setCategoricalCols(categorical_cols).transform(df)


def _fit_and_save_model(examples: DataFrame, path: str) -> None:
    total_calls = examples.agg(F.sum("calls")).first()[0]
    if not total_calls:
        raise ValueError("there are no calls with a known outcome to learn from")
    estimator = LogisticRegression(
        weightCol="calls",
        regParam=L2_PENALTY / total_calls,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    model = estimator.fit(examples)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(f"the fit did not converge in {MAX_ITERATIONS} steps")
    model.save(path)


def _score(df: DataFrame, path: str) -> DataFrame:
    """Add `chances`, an array of predicted class probabilities.

    Always load the model from storage. A freshly trained model holds a reference to its session, which Spark
    4.1 cannot serialise to executors once that session has observed a write.
    """
    return (
        LogisticRegressionModel.load(path)
        .transform(df)
        .withColumn("chances", vector_to_array("probability"))
    )
