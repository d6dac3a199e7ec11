"""Fire probability model: L2-regularised logistic regression on standardised features."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.functions.fire import has_fire_label, is_fire
from cinderline.functions.geo import has_valid_coordinates
from cinderline.operators.arrivals import is_recent_arrival
from cinderline.operators.cleaning import deduplicate
from cinderline.plans.refresh.extract import read_current_weather
from cinderline.schemas import CONDITION_COLUMNS, FIRE_FLAG_COLUMN, WEATHER_MEASURES
from cinderline.session import run_concurrently
from cinderline.sources.scratch import materialize
from cinderline.sources.tables import read_table, create_local_df
from cinderline.sources.workspace import Workspace

# Feature values outside this range are sensor fault codes.
VALID_FEATURE_RANGE = (-50, 500)
L2_PENALTY = 0.001


def has_valid_features(feature_cols: Sequence[str]) -> Column:
    """Return a predicate that is true when all features are non-null and within the valid range."""
    return reduce(
        and_, (F.col(name).between(*VALID_FEATURE_RANGE) for name in feature_cols)
    )


def split_by_arrival(
    observations: DataFrame, predicate: Column, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Filter, deduplicate and materialize observations, then split them into (historical, recent).

    An observation is recent if it was first delivered in the table's last week.
    """
    is_recent = F.min_by(is_recent_arrival(observations), "src_pos")
    df = materialize(
        deduplicate(observations.filter(predicate), recent=is_recent).select(
            "src_pos", *columns, "recent"
        )
    )
    return df.filter("NOT recent").drop("recent"), df.filter("recent").drop("recent")


def has_both_labels(train_df: DataFrame) -> bool:
    """Return whether the training data contains both fire and non-fire labels."""
    return tuple(
        train_df.agg(F.min(FIRE_FLAG_COLUMN), F.max(FIRE_FLAG_COLUMN)).first()
    ) == (0, 1)


def build_ridge_logistic(penalty: float, **params: object) -> LogisticRegression:
    """Build an estimator minimising mean log loss plus `penalty` times the squared weights of standardised features.

    MLlib halves the L2 term, so `regParam` is doubled to compensate.
    """
    return LogisticRegression(
        labelCol=FIRE_FLAG_COLUMN,
        regParam=2 * penalty,
        **{"tol": 1e-10, "maxIter": 500, **params}
    )


def fit_fire_model(
    train_df: DataFrame, feature_cols: Sequence[str], penalty: float = L2_PENALTY
) -> PipelineModel | None:
    """Fit a scaling and logistic regression pipeline, or return None if either class is missing.

    `train_df` should already be materialized.
    """
    if not has_both_labels(train_df):
        return None
    stages = [
        VectorAssembler(
            inputCols=list(feature_cols), outputCol="measures", handleInvalid="keep"
        ),
        StandardScaler(inputCol="measures", outputCol="features", withMean=True),
        build_ridge_logistic(penalty),
    ]
    return Pipeline(stages=stages).fit(train_df)


def with_probability(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the predicted fire `probability` column, which is null if `model` is None."""
    if model is None:
        return df.withColumn("probability", F.lit(None).cast("double"))
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def fire_probability_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train on historical deliveries, save and reload the model, and score the last week's observations."""
    observations = read_table(spark, data_dir, "observations")
    historical_df, recent_df = split_by_arrival(
        observations,
        has_valid_features(CONDITION_COLUMNS),
        [*CONDITION_COLUMNS, FIRE_FLAG_COLUMN],
    )
    model = fit_fire_model(historical_df.filter(has_fire_label()), CONDITION_COLUMNS)
    if model is not None:
        path = Workspace(spark, "train", target).path("fire_probability_model")
        model.save(path)
        model = PipelineModel.load(path)
    return with_probability(recent_df, model).select("src_pos", "probability")


def score_weather(observations: DataFrame, weather: DataFrame) -> DataFrame:
    """Score each weather row with a fire model trained on the same four measures.

    The probability is null if any measure is missing or out of range.
    """
    is_valid = has_valid_features(WEATHER_MEASURES)
    deduped_df = deduplicate(observations.filter(is_valid & has_fire_label()))
    train_df = materialize(deduped_df.select(*WEATHER_MEASURES, FIRE_FLAG_COLUMN))
    scored_df = with_probability(weather, fit_fire_model(train_df, WEATHER_MEASURES))
    return scored_df.select(
        "location_id",
        "fonte",
        F.when(is_valid, F.col("probability")).alias("probability"),
    )


def score_current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fire probability for each location from its current weather."""
    return score_weather(
        read_table(spark, data_dir, "observations"),
        read_current_weather(spark, data_dir),
    )


def cross_validate(
    observations: DataFrame,
    penalties: Sequence[float] = (0.001, 0.01, 0.1),
    num_folds: int = 3,
) -> DataFrame:
    """Return the log loss for each penalty and fold, using diagonal stripes of one-degree grid cells as folds.

    Each site belongs to exactly one fold, so no location leaks from the training set into the test set.
    """
    spark = observations.sparkSession
    fold_col = F.pmod(
        F.floor("latitude") + F.floor("longitude"), F.lit(num_folds)
    ).alias("fold")
    deduped_df = deduplicate(
        observations.filter(
            has_valid_features(CONDITION_COLUMNS)
            & has_fire_label()
            & has_valid_coordinates()
        )
    )
    df = materialize(deduped_df.select(*CONDITION_COLUMNS, FIRE_FLAG_COLUMN, fold_col))
    df = VectorAssembler(
        inputCols=list(CONDITION_COLUMNS), outputCol="features"
    ).transform(df)
    label_counts = {
        (fold, label): count
        for fold, label, count in df.groupBy("fold", FIRE_FLAG_COLUMN).count().collect()
    }

    # Compute the loss from the margin so it stays finite even if the probability rounds to 0 or 1.
    neg_margin = vector_to_array("rawPrediction")[1] * F.when(is_fire(), -1).otherwise(
        1
    )
    log_loss = F.avg(
        F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))
    )

    def evaluate_fold(penalty: float, fold: int) -> tuple:
        test_count = sum(
            count for (fold_id, _), count in label_counts.items() if fold_id == fold
        )
        if (
            not test_count
            or len({label for fold_id, label in label_counts if fold_id != fold}) < 2
        ):
            return penalty, fold, test_count, None
        model = build_ridge_logistic(penalty).fit(df.filter(F.col("fold") != fold))
        return (
            penalty,
            fold,
            test_count,
            model.transform(df.filter(F.col("fold") == fold)).agg(log_loss).first()[0],
        )

    scores = run_concurrently(
        spark,
        *(
            partial(evaluate_fold, penalty, fold)
            for penalty in penalties
            for fold in range(num_folds)
        )
    )
    return create_local_df(
        spark, scores, "penalty double, fold int, test_rows bigint, log_loss double"
    )


def spatial_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run spatial cross-validation to tune the fire model and measure how well it generalises to unseen areas."""
    return cross_validate(read_table(spark, data_dir, "observations"))
