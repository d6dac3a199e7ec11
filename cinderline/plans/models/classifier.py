"""Fire risk classifier for raw rows that handles missing values, fault codes and inconsistent land cover labels."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.functions.fire import has_fire_label
from cinderline.functions.text import normalize_label_sql
from cinderline.operators.columns import unpivot_measures
from cinderline.operators.quantiles import group_quantiles
from cinderline.plans.models.logistic import (
    VALID_FEATURE_RANGE,
    has_both_labels,
    build_ridge_logistic,
    split_by_arrival,
    has_valid_features,
    with_probability,
)
from cinderline.schemas import CONDITION_COLUMNS, LAND_COVER_COLUMN, FIRE_FLAG_COLUMN
from cinderline.sources.tables import read_table
from cinderline.sources.workspace import Workspace

# Land cover is free text, so it is hashed along with the month into a fixed-size feature vector.
_LABEL_FEATURES = 512
_CLIP_QUANTILES = {"low": 0.005, "median": 0.5, "high": 0.995}


def _build_preprocessor(quantiles: Mapping[str, Sequence[float]]) -> SQLTransformer:
    """Build a transformer that clips outliers, median-imputes missing or invalid values, and flags imputed values."""
    select_exprs = []
    for name in CONDITION_COLUMNS:
        low, median, high = quantiles.get(name, (0.0, 0.0, 0.0))
        is_valid = (
            f"{name} BETWEEN {VALID_FEATURE_RANGE[0]} AND {VALID_FEATURE_RANGE[1]}"
        )
        select_exprs.append(
            f"if({is_valid}, least(greatest({name}, {low!r}D), {high!r}D), {median!r}D) AS {name}_value"
        )
        select_exprs.append(f"if({is_valid}, 0D, 1D) AS {name}_gap")
    select_exprs.append(
        f"coalesce({normalize_label_sql(LAND_COVER_COLUMN)}, '') AS cover"
    )
    select_exprs.append(
        "if(mes BETWEEN 1 AND 12, string(try_cast(mes AS int)), '') AS month"
    )
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"
    )


def fit_risk_classifier(train_df: DataFrame) -> PipelineModel:
    """Fit a pipeline that predicts fire probability from raw file columns, using only statistics from `train_df`."""
    # Use exact quantiles because approximate ones depend on how the input is partitioned.
    readings = unpivot_measures(train_df, [], CONDITION_COLUMNS).filter(
        has_valid_features(["value"])
    )
    rounded = readings.withColumn("value", F.rint(F.col("value") * 100) / 100)
    quantiles = {
        name: values
        for name, *values in group_quantiles(
            rounded, ["measure"], "value", _CLIP_QUANTILES
        ).collect()
    }
    numeric_cols = [
        f"{name}_{suffix}" for name in CONDITION_COLUMNS for suffix in ("value", "gap")
    ]
    stages = [
        _build_preprocessor(quantiles),
        FeatureHasher(
            inputCols=["cover", "month"],
            outputCol="labels",
            numFeatures=_LABEL_FEATURES,
        ),
        VectorAssembler(inputCols=[*numeric_cols, "labels"], outputCol="features"),
        # The L2 penalty acts as a fixed prior, so regularization strength decreases as the training set grows.
        build_ridge_logistic(max(20 / train_df.count(), 1e-4), tol=1e-6, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(train_df)


def fire_risk_classifier(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train on older deliveries, save the model, and score the last week's labelled rows, including dirty ones.

    If the training set does not contain both classes, every row is scored with the training fire rate, or 0.5 if the
    training set is empty.
    """
    observations = read_table(spark, data_dir, "observations")
    train_df, test_df = split_by_arrival(
        observations,
        has_fire_label(),
        ["mes", *CONDITION_COLUMNS, LAND_COVER_COLUMN, FIRE_FLAG_COLUMN],
    )
    if has_both_labels(train_df):
        model = fit_risk_classifier(train_df)
        model.save(Workspace(spark, "train", target).path("fire_risk_classifier"))
        scored = with_probability(test_df, model)
    else:
        (base_rate,) = train_df.agg(
            F.coalesce(F.avg(FIRE_FLAG_COLUMN), F.lit(0.5))
        ).first()
        scored = test_df.withColumn("probability", F.lit(base_rate))
    return scored.select("src_pos", F.col(FIRE_FLAG_COLUMN).cast("int"), "probability")
