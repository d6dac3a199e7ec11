"""Fire weather index (FWI) models: regression imputation and probability calibration."""

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.functions.fire import has_fire_label, has_valid_fwi
from cinderline.operators.cleaning import deduplicate
from cinderline.plans.models.logistic import has_valid_features
from cinderline.plans.refresh.load import read_facts
from cinderline.schemas import (
    LAND_COVER_COLUMN,
    FIRE_FLAG_COLUMN,
    FWI_COLUMN,
    WEATHER_CONDITION_COLUMNS,
)
from cinderline.sources.scratch import materialize
from cinderline.sources.tables import read_table


def estimate_index(observations: DataFrame) -> DataFrame:
    """Predict missing FWI values by linear regression on deduplicated observations with valid weather features."""
    deduped_df = deduplicate(
        observations.filter(has_valid_features(WEATHER_CONDITION_COLUMNS))
    )
    features_df = materialize(
        deduped_df.select("src_pos", *WEATHER_CONDITION_COLUMNS, FWI_COLUMN)
    )
    features_df = VectorAssembler(
        inputCols=list(WEATHER_CONDITION_COLUMNS), outputCol="features"
    ).transform(features_df)
    train_df = features_df.filter(has_valid_fwi())
    missing_df = features_df.filter(F.isnull(FWI_COLUMN))
    if train_df.isEmpty():
        return missing_df.selectExpr(
            "src_pos", "double(NULL) AS estimated_fwi", "double(NULL) AS training_rmse"
        )
    # The normal equation solver needs one pass; `tol` and `maxIter` apply only if the system is singular.
    model = LinearRegression(
        labelCol=FWI_COLUMN, solver="normal", tol=1e-15, maxIter=10_000
    ).fit(train_df)
    predictions_df = model.transform(missing_df).selectExpr(
        "src_pos", "prediction AS estimated_fwi"
    )
    return predictions_df.withColumn(
        "training_rmse", F.lit(model.summary.rootMeanSquaredError)
    )


def estimate_missing_fwi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing FWI values from each row's weather features instead of a global median."""
    return estimate_index(read_table(spark, data_dir, "observations"))


def pool_adjacent_violators(
    fire_counts: list[int], fact_counts: list[int]
) -> np.ndarray:
    """Return the non-decreasing isotonic fit of `fire_counts / fact_counts`, weighted by `fact_counts`."""
    blocks: list[tuple[int, int, int]] = []
    for fires, total in zip(fire_counts, fact_counts):
        size = 1
        while blocks and blocks[-1][0] * total >= fires * blocks[-1][1]:
            previous = blocks.pop()
            fires, total, size = (
                fires + previous[0],
                total + previous[1],
                size + previous[2],
            )
        blocks.append((fires, total, size))
    return np.repeat(
        [fires / total for fires, total, _ in blocks], [size for *_, size in blocks]
    )


def _fit_curve(points: pa.Table) -> pa.Table:
    points = points.sort_by(FWI_COLUMN)
    probabilities = pool_adjacent_violators(
        points["fires"].to_pylist(), points["facts"].to_pylist()
    )
    return points.append_column("probability", pa.array(probabilities))


def calibrate_index(facts: DataFrame) -> DataFrame:
    """Fit an isotonic regression of the fire flag on the stored FWI for each land cover.

    Facts are pre-aggregated by FWI value in Spark. The stored FWI has six digits, which bounds each group's size.
    """
    counts_df = (
        facts.filter(F.isnotnull(FWI_COLUMN) & has_fire_label())
        .groupBy(LAND_COVER_COLUMN, FWI_COLUMN)
        .agg(F.count("*").alias("facts"), F.sum(FIRE_FLAG_COLUMN).alias("fires"))
        .withColumn(FWI_COLUMN, F.col(FWI_COLUMN).cast("double"))
    )
    schema = f"{LAND_COVER_COLUMN} string, {FWI_COLUMN} double, facts bigint, fires bigint, probability double"
    return counts_df.groupBy(LAND_COVER_COLUMN).applyInArrow(_fit_curve, schema)


def fwi_calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a non-decreasing calibration curve from FWI to fire probability for each land cover."""
    return calibrate_index(read_facts(spark, data_dir, filled=[FWI_COLUMN]))
