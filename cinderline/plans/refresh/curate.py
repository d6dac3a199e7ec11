"""Curation: clean and classify raw observations and assign surrogate keys.

Step order affects the result. Deduplication uses raw text, so different spellings of a land cover remain separate
rows; medians are computed from the remaining rows; and the risk class is derived from the imputed FWI before rounding.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.functions.fire import risk_class
from cinderline.operators.cleaning import (
    cast_integers,
    classify_risk,
    deduplicate,
    deduplicate_stored,
    fill_gaps,
    has_any_null,
    normalize_text,
)
from cinderline.operators.ordering import assign_sequential_ids, assign_ids_by_position
from cinderline.operators.quantiles import exact_medians
from cinderline.plans.refresh.extract import read_current_weather
from cinderline.schemas import (
    FILE_COLUMNS,
    IMPUTABLE_COLUMNS,
    FWI_COLUMN,
    INTEGER_COLUMNS,
    NUMERIC_COLUMNS,
    REQUIRED_COLUMNS,
    RISK_CLASSES,
)
from cinderline.session import run_concurrently
from cinderline.sources.scratch import materialize
from cinderline.sources.staging import CURATED_OBSERVATIONS
from cinderline.sources.tables import read_table
from cinderline.sources.workspace import Workspace

# Values of this magnitude or greater are fault codes rather than readings.
HUGE_NUMBER_THRESHOLD = 1e9


def screen_observations(
    observations: DataFrame, stored: bool = False, reread: bool = False
) -> DataFrame:
    """Deduplicate and validate observations, returning raw values, the first `src_pos` and the number of `copies`.

    `reason` is null for valid rows, and otherwise 'incomplete', 'missing_integer' or 'huge_number'.
    With `stored`, the input is scanned several times so that only candidate duplicates are shuffled.
    Also set `reread` if the result will be reused, so that they are shuffled only once.
    """
    exceeds_threshold = F.expr(
        " OR ".join(
            f"abs({name}) >= {HUGE_NUMBER_THRESHOLD}D" for name in NUMERIC_COLUMNS
        )
    )
    reason = (
        F.when(has_any_null(REQUIRED_COLUMNS), "incomplete")
        .when(has_any_null(INTEGER_COLUMNS), "missing_integer")
        .when(exceeds_threshold, "huge_number")
    )
    if stored:
        deduped_df = deduplicate_stored(observations, reread=reread)
    else:
        deduped_df = deduplicate(observations, copies=F.count("*"))
    return deduped_df.withColumn("reason", reason)


@dataclass(frozen=True)
class Curation:
    """Screened observations and the medians used to impute their missing values.

    All outputs are derived by scanning `screened`, which should be cheap to re-read.
    """

    screened: DataFrame
    medians: Mapping[str, float | None]

    @property
    def kept(self) -> DataFrame:
        """The rows that passed validation, with their raw values."""
        return self.screened.filter(F.isnull("reason"))

    @property
    def rows(self) -> DataFrame:
        """The curated observations."""
        key_cols = [
            name for name in ("foco_id", "src_pos") if name in self.screened.columns
        ]
        return (
            self.kept.select(*key_cols, *FILE_COLUMNS)
            .transform(cast_integers)
            .transform(normalize_text)
            .transform(fill_gaps, self.medians)
            .transform(classify_risk)
        )

    @property
    def quarantined(self) -> DataFrame:
        """The complete rows that failed validation, with their raw values and `reason`."""
        return self.screened.filter(F.col("reason") != "incomplete").select(
            "src_pos", *FILE_COLUMNS, "reason"
        )

    def counts(self) -> dict[str, int]:
        """Count the rows read, dropped at each step, curated, and curated per risk class."""
        is_valid = F.isnull("reason")
        reason = F.col("reason")
        agg_exprs = {
            "read": F.sum("copies"),
            "repeated": F.sum(F.col("copies") - 1),
            "incomplete": F.count_if(reason == "incomplete"),
            "quarantined": F.count_if(reason != "incomplete"),
            "curated": F.count_if(is_valid),
            **{
                label: F.count_if(is_valid & (F.col("class") == label))
                for label in RISK_CLASSES
            },
        }
        classified_df = fill_gaps(self.screened, self.medians).withColumn(
            "class", risk_class(F.col(FWI_COLUMN))
        )
        return {
            name: count or 0
            for name, count in zip(
                agg_exprs, classified_df.agg(*agg_exprs.values()).first()
            )
        }


def curate(
    observations: DataFrame,
    first_id: int | None = 1,
    medians: Mapping[str, float | None] | None = None,
) -> Curation:
    """Curate raw observations, imputing missing values with exact column medians unless `medians` is provided.

    Valid rows get a sequential `foco_id` from `first_id`, ordered by `src_pos`. Pass None to skip the key and its sort.
    The input is scanned several times; `materialize` it first if it is expensive to compute or non-deterministic.
    """
    return curate_screened(
        screen_observations(observations, stored=True), first_id, medians
    )


def curate_screened(
    screened_df: DataFrame,
    first_id: int | None = 1,
    medians: Mapping[str, float | None] | None = None,
) -> Curation:
    """Curate the output of `screen_observations`. See `curate` for the parameters."""
    if first_id is None:
        screened_df = materialize(screened_df)
    else:
        valid_rows_first = F.when(F.isnull("reason"), F.col("src_pos")).asc_nulls_last()
        screened_df = assign_sequential_ids(
            screened_df, "foco_id", [valid_rows_first, "src_pos"], first_id
        )
    if medians is None:
        medians = exact_medians(
            screened_df.filter(F.isnull("reason")), IMPUTABLE_COLUMNS
        )
    return Curation(screened_df, medians)


def curate_for_staging(observations: DataFrame) -> Curation:
    """Curate observations that are expensive to read, deferring key assignment to `stage_curation`.

    The input is read and materialized once; neither the screened nor the keyed rows are stored as a second copy.
    """
    screened_df = screen_observations(
        materialize(observations, compression="zstd"), stored=True, reread=True
    )
    return Curation(
        screened_df,
        exact_medians(screened_df.filter(F.isnull("reason")), IMPUTABLE_COLUMNS),
    )


def _assign_fact_ids(curation: Curation) -> DataFrame:
    if "foco_id" in curation.screened.columns:
        return curation.rows
    # Assign IDs first to avoid shuffling derived columns.
    return Curation(
        assign_ids_by_position(curation.kept, "foco_id", "src_pos"), curation.medians
    ).rows


def stage_curation(curation: Curation, workspace: Workspace) -> dict[str, int]:
    """Overwrite the curated CSV stage, write the quarantined rows, and record and return the row counts.

    If `foco_id` is missing, it is assigned in `src_pos` order during staging.
    """
    counts, *_ = run_concurrently(
        workspace.spark,
        curation.counts,
        lambda: workspace.stage_csv(CURATED_OBSERVATIONS, _assign_fact_ids(curation)),
        lambda: workspace.quarantine("observations", curation.quarantined),
    )
    workspace.record("curation_counts", counts)
    return counts


def curate_observations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Curate, stage and return the observations.

    Drops duplicate and invalid rows, normalizes types and text, imputes missing values, and adds a risk class and key.
    """
    curation = curate(read_table(spark, data_dir, "observations"))
    stage_curation(curation, Workspace(spark, "curate", target))
    return curation.rows


def assign_weather_ids(weather: DataFrame) -> DataFrame:
    """Assign a sequential `clima_id` in `location_id` order, without deduplication or imputation."""
    return assign_sequential_ids(weather, "clima_id", ["location_id"])


def curate_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one keyed weather row per listed location, with the `outcome` of its lookup."""
    return assign_weather_ids(read_current_weather(spark, data_dir))
