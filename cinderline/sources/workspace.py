"""Output locations for a job run's staging datasets, quarantined rows, results and row counts."""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cinderline.sources.folders import Folder, resolve_target_folder
from cinderline.sources.stages import write_csv, write_json
from cinderline.sources.staging import StagingArea
from cinderline.sources.warehouse import Warehouse


class Workspace:
    """A unique run folder under `<target>/runs`, alongside the persistent tables in `<target>/tables`.

    Quarantined rows, results and row counts are written to the run folder. Staging datasets are written to `staging`
    (default `<target>/stages`), where they overwrite those of earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_name: str,
        target: str | None = None,
        staging: str | None = None,
    ):
        self.spark = spark
        self.target = resolve_target_folder(spark, target)
        self.folder = self.target.child("runs").unique_child(
            f"{job_name}-{datetime.now(UTC):%Y%m%dT%H%M%S}"
        )
        self.staging = StagingArea(
            Folder(spark, staging) if staging else self.target.child("stages")
        )
        self.warehouse = Warehouse(spark, self.target.path)

    def path(self, name: str) -> str:
        return self.folder.child(name).path

    def stage_csv(self, name: str, df: DataFrame) -> str:
        """Overwrite a CSV staging dataset and return its path."""
        return self.staging.replace(name, partial(write_csv, df), self.folder.name)

    def stage_json(self, name: str, df: DataFrame) -> str:
        """Overwrite a JSON staging dataset and return its path."""
        return self.staging.replace(name, partial(write_json, df), self.folder.name)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table in the run folder and read it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Save rejected rows, which include a `reason` column, to the run's quarantine folder."""
        return self.save(f"quarantine/{name}", df)

    def record(self, name: str, counts: Mapping[str, int]) -> None:
        """Write a job's row counts to `<name>.json`."""
        self.folder.write_record(f"{name}.json", dict(counts))
