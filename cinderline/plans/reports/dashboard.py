"""Additional views of the warehouse tables, for dashboards, field teams and analysts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.functions.geo import latitude_band
from cinderline.functions.numbers import (
    percent,
    rate_percent,
    rounded_ratio,
    truncated_divide,
)
from cinderline.operators.aggregates import group_count
from cinderline.operators.cleaning import filter_critical, label_season
from cinderline.operators.columns import decimals_to_double
from cinderline.operators.joins import join_latitude_band
from cinderline.operators.ordering import (
    assign_sequential_ids,
    add_row_number_large,
    sort_keys,
    top_per_group,
)
from cinderline.plans.refresh.load import (
    curate_sources,
    load_tables,
    read_facts,
    read_facts_and_weather,
    read_facts_by_position,
)
from cinderline.schemas import (
    LAND_COVER_COLUMN,
    DRY_AIR_HUMIDITY,
    FACT_TABLE,
    FIRE_FLAG_COLUMN,
    FWI_COLUMN,
    WEATHER_TABLE,
)
from cinderline.sources.warehouse import Warehouse
from cinderline.sources.workspace import Workspace

BAND_COVERAGE_SQL = """
WITH history AS (
    SELECT CAST(round(latitude) AS int) AS band, count(*) AS facts, sum(ocorrencia_foco) AS fires
    FROM foco_queimada
    WHERE latitude IS NOT NULL
    GROUP BY band
), watched AS (
    SELECT CAST(round(latitude) AS int) AS band, count(*) AS places, count_if(fonte <> 'fallback') AS live_places,
           min(umidade_relativa) AS lowest_humidity
    FROM clima_atual
    WHERE latitude IS NOT NULL
    GROUP BY band
)
SELECT band, coalesce(facts, 0) AS facts, coalesce(fires, 0) AS fires, coalesce(places, 0) AS places,
       coalesce(live_places, 0) AS live_places, CAST(lowest_humidity AS double) AS lowest_humidity
FROM history FULL JOIN watched USING (band)
"""


def query_loaded_tables(
    spark: SparkSession,
    data_dir: str,
    statement: str = BAND_COVERAGE_SQL,
    target: str | None = None,
) -> DataFrame:
    """Load both tables and run Spark SQL over them. The default query reports data coverage by latitude band."""
    workspace = Workspace(spark, "load", target)
    curation, weather = curate_sources(spark, data_dir)
    load_tables(workspace, {FACT_TABLE: curation.rows, WEATHER_TABLE: weather})
    return workspace.warehouse.query_tables(statement)


def cube_fire_rates(facts: DataFrame) -> DataFrame:
    """Compute a cube of fire rate and mean FWI over season, land cover and risk class.

    `rolled_up` is the grouping ID bitmask: 4 for season, 2 for land cover and 1 for risk class. Facts are
    pre-aggregated at the finest grain so that the cube does not replicate each row eight times.
    """
    dimensions = ["estacao", LAND_COVER_COLUMN, "risco_classe"]
    pre_aggregated = (
        label_season(facts)
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("n"),
            F.sum(FIRE_FLAG_COLUMN).alias("burned"),
            F.sum(FWI_COLUMN).alias("fwi"),
            F.count(FWI_COLUMN).alias("rated"),
        )
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("n").alias("facts"),
        F.sum("burned").alias("fires"),
        percent(F.sum("burned"), F.sum("n")).alias("fire_rate_pct"),
        rounded_ratio(F.sum("fwi"), F.sum("rated")).alias("mean_fwi"),
    )
    return cube.select(
        "rolled_up", *dimensions, "facts", "fires", "fire_rate_pct", "mean_fwi"
    )


def fire_rate_cube(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the dashboard's table of fire rates with all subtotals."""
    cube = cube_fire_rates(read_facts(spark, data_dir, filled=[FWI_COLUMN]))
    return Warehouse(spark, target).replace_table("fire_rate_cube", cube)


def pivot_fire_rates_by_dryness(facts: DataFrame) -> DataFrame:
    """Pivot each land cover's fire rate by ten-point humidity bucket (rows) and drought duration (columns)."""
    humidity = F.col("umidade_relativa")
    dry_days = F.col("dias_sem_chuva")
    drought_buckets = {
        "rate_0_10": dry_days <= 10,
        "rate_11_20": dry_days.between(11, 20),
        "rate_over_20": dry_days > 20,
    }
    humidity_bucket = F.least(truncated_divide(humidity, 10) * 10, F.lit(90)).cast(
        "int"
    )
    return (
        facts.filter(humidity.between(0, 100) & (dry_days >= 0))
        .groupBy(LAND_COVER_COLUMN, humidity_bucket.alias("humidity_from"))
        .agg(
            F.count("*").alias("facts"),
            *(
                rate_percent(F.when(in_bucket, F.col(FIRE_FLAG_COLUMN))).alias(name)
                for name, in_bucket in drought_buckets.items()
            ),
        )
    )


def humidity_drought_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fire rate by humidity and drought duration for each land cover."""
    return pivot_fire_rates_by_dryness(read_facts(spark, data_dir))


def rank_critical_by_band(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` critical facts by FWI per latitude band, with the band's total count of critical facts."""
    critical = filter_critical(facts.filter(F.isnotnull("latitude"))).select(
        latitude_band().alias("band"),
        "foco_id",
        "latitude",
        "longitude",
        LAND_COVER_COLUMN,
        FWI_COLUMN,
    )
    top_facts = top_per_group(
        critical, ["band"], sort_keys(f"-{FWI_COLUMN}", "foco_id"), k
    )
    # Safe to broadcast: a stored latitude has four integer digits, so there are at most 20,001 bands.
    band_counts = F.broadcast(group_count(critical, ["band"], name="critical_in_band"))
    ranked = top_facts.join(band_counts, "band").select(
        "band", "row_no", *critical.drop("band").columns, "critical_in_band"
    )
    return decimals_to_double(ranked)


def critical_lists_by_band(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replace `critical_lists` with each band's top ten critical observations by FWI, partitioned by band."""
    facts, positions = read_facts_by_position(
        spark, data_dir, filled=["latitude", "longitude", FWI_COLUMN]
    )
    ranked = rank_critical_by_band(facts)
    # Only the positions are sorted to assign keys. The broadcast holds at most ten rows for each of 20,001 bands.
    top_facts = F.broadcast(ranked.withColumnRenamed("foco_id", "src_pos"))
    keyed_facts = (
        assign_sequential_ids(positions, "foco_id", ["src_pos"])
        .join(top_facts, "src_pos")
        .select(*ranked.columns)
    )
    return Warehouse(spark, target).replace_table(
        "critical_lists", keyed_facts, partition_by="band"
    )


def rank_dry_places(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Rank locations with low current humidity by their latitude band's historical fire rate at low humidity."""
    is_dry = (F.col("umidade_relativa") < DRY_AIR_HUMIDITY) & F.isnotnull("latitude")
    band_aggs = {
        "dry_facts": F.count("*"),
        "fire_rate_pct": rate_percent(FIRE_FLAG_COLUMN),
    }
    dry_locations = join_latitude_band(
        facts.filter(is_dry), weather.filter(is_dry), band_aggs, how="left"
    ).select(
        "clima_id",
        "regiao",
        F.col("band").cast("int"),
        F.col("umidade_relativa").cast("double"),
        F.coalesce("dry_facts", F.lit(0)).alias("dry_facts"),
        "fire_rate_pct",
    )
    return add_row_number_large(
        dry_locations,
        [F.desc_nulls_last("fire_rate_pct"), "umidade_relativa", "clima_id"],
    )


def location_alert_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank low-humidity locations by early-warning priority."""
    return rank_dry_places(*read_facts_and_weather(spark, data_dir))
