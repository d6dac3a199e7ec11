"""The seven standard reports: where, when and under which conditions fires occur.

Reports use values as stored in the warehouse. Means and percentages are computed exactly and rounded once, and
`row_no` gives each report's sort order.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.functions.numbers import rate_percent, rounded_mean, rounded_ratio
from cinderline.operators.aggregates import share_of_total
from cinderline.operators.cleaning import filter_critical, label_season
from cinderline.operators.columns import decimals_to_double
from cinderline.operators.joins import join_latitude_band
from cinderline.operators.ordering import (
    add_row_number_small,
    add_row_number_large,
    sort_keys,
    top_groups,
    top_rows,
)
from cinderline.plans.refresh.load import (
    read_facts,
    read_facts_and_weather,
    read_facts_by_position,
)
from cinderline.schemas import (
    LAND_COVER_COLUMN,
    FACT_TABLE,
    FIRE_FLAG_COLUMN,
    FWI_COLUMN,
    WAREHOUSE_TABLES,
    TableSpec,
)
from cinderline.sources.tables import create_local_df


def summarise_months(facts: DataFrame) -> DataFrame:
    """Observations, fires and fire rate for each month. Two digits allow at most 199 months."""
    monthly_stats = facts.groupBy("mes").agg(
        F.count("*").alias("total_observacoes"),
        F.sum(FIRE_FLAG_COLUMN).alias("total_focos"),
        rate_percent(FIRE_FLAG_COLUMN).alias("taxa_foco_pct"),
    )
    return add_row_number_small(monthly_stats, sort_keys("mes"))


def summarise_covers(facts: DataFrame) -> DataFrame:
    """Aggregate mean temperature, minimum humidity, maximum FWI and fire rate by land cover, highest rate first."""
    cover_stats = facts.groupBy(LAND_COVER_COLUMN).agg(
        F.count("*").alias("registros"),
        rounded_mean("temperatura_c").alias("temp_media"),
        F.min("umidade_relativa").alias("umid_min"),
        F.max(FWI_COLUMN).alias("fwi_max"),
        rate_percent(FIRE_FLAG_COLUMN).alias("taxa_foco_pct"),
    )
    return add_row_number_large(
        decimals_to_double(cover_stats), sort_keys("-taxa_foco_pct", LAND_COVER_COLUMN)
    )


def summarise_seasons(facts: DataFrame) -> DataFrame:
    """Aggregate mean temperature, mean dry days and fire rate by season (dry or wet), highest rate first."""
    season_stats = (
        label_season(facts)
        .groupBy("estacao")
        .agg(
            F.count("*").alias("observacoes"),
            rounded_mean("temperatura_c").alias("temp_media"),
            rounded_mean("dias_sem_chuva").alias("dias_secos_media"),
            rate_percent(FIRE_FLAG_COLUMN).alias("taxa_foco_pct"),
        )
    )
    return add_row_number_small(season_stats, sort_keys("-taxa_foco_pct", "estacao"))


def rank_months(facts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` months by fire count, breaking ties by earliest month."""
    return top_groups(facts, ["mes"], FIRE_FLAG_COLUMN, k, name="total_focos")


def summarise_risk_classes(facts: DataFrame) -> DataFrame:
    """Aggregate row count, share of total and mean FWI for each of the four stored risk classes, largest first."""
    class_stats = share_of_total(
        facts, ["risco_classe"], fwi_medio=rounded_mean(FWI_COLUMN)
    ).selectExpr(
        "risco_classe", "row_count AS registros", "share_pct AS percentual", "fwi_medio"
    )
    return add_row_number_small(class_stats, sort_keys("-registros", "risco_classe"))


def rank_critical(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` facts by FWI among those in critical, dry conditions, whether or not a fire occurred."""
    critical = filter_critical(facts).select(
        "foco_id",
        LAND_COVER_COLUMN,
        "temperatura_c",
        "umidade_relativa",
        "dias_sem_chuva",
        FWI_COLUMN,
        "risco_classe",
    )
    return decimals_to_double(top_rows(critical, [f"-{FWI_COLUMN}", "foco_id"], k))


def compare_with_history(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each location's current temperature to the fact count and mean FWI of its latitude band.

    `focos_na_faixa` counts facts with and without a fire. Locations with the same name and temperature are aggregated
    into one row.
    """
    band_aggs = {
        "facts": F.count("*"),
        "fwi_sum": F.sum(FWI_COLUMN),
        "fwi_count": F.count(FWI_COLUMN),
    }
    location_stats = (
        join_latitude_band(
            facts, weather.select("regiao", "latitude", "temperatura_c"), band_aggs
        )
        .groupBy(
            "regiao", F.col("temperatura_c").cast("double").alias("temp_atual_api")
        )
        .agg(
            F.sum("facts").alias("focos_na_faixa"),
            rounded_ratio(F.sum("fwi_sum"), F.sum("fwi_count")).alias(
                "fwi_medio_historico"
            ),
        )
    )
    return add_row_number_large(
        location_stats, sort_keys("-focos_na_faixa", "regiao", "temp_atual_api")
    )


class Report(NamedTuple):
    """A report definition: its compute function, label and measure columns, and input tables."""

    compute: Callable[..., DataFrame]
    label: str
    measure: str
    tables: tuple[TableSpec, ...] = (FACT_TABLE,)


REPORTS = {
    "monthly_fires": Report(summarise_months, "mes", "taxa_foco_pct"),
    "land_cover_stats": Report(summarise_covers, LAND_COVER_COLUMN, "taxa_foco_pct"),
    "season_comparison": Report(summarise_seasons, "estacao", "taxa_foco_pct"),
    "top_fire_months": Report(rank_months, "mes", "total_focos"),
    "risk_distribution": Report(summarise_risk_classes, "risco_classe", "registros"),
    "critical_observations": Report(rank_critical, "foco_id", FWI_COLUMN),
    "weather_vs_history": Report(
        compare_with_history, "regiao", "focos_na_faixa", WAREHOUSE_TABLES
    ),
}


def monthly_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations, fires and fire rate for each month."""
    return summarise_months(read_facts(spark, data_dir))


def land_cover_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weather extremes and fire rate for each land cover."""
    return summarise_covers(read_facts(spark, data_dir, filled=[FWI_COLUMN]))


def season_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the dry and wet seasons."""
    return summarise_seasons(read_facts(spark, data_dir))


def top_fire_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five months by fire count."""
    return rank_months(read_facts(spark, data_dir))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, share of total and mean FWI for each risk class."""
    return summarise_risk_classes(read_facts(spark, data_dir, filled=[FWI_COLUMN]))


def critical_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten observations by FWI in critical, dry conditions."""
    facts, positions = read_facts_by_position(spark, data_dir, filled=[FWI_COLUMN])
    report = rank_critical(facts)
    rows = report.collect()
    keys = (
        positions.agg(
            *(F.count_if(F.col("src_pos") <= row.foco_id) for row in rows)
        ).first()
        if rows
        else ()
    )
    return create_local_df(
        spark,
        [(row.row_no, key, *row[2:]) for row, key in zip(rows, keys)],
        report.schema,
    )


def weather_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each location's current temperature with the historical statistics of its latitude band."""
    return compare_with_history(*read_facts_and_weather(spark, data_dir))
