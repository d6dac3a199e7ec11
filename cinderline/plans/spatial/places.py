"""Proximity analysis of fires and monitored locations. Rows are reduced to distinct sites before any spatial search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.functions.fire import (
    has_valid_month,
    has_fire_label,
    is_fire,
    is_geolocated_fire,
)
from cinderline.functions.geo import (
    CELL_COLUMNS,
    SITE_COLUMNS,
    grid_cell,
    has_valid_coordinates,
)
from cinderline.operators.cleaning import deduplicate, deduplicate_stored
from cinderline.operators.density import find_density_clusters
from cinderline.operators.grid import offsets_within, shift_cells
from cinderline.operators.joins import lookup
from cinderline.operators.proximity import find_nearest_within_radius, sum_within_radius
from cinderline.plans.refresh.extract import read_current_weather
from cinderline.schemas import FALLBACK_SOURCE
from cinderline.session import run_concurrently
from cinderline.sources.scratch import materialize
from cinderline.sources.tables import read_table, create_local_df


def filter_valid_locations(locations: DataFrame) -> DataFrame:
    """Return the locations with valid coordinates, renaming `lat` and `lon` to `latitude` and `longitude`."""
    return locations.withColumnsRenamed({"lat": "latitude", "lon": "longitude"}).filter(
        has_valid_coordinates()
    )


def attach_nearest_weather(
    observations: DataFrame, weather: DataFrame, radius_m: int = 50_000
) -> DataFrame:
    """Enrich each distinct geolocated observation with the nearest live weather within `radius_m` and its location."""
    weather_struct = F.struct(
        "location_id",
        F.col("temperatura_c").alias("current_temperature"),
        F.col("umidade_relativa").alias("current_humidity"),
    )
    live_weather = weather.filter(
        has_valid_coordinates() & (F.col("fonte") != FALLBACK_SOURCE)
    )
    locations = materialize(
        live_weather.groupBy(*SITE_COLUMNS)
        .agg(F.min(weather_struct).alias("first"))
        .select(*SITE_COLUMNS, "first.*")
    )

    geolocated = materialize(
        deduplicate(observations.filter(has_valid_coordinates())).select(
            "src_pos", *SITE_COLUMNS
        )
    )
    nearest = find_nearest_within_radius(
        materialize(geolocated.select(*SITE_COLUMNS).distinct()),
        locations,
        "location_id",
        radius_m,
    )
    site_weather = materialize(
        lookup(nearest, locations.drop(*SITE_COLUMNS), ["location_id"], costly=True)
    )
    return lookup(geolocated, site_weather, SITE_COLUMNS, "left").drop(*SITE_COLUMNS)


def nearest_location_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each observation with the current weather of the nearest location within 50 km."""
    return attach_nearest_weather(
        read_table(spark, data_dir, "observations"),
        read_current_weather(spark, data_dir),
    )


def summarise_nearby_fires(
    observations: DataFrame, locations: DataFrame, radius_m: int = 5000
) -> DataFrame:
    """Count distinct observations and fires within `radius_m` of each valid location, with the nearest fire distance."""
    sites = materialize(
        deduplicate(observations.filter(has_fire_label() & has_valid_coordinates()))
        .groupBy(*SITE_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_fire()).alias("fires"),
            F.min("src_pos").alias("site_id"),
        )
    )
    valid_locations = filter_valid_locations(locations)
    location_sites = valid_locations.select(*SITE_COLUMNS).distinct()
    totals, nearest = run_concurrently(
        observations.sparkSession,
        lambda: sum_within_radius(
            location_sites, sites, ["row_count", "fires"], radius_m
        ),
        lambda: find_nearest_within_radius(
            location_sites, sites.filter("fires > 0"), "site_id", radius_m
        ),
    )
    return lookup(
        valid_locations,
        materialize(totals.join(nearest, list(SITE_COLUMNS), "left")),
        SITE_COLUMNS,
        "left",
    ).selectExpr(
        "location_id",
        "coalesce(row_count, 0) AS row_count",
        "coalesce(fires, 0) AS fires",
        "fires / row_count AS fire_rate",
        "distance_m AS nearest_fire_m",
    )


def fires_near_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the fire history within 5 km of each monitored location."""
    return summarise_nearby_fires(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "locations"),
    )


def find_unwatched_areas(
    observations: DataFrame, locations: DataFrame, radius_m: int = 50_000
) -> DataFrame:
    """Find one-degree cells with unmonitored fires, and the unmonitored site with the most distinct fires in each.

    A site is unmonitored if no location lies within `radius_m`. The observations are scanned several times, so that
    tasks hold full rows only for potential duplicates.
    """
    fires = deduplicate_stored(observations.filter(is_geolocated_fire()))
    sites = materialize(fires.groupBy(*SITE_COLUMNS).agg(F.count("*").alias("burned")))
    location_sites = (
        filter_valid_locations(locations)
        .groupBy(*SITE_COLUMNS)
        .agg(F.min("location_id").alias("location_id"))
    )
    monitored_sites = find_nearest_within_radius(
        sites.select(*SITE_COLUMNS), location_sites, "location_id", radius_m
    )

    # Taking the minimum of a struct forces a sort-based aggregation, so drop the monitored sites first.
    unmonitored_by_cell = sites.join(
        monitored_sites, list(SITE_COLUMNS), "left_anti"
    ).groupBy(*grid_cell(1))
    top_site = F.min(F.struct(-F.col("burned"), *SITE_COLUMNS))
    areas = unmonitored_by_cell.agg(
        F.sum("burned").alias("unwatched_fires"),
        *(top_site[name].alias(name) for name in SITE_COLUMNS),
    )
    return (
        sites.groupBy(*grid_cell(1))
        .agg(F.sum("burned").alias("fires"))
        .join(areas, list(CELL_COLUMNS))
    )


def unwatched_fire_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas with fires over 50 km from every monitored location, and suggest a site to monitor in each."""
    return find_unwatched_areas(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "locations"),
    )


def cluster_fires(
    observations: DataFrame, radius_m: int = 5000, min_neighbours: int = 4
) -> DataFrame:
    """Cluster each month's distinct fire sites by density. A site's ID is the `src_pos` of its first fire that month."""
    fires = observations.filter(is_geolocated_fire() & has_valid_month())
    points = fires.groupBy(F.col("mes").try_cast("int"), *SITE_COLUMNS).agg(
        F.min("src_pos").alias("point_id")
    )
    return find_density_clusters(
        points.select("point_id", "mes", *SITE_COLUMNS),
        radius_m,
        min_neighbours,
        groups=["mes"],
    )


def fire_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate dense clusters of fire sites from isolated fires for each month."""
    return cluster_fires(read_table(spark, data_dir, "observations"))


def choose_bases(
    observations: DataFrame,
    locations: DataFrame,
    max_bases: int = 10,
    cells_per_degree: int = 4,
    radius_cells: int = 2,
) -> DataFrame:
    """Select up to `max_bases` locations by greedy maximum coverage of the distinct fires within `radius_cells`.

    Only the lowest `location_id` in each cell is a candidate, so the work is bounded by the size of the global grid.
    Each iteration runs one aggregation over the candidates' remaining cells and collects only the best candidate.
    """
    cell = grid_cell(cells_per_degree)
    fire_counts = (
        deduplicate(observations.filter(is_geolocated_fire()))
        .groupBy(*cell)
        .agg(F.count("*").alias("fires"))
    )
    candidates = (
        filter_valid_locations(locations)
        .groupBy(*cell)
        .agg(F.min("location_id").alias("location_id"))
    )
    candidates = candidates.selectExpr("*", "cell_y AS base_y", "cell_x AS base_x")
    uncovered = materialize(
        shift_cells(candidates, offsets_within(radius_cells)).join(
            fire_counts.hint("merge"), list(CELL_COLUMNS)
        )
    )

    selected_bases, covered_fires = [], 0
    for rank in range(1, max_bases + 1):
        gains = uncovered.groupBy("location_id", "base_y", "base_x").agg(
            F.sum("fires").alias("gain")
        )
        best = gains.orderBy(F.desc("gain"), "location_id").first()
        if best is None:
            break
        covered_fires += best.gain
        selected_bases.append((rank, best.location_id, best.gain, covered_fires))
        cell_distance = F.greatest(
            F.abs(F.col("cell_y") - best.base_y), F.abs(F.col("cell_x") - best.base_x)
        )
        uncovered = uncovered.filter(cell_distance > radius_cells)
    schema = "row_no bigint, location_id bigint, new_fires bigint, covered_fires bigint"
    return create_local_df(observations.sparkSession, selected_bases, schema)


def brigade_base_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to ten monitored locations as brigade bases."""
    return choose_bases(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "locations"),
    )
