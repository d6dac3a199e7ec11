"""Grid maps. Observations are aggregated to cells first, so heavily observed sites do not cause skew."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.functions.fire import (
    has_valid_month,
    has_fire_label,
    has_valid_fwi,
    is_fire,
    is_geolocated_fire,
)
from cinderline.functions.geo import (
    CELL_COLUMNS,
    SITE_COLUMNS,
    grid_cell,
    has_valid_coordinates,
)
from cinderline.functions.numbers import finite_or_null, floor_divide, is_finite
from cinderline.operators.cleaning import deduplicate
from cinderline.operators.components import with_component
from cinderline.operators.grid import TILE_SIDE, flood_fill, offsets_within, shift_cells
from cinderline.operators.joins import lookup
from cinderline.schemas import DRY_MONTHS, FIRE_FLAG_COLUMN, FWI_COLUMN, RISK_THRESHOLDS
from cinderline.sources.scratch import materialize
from cinderline.sources.tables import read_table
from cinderline.sources.warehouse import Warehouse

ZOOM_LEVELS = (1, 4, 16, 64)
_, HIGH_RISK_FWI, CRITICAL_FWI = RISK_THRESHOLDS


def aggregate_fires_by_cell(
    observations: DataFrame, zoom_levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Observations, fires, distinct sites, fire rate and highest index per cell; `levels` are cells per degree."""
    sites = (
        deduplicate(observations.filter(has_fire_label() & has_valid_coordinates()))
        .groupBy(*SITE_COLUMNS)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_fire()).alias("burned"),
            F.max(finite_or_null(FWI_COLUMN)).alias("fwi"),
        )
    )
    sites_by_zoom = sites.withColumn(
        "cells_per_degree", F.explode(F.lit(list(zoom_levels)))
    )
    return sites_by_zoom.groupBy(
        "cells_per_degree", *grid_cell(F.col("cells_per_degree"))
    ).agg(
        F.sum("rows").alias("row_count"),
        F.sum("burned").alias("fires"),
        F.count("*").alias("sites"),
        (F.sum("burned") / F.sum("rows")).alias("fire_rate"),
        F.max("fwi").alias("max_fwi"),
    )


def fire_grid_map(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the dashboard's fire map, partitioned so that it can be read one zoom level at a time."""
    cells = aggregate_fires_by_cell(read_table(spark, data_dir, "observations"))
    return Warehouse(spark, target).replace_table(
        "fire_grid_map", cells, partition_by="cells_per_degree"
    )


def score_hot_spots(observations: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Compute the Getis-Ord statistic of each cell's fire rate over its 3x3 neighbourhood."""
    labelled = deduplicate(
        observations.filter(has_fire_label() & has_valid_coordinates())
    )
    cells = materialize(
        labelled.groupBy(*grid_cell(cells_per_degree)).agg(
            F.avg(FIRE_FLAG_COLUMN).alias("rate")
        )
    )
    stddev_or_null = "if(min(rate) < max(rate), stddev_pop(rate), NULL)"
    n, mean, stddev = cells.selectExpr("count(*)", "avg(rate)", stddev_or_null).first()
    neighbour_count = F.count("*")
    standard_error = F.lit(stddev) * F.sqrt(
        F.try_divide(neighbour_count * (n - neighbour_count), F.lit(n - 1))
    )
    neighbourhoods = shift_cells(cells, offsets_within(1)).groupBy(*CELL_COLUMNS)
    return neighbourhoods.agg(
        F.expr("max(rate) FILTER (WHERE dy = 0 AND dx = 0) AS fire_rate"),
        neighbour_count.cast("int").alias("neighbours"),
        F.try_divide(F.sum("rate") - neighbour_count * mean, standard_error).alias(
            "z_score"
        ),
    ).filter(F.isnotnull("fire_rate"))


def fire_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cell by its neighbourhood's fire rate relative to the mean across all cells."""
    return score_hot_spots(read_table(spark, data_dir, "observations"))


def find_peak_seasons(observations: DataFrame, window_months: int = 5) -> DataFrame:
    """Find the `window_months` consecutive months with the most fires per one-degree cell, wrapping at year end."""
    fires = deduplicate(observations.filter(is_geolocated_fire() & has_valid_month()))
    window_counts = F.array(
        *(
            F.expr(f"count_if(pmod(mes - {start}, 12) < {window_months})")
            for start in range(1, 13)
        )
    )
    return fires.groupBy(*grid_cell(1)).agg(
        F.count("*").alias("fires"),
        F.array_position(window_counts, F.array_max(window_counts))
        .cast("int")
        .alias("first_month"),
        F.array_max(window_counts).alias("peak_fires"),
        F.count_if(F.col("mes").between(*DRY_MONTHS)).alias("dry_season_fires"),
    )


def peak_fire_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cell's five-month peak fire season with the fixed dry season."""
    return find_peak_seasons(read_table(spark, data_dir, "observations"))


def label_burn_patches(
    observations: DataFrame, cells_per_degree: int = 64
) -> DataFrame:
    """Label each cell containing fires with the ID and size of its burn patch.

    A patch is a connected component of adjacent cells, identified by the lowest `src_pos` among its fires.
    """
    cells = materialize(
        deduplicate(observations.filter(is_geolocated_fire()))
        .groupBy(*grid_cell(cells_per_degree))
        .agg(F.count("*").alias("fires"), F.min("src_pos").alias("node"))
    )
    forward_offsets = [offset for offset in offsets_within(1) if offset > (0, 0)]
    neighbours = shift_cells(
        cells.selectExpr(*CELL_COLUMNS, "node AS other"), forward_offsets
    )
    tile = F.array(*(floor_divide(F.col(name), TILE_SIDE) for name in CELL_COLUMNS))
    edges = cells.join(neighbours.hint("merge"), list(CELL_COLUMNS)).select(
        "node", "other", tile.alias("block")
    )

    cells = materialize(with_component(cells, edges, "patch_id").drop("node"))
    patches = cells.groupBy("patch_id").agg(
        F.count("*").alias("patch_cells"), F.sum("fires").alias("patch_fires")
    )
    return lookup(cells, patches, ["patch_id"])


def burn_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent cells containing fires into burn patches of any size and shape."""
    return label_burn_patches(read_table(spark, data_dir, "observations"))


def compute_spread_steps(
    observations: DataFrame, cells_per_degree: int = 64, max_steps: int = 12
) -> DataFrame:
    """Find each high-risk cell's nearest source cell and the shortest path length to it through high-risk cells.

    A source cell contains a fire observed at critical FWI.
    """
    # Each source propagates its row-major cell index, so ties are broken by the lowest index.
    min_y = -90 * cells_per_degree
    min_x = -180 * cells_per_degree
    width = 360 * cells_per_degree + 1
    cell_index = (F.col("cell_y").cast("double") - min_y) * width + (
        F.col("cell_x") - min_x
    )
    high_risk_cells = (
        observations.filter(
            has_valid_coordinates()
            & is_finite(FWI_COLUMN)
            & (F.col(FWI_COLUMN) >= HIGH_RISK_FWI)
        )
        .groupBy(*grid_cell(cells_per_degree))
        .agg(F.bool_or(is_fire() & (F.col(FWI_COLUMN) >= CRITICAL_FWI)).alias("source"))
        .withColumn("value", F.when(F.col("source"), cell_index))
    )
    source_index = F.col("value").cast("long")
    return flood_fill(high_risk_cells, max_steps, np.nanmin, open_ground=False).select(
        *CELL_COLUMNS,
        F.col("step").alias("steps"),
        (floor_divide(source_index, width) + min_y).cast("int").alias("source_y"),
        (source_index % width + min_x).cast("int").alias("source_x"),
    )


def fire_spread_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each high-risk cell's distance, in steps through high-risk cells, from a fire observed at critical FWI."""
    return compute_spread_steps(read_table(spark, data_dir, "observations"))


def extrapolate_fwi_surface(
    observations: DataFrame, cells_per_degree: int = 16, max_steps: int = 5
) -> DataFrame:
    """Compute the mean FWI per cell, then iteratively fill empty cells with the mean of their populated neighbours."""
    valid_observations = deduplicate(
        observations.filter(has_valid_fwi() & has_valid_coordinates())
    )
    cells = valid_observations.groupBy(*grid_cell(cells_per_degree)).agg(
        F.avg(FWI_COLUMN).alias("value")
    )
    return flood_fill(
        cells, max_steps, np.nanmean, open_ground=True
    ).withColumnsRenamed({"step": "round_no", "value": "fwi"})


def fill_fwi_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate the fire weather index into nearby cells that have no observations."""
    return extrapolate_fwi_surface(read_table(spark, data_dir, "observations"))
