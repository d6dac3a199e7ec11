"""Neighbourhood operations on a grid of map cells."""

from collections.abc import Callable, Iterable
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderline.functions.geo import CELL_COLUMNS
from cinderline.functions.numbers import floor_divide

TILE_SIDE = 256


def offsets_within(radius: int) -> list[tuple[int, int]]:
    """Return all (dy, dx) cell offsets within Chebyshev distance `radius`, including (0, 0)."""
    return list(product(range(-radius, radius + 1), repeat=2))


def shift_cells(cells: DataFrame, offsets: Iterable[tuple[int, int]]) -> DataFrame:
    """Replicate each row once per offset, shifting its cell and recording the offset in `dy` and `dx`."""
    offsets_sql = ", ".join(f"struct({dy} AS dy, {dx} AS dx)" for dy, dx in offsets)
    exploded = cells.selectExpr("*", f"inline(array({offsets_sql}))")
    return exploded.withColumns(
        {"cell_y": F.expr("cell_y + dy"), "cell_x": F.expr("cell_x + dx")}
    )


def _flood_fill_tile(
    values: np.ndarray,
    steps: np.ndarray,
    fillable: np.ndarray,
    max_steps: int,
    agg_func: Callable,
) -> None:
    """Flood-fill a square tile in place. NaN marks a missing value; border cells must not be `fillable`."""
    neighbour_offsets = np.array(
        [dy * len(values) + dx for dy, dx in offsets_within(1) if dy or dx]
    )
    values, steps, fillable = values.ravel(), steps.ravel(), fillable.ravel()
    frontier = np.flatnonzero(steps == 0)
    for step in range(1, max_steps + 1):
        neighbours = (frontier[:, None] + neighbour_offsets).ravel()
        frontier = np.unique(neighbours[fillable[neighbours] & (steps[neighbours] < 0)])
        values[frontier] = agg_func(
            values[frontier[:, None] + neighbour_offsets], axis=1
        )
        steps[frontier] = step


def flood_fill(
    cells: DataFrame,
    max_steps: int,
    agg_func: Callable,
    open_ground: bool,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Propagate each cell's `value` (a double) to its eight neighbours for `max_steps` iterations.

    At each step, empty cells next to a filled cell are set to `agg_func` (such as `numpy.nanmean`) of their neighbours'
    values. Filled cells are never overwritten. With `open_ground`, any cell can be filled; otherwise only input cells
    with a null value can. Returns the input and newly filled cells with their `value` and the `step` that set it; both
    are null for cells left unfilled.

    Values propagate at most `max_steps` cells, so each tile is processed independently with a halo of that width. This
    takes one shuffle instead of one per step, and a task holds one tile in memory regardless of data density.
    """
    padded_side = tile_side + 2 * max_steps + 2
    interior = slice(max_steps + 1, max_steps + 1 + tile_side)

    def process_tile(tile_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        origin_y, origin_x = (index.as_py() * tile_side for index in tile_key)
        input_indexes = (
            rows["cell_y"].to_numpy() - origin_y + interior.start,
            rows["cell_x"].to_numpy() - origin_x + interior.start,
        )
        values = np.full((padded_side, padded_side), np.nan)
        input_mask = np.zeros((padded_side, padded_side), bool)
        values[input_indexes], input_mask[input_indexes] = (
            rows["value"].to_numpy(),
            True,
        )
        steps = np.where(np.isnan(values), -1, 0).astype(np.int32)
        fillable = (
            np.pad(np.ones((padded_side - 2, padded_side - 2), bool), 1)
            if open_ground
            else input_mask
        )
        _flood_fill_tile(values, steps, fillable, max_steps, agg_func)

        y, x = np.nonzero((input_mask | (steps >= 0))[interior, interior])
        output_steps = steps[interior, interior][y, x]
        return pa.table(
            {
                "cell_y": (y + origin_y).astype(np.int32),
                "cell_x": (x + origin_x).astype(np.int32),
                "step": pa.array(output_steps, mask=output_steps < 0),
                "value": pa.array(
                    values[interior, interior][y, x], mask=output_steps < 0
                ),
            }
        )

    tiled = cells.select(*CELL_COLUMNS, "value")
    for name in CELL_COLUMNS:
        first_tile, last_tile = (
            floor_divide(F.col(name) + offset, tile_side)
            for offset in (-max_steps, max_steps)
        )
        tiled = tiled.withColumn(
            f"tile_{name}", F.explode(F.sequence(first_tile, last_tile))
        )
    tiles = tiled.groupBy("tile_cell_y", "tile_cell_x")
    return tiles.applyInArrow(
        process_tile, "cell_y int, cell_x int, step int, value double"
    )
