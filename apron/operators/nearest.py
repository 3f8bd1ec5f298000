"""Exact nearest-neighbour search by great-circle distance, without a cross join."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apron.functions.geo import to_cartesian_km, great_circle_km
from apron.operators.join_sides import hint_sort_merge

# Edge lengths of the cubic grid cells in km. The largest exceeds any distance on Earth.
_CELL_SIZES = [10.0 * 2**level for level in range(12)]


def _cell(position_col: str) -> list[Column]:
    return [F.floor(coord / F.col("_size")) for coord in to_cartesian_km(position_col)]


def _explode_neighbour_cells(places: DataFrame) -> DataFrame:
    """Explode each place into its own and adjacent cells, covering all points within ``_size``."""
    offsets = ", ".join(f"array{offset}" for offset in product((-1, 0, 1), repeat=3))
    cell = [
        index + F.col("_shift")[axis] for axis, index in enumerate(_cell("position"))
    ]
    exploded = places.withColumn("_shift", F.expr(f"explode(array({offsets}))"))
    return exploded.withColumn("_cell", F.array(*cell))


def find_nearest_sites(
    places: DataFrame, sites: DataFrame, place_key: str, site_key: str
) -> DataFrame:
    """Find each place's nearest site and ``distance_km``, breaking ties by lowest ``site_key``.

    Both tables have a ``position``. Sites are indexed in 3D grids at several resolutions. One
    sample site per cell gives an upper bound on each place's distance. The place is then compared
    only with sites in the surrounding cells, at the smallest cell size that covers that bound.
    """
    cell_size = F.explode(F.lit(_CELL_SIZES))
    distance = great_circle_km("position", "_site_position")
    indexed_sites = sites.select(
        site_key, F.col("position").alias("_site_position"), cell_size.alias("_size")
    ).withColumn("_cell", F.array(*_cell("_site_position")))
    samples = indexed_sites.groupBy("_size", "_cell").agg(
        F.min("_site_position").alias("_site_position")
    )
    search_radii = (
        _explode_neighbour_cells(places.withColumn("_size", cell_size))
        .join(hint_sort_merge(samples), ["_size", "_cell"])
        .filter(distance <= F.col("_size"))
        .groupBy(place_key, "position")
        .agg(F.min("_size").alias("_size"))
    )
    return (
        _explode_neighbour_cells(search_radii)
        .join(hint_sort_merge(indexed_sites), ["_size", "_cell"])
        .groupBy(place_key)
        .agg(F.min(F.struct(distance.alias("distance_km"), site_key)).alias("nearest"))
        .select(place_key, f"nearest.{site_key}", "nearest.distance_km")
    )
