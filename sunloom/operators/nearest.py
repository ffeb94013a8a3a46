"""Exact nearest-neighbour join that avoids a cross join of points and sites within each group.

Each group's sites start in a single root cell. A cell with few sites is a leaf and is compared with
its points directly. A larger one is subdivided, and a point descends only into subcells whose bounding
box could contain a site at least as near as its best candidate. Each iteration multiplies the number
of cells, so a million sites take about four iterations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    struct,
)

from sunloom.functions.geo import (
    AXES,
    chord_to_arc_km,
    to_cartesian,
    chord_km,
    chord_to_box_km,
)
from sunloom.functions.numbers import NEAR_ZERO_THRESHOLD, all_finite
from sunloom.operators.reshape import union_by_name
from sunloom.operators.skew import join_lookup, salted_join
from sunloom.storage.workspace import checkpoint, checkpoint_and_measure

MAX_SITES_PER_CELL = 32
_SPLITS_PER_AXIS = 6


def nearest_site(
    points: DataFrame, sites: DataFrame, keys: Sequence[str], point_id: str
) -> DataFrame:
    """Return ``site_latitude``, ``site_longitude`` and ``distance_km`` of the nearest site for each ``point_id``.

    Both inputs need ``latitude`` and ``longitude``, and are joined on ``keys``. Sites within a millimetre
    of the minimum distance are tied, and ties are broken by lowest latitude, then lowest longitude.
    Points with no valid coordinates or no matching site are dropped.
    """
    return (
        candidate_pairs(points, sites, keys, point_id)
        .withColumn("least_km", F.min("distance_km").over(Window.partitionBy(point_id)))
        .filter(col("distance_km") <= col("least_km") + NEAR_ZERO_THRESHOLD)
        .groupBy(point_id)
        .agg(
            F.min(struct("site_latitude", "site_longitude", "distance_km")).alias(
                "site"
            )
        )
        .select(point_id, "site.*")
    )


def _filter_finite_coordinates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.filter(all_finite(["latitude", "longitude"])).select(
        *columns, "latitude", "longitude"
    )


def candidate_pairs(
    points: DataFrame, sites: DataFrame, keys: Sequence[str], point_id: str
) -> DataFrame:
    """Return candidate (point, site) pairs, guaranteed to include all of each point's nearest sites."""
    position = to_cartesian("latitude", "longitude")
    root = lit("")
    points = _filter_finite_coordinates(points, [*keys, point_id])
    sites = _filter_finite_coordinates(sites, keys).distinct()
    points = points.select(
        *keys, point_id, position.alias("point"), root.alias("parent")
    )
    sites = sites.select(
        *keys,
        col("latitude").alias("site_latitude"),
        col("longitude").alias("site_longitude"),
        position.alias("site"),
        root.alias("parent"),
        root.alias("cell"),
    )
    cell_keys = [*keys, "cell"]
    distance = chord_to_arc_km(chord_km("point", "site")).alias("distance_km")
    pair_dfs = []
    while True:
        sites = checkpoint(sites)
        cells, metrics = checkpoint_and_measure(
            _summarize_cells(sites, keys), n_crowded=count_if("is_crowded")
        )
        point_cells = _prune_cells(
            join_lookup(points, cells, [*keys, "parent"]), keys, point_id
        )
        leaf_pairs = salted_join(point_cells.filter("NOT is_crowded"), sites, cell_keys)
        pair_dfs.append(
            leaf_pairs.select(point_id, "site_latitude", "site_longitude", distance)
        )
        if not metrics["n_crowded"]:
            return union_by_name(pair_dfs)
        points = point_cells.filter("is_crowded").select(
            *keys, point_id, "point", col("cell").alias("parent")
        )
        sites_to_split = join_lookup(
            sites,
            cells.filter("is_crowded").select(*cell_keys, "low", "extent"),
            cell_keys,
        )
        sites = sites_to_split.withColumns(
            {"parent": col("cell"), "cell": _subcell_id()}
        ).drop("low", "extent")


def _summarize_cells(sites: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each cell's bounding box, a representative site (``witness``) and whether it needs subdividing."""
    mins = [F.min(f"site.{axis}") for axis in AXES]
    maxs = [F.max(f"site.{axis}") for axis in AXES]
    extent = greatest(*(high - low for low, high in zip(mins, maxs)))
    return sites.groupBy(*keys, "parent", "cell").agg(
        struct(*(low.alias(axis) for low, axis in zip(mins, AXES))).alias("low"),
        struct(*(high.alias(axis) for high, axis in zip(maxs, AXES))).alias("high"),
        F.min("site").alias("witness"),
        extent.alias("extent"),
        ((count("*") > MAX_SITES_PER_CELL) & (extent > 0)).alias("is_crowded"),
    )


def _prune_cells(
    point_cells: DataFrame, keys: Sequence[str], point_id: str
) -> DataFrame:
    """For each point, drop the cells whose bounding box is further away than the nearest representative site."""
    return checkpoint(
        point_cells.withColumn(
            "reach",
            F.min(chord_km("point", "witness")).over(Window.partitionBy(point_id)),
        )
        .filter(
            chord_to_box_km("point", "low", "high")
            <= col("reach") + 2 * NEAR_ZERO_THRESHOLD
        )
        .select(*keys, point_id, "point", "cell", "is_crowded")
    )


def _subcell_id() -> Column:
    """Return the id of the subcell that contains a site: the current cell id plus one digit per axis."""
    grid_coords = [
        (col(f"site.{axis}") - col(f"low.{axis}")) / col("extent") * _SPLITS_PER_AXIS
        for axis in AXES
    ]
    digits = [
        least(floor(coord), lit(_SPLITS_PER_AXIS - 1)).cast("string")
        for coord in grid_coords
    ]
    return concat("cell", *digits)
