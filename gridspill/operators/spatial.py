"""Exact per-region spatial joins that avoid comparing all pairs of points.

Space is divided into cubic cells, each summarized by its distinct point count, bounding box and one sample point.
Bounding boxes prune cells and samples confirm matches. Points are compared pairwise only in sparse cells; dense cells
are subdivided first. This bounds the work per point regardless of how many points a region has.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    shiftright,
    struct,
)

from gridspill.functions.geo import (
    AXES,
    min_box_distance,
    km_to_chord_length,
    distance_km,
    position_struct,
)
from gridspill.operators.graph import find_connected_components
from gridspill.session import materialize

# Cells with more distinct points than this are subdivided.
LEAF_SIZE = 32

# Cell sizes on the unit sphere: the root cell contains the globe, and subdivision stops at the minimum (6 micrometres).
_ROOT_CELL_SIZE = 4.0
_MIN_CELL_SIZE = 1e-12

# Added to chord lengths when pruning cells, to allow for floating-point error.
_DISTANCE_TOLERANCE = 1e-12

# Distances that round to the same micrometre are treated as ties.
_KM_DECIMALS = 9


def find_nearest_site(
    points: DataFrame,
    point_id_col: str,
    sites: DataFrame,
    site_id_col: str,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return ``(point_id_col, site_id_col)``, matching each point to the nearest site in its region, if there is one.

    Ties go to the lowest site id. The search descends from the root cell, pruning cells that are farther away than the
    closest sample seen so far. A region with few sites needs only one iteration.
    """
    unique_sites = _deduplicate_points(sites, site_id_col)
    cell_size = _ROOT_CELL_SIZE
    queries = points.select(
        "region",
        point_id_col,
        position_struct().alias("place"),
        lit(_ROOT_CELL_SIZE).alias("reach"),
    )
    frontier = queries.join(_occupied_cells(unique_sites, cell_size), "region")
    point, cell = col("place"), col("cell")

    candidates = []
    while True:
        frontier = materialize(frontier)
        needs_split = (cell["places"] > leaf_size) & lit(cell_size > _MIN_CELL_SIZE)
        candidates.append(
            _expand_to_points(
                frontier.filter(~needs_split), "cell", unique_sites, cell_size
            )
        )
        if frontier.filter(needs_split).isEmpty():
            break
        frontier = _expand_to_subcells(
            frontier.filter(needs_split), "cell", unique_sites, cell_size, halvings=2
        )
        cell_size = cell_size / 4
        sample_distance = min_box_distance(point, point, cell["sample"], cell["sample"])
        search_radius = least(
            "reach", F.min(sample_distance).over(Window.partitionBy(point_id_col))
        )
        within_radius = (
            min_box_distance(point, point, cell["low"], cell["high"])
            <= col("reach") + _DISTANCE_TOLERANCE
        )
        frontier = frontier.withColumn("reach", search_radius).filter(within_radius)

    sort_key = struct(F.round(distance_km(point, cell["at"]), _KM_DECIMALS), cell["id"])
    nearest = min_by(cell["id"], sort_key).alias(site_id_col)
    return reduce(DataFrame.unionByName, candidates).groupBy(point_id_col).agg(nearest)


def with_cluster(
    points: DataFrame, point_id_col: str, link_km: float, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Add ``cluster``, the lowest id in each point's single-linkage cluster within its region.

    Two points are linked if they are at most ``link_km`` apart. Cells are sized so that all points in a cell are
    linked, so the graph has one node per cell rather than per point. ``points`` is read several times and should be
    cheap to scan.
    """
    if link_km <= 0:
        raise ValueError(f"link_km must be above 0, not {link_km}")
    cell_size = 0.999 * km_to_chord_length(link_km) / len(AXES) ** 0.5
    unique_points = _deduplicate_points(points, point_id_col)
    cells = _occupied_cells(unique_points, cell_size)
    components = find_connected_components(
        _find_linked_cells(cells, unique_points, cell_size, link_km, leaf_size)
    )
    nodes = cells.select(
        "region", col("cell.key").alias("key"), col("cell.id").alias("node")
    )
    clusters = nodes.join(components, "node", "left").select(
        "region", "key", coalesce("root", "node").alias("cluster")
    )
    keyed_points = points.withColumn("key", _cell_key(position_struct(), cell_size))
    return keyed_points.join(clusters, ["region", "key"]).select(
        *points.columns, "cluster"
    )


def _find_linked_cells(
    cells: DataFrame,
    points: DataFrame,
    cell_size: float,
    link_km: float,
    leaf_size: int,
) -> DataFrame:
    """Return edges ``(a, b)`` between cells with a linked pair of points. A cell's id is its lowest point id."""
    left, right = col("left"), col("right")
    within_radius = (
        min_box_distance(left["low"], left["high"], right["low"], right["high"])
        <= km_to_chord_length(link_km) + _DISTANCE_TOLERANCE
    )
    pairs = _find_neighbouring_cells(cells).withColumns(
        {"a": left["id"], "b": right["id"]}
    )

    edges = []
    while True:
        pairs = materialize(pairs.filter(within_radius))
        confirmed_edges = (
            pairs.filter(distance_km(left["sample"], right["sample"]) <= link_km)
            .select("a", "b")
            .distinct()
        )
        unresolved = pairs.join(confirmed_edges, ["a", "b"], "left_anti")
        needs_split = (greatest(left["places"], right["places"]) > leaf_size) & lit(
            cell_size > _MIN_CELL_SIZE
        )
        point_pairs = _expand_to_points(
            _expand_to_points(
                unresolved.filter(~needs_split), "left", points, cell_size
            ),
            "right",
            points,
            cell_size,
        )
        edges += [
            confirmed_edges,
            point_pairs.filter(distance_km(left["at"], right["at"]) <= link_km).select(
                "a", "b"
            ),
        ]
        if unresolved.filter(needs_split).isEmpty():
            return reduce(DataFrame.unionByName, edges)
        pairs = _expand_to_subcells(
            unresolved.filter(needs_split), "left", points, cell_size, halvings=1
        ).filter(within_radius)
        pairs = _expand_to_subcells(pairs, "right", points, cell_size, halvings=1)
        cell_size = cell_size / 2


def _find_neighbouring_cells(cells: DataFrame) -> DataFrame:
    """Return unique ``(left, right)`` candidate pairs, including all cells up to two steps apart on every axis.

    A cell's neighbours lie in the eight surrounding 4 x 4 x 4 blocks, so it is exploded to eight join keys, not 124.
    """
    key = col("cell.key")
    block_key = _ancestor_key(key, halvings=2)
    exploded = cells
    for axis in AXES:
        exploded = exploded.withColumn(
            axis, explode(array(key[axis] - 2, key[axis] + 2))
        )
    left = exploded.select(
        "region",
        _ancestor_key(struct(*AXES), halvings=2).alias("block"),
        col("cell").alias("left"),
    )
    right = cells.select("region", block_key.alias("block"), col("cell").alias("right"))
    return (
        left.join(right, ["region", "block"])
        .filter(col("left.id") < col("right.id"))
        .drop("block")
    )


def _deduplicate_points(points: DataFrame, id_col: str) -> DataFrame:
    """Return one row per region and position (``at``), keeping the lowest ``id``."""
    unique_points = points.groupBy("region", "latitude", "longitude").agg(
        F.min(id_col).alias("id")
    )
    return unique_points.select("region", "id", position_struct().alias("at"))


def _occupied_cells(points: DataFrame, cell_size: float) -> DataFrame:
    """Return ``(region, cell)`` for each non-empty cell of the given size."""
    position = col("at")
    summaries = points.groupBy(
        "region", _cell_key(position, cell_size).alias("key")
    ).agg(
        F.min("id").alias("id"),
        count("*").alias("places"),
        min_by(position, "id").alias("sample"),
        struct(*(F.min(position[axis]).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(position[axis]).alias(axis) for axis in AXES)).alias("high"),
    )
    return summaries.select(
        "region", struct("key", "id", "places", "sample", "low", "high").alias("cell")
    )


def _expand_to_points(
    df: DataFrame, cell_col: str, points: DataFrame, cell_size: float
) -> DataFrame:
    """Expand the cell in ``cell_col`` into one row per point it contains."""
    cell_points = points.select(
        "region",
        _cell_key(col("at"), cell_size).alias("key"),
        struct("id", "at").alias(cell_col),
    )
    return _replace_cell(df, cell_col, cell_points)


def _expand_to_subcells(
    df: DataFrame, cell_col: str, points: DataFrame, cell_size: float, halvings: int
) -> DataFrame:
    """Expand the cell in ``cell_col`` into one row per non-empty subcell."""
    subcells = _occupied_cells(points, cell_size / 2**halvings)
    keyed_subcells = subcells.select(
        "region",
        _ancestor_key(col("cell.key"), halvings).alias("key"),
        col("cell").alias(cell_col),
    )
    return _replace_cell(df, cell_col, keyed_subcells)


def _replace_cell(df: DataFrame, cell_col: str, children: DataFrame) -> DataFrame:
    return (
        df.withColumn("key", col(cell_col)["key"])
        .drop(cell_col)
        .join(children, ["region", "key"])
        .drop("key")
    )


def _cell_key(position: Column, cell_size: float) -> Column:
    """Return the grid index of a position's cell, relative to the corner of the globe's bounding cube."""
    return struct(
        *(floor((position[axis] + 1) / cell_size).alias(axis) for axis in AXES)
    )


def _ancestor_key(key: Column, halvings: int) -> Column:
    return struct(*(shiftright(key[axis], halvings).alias(axis) for axis in AXES))
