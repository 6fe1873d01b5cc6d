"""Near-duplicate detection for embeddings, using the edges of an NN-descent graph that meet a cosine threshold.

To avoid a neighbour list entry for every pair in a large cluster, identical vectors are collapsed into one node before
the search. Where neighbour lists stay saturated, the vectors within half the threshold angle of their cluster's
centroid all match each other, so they are also collapsed into one node, called a ball. The graph neighbours of a ball
are then verified against each of its members.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from gridspill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    positions_in_list,
)
from gridspill.llm.forests import sparsify_edges
from gridspill.llm.nn_descent import (
    NNDescentConfig,
    neighbour_graph,
    hyperplane_signatures,
)
from gridspill.llm.vectors import normalize_rows
from gridspill.operators.graph import find_connected_components
from gridspill.operators.selection import with_global_row_number
from gridspill.session import materialize

_NODE_COLUMNS = ("node", "space", "embedding", "radius")

# Clusters too spread out to collapse into a ball need longer neighbour lists, so each retry scales up their capacity.
_CAPACITY_GROWTH_FACTOR = 8

# Safety margin added to every computed angle; much larger than any floating-point rounding error.
_ANGLE_MARGIN = 1e-6


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    settings: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Find near-duplicates among rows of ``vec_id``, ``embedding`` and ``label``.

    Vectors with the same label and dimension are linked if the search finds that their cosine similarity, in double
    precision, is at least ``min_cosine``. Rows with a null label, or with a vector that is null, empty, all zeros or
    contains a null or non-finite value, are never linked.

    Returns each ``vec_id`` with ``n_links`` (the uncapped number of other rows linked directly), ``component_id`` (the
    smallest id in its connected component), ``kept`` (whether that id is its own) and ``recall`` (as measured by the
    search's recall audit).
    """
    rows = vectors.select(
        "vec_id", when(_is_comparable(), struct("label", "embedding")).alias("value")
    )
    valid_rows = rows.filter(col("value").isNotNull())
    distinct_nodes = _build_nodes(valid_rows)
    nodes = distinct_nodes.select(*_NODE_COLUMNS)
    members = distinct_nodes.select("node", col("node").alias("owner")).limit(0)
    graph, recall = neighbour_graph(nodes, min_cosine, settings)
    while recall is None:
        balls, new_members = _build_dense_balls(nodes, graph, min_cosine, settings)
        nodes = materialize(
            nodes.join(new_members, "node", "left_anti").unionByName(balls)
        )
        members = members.union(new_members)
        settings = settings._replace(
            max_room=_CAPACITY_GROWTH_FACTOR * settings.max_room
        )
        graph, recall = neighbour_graph(nodes, min_cosine, settings)

    assigned_nodes = materialize(
        distinct_nodes.join(members, "node", "left").withColumn(
            "owner", coalesce("owner", "node")
        )
    )
    clustered_rows = valid_rows.join(
        _compute_components(assigned_nodes, graph, min_cosine, settings.leaf_size),
        "value",
    )
    invalid_rows = rows.filter(col("value").isNull()).select("vec_id", lit(0), "vec_id")
    result_columns = {
        "kept": col("vec_id").eqNullSafe(col("component_id")),
        "recall": lit(recall),
    }
    return (
        clustered_rows.select("vec_id", "n_links", "component_id")
        .union(invalid_rows)
        .withColumns(result_columns)
    )


def _is_comparable() -> Column:
    all_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        col("label").isNotNull()
        & all_finite
        & exists("embedding", lambda value: value != 0)
    )


def _build_nodes(rows: DataFrame) -> DataFrame:
    """Build one node per distinct ``value``, numbered in projection tree order so a block's nodes share candidates."""
    distinct_values = materialize(
        rows.groupBy("value").agg(
            count("*").alias("copies"), F.min("vec_id").alias("first_id")
        )
    )
    space = struct(col("value.label"), size("value.embedding").alias("dimensions"))
    nodes = distinct_values.withColumns(
        {"space": space, "embedding": col("value.embedding"), "radius": lit(0.0)}
    )
    hashed_nodes = nodes.withColumn("signature", hyperplane_signatures(range(1))[0])
    return materialize(
        with_global_row_number(
            hashed_nodes, ["space", "signature", "value"], "node"
        ).drop("signature")
    )


def _build_dense_balls(
    nodes: DataFrame, graph: DataFrame, min_cosine: float, settings: NNDescentConfig
) -> tuple[DataFrame, DataFrame]:
    """Collapse the core of each cluster of nodes with saturated neighbour lists into a ball.

    Returns the balls and a mapping from each member ``node`` to its ball (``owner``).
    """
    nearest = explode(F.slice("neighbours", 1, settings.neighbours)).alias("b")
    saturated = graph.filter(col("links") >= settings.max_room)
    roots = find_connected_components(
        sparsify_edges(saturated.select(col("node").alias("a"), nearest))
    )
    clustered_nodes = nodes.filter(col("radius") == 0).join(
        roots.union(roots.select("root", "root").distinct()), "node"
    )
    clusters = materialize(
        clustered_nodes.select(
            "root", "node", "space", _unit_vector(col("embedding")).alias("unit")
        )
    )

    coordinates = clusters.select("root", posexplode("unit").alias("axis", "value"))
    axis_sums = coordinates.groupBy("root", "axis").agg(F.sum("value").alias("value"))
    sum_vector = sort_array(collect_list(struct("axis", "value")))["value"].alias(
        "embedding"
    )
    centroid = col("embedding")
    centroids = materialize(
        axis_sums.groupBy("root")
        .agg(sum_vector)
        .withColumn("length", sqrt(_dot(centroid, centroid)))
    )

    cosine = when(
        col("length") > 0, _dot(col("unit"), centroid) / col("length")
    ).otherwise(-1.0)
    angle = acos(least(cosine, lit(1.0))) + _ANGLE_MARGIN
    core_nodes = (
        clusters.join(centroids, "root")
        .withColumn("angle", angle)
        .filter(col("angle") <= math.acos(min_cosine) / 2)
    )
    ball_aggs = F.min("node"), first("space"), first("embedding"), F.max("angle")
    balls = materialize(
        core_nodes.groupBy("root").agg(*ball_aggs).toDF("root", *_NODE_COLUMNS)
    )
    ball_ids = balls.select("root", col("node").alias("owner"))
    return balls.drop("root"), materialize(
        core_nodes.join(ball_ids, "root").select("node", "owner")
    )


def _compute_components(
    assigned_nodes: DataFrame, graph: DataFrame, min_cosine: float, tile_size: int
) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each distinct ``value``, treating the graph as undirected."""
    group_aggs = (
        count("*").alias("members"),
        F.sum("copies").alias("rows"),
        F.min("first_id").alias("least_id"),
    )
    groups = materialize(assigned_nodes.groupBy("owner").agg(*group_aggs))
    tile = pmod(xxhash64("node"), ceil(col("members") / tile_size)).alias("tile")
    vectors = collect_list(struct("node", "copies", "embedding")).alias("vectors")
    tiles = materialize(
        assigned_nodes.join(groups, "owner")
        .groupBy("owner", tile)
        .agg(vectors)
        .drop("tile")
    )

    directed_edges = graph.select(
        "node",
        explode(F.slice("neighbours", 1, col("links").cast("int"))).alias("other"),
    )
    edges = directed_edges.select(
        least("node", "other").alias("a"), greatest("node", "other").alias("b")
    ).distinct()
    tile_pairs = edges.join(tiles.toDF("a", "left"), "a").join(
        tiles.toDF("b", "right"), "b"
    )
    links = materialize(
        tile_pairs.mapInArrow(
            partial(_count_links, min_cosine), "a long, b long, node long, rows long"
        )
    )

    group_roots = groups.join(
        find_connected_components(sparsify_edges(links)).withColumnRenamed(
            "node", "owner"
        ),
        "owner",
        "left",
    )
    group_roots = group_roots.withColumn("root", coalesce("root", "owner"))
    components = materialize(
        group_roots.groupBy("root").agg(F.min("least_id").alias("component_id"))
    )
    external_counts = links.groupBy("node").agg(F.sum("rows").alias("outside"))
    n_links = (col("rows") - 1 + coalesce("outside", lit(0))).alias("n_links")
    node_components = assigned_nodes.join(external_counts, "node", "left").join(
        group_roots.join(components, "root"), "owner"
    )
    return materialize(node_components.select("value", n_links, "component_id"))


def _count_links(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each tile pair of an edge, count each vector's matching rows in the other tile. Zero counts are dropped."""
    for batch in batches:
        sides = [batch[name].flatten() for name in ("left", "right")]
        offsets = [
            lengths_to_offsets(batch[name].value_lengths().to_numpy())
            for name in ("left", "right")
        ]
        unit_vectors = [normalize_rows(side.field("embedding")) for side in sides]
        copies = [side.field("copies").to_numpy() for side in sides]
        match_counts = [np.zeros(len(side), np.int64) for side in sides]
        for edge in range(len(batch)):
            left, right = (
                slice(side_offsets[edge], side_offsets[edge + 1])
                for side_offsets in offsets
            )
            is_match = unit_vectors[0][left] @ unit_vectors[1][right].T >= min_cosine
            match_counts[0][left], match_counts[1][right] = (
                is_match @ copies[1][right],
                copies[0][left] @ is_match,
            )
        for side, side_offsets, counts in zip(
            sides, offsets, match_counts, strict=True
        ):
            endpoints = {
                name: batch[name].take(parent_indices(side_offsets))
                for name in ("a", "b")
            }
            yield pa.record_batch(
                endpoints | {"node": side.field("node"), "rows": counts}
            ).filter(counts > 0)


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _unit_vector(vector: Column) -> Column:
    @arrow_udf("array<double>")
    def normalize(embeddings: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(embeddings.value_lengths().to_numpy())
        return to_list_array(
            normalize_rows(embeddings)[
                parent_indices(offsets), positions_in_list(offsets)
            ],
            offsets,
        )

    return normalize(vector)
