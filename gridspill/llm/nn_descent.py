"""Build an approximate nearest-neighbour graph with NN-descent, which uses neighbours of neighbours as candidates.

See Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity Measures" (2011). The
graph is a materialized table of neighbour lists. Candidates are generated by joins, and NumPy only computes cosine
similarities in small blocks.

Each node has a numeric ``node`` id, an ``embedding``, a ``radius`` as defined in ``gridspill.llm.vectors``, and a
``space``. Nodes are only compared within the same space. A link is a pair whose similarity is at least ``min_cosine``.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    floor,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    xxhash64,
)

from gridspill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    run_offsets,
)
from gridspill.llm.vectors import cosine_upper_bounds, normalize_rows
from gridspill.operators.selection import with_global_row_number, top_per_key
from gridspill.session import materialize, create_temp_folder

_GRAPH_SCHEMA = "node long, neighbours array<long>, links long, gained boolean"
_CANDIDATES_SCHEMA = "node long, candidates array<long>"
_SIGNATURE_BITS = 48
_COSINE_BATCH_SIZE = 1 << 20

# Cap how many times the audit block size doubles, because every task receives the entire block.
_AUDIT_DOUBLINGS = 4


class RecallError(RuntimeError):
    """Raised when the audited recall is still below ``min_recall`` after the last attempt."""


class NNDescentConfig(NamedTuple):
    """Search parameters for NN-descent.

    Neighbour lists start with a capacity of ``neighbours``, which doubles while every entry is a link, up to
    ``max_room``. They are seeded from the leaves of ``trees`` random-hyperplane orderings. Each iteration compares a
    node with the neighbours of ``fan_out`` of its forward neighbours and ``fan_out`` of its reverse neighbours. The
    search converges when the fraction of linked nodes that gained links is at most ``tolerance``.

    A recall audit then compares blocks of nodes with all other nodes, starting with a block of ``audit_size``, until
    ``audit_linked`` sampled nodes have a true link or no nodes remain. The links it finds are added to the graph. If
    unaudited nodes remain and recall is below ``min_recall``, the search continues with twice as many new trees, for up
    to ``attempts`` attempts in total. Each task holds one leaf, or one block of nodes and their candidates.

    The audit takes longer when links are sparse. With fewer than ``audit_linked`` linked nodes, it compares all pairs
    within each space.
    """

    neighbours: int = 8
    max_room: int = 128
    fan_out: int = 4
    trees: int = 8
    leaf_size: int = 512
    block_size: int = 1024
    tolerance: float = 0.001
    audit_size: int = 1024
    min_recall: float = 0.98
    attempts: int = 6
    audit_linked: int = 400


def neighbour_graph(
    nodes: DataFrame, min_cosine: float, settings: NNDescentConfig
) -> tuple[DataFrame, float | None]:
    """Build the neighbour graph and return it with its audited recall.

    ``neighbours`` is sorted by descending cosine similarity, and its first ``links`` entries are links.

    Recall is 1 if every node has been audited. Otherwise it is estimated from the last audit's sample.
    If a list is saturated at ``max_room``, the graph cannot hold all links and is returned early with recall ``None``.
    """
    graph = None
    n_trees = 0
    auditor = _RecallAuditor(nodes, min_cosine, settings)
    for attempt in range(settings.attempts):
        trees = range(n_trees, n_trees + (settings.trees << attempt))
        candidates = _leaf_candidates(nodes, trees, min_cosine, settings)
        n_trees = trees.stop
        for iteration in count():
            graph = _update_graph(nodes, graph, candidates, min_cosine, settings)
            links = col("links")
            count_exprs = (
                count_if("gained"),
                count_if(links > 0),
                count_if(links >= settings.max_room),
            )
            n_improved, n_linked, n_saturated = graph.agg(*count_exprs).first()
            if n_saturated:
                return graph, None
            if iteration and n_improved <= settings.tolerance * n_linked:
                break
            candidates = _neighbours_of_neighbours(graph, settings)
        recall, true_links = auditor.measure(graph)
        if recall < settings.min_recall and attempt + 1 == settings.attempts:
            break
        if recall < 1:
            graph = _update_graph(nodes, graph, true_links, min_cosine, settings)
            if not graph.filter(col("links") >= settings.max_room).isEmpty():
                return graph, None
        if not auditor.waiting:
            return graph, 1.0
        if recall >= settings.min_recall:
            return graph, recall
    raise RecallError(
        f"recall is {recall:.3f} after {n_trees} trees; {settings.min_recall} is required"
    )


def hyperplane_signatures(trees: range) -> Column:
    """Compute one bit signature per tree, recording which side of each random hyperplane ``embedding`` lies on.

    Sorting by signature gives the tree's traversal order.
    """

    @arrow_udf("array<long>")
    def compute_signatures(embeddings: pa.Array) -> pa.Array:
        unit_vectors = normalize_rows(embeddings)
        planes = (
            np.random.default_rng(tree).standard_normal(
                (unit_vectors.shape[1], _SIGNATURE_BITS)
            )
            for tree in trees
        )
        codes = np.stack(
            [
                (unit_vectors @ normals > 0) @ (1 << np.arange(_SIGNATURE_BITS))
                for normals in planes
            ],
            axis=1,
        )
        return to_list_array(
            codes.ravel(), np.arange(len(unit_vectors) + 1) * len(trees)
        )

    return compute_signatures("embedding")


def _leaf_candidates(
    nodes: DataFrame, trees: range, min_cosine: float, settings: NNDescentConfig
) -> DataFrame:
    """Return each node's nearest ``candidates`` within its leaf of each tree.

    Leaves are assigned by row number, which bounds their size and avoids skew.
    """

    def find_nearest_in_leaf(leaf: pa.Table) -> pa.Table:
        leaf = leaf.sort_by("node")
        ids = leaf["node"].to_numpy()
        radii = leaf["radius"].to_numpy()
        unit_vectors = normalize_rows(leaf["embedding"])
        cosines = cosine_upper_bounds(
            unit_vectors @ unit_vectors.T, radii[:, None] + radii
        )
        np.fill_diagonal(cosines, -np.inf)
        ranks = [
            max(len(ids) - capacity, 0)
            for capacity in (settings.max_room, settings.neighbours)
        ]
        min_cutoff, max_cutoff = np.partition(cosines, ranks, axis=1)[:, ranks].T
        rows, columns = np.nonzero(
            cosines >= np.clip(min_cosine, min_cutoff, max_cutoff)[:, None]
        )
        candidates = to_list_array(
            ids[columns], np.searchsorted(rows, np.arange(len(ids) + 1))
        )
        return pa.table({"node": ids, "candidates": candidates})

    signatures = nodes.select(
        "node",
        "space",
        posexplode_outer(hyperplane_signatures(trees)).alias("tree", "signature"),
    )
    ordered = with_global_row_number(signatures, ["tree", "space", "signature", "node"])
    leaf = floor(col("position") / settings.leaf_size).alias("leaf")
    leaves = (
        ordered.select("node", "tree", leaf)
        .join(nodes, "node")
        .groupBy("tree", "space", "leaf")
    )
    return leaves.applyInArrow(find_nearest_in_leaf, _CANDIDATES_SCHEMA)


def _neighbours_of_neighbours(graph: DataFrame, settings: NNDescentConfig) -> DataFrame:
    """Generate candidates from the neighbour lists of a sample of each node's forward and reverse neighbours.

    Sampling prefers links, then follows a hash order that varies as the lists change between iterations.
    """
    entries = graph.select(
        "node", "links", posexplode("neighbours").alias("place", "other")
    )
    bidirectional_edges = array(
        struct(col("node"), col("other").alias("via")),
        struct(col("other").alias("node"), col("node").alias("via")),
    )
    edges = entries.select(
        (col("place") >= col("links")).alias("weak"),
        xxhash64("node", "other", "place", "links").alias("draw"),
        posexplode(bidirectional_edges).alias("way", "edge"),
    ).select("edge.*", "way", "weak", "draw")
    sampled_edges = top_per_key(
        edges, ["node", "way"], ["weak", "draw"], settings.fan_out, "choice"
    )
    neighbour_lists = graph.select(
        col("node").alias("via"),
        array_append("neighbours", col("node")).alias("candidates"),
    )
    return sampled_edges.join(neighbour_lists, "via").select("node", "candidates")


def _update_graph(
    nodes: DataFrame,
    graph: DataFrame | None,
    candidates: DataFrame,
    min_cosine: float,
    settings: NNDescentConfig,
) -> DataFrame:
    """Merge candidates into the neighbour lists and keep the nearest for each node.

    Each vector is shuffled once per block that needs it.
    """
    candidates = candidates.withColumn("links", lit(0).cast("long"))
    if graph is not None:
        candidates = candidates.union(graph.select("node", "neighbours", "links"))
    distinct_candidates = array_distinct(flatten(collect_list("candidates"))).alias(
        "candidates"
    )
    merged = candidates.groupBy("node").agg(
        distinct_candidates, F.max("links").alias("links")
    )
    queries = materialize(
        merged.withColumn("block", floor(col("node") / settings.block_size))
    )
    required_ids = queries.select(
        col("block").alias("wanted_in"),
        explode(array_append("candidates", col("node"))).alias("id"),
    ).distinct()
    vectors = required_ids.join(
        nodes.select(col("node").alias("id"), "embedding", "radius"), "id"
    )
    blocks = queries.groupBy("block").cogroup(vectors.groupBy("wanted_in"))
    return materialize(
        blocks.applyInArrow(
            lambda left, right: _select_top_neighbours(
                min_cosine, settings, left, right
            ),
            _GRAPH_SCHEMA,
        )
    )


def _select_top_neighbours(
    min_cosine: float, settings: NNDescentConfig, queries: pa.Table, vectors: pa.Table
) -> pa.Table:
    vectors = vectors.sort_by("id")
    ids = vectors["id"].to_numpy()
    radii = vectors["radius"].to_numpy()
    unit_vectors = normalize_rows(vectors["embedding"])
    candidates, offsets = from_list_array(queries["candidates"])
    indices_by_query = np.split(np.searchsorted(ids, candidates), offsets[1:-1])

    neighbour_lists, link_counts = [], []
    for query_idx, candidate_idx in zip(
        np.searchsorted(ids, queries["node"].to_numpy()), indices_by_query, strict=True
    ):
        candidate_idx = np.sort(candidate_idx[candidate_idx != query_idx])
        cosines = cosine_upper_bounds(
            unit_vectors[candidate_idx] @ unit_vectors[query_idx],
            radii[candidate_idx] + radii[query_idx],
        )
        link_counts.append(np.count_nonzero(cosines >= min_cosine))
        capacity = settings.neighbours
        while capacity <= link_counts[-1]:
            capacity *= 2
        neighbour_lists.append(
            ids[
                candidate_idx[
                    np.argsort(-cosines, kind="stable")[
                        : min(capacity, settings.max_room)
                    ]
                ]
            ]
        )

    neighbours = to_list_array(
        np.concatenate(neighbour_lists),
        lengths_to_offsets([len(entries) for entries in neighbour_lists]),
    )
    gained_links = np.array(link_counts) > queries["links"].to_numpy()
    return pa.table(
        {
            "node": queries["node"],
            "neighbours": neighbours,
            "links": link_counts,
            "gained": gained_links,
        }
    )


class _RecallAuditor:
    """Estimates recall by comparing randomly sampled nodes with all other nodes.

    Sampling is without replacement, because an audited node's repaired neighbour list would inflate recall.

    A ball (a node with a positive radius) represents many vectors, so balls and single vectors are sampled as separate
    strata. ``waiting`` maps each stratum that is not exhausted to the ``draw`` hash at which sampling resumes.
    """

    def __init__(self, nodes: DataFrame, min_cosine: float, settings: NNDescentConfig):
        self.vectors = nodes.withColumn("space", xxhash64("space"))
        self.min_cosine = min_cosine
        self.settings = settings
        self.waiting = dict.fromkeys((True, False), -(2**63))

    def measure(self, graph: DataFrame) -> tuple[float, DataFrame]:
        """Return the recall on a new sample of nodes, and the sample's true links as candidates.

        Recall is the lower of the micro-average over links and the macro-average over nodes. An audit only ends
        without finding a link if it has exhausted all nodes.
        """
        spark = graph.sparkSession
        folder = create_temp_folder(graph.sparkSession)
        link_counts = []
        for is_ball in list(self.waiting):
            target_count = len(link_counts) + max(self.settings.audit_linked, 1)
            for block in self._blocks(is_ball):
                found = self.vectors.mapInArrow(
                    partial(_find_exact_links, self.min_cosine, block),
                    _CANDIDATES_SCHEMA,
                )
                found.write.mode("append").parquet(folder)
                by_node = (
                    spark.read.schema(_CANDIDATES_SCHEMA)
                    .parquet(folder)
                    .groupBy("node")
                )
                ground_truth = by_node.agg(
                    F.sum(F.size("candidates")).alias("true_links")
                )
                link_counts = (
                    broadcast(ground_truth)
                    .join(graph, "node")
                    .select("links", "true_links")
                    .collect()
                )
                if len(link_counts) >= target_count:
                    break
        found, expected = np.array(link_counts).reshape(-1, 2).T
        recall = (
            float(min(found.sum() / expected.sum(), np.mean(found / expected), 1.0))
            if link_counts
            else 1.0
        )
        return recall, spark.read.schema(_CANDIDATES_SCHEMA).parquet(folder)

    def _blocks(self, is_ball: bool) -> Iterator[pa.Table]:
        """Yield blocks of unaudited nodes from one stratum. XXH64 is a bijection on longs, so ``draw`` is unique."""
        stratum = self.vectors.filter((col("radius") > 0) == is_ball).withColumn(
            "draw", xxhash64("node")
        )
        for step in count():
            size = max(self.settings.audit_size, 1) << min(step, _AUDIT_DOUBLINGS)
            block = (
                stratum.filter(col("draw") >= self.waiting.pop(is_ball))
                .orderBy("draw")
                .limit(size + 1)
                .toArrow()
            )
            if len(block) > size:
                self.waiting[is_ball] = block["draw"][size].as_py()
            if len(block):
                yield block.slice(0, size)
            if is_ball not in self.waiting:
                return


def _find_exact_links(
    min_cosine: float, audited: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find each audited node's links in ``batches`` by brute force and yield them as its ``candidates``."""
    query_ids, query_spaces, query_radii = (
        audited[name].to_numpy() for name in ("node", "space", "radius")
    )
    queries = normalize_rows(audited["embedding"])
    for batch in batches:
        spaces = batch["space"].to_numpy()
        for space in np.intersect1d(spaces, query_spaces):
            candidates = batch.filter(spaces == space)
            query_idx = np.flatnonzero(query_spaces == space)
            ids = candidates["node"].to_numpy()
            radii = candidates["radius"].to_numpy()
            unit_vectors = normalize_rows(candidates["embedding"])
            chunk_size = max(_COSINE_BATCH_SIZE // len(ids), 1)
            for chunk in np.split(
                query_idx, range(chunk_size, len(query_idx), chunk_size)
            ):
                cosines = cosine_upper_bounds(
                    queries[chunk, : unit_vectors.shape[1]] @ unit_vectors.T,
                    query_radii[chunk, None] + radii,
                )
                rows, columns = np.nonzero(
                    (cosines >= min_cosine) & (query_ids[chunk, None] != ids)
                )
                if len(rows):
                    offsets = run_offsets(rows)
                    linked_ids = query_ids[chunk[rows[offsets[:-1]]]]
                    yield pa.record_batch(
                        {
                            "node": linked_ids,
                            "candidates": to_list_array(ids[columns], offsets),
                        }
                    )
