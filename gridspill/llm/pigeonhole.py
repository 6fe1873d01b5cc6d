"""Exact Hamming distance similarity join on 64-bit fingerprints, using the generalised pigeonhole principle.

If the bits are split into ``m`` partitions whose thresholds sum to ``distance - m + 1``, any two fingerprints within
the distance are within the threshold on at least one partition. Thresholds can differ, and -1 skips a partition, so
each fingerprint can avoid the partitions where it has many candidates. See Qin et al., "GPH: Similarity Search in
Hamming Space" (2018).
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from math import ceil, comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from gridspill.llm.arrays import (
    to_list_array,
    from_list_array,
    parent_indices,
    positions_in_list,
    concat_ranges,
    run_offsets,
)
from gridspill.llm.forests import spanning_forest
from gridspill.llm.frames import sum_arrays
from gridspill.session import materialize

BITS = 64

# Candidate counts are estimated from exact histograms of at most this many bits, assumed to be independent.
_HISTOGRAM_BITS = 11

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 4.0

_PROBE_BATCH_SIZE = 1 << 20


class BitPartition(NamedTuple):
    """A subset of bit positions, split into chunks for cost estimation.

    For each chunk, ``nearby[value, d]`` is the fraction of fingerprints at Hamming distance ``d`` from ``value``.
    """

    bits: list[int]
    chunks: list[list[int]]
    nearby: list[np.ndarray]


def find_spanning_links(
    fingerprints: DataFrame, max_distance: int, n_parts: int = 3, tile_size: int = 1024
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the exact connected components of fingerprints within ``max_distance`` bits.

    ``fingerprints`` must hold distinct longs in the ``fingerprint`` column and is scanned several times. Skewed buckets
    are split into tiles of about ``tile_size``, and each task emits only a spanning forest of the pairs it verifies.
    ``n_parts`` affects cost but not the result: use three for up to about a billion fingerprints, and two beyond that.
    """
    if not 2 <= n_parts <= BITS or max_distance < 0:
        raise ValueError(
            f"n_parts must be from 2 to {BITS}, and max_distance at least 0"
        )
    count = fingerprints.count()
    bit_groups = group_correlated_bits(bit_correlations(fingerprints, count), n_parts)
    parts = build_bit_partitions(fingerprints, count, bit_groups, max_distance)
    probe_fn = partial(_generate_probes, parts, count, max_distance, tile_size)
    probes = fingerprints.mapInArrow(probe_fn, "part int, key long, probes array<long>")
    # Force a sort-merge join: Spark estimates both sides from the unexpanded fingerprints and would broadcast one.
    candidates = probes.join(
        _build_index_tiles(fingerprints, parts, tile_size).hint("merge"),
        ["part", "key"],
    )
    return candidates.select("probes", "members").mapInArrow(
        partial(_verify_candidates, max_distance), "a long, b long"
    )


def bit_correlations(fingerprints: DataFrame, count: int) -> np.ndarray:
    """Return the absolute correlation matrix of the fingerprint bits, with 0 on the diagonal and for constant bits."""

    def count_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        bits = (batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS) & 1).astype(
            float
        )
        return bits.T @ bits

    joint_probs = sum_arrays(fingerprints, count_cooccurrences, (BITS, BITS)) / max(
        count, 1
    )
    covariance = joint_probs - np.outer(np.diag(joint_probs), np.diag(joint_probs))
    std_products = np.sqrt(np.outer(np.diag(covariance), np.diag(covariance)))
    return np.abs(
        np.divide(
            covariance,
            std_products,
            out=np.zeros_like(joint_probs),
            where=std_products > 0,
        )
    ) * (1 - np.eye(BITS))


def group_correlated_bits(correlations: np.ndarray, n_parts: int) -> list[list[int]]:
    """Greedily cluster the bits into groups of near-equal size.

    Each group is seeded with the most correlated unassigned bit, then extended with the bit most correlated with it.
    """
    unassigned, groups = list(range(BITS)), []
    for remaining_parts in range(n_parts, 0, -1):
        width = ceil(len(unassigned) / remaining_parts)
        group = [
            unassigned.pop(
                correlations[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    correlations[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(group)
    return groups


def build_bit_partitions(
    fingerprints: DataFrame, count: int, bit_groups: list[list[int]], max_distance: int
) -> list[BitPartition]:
    """Build a partition per bit group, computing all chunk histograms in one pass and summing them by distance."""
    chunks_by_group = [
        [c.tolist() for c in np.array_split(bits, ceil(len(bits) / _HISTOGRAM_BITS))]
        for bits in bit_groups
    ]
    all_chunks = [chunk for chunks in chunks_by_group for chunk in chunks]
    n_bins = 1 << _HISTOGRAM_BITS

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        values = batch["fingerprint"].to_numpy()
        return np.array(
            [
                np.bincount(_extract_bits(values, chunk), minlength=n_bins)
                for chunk in all_chunks
            ]
        )

    frequencies = sum_arrays(
        fingerprints, compute_histograms, (len(all_chunks), n_bins)
    ) / max(count, 1)
    distance_tables = iter(sums_by_distance(frequencies, max_distance))
    return [
        BitPartition(bits, chunks, [next(distance_tables) for _ in chunks])
        for bits, chunks in zip(bit_groups, chunks_by_group, strict=True)
    ]


def sums_by_distance(histograms: np.ndarray, max_distance: int) -> np.ndarray:
    """Sum histogram bins by Hamming distance, one bit at a time.

    Entry ``[row, value, d]`` is the sum of histogram ``row`` over all bins at distance ``d`` from ``value``.
    """
    values = np.arange(histograms.shape[1])
    sums = histograms[:, :, None] * np.eye(1, max_distance + 1)
    for bit in range((len(values) - 1).bit_length()):
        sums[:, :, 1:] += sums[:, values ^ 1 << bit, :-1]
    return sums


def estimate_costs(part: BitPartition, count: int, values: np.ndarray) -> np.ndarray:
    """Estimate candidate count plus probe cost on this partition, per fingerprint and threshold (starting at -1)."""
    n_distances = part.nearby[0].shape[1]
    distance_probs = np.tile(np.eye(1, n_distances), (len(values), 1))
    for chunk, distance_table in zip(part.chunks, part.nearby, strict=True):
        chunk_probs = distance_table[_extract_bits(values, chunk)]
        distance_probs = np.stack(
            [
                (distance_probs[:, : d + 1] * chunk_probs[:, d::-1]).sum(axis=1)
                for d in range(n_distances)
            ],
            axis=1,
        )
    probe_counts = np.array(
        [comb(len(part.bits), distance) for distance in range(n_distances)], float
    )
    return np.pad(
        np.cumsum(count * distance_probs + _PROBE_COST * probe_counts, axis=1),
        ((0, 0), (1, 0)),
    )


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost thresholds ``[part, fingerprint]`` that satisfy the pigeonhole constraint.

    Uses dynamic programming over the partitions. ``costs[part][fingerprint, units]`` is the cost of threshold
    ``units - 1``, and the full budget of units must be allocated.
    """
    n_values = costs[0].shape[0]
    budget = costs[0].shape[1] - 1
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[:, allocated::-1] + cost[:, : allocated + 1]
            for allocated in range(budget + 1)
        ]
        choices.append(np.stack([option.argmin(axis=1) for option in options], axis=1))
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)

    remaining, units = np.full(n_values, budget), []
    for choice in reversed(choices):
        units.append(choice[np.arange(n_values), remaining])
        remaining = remaining - units[-1]
    return np.array([remaining, *reversed(units)]) - 1


def _extract_bits(values: np.ndarray, bits: list[int]) -> np.ndarray:
    return sum((values >> bit & 1) << pos for pos, bit in enumerate(bits))


def _bit_mask(bits: tuple[int, ...] | list[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _build_index_tiles(
    fingerprints: DataFrame, parts: list[BitPartition], tile_size: int
) -> DataFrame:
    """Collect the ``members`` of each ``(part, key)`` bucket, salting large buckets across multiple rows."""
    keys = array(
        *(col("fingerprint").bitwiseAND(lit(_bit_mask(part.bits))) for part in parts)
    )
    entries = fingerprints.select("fingerprint", posexplode(keys).alias("part", "key"))
    tile_counts = entries.groupBy("part", "key").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    skewed_buckets = materialize(tile_counts.filter(col("tiles") > 1))
    salt = pmod(xxhash64("fingerprint"), coalesce("tiles", lit(1))).alias("tile")
    tiles = entries.join(skewed_buckets, ["part", "key"], "left").groupBy(
        "part", "key", salt
    )
    return tiles.agg(collect_list("fingerprint").alias("members"))


def _generate_probes(
    parts: list[BitPartition],
    count: int,
    max_distance: int,
    tile_size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a probe for every bucket within each fingerprint's threshold on each bit partition."""
    for batch in batches:
        values = batch["fingerprint"].to_numpy()
        thresholds = allocate_thresholds(
            [estimate_costs(part, count, values) for part in parts]
        )
        for part_id, part in enumerate(parts):
            for distance in range(thresholds[part_id].max(initial=-1) + 1):
                flip_masks = np.array(
                    [_bit_mask(bits) for bits in combinations(part.bits, distance)],
                    np.int64,
                )
                probe_values = values[thresholds[part_id] >= distance]
                for probe_batch in np.array_split(
                    probe_values,
                    len(probe_values) * len(flip_masks) // _PROBE_BATCH_SIZE + 1,
                ):
                    keys = (
                        probe_batch[:, None] & _bit_mask(part.bits) ^ flip_masks
                    ).ravel()
                    yield _group_by_bucket(
                        part_id,
                        keys,
                        np.repeat(probe_batch, len(flip_masks)),
                        tile_size,
                    )


def _group_by_bucket(
    part_id: int, keys: np.ndarray, values: np.ndarray, tile_size: int
) -> pa.RecordBatch:
    order = np.argsort(keys)
    starts = np.flatnonzero(
        positions_in_list(run_offsets(keys[order])) % tile_size == 0
    )
    probes = to_list_array(values[order], np.append(starts, len(keys)))
    return pa.record_batch(
        {
            "part": np.full(len(starts), part_id, np.int32),
            "key": keys[order[starts]],
            "probes": probes,
        }
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in _iter_candidate_pairs(batch):
            is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
                a < b
            )
            yield spanning_forest(a[is_match], b[is_match])


def _iter_candidate_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the cross product of each row's probes and tile members, in batches of bounded size."""
    (probes, probe_offsets), (members, member_offsets) = from_list_array(
        batch["probes"]
    ), from_list_array(batch["members"])
    tile_indices = parent_indices(probe_offsets)
    starts = member_offsets[tile_indices]
    sizes = np.diff(member_offsets)[tile_indices]
    for first, end in pairwise(run_offsets(np.cumsum(sizes) // _PROBE_BATCH_SIZE)):
        yield np.repeat(probes[first:end], sizes[first:end]), members[
            concat_ranges(starts[first:end], sizes[first:end])
        ]
