"""Aggregate and look up values by n-gram in tables split into shards of bounded size.

N-grams are stored as the columns of an array of word ids, in reverse word order: ``grams[:k]`` holds their ``k``-word
suffixes and ``grams[1:]`` their contexts. A packet is a row holding many deduplicated n-grams for one shard, so each
n-gram adds only a few bytes to a shuffle, regardless of its frequency.

With very many shards, direct routing would produce tiny packets. Senders then address ranges of shards instead, and
relays merge several senders' packets for a range and forward them to narrower ranges. This keeps packets large at any
corpus size.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import count, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from gridspill.llm.arrays import lengths_to_offsets, run_offsets, stable_argsort
from gridspill.llm.packing import pack, unpack

SHARDS_SCHEMA = "width int, shard int, columns array<binary>"
PACKETS_SCHEMA = f"{SHARDS_SCHEMA}, sender long"

_SHARD_ARROW_SCHEMA = pa.schema(
    {"width": pa.int32(), "shard": pa.int32(), "columns": pa.list_(pa.binary())}
)

# The odd number nearest to 2**64 divided by the golden ratio, as in Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_SEED = np.uint64(1)

_CONTEXT_HASH_BITS = 14


class ShardRouter:
    """Routes each n-gram to a shard by hashing its shortest infrequent suffix.

    This prevents skew from hot suffixes and makes suffix counts available within a shard: all n-grams with the same
    infrequent suffix are co-located, and the router stores the counts of the ``frequent`` suffixes (a few per shard).

    Each sender addresses at most about ``fan_out`` ranges. ``spans`` is the number of shards per range at each hop,
    ending at 1.
    """

    def __init__(
        self, n_shards: int, frequent: Sequence[tuple[Sequence[int], int]], fan_out: int
    ):
        self.n_shards, self.frequent = n_shards, frequent
        n_hops = next(hops for hops in count(1) if max(fan_out, 2) ** hops >= n_shards)
        self.spans = [
            ceil(n_shards ** (1 / n_hops)) ** remaining_hops
            for remaining_hops in reversed(range(n_hops))
        ]
        by_width = [
            self.frequent_of(width) for width in {len(ids) for ids, _ in frequent} | {1}
        ]
        self._hashes = pd.Index(
            np.concatenate(
                [reduce(_mix_hash, grams, _HASH_SEED) for grams, _ in by_width]
            )
        )
        self._counts = np.concatenate([*(counts for _, counts in by_width), [0]])

    def frequent_of(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the frequent n-grams of the given width and their counts."""
        rows = np.array(
            [
                [*ids, frequency]
                for ids, frequency in self.frequent
                if len(ids) == width
            ],
            np.int64,
        )
        columns = rows.reshape(-1, width + 1).T
        return columns[:-1], columns[-1]

    def frequent_counts(self, grams: np.ndarray) -> np.ndarray:
        """Return suffix counts indexed by ``[length - 1, n-gram]``, with 0 for infrequent suffixes."""
        counts = np.zeros(grams.shape, np.int64)
        for counts_at_length, (rows, _, suffix_counts) in zip(
            counts, self._walk(grams), strict=True
        ):
            counts_at_length[rows] = suffix_counts
        return counts

    def shard_of(self, grams: np.ndarray) -> np.ndarray:
        routing_hashes = np.empty(grams.shape[1], np.uint64)
        for rows, hashes, _ in self._walk(grams):
            routing_hashes[rows] = hashes
        return ((routing_hashes >> 32) * self.n_shards >> 32).view(np.int64)

    def _walk(
        self, grams: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield n-gram indices, suffix hashes and suffix counts for each suffix length.

        Only n-grams whose shorter suffixes are all frequent are included.
        """
        rows = np.arange(grams.shape[1])
        hashes = _HASH_SEED
        for words in grams:
            hashes = _mix_hash(hashes, words[rows])
            counts = self._counts[self._hashes.get_indexer(hashes)]
            yield rows, hashes, counts
            frequent_idx = np.flatnonzero(counts > 0)
            rows = rows[frequent_idx]
            hashes = hashes[frequent_idx]


class NgramEntries(NamedTuple):
    """N-grams and their value columns."""

    grams: np.ndarray
    values: Sequence[np.ndarray]


# Computes value columns from the sorted entries of an entire shard.
DeriveFn = Callable[[NgramEntries], Sequence[np.ndarray]]


def own_values(shard: NgramEntries) -> Sequence[np.ndarray]:
    return shard.values


def distinct_ngrams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams sorted by suffix, and the inverse indices that map each input n-gram to them."""
    order = np.arange(grams.shape[1])
    for digit in _radix_digits(grams, 63 - len(order).bit_length()):
        order = order[stable_argsort(digit[order])]
    return _deduplicate_ngrams(grams, order)


def suffix_run_offsets(grams: np.ndarray) -> Iterator[np.ndarray]:
    """For each suffix length starting at 1, yield the offsets of the runs of sorted n-grams that share a suffix."""
    is_boundary = np.zeros(grams.shape[1] + 1, bool)
    for words in grams:
        is_boundary[run_offsets(words)] = True
        yield np.flatnonzero(is_boundary)


def build_packets(
    router: ShardRouter, entries: NgramEntries, sender: int, hop: int = 0
) -> pa.RecordBatch:
    """Encode entries as one packet per shard or shard range, summing the values of duplicate n-grams."""
    grams, inverse, shards = _route_ngrams(router, entries.grams, hop)
    values = _sum_by_index(inverse, entries.values)
    rows = [
        _encode_packet(
            int(shards[start]),
            NgramEntries(grams[:, start:end], [column[start:end] for column in values]),
        )
        for start, end in pairwise(run_offsets(shards))
    ]
    return pa.RecordBatch.from_pylist(rows, _SHARD_ARROW_SCHEMA).append_column(
        "sender", pa.array(np.full(len(rows), sender))
    )


def unpack_entries(width: int, packed: Sequence[Sequence[bytes]]) -> NgramEntries:
    """Decode and concatenate the ``columns`` of the given packets."""
    unpacked = (
        [np.cumsum(unpack(deltas)), *map(unpack, rest)] for deltas, *rest in packed
    )
    columns = [np.concatenate(parts) for parts in zip(*unpacked, strict=True)]
    return NgramEntries(np.array(columns[:width]), columns[width:])


def sum_by_ngram(
    router: ShardRouter, packets: DataFrame, derive: DeriveFn = own_values
) -> DataFrame:
    """Merge packets into one row per width and shard, summing values by n-gram and applying ``derive`` to the sums."""

    def merge_packets(key: tuple[pa.Scalar, ...], shard_packets: pa.Table) -> pa.Table:
        width, shard = (part.as_py() for part in key)
        entries = unpack_entries(width, shard_packets["columns"].to_pylist())
        grams, inverse = distinct_ngrams(entries.grams)
        values = derive(NgramEntries(grams, _sum_by_index(inverse, entries.values)))
        return pa.Table.from_pylist(
            [_encode_packet(shard, NgramEntries(grams, values))], _SHARD_ARROW_SCHEMA
        )

    for hop, span in enumerate(router.spans[:-1], 1):
        packets = _forward_packets(router, _group_by_relay(packets, span), hop)
    return packets.groupBy("width", "shard").applyInArrow(merge_packets, SHARDS_SCHEMA)


def lookup_ngrams(
    router: ShardRouter,
    table: DataFrame,
    requests: DataFrame,
    derive: DeriveFn,
    n_replicas: int,
    hop: int = 0,
) -> DataFrame:
    """Look up packets of n-grams in a table with one value column, replacing each packet's ``columns`` with the results.

    ``derive`` receives an entire shard, with any missing requested n-grams added with the value 0, and returns the
    columns to read results from. Each shard is replicated to ``n_replicas`` tasks, which split its requests.
    """

    def relay_responses(request_packets: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_responses(
            request_packets,
            lambda grams: gather_responses(router, grams, responses, hop + 1),
        )

    def serve_requests(request_packets: pa.Table, stored: pa.Table) -> pa.Table:
        return _build_responses(
            request_packets,
            partial(_lookup_in_shard, derive, stored["columns"].to_pylist()),
        )

    relays = _group_by_relay(requests, router.spans[hop] * n_replicas)
    if hop + 1 < len(router.spans):
        responses = lookup_ngrams(
            router,
            table,
            _forward_packets(router, relays, hop + 1),
            derive,
            n_replicas,
            hop + 1,
        )
        return relays.cogroup(responses.groupBy("width", "sender")).applyInArrow(
            relay_responses, PACKETS_SCHEMA
        )
    first_replica = col("shard").cast("long") * n_replicas
    replicated = table.withColumn(
        "relay", explode(sequence(first_replica, first_replica + n_replicas - 1))
    )
    return relays.cogroup(replicated.groupBy("width", "relay")).applyInArrow(
        serve_requests, PACKETS_SCHEMA
    )


def gather_responses(
    router: ShardRouter, grams: np.ndarray, responses: pa.Table, hop: int = 0
) -> list[np.ndarray]:
    """Decode the ``lookup_ngrams`` responses for ``grams`` into value columns in the same order as ``grams``."""
    _, inverse, _ = _route_ngrams(router, grams, hop)
    unpacked = (
        map(unpack, columns)
        for columns in responses.sort_by("shard")["columns"].to_pylist()
    )
    return [np.concatenate(parts)[inverse] for parts in zip(*unpacked, strict=True)]


def _group_by_relay(packets: DataFrame, n_relays: int) -> GroupedData:
    """Split the packets for each shard or shard range into ``n_relays`` groups, salted by a hash of the sender."""
    relay = col("shard").cast("long") * n_relays + pmod(
        xxhash64("sender"), lit(n_relays)
    )
    return packets.withColumn("relay", relay).groupBy("width", "relay")


def _forward_packets(router: ShardRouter, relays: GroupedData, hop: int) -> DataFrame:
    def forward(key: tuple[pa.Scalar, ...], packets: pa.Table) -> pa.Table:
        width, relay = (part.as_py() for part in key)
        entries = unpack_entries(
            width, packets.sort_by("sender")["columns"].to_pylist()
        )
        return pa.Table.from_batches([build_packets(router, entries, relay, hop)])

    return relays.applyInArrow(forward, PACKETS_SCHEMA)


def _build_responses(
    requests: pa.Table, lookup_fn: Callable[[np.ndarray], Sequence[np.ndarray]]
) -> pa.Table:
    """Replace each request packet's ``columns`` with its lookup results.

    ``lookup_fn`` receives all requested n-grams, in the same order that ``_forward_packets`` uses.
    """
    requests = requests.sort_by("sender").drop_columns("relay")
    if not len(requests):
        return requests
    packet_grams = [
        unpack_entries(len(columns), [columns]).grams
        for columns in requests["columns"].to_pylist()
    ]
    columns = lookup_fn(np.hstack(packet_grams))
    offsets = lengths_to_offsets([grams.shape[1] for grams in packet_grams])
    responses = [
        [pack(column[start:end]) for column in columns]
        for start, end in pairwise(offsets)
    ]
    return requests.drop_columns("columns").append_column(
        "columns", pa.array(responses)
    )


def _lookup_in_shard(
    derive: DeriveFn, stored: Sequence[Sequence[bytes]], wanted: np.ndarray
) -> list[np.ndarray]:
    stored_grams, (stored_values,) = (
        unpack_entries(len(wanted), stored)
        if stored
        else NgramEntries(wanted[:, :0], wanted[:1, :0])
    )
    grams, inverse = distinct_ngrams(np.hstack([stored_grams, wanted]))
    values = np.zeros(grams.shape[1], stored_values.dtype)
    values[inverse[: len(stored_values)]] = stored_values
    return [
        column[inverse[len(stored_values) :]]
        for column in derive(NgramEntries(grams, [values]))
    ]


def _route_ngrams(
    router: ShardRouter, grams: np.ndarray, hop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the deduplicated n-grams sorted by shard and last word, the inverse indices, and the target shards.

    Context words are hashed into a few bits so that a single sort is enough. A hash collision can leave duplicate
    n-grams, which costs a few bytes but does not affect the results.
    """
    shards = router.shard_of(grams) // router.spans[hop]
    key = shards * (grams[0].max(initial=0) + 1) + grams[0]
    hash_bits = min(_CONTEXT_HASH_BITS, 63 - int(key.max(initial=0)).bit_length())
    context_hashes = reduce(_mix_hash, grams[1:], _HASH_SEED) >> 64 - hash_bits
    routed_grams, inverse = _deduplicate_ngrams(
        grams, stable_argsort(key << hash_bits | context_hashes.view(np.int64))
    )
    target_shards = np.empty(routed_grams.shape[1], np.int64)
    target_shards[inverse] = shards
    return routed_grams, inverse, target_shards


def _radix_digits(grams: np.ndarray, digit_bits: int) -> list[np.ndarray]:
    """Split n-grams into radix sort digits, least significant first. The last word occupies the highest bits."""
    word_bits = max(int(grams.max(initial=0)).bit_length(), 1)
    digits = []
    for bit_offset in range(0, word_bits * len(grams), digit_bits):
        shifts = (
            (words, word_bits * pos - bit_offset)
            for pos, words in enumerate(grams[::-1])
        )
        shifted = (
            words << shift if shift >= 0 else words >> -shift
            for words, shift in shifts
            if -word_bits < shift < digit_bits
        )
        digits.append(reduce(np.bitwise_or, shifted) & (1 << digit_bits) - 1)
    return digits


def _deduplicate_ngrams(
    grams: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sorted_grams = grams.take(order, axis=1)
    is_new = np.ones(len(order), bool)
    is_new[1:] = (sorted_grams[:, 1:] != sorted_grams[:, :-1]).any(axis=0)
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(is_new) - 1
    return sorted_grams.take(np.flatnonzero(is_new), axis=1), inverse


def _sum_by_index(
    indices: np.ndarray, columns: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [np.bincount(indices, values).astype(values.dtype) for values in columns]


def _encode_packet(shard: int, entries: NgramEntries) -> dict:
    """Encode entries as a packet row. Last-word ids are sorted, so they are delta-encoded to save space."""
    columns = np.diff(entries.grams[0], prepend=0), *entries.grams[1:], *entries.values
    return {
        "width": len(entries.grams),
        "shard": shard,
        "columns": list(map(pack, columns)),
    }


def _mix_hash(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    mixed = (hashes + words.view(np.uint64)) * _HASH_MULTIPLIER
    return (mixed ^ mixed >> 32) * _HASH_MULTIPLIER
