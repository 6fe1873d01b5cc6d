"""Subword lattices for a batch of pre-tokens, merged into one trie so that each shared prefix is scored once."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gridspill.llm.arrays import (
    from_binary_array,
    parent_indices,
    positions_in_list,
    run_offsets,
)
from gridspill.llm.pieces import PieceModel

ROOT = 0


class PrefixTrie(NamedTuple):
    """A trie with one node per distinct prefix, numbered in level order. ``terminals`` holds each word's final node."""

    parent: np.ndarray
    last_byte: np.ndarray
    level_bounds: np.ndarray
    terminals: np.ndarray


class Lattice(NamedTuple):
    """A Viterbi lattice over the nodes of a prefix trie.

    Edges ``edge_bounds[n]:edge_bounds[n + 1]`` are the pieces that end at node ``n``, with the longest last. Each edge
    points back to the ``source`` node where its ``piece`` starts. ``forward`` is the score of the best path from the
    root to a node, and ``best_edge`` is the last edge of that path, with ties going to the longest piece. The root's
    only edge is a self-loop.
    """

    terminals: np.ndarray
    edge_bounds: np.ndarray
    source: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    forward: np.ndarray
    best_edge: np.ndarray


def build_prefix_trie(words: pa.Array) -> PrefixTrie:
    """Build a trie from distinct, non-empty words.

    Words are inserted in sorted order, so each adds only the bytes after its common prefix with the previous word.
    """
    order = pc.sort_indices(words).to_numpy()
    data, offsets = from_binary_array(words.take(order))
    word_idx = parent_indices(offsets)
    depth = positions_in_list(offsets)
    previous_length = np.diff(offsets, prepend=0)[word_idx]
    differs = (depth >= previous_length) | (
        data != data[np.arange(len(data)) - previous_length]
    )
    new_idx = np.flatnonzero(
        np.maximum.accumulate(np.where(differs, word_idx, -1)) == word_idx
    )
    new_idx = new_idx[
        np.argsort(
            depth[new_idx].astype(np.min_scalar_type(depth.max(initial=0))),
            kind="stable",
        )
    ]

    # A word's node at a given depth comes from the nearest word, at or before it, that inserted a node at that depth.
    node_keys = depth[new_idx] * len(words) + word_idx[new_idx]
    parent = np.searchsorted(node_keys, node_keys - len(words), side="right")
    terminals = np.empty(len(words), np.int64)
    terminals[order] = (
        np.searchsorted(
            node_keys, (np.diff(offsets) - 1) * len(words) + np.arange(len(words))
        )
        + 1
    )
    return PrefixTrie(
        np.insert(parent, 0, ROOT),
        np.insert(data[new_idx], 0, 0),
        run_offsets(depth[new_idx]) + 1,
        terminals,
    )


def build_viterbi_lattice(model: PieceModel, words: pa.Array) -> Lattice:
    """Match the pieces against the trie of ``words`` and compute the forward scores, one trie level at a time."""
    trie = build_prefix_trie(words)
    node, source, piece = _build_edges(model, trie)
    edge_bounds = run_offsets(node)
    score = np.where(node == ROOT, 0.0, model.scores[piece])

    forward = np.zeros(len(trie.parent))
    for start, end in pairwise(trie.level_bounds.tolist()):
        edges = slice(edge_bounds[start], edge_bounds[end])
        path_scores = forward[source[edges]] + score[edges]
        forward[start:end] = np.maximum.reduceat(
            path_scores, edge_bounds[start:end] - edges.start
        )

    is_best = forward[source] + score == forward[node]
    best_edge = np.maximum.reduceat(
        np.where(is_best, np.arange(len(node)), 0), edge_bounds[:-1]
    )
    return Lattice(
        trie.terminals, edge_bounds, source, piece, score, forward, best_edge
    )


def reduce_best_paths(
    lattice: Lattice, values: np.ndarray, combine: np.ufunc
) -> np.ndarray:
    """Reduce the node ``values`` along each word's best path. The root's value must be the identity of ``combine``."""
    backpointers = lattice.source[lattice.best_edge]
    while backpointers.any():
        values = combine(values, values[backpointers])
        backpointers = backpointers[backpointers]
    return values[lattice.terminals]


def best_path_lengths(lattice: Lattice) -> np.ndarray:
    """Return the number of pieces on each word's best path."""
    return reduce_best_paths(
        lattice, (np.arange(len(lattice.forward)) != ROOT).astype(np.int64), np.add
    )


def _build_edges(model: PieceModel, trie: PrefixTrie) -> tuple[np.ndarray, ...]:
    """Return the end node, source node and piece of every edge.

    Walks from each node towards the root for as long as the bytes visited form a suffix of some piece.
    """
    transitions = pd.Index(model.steps)
    all_nodes = np.arange(len(trie.parent))
    node = cursor = all_nodes[1:]
    state = np.zeros(len(node), np.int64)
    ends_known_character = np.zeros(len(all_nodes), bool)
    matches = []
    while len(node):
        state = transitions.get_indexer(256 * state + trie.last_byte[cursor]) + 1
        cursor = trie.parent[cursor]
        piece = model.piece_at[state]
        is_match = piece >= 0
        matches.append((node[is_match], cursor[is_match], piece[is_match]))
        ends_known_character[node[is_match & model.is_character[piece]]] = True
        is_active = (state > 0) & (cursor != ROOT)
        node = node[is_active]
        cursor = cursor[is_active]
        state = state[is_active]

    fallback_nodes = all_nodes[~ends_known_character]
    byte_fallback_edges = (
        fallback_nodes,
        trie.parent[fallback_nodes],
        model.byte_ids[trie.last_byte[fallback_nodes]],
    )
    columns = [
        np.concatenate(column)
        for column in zip(byte_fallback_edges, *matches, strict=True)
    ]
    order = np.argsort(columns[0], kind="stable")
    return tuple(column[order] for column in columns)
