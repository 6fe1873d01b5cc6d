"""SentencePiece n-best encoding and decoding."""

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    concat,
    explode,
    lit,
    reverse,
    size,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from gridspill.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    from_binary_array,
    list_sums,
    concat_ranges,
)
from gridspill.llm.frames import apply_text_udf, with_struct_fields
from gridspill.llm.lattice import (
    ROOT,
    Lattice,
    reduce_best_paths,
    best_path_lengths,
    build_viterbi_lattice,
)
from gridspill.llm.pieces import PieceModel, pre_tokenize

_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "piece_ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"log_probability": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODING_TYPE = pa.struct(
    {
        "piece_ids": pa.list_(pa.int32()),
        "log_probability": pa.float64(),
        "alternatives": _ALTERNATIVES_TYPE,
    }
)

_DECODE_BATCH_SIZE = 256


def encode(
    docs: DataFrame, model: PieceModel, n_best: int = 4, verify: bool = False
) -> DataFrame:
    """Add the ``piece_ids`` and ``log_probability`` of each full text's best segmentation, plus its ``alternatives``.

    A forward Viterbi pass scores the best path to every lattice node. A backward A* search uses those scores as an
    exact heuristic to enumerate complete segmentations best first. ``alternatives`` holds up to ``n_best - 1``
    next-best segmentations, each stored as ``edits`` to the best one. An edit replaces ``length`` ids from the
    0-based ``start``. Use ``explode_segmentations`` to expand them.

    Null and empty texts have no pieces. Out-of-vocabulary characters fall back to byte pieces, so ``decode`` recovers
    every text exactly. ``verify`` checks this during encoding and reports the result in ``round_trip``. Ties are
    broken in favour of the segmentation with the longer last piece.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    schema = (
        from_arrow_type(_ENCODING_TYPE).add("round_trip", "boolean")
        if verify
        else from_arrow_type(_ENCODING_TYPE)
    )
    return with_struct_fields(
        docs,
        apply_text_udf(partial(_encode, model, n_best, verify), schema.simpleString()),
    )


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode ``encode`` output to a row per segmentation: 1-based ``rank``, ``log_probability`` and ``piece_ids``."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["piece_ids"], suffix)

    def expand_alternative(alternative: Column, index: Column) -> Column:
        ids = aggregate(
            reverse(alternative["edits"]), col("piece_ids"), apply_edit
        ).alias("piece_ids")
        return struct(
            (index + 2).alias("rank"),
            alternative["log_probability"].alias("log_probability"),
            ids,
        )

    best = struct(lit(1).alias("rank"), "log_probability", "piece_ids")
    ranked = concat(array(best), transform("alternatives", expand_alternative))
    exploded = encoded.withColumn("alternatives", explode(ranked))
    fields = {
        name: col("alternatives")[name]
        for name in ("rank", "log_probability", "piece_ids")
    }
    return exploded.withColumns(fields).drop("alternatives")


def decode(piece_ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of piece ids to text.

    Null arrays and control pieces decode to an empty string. Null ids, out-of-vocabulary ids and invalid UTF-8 decode
    to the replacement character.
    """

    @arrow_udf("string")
    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for offset in range(0, len(batch), _DECODE_BATCH_SIZE):
                yield _decode(model, batch.slice(offset, _DECODE_BATCH_SIZE))

    return decode_pieces(piece_ids)


def _decode(model: PieceModel, id_lists: pa.ListArray) -> pa.Array:
    surfaces = pa.concat_arrays([model.surfaces, pa.array(["�".encode()])])
    prefix = model.prefix
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    replacement_id = len(surfaces) - 1
    data, piece_offsets = from_binary_array(
        surfaces.take(np.where((ids < 0) | (ids > replacement_id), replacement_id, ids))
    )
    texts = to_binary_array(
        data,
        piece_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ],
    )
    return pa.array(
        [
            text.decode(errors="replace").removeprefix(prefix)
            for text in texts.to_pylist()
        ],
        pa.string(),
    )


def _encode(model: PieceModel, n_best: int, verify: bool, texts: pa.Array) -> pa.Array:
    tokens = pre_tokenize(model, texts)
    lattice = build_viterbi_lattice(model, tokens.vocabulary)
    word_pieces, word_offsets = _best_paths(lattice)
    lengths = np.diff(word_offsets)[tokens.codes]
    starts = lengths_to_offsets(lengths)
    terminals = lattice.terminals[tokens.codes]
    margins = _second_best_margins(lattice)[tokens.codes]
    best_scores = list_sums(lattice.forward[terminals], tokens.bounds)

    def iter_alternatives(
        doc_start: int, doc_end: int, best_score: float
    ) -> Iterator[dict]:
        # Search only the pre-tokens with the smallest margins: no change elsewhere can beat changing one of these.
        candidates = doc_start + np.sort(
            np.argsort(margins[doc_start:doc_end], kind="stable")[: n_best - 1]
        )
        paths = islice(
            _paths_best_first(lattice, terminals[candidates].tolist()), n_best
        )
        top_score, top_path = next(paths)
        for score, path in paths:
            spans = zip(
                (starts[candidates] - starts[doc_start]).tolist(),
                top_path,
                path,
                strict=True,
            )
            edits = [
                {"start": start, "length": len(old), "piece_ids": new}
                for start, old, new in spans
                if old != new
            ]
            yield {"log_probability": best_score - top_score + score, "edits": edits}

    per_doc = zip(
        tokens.bounds[:-1].tolist(),
        tokens.bounds[1:].tolist(),
        best_scores.tolist(),
        strict=True,
    )
    piece_ids = to_list_array(
        word_pieces[concat_ranges(word_offsets[tokens.codes], lengths)],
        starts[tokens.bounds],
    )
    return to_struct_array(
        piece_ids=piece_ids,
        log_probability=best_scores,
        alternatives=pa.array(
            [list(iter_alternatives(*doc)) for doc in per_doc], _ALTERNATIVES_TYPE
        ),
        **(
            {"round_trip": pc.equal(_decode(model, piece_ids), texts)} if verify else {}
        ),
    )


def _best_paths(lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
    """Backtrack each word's best path and return the flattened piece ids and per-word offsets."""
    offsets = lengths_to_offsets(best_path_lengths(lattice))
    pieces = np.empty(offsets[-1], np.int32)
    nodes = lattice.terminals
    positions = offsets[1:] - 1
    while len(nodes):
        edges = lattice.best_edge[nodes]
        pieces[positions], nodes = lattice.piece[edges], lattice.source[edges]
        nodes, positions = nodes[nodes != ROOT], positions[nodes != ROOT] - 1
    return pieces, offsets


def _second_best_margins(lattice: Lattice) -> np.ndarray:
    """Return the score gap between each word's best and second-best paths, or infinity if it has only one."""
    incoming_scores = lattice.forward[lattice.source] + lattice.score
    incoming_scores[lattice.best_edge] = -np.inf
    node_margins = lattice.forward - np.maximum.reduceat(
        incoming_scores, lattice.edge_bounds[:-1]
    )
    return reduce_best_paths(lattice, node_margins, np.minimum)


def _paths_best_first(
    lattice: Lattice, terminals: list[int]
) -> Iterator[tuple[float, list[list[int]]]]:
    """Run backward A* over a sequence of words, yielding each path's score and its pieces grouped by word.

    A partial path's priority is its own score plus the forward score of its current node. The heuristic is exact and
    ties are broken in LIFO order, so every expanded node lies on the next path yielded.
    """
    prefix_scores = [0.0, *np.cumsum(lattice.forward[terminals]).tolist()]
    tiebreaker = count(0, -1)
    frontier = [(-prefix_scores[-1], next(tiebreaker), len(terminals), ROOT, 0.0, None)]
    while frontier:
        _, _, word_index, node, score, suffix = heapq.heappop(frontier)
        if node == ROOT and word_index == 0:
            yield score, _group_pieces_by_word(suffix, len(terminals))
            continue
        if node == ROOT:
            word_index, node = word_index - 1, terminals[word_index - 1]
        for edge in range(
            lattice.edge_bounds.item(node), lattice.edge_bounds.item(node + 1)
        ):
            source = lattice.source.item(edge)
            new_score = score + lattice.score.item(edge)
            estimate = (
                prefix_scores[word_index] + lattice.forward.item(source) + new_score
            )
            new_suffix = (word_index, lattice.piece.item(edge), suffix)
            heapq.heappush(
                frontier,
                (
                    -estimate,
                    next(tiebreaker),
                    word_index,
                    source,
                    new_score,
                    new_suffix,
                ),
            )


def _group_pieces_by_word(path: tuple | None, n_words: int) -> list[list[int]]:
    pieces = [[] for _ in range(n_words)]
    while path:
        word_index, piece, path = path
        pieces[word_index].append(piece)
    return pieces
