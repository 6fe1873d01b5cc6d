"""SentencePiece vocabulary stored as arrays for vectorised matching."""

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from gridspill.llm.arrays import to_binary_array, from_binary_array
from gridspill.llm.words import Tokens, index_tokens

DEFAULT_MODEL_NAME = "piece_bpe_32k.model"

_SPACE_MARK = "▁"

# As in SentencePiece, an out-of-vocabulary character scores this much below the least likely piece.
_UNKNOWN_PENALTY = 10.0

# Scores are quantised to this step, so their sums are exact and ties between paths do not depend on rounding.
_SCORE_STEP = 2.0**-24

# Every SentencePiece normalisation rule alters this text: case folding, compatibility forms and extra whitespace.
_NORMALISER_TEST_TEXT = "A  ﬁ\téé "


class PieceModel(NamedTuple):
    """Vocabulary arrays indexed by piece id, plus a trie over the pieces' reversed UTF-8 bytes.

    ``surfaces`` holds each piece's bytes, ``scores`` holds its log probability, and ``is_character`` flags
    single-character pieces. ``byte_ids`` are the byte fallback piece ids. In the trie, the root is state 0 and the
    transition ``steps[i] == 256 * state + byte`` leads to state ``i + 1``, which matches piece ``piece_at[i + 1]``
    (-1 if none). ``joined[256 * a + b]`` is true if byte ``b`` can follow byte ``a`` within a piece or a character.
    """

    surfaces: pa.Array
    scores: np.ndarray
    is_character: np.ndarray
    byte_ids: np.ndarray
    steps: np.ndarray
    piece_at: np.ndarray
    joined: np.ndarray
    prefix: str


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece model file on the driver, defaulting to the model in ``TOKENIZER_DIR``.

    The model must be lossless: byte fallback enabled and no normalisation. Unigram scores are used as is. BPE merge
    ranks are converted to log probabilities using Zipf's law.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME)
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    prefix = (
        processor.normalize(_NORMALISER_TEST_TEXT)
        .replace(_SPACE_MARK, " ")
        .removesuffix(_NORMALISER_TEST_TEXT)
    )
    if not all(map(processor.is_byte, byte_ids)) or prefix not in ("", " "):
        raise ValueError(
            f"{path} is not lossless: it normalises text or has no byte fallback"
        )

    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    ids = [
        i
        for i in range(len(processor))
        if not any(is_special(i) for is_special in special_checks)
    ]
    texts = {i: processor.id_to_piece(i).replace(_SPACE_MARK, " ") for i in ids}
    pieces = {i: text.encode() for i, text in texts.items()}
    surfaces = pieces | {i: bytes([byte]) for byte, i in enumerate(byte_ids)}

    scores = np.zeros(len(processor))
    scores[ids] = _log_probabilities(np.array([processor.get_score(i) for i in ids]))
    scores[byte_ids] = np.where(
        _is_continuation_byte(np.arange(256)), 0.0, scores.min() - _UNKNOWN_PENALTY
    )
    return PieceModel(
        pa.array([surfaces.get(i, b"") for i in range(len(processor))]),
        scores,
        np.array([len(texts.get(i, "")) == 1 for i in range(len(processor))]),
        np.array(byte_ids),
        *_build_reverse_trie(pieces),
        _joinable_bytes(pieces),
        prefix,
    )


def pre_tokenize(model: PieceModel, texts: pa.Array) -> Tokens:
    """Split texts at every boundary that no piece can span, including the start of each word.

    All segmentations share these boundaries, so pre-tokens can be segmented independently with the same result.
    """
    prefixed = pc.if_else(
        pc.equal(texts, ""), "", pc.utf8_replace_slice(texts, 0, 0, model.prefix)
    )
    data, text_offsets = from_binary_array(prefixed)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.joined.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_boundary[text_offsets] = True
    token_offsets = np.flatnonzero(is_boundary)
    return index_tokens(
        to_binary_array(data, token_offsets),
        np.searchsorted(token_offsets, text_offsets),
    )


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    if np.array_equal(scores, np.round(scores)):
        ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
        scores = -np.log(ranks * np.sum(1 / ranks))
    return np.round(scores / _SCORE_STEP) * _SCORE_STEP


def _is_continuation_byte(byte: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes, which do not start a character."""
    return byte & 0xC0 == 0x80


def _build_reverse_trie(pieces: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    transitions, piece_by_state = {}, {}
    for piece_id, piece in pieces.items():
        state = 0
        for byte in reversed(piece):
            state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
        piece_by_state[state] = piece_id
    return np.array(list(transitions), np.int64), np.array(
        [piece_by_state.get(state, -1) for state in range(len(transitions) + 1)]
    )


def _joinable_bytes(pieces: dict[int, bytes]) -> np.ndarray:
    is_joinable = _is_continuation_byte(np.arange(256 * 256))
    is_joinable[
        [
            256 * piece[i - 1] + piece[i]
            for piece in pieces.values()
            for i in range(1, len(piece))
        ]
    ] = True
    return is_joinable
