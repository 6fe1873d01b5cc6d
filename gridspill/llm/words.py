"""Word tokenization for batches of texts. Words are dictionary-encoded, so each distinct word is processed once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gridspill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    parent_indices,
    sorted_distinct,
)

# The seed of Spark's xxhash64, so hashes computed in Python match those computed in SQL.
HASH_SEED = 42

_ASCII_SEPARATORS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pN\pM]"


class Tokens(NamedTuple):
    """Dictionary-encoded tokens. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Return the flattened words and each text's offsets into them."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    non_empty = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(non_empty),
        lengths_to_offsets(non_empty)[parts.offsets.to_numpy()],
    )


def index_tokens(tokens: pa.Array, offsets: np.ndarray) -> Tokens:
    encoded = tokens.dictionary_encode()
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into lowercase runs of letters and digits in any script, ignoring punctuation and whitespace."""
    data, offsets = from_binary_array(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
        )
    )
    normalized = np.frombuffer(
        data.tobytes().translate(_ASCII_SEPARATORS_TO_SPACES), np.uint8
    )
    return index_tokens(
        *split_words(to_binary_array(normalized, offsets).view(pa.string()))
    )


def distinct_tokens(tokens: Tokens) -> Tokens:
    """Deduplicate the tokens within each text."""
    size = max(len(tokens.vocabulary), 1)
    text_indices, codes = np.divmod(
        sorted_distinct(parent_indices(tokens.bounds) * size + tokens.codes), size
    )
    return Tokens(
        tokens.vocabulary,
        codes,
        np.searchsorted(text_indices, np.arange(len(tokens.bounds))),
    )


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the unsigned XXH64 hash of each ``data[start:end]``."""
    digest = xxhash.xxh64_intdigest
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    return np.array(
        [digest(data[start:end], HASH_SEED) for start, end in spans], np.uint64
    )


def hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = from_binary_array(words)
    return hash_spans(data.tobytes(), offsets[:-1], offsets[1:])
