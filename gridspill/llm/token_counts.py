"""Per-text token counts for a unigram tokenizer, computed without materializing the tokens."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridspill.llm.arrays import to_struct_array, list_sums
from gridspill.llm.frames import apply_text_udf, with_struct_fields
from gridspill.llm.lattice import best_path_lengths, build_viterbi_lattice
from gridspill.llm.pieces import PieceModel, pre_tokenize


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``n_pre_tokens``, plus the ``n_tokens`` and ``log_probability`` of each full text's best segmentation.

    Each task inserts the distinct pre-tokens of a batch of texts into a trie, computes the forward score of each shared
    prefix once, and stores the token count at the terminal nodes. A text's count is the sum over its pre-tokens. No
    shuffle is needed. Null and empty texts get zeros. Ties between segmentations go to the longer last piece.
    """
    schema = "n_pre_tokens long, n_tokens long, log_probability double"
    return with_struct_fields(
        docs, apply_text_udf(partial(_count_batch_tokens, model), schema)
    )


def _count_batch_tokens(model: PieceModel, texts: pa.Array) -> pa.Array:
    tokens = pre_tokenize(model, texts)
    lattice = build_viterbi_lattice(model, tokens.vocabulary)
    return to_struct_array(
        n_pre_tokens=np.diff(tokens.bounds),
        n_tokens=list_sums(best_path_lengths(lattice)[tokens.codes], tokens.bounds),
        log_probability=list_sums(
            lattice.forward[lattice.terminals][tokens.codes], tokens.bounds
        ),
    )
