"""Encode a corpus as blocks of word ids, using a vocabulary of any size.

Ids are 1-based frequency ranks, so most are small and pack well. The vocabulary is hash-partitioned into ``n_parts``
partitions. Each block sends one row to each partition, containing the block's distinct words in that partition.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from gridspill.llm.arrays import (
    to_list_array,
    to_struct_array,
    parent_indices,
    run_offsets,
    stable_argsort,
)
from gridspill.llm.frames import text_slices, sanitized_text
from gridspill.llm.packing import pack, unpack
from gridspill.llm.words import hash_words, index_tokens, split_words
from gridspill.operators.selection import with_global_row_number
from gridspill.session import materialize

UNKNOWN_TOKEN_ID = 0

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

_TEXT_FIELDS = "doc_ids array<long>, learnt array<boolean>, lengths array<long>"


def estimate_num_partitions(
    docs: DataFrame, block_bytes: int, vocabulary_size: int = 0
) -> int:
    """Estimate the partition count at which one partition uses about as much memory as a block.

    Allows for an existing vocabulary of ``vocabulary_size`` words.
    """
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    return 1 + (text_bytes // 4 + 16 * vocabulary_size) // block_bytes


def build_word_blocks(
    docs: DataFrame, train_filter: Column, block_bytes: int, n_parts: int
) -> DataFrame:
    """Return one row per ``block`` of texts, with its distinct words and their counts in the training texts.

    ``train_filter`` selects the training texts. Block ids depend on how the input is read, so the result must be
    materialized before it is reused.
    """
    is_training = train_filter.eqNullSafe(True).alias("learnt")
    texts = docs.select(
        col("doc_id").cast("long"), is_training, sanitized_text().alias("text")
    )
    schema = f"{_TEXT_FIELDS}, parts array<struct<part: long, words: string, counts: binary>>, codes binary"
    blocks = texts.mapInArrow(partial(_iter_blocks, block_bytes, n_parts), schema)
    return blocks.withColumn("block", monotonically_increasing_id())


def count_words(blocks: DataFrame) -> DataFrame:
    """Return the ``id``, ``word`` and ``count`` of every distinct token in the training texts."""

    def count_partition(partition: pa.Table) -> pa.Table:
        words = (
            pc.split_pattern(partition["words"].combine_chunks(), " ")
            .flatten()
            .dictionary_encode()
        )
        block_counts = np.concatenate(
            [unpack(packed) for packed in partition["counts"].to_pylist()]
        )
        counts = np.bincount(words.indices.to_numpy(), block_counts).astype(np.int64)
        return pa.table({"word": words.dictionary, "count": counts}).filter(counts > 0)

    counts = (
        blocks.select(inline("parts"))
        .groupBy("part")
        .applyInArrow(count_partition, "word string, count long")
    )
    return with_global_row_number(materialize(counts), [desc("count"), "word"], "id")


def encode_blocks(blocks: DataFrame, vocabulary: DataFrame, n_parts: int) -> DataFrame:
    """Encode each block's tokens as packed vocabulary ``ids``."""

    def lookup_ids(entries: pa.Table, requests: pa.Table) -> pa.Table:
        words = pc.split_pattern(requests["words"].combine_chunks(), " ")
        indices = pc.index_in(words.flatten(), entries["word"]).fill_null(-1).to_numpy()
        ids = np.append(entries["id"].to_numpy(), UNKNOWN_TOKEN_ID)[indices]
        packed_ids = pa.array(
            [
                pack(ids[start:end])
                for start, end in pairwise(words.offsets.to_pylist())
            ],
            pa.binary(),
        )
        return pa.table(
            {"asker": requests["block"], "part": requests["part"], "ids": packed_ids}
        )

    def encode_block(block: pa.Table, lookups: pa.Table) -> pa.Table:
        ids = np.concatenate(
            [unpack(packed) for packed in lookups.sort_by("part")["ids"].to_pylist()]
        )
        tokens = pack(ids[unpack(block["codes"][0].as_py())])
        return block.drop_columns("codes").append_column("ids", pa.array([tokens]))

    entries = vocabulary.select(
        "word", "id", pmod(xxhash64("word"), lit(n_parts)).alias("own_part")
    )
    requests = blocks.select("block", inline("parts")).drop("counts").groupBy("part")
    lookups = (
        entries.groupBy("own_part")
        .cogroup(requests)
        .applyInArrow(lookup_ids, "asker long, part long, ids binary")
    )
    cogrouped = blocks.drop("parts").groupBy("block").cogroup(lookups.groupBy("asker"))
    return cogrouped.applyInArrow(
        encode_block, f"{_TEXT_FIELDS}, block long, ids binary"
    )


def _iter_blocks(
    block_bytes: int, n_parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch["text"], block_bytes):
            yield _build_block(batch[rows], n_parts)


def _build_block(texts: pa.RecordBatch, n_parts: int) -> pa.RecordBatch:
    """Build the row for one block. Its ``codes`` index into the concatenated words of its ``parts``."""
    tokens = index_tokens(*split_words(texts["text"]))
    words = pa.concat_arrays(
        [tokens.vocabulary, pa.array([END_TOKEN], tokens.vocabulary.type)]
    )
    codes = np.insert(tokens.codes, tokens.bounds[1:], len(words) - 1)
    offsets = tokens.bounds + np.arange(len(texts) + 1)
    counts = np.bincount(
        codes[texts["learnt"].to_numpy(zero_copy_only=False)[parent_indices(offsets)]],
        minlength=len(words),
    )

    part_ids = hash_words(words).view(np.int64) % n_parts
    order = stable_argsort(part_ids)
    part_offsets = run_offsets(part_ids[order])
    parts = to_struct_array(
        part=part_ids[order[part_offsets[:-1]]],
        words=pc.binary_join(to_list_array(words.take(order), part_offsets), " "),
        counts=pa.array(
            [pack(counts[order[start:end]]) for start, end in pairwise(part_offsets)]
        ),
    )
    lists = {
        "doc_ids": texts["doc_id"],
        "learnt": texts["learnt"],
        "lengths": np.diff(offsets),
        "parts": parts,
    }
    row = {
        name: to_list_array(values, np.array([0, len(values)]))
        for name, values in lists.items()
    }
    return pa.record_batch(row | {"codes": [pack(stable_argsort(order)[codes])]})
