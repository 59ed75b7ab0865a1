"""Tokenise documents and split them into chunks ("pieces") that fit a training sequence."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from retailmart.llm.arrays import (
    Batches,
    RaggedArray,
    byte_sizes,
    chunk_ranges,
    ragged_ranges,
    slice_batches,
)
from retailmart.llm.corpus import text_or_empty
from retailmart.operators.joins import estimated_bytes
from retailmart.storage import read_file

_SLICE_BYTES = 4 * 1024 * 1024
_ENCODED_BYTES = 8 * 1024
_REMEMBERED_WORDS = 1_500_000
# A task must process this much stored text before most word lookups are cache hits.
_TASK_BYTES = 128 * 1024 * 1024


class _WordCache:
    """Caches token ids per distinct word, provided the tokenizer drops whitespace between words."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids = self._encode(pa.array([" a\tb\n\nc. \v\f\r, d "]))
        per_word_ids = self._encode(pa.array(["a", "b", "c.", ",", "d"]))
        self._by_word = np.array_equal(full_text_ids.values, per_word_ids.values)
        self._words = pa.array([], pa.string())
        self._ids = RaggedArray(np.zeros(0, np.int32), np.zeros(1, np.int64))

    def ids_of(self, texts: pa.Array) -> RaggedArray:
        if not self._by_word:
            return self._encode(texts)
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        ids = self._ids.take(cache_indices).take(words.indices.to_numpy())
        return RaggedArray(ids.values, ids.offsets[word_lists.offsets.to_numpy()])

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, adding any that are missing."""
        if len(self._words) > _REMEMBERED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            num_retained = _REMEMBERED_WORDS // 2
            self._words, self._ids = self._words[:num_retained], self._ids.take(
                np.arange(num_retained)
            )
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        ids = self._encode(words.take(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = RaggedArray(
            np.append(self._ids.values, ids.values),
            np.append(self._ids.offsets, self._ids.offsets[-1] + ids.offsets[1:]),
        )
        return cache_indices

    def _encode(self, texts: pa.Array) -> RaggedArray:
        ids, lengths = [], np.zeros(len(texts), np.int64)
        for start, stop in chunk_ranges(byte_sizes(texts), _ENCODED_BYTES):
            encoding = self._tokenizer.encode(
                texts[start:stop].to_pylist(),
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids += encoding.ids
            text_indices = np.array(encoding.word_ids, np.int64)
            lengths[start:stop] = np.bincount(text_indices, minlength=stop - start)
        return RaggedArray.of_lengths(np.array(ids, np.int32), lengths)


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_length: int,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise each text, append ``eos_id`` and split it into pieces of up to ``max_length`` tokens.

    ``tokenizer_file`` is a ``tokenizers`` JSON file; executors do not need access to it. Each piece
    has ``doc_id``, ``start``, ``length``, ``ids_crc32`` (the checksum of its ids as little-endian
    32-bit integers), its document's ``doc_tokens`` and, if ``with_ids`` is set, the token ``ids``.

    Null or empty text produces only the EOS token, and long text is never truncated. Every row is
    tokenised, including duplicates and rows with a null id. Other columns are ignored, regardless
    of name. Empty input returns an empty result.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        read_file(spark, tokenizer_file).decode()
    )
    text = F.make_valid_utf8(text_or_empty())
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    schema = StructType.fromDDL(
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
        + (", ids array<int>" if with_ids else "")
    )

    def tokenise(batches: Batches) -> Batches:
        cache = _WordCache(tokenizer_json.value)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            ids = cache.ids_of(batch["text"])
            values = np.insert(ids.values, ids.offsets[1:], eos_id)
            ids_with_eos = RaggedArray.of_lengths(values, ids.lengths + 1)
            yield _split_into_pieces(batch["doc_id"], ids_with_eos, max_length).select(
                schema.names
            )

    return texts.coalesce(_max_task_count(docs)).mapInArrow(tokenise, schema)


def _max_task_count(docs: DataFrame) -> int:
    """Return the maximum useful task count: one per core, or more if each gets enough text."""
    tasks_by_size = min(estimated_bytes(docs) // _TASK_BYTES, 2**31 - 1)
    return max(docs.sparkSession.sparkContext.defaultParallelism, tasks_by_size)


def _split_into_pieces(
    doc_ids: pa.Array, ids: RaggedArray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-ids.lengths // max_length)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    starts = (
        max_length * ragged_ranges(np.zeros_like(piece_counts), piece_counts).values
    )
    doc_lengths = ids.lengths[doc_indices]
    pieces = RaggedArray.of_lengths(
        ids.values.astype("<i4"), np.minimum(doc_lengths - starts, max_length)
    )
    checksums = [zlib.crc32(pieces.row(i)) for i in range(len(doc_indices))]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": pieces.lengths,
            "ids_crc32": pa.array(checksums, pa.int64()),
            "doc_tokens": doc_lengths,
            "ids": pieces.as_lists(),
        }
    )
