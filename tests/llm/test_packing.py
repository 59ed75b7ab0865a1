"""Round-trip tests for tokenisation and sequence packing."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from retailmart.llm import tokens
from retailmart.llm.corpus import read_table
from retailmart.llm.jobs import TOKENIZER_FILE, packed_pieces, standard_packing
from retailmart.llm.packing import build_sequences, pack_pieces
from tests.building import multiset, values
from tests.llm.corpora import with_conflicting_columns, make_documents, random_text


def tokenizer_file(name=TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def ids_of(texts, tokenizer_path):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def validate_sequence_lengths(pieces, capacity):
    """Assert there are no overlaps, gaps or overflows, and return each sequence's token count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_sample_is_packed_losslessly_with_high_utilisation(spark, sample):
    texts = dict(
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    pieces = packed_pieces(spark, sample).collect()
    expected = [
        (doc_id, start, len(chunk), zlib.crc32(np.array(chunk, "<u4")), len(ids))
        for doc_id, ids in zip(texts, ids_of(list(texts.values()), tokenizer_file()))
        for start in range(0, len(ids), 2048)
        for chunk in [ids[start : start + 2048]]
    ]
    assert multiset(*(piece[:5] for piece in pieces)) == multiset(*expected)
    assert np.mean(validate_sequence_lengths(pieces, 2048)) > 0.985 * 2048


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_cases_round_trip_through_sequences(spark, name, monkeypatch):
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 2000)
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 300)
    rng = random.Random(1)
    texts = [None, "", " \n", "It's ΟΔΟΣ e ́é\xa0😀 12\x1c3", "a<|endoftext|>b"]
    texts += [
        random_text(rng, 20_000),
        "x" * 3000,
        *(random_text(rng, n) for n in range(80)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    tokenizer_path = tokenizer_file(name)
    packed = pack_pieces(
        tokens.token_pieces(
            with_conflicting_columns(make_documents(spark, rows)),
            tokenizer_path,
            1,
            100,
        ),
        100,
    )
    sequences = {
        row.sequence_id: row.ids for row in build_sequences(packed, 100).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {100}
    actual = [
        (
            piece.doc_id,
            piece.start,
            *sequences[piece.sequence_id][piece.offset : piece.offset + piece.length],
        )
        for piece in packed.collect()
    ]
    expected = [
        (doc_id, start, *ids[start : start + 100])
        for (doc_id, _), ids in zip(
            rows, ids_of([text or "" for _, text in rows], tokenizer_path)
        )
        for start in range(0, len(ids), 100)
    ]
    assert multiset(*actual) == multiset(*expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_duplicate_and_invalid_lengths(spark):
    lengths = [None, None, 0, -4, 1001, 1000, 999, 1, *[333] * 300]
    pieces = with_conflicting_columns(spark.createDataFrame(zip(lengths), "length int"))
    packed = pack_pieces(pieces, 1000, sizes=334)
    assert values(packed.where("sequence_id IS NULL"), "length", "offset") == multiset(
        *((length, None) for length in lengths[:5])
    )
    assert (
        len(validate_sequence_lengths(packed.where("sequence_id >= 0").collect(), 1000))
        <= 103
    )


def test_empty_input(spark):
    assert standard_packing(make_documents(spark, [])).collect() == []
