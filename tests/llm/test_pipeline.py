"""Integration tests for the corpus pipeline, running each stage on the previous stage's output."""

import os
import random
from collections import Counter
from pathlib import Path

from tokenizers import Tokenizer

import corpus_pipeline
from retailmart.llm.jobs import END_OF_DOCUMENT, TOKENIZER_FILE
from retailmart.llm.packing import build_sequences
from retailmart.operators.frames import materialize
from tests.building import multiset, values
from tests.llm.corpora import with_conflicting_columns, make_documents, random_text


def write_labels(spark, data_dir, label_rows):
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    labels.write.parquet(f"{data_dir}/labels.parquet")


def test_each_stage_handles_injected_rows_and_edge_cases(spark, out):
    rng = random.Random(1)
    clean_texts = {
        n: f"{random_text(rng, 40)}\n{random_text(rng, 40)}" for n in range(30)
    }
    injected_texts = {
        **{n: "BUY!! NOW!! " * n for n in range(30, 40)},
        40: clean_texts[0],
        41: clean_texts[1].split("\n")[0] + "\n" + random_text(rng, 40),
        42: clean_texts[2].replace("\n", " "),
        43: None,
        44: "",
        45: random_text(rng, 30_000),
    }
    rows = [
        (n, text, [None, "a", "b"][n % 3])
        for n, text in (clean_texts | injected_texts).items()
    ]
    rows += [rows[5], (None, random_text(rng, 80), "a")]
    write_labels(
        spark, out, [(n, int(n not in range(30, 40))) for n in [*range(5, 38), 43, 45]]
    )

    results = [with_conflicting_columns(make_documents(spark, rows))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, with_conflicting_columns(results[-1]), out))
        )
    _, quality_filtered, line_deduplicated, doc_deduplicated, mixed, packed = results
    assert {tuple(result.columns) for result in results[1:-1]} == {
        corpus_pipeline.DOCUMENT_COLUMNS
    }

    ids = [values(result, "doc_id") for result in results]
    assert ids[0] - ids[1] == multiset(*range(30, 40))
    assert ids[1] - ids[2] == multiset(40)
    unique_line = injected_texts[41].split("\n")[1]
    rewritten = line_deduplicated.exceptAll(quality_filtered)
    assert values(rewritten, "doc_id", "text", "n_chars") == multiset(
        (41, unique_line, len(unique_line))
    )
    assert ids[2] - ids[3] == multiset(42)
    assert set(values(mixed)) <= set(values(doc_deduplicated))
    assert ids[4][1] == 3
    assert Counter(row.doc_id for row in packed.where("start = 0").collect()) == ids[4]


def test_end_to_end_on_sample(spark, small_sample):
    packed = corpus_pipeline.run(spark, small_sample).toPandas()
    assert 100 < packed.doc_id.nunique() < 200
    assert packed.length.sum() == packed[packed.start == 0].doc_tokens.sum()
    assert packed.groupby("sequence_id").length.sum().max() <= 2048


def test_builds_deduplicated_sequences_from_pipeline_output_alone(spark, out):
    # The synthetic documents share a footer, which is removed from all but the first.
    rng = random.Random(2)
    footer, *bodies = (random_text(rng, 40) for _ in range(5))
    texts = [f"{body}\n{footer}" for body in bodies]
    make_documents(spark, enumerate(texts)).write.parquet(f"{out}/documents.parquet")
    write_labels(spark, out, [])

    pieces = []
    for row in build_sequences(corpus_pipeline.run(spark, out), 2048).collect():
        ids = iter(row.ids)
        pieces += [[next(ids) for _ in range(length)] for length in row.piece_lengths]
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    expected_encodings = tokenizer.encode_batch(
        [texts[0], *bodies[1:]], add_special_tokens=False
    )
    assert sorted(pieces) == sorted(
        [*encoding.ids, END_OF_DOCUMENT] for encoding in expected_encodings
    )


def test_empty_input(spark, out):
    make_documents(spark, []).write.parquet(f"{out}/documents.parquet")
    write_labels(spark, out, [])
    assert corpus_pipeline.run(spark, out).collect() == []
