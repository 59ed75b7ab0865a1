"""Jobs that run the corpus operators with production settings on a directory of tables.

Each job returns one compact row per input row or piece: counts, decisions and digests that can be
stored alongside a corpus and compared between runs.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.llm.corpus import read_table, text_or_empty, word_count
from retailmart.llm.embeddings import near_duplicate_vectors
from retailmart.llm.lines import remove_repeated_lines
from retailmart.llm.mixing import Mixture, cyclic_weights, plan_mixture
from retailmart.llm.near_duplicates import cluster_near_duplicates
from retailmart.llm.packing import pack_pieces
from retailmart.llm.passages import remove_repeated_passages
from retailmart.llm.quality import QualityClassifier, fit_quality_classifier
from retailmart.llm.sharding import assign_shards
from retailmart.llm.tokens import token_pieces
from retailmart.llm.workspace import stored

MIN_QUALITY = 0.3
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (1, 2, 3)


def cluster_documents(
    spark: SparkSession, input_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate cluster using five-word shingles."""
    return cluster_near_duplicates(read_table(spark, input_dir, "documents"), threshold)


def cluster_vectors(
    spark: SparkSession, input_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Return each embedding's near-duplicate count and cluster, based on cosine similarity."""
    return near_duplicate_vectors(read_table(spark, input_dir, "embeddings"), threshold)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def standard_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Fit a quality classifier on the text and its recorded length, excluding held-out labels."""
    length_bucket = F.floor(F.log2("n_chars"))
    return fit_quality_classifier(docs, labels.where(~is_held_out()), [length_bucket])


def quality_scores(
    spark: SparkSession, input_dir: str, min_score: float = MIN_QUALITY
) -> DataFrame:
    """Return each document's quality ``score``, ``predicted`` label and ``held_out`` flag."""
    docs = read_table(spark, input_dir, "documents")
    classifier = standard_classifier(docs, read_table(spark, input_dir, "labels"))
    score = classifier.score().alias("score")
    scored_docs = docs.select("doc_id", is_held_out().alias("held_out"), score)
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= min_score).cast("int")
    )


def standard_packing(
    docs: DataFrame, tokenizer_file: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Tokenize and pack ``docs`` into training sequences, returning each piece's position.

    Token ``ids`` are included if ``with_ids`` is set. The tokenizer defaults to ``TOKENIZER_FILE``
    in ``$TOKENIZER_DIR``.
    """
    tokenizer_uri = (
        tokenizer_file
        or f"file://{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_FILE).resolve()}"
    )
    pieces = token_pieces(
        docs, tokenizer_uri, END_OF_DOCUMENT, SEQUENCE_TOKENS, with_ids
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, with a checksum of each piece's token ids."""
    return standard_packing(read_table(spark, input_dir, "documents"), tokenizer_file)


def passage_removals(
    spark: SparkSession, input_dir: str, window_size: int = 50
) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of what is left."""
    deduplicated = remove_repeated_passages(
        read_table(spark, input_dir, "documents"), window_size
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def standard_mixture(docs: DataFrame, size: Column) -> Mixture:
    """Plan a corpus-sized mixture with round-robin source weights 1, 2, 3 and at most 3 epochs."""
    return plan_mixture(docs, size, cyclic_weights(SOURCE_WEIGHTS), max_epochs=3)


def mixture_word_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's word count, source size and target, and sampled words (``taken``)."""
    docs = read_table(spark, input_dir, "documents")
    doc_sizes = stored(docs.select("doc_id", "source", word_count().alias("size")))
    annotated = standard_mixture(doc_sizes, F.col("size")).annotate(doc_sizes)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return annotated.select("doc_id", "size", "source_size", "target", sampled_words)


def shard_manifest(
    spark: SparkSession, input_dir: str, n_shards: int = 40
) -> DataFrame:
    """Return each document's shard, slot, checksum and record size.

    Record size is the text plus 16 bytes of overhead. ``law`` names the sharding strategy, which
    balances row counts. Adding a shard would reassign all rows, so ``grown_shard`` is always null.
    """
    records = read_table(spark, input_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text_or_empty()).cast("long") + 16).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return assign_shards(stored(records), n_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def line_removals(
    spark: SparkSession, input_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's line-deduplicated ``text`` with original and removed line counts."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    n_newlines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    with_line_counts = docs.withColumn(
        "n_lines", F.coalesce(n_newlines + 1, F.lit(0)).cast("long")
    )
    return remove_repeated_lines(with_line_counts, threshold).select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        "text",
    )
