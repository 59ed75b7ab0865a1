"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the source table directory.
All stages but the last return the ``documents`` schema. ``run`` materializes each stage's output as
Parquet in the shared directory, so losing an executor does not recompute earlier stages.

Every stage accepts nulls in any column, processes texts of any length without truncation, drops
extra columns regardless of name, and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.llm.corpus import read_table, word_count
from retailmart.llm.jobs import (
    MIN_QUALITY,
    standard_classifier,
    standard_mixture,
    standard_packing,
)
from retailmart.llm.lines import remove_repeated_lines
from retailmart.llm.near_duplicates import (
    cluster_near_duplicates,
    remove_near_duplicates,
)
from retailmart.operators.frames import Iteration, discard_intermediates
from retailmart.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table in ``sf_dir``.

    Null text is scored as empty text, and duplicate rows get the same result. If there are no
    labels, all rows are kept.
    """
    classifier = standard_classifier(docs, read_table(spark, sf_dir, "labels"))
    return classifier.accepted(docs.select(*DOCUMENT_COLUMNS), MIN_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one line per near-duplicate group and recompute ``n_chars`` for modified documents.

    Documents left blank by deduplication are dropped. Those that were already null or blank, or
    have no id, pass through unchanged. Duplicate rows produce identical output.
    """
    deduped_df = remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = F.size("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = deduped_df.where(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingle similarity >= 0.8).

    Documents with no words or no id are always kept. Rows that share an id are kept or dropped
    together.
    """
    return remove_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), cluster_near_duplicates(docs)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows (up to 3x) so each source's share of words matches its weight.

    Null is treated as a separate source. Sources with no words are excluded.
    """
    return standard_mixture(docs, word_count()).sample(docs.select(*DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and assign each chunk a position in a sequence.

    Chunks include their token ``ids`` because the source text is not retained. Null or empty text
    yields only the end-of-document token.
    """
    return standard_packing(docs, with_ids=True)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    iteration = Iteration()
    for _, stage in STAGES:
        docs = iteration.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a source folder, and write the packed pieces to a new folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output")
    args = parser.parse_args()
    try:
        run(build_session(), args.source).write.parquet(args.output)
    finally:
        discard_intermediates()


if __name__ == "__main__":
    main()
