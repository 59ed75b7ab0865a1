"""Column expressions and joins shared by operators on document tables.

A document table has ``doc_id`` and ``text`` columns. Columns added by an operator replace input
columns of the same name, and all other columns pass through.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.operators.joins import broadcast_if_small
from retailmart.storage import child_path


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the table ``{name}.parquet`` from ``source_dir``."""
    return spark.read.parquet(child_path(source_dir, f"{name}.parquet"))


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce("text", F.lit(""))


def text_version_hash() -> Column:
    """Hash the text to distinguish different texts with the same ``doc_id``."""
    return F.xxhash64(text_or_empty())


def secondary_hash(text: Column) -> Column:
    """Return a hash independent of ``xxhash64(text)``. Texts matching on both count as equal."""
    return F.xxhash64(F.lit("second"), text)


def word_count() -> Column:
    """Count the words in the document text, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_key() -> Column:
    """Return a non-null key for ``source`` that sorts by code point, nulls last."""
    return F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("-"))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``version`` and a non-null ``text`` for documents that have an id."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        text_version_hash().alias("version"),
        text_or_empty().alias("text"),
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = "_found"
    while name in existing_names:
        name += "_"
    return name


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, Column],
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``df`` to a materialized lookup table and add columns derived from the match.

    ``on`` maps each join key of ``lookup_df`` to an expression on ``df``. ``build_columns`` receives
    the matching row as a struct, or null if there is none. The columns of ``df`` may have any
    names. A small ``lookup_df`` is broadcast, so ``df`` is not shuffled.
    """
    struct_name = unused_column_name(df)
    lookup_structs = broadcast_if_small(lookup_df).select(
        F.struct("*").alias(struct_name)
    )
    conditions = [value == F.col(struct_name)[key] for key, value in on.items()]
    return (
        df.join(lookup_structs, conditions, "left")
        .withColumns(build_columns(F.col(struct_name)))
        .drop(struct_name)
    )


def flatten_row_struct(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``columns``, replacing fields of the same name."""
    passthrough_fields = [
        name for name in df.schema["row"].dataType.names if name.lower() not in columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_fields),
        *(value.alias(name) for name, value in columns.items()),
    )
