"""Validation of raw movement lines before extraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.datasets.sales import has_oversized_amount
from retailmart.functions.amounts import CENT
from retailmart.functions.text import normalize_code, blank_as_null
from retailmart.operators.joins import broadcast_if_small
from retailmart.sources.drift import require_declared_schema
from retailmart.sources.tables import Source, Tables, conform, open_tables
from retailmart.storage import child_path, work_folder


class RowCountMismatchError(RuntimeError):
    """The clean and quarantined row counts do not add up to the input row count."""


def validate_movements(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Split movements into clean and quarantine tables, and return the quarantined lines.

    Both tables contain complete, unmodified source rows. They are written in a single pass as the
    ``verdict=clean`` and ``verdict=quarantine`` partitions of ``checked_movements`` in the output
    folder.
    """
    require_declared_schema(spark, source, "movements")
    tables = open_tables(spark, source)
    output_path = child_path(
        output or work_folder(spark, "output"), "checked_movements"
    )
    verdict = F.when(F.size("reasons") == 0, "clean").otherwise("quarantine")
    validated_df = with_failure_reasons(tables).withColumn("verdict", verdict)
    writer = validated_df.write.partitionBy("verdict").option(
        "partitionOverwriteMode", "static"
    )
    writer.mode("overwrite").parquet(output_path)

    written_df = spark.read.schema(validated_df.schema).parquet(output_path)
    written_count = written_df.count()
    input_count = tables.stored("movements").count()
    if written_count != input_count:
        raise RowCountMismatchError(
            f"{output_path} holds {written_count} rows, but the input has {input_count}"
        )
    quarantined_df = conform(
        written_df.where(F.col("verdict") == "quarantine"), "movements"
    )
    return quarantined_df.select(
        "tenant", "empdopnums", "cpros", "posted_at", "totas", "reasons"
    )


def with_failure_reasons(tables: Tables) -> DataFrame:
    """Return all movements with a ``reasons`` column listing the failed validation rules."""
    movements = tables.stored("movements")
    groups = (
        tables.code_list("major_group", "group").select("tenant", "group").distinct()
    )
    known_groups = broadcast_if_small(groups.withColumn("known_group", F.lit(True)))
    reasons = F.array(
        *(
            F.when(is_violated, name)
            for name, is_violated in _build_validation_rules().items()
        )
    )
    return (
        movements.withColumn("group", normalize_code("ggrus"))
        .join(known_groups, ["tenant", "group"], "left")
        .select(*movements.columns, F.array_compact(reasons).alias("reasons"))
    )


def _build_validation_rules() -> dict[str, Column]:
    return {
        "no_time": F.col("datas").isNull(),
        "no_type": F.col("tipoops").isNull(),
        "no_product": blank_as_null(normalize_code("cpros")).isNull(),
        "unknown_group": F.col("known_group").isNull(),
        "overflow": has_oversized_amount(),
        "unbalanced": F.abs(F.col("totbrts") - F.col("valrats") - F.col("totas"))
        > CENT,
    }
