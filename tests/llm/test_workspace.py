"""Tests for the Spark configuration used to compute intermediate tables."""

import pyarrow as pa
from pyspark.sql import functions as F

from retailmart.llm.workspace import stored

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def batch_rows(spark):
    """Return the row count of each Arrow batch sent to Python for 100 texts of 100 kB each."""

    def count_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    texts = spark.range(100, numPartitions=1).select(
        F.repeat(F.lit("x"), 100_000).alias("text")
    )
    return [
        row.rows for row in stored(texts.mapInArrow(count_rows, "rows long")).collect()
    ]


def test_arrow_batch_bytes_are_capped_by_default(spark):
    batch_sizes = batch_rows(spark)
    assert sum(batch_sizes) == 100
    assert max(batch_sizes) <= 41
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None


def test_respects_session_batch_size(spark, configure):
    configure({BATCH_BYTES_SETTING: "32m"})
    assert batch_rows(spark) == [100]
    assert spark.conf.get(BATCH_BYTES_SETTING) == "32m"
