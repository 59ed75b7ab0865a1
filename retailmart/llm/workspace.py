"""Intermediate tables that survive executor loss and are deleted when no longer needed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from retailmart.operators.frames import materialize, transient
from retailmart.session import defaults

# Once a step's result is written to shared storage, its shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# An Arrow batch sent to Python is held in several copies, all outside the executor's heap.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4000000"}


@contextmanager
def _low_resource_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply configs that reduce disk and memory use, unless the session sets them."""
    with defaults(spark, _SHUFFLE_CLEANUP_CONF), defaults(spark, _ARROW_BATCH_CONF):
        yield


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a table that persists until ``discard_intermediates`` is called."""
    with _low_resource_conf(df.sparkSession):
        return materialize(df)


class Workspace(ExitStack):
    """Manages one operator's intermediate tables and deletes them when the ``with`` block exits."""

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as a table in shared storage and return that table."""
        with _low_resource_conf(df.sparkSession):
            return self.enter_context(transient(df, df.sparkSession))
