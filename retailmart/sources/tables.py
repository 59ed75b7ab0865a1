"""Single access point for the source tables, used by every job."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.operators.frames import materialize
from retailmart.sources.schemas import CODE, COLUMNS, TEXT, get_table_schema
from retailmart.storage import child_path

_CONFORM_EXPRESSIONS = {
    CODE: "upper(rtrim(`{0}`)) AS `{0}`",
    TEXT: "rtrim(`{0}`) AS `{0}`",
}


class Tables:
    """Provides the source tables in raw or conformed form.

    ``read`` returns a raw table by name, so the tables may come from files, databases or
    memory. ``tables["movements"]`` returns the conformed table.
    """

    def __init__(self, spark: SparkSession, read: Callable[[str], DataFrame]) -> None:
        self.spark = spark
        self._read = read
        self._stored: dict[str, DataFrame] = {}
        self._conformed: dict[str, DataFrame] = {}
        self._summaries: dict[Callable[[Tables], DataFrame], DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._conformed:
            self._conformed[table] = conform(self.stored(table), table)
        return self._conformed[table]

    def stored(self, table: str) -> DataFrame:
        """Return a raw table with its original padding and case. Its files are listed only once."""
        if table not in self._stored:
            self._stored[table] = self._read(table)
        return self._stored[table]

    def summary(self, compute: Callable[[Tables], DataFrame]) -> DataFrame:
        """Return a per-tenant summary, materialized once and reused by later tenant subsets."""
        if compute not in self._summaries:
            self._summaries[compute] = materialize(compute(self))
        return self._summaries[compute]

    def code_list(self, kind: str, key: str) -> DataFrame:
        """Return the code list for ``kind``, with its code column renamed to ``key``."""
        codes = self["code_lists"].where(F.col("kind") == kind)
        return codes.drop("kind").withColumnRenamed("codigos", key)

    def only(self, tenants: Collection[str]) -> Tables:
        """Return the tables filtered to the given tenants."""
        return self._filtered(F.col("tenant").isin(list(tenants)))

    def without(self, tenants: Collection[str]) -> Tables:
        """Return the tables with the given tenants excluded."""
        return self._filtered(~F.col("tenant").isin(list(tenants))) if tenants else self

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return the tables with some overridden, e.g. by an incremental batch or a stream."""

        def read(table: str) -> DataFrame:
            return overrides[table] if table in overrides else self.stored(table)

        return Tables(self.spark, read)

    def _filtered(self, condition: Column) -> Tables:
        subset = Tables(self.spark, lambda name: self.stored(name).where(condition))
        subset._summaries = {
            key: df.where(condition) for key, df in [*self._summaries.items()]
        }
        return subset


Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a folder of ``NAME.parquet`` tables, or return ``source`` if it is already open."""
    if isinstance(source, Tables):
        return source

    def read(table: str) -> DataFrame:
        schema = get_table_schema(table)
        return spark.read.schema(schema).parquet(table_path(source, table)).to(schema)

    return Tables(spark, read)


def table_path(folder: str, table: str) -> str:
    """Return the path of a table in a source folder."""
    return child_path(folder, f"{table}.parquet")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Right-trim a table's code and text columns, and upper-case its code columns."""
    column_types = COLUMNS[table]
    return df.selectExpr(
        *(
            _CONFORM_EXPRESSIONS.get(column_types.get(name), "`{0}`").format(name)
            for name in df.columns
        )
    )
