"""Current party contacts (SCD Type 1) and the change history that snapshots lose (SCD Type 2)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailmart.datasets.dataset import Dataset
from retailmart.functions.text import all_non_empty
from retailmart.operators.grouping import aggregate_texts, is_skewed
from retailmart.operators.latest import greatest_per_key
from retailmart.operators.ordered import Following, Preceding, RunningSum, scan
from retailmart.sinks.partitioned import PartitionedTable, by_hash, within_tenant
from retailmart.sources.schemas import PARTY_KEYS, get_table_schema
from retailmart.sources.tables import Source, Tables

TRACKED_COLUMNS = ["rclis", "contavens", "endes", "inativas"]


class ContactTable:
    """A persisted table of each party's latest version, built from conformed ``parties`` rows.

    ``action`` is a row's status since the initial load: ``kept``, ``updated`` or ``inserted``.
    Party codes are hashed into ``partitions`` partitions per tenant.
    """

    def __init__(self, spark: SparkSession, path: str, partitions: int = 16) -> None:
        source_schema = get_table_schema("parties")
        schema = StructType(
            [source_schema[name] for name in (*PARTY_KEYS, *TRACKED_COLUMNS, "dtalts")]
        )
        partitioning = within_tenant(by_hash(["iclis"], partitions))
        self._table = PartitionedTable(
            spark, path, schema.add("action", "string"), partitioning
        )

    def read(self) -> DataFrame:
        """Return one row per tenant and party code."""
        return self._table.read()

    def is_loaded(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._table.last_commit().number > 0

    def load(self, parties: DataFrame) -> None:
        """Create the table from an initial load of ``parties``."""
        if self.is_loaded():
            raise FileExistsError(
                f"{self._table.path} is loaded already; merge into it instead"
            )
        self._table.merge(
            _select_versions(parties).withColumn("action", F.lit("kept")),
            PARTY_KEYS,
            _get_latest_versions,
        )

    def merge(self, changes: DataFrame) -> None:
        """Upsert ``changes``. An older version never replaces a newer one; nothing is deleted."""
        self._table.merge(_select_versions(changes), PARTY_KEYS, _get_latest_versions)


def _select_versions(parties: DataFrame) -> DataFrame:
    return parties.where(all_non_empty("iclis")).select(
        *PARTY_KEYS, *TRACKED_COLUMNS, "dtalts"
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each party's latest version. Stored rows have an ``action``; incoming rows do not."""
    stored_action = F.max("action")
    is_changed = F.bool_or(F.col("action").isNull())
    action = F.when((stored_action == "kept") & is_changed, "updated").otherwise(
        stored_action
    )
    return aggregate_texts(
        versions,
        PARTY_KEYS,
        F.max(F.struct("dtalts", *TRACKED_COLUMNS)).alias("newest"),
        F.coalesce(action, F.lit("inserted")).alias("action"),
    ).select(*PARTY_KEYS, "newest.*", "action")


def extract_party_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite every tenant's history table and return the new rows."""
    return PARTY_HISTORY.extract(spark, source, output)


def build_party_history(tables: Tables) -> DataFrame:
    """Build one row per change to a party's tracked columns, valid until the next change."""
    parties = _select_versions(tables["parties"])
    scan_history = partial(
        scan, by=PARTY_KEYS, order=["dtalts"], crowded=is_skewed(parties, PARTY_KEYS)
    )
    versions = greatest_per_key(parties, [*PARTY_KEYS, "dtalts"], TRACKED_COLUMNS)
    tracked_values = F.struct(*TRACKED_COLUMNS)
    with_previous = scan_history(versions, before=Preceding(tracked_values))
    history = scan_history(
        with_previous.where(~F.get("before", 0).eqNullSafe(tracked_values)).drop(
            "before"
        ),
        number=RunningSum(F.lit(1)),
        valid_to=Following(F.col("dtalts")),
    )
    return history.select(
        *PARTY_KEYS,
        F.col("number").cast("int").alias("version_no"),
        *TRACKED_COLUMNS,
        F.col("dtalts").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


PARTY_HISTORY = Dataset("party_history", "parties", build_party_history)
