"""Per-tenant exports as semicolon-delimited UTF-8 CSV files that round-trip losslessly."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from retailmart.functions.dates import day_of
from retailmart.sinks.snapshots import read_snapshots, write_snapshots
from retailmart.sources.tables import Source, open_tables
from retailmart.storage import child_path, work_folder

# Quotes are doubled as in RFC 4180. Null is an empty field, and the empty string is "".
_CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Cap the file size: multiline CSV is not splittable, so each file is read by a single task.
_ROWS_PER_FILE = 1_000_000


def write_delimited(df: DataFrame, folder: str) -> None:
    """Overwrite every tenant's CSV export in ``folder``."""
    options = {**_CSV_OPTIONS, "maxRecordsPerFile": str(_ROWS_PER_FILE)}
    write_snapshots(df, folder, file_format="csv", options=options)


def read_delimited(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read all tenants' exports in ``folder``, failing on malformed rows or a header mismatch."""
    options = {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
        # Spark parses empty fields as null, along with any value equal to this one, even if quoted.
        "nullValue": uuid4().hex,
    }
    return read_snapshots(spark, folder, schema, "csv", options)


def export_contacts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export every party's contact details per tenant, then read back and return the export."""
    output_path = child_path(output or work_folder(spark, "output"), "contacts.csv")
    contacts = open_tables(spark, source)["parties"].select(
        "tenant",
        "iclis",
        "rclis",
        "emails",
        "endes",
        "compls",
        "cidas",
        day_of("nascs").alias("nascs"),
        "inativas",
    )
    write_delimited(contacts, output_path)
    return read_delimited(spark, output_path, contacts.schema)
