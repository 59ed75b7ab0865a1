"""Send stored Parquet files, as bytes and metadata, to a receiver such as a webhook.

Senders run in executor tasks and receive one whole file at a time; ``write_snapshots`` limits the
file size. A retried task resends its files, so receivers should use the file name and ``piece``
number as an idempotency key.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.operators.frames import from_records
from retailmart.publishing.exports import FILE_TYPE
from retailmart.publishing.files import (
    Record,
    get_data_file_sizes,
    for_each,
    resolve_filesystem,
    read_chunks,
    read_footer,
    write_chunks,
)
from retailmart.publishing.objects import SUFFIX, Snapshot
from retailmart.sinks.ledger import Ledger, Step
from retailmart.storage import as_uri, exists, report_path, work_folder

# Called with the tenant, the file's bytes and its metadata fields. Raises if the delivery fails.
Sender = Callable[[str, bytes, dict[str, str]], None]

# Destination name recorded in the ledger for deliveries.
RECEIVER = "receiver"


def send_files(
    requests_df: DataFrame,
    sender: Sender,
    extra_fields: Mapping[str, str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Send each requested ``path``, an absolute path or a URI, on behalf of its ``tenant``.

    Returns each file's ``outcome``: ``sent``, ``missing``, ``refused`` (no Parquet extension) or
    ``failed``. Outcomes are materialized under the run ID, so actions on the returned DataFrame do
    not resend files. Per-tenant totals are recorded in the ledger.
    """
    spark = requests_df.sparkSession
    extras = dict(extra_fields or {})
    output = output or work_folder(spark, "output")

    def send_file(request: Record) -> list[Record]:
        path = request["path"]
        if not get_data_file_sizes(path):
            return [{"outcome": "missing"}]
        if not path.lower().endswith(SUFFIX):
            return [{"outcome": "refused"}]
        content = b"".join(read_chunks(path))
        filename = posixpath.basename(resolve_filesystem(path)[1])
        built_in_fields = {
            "filename": filename,
            "file_size": str(len(content)),
            "file_type": FILE_TYPE,
        }
        sender(request["tenant"], content, extras | built_in_fields)
        return [{"outcome": "sent", "payload_bytes": len(content)}]

    outcomes_df = (
        requests_df.select("tenant", "path")
        .distinct()
        .transform(for_each, send_file, "outcome string, payload_bytes bigint")
        .fillna({"outcome": "failed", "payload_bytes": 0})
        .withColumnRenamed("error", "error_text")
    )
    with Ledger(spark, output).job(destination=RECEIVER) as ledger:
        outcomes_path = f"{report_path(output, 'deliveries')}/run_id={ledger.run_id}"
        outcomes_df.write.parquet(outcomes_path)
        outcomes_df = spark.read.schema(outcomes_df.schema).parquet(outcomes_path)
        error_message = F.when(
            F.col("outcome") != "sent", F.concat_ws(": ", "outcome", "path")
        )
        totals = (
            outcomes_df.groupBy("tenant")
            .agg(F.sum("payload_bytes"), F.min(error_message))
            .collect()
        )
        ledger.record(
            [
                Step(
                    "upload", tenant, "files", copied_bytes=sent_bytes, error_text=error
                )
                for tenant, sent_bytes, error in totals
            ]
        )
    return outcomes_df


def send_tables(
    spark: SparkSession,
    snapshots: list[Snapshot],
    filenames: Mapping[str, str],
    sender: Sender,
    extra_fields: Mapping[str, str] | None = None,
) -> list[Step]:
    """Send each snapshot under its dataset's file name, in one job, and return a step for each.

    Each part file is sent separately, with its 1-based index in ``piece`` and the file count in
    ``pieces``. Every payload includes the table-level ``filename``, ``file_size``, ``file_type``,
    ``rows_count`` and ``columns_count``, which extra fields cannot override. A table fails if any
    of its parts fails.
    """
    extras = dict(extra_fields or {})

    def build_part_metadata(table: Record) -> list[Record]:
        sizes = get_data_file_sizes(table["source"])
        if not sizes:
            raise FileNotFoundError(f"{table['source']} holds no data")
        row_counts, columns_per_file = zip(
            *(read_footer(table["source"], name) for name in sizes)
        )
        descriptor = {
            "filename": table["filename"],
            "file_size": str(sum(sizes.values())),
            "file_type": FILE_TYPE,
            "rows_count": str(sum(row_counts)),
            "columns_count": str(len(columns_per_file[0])),
            "pieces": str(len(sizes)),
        }
        return [
            {"name": name, "fields": extras | descriptor | {"piece": str(part_number)}}
            for part_number, name in enumerate(sizes, 1)
        ]

    def send_part(part: Record) -> list[Record]:
        content = b"".join(read_chunks(part["source"], part["name"]))
        sender(part["tenant"], content, dict(part["fields"]))
        return [{"sent_bytes": len(content)}]

    tables = [
        {
            **vars(snapshot),
            "source": as_uri(spark, snapshot.path),
            "filename": filenames[snapshot.dataset],
        }
        for snapshot in snapshots
    ]
    metric_fields = {
        "row_count": "rows_count",
        "col_count": "columns_count",
        "source_bytes": "file_size",
    }
    outcomes_df = (
        from_records(
            spark,
            tables,
            "tenant string, dataset string, source string, filename string",
        )
        .transform(
            for_each, build_part_metadata, "name string, fields map<string, string>"
        )
        .transform(for_each, send_part, "sent_bytes long")
        .groupBy("tenant", "dataset")
        .agg(
            *(
                F.max(F.col("fields")[key].cast("long")).alias(metric)
                for metric, key in metric_fields.items()
            ),
            F.sum("sent_bytes").alias("copied_bytes"),
            F.min("error").alias("error_text"),
        )
    )
    return [Step("upload", **row.asDict()) for row in outcomes_df.collect()]


def make_folder_sender(outbox: str) -> Sender:
    """Return a sender that writes each payload to ``outbox/tenant=TENANT/FILENAME``.

    For multi-part tables, the part number prefixes the file name, as in ``00002.sales.parquet``.
    """

    def store_payload(tenant: str, content: bytes, fields: dict[str, str]) -> None:
        part_prefix = (
            "" if fields.get("pieces", "1") == "1" else fields["piece"].zfill(5) + "."
        )
        name = f"/tenant={quote(tenant, safe='')}/{part_prefix}{fields['filename']}"
        write_chunks(outbox, name, [content])

    return store_payload


def webhook_sender(
    url: str, credentials: tuple[str, str] | None = None, timeout: float = 30.0
) -> Sender:
    """Return a sender that posts each payload as multipart form data.

    ``{tenant}`` in ``url`` is replaced with the tenant name. Requires the ``requests`` package on
    the executors.
    """

    def post_payload(tenant: str, content: bytes, fields: dict[str, str]) -> None:
        import requests

        attachment = {"file": (fields["filename"], content, "application/octet-stream")}
        tenant_url = url.replace("{tenant}", quote(tenant, safe=""))
        response = requests.post(
            tenant_url, fields, files=attachment, auth=credentials, timeout=timeout
        )
        response.raise_for_status()

    return post_payload


def count_received_rows(spark: SparkSession, outbox: str) -> DataFrame:
    """Count the rows in a ``make_folder_sender`` outbox per ``tenant`` and ``filename``."""
    if not exists(spark, outbox):
        return from_records(
            spark, [], "tenant string, filename string, row_count bigint"
        )
    filename = F.regexp_replace("_metadata.file_name", r"^\d{5,}\.", "").alias(
        "filename"
    )
    received_df = spark.read.schema("tenant string").parquet(outbox)
    return received_df.groupBy("tenant", filename).agg(F.count("*").alias("row_count"))


def summarize_deliveries(outcomes_df: DataFrame, outbox: str) -> DataFrame:
    """Return file, byte and received row counts per tenant and outcome.

    Row counts are read from the ``make_folder_sender`` outbox.
    """
    row_counts_df = (
        count_received_rows(outcomes_df.sparkSession, outbox)
        .groupBy("tenant", F.lit("sent").alias("outcome"))
        .agg(F.sum("row_count").alias("row_count"))
    )
    return (
        outcomes_df.groupBy("tenant", "outcome")
        .agg(F.count("*").alias("files"), F.sum("payload_bytes").alias("payload_bytes"))
        .join(row_counts_df, ["tenant", "outcome"], "left")
        .fillna({"row_count": 0})
    )
