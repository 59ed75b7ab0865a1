"""The command line. It exits with 0 if all went well, 1 if any step failed, 2 if it refused."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.catalog import REPORTS, STREAMS
from retailmart.datasets.dataset import Dataset
from retailmart.datasets.standard import standard_datasets
from retailmart.maintenance.parties import ContactTable
from retailmart.maintenance.sales import SalesStore
from retailmart.monitoring.runs import run_history, get_run_status
from retailmart.operators.frames import discard_intermediates, from_records
from retailmart.operators.latest import greatest_per_key
from retailmart.plans.backfill import backfill, periods_between
from retailmart.plans.delivery import extract_and_publish, extract_tenant_to_bucket
from retailmart.plans.queries import query_datasets
from retailmart.plans.resume import resume_run
from retailmart.plans.runs import run_all_tenants
from retailmart.plans.sending import extract_and_send, retry_failed_sends
from retailmart.publishing.buckets import download_matching, publish_buckets
from retailmart.publishing.manifest import write_manifest
from retailmart.publishing.objects import Layout
from retailmart.publishing.payloads import webhook_sender
from retailmart.publishing.transfer import PublishingError
from retailmart.publishing.tree import DATA_KIND, publish_tree
from retailmart.session import build_session
from retailmart.sinks.ledger import ScopeError, UnknownRunError
from retailmart.sources.database import Connection, land_tables
from retailmart.sources.origins import ORIGINS
from retailmart.sources.tables import open_tables
from retailmart.sources.tenants import (
    TenantError,
    read_tenant_config,
    write_tenant_config,
)
from retailmart.storage import child_path, report_path

Command = Callable[[SparkSession, argparse.Namespace], int]

_MAX_DISPLAY_ROWS = 200


class UsageError(ValueError):
    """The arguments do not fit the job."""


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    given = _parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("retailmart").setLevel(logging.INFO)
    try:
        return given.command(SparkSession.getActiveSession() or build_session(), given)
    except (
        UsageError,
        TenantError,
        UnknownRunError,
        ScopeError,
        FileNotFoundError,
    ) as refusal:
        print(f"retailmart: {refusal}", file=sys.stderr)
        return 2
    except PublishingError as failure:
        print(f"retailmart: {failure}", file=sys.stderr)
        return 1
    finally:
        discard_intermediates()


def _configure(spark: SparkSession, given: argparse.Namespace) -> int:
    """Store the list of tenants in a source folder."""
    entries = (entry.partition("=") for entry in given.tenants)
    write_tenant_config(
        spark, given.source, {tenant: bucket or None for tenant, _, bucket in entries}
    )
    return 0


def _land(spark: SparkSession, given: argparse.Namespace) -> int:
    """Copy the tenants' databases into the source folder."""
    connection = Connection(given.url, given.table_name, _read_json(given.options))
    tables = given.table or ORIGINS
    steps = land_tables(
        spark, given.source, connection, given.source, tables, given.tenant
    )
    columns = "tenant string, dataset string, status string, row_count bigint"
    return _show_outcomes(
        from_records(spark, (step.as_record() for step in steps), columns)
    )


def _run(spark: SparkSession, given: argparse.Namespace) -> int:
    """Refresh the datasets of all or some tenants, and publish them if asked."""
    folders = (given.source, given.output)
    if given.resume:
        if given.tenant or given.dataset or given.queries or given.param:
            raise UsageError(
                "A resumed run keeps the tenants and datasets that it started with"
            )
        return _show_outcomes(resume_run(spark, *folders, given.resume))
    scope = {"datasets": _load_datasets(spark, given), "tenants": given.tenant}
    if given.publish_to:
        target = (given.publish_to, given.kind)
        return _show_outcomes(extract_and_publish(spark, *folders, *target, **scope))
    return _show_outcomes(run_all_tenants(spark, *folders, **scope))


def _deliver(spark: SparkSession, given: argparse.Namespace) -> int:
    """Build one tenant's datasets straight into its bucket."""
    target = (given.tenant, given.buckets, given.bucket)
    datasets = _load_datasets(spark, given)
    report = extract_tenant_to_bucket(
        spark, given.source, *target, given.output, datasets
    )
    return _show_outcomes(report)


def _publish(spark: SparkSession, given: argparse.Namespace) -> int:
    """Publish existing snapshots to the folder tree."""
    target = (given.destination, given.kind)
    report = publish_tree(
        spark, given.output, *target, given.output, layout=given.layout
    )
    return _show_outcomes(report.drop("quantity"))


def _upload(spark: SparkSession, given: argparse.Namespace) -> int:
    """Upload existing snapshots to the tenants' buckets."""
    target = (given.buckets, given.tenant, given.bucket)
    report = publish_buckets(
        spark, given.source, given.output, *target, given.output, given.layout
    )
    return _show_outcomes(report.withColumnRenamed("action", "status"))


def _download(spark: SparkSession, given: argparse.Namespace) -> int:
    """Fetch objects from the tenants' buckets to OUTPUT/downloads, checking that each loads."""
    roster = read_tenant_config(open_tables(spark, given.source))
    chosen = roster.select(given.tenant)
    buckets = {
        tenant: child_path(given.buckets, roster.buckets[tenant]) for tenant in chosen
    }
    target = child_path(given.output, "downloads")
    report = download_matching(
        spark, buckets, given.pattern, None, target, output=given.output
    )
    return _show_outcomes(report.drop("net"))


def _send(spark: SparkSession, given: argparse.Namespace) -> int:
    """Refresh datasets and post each to a webhook, under its own name and with its descriptor."""
    options = _read_json(given.options)
    login = (options["user"], options["password"]) if "user" in options else None
    sender = webhook_sender(given.url, login)
    if given.again:
        report = retry_failed_sends(spark, given.output, given.again, sender)
    else:
        scope = (_load_datasets(spark, given), given.tenant, options.get("fields"))
        report = extract_and_send(spark, given.source, sender, given.output, *scope)
    facts = ["attempt", "status", "rows_count", "file_size"]
    return _show_outcomes(
        greatest_per_key(report, ["run_id", "tenant", "filename"], facts)
    )


def _backfill(spark: SparkSession, given: argparse.Namespace) -> int:
    """Run query files period by period, with :first_day and :last_day bound to each period."""
    if given.months < 1 or given.first_day > given.last_day:
        raise UsageError("The days and months give no period")
    periods = periods_between(given.first_day, given.last_day, given.months)
    scope = (periods, given.output, _parse_parameters(given.param), given.tenant)
    return _show_outcomes(backfill(spark, given.source, given.queries, *scope))


def _manifest(spark: SparkSession, given: argparse.Namespace) -> int:
    """List the snapshot files in OUTPUT/reports/manifest, and show their totals."""
    _show(write_manifest(spark, given.output, given.output))
    return 0


def _merge_contacts(spark: SparkSession, given: argparse.Namespace) -> int:
    """Bring the table of current contacts up to date with the parties in a source folder."""
    contacts = ContactTable(spark, child_path(given.output, "contacts"))
    update = contacts.merge if contacts.is_loaded() else contacts.load
    update(open_tables(spark, given.source)["parties"])
    return 0


def _refresh_sales(spark: SparkSession, given: argparse.Namespace) -> int:
    """Apply the newly posted movements to the incremental sales dataset."""
    tables = open_tables(spark, given.source)
    store = SalesStore(spark, tables, child_path(given.output, "incremental_sales"))
    store.apply(tables.stored("movements"))
    failed = store.failed_tenants()
    for tenant, mark in sorted(store.applied_through().items()):
        print(f"Applied through {mark} for {tenant}")
    print(f"Failed: {', '.join(failed) or 'none'}")
    return 1 if failed else 0


def _status(spark: SparkSession, given: argparse.Namespace) -> int:
    """Show the newest runs, or one run with its totals and failed steps."""
    if given.run_id:
        print(
            json.dumps(
                get_run_status(spark, given.output, given.run_id).asDict(), default=str
            )
        )
    else:
        run_history(spark, given.output).orderBy("place").show(
            _MAX_DISPLAY_ROWS, truncate=False
        )
    return 0


def _report(spark: SparkSession, given: argparse.Namespace) -> int:
    """Run a report, check or model, and store its result as OUTPUT/reports/NAME."""
    job = REPORTS[given.name]
    implied = {"output": given.output, "today": given.today, "start": given.today}
    result = job(spark, given.source, **_build_job_kwargs(job, implied, given.set))
    result.write.mode("overwrite").parquet(report_path(given.output, given.name))
    return 0


def _stream(spark: SparkSession, given: argparse.Namespace) -> int:
    """Process the files waiting in an inbox, or keep following it."""
    job = STREAMS[given.name]
    stream = job(
        spark,
        given.source,
        given.inbox,
        given.output,
        **_build_job_kwargs(job, {}, given.set),
    )
    if given.follow:
        stream.follow(given.follow).awaitTermination()
    else:
        stream.catch_up()
    return 0


def _load_datasets(spark: SparkSession, given: argparse.Namespace) -> list[Dataset]:
    """The standard datasets and those of the query files; a file replaces its namesake."""
    extra = (
        query_datasets(spark, given.queries, _parse_parameters(given.param))
        if given.queries
        else []
    )
    available = {
        dataset.name: dataset for dataset in standard_datasets(given.today) + extra
    }
    unknown = sorted(set(given.dataset or ()) - set(available))
    if unknown:
        raise UsageError(
            f"No dataset {', '.join(unknown)}. Available: {', '.join(available)}"
        )
    return [available[name] for name in dict.fromkeys(given.dataset or available)]


def _parse_parameters(assignments: list[str]) -> dict:
    """Each NAME=VALUE as a date or a JSON value if it is one, and as text otherwise."""

    def typed(text: str) -> object:
        with suppress(ValueError):
            return json.loads(text, parse_float=Decimal)
        with suppress(ValueError):
            return date.fromisoformat(text)
        return text

    return {
        name: typed(text)
        for name, _, text in (one.partition("=") for one in assignments)
    }


def _build_job_kwargs(job: Callable, implied: dict, assignments: list[str]) -> dict:
    """The ``implied`` values that ``job`` takes, and each NAME=VALUE typed like its default."""
    parameters = inspect.signature(job).parameters.values()
    defaults = {
        one.name: one.default for one in parameters if one.default is not one.empty
    }
    keywords = {name: value for name, value in implied.items() if name in defaults}
    readers = {date: date.fromisoformat, int: int, float: float, type(None): str}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        try:
            keywords[name] = readers[type(defaults[name])](text)
        except (KeyError, ValueError):
            known = ", ".join(defaults) or "none"
            raise UsageError(
                f"Cannot set {name} to {text!r}. Parameters: {known}"
            ) from None
    return keywords


def _read_json(path: str | None) -> dict:
    """Logins come in a file, so that they show neither in the process list nor in the history."""
    return json.loads(Path(path).read_text("utf-8")) if path else {}


def _show(report: DataFrame) -> None:
    report.orderBy(*report.columns).show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_outcomes(report: DataFrame) -> int:
    _show(report)
    return (
        0 if report.where(F.col("status").isin("failed", "not_built")).isEmpty() else 1
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="retailmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *positional: str) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for argument in positional:
            sub.add_argument(argument)
        return sub

    configure = add(_configure, "source")
    configure.add_argument("tenants", nargs="+", metavar="TENANT[=BUCKET]")

    land = add(_land, "source")
    land.add_argument("url", help="JDBC URL; {tenant} stands for each tenant's name")
    land.add_argument(
        "--options", metavar="FILE", help="JSON of JDBC options, such as the login"
    )
    land.add_argument(
        "--table-name", default="{table}", help="may hold {tenant} and {table}"
    )
    land.add_argument("--table", action="append", choices=ORIGINS, help="default: all")

    run = add(_run, "source", "output")
    ending = run.add_mutually_exclusive_group()
    ending.add_argument("--publish-to", metavar="DESTINATION")
    ending.add_argument("--resume", metavar="RUN_ID", help="finish a run that stopped")

    deliver = add(_deliver, "source", "output", "buckets", "tenant")
    publish = add(_publish, "output", "destination")
    upload = add(_upload, "source", "output", "buckets")
    upload.add_argument("--tenant", help="default: all")
    download = add(_download, "source", "output", "buckets")
    download.add_argument(
        "--pattern", default="*.parquet", help="glob on the objects' names"
    )
    send = add(_send, "source", "output")
    send.add_argument("url", help="{tenant} stands for each tenant's name")
    send.add_argument(
        "--options", metavar="FILE", help="JSON with user, password and fields"
    )
    send.add_argument(
        "--again", metavar="RUN_ID", help="resend what a run did not get through"
    )
    history = add(_backfill, "source", "output", "queries")
    for day in ("first_day", "last_day"):
        history.add_argument(day, type=date.fromisoformat)
    history.add_argument("--months", type=int, default=1, help="length of a period")
    add(_manifest, "output")
    add(_merge_contacts, "source", "output")
    add(_refresh_sales, "source", "output")
    add(_status, "output").add_argument("run_id", nargs="?")

    report = add(_report, "source", "output")
    report.add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    stream = add(_stream, "source", "inbox", "output")
    stream.add_argument(
        "name", choices=STREAMS, metavar="NAME", help=", ".join(STREAMS)
    )
    stream.add_argument("--follow", metavar="INTERVAL", help="for instance '1 minute'")

    for sub in (land, run, download, send, history):
        sub.add_argument("--tenant", action="append", help="default: all")
    for sub in (run, deliver, send):
        sub.add_argument("--dataset", action="append", help="default: all")
        sub.add_argument(
            "--queries", metavar="FOLDER", help="each .sql file adds a dataset"
        )
    for sub in (run, deliver, send, history):
        sub.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    for sub in (publish, upload):
        sub.add_argument(
            "--by-tenant",
            dest="layout",
            action="store_const",
            const=Layout.BY_TENANT,
            default=Layout.BY_DATASET,
            help="the snapshots lie as TENANT/DATASET.parquet, not as a run writes them",
        )
    for sub in (run, deliver, send, report):
        sub.add_argument("--today", type=date.fromisoformat, default=date.today())
    for sub in (run, publish):
        sub.add_argument(
            "--kind", default=DATA_KIND, help="folder within each tenant's tree"
        )
    for sub in (deliver, upload):
        sub.add_argument("--bucket", help="in place of the tenant's configured bucket")
    for sub in (report, stream):
        sub.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    return parser
