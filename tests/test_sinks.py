"""Tests for snapshots, delimited files, partitioned tables and temporary storage."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailmart import storage
from retailmart.operators.frames import Iteration, from_records, materialize, transient
from retailmart.sinks.delimited import read_delimited, write_delimited
from retailmart.sinks.partitioned import PartitionedTable, by_month, read_committed
from retailmart.sinks.snapshots import (
    read_snapshots,
    snapshot_path,
    count_snapshot_rows,
    list_stored_tenants,
    write_snapshots,
)
from tests.building import multiset, find_data_files, values

SPECIAL_CHARACTER_TENANTS = ["007", "a b+c", "50%", "x/y=z", "[q]*"]
JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)


@pytest.fixture
def days(spark, out):
    schema = StructType.fromDDL("store string, day date, net long")
    return PartitionedTable(spark, out, schema, by_month("day"))


@pytest.fixture
def add(spark, days):
    """Return a function that merges rows into ``days``, summing ``net`` by store and day."""

    def aggregate_net(df):
        return df.groupBy("store", "day").agg(F.sum("net").alias("net"))

    def merge_rows(*rows, **commit_metadata):
        days.merge(
            spark.createDataFrame(list(rows), days.schema),
            ["store", "day"],
            aggregate_net,
            **commit_metadata,
        )

    return merge_rows


def create_amounts_df(spark, *rows):
    return spark.createDataFrame(list(rows), "tenant string, amount int")


def test_refresh_overwrites_only_selected_tenants(spark, out):
    write_snapshots(create_amounts_df(spark, ("A", 1), ("A_2", 2), ("007", 3)), out)
    files_before = find_data_files(snapshot_path(out, "A_2"))
    for _ in range(2):
        write_snapshots(
            create_amounts_df(spark, ("A", 4), ("A_2", 5)), out, ["A", "007", "NEW"]
        )
    assert values(read_snapshots(spark, out)) == multiset(("A", 4), ("A_2", 2))
    assert find_data_files(snapshot_path(out, "A_2")) == files_before
    for empty_tenant in ("007", "NEW"):
        assert spark.read.parquet(snapshot_path(out, empty_tenant)).columns == [
            "amount"
        ]


def test_special_character_tenants_round_trip_and_can_be_cleared(spark, out):
    write_snapshots(
        create_amounts_df(spark, *((name, 1) for name in SPECIAL_CHARACTER_TENANTS)),
        out,
    )
    assert values(read_snapshots(spark, out), "tenant") == multiset(
        *SPECIAL_CHARACTER_TENANTS
    )
    assert count_snapshot_rows(spark, out, SPECIAL_CHARACTER_TENANTS) == dict.fromkeys(
        SPECIAL_CHARACTER_TENANTS, 1
    )
    write_snapshots(create_amounts_df(spark), out, keep=["007"])
    assert values(read_snapshots(spark, out)) == multiset(("007", 1))
    assert sorted(list_stored_tenants(spark, out)) == sorted(SPECIAL_CHARACTER_TENANTS)


def test_failed_write_preserves_previous_snapshot(spark, out):
    write_snapshots(create_amounts_df(spark, ("A", 1)), out)
    failing_df = create_amounts_df(spark, ("A", 1), ("A", 0)).selectExpr(
        "tenant", "int(1 / amount) AS amount"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_snapshots(failing_df, out)
    assert values(read_snapshots(spark, out)) == multiset(("A", 1))


def test_delimited_round_trip_is_lossless(spark, out):
    # Synthetic values that exercise quoting and escaping edge cases.
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        '";"',
        "a;b",
        "\\",
        '\\"',
        "\\N",
        "null",
        "#x",
        " ã\t",
    ]
    texts += ["\n", "a\nb", "a\r\nb", "a\r", '"\n"', "\ufeffx", "\x00", "💍" * 5000]
    schema = "tenant string, first string, last string, day date, time timestamp_ntz"
    temporal_fields = {
        "day": date(1900, 1, 1),
        "time": datetime(2018, 11, 4, 0, 30, 0, 123456),
    }
    records = [
        {"tenant": "007", "first": a, "last": b, **temporal_fields}
        for a in texts
        for b in texts
    ]
    df = from_records(spark, [*records, {"tenant": "B"}], schema)
    write_delimited(df.replace("B", "STALE"), out)
    write_delimited(df, out)
    assert values(read_delimited(spark, out, df.schema)) == values(df)
    assert min(find_data_files(out)).read_bytes().startswith(b"first;last;day;time\n")


def test_merge_rewrites_only_affected_partitions(days, add, out):
    assert days.read().isEmpty()
    unchanged_rows = [("S1", JANUARY, 1), ("S1", FEBRUARY, 2), ("S1", None, 3)]
    add(*unchanged_rows, (None, FEBRUARY, 4))
    january_files = find_data_files(f"{out}/part=202401")
    for _ in range(3):
        add((None, FEBRUARY, 5), ("S2", FEBRUARY, 6))
    expected = multiset(*unchanged_rows, (None, FEBRUARY, 19), ("S2", FEBRUARY, 18))
    assert values(days.read()) == values(read_committed(days.spark, out)) == expected
    assert january_files and find_data_files(f"{out}/part=202401") == january_files


def test_open_reader_is_isolated_from_later_merge(days, add):
    add(("S1", JANUARY, 1))
    pre_merge_df = days.read()
    add(("S1", JANUARY, 1))
    assert values(pre_merge_df, "net") == multiset(1)


@pytest.mark.parametrize("bytes_written", [0, 20])
def test_interrupted_commit_preserves_previous_version(
    days, add, monkeypatch, bytes_written
):
    def interrupted_write(spark, path, content):
        original_write_file(spark, path, content[:bytes_written])
        raise KeyboardInterrupt

    original_write_file = storage.write_file
    for commit_number in (1, 2):
        add(("S1", JANUARY, 1), turn=commit_number)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "write_file", interrupted_write)
        add(("S1", JANUARY, 100), ("S1", FEBRUARY, 100), turn=3)
    assert values(days.read(), "net") == multiset(2)
    assert days.last_commit().notes == {"turn": 2}
    add(("S2", FEBRUARY, 7))
    assert values(days.read(), "net") == multiset(2, 7)


@pytest.mark.parametrize(
    "name", ["", ".", "..", "../other", "a/b", "a*", "{a,b}", "_hidden"]
)
def test_child_path_rejects_unsafe_names(name):
    with pytest.raises(ValueError, match="cannot be the name"):
        storage.child_path("/data", name)


def test_child_path_appends_bucket_to_bare_uri_scheme():
    assert (
        storage.child_path("s3a://", "shop", "sales.parquet")
        == "s3a://shop/sales.parquet"
    )


def test_work_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.work_folder(SimpleNamespace(conf={}, sparkContext=context), "step")
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert storage.work_folder(configured_spark, "step").startswith(
        "hdfs:///shared/retailmart-app/step-"
    )


def test_iteration_and_transient_clean_up_only_their_own_stale_files(spark):
    def input_files_exist(df):
        return all(
            Path(uri.removeprefix("file://")).exists() for uri in df.inputFiles()
        )

    materialized_df = materialize(spark.range(3))
    iteration = Iteration()
    first_df = iteration.advance(materialized_df)
    second_df = iteration.advance(first_df)
    with transient(second_df, spark) as transient_df:
        assert input_files_exist(transient_df)
    assert list(
        map(input_files_exist, (materialized_df, first_df, second_df, transient_df))
    ) == [True, False, True, False]
