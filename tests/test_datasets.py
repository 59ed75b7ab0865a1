"""Tests for each dataset's business rules, using small inputs and hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from retailmart.datasets.dataset import Dataset, ExtractionError
from retailmart.datasets.inventory import extract_inventory
from retailmart.datasets.parties import build_customers, build_sellers
from retailmart.datasets.sales import build_sales, extract_sales
from retailmart.datasets.targets import build_store_targets, extract_seller_targets
from retailmart.datasets.volume import extract_recent_movements, extract_sales_volume
from retailmart.sources.tables import open_tables
from tests.building import multiset, find_data_files, values


def read_stored_column(directory, column):
    """Return a column's values in stored order, reading the Parquet files sorted by path."""
    files = sorted(find_data_files(directory))
    return [
        value
        for file in files
        for value in pq.ParquetFile(file).read()[column].to_pylist()
    ]


def test_sales_filter_by_operation_type_and_reportable_group(tables):
    groups = [
        {"kind": "major_group", "codigos": "MP", "relgers": 2},
        {"kind": "major_group", "codigos": "EMB", "relgers": None},
        {"kind": "major_group", "codigos": "ZZ", "relgers": 1, "tenant": "B"},
    ]
    lines = [
        {"tipoops": operation_type, "ggrus": "pa  "}
        for operation_type in (89, 90, None)
    ]
    lines += [{"ggrus": group} for group in ("MP", "EMB", "ZZ", None)]
    sales_df = build_sales(tables(movements=lines, code_lists=groups))
    assert values(sales_df, "Tipo_operacao", "Grande_Grupo") == multiset(("89", "PA"))


def test_sales_round_amounts_per_line_and_truncate_total_quantity(tables):
    lines = [
        {"qtds": "0.9", "totas": "1.0005", "valdescs": 5, "valrats": 2},
        {"qtds": "0.9", "totas": "1.0005", "valdescs": 7},
        *[{"cpros": "P2", "qtds": "-0.9", "totas": "-1.0005"}] * 2,
    ]
    sales_df = build_sales(tables(movements=lines))
    assert values(
        sales_df, "Qtd", "Total_Liq", "Desconto_validado", "Custo"
    ) == multiset((1, Decimal("2.002"), 3, None), (-1, Decimal("-2.002"), None, None))


def test_same_day_sales_are_grouped_by_timestamp(tables):
    timestamps = ("2024-01-02 09:00", "2024-01-02 10:00", None)
    sales_df = build_sales(
        tables(movements=[{"datas": ts, "iclis": None} for ts in timestamps])
    )
    assert values(sales_df, "ID_Venda") == multiset("-2024-01-02", "-2024-01-02", "-")


def test_duplicate_lookup_keys_multiply_totals_without_join_explosion(tables):
    source = tables(
        movements=[{"vends": "V1", "empdopnums": "OP"}] * 1000,
        companies=[{"cemps": "s1 "}] * 1000,
        parties=[{"iclis": "V1", "rclis": "Ana"}] * 1000
        + [{"iclis": "V1", "rclis": "Anna"}],
        operation_headers=[{"empdopnums": "OP", "codevents": "X"}] * 1000,
        code_lists=[{"kind": "campaign", "codigos": "X", "descs": "Fair"}] * 2,
    )
    assert values(build_sales(source), "Consultora", "Desc_Evento", "Qtd") == multiset(
        ("Ana", "Fair", 2 * 10**12), ("Anna", "Fair", 2 * 10**9)
    )


def test_sales_are_sorted_by_date_descending_across_files(
    spark, tables, out, as_on_a_cluster
):
    start = datetime(2024, 1, 1)
    lines = [{"numes": n, "datas": start + timedelta(hours=5 * n)} for n in range(60)]
    extract_sales(spark, tables(movements=[{"numes": -1, "datas": None}, *lines]), out)
    assert len(find_data_files(f"{out}/sales")) > 1
    assert read_stored_column(f"{out}/sales/tenant=A", "No_Oper") == list(
        range(59, -2, -1)
    )


def test_sales_overflow_fails_tenant_and_preserves_previous_snapshot(
    spark, tables, out
):
    extract_sales(spark, tables(movements=[{}, {"tenant": "B"}]), out)
    previous_files = find_data_files(f"{out}/sales/tenant=A")
    non_sale_line = {"tenant": "B", "tipoops": 95, "totas": 10**7}
    lines = [
        {"custos": "9999999.9995"},
        {"tenant": "B", "totas": "9999999.9994"},
        non_sale_line,
    ]
    result_df = extract_sales(spark, tables(movements=lines), out)
    assert values(result_df, "tenant", "Total_Liq") == multiset(
        ("B", Decimal("9999999.999"))
    )
    assert find_data_files(f"{out}/sales/tenant=A") == previous_files
    failures_df = open_tables(spark, out)["run_log"].where("status = 'failed'")
    assert values(failures_df, "tenant", "dataset") == multiset(("A", "sales"))


def test_inventory_overflow_fails_only_affected_tenant(spark, tables, out):
    int32_overflow_rows = [{"sqtds": 9_999_999}] * 300
    source = tables(stock_balances=[*int32_overflow_rows, {"tenant": "B"}])
    assert values(extract_inventory(spark, source, out), "tenant", "Qtd") == multiset(
        ("B", 1)
    )
    failure = open_tables(spark, out)["run_log"].where("status = 'failed'").first()
    assert failure.tenant == "A"
    assert failure.error_text == "Qtd does not fit its column"


def test_extract_raises_when_all_tenants_fail(spark, tables, out):
    def build(source):
        return source["movements"].select(
            "tenant", F.raise_error("no luck").cast("int").alias("x")
        )

    with pytest.raises(ExtractionError, match="no luck"):
        Dataset("doomed", "movements", build).extract(
            spark, tables(movements=[{}]), out
        )


def test_customers_use_direct_parent_and_calendar_year_age(tables):
    source = tables(
        parties=[
            {"iclis": "C1", "rclis": "One", "contaprinc": "c2 ", "nascs": "2000-12-31"},
            {"iclis": "C2", "rclis": "Two", "contaprinc": "C3", "inativas": 0},
            {"iclis": "C3", "rclis": "Three", "contaprinc": "GONE", "inativas": 1},
        ]
    )
    customers_df = build_customers(source, today=date(2001, 1, 1))
    assert values(
        customers_df, "Nome", "Conta_Principal", "Idade", "Status"
    ) == multiset(
        ("One", "Two", 1, "Inativo"),
        ("Two", "Three", None, "Ativo"),
        ("Three", "Three", None, "Inativo"),
    )


def test_unknown_sellers_get_defaults(tables):
    source = tables(
        movements=[
            {"vends": code, "tipoops": 99} for code in (None, " ", "x0", "V1", "V2")
        ],
        parties=[
            {"iclis": "V1", "rclis": ""},
            {"iclis": "V2", "grupos": "g"},
            {"iclis": "IDLE"},
        ],
    )
    assert values(
        build_sellers(source), "Grupo", "Cod_Funcionario", "Nome"
    ) == multiset(
        ("", "", "Sem Vendedor"),
        ("", "X0", "Sem Vendedor"),
        ("", "V1", ""),
        ("G", "V2", "Sem Vendedor"),
    )


def test_targets_are_deduplicated_by_exact_period(tables):
    quotas = [{"cotas": amount} for amount in ("100.9", "200.9", None)]
    quotas.append({"cotas": "-7.9", "datfins": "2024-03-31 23:59:59"})
    assert values(build_store_targets(tables(quotas=quotas)), "MetasEmp") == multiset(
        200, -7
    )


def test_targets_are_written_sorted_and_fail_on_int32_overflow(spark, tables, out):
    quotas = [
        {"usuars": login, "cotas": "2147483647.99"} for login in ("U2", None, "U1")
    ]
    quotas += [{"tenant": "B", "cotas": 1}, {"tenant": "B", "cotas": "-2147483649"}]
    source = tables(quotas=[{"kind": "seller", **quota} for quota in quotas])
    assert values(extract_seller_targets(spark, source, out), "tenant") == multiset(
        "A", "A", "A"
    )
    assert read_stored_column(f"{out}/seller_targets", "Usuario") == [None, "U1", "U2"]


def test_lookback_window_starts_at_midnight_with_no_upper_bound(spark, tables, out):
    timestamps = ["2024-02-29 23:59:59.999999", "2024-03-01", "2030-01-01", None]
    source = tables(
        movements=[{"numes": n, "datas": ts} for n, ts in enumerate(timestamps)]
    )
    recent_df = extract_recent_movements(
        spark, source, out, today=date(2024, 3, 11), days=10
    )
    assert values(recent_df, "numes") == multiset(1, 2)


def test_sales_volume_is_written_to_forecast_input_path(spark, tables, out):
    volume_df = extract_sales_volume(
        spark, tables(movements=[{"qtds": 3}, {"qtds": -1}]), out
    )
    assert values(volume_df, "quantity", "lines") == multiset((2, 2))
    assert Path(out, "dataset", "sales_volume", "tenant=A").is_dir()


def test_sales_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_sample, capsys
):
    build_sales(open_tables(spark, small_sample).only(["A"])).explain("formatted")
    scan = next(
        node for node in capsys.readouterr().out.split("\n\n") if "movements" in node
    )
    assert "LessThan(tipoops,90)" in scan
    assert "EqualTo(tenant,A)" in scan
    assert "posted_at" not in scan
