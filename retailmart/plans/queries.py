"""Datasets and reports defined as Spark SQL queries over the conformed source tables."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.datasets.dataset import Dataset
from retailmart.operators.frames import union_all
from retailmart.plans.runs import run_all_tenants
from retailmart.settings import FIRST_NON_SALE_TYPE
from retailmart.sources.schemas import COLUMNS
from retailmart.sources.tables import Source, Tables, open_tables
from retailmart.sources.tenants import read_tenant_config
from retailmart.storage import Entry, list_folder, read_file

_SUFFIX = ".sql"
_TRAILING_SEMICOLON = re.compile(r";(?:\s|--[^\n]*\n)*\Z")
_LONE_SURROGATE = re.compile(r"[\udc80-\udcff]")

OPERATION_TOTALS_SQL = """
SELECT tenant, emps, dopes,
       count(*) AS lines,
       CAST(coalesce(sum(totas), 0) AS DECIMAL(38, 4)) AS net
FROM movements
WHERE datas >= CAST(:first_day AS TIMESTAMP_NTZ)
  AND datas < CAST(date_add(:last_day, 1) AS TIMESTAMP_NTZ)
  AND tipoops < :type_limit
  AND NOT array_contains(CAST(:left_out AS ARRAY<STRING>), dopes)
GROUP BY tenant, emps, dopes
"""


def read_query_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Read each UTF-8 ``.sql`` file in ``folder``, keyed by filename without the extension.

    Invalid UTF-8 bytes are preserved as lone surrogates, so only that query fails when it runs.
    """
    files = [entry for entry in list_folder(spark, folder) if _is_query_file(entry)]
    if not files:
        raise FileNotFoundError(f"No query files in {folder}")
    contents = {
        file.name.removesuffix(_SUFFIX): read_file(spark, file.path) for file in files
    }
    return {
        name: contents[name].decode("utf-8-sig", "surrogateescape") for name in contents
    }


def _extract_words(text: str) -> set[str]:
    return set(re.findall(r"\w+", text.lower()))


def _is_query_file(entry: Entry) -> bool:
    return entry.name.endswith(_SUFFIX) and not entry.is_folder
