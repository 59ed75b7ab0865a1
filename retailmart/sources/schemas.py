"""Declared schemas for all source tables.

Tables hold rows for all tenants, and ``tenant`` is part of every key. A column has either a Spark
type or a logical string type: ``code`` (padding and case are insignificant) or ``text`` (padding
is insignificant).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CODE = "code"
TEXT = "text"
_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampNTZType()
_QUANTITY = DecimalType(10, 3)
_AMOUNT = DecimalType(14, 4)
_PRICE = DecimalType(12, 2)

# Business key columns for each entity.
STORE_KEYS = ["tenant", "emps"]
PARTY_KEYS = ["tenant", "iclis"]
PRODUCT_KEYS = ["tenant", "cpros"]
OPERATION_KEYS = ["tenant", "empdopnums"]
CURRENCY_KEYS = ["tenant", "cmoes"]

# Column names match the source system.
COLUMNS: dict[str, dict[str, DataType | str]] = {
    "movements": {
        "tenant": _STRING,
        "emps": CODE,  # store
        "dopes": TEXT,  # operation name
        "tipoops": _INT,  # operation type
        "numes": _LONG,  # operation number within the store
        "datas": _TIME,  # event time
        "iclis": CODE,  # customer
        "rclis": TEXT,  # customer name
        "vends": CODE,  # seller
        "ggrus": CODE,  # major group
        "cpros": CODE,  # product
        "codbarras": CODE,  # barcode
        "codtams": CODE,  # size
        "qtds": _QUANTITY,  # quantity, negative for returns
        "totas": _AMOUNT,  # net amount
        "valrats": _AMOUNT,  # prorated discount
        "valdescs": _AMOUNT,  # stated discount
        "custos": _AMOUNT,  # cost
        "totbrts": _AMOUNT,  # gross amount
        "empdopnums": CODE,  # operation
        "posted_at": _TIME,  # arrival time
    },
    "operation_headers": {
        "tenant": _STRING,
        "empdopnums": CODE,  # operation
        "codevents": CODE,  # campaign
    },
    "parties": {
        "tenant": _STRING,
        "iclis": CODE,  # customer, seller or stock account
        "rclis": TEXT,  # name
        "contaprinc": CODE,  # parent account
        "grupos": CODE,  # account group
        "contavens": CODE,  # assigned seller
        "sexos": TEXT,  # sex
        "estcivils": TEXT,  # marital status
        "fpubls": TEXT,  # VIP flag
        "cpfs": TEXT,  # tax ID
        "cpfcs": TEXT,  # spouse's tax ID
        "conjuges": TEXT,  # spouse
        "nascs": _TIME,  # birth date
        "dtcasas": _TIME,  # wedding date
        "ddds": TEXT,  # area code
        "faxs": TEXT,  # mobile number
        "tel1s": TEXT,
        "tel2s": TEXT,
        "tel3s": TEXT,
        "emails": TEXT,
        "ceps": TEXT,  # postcode
        "endes": TEXT,  # street
        "nums": TEXT,  # house number
        "compls": TEXT,  # address line 2
        "bairs": TEXT,  # district
        "cidas": TEXT,  # city
        "estas": TEXT,  # state
        "paises": TEXT,  # country
        "dataincs": _TIME,  # registration date
        "dtalts": _TIME,  # last modified date
        "ultcomps": _TIME,  # last purchase date, entered manually
        "ctelems": _STRING,
        "inativas": _INT,  # 0 means active
    },
    "product_master": {
        "tenant": _STRING,
        "cpros": CODE,  # product
        "dpros": TEXT,  # description
        "colecoes": CODE,  # collection
        "cgrus": CODE,  # item group
        "sgrus": CODE,  # subgroup within the item group
        "mercs": CODE,  # major group
        "codcors": CODE,  # colour
        "codscols": CODE,  # sublevel
        "codfinp": CODE,  # purpose
        "moecusfs": CODE,  # cost and price currency
        "markupa": DecimalType(10, 5),
        "pcuss": _PRICE,  # unit cost
        "custofs": _PRICE,  # stock valuation cost
        "pvens": _PRICE,  # sale price
        "pesoms": _QUANTITY,  # weight
        "metals": TEXT,
        "cftios": TEXT,  # price table
        "cclass": TEXT,  # class
        "linhas": TEXT,  # product line
        "encoms": _INT,  # 1 means orderable
        "situas": _INT,  # 1 means active
        "dtincs": _TIME,  # creation date
    },
    "companies": {
        "tenant": _STRING,
        "cemps": CODE,  # store
        "class": TEXT,
        "razas": TEXT,  # legal name
    },
    "code_lists": {
        "tenant": _STRING,
        "kind": _STRING,
        "codigos": CODE,
        "descs": TEXT,  # description
        "relgers": _INT,  # report class of a major group
        "tipoinvs": _INT,  # inventory type of a stock group
    },
    "stock_balances": {
        "tenant": _STRING,
        "emps": CODE,  # store
        "grupos": CODE,  # stock group
        "estos": CODE,  # stock account
        "cunis": CODE,  # unit
        "cpros": CODE,  # product
        "sqtds": _QUANTITY,  # balance
    },
    "stock_policies": {
        "tenant": _STRING,
        "cpros": CODE,  # product
        "qmins": _QUANTITY,  # minimum stock level
        "qideal": _QUANTITY,  # ideal stock level
    },
    "supply_terms": {  # maintained by the buyers outside the source databases
        "tenant": _STRING,
        "cpros": CODE,  # product
        "supplier_id": _LONG,
        "lead_days": _INT,  # calendar days from order to delivery
    },
    "fx_rates": {
        "tenant": _STRING,
        "cmoes": CODE,  # currency or metal
        "datas": _TIME,  # quote timestamp
        "valos": DecimalType(10, 4),  # rate in local currency
    },
    "quotas": {
        "tenant": _STRING,
        "kind": _STRING,  # seller or store
        "emps": CODE,  # store
        "usuars": CODE,  # seller login
        "datinis": _TIME,  # period start date
        "datfins": _TIME,  # period end date, inclusive
        "cotas": _PRICE,  # net sales target
    },
    "tenants": {
        "tenant": _STRING,
        "enabled": BooleanType(),
        "bucket_name": _STRING,
    },
    "run_log": {
        "entry_id": _LONG,
        "run_id": _STRING,
        "logged_at": _TIME,
        "kind": _STRING,  # job, extract, upload or download
        "status": _STRING,
        "tenant": _STRING,
        "dataset": _STRING,
        "row_count": _LONG,
        "col_count": _INT,
        "elapsed": DoubleType(),  # seconds
        "destination": _STRING,  # tree, bucket or receiver
        "source_bytes": _LONG,
        "copied_bytes": _LONG,
        "error_text": _STRING,
    },
}


def get_table_schema(table: str) -> StructType:
    """Return the Spark schema of a source table."""
    return StructType(
        [
            StructField(
                name, column_type if isinstance(column_type, DataType) else _STRING
            )
            for name, column_type in COLUMNS[table].items()
        ]
    )


def without_tenant(schema: StructType) -> StructType:
    """Return ``schema`` without the ``tenant`` column, which per-tenant files do not store."""
    return StructType([field for field in schema if field.name != "tenant"])
