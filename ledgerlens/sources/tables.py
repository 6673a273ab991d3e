"""Declared schemas of the bank's core-system extracts and readers for them.

Every table is read with its declared schema, so a file whose columns drift
from what the jobs expect fails at the scan instead of deep inside a plan.
Parquet column pruning and predicate pushdown still apply: callers select
only the columns they need and Catalyst pushes that into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DISTRICT = T.StructType([
    T.StructField("A1", T.IntegerType()),
    T.StructField("A2", T.StringType()),
    T.StructField("A3", T.StringType()),
    T.StructField("A4", T.IntegerType()),
    T.StructField("A10", T.DoubleType()),
    T.StructField("A11", T.IntegerType()),
    T.StructField("A12", T.StringType()),
    T.StructField("A13", T.DoubleType()),
])

CLIENT = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("birth_number", T.StringType()),
    T.StructField("district_id", T.IntegerType()),
])

ACCOUNT = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("district_id", T.IntegerType()),
    T.StructField("date", T.DateType()),
])

DISP = T.StructType([
    T.StructField("disp_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("type", T.StringType()),
])

MONEY = T.DecimalType(18, 2)

TRANS = T.StructType([
    T.StructField("trans_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("type", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("balance", MONEY),
    T.StructField("k_symbol", T.StringType()),
    T.StructField("partner_bank", T.StringType()),
    T.StructField("partner_account", T.LongType()),
    T.StructField("memo", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

LOAN = T.StructType([
    T.StructField("loan_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("amount", MONEY),
    T.StructField("duration", T.IntegerType()),
    T.StructField("payments", MONEY),
    T.StructField("status", T.StringType()),
])

LOAN_PAYMENT = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("loan_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("amount", MONEY),
    T.StructField("loaded_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "district": DISTRICT,
    "client": CLIENT,
    "account": ACCOUNT,
    "disp": DISP,
    "trans": TRANS,
    "loan": LOAN,
    "loan_payment": LOAN_PAYMENT,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one bank table from ``base`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class BankTables:
    """Lazy accessors for the bank tables stored under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
