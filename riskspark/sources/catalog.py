"""Logical table names, checked scans, stage tables and report sinks.

A ``Catalog`` maps the eight raw lending tables (plus the scoring
requests) to Parquet files under one root. Scans are lazy: projections and
filters reach the Parquet reader, so a two-column job reads two columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Logical table name -> file name under the data root.
RAW_TABLES = {
    "application": "application.parquet",
    "bureau": "bureau.parquet",
    "bureau_balance": "bureau_balance.parquet",
    "previous_application": "previous_application.parquet",
    "pos_cash_balance": "pos_cash_balance.parquet",
    "installments_payments": "installments_payments.parquet",
    "credit_card_balance": "credit_card_balance.parquet",
    "columns_description": "columns_description.parquet",
    "score_requests": "score_requests.parquet",
}

# The eight tables of the lending catalog, in load order.
CATALOG_TABLES = [
    "application", "bureau", "bureau_balance", "previous_application",
    "pos_cash_balance", "installments_payments", "credit_card_balance",
    "columns_description",
]

# The seven lending tables that grow with the number of applicants.
LENDING_TABLES = CATALOG_TABLES[:7]

# Columns each feature job cannot run without.
REQUIRED_COLUMNS = {
    "application": ["SK_ID_CURR"],
    "bureau": ["SK_ID_CURR", "SK_ID_BUREAU"],
    "bureau_balance": ["SK_ID_BUREAU", "MONTHS_BALANCE"],
    "previous_application": ["SK_ID_CURR", "SK_ID_PREV"],
    "pos_cash_balance": ["SK_ID_PREV", "MONTHS_BALANCE"],
    "installments_payments": ["SK_ID_PREV", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT"],
    "credit_card_balance": ["SK_ID_PREV", "MONTHS_BALANCE"],
}

# What tells most rows of a table apart: a key and, in histories, a whole number within it.
ROW_KEYS = {
    "application": ("SK_ID_CURR", None),
    "bureau": ("SK_ID_BUREAU", None),
    "bureau_balance": ("SK_ID_BUREAU", "MONTHS_BALANCE"),
    "previous_application": ("SK_ID_PREV", None),
    "pos_cash_balance": ("SK_ID_PREV", "MONTHS_BALANCE"),
    "installments_payments": ("SK_ID_PREV", "NUM_INSTALMENT_NUMBER"),
    "credit_card_balance": ("SK_ID_PREV", "MONTHS_BALANCE"),
    "score_requests": ("request_id", None),
}


class UnknownTableError(KeyError):
    """A logical name that is not in the catalog."""


class MissingTableFileError(FileNotFoundError):
    """A catalog name whose file does not exist."""


class MissingColumnsError(ValueError):
    """A table lacks columns a job needs; lists every missing one."""

    def __init__(self, table: str, missing: list[str]):
        self.table = table
        self.missing = list(missing)
        super().__init__(f"table {table!r} is missing required columns: {', '.join(missing)}")


class MissingStageError(FileNotFoundError):
    """A stage table that was never written."""


def is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None)
    name = cond() if cond else err.getErrorClass()
    return name == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


@dataclass(frozen=True)
class Catalog:
    """Raw tables of one dataset, resolved by logical name."""

    spark: SparkSession
    root: str
    tables: tuple = tuple(RAW_TABLES.items())

    def path(self, name: str) -> str:
        files = dict(self.tables)
        if name not in files:
            raise UnknownTableError(f"unknown table {name!r}; known: {', '.join(files)}")
        return f"{self.root.rstrip('/')}/{files[name]}"

    def scan(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """Lazy Parquet scan by logical name, optionally projected."""
        path = self.path(name)
        try:
            df = self.spark.read.parquet(path)
        except AnalysisException as err:
            if is_missing_path(err):
                raise MissingTableFileError(f"table {name!r}: file not found at {path}") from err
            raise
        return df.select(*columns) if columns is not None else df

    def checked_scan(self, name: str, required: list[str] | None = None) -> DataFrame:
        """Scan that fails naming the table and every missing required column."""
        df = self.scan(name)
        require_columns(df, REQUIRED_COLUMNS.get(name, []) if required is None else required, name)
        return df


def require_columns(df: DataFrame, required: list[str], name: str) -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(name, missing)
    return df


def write_stage(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Overwrite the Parquet stage ``name`` under ``root``; returns its path."""
    path = f"{root.rstrip('/')}/{name}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_stage(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stage written by ``write_stage``; fails naming a missing stage."""
    path = f"{root.rstrip('/')}/{name}"
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if is_missing_path(err):
            raise MissingStageError(f"stage {name!r} was never written (looked in {path})") from err
        raise


def write_json_report(df: DataFrame, root: str, name: str) -> str:
    """Write a small report as JSON lines (one file); returns the folder."""
    path = f"{root.rstrip('/')}/reports/{name}"
    df.coalesce(1).write.mode("overwrite").json(path)
    return path


def write_csv_report(df: DataFrame, root: str, name: str) -> str:
    """Write a small report as CSV with a header line and no index column."""
    path = f"{root.rstrip('/')}/reports/{name}"
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return path


def read_json_report(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    path = f"{root.rstrip('/')}/reports/{name}"
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as err:
        if is_missing_path(err):
            raise MissingStageError(f"report {name!r} was never written (looked in {path})") from err
        raise
