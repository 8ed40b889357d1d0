"""Runnable jobs, one per report or table the workflow produces.

Every job takes ``(spark, data_root)``: the folder holding the raw Parquet
tables. Jobs that write stage tables, reports or models put them under the
per-dataset work folder inside ``spark.checkpoint.dir`` (see
``riskspark.session.work_root``) and return a DataFrame of their result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profiling as prof
from ..session import work_root
from ..sources.catalog import (
    CATALOG_TABLES, LENDING_TABLES, REQUIRED_COLUMNS, ROW_KEYS, Catalog, read_stage, write_json_report, write_stage, read_json_report
)
from . import features as feat
from . import quality


def _catalog(spark: SparkSession, data_root: str) -> Catalog:
    return Catalog(spark, data_root)


def _stage_root(spark: SparkSession, data_root: str) -> str:
    return f"{work_root(spark, data_root)}/stages"


def _report_root(spark: SparkSession, data_root: str) -> str:
    return work_root(spark, data_root)


def _write_and_read(spark: SparkSession, data_root: str, df: DataFrame, name: str,
                    partition_by: list[str] | None = None) -> DataFrame:
    root = _stage_root(spark, data_root)
    write_stage(df, root, name, partition_by)
    return read_stage(spark, root, name)


def raw_tables(spark: SparkSession, data_root: str, names: list[str]) -> dict[str, DataFrame]:
    cat = _catalog(spark, data_root)
    return {n: cat.checked_scan(n) for n in names}


# ------------------------------------------------------------ per-loan figures
def bureau_balance_by_credit(spark: SparkSession, data_root: str) -> DataFrame:
    """Per bureau credit: months of history, month range, worst and mean severity."""
    return feat.bureau_balance_by_credit(_catalog(spark, data_root).checked_scan("bureau_balance"))


def bureau_roll_rates(spark: SparkSession, data_root: str) -> DataFrame:
    """How payment delay on external credits moves from one month to the next."""
    return feat.roll_rates(_catalog(spark, data_root).checked_scan("bureau_balance"))


def pos_by_loan(spark: SparkSession, data_root: str) -> DataFrame:
    """Per POS/cash loan: months, month range, late share, worst days past due."""
    return feat.pos_by_loan(_catalog(spark, data_root).checked_scan("pos_cash_balance"))


def installments_by_loan(spark: SparkSession, data_root: str) -> DataFrame:
    """Per prior loan: dated payments, late share, delay and payment gap."""
    return feat.installments_by_loan(_catalog(spark, data_root).checked_scan("installments_payments"))


def card_by_loan(spark: SparkSession, data_root: str) -> DataFrame:
    """Per credit card: months, utilization, late share, worst days past due."""
    return feat.card_by_loan(_catalog(spark, data_root).checked_scan("credit_card_balance"))


# ------------------------------------------------------------ feature families
def bureau_feature_build(spark: SparkSession, data_root: str) -> DataFrame:
    """Build and write the 20 bureau features per customer."""
    df = feat.bureau_features(_catalog(spark, data_root).checked_scan("bureau", ["SK_ID_CURR"]))
    return _write_and_read(spark, data_root, df, "bureau_features")


def bureau_balance_feature_build(spark: SparkSession, data_root: str) -> DataFrame:
    """Build and write the five bureau-balance features per customer."""
    t = raw_tables(spark, data_root, ["bureau_balance", "bureau"])
    df = feat.bureau_balance_features(t["bureau_balance"], t["bureau"])
    return _write_and_read(spark, data_root, df, "bureau_balance_features")


def previous_feature_build(spark: SparkSession, data_root: str) -> DataFrame:
    """Build and write the ten previous-application features per customer."""
    df = feat.previous_features(_catalog(spark, data_root).checked_scan("previous_application"))
    return _write_and_read(spark, data_root, df, "previous_features")


def pos_cash_feature_build(spark: SparkSession, data_root: str) -> DataFrame:
    """Build and write the five POS/cash features per customer."""
    t = raw_tables(spark, data_root, ["pos_cash_balance", "previous_application"])
    df = feat.pos_features(t["pos_cash_balance"], t["previous_application"])
    return _write_and_read(spark, data_root, df, "pos_cash_features")


def installments_feature_build(spark: SparkSession, data_root: str) -> DataFrame:
    """Build and write the five installment features per customer."""
    t = raw_tables(spark, data_root, ["installments_payments", "previous_application"])
    df = feat.installment_features(t["installments_payments"], t["previous_application"])
    return _write_and_read(spark, data_root, df, "installments_features")


def credit_card_feature_build(spark: SparkSession, data_root: str) -> DataFrame:
    """Build and write the five credit-card features per customer."""
    t = raw_tables(spark, data_root, ["credit_card_balance", "previous_application"])
    df = feat.card_features(t["credit_card_balance"], t["previous_application"])
    return _write_and_read(spark, data_root, df, "credit_card_features")


# ------------------------------------------------------------------ profiling


def catalog_smoke_overview(spark: SparkSession, data_root: str) -> DataFrame:
    """Load the eight raw tables by logical name: rows, width, first columns, missing cells."""
    cat = _catalog(spark, data_root)
    parts = [prof.table_overview(cat.scan(name), name) for name in CATALOG_TABLES]
    return reduce(DataFrame.unionByName, parts)


def application_eda_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Profile the applicant table and save the summary as a JSON report."""
    summary = prof.table_summary(_catalog(spark, data_root).scan("application"))
    write_json_report(summary, _report_root(spark, data_root), "application_summary")
    return summary


SECONDARY_KEYS = [
    ("bureau", "SK_ID_CURR"), ("bureau", "SK_ID_BUREAU"), ("bureau_balance", "SK_ID_BUREAU"),
    ("previous_application", "SK_ID_CURR"), ("previous_application", "SK_ID_PREV"),
    ("pos_cash_balance", "SK_ID_PREV"), ("installments_payments", "SK_ID_PREV"),
    ("credit_card_balance", "SK_ID_PREV"),
]


def secondary_key_profiles_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Grain of each key column of the six secondary tables, saved as a JSON report."""
    cat = _catalog(spark, data_root)
    parts = []
    for table, key in SECONDARY_KEYS:
        df = cat.scan(table)
        if key in df.columns:
            parts.append(prof.key_profile(df.select(key), key, table))
    report = reduce(DataFrame.unionByName, parts)
    path = write_json_report(report, _report_root(spark, data_root), "secondary_key_profiles")
    return spark.read.schema(report.schema).json(path)


def column_type_counts(spark: SparkSession, data_root: str) -> DataFrame:
    """Applicant columns per Spark type name, from the table's schema."""
    counts = prof.column_type_counts(_catalog(spark, data_root).scan("application"))
    return spark.createDataFrame(counts, "type string, n_columns bigint")


def column_missing_ratios(spark: SparkSession, data_root: str) -> DataFrame:
    """Missing share of every column of the seven lending tables."""
    cat = _catalog(spark, data_root)
    parts = [prof.null_ratios(cat.scan(t)).select(F.lit(t).alias("table_name"), "*")
             for t in LENDING_TABLES]
    return reduce(DataFrame.unionByName, parts)


def top_missing_columns(spark: SparkSession, data_root: str) -> DataFrame:
    """The 20 application columns with the highest missing share."""
    return prof.top_missing(_catalog(spark, data_root).scan("application"), 20)


def label_distribution(spark: SparkSession, data_root: str) -> DataFrame:
    """Count and share of applicants per known outcome label."""
    app = _catalog(spark, data_root).scan("application")
    if "TARGET" not in app.columns:
        return spark.createDataFrame([], "label bigint, count bigint, share double, rank int")
    return prof.label_distribution(app.select("TARGET"))


def column_distinct_counts(spark: SparkSession, data_root: str) -> DataFrame:
    """Exact distinct non-missing values and missing cells per application column."""
    return prof.distinct_counts(_catalog(spark, data_root).scan("application"))


def constant_columns(spark: SparkSession, data_root: str) -> DataFrame:
    """Application columns with at most one distinct non-missing value."""
    return prof.constant_columns(_catalog(spark, data_root).scan("application"))


def column_distinct_counts_approx(spark: SparkSession, data_root: str) -> DataFrame:
    """Approximate distinct values per column of the seven lending tables."""
    cat = _catalog(spark, data_root)
    parts = [prof.approx_distinct_counts(cat.scan(t)).select(F.lit(t).alias("table_name"), "*")
             for t in LENDING_TABLES]
    return reduce(DataFrame.unionByName, parts)


HISTORY_KEYS = [("bureau_balance", "SK_ID_BUREAU"), ("pos_cash_balance", "SK_ID_PREV"),
                ("installments_payments", "SK_ID_PREV"), ("credit_card_balance", "SK_ID_PREV")]


def top_history_keys_approx(spark: SparkSession, data_root: str) -> DataFrame:
    """Heaviest loan or credit keys of each history table, to spot catch-all keys."""
    cat = _catalog(spark, data_root)
    parts = []
    for table, key in HISTORY_KEYS:
        top = prof.heavy_keys(cat.scan(table, [key]), key, 5)
        parts.append(top.select(F.lit(table).alias("table_name"), "key", "approx_rows"))
    from pyspark.sql import Window
    # Ranks over at most five rows per table.
    w = Window.partitionBy("table_name").orderBy(F.desc("approx_rows"), F.asc("key"))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", F.row_number().over(w).alias("rank"), "key", "approx_rows")


def raw_schema_validation(spark: SparkSession, data_root: str) -> DataFrame:
    """Required columns per raw table and which are missing, from the schemas."""
    cat = _catalog(spark, data_root)
    rows = []
    for table in LENDING_TABLES:
        cols = set(cat.scan(table).columns)
        required = REQUIRED_COLUMNS[table]
        missing = [c for c in required if c not in cols]
        rows.append((table, required, missing, not missing))
    return spark.createDataFrame(
        rows, "table_name string, required array<string>, missing_required array<string>, ok boolean")


def duplicate_key_counts(spark: SparkSession, data_root: str) -> DataFrame:
    """Rows repeating a key already seen, per key column of the secondary tables."""
    cat = _catalog(spark, data_root)
    parts = [prof.duplicate_key_count(cat.scan(t, [k]), k, t) for t, k in SECONDARY_KEYS]
    return reduce(DataFrame.unionByName, parts)


def repeated_row_counts(spark: SparkSession, data_root: str) -> DataFrame:
    """Exact repeated rows in every raw lending table and the scoring requests."""
    cat = _catalog(spark, data_root)
    parts = [prof.repeated_rows(cat.scan(t), t, *ROW_KEYS[t]) for t in LENDING_TABLES + ["score_requests"]]
    return reduce(DataFrame.unionByName, parts)


# --------------------------------------------------------- data-quality reports
def history_orphan_report(spark: SparkSession, data_root: str) -> DataFrame:
    """History and loan rows whose parent key is absent."""
    cat = _catalog(spark, data_root)
    parts = [quality.orphan_report(cat.scan(child, [key]), cat.scan(parent, [key]), key, child, parent)
             for child, key, parent in quality.ORPHAN_LINKS]
    return reduce(DataFrame.unionByName, parts)


def history_owner_conflicts(spark: SparkSession, data_root: str) -> DataFrame:
    """History rows whose stated customer is not the owner of their loan."""
    cat = _catalog(spark, data_root)
    previous = cat.scan("previous_application", ["SK_ID_PREV", "SK_ID_CURR"])
    parts = [quality.owner_conflicts(cat.scan(t, ["SK_ID_PREV", "SK_ID_CURR"]), previous, t)
             for t in quality.HISTORY_TABLES]
    return reduce(DataFrame.unionByName, parts)


def feature_coverage_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Per feature family: applicants with no parent rows, no history, and history."""
    cat = _catalog(spark, data_root)
    apps = cat.scan("application", ["SK_ID_CURR"])
    bureau = cat.scan("bureau", ["SK_ID_CURR", "SK_ID_BUREAU"])
    prev = cat.scan("previous_application", ["SK_ID_CURR", "SK_ID_PREV"])
    parts = [
        quality.coverage(apps, bureau, "bureau"),
        quality.coverage(apps, bureau, "bureau_balance", cat.scan("bureau_balance", ["SK_ID_BUREAU"]), "SK_ID_BUREAU"),
        quality.coverage(apps, prev, "previous"),
        quality.coverage(apps, prev, "pos_cash", cat.scan("pos_cash_balance", ["SK_ID_PREV"]), "SK_ID_PREV"),
        quality.coverage(apps, prev, "installments", cat.scan("installments_payments", ["SK_ID_PREV"]), "SK_ID_PREV"),
        quality.coverage(apps, prev, "credit_card", cat.scan("credit_card_balance", ["SK_ID_PREV"]), "SK_ID_PREV"),
    ]
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------ base and model tables
def build_base(spark: SparkSession, data_root: str) -> tuple[DataFrame, DataFrame | None]:
    """Validated base feature table and label table, not yet written."""
    app = _catalog(spark, data_root).checked_scan("application")
    bad = feat.count_invalid_labels(app)
    if bad:
        raise feat.InvalidLabelError(f"application has {bad} rows whose TARGET is not NULL, 0 or 1")
    return feat.split_base(app)


def base_table_build(spark: SparkSession, data_root: str) -> DataFrame:
    """Write the base feature table, the label table and base metadata; return labels."""
    base, labels = build_base(spark, data_root)
    base = _write_and_read(spark, data_root, base, "base")
    if labels is None:
        labels = spark.createDataFrame([], "SK_ID_CURR bigint, TARGET tinyint")
    labels = _write_and_read(spark, data_root, labels, "labels")
    has_target = "TARGET" in _catalog(spark, data_root).scan("application").columns
    meta = base.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(base.columns)).cast("bigint").alias("n_features"),
        F.array(*[F.lit(c) for c in base.columns if c.startswith("SK_ID")]).cast("array<string>")
        .alias("id_columns"), F.lit(has_target).alias("has_target"))
    write_json_report(meta, _report_root(spark, data_root), "base_metadata")
    return labels


def raw_to_model_table(spark: SparkSession, data_root: str) -> tuple[DataFrame, DataFrame | None]:
    """Lazy model table (base plus 50 features) and label table."""
    base, labels = build_base(spark, data_root)
    tables = raw_tables(spark, data_root, LENDING_TABLES[1:])
    return feat.model_table(base, feat.feature_families(tables)), labels


FAMILY_STAGES = ["bureau_features", "bureau_balance_features", "previous_features",
                 "pos_cash_features", "installments_features", "credit_card_features"]


FAMILY_NAMES = ["bureau", "bureau_balance", "previous", "pos_cash", "installments", "credit_card"]


def _stored_families(spark: SparkSession, data_root: str) -> list[DataFrame]:
    """The six feature tables, each built once and written for the model table."""
    root = f"{_stage_root(spark, data_root)}/merge"
    tables = raw_tables(spark, data_root, LENDING_TABLES[1:])
    for name, family in zip(FAMILY_STAGES, feat.feature_families(tables)):
        write_stage(family, root, name)
    return [read_stage(spark, root, name) for name in FAMILY_STAGES]


def uniqueness_report(base: DataFrame, families: dict[str, DataFrame], key: str = "SK_ID_CURR") -> DataFrame:
    """Per feature table: rows, repeated keys, and the rows of ``base`` before and after joining it.

    A key held by n rows of the table turns each of its base rows into n, which
    gives the joined count from two counts per key, without the join's rows.
    """
    base_keys = base.groupBy(key).agg(F.count(F.lit(1)).alias("base"))
    parts = []
    for name, family in families.items():
        held = family.groupBy(key).agg(F.count(F.lit(1)).alias("held"))
        own = held.agg(F.coalesce(F.sum("held"), F.lit(0)).alias("feature_rows"),
                       F.coalesce(F.sum(F.col("held") - 1), F.lit(0)).alias("duplicate_rows"))
        joined = base_keys.join(held, key, "left").agg(
            F.coalesce(F.sum("base"), F.lit(0)).alias("base_rows"),
            F.coalesce(F.sum(F.col("base") * F.coalesce("held", F.lit(1))), F.lit(0)).alias("joined_rows"))
        # Both sides are a single row.
        parts.append(own.crossJoin(joined).select(
            F.lit(name).alias("family"), "feature_rows", "duplicate_rows", "base_rows", "joined_rows",
            ((F.col("duplicate_rows") == 0) & (F.col("joined_rows") == F.col("base_rows"))).alias("ok")))
    return reduce(DataFrame.unionByName, parts)


def _checked_families(spark: SparkSession, data_root: str, base: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The saved uniqueness report, and the stored feature tables."""
    families = _stored_families(spark, data_root)
    report = uniqueness_report(base, dict(zip(FAMILY_NAMES, families)))
    root = _report_root(spark, data_root)
    write_json_report(report, root, "feature_table_uniqueness")
    return read_json_report(spark, root, "feature_table_uniqueness", report.schema), families


def feature_table_uniqueness(spark: SparkSession, data_root: str) -> DataFrame:
    """Report repeated customers per feature table; write the model table only if there are none."""
    base, labels = build_base(spark, data_root)
    report, families = _checked_families(spark, data_root, base)
    if not report.where(~F.col("ok")).head(1):
        _write_model_table(spark, data_root, base, labels, families)
    return report


def _write_model_table(spark: SparkSession, data_root: str, base: DataFrame, labels: DataFrame | None,
                       families: list[DataFrame]) -> DataFrame:
    """Write the model table, its labels and its metadata."""
    model = _write_and_read(spark, data_root, feat.model_table(base, families), "model_table")
    if labels is not None:
        _write_and_read(spark, data_root, labels, "model_labels")
    write_json_report(_model_metadata(model, base, labels is not None), _report_root(spark, data_root), "model_metadata")
    return model


def model_table_merge(spark: SparkSession, data_root: str) -> DataFrame:
    """Build, check and write the model table with labels and metadata; returns it read back.

    Each feature family is computed once. Every family must hold one row per
    customer and keep the number of applicants; otherwise the job fails before
    it writes the model table.
    """
    base, labels = build_base(spark, data_root)
    report, families = _checked_families(spark, data_root, base)
    for row in report.where(~F.col("ok")).collect():
        if row["duplicate_rows"]:
            raise prof.DuplicateKeyError(f"{row['family']}: {row['duplicate_rows']} rows repeat a customer")
        raise prof.RowCountChangedError(f"{row['family']}: {row['joined_rows']} rows after the join, {row['base_rows']} before")
    return _write_model_table(spark, data_root, base, labels, families)


def _model_metadata(model: DataFrame, base: DataFrame, has_target: bool) -> DataFrame:
    return model.agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("rows").cast("bigint"), F.lit(len(model.columns)).cast("bigint").alias("n_features"),
        F.lit(len(model.columns) - len(base.columns)).cast("bigint").alias("n_added_features"),
        F.array(*[F.lit(c) for c in model.columns if c.startswith("SK_ID")]).cast("array<string>")
        .alias("id_columns"), F.lit(has_target).alias("has_target"))


def model_table_metadata(spark: SparkSession, data_root: str) -> DataFrame:
    """Rows, feature count, added features, key columns and label presence of the model table."""
    model, labels = raw_to_model_table(spark, data_root)
    meta = _model_metadata(model, build_base(spark, data_root)[0], labels is not None)
    write_json_report(meta, _report_root(spark, data_root), "model_metadata")
    return meta


def feature_missing_ratios(spark: SparkSession, data_root: str) -> DataFrame:
    """Missing share and infinity counts of the 50 engineered features."""
    model, _ = raw_to_model_table(spark, data_root)
    return quality.feature_missing_ratios(model, feat.engineered_feature_names())


def stage_table_roundtrip(spark: SparkSession, data_root: str) -> DataFrame:
    """Write the bureau features as stage 'bureau_features', overwriting, and read it back."""
    df = feat.bureau_features(_catalog(spark, data_root).checked_scan("bureau", ["SK_ID_CURR"]))
    return _write_and_read(spark, data_root, df, "bureau_features")
