"""The 50 engineered customer features and the model table.

Six families, each one row per customer:

* bureau (20): mean, max and sum of six bureau measures, a credit count
  and the debt-to-credit ratio;
* bureau balance (5): monthly statuses rolled up per credit, then per owner;
* previous (10): mean, max and sum of three measures and an application count;
* POS/cash (5), installments (5), credit card (5): monthly or per-payment
  history rolled up per loan, then per owner through ``previous_application``.

Per-loan figures are reported by the ``*_by_loan`` functions. The model
table is the applicant base table left-joined with the six families.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import (
    card_utilization, late_days, late_flag, nan_mean, payment_delay, payment_gap, signed_ratio,
    status_severity,
)
from ..operators.rollup import bridge_join, grouped_stats
from ..sources.catalog import REQUIRED_COLUMNS, require_columns

CUSTOMER = "SK_ID_CURR"

BUREAU_MEASURES = ["AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_OVERDUE",
                   "AMT_CREDIT_MAX_OVERDUE", "DAYS_CREDIT", "DAYS_CREDIT_ENDDATE"]
PREVIOUS_MEASURES = ["AMT_APPLICATION", "AMT_CREDIT", "DAYS_DECISION"]
STATS = ["mean", "max", "sum"]

BUREAU_BALANCE_FEATURES = ["bb_credits_count", "bb_status_max", "bb_status_mean",
                           "bb_months_min", "bb_months_max"]
POS_FEATURES = ["pos_prev_count", "pos_late_ratio", "pos_late_days_max",
                "pos_months_min", "pos_months_max"]
INSTALLMENT_FEATURES = ["inst_prev_count", "inst_late_ratio", "inst_late_days_max",
                        "inst_late_days_mean", "inst_payment_diff_mean"]
CARD_FEATURES = ["cc_prev_count", "cc_utilization_mean", "cc_utilization_max",
                 "cc_late_ratio", "cc_late_days_max"]


def bureau_feature_names() -> list[str]:
    names = [f"bureau_{c}_{s}" for c in BUREAU_MEASURES for s in STATS]
    return names + ["bureau_credit_count", "bureau_debt_to_credit_ratio"]


def previous_feature_names() -> list[str]:
    return [f"prev_{c}_{s}" for c in PREVIOUS_MEASURES for s in STATS] + ["prev_app_count"]


def engineered_feature_names() -> list[str]:
    """All 50 features in model-table order."""
    return (bureau_feature_names() + BUREAU_BALANCE_FEATURES + previous_feature_names()
            + POS_FEATURES + INSTALLMENT_FEATURES + CARD_FEATURES)


# ---------------------------------------------------------------- bureau
def bureau_features(bureau: DataFrame) -> DataFrame:
    """20 features per bureau owner; rows with a NULL owner are ignored.

    An absent optional measure drops its three columns, and the ratio too
    when it needs that measure.
    """
    require_columns(bureau, [CUSTOMER], "bureau")
    out = grouped_stats(bureau, CUSTOMER, BUREAU_MEASURES, STATS, "bureau",
                        count_name="bureau_credit_count")
    debt, credit = "bureau_AMT_CREDIT_SUM_DEBT_sum", "bureau_AMT_CREDIT_SUM_sum"
    if debt in out.columns and credit in out.columns:
        out = out.withColumn("bureau_debt_to_credit_ratio",
                             signed_ratio(F.col(debt), F.col(credit)))
    return out


# -------------------------------------------------------- bureau balance
def bureau_balance_by_credit(balance: DataFrame) -> DataFrame:
    """Months of history, month range, worst and mean severity per credit."""
    require_columns(balance, REQUIRED_COLUMNS["bureau_balance"], "bureau_balance")
    return (balance.where(F.col("SK_ID_BUREAU").isNotNull())
            .select("SK_ID_BUREAU", "MONTHS_BALANCE", status_severity(balance).alias("severity"))
            .groupBy("SK_ID_BUREAU")
            .agg(F.count("MONTHS_BALANCE").alias("bb_months_count"),
                 F.min("MONTHS_BALANCE").alias("bb_months_min"),
                 F.max("MONTHS_BALANCE").alias("bb_months_max"),
                 F.max("severity").alias("bb_status_max"),
                 F.avg("severity").alias("bb_status_mean")))


def bureau_balance_features(balance: DataFrame, bureau: DataFrame) -> DataFrame:
    """Five per-owner features from the per-credit figures.

    ``bb_credits_count`` counts the owner's credits with history (0 when
    none has any); the mean severity is a mean of per-credit means.
    """
    require_columns(bureau, REQUIRED_COLUMNS["bureau"], "bureau")
    per_credit = bureau_balance_by_credit(balance)
    bridged = bridge_join(bureau, per_credit, "SK_ID_BUREAU", CUSTOMER)
    return bridged.groupBy(CUSTOMER).agg(
        F.count("bb_months_count").alias("bb_credits_count"),
        F.max("bb_status_max").alias("bb_status_max"),
        F.avg("bb_status_mean").alias("bb_status_mean"),
        F.min("bb_months_min").alias("bb_months_min"),
        F.max("bb_months_max").alias("bb_months_max"))


# -------------------------------------------------------------- previous
def previous_features(previous: DataFrame) -> DataFrame:
    """Ten per-customer features; every contract status counts."""
    require_columns(previous, [CUSTOMER, "SK_ID_PREV"], "previous_application")
    return grouped_stats(previous, CUSTOMER, PREVIOUS_MEASURES, STATS, "prev",
                         count_name="prev_app_count", count_column="SK_ID_PREV")


# --------------------------------------------------------------- POS/cash
def pos_by_loan(pos: DataFrame) -> DataFrame:
    """Months, month range, late share and worst days past due per loan."""
    require_columns(pos, REQUIRED_COLUMNS["pos_cash_balance"], "pos_cash_balance")
    return (pos.where(F.col("SK_ID_PREV").isNotNull())
            .select("SK_ID_PREV", "MONTHS_BALANCE", late_flag(pos).alias("is_late"),
                    late_days(pos).alias("late_days"))
            .groupBy("SK_ID_PREV")
            .agg(F.count("MONTHS_BALANCE").alias("pos_months_count"),
                 F.min("MONTHS_BALANCE").alias("pos_months_min"),
                 F.max("MONTHS_BALANCE").alias("pos_months_max"),
                 F.avg("is_late").alias("pos_late_ratio"),
                 F.max("late_days").alias("pos_late_days_max")))


def pos_features(pos: DataFrame, previous: DataFrame) -> DataFrame:
    require_columns(previous, REQUIRED_COLUMNS["previous_application"], "previous_application")
    bridged = bridge_join(previous, pos_by_loan(pos), "SK_ID_PREV", CUSTOMER)
    return bridged.groupBy(CUSTOMER).agg(
        F.count("pos_months_count").alias("pos_prev_count"),
        F.avg("pos_late_ratio").alias("pos_late_ratio"),
        F.max("pos_late_days_max").alias("pos_late_days_max"),
        F.min("pos_months_min").alias("pos_months_min"),
        F.max("pos_months_max").alias("pos_months_max"))


# ----------------------------------------------------------- installments
def installments_by_loan(payments: DataFrame) -> DataFrame:
    """Dated-payment count, late share, delay and payment gap per loan.

    An unpaid instalment has no delay: it is not late but stays in the
    late-share denominator. Early payments give negative delays.
    """
    require_columns(payments, REQUIRED_COLUMNS["installments_payments"], "installments_payments")
    delay = payment_delay(payments)
    return (payments.where(F.col("SK_ID_PREV").isNotNull())
            .select("SK_ID_PREV", delay.alias("delay"),
                    F.when(delay > 0, F.lit(1)).otherwise(F.lit(0)).alias("is_late"),
                    payment_gap(payments).alias("gap"))
            .groupBy("SK_ID_PREV")
            .agg(F.count("delay").alias("inst_count"),
                 F.avg("is_late").alias("inst_late_ratio"),
                 F.max("delay").alias("inst_late_days_max"),
                 nan_mean("delay").alias("inst_late_days_mean"),
                 nan_mean("gap").alias("inst_payment_diff_mean")))


def installment_features(payments: DataFrame, previous: DataFrame) -> DataFrame:
    require_columns(previous, REQUIRED_COLUMNS["previous_application"], "previous_application")
    bridged = bridge_join(previous, installments_by_loan(payments), "SK_ID_PREV", CUSTOMER)
    return bridged.groupBy(CUSTOMER).agg(
        F.count("inst_count").alias("inst_prev_count"),
        F.avg("inst_late_ratio").alias("inst_late_ratio"),
        F.max("inst_late_days_max").alias("inst_late_days_max"),
        nan_mean("inst_late_days_mean").alias("inst_late_days_mean"),
        nan_mean("inst_payment_diff_mean").alias("inst_payment_diff_mean"))


# ------------------------------------------------------------ credit card
def card_by_loan(cards: DataFrame) -> DataFrame:
    """Months, mean and peak utilization, late share, worst delay per card."""
    require_columns(cards, REQUIRED_COLUMNS["credit_card_balance"], "credit_card_balance")
    return (cards.where(F.col("SK_ID_PREV").isNotNull())
            .select("SK_ID_PREV", "MONTHS_BALANCE", card_utilization(cards).alias("utilization"),
                    late_flag(cards).alias("is_late"), late_days(cards).alias("late_days"))
            .groupBy("SK_ID_PREV")
            .agg(F.count("MONTHS_BALANCE").alias("cc_months_count"),
                 nan_mean("utilization").alias("cc_utilization_mean"),
                 F.max("utilization").alias("cc_utilization_max"),
                 F.avg("is_late").alias("cc_late_ratio"),
                 F.max("late_days").alias("cc_late_days_max")))


def card_features(cards: DataFrame, previous: DataFrame) -> DataFrame:
    require_columns(previous, REQUIRED_COLUMNS["previous_application"], "previous_application")
    bridged = bridge_join(previous, card_by_loan(cards), "SK_ID_PREV", CUSTOMER)
    return bridged.groupBy(CUSTOMER).agg(
        F.count("cc_months_count").alias("cc_prev_count"),
        nan_mean("cc_utilization_mean").alias("cc_utilization_mean"),
        F.max("cc_utilization_max").alias("cc_utilization_max"),
        F.avg("cc_late_ratio").alias("cc_late_ratio"),
        F.max("cc_late_days_max").alias("cc_late_days_max"))


# ------------------------------------------------------ base and model table
class InvalidLabelError(ValueError):
    """Labels other than 0, 1 or NULL."""


def split_base(application: DataFrame, label: str = "TARGET") -> tuple[DataFrame, DataFrame | None]:
    """Base feature table (every row, every column but the label) and labels.

    The label table holds one ``(SK_ID_CURR, TARGET tinyint)`` row per
    labelled applicant; unlabelled applicants stay in the base table only.
    Without a label column there is no label table.
    """
    require_columns(application, [CUSTOMER], "application")
    if label not in application.columns:
        return application, None
    base = application.drop(label)
    labels = (application.where(F.col(label).isNotNull())
              .select(CUSTOMER, F.col(label).cast("tinyint").alias(label)))
    return base, labels


def count_invalid_labels(application: DataFrame, label: str = "TARGET") -> int:
    """Rows whose label is neither NULL, 0 nor 1 (one aggregate)."""
    if label not in application.columns:
        return 0
    c = F.col(label)
    bad = c.isNotNull() & ~c.isin(0, 1)
    if application.schema[label].dataType.typeName() in ("double", "float"):
        bad = c.isNotNull() & (F.isnan(c) | ~c.isin(0, 1))
    return application.agg(F.count_if(bad).alias("n")).first()["n"]


def restrict_to_customers(tables: dict[str, DataFrame], customers: DataFrame) -> dict[str, DataFrame]:
    """Keep only the parent rows of ``customers``.

    Histories stay whole: the features roll them up per loan first, where a
    loan with very many rows combines before the shuffle, and only then join
    the kept parent rows. The result equals that of the full tables for these
    customers.
    """
    keys = customers.select(CUSTOMER).where(F.col(CUSTOMER).isNotNull()).distinct()
    return tables | {name: tables[name].join(keys, CUSTOMER, "left_semi") for name in ("bureau", "previous_application")}


def feature_families(tables: dict[str, DataFrame]) -> list[DataFrame]:
    """The six feature tables, in model-table join order."""
    return [
        bureau_features(tables["bureau"]),
        bureau_balance_features(tables["bureau_balance"], tables["bureau"]),
        previous_features(tables["previous_application"]),
        pos_features(tables["pos_cash_balance"], tables["previous_application"]),
        installment_features(tables["installments_payments"], tables["previous_application"]),
        card_features(tables["credit_card_balance"], tables["previous_application"]),
    ]


def model_table(base: DataFrame, families: list[DataFrame]) -> DataFrame:
    """Left-join every feature family to the base table on the customer key.

    Unmatched applicants get NULL features, counts included. Each family is
    already hash-partitioned on the key by its final aggregate, so the joins
    shuffle the base once and reuse the families' partitioning. A feature
    name that clashes with a base column is rejected.
    """
    out = base
    for fam in families:
        clash = (set(fam.columns) - {CUSTOMER}) & set(out.columns)
        if clash:
            raise ValueError(f"feature names clash with existing columns: {sorted(clash)}")
        out = out.join(fam, on=CUSTOMER, how="left")
    return out


def roll_rates(history: DataFrame) -> DataFrame:
    """How delay moves from one month to the next: 36 rows of from and to severity, moves and share.

    A credit's severity in a month is the worst of its rows, so repeated rows change
    nothing. Only months that follow each other count. The share is that of all
    moves from the same severity, NULL if there are none.
    """
    # Months are shuffled as one row per credit and year, a column for each month. A thirteenth
    # column holds the first month of the next year, so the move into it counts here.
    month = F.col("MONTHS_BALANCE").cast("bigint")
    in_year = F.pmod(month, F.lit(12))
    year = month - in_year
    rows = history.where(F.col("SK_ID_BUREAU").isNotNull() & month.isNotNull()).select(
        "SK_ID_BUREAU", month.alias("month"), status_severity(history).alias("severity"),
        F.explode(F.when(in_year == 0, F.array(year, year - 12)).otherwise(F.array(year))).alias("year"))
    years = rows.groupBy("SK_ID_BUREAU", "year").agg(*[
        F.max(F.when(F.col("month") - F.col("year") == i, F.col("severity"))).alias(f"m{i}") for i in range(13)])
    following = F.array(*[F.struct(F.col(f"m{i}").alias("from_severity"), F.col(f"m{i + 1}").alias("to_severity"))
                          for i in range(12)])
    moves = (years.select(F.inline(following)).dropna()
             .groupBy("from_severity", "to_severity").agg(F.count(F.lit(1)).alias("moves")))
    severities = F.array(*map(F.lit, range(6)))
    pairs = history.sparkSession.range(1).select(F.explode(severities).alias("from_severity")).select(
        "from_severity", F.explode(severities).alias("to_severity"))
    counted = pairs.join(moves, ["from_severity", "to_severity"], "left").fillna(0, ["moves"])
    all_moves = F.sum("moves").over(Window.partitionBy("from_severity"))
    return counted.withColumn("share", F.try_divide(F.col("moves"), all_moves))
