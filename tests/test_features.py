import math
from pathlib import Path

import duckdb
import pytest

from riskspark.plans import features as feat
from riskspark.plans import jobs

SQL_DIR = Path(feat.__file__).resolve().parent / "sql"
TABLES = ["application", "bureau", "bureau_balance", "previous_application", "pos_cash_balance",
          "installments_payments", "credit_card_balance"]
INF = float("inf")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v if math.isinf(v) else round(v, 6)
    return v


def _duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _loans(spark):
    prev = spark.createDataFrame([(10, 1), (11, 1), (12, 1), (20, 2), (30, 3)], "SK_ID_PREV long, SK_ID_CURR long")
    inst = spark.createDataFrame(
        [(10, -90.0, -84.0, 100.0, 80.0), (10, -60.0, -62.0, 100.0, 100.0), (10, -30.0, None, 100.0, None),
         (11, -30.0, -20.0, 50.0, 50.0), (30, -30.0, None, 70.0, None), (99, -30.0, -1.0, 10.0, 10.0)],
        "SK_ID_PREV long, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double")
    cards = spark.createDataFrame(
        [(10, -1, 50.0, 100.0, 0), (10, -2, 10.0, 0.0, 5), (11, -1, 25.0, 100.0, None), (20, -1, 0.0, 0.0, 0),
         (20, -2, 30.0, 100.0, 0), (30, -1, 5.0, 0.0, 0), (30, -2, -5.0, 0.0, 0)],
        "SK_ID_PREV long, MONTHS_BALANCE int, AMT_BALANCE double, AMT_CREDIT_LIMIT_ACTUAL double, SK_DPD long")
    return prev, inst, cards


def _by_key(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_installment_features_hand_computed(spark):
    prev, inst, _ = _loans(spark)
    got = _by_key(feat.installment_features(inst, prev).select("SK_ID_CURR", *feat.INSTALLMENT_FEATURES))
    assert got[1][0] == 2 and got[1][1] == pytest.approx(2 / 3) and got[1][2:] == (10.0, 6.0, -5.0)
    assert got[2] == (0, None, None, None, None)
    assert got[3] == (1, 0.0, None, None, None)
    assert set(got) == {1, 2, 3}


def test_card_and_pos_features_hand_computed(spark):
    prev, _, cards = _loans(spark)
    cc = _by_key(feat.card_features(cards, prev).select("SK_ID_CURR", *feat.CARD_FEATURES))
    assert cc[1] == (2, INF, INF, 0.25, 5)
    assert cc[2][0] == 1 and cc[2][1] == pytest.approx(0.3) and cc[2][2:] == (0.3, 0.0, 0)
    assert cc[3] == (1, None, INF, 0.0, 0)
    pos = _by_key(feat.pos_features(cards.drop("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL"), prev)
                  .select("SK_ID_CURR", *feat.POS_FEATURES))
    assert pos == {1: (2, 0.25, 5, -2, -1), 2: (1, 0.0, 0, -2, -1), 3: (1, 0.0, 0, -2, -1)}


def test_bureau_and_balance_hand_computed(spark):
    bureau = spark.createDataFrame(
        [(1, 100, 100.0, 50.0), (1, 101, 300.0, None), (2, 200, None, None), (3, 300, 0.0, 10.0), (None, 400, 5.0, 5.0)],
        "SK_ID_CURR long, SK_ID_BUREAU long, AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double")
    balance = spark.createDataFrame(
        [(100, -1, "C"), (100, -2, "2"), (100, -3, "?"), (100, -4, None), (101, -1, "5"), (999, -1, "1")],
        "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string")
    b = _by_key(feat.bureau_features(bureau).select(
        "SK_ID_CURR", "bureau_AMT_CREDIT_SUM_sum", "bureau_AMT_CREDIT_SUM_DEBT_sum", "bureau_credit_count",
        "bureau_debt_to_credit_ratio"))
    assert b == {1: (400.0, 50.0, 2, 0.125), 2: (0.0, 0.0, 1, None), 3: (0.0, 10.0, 1, INF)}
    bb = _by_key(feat.bureau_balance_features(balance, bureau).select("SK_ID_CURR", *feat.BUREAU_BALANCE_FEATURES))
    assert bb == {1: (2, 5, 2.75, -4, -1), 2: (0, None, None, None, None), 3: (0, None, None, None, None)}


def test_absent_optional_measures_drop_columns(spark):
    bureau = spark.createDataFrame([(1, 7, 10.0)], "SK_ID_CURR long, SK_ID_BUREAU long, AMT_CREDIT_SUM double")
    cols = feat.bureau_features(bureau).columns
    assert "bureau_AMT_CREDIT_SUM_mean" in cols and "bureau_debt_to_credit_ratio" not in cols
    pos = spark.createDataFrame([(1, -1), (1, -2)], "SK_ID_PREV long, MONTHS_BALANCE int")
    assert feat.pos_by_loan(pos).select("pos_late_ratio", "pos_late_days_max").first() == (0.0, 0)


def test_nan_is_missing_and_nulls_keys_are_dropped(spark):
    # Made-up rows: a NaN amount and a NULL owner.
    prev = spark.createDataFrame([(1, 10, float("nan"), 5.0, -1), (1, 11, 4.0, None, -2), (None, 12, 9.0, 9.0, -3)],
                                 "SK_ID_CURR long, SK_ID_PREV long, AMT_APPLICATION double, AMT_CREDIT double, "
                                 "DAYS_DECISION long")
    row = feat.previous_features(prev).collect()
    assert len(row) == 1
    r = row[0].asDict()
    assert r["prev_AMT_APPLICATION_mean"] == 4.0 and r["prev_AMT_APPLICATION_sum"] == 4.0
    assert r["prev_app_count"] == 2 and r["prev_DAYS_DECISION_sum"] == -3


def test_both_infinities_make_a_null_mean(spark):
    cards = spark.createDataFrame([(1, -1, 5.0, 0.0, 0), (1, -2, -5.0, 0.0, 0)],
                                  "SK_ID_PREV long, MONTHS_BALANCE int, AMT_BALANCE double, "
                                  "AMT_CREDIT_LIMIT_ACTUAL double, SK_DPD long")
    r = feat.card_by_loan(cards).first()
    assert r["cc_utilization_mean"] is None and r["cc_utilization_max"] == INF


def test_model_table_keeps_every_applicant(spark, sf001):
    model = jobs.model_table_merge(spark, sf001)
    app = spark.read.parquet(f"{sf001}/application.parquet")
    assert model.count() == app.count()
    assert len(model.columns) == len(app.columns) - 1 + 50
    assert model.columns[-50:] == feat.engineered_feature_names()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    pay = spark.read.parquet(f"{sf001}/installments_payments.parquet")
    prev = spark.read.parquet(f"{sf001}/previous_application.parquet")
    a = feat.installment_features(pay.repartition(1), prev.repartition(1))
    b = feat.installment_features(pay.repartition(13, "NUM_INSTALMENT_NUMBER"), prev.repartition(7))
    assert _rows(a) == _rows(b)


def _rows(df):
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def test_restricted_features_equal_full_features(spark, data_dir):
    root = f"{data_dir}/odd"
    tables = jobs.raw_tables(spark, root, ["bureau", "bureau_balance", "previous_application", "pos_cash_balance",
                                           "installments_payments", "credit_card_balance"])
    app = spark.read.parquet(f"{root}/application.parquet")
    some = app.where("TARGET IS NULL").select("SK_ID_CURR")
    base = app.drop("TARGET")
    full = feat.model_table(base, feat.feature_families(tables)).join(some, "SK_ID_CURR", "left_semi")
    part = feat.model_table(base.join(some, "SK_ID_CURR", "left_semi"),
                            feat.feature_families(feat.restrict_to_customers(tables, some)))
    assert full.count() == some.count()
    assert _rows(full) == _rows(part)


def test_two_level_rollup_reproduces_pos_features(spark, sf001):
    from pyspark.sql import functions as F

    from riskspark.operators.rollup import two_level_rollup
    pos = spark.read.parquet(f"{sf001}/pos_cash_balance.parquet")
    prev = spark.read.parquet(f"{sf001}/previous_application.parquet")
    generic = two_level_rollup(
        pos.withColumn("is_late", F.when(F.col("SK_DPD") > 0, 1).otherwise(0)), prev, "SK_ID_PREV",
        [F.count("MONTHS_BALANCE").alias("n"), F.avg("is_late").alias("late"), F.max("SK_DPD").alias("dpd")],
        [F.count("n").alias("pos_prev_count"), F.avg("late").alias("pos_late_ratio"),
         F.max("dpd").alias("pos_late_days_max")])
    specific = feat.pos_features(pos, prev).select("SK_ID_CURR", "pos_prev_count", "pos_late_ratio",
                                                   "pos_late_days_max")
    assert _rows(generic) == _rows(specific)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_roll_rates_equal_their_sql(spark, data_dir, folder):
    rates = jobs.bureau_roll_rates(spark, f"{data_dir}/{folder}")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW bureau_balance AS SELECT * FROM read_parquet('{data_dir}/{folder}/bureau_balance.parquet')")
    sql = (SQL_DIR / "bureau_roll_rates.sql").read_text()
    found = sorted(map(tuple, rates.collect()))
    assert len(found) == 36 and found == sorted(con.execute(sql).fetchall())


def test_roll_rates_of_odd_histories(spark):
    months = [
        (1, -13, "0"), (1, -12, "1"), (1, -11, "2"), (1, -1, "X"), (1, 0, "3"), (1, 1, "C"),  # Over the ends of years.
        (2, -5, "1"), (2, -5, "4"), (2, -5, "4"), (2, -4, None), (2, -2, "5"),  # Repeated months, no status, a gap.
        (3, -24, "5"), (4, -23, "5"), (4, -12, "2"), (5, -13, "2"),  # Months of other credits don't follow.
        (None, -3, "1"), (None, -2, "1"), (6, None, "1"), (6, None, "2"), (6, -1, " 1"), (6, 0, "1"),
        (7, -2**31, "2"), (7, -2**31 + 1, "2"),
    ]
    history = spark.createDataFrame(months, "SK_ID_BUREAU bigint, MONTHS_BALANCE int, STATUS string")
    found = {(r["from_severity"], r["to_severity"]): (r["moves"], r["share"]) for r in feat.roll_rates(history).collect()}
    assert len(found) == 36
    assert {k: v for k, v in found.items() if v[0]} == {
        (0, 1): (2, 2 / 3), (0, 3): (1, 1 / 3), (1, 2): (1, 1.0), (2, 2): (1, 1.0), (3, 0): (1, 1.0), (4, 0): (1, 1.0)}
    assert found[0, 0] == (0, 0.0) and found[5, 5] == (0, None)
    none = feat.roll_rates(history.where("SK_ID_BUREAU = 0")).collect()
    assert len(none) == 36 and all(r["moves"] == 0 and r["share"] is None for r in none)
