import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskspark.operators import profiling as prof
from riskspark.operators.key_filter import with_likely_keys
from riskspark.plans import jobs, quality


def test_key_profile_and_duplicates_with_null_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,)], "k long")
    p = prof.key_profile(df, "k", "t").first()
    assert (p["rows"], p["n_unique"], p["missing"], p["avg_rows_per_key"]) == (5, 1, 2, 5.0)
    assert [(e["key"], e["count"]) for e in p["top_5_key_counts"]] == [(1, 3)]
    d = prof.duplicate_key_count(df, "k", "t").first()
    assert (d["rows"], d["distinct_keys"], d["duplicate_rows"]) == (5, 2, 3)


def test_key_profile_without_keys(spark):
    df = spark.createDataFrame([(None,)], "k long")
    p = prof.key_profile(df, "k", "t").first()
    assert p["n_unique"] == 0 and p["avg_rows_per_key"] is None and p["top_5_key_counts"] == []


def test_top_keys_break_ties_by_key(spark):
    df = spark.createDataFrame([(k,) for k in [5, 5, 3, 3, 9, 9, 1, 2, 4, 8]], "k long")
    top = prof.key_profile(df, "k", "t").first()["top_5_key_counts"]
    assert [(e["key"], e["count"]) for e in top] == [(3, 2), (5, 2), (9, 2), (1, 1), (2, 1)]


def test_distinct_and_constant_columns_match_pandas(spark, data_dir):
    path = f"{data_dir}/odd/application.parquet"
    pdf = pd.read_parquet(path)
    got = {r["column"]: (r["n_distinct"], r["n_missing"])
           for r in prof.distinct_counts(spark.read.parquet(path)).collect()}
    want = {c: (int(pdf[c].nunique(dropna=True)), int(pdf[c].isna().sum())) for c in pdf.columns}
    assert got == want
    const = {r["column"] for r in prof.constant_columns(spark.read.parquet(path)).collect()}
    assert const == {c for c, (n, _) in want.items() if n <= 1}


def test_constant_column_values(spark):
    df = spark.createDataFrame([(1, 2.5, None, "a"), (1, float("nan"), None, "b")],
                               "a long, b double, c double, d string")
    got = {r["column"]: (r["value"], r["n_missing"]) for r in prof.constant_columns(df).collect()}
    assert got == {"a": ("1", 0), "b": ("2.5", 1), "c": (None, 2)}


def test_missing_ratios_count_nan(spark):
    df = spark.createDataFrame([(1.0, ""), (float("nan"), None), (None, "x")], "a double, b string")
    got = {r["column"]: (r["rows"], r["missing"]) for r in prof.null_ratios(df).collect()}
    assert got == {"a": (3, 2), "b": (3, 1)}


def test_table_summary_top_nulls_tie_break(spark):
    df = spark.createDataFrame([(1, None, None, 5)], "SK_ID_X long, b double, a double, c long")
    s = prof.table_summary(df, top_k=2).first()
    assert s["n_rows"] == 1 and s["n_columns"] == 4 and s["id_columns"] == ["SK_ID_X"]
    assert [e["column"] for e in s["top_null_columns"]] == ["a", "b"]
    assert s["n_constant_columns"] == 4


def test_repeated_rows_treat_nan_and_null_as_equal(spark):
    df = spark.createDataFrame([(1, float("nan"), None), (1, float("nan"), None), (2, 1.0, "x")],
                               "a long, b double, c string")
    r = prof.repeated_rows(df, "t").first()
    assert (r["rows"], r["distinct_rows"], r["repeated_rows"]) == (3, 2, 1)


def test_repeated_rows_compare_only_rows_that_may_repeat(spark, monkeypatch):
    """Of 1,000 loans with 70 months each, one has a month twice with other values and one a copy of a row."""
    compared = []
    monkeypatch.setattr(prof, "with_likely_keys", lambda *a: compared.append(with_likely_keys(*a)) or compared[-1])
    months = spark.range(70_000).selectExpr("id div 70 AS loan", "CAST(-(id % 70) AS INT) AS month", "id % 7 AS days")
    more = spark.createDataFrame([(3, -1, 99), (8, -69, 6)], months.schema)
    r = prof.repeated_rows(months.union(more), "t", "loan", "month").first()
    assert tuple(r) == ("t", 70_002, 70_001, 1)
    assert 2 <= compared[0].count() < 200


@pytest.mark.parametrize("columns", [(), ("loan", "month"), ("loan", None), ("amount", "amount"), ("gone", "lost")])
def test_repeated_rows_of_odd_tables(spark, columns):
    rows = [(1, -1, 0.0, "a"), (1, -1, -0.0, "a"), (1, -65, 0.0, "a"), (1, -1, 0.0, "A"),
            (None, -1, float("nan"), None), (None, -1, float("nan"), None), (2, None, None, ""), (2, None, None, ""),
            (2, None, None, None), (2, 0, None, None), (3, 5, 1.5, "x"), (3, 5, 1.5, "x"), (3, 5, 1.5, "x"), (4, 5, 1.5, "x")]
    df = spark.createDataFrame(rows, "loan long, month int, amount double, status string")
    assert tuple(prof.repeated_rows(df, "t", *columns).first()) == ("t", 14, 9, 5)
    assert tuple(prof.repeated_rows(df.limit(0), "t", *columns).first()) == ("t", 0, 0, 0)


def test_approx_distinct_within_bounds(spark, sf001):
    df = spark.read.parquet(f"{sf001}/installments_payments.parquet")
    approx = {r["column"]: r["approx_distinct"] for r in prof.approx_distinct_counts(df).collect()}
    exact = {r["column"]: r["n_distinct"] for r in prof.distinct_counts(df).collect()}
    for c, n in exact.items():
        if n <= 1:
            assert approx[c] == n
        else:
            assert abs(approx[c] - n) <= 0.05 * n


def test_heavy_keys_find_catch_all_keys(spark, sf001):
    df = spark.read.parquet(f"{sf001}/bureau_balance.parquet")
    exact = (df.groupBy("SK_ID_BUREAU").count().orderBy(F.desc("count"), "SK_ID_BUREAU").limit(5).collect())
    got = prof.heavy_keys(df, "SK_ID_BUREAU", 5).collect()
    assert got[0]["key"] == exact[0]["SK_ID_BUREAU"] and got[0]["approx_rows"] == exact[0]["count"]


def test_label_distribution_ranks(spark):
    df = spark.createDataFrame([(0,), (0,), (1,), (None,)], "TARGET long")
    rows = prof.label_distribution(df).orderBy("rank").collect()
    assert [(r["label"], r["count"], r["rank"]) for r in rows] == [(0, 2, 1), (1, 1, 2)]
    assert rows[0]["share"] == pytest.approx(2 / 3)


def test_profile_jobs_run(spark, sf001):
    overview = {r["table_name"]: r for r in jobs.catalog_smoke_overview(spark, sf001).collect()}
    assert len(overview) == 8 and overview["application"]["n_columns"] == 78
    orphans = jobs.history_orphan_report(spark, sf001).collect()
    assert len(orphans) == 6 and all(r["orphan_rows"] <= r["rows"] for r in orphans)
    cov = jobs.feature_coverage_report(spark, sf001).collect()
    for r in cov:
        assert r["no_parent"] + (r["parent_without_history"] or 0) + r["with_history"] == r["applicants"]


def test_owner_conflicts_small(spark):
    prev = spark.createDataFrame([(10, 1), (10, 2), (11, 3)], "SK_ID_PREV long, SK_ID_CURR long")
    # Made-up history rows: one owner mismatch, one NULL owner, one orphan loan.
    hist = spark.createDataFrame([(10, 1), (10, 2), (10, 9), (11, None), (12, 3), (11, 3)],
                                 "SK_ID_PREV long, SK_ID_CURR long")
    from riskspark.plans.quality import owner_conflicts
    r = owner_conflicts(hist, prev, "h").first()
    assert (r["rows"], r["matched_rows"], r["conflict_rows"], r["conflict_loans"]) == (6, 5, 2, 2)


def test_heavy_keys_with_few_distinct_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    got = [(r["key"], r["approx_rows"]) for r in prof.heavy_keys(df, "k", 5).collect()]
    assert got == [(1, 2), (2, 1)]


def test_approximate_counts_see_empty_strings(spark):
    df = spark.createDataFrame([("", ""), ("", "a"), (None, "")], "one string, two string")
    assert {r["column"]: r["approx_distinct"] for r in prof.approx_distinct_counts(df).collect()} == {"one": 1, "two": 2}


def test_constant_doubles_have_their_shortest_text(spark):
    values = {"a": 2e23, "b": 0.1, "c": 100.0, "d": float("inf"), "e": -1.5e-7, "f": 0.0}
    df = spark.createDataFrame([tuple(values.values())] * 2, ", ".join(f"{c} double" for c in values))
    got = {r["column"]: r["value"] for r in prof.constant_columns(df).collect()}
    assert got == {"a": "2.0E23", "b": "0.1", "c": "100.0", "d": "Infinity", "e": "-1.5E-7", "f": "0.0"}


def test_owner_conflicts_by_hand(spark):
    loans = spark.createDataFrame([(1, 10), (1, 10), (2, 20), (2, 21), (3, None), (None, 5)], "SK_ID_PREV long, SK_ID_CURR long")
    rows = [(1, 10), (1, 10), (1, 11), (1, 12), (1, None), (2, 21), (3, 7), (4, 1), (None, 5)]
    history = spark.createDataFrame(rows, "SK_ID_PREV long, SK_ID_CURR long")
    # Loan 1 has three wrong rows and loan 3 has no owner; loan 4 and the missing key are unknown.
    assert tuple(quality.owner_conflicts(history, loans, "t").first()) == ("t", 9, 7, 4, 2)
    assert tuple(quality.owner_conflicts(history.limit(0), loans, "t").first()) == ("t", 0, 0, 0, 0)
