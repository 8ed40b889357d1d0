import re

from riskspark.operators.splitting import stratified_split
from riskspark.plans import jobs, scoring


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_table_plan_stays_in_the_jvm_and_prunes_columns(spark, sf0001):
    model, _ = jobs.raw_to_model_table(spark, sf0001)
    plan = _plan(model)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    installments = [s for s in schemas if "DAYS_INSTALMENT" in s]
    assert installments and all("NUM_INSTALMENT_VERSION" not in s for s in installments)


def test_request_decoding_plan_has_no_python(spark, sf0001):
    app = spark.read.parquet(f"{sf0001}/application.parquet")
    rows = scoring.validation_rows(spark.read.parquet(f"{sf0001}/score_requests.parquet"),
                                   scoring.request_model_inputs(app))
    assert "EvalPython" not in _plan(rows)


def test_split_ranks_use_partitioned_windows(spark, sf0001):
    labels = spark.read.parquet(f"{sf0001}/application.parquet").where("TARGET IS NOT NULL") \
        .selectExpr("SK_ID_CURR", "CAST(TARGET AS INT) AS TARGET")
    plan = _plan(stratified_split(labels))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows and all(w.strip() for w in windows)
    assert "EvalPython" not in plan


def test_roll_rates_shuffle_months_once_and_by_year(spark, sf0001):
    shuffles = re.findall(r"hashpartitioning\((SK_ID_BUREAU[^)]*)\)", _plan(jobs.bureau_roll_rates(spark, sf0001)))
    assert len(shuffles) == 1 and "year" in shuffles[0]
