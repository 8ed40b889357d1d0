import json
from pathlib import Path

import pytest

from riskspark.sources.catalog import (
    Catalog, MissingColumnsError, MissingStageError, MissingTableFileError, UnknownTableError, read_json_report,
    read_stage, require_columns, write_csv_report, write_json_report, write_stage,
)


def test_unknown_and_missing_tables_are_different_errors(spark, tmp_path, sf001):
    with pytest.raises(UnknownTableError, match="nope"):
        Catalog(spark, sf001).scan("nope")
    with pytest.raises(MissingTableFileError, match="bureau"):
        Catalog(spark, str(tmp_path)).scan("bureau")


def test_missing_columns_lists_all(spark):
    df = spark.createDataFrame([(1,)], "a long")
    with pytest.raises(MissingColumnsError) as err:
        require_columns(df, ["a", "b", "c"], "t")
    assert err.value.missing == ["b", "c"] and "'t'" in str(err.value)


def test_stage_roundtrip_overwrites_and_keeps_values(spark, tmp_path):
    inf = float("inf")
    df = spark.createDataFrame([(1, inf, None), (2, -inf, 0.5)], "k long, a double, b double")
    write_stage(df, str(tmp_path), "s")
    write_stage(df, str(tmp_path), "s")
    back = read_stage(spark, str(tmp_path), "s")
    assert back.dtypes == df.dtypes and sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(MissingStageError, match="never_written"):
        read_stage(spark, str(tmp_path), "never_written")


def test_projection_reaches_the_scan(spark, sf001):
    df = Catalog(spark, sf001).scan("bureau", ["SK_ID_CURR"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<SK_ID_CURR:bigint>" in plan


def test_reports_are_one_plain_file(spark, tmp_path):
    df = spark.createDataFrame([("a", 0.5), ("b", None)], "model string, score double").repartition(2)
    path = write_csv_report(df, str(tmp_path), "scores")
    (part,) = Path(path).glob("part-*")
    header, *lines = part.read_text().splitlines()
    assert header == "model,score" and sorted(lines) == ["a,0.5", "b,"]
    path = write_json_report(df, str(tmp_path), "scores_json")
    (part,) = Path(path).glob("part-*")
    assert sorted((json.loads(line) for line in part.read_text().splitlines()), key=str) == [
        {"model": "a", "score": 0.5}, {"model": "b"}]
    assert sorted(read_json_report(spark, str(tmp_path), "scores_json", df.schema).collect()) == sorted(df.collect())
    with pytest.raises(MissingStageError, match="absent"):
        read_json_report(spark, str(tmp_path), "absent", df.schema)
