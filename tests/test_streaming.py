import shutil

from pyspark.sql import functions as F

from riskspark.plans import scoring
from riskspark.streaming.jobs import request_validation_stream
from riskspark.streaming.requests import SOURCE, StreamPaths, await_all, request_stream, start, validation_outputs


def test_validation_stream_restart_neither_loses_nor_repeats(spark, sf001, tmp_path):
    src = spark.read.parquet(f"{sf001}/score_requests.parquet")
    inputs = scoring.request_model_inputs(spark.read.parquet(f"{sf001}/application.parquet"))
    landing = tmp_path / "landing"
    parts = src.randomSplit([0.5, 0.5], seed=1)
    parts[0].write.parquet(str(tmp_path / "p0"))
    parts[1].write.parquet(str(tmp_path / "p1"))
    shutil.copytree(tmp_path / "p0", landing)
    paths = StreamPaths(str(tmp_path / "out"))
    await_all(start(request_stream(spark, str(landing), src.schema, file_glob="*.parquet"), validation_outputs(inputs), paths))
    first = spark.read.parquet(paths.sink("validated")).count()
    for f in (tmp_path / "p1").glob("*.parquet"):
        shutil.copy(f, landing / ("b-" + f.name))
    # A restart from the same checkpoint picks up only the new file.
    await_all(start(request_stream(spark, str(landing), src.schema, file_glob="*.parquet"), validation_outputs(inputs), paths))
    out = spark.read.parquet(paths.sink("validated")).drop(SOURCE)
    batch = scoring.validation_rows(src, inputs)
    assert first == parts[0].count()
    assert out.count() == src.count()
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0
    quarantine = spark.read.parquet(paths.sink("quarantine"))
    assert quarantine.count() == batch.where(F.col("error").isNotNull()).count()


def test_validation_stream_reads_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    shutil.copy(f"{sf0001}/application.parquet", tmp_path / "application.parquet")
    requests = spark.read.parquet(f"{sf0001}/score_requests.parquet")
    requests.repartition(3).write.parquet(str(tmp_path / "score_requests.parquet"))
    assert request_validation_stream(spark, str(tmp_path)).count() == requests.count()


def test_stream_equals_batch_after_files_change(spark, sf0001, tmp_path):
    """Files of the table are added, replaced under the same name and removed between runs."""
    shutil.copy(f"{sf0001}/application.parquet", tmp_path / "application.parquet")
    inputs = scoring.request_model_inputs(spark.read.parquet(str(tmp_path / "application.parquet")))
    requests = spark.read.parquet(f"{sf0001}/score_requests.parquet").coalesce(1)
    table = tmp_path / "score_requests.parquet"
    table.mkdir()

    def put(name, rows):
        rows.write.mode("overwrite").parquet(str(tmp_path / "part"))
        shutil.copy(next((tmp_path / "part").glob("part-*.parquet")), table / name)

    def check():
        stream = request_validation_stream(spark, str(tmp_path))
        batch = scoring.validation_rows(spark.read.parquet(str(table)), inputs)
        assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0

    put("a.parquet", requests)
    put("b.parquet", requests.limit(5))
    check()
    put("c.parquet", requests.limit(7))
    put("b.parquet", requests.where("channel is not null").limit(3))
    check()
    check()
    (table / "a.parquet").unlink()
    put("b.parquet", requests.limit(4))
    check()
