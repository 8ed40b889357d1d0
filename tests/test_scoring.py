import json

import pandas as pd

from riskspark.plans import scoring

INPUTS = ["SK_ID_CURR", "EXT_SOURCE_1", "DAYS_BIRTH"]


def _decode(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "request_id long, payload string")
    return {r["request_id"]: (r["error"], r["n_features"], r["n_model_inputs"])
            for r in scoring.decode_requests(df, INPUTS).collect()}


def test_request_error_kinds(spark):
    # Made-up request bodies covering each decoding rule.
    got = _decode(spark, [
        '{"features": {"EXT_SOURCE_1": 0.5, "DAYS_BIRTH": "-100", "other": "x"}}',
        '{"features": {}}',
        '{"features": {"EXT_SOURCE_1": NaN, "DAYS_BIRTH": Infinity, "SK_ID_CURR": "Infinity"}}',
        '{"features": {"EXT_SOURCE_1": "x"}}',
        '{"features": {"EXT_SOURCE_1": true}}',
        '{"features": {"EXT_SOURCE_1": null}}',
        '{"features": "{\\"EXT_SOURCE_1\\": 1}"}',
        '{"nothing": 1}',
        '{"features": 3}',
        '[1, 2]',
        '{broken',
        None,
        '{"features": {"ext_source_1": "x"}}',
    ])
    assert got == {
        0: (None, 3, 2), 1: (None, 0, 0), 2: (None, 3, 3), 3: ("bad_value", 1, 1), 4: ("bad_value", 1, 1),
        5: (None, 1, 1), 6: ("no_features", None, None), 7: ("no_features", None, None),
        8: ("no_features", None, None), 9: ("bad_json", None, None), 10: ("bad_json", None, None),
        11: ("bad_json", None, None), 12: (None, 1, 0)}


def test_only_json_and_plain_numbers_pass(spark):
    # Made-up bodies that a lenient reader takes for valid.
    got = _decode(spark, [
        '{"features": {"DAYS_BIRTH": 1}} trailing',
        '{"features": {"DAYS_BIRTH": 1}}, {"features": {}}',
        '{"features": {"DAYS_BIRTH": 1}}, "w": 2',
        "{'features': {'DAYS_BIRTH': 1}}",
        '{"features": {"DAYS_BIRTH": "12d"}}',
        '{"features": {"DAYS_BIRTH": "0x1p3"}}',
        '{"features": {"DAYS_BIRTH": " -1.5e3 "}}',
    ])
    assert [got[i][0] for i in range(7)] == ["bad_json"] * 4 + ["bad_value"] * 2 + [None]


def _is_number(text):
    try:
        float(text)
        return True
    except ValueError:
        return False


def _python_decode(payload, inputs):
    try:
        body = json.loads(payload)
    except Exception:
        return ("bad_json", None, None)
    if not isinstance(body, dict):
        return ("bad_json", None, None)
    f = body.get("features")
    if not isinstance(f, dict):
        return ("no_features", None, None)
    err = None
    for k, v in f.items():
        if k not in inputs or v is None or (isinstance(v, (int, float)) and not isinstance(v, bool)):
            continue
        if isinstance(v, str) and _is_number(v):
            continue
        err = "bad_value"
    return (err, len(f), sum(1 for k in f if k in inputs))


def _or(n):
    return -1 if n is None else n


def test_decoding_matches_python_json_on_real_requests(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = f"{data_dir}/{folder}"
        app = spark.read.parquet(f"{root}/application.parquet")
        inputs = scoring.request_model_inputs(app)
        got = sorted((r["request_id"], r["error"] or "", _or(r["n_features"]), _or(r["n_model_inputs"]))
                     for r in scoring.validation_rows(spark.read.parquet(f"{root}/score_requests.parquet"),
                                                      inputs).collect())
        pdf = pd.read_parquet(f"{root}/score_requests.parquet")
        want = []
        for rid, p in zip(pdf.request_id, pdf.payload):
            e, n, m = _python_decode(p, set(inputs))
            want.append((int(rid), e or "", _or(n), _or(m)))
        assert got == sorted(want)
