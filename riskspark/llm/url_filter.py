"""Allow and block verdicts for urls: explicit rules first, a learned model for the rest.

The model is a logistic regression on hashed character n-grams of host and
path. It is fitted on a table of labelled urls small enough to keep in hand.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NGRAM_SIZES = (3, 4, 5)
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path without query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null.

    A rule is a host, from which subdomains inherit, and the start of a path.
    """
    ordered = sorted(rules, key=lambda r: (-len(r), r))
    if not ordered:
        return F.lit(None).cast("struct<rule:string,verdict:string>")
    known = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(rules[r]).alias("verdict"),
                               F.lit("." + r.partition("/")[0]).alias("host"),
                               F.lit("/" + r.partition("/")[2]).alias("path")) for r in ordered))
    return F.get(F.filter(known, lambda r: F.endswith(F.concat(F.lit("."), host), r["host"])
                          & F.startswith(path, r["path"])), F.lit(0))


def _ngrams(part: Column, tag: str) -> Column:
    """Character n-grams of a host or path between two end marks, tagged with the part."""
    text = F.concat(F.lit("^"), part, F.lit("$"))
    last = F.char_length(text)
    return F.flatten(F.array(*(
        F.when(last >= n, F.transform(F.sequence(F.lit(1), last - n + 1),
                                      lambda i, n=n: F.concat(F.lit(tag), F.substr(text, i, F.lit(n)))))
        .otherwise(F.array().cast("array<string>")) for n in NGRAM_SIZES)))


def _with_ngrams(urls: DataFrame) -> DataFrame:
    return urls.withColumn("ngrams", F.concat(_ngrams(F.col("host"), "host "), _ngrams(F.col("path"), "path ")))


def fit_url_model(labelled: DataFrame, url_col: str = "url", blocked_col: str = "blocked",
                  features: int = 1 << 14, regularisation: float = 0.001) -> PipelineModel:
    """Learn from urls labelled 1 (block) or 0 (allow); other labels and null urls are left out."""
    rows = labelled.select(url_host(labelled[url_col]).alias("host"), url_path(labelled[url_col]).alias("path"),
                           labelled[blocked_col].cast("double").alias("label"))
    rows = _with_ngrams(rows.filter("label in (0, 1) and host <> ''")).coalesce(1).cache()
    stages = [HashingTF(numFeatures=features, binary=True, inputCol="ngrams", outputCol="features"),
              LogisticRegression(regParam=regularisation, maxIter=50, standardization=False)]
    model = Pipeline(stages=stages).fit(rows)
    rows.unpersist()
    return model


def judge_urls(pages: DataFrame, rules: dict[str, str], model: PipelineModel, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Id, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_probability`` of each row's url.

    The longest fitting rule decides; without one (``rule`` is null) the model
    does. A null url, or one without ``://``, has an empty host and path and is
    judged like any other. Repeated rows each give a row.
    """
    urls = pages.select(pages[id_col].alias("id"), url_host(pages[url_col]).alias("host"),
                        url_path(pages[url_col]).alias("path"))
    urls = urls.withColumn("matched", matching_rule(F.col("host"), F.col("path"), rules))
    scored = model.transform(_with_ngrams(urls))
    verdict = F.coalesce("matched.verdict", F.when(F.col("prediction") == 1, "block").otherwise("allow"))
    return scored.select(F.col("id").alias(id_col), "host", "path", F.col("matched.rule").alias("rule"),
                         verdict.alias("verdict"), vector_to_array("probability")[1].alias("blocked_probability"))
