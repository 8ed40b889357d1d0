"""Statistics fitted on training rows and applied unchanged to any rows.

Numeric inputs: gaps (NULL, NaN, infinities) are filled with the exact
median, then centred and divided by the population standard deviation
(1 when it is 0). String inputs: gaps are filled with the most frequent
value (smallest on ties), then one-hot encoded over the sorted training
categories; unseen values give all zeros.

Only fitted statistics (one value per column or category) reach the
driver; all passes over rows are Spark aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import finite_or_null

MEDIAN_ACCURACY = 10_000
# Values of a column that are ranked one by one.
MAX_RANKED = 20_000


def _long_values(df: DataFrame, columns: list[str], value_type: str, clean=finite_or_null) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), clean(F.col(c).cast(value_type)).alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs))


@dataclass
class _Bracket:
    """A range that is known to hold both middle values of a column."""

    n: int
    below: int = 0
    inside: int = 0
    low: float = float("-inf")
    high: float = float("inf")
    margin: float = 4.0 / MEDIAN_ACCURACY
    # Set when the values at the cuts themselves fill the bracket.
    tight: bool = False

    @property
    def middle(self) -> tuple[int, int]:
        """Ranks of the two middle values, the same for an odd number."""
        return (self.n + 1) // 2, self.n // 2 + 1

    def contains(self, value: Column) -> Column:
        return (value >= F.lit(self.low)) & (value <= F.lit(self.high))


def _narrowed(df: DataFrame, brackets: dict[str, _Bracket], accuracy: int) -> None:
    """Cut each bracket down to what lies near the middle: one scan to guess the cuts, one to check them."""
    values = {c: finite_or_null(F.col(c).cast("double")) for c in brackets}
    guesses = []
    for i, (c, b) in enumerate(brackets.items()):
        shares = [(rank - b.below) / b.inside for rank in b.middle]
        near = [max(0.0, shares[0] - b.margin), min(1.0, shares[1] + b.margin)]
        guesses.append(F.percentile_approx(F.when(b.contains(values[c]), values[c]), near, accuracy).alias(f"q{i}"))
    guess = df.agg(*guesses).first()
    tried = {c: replace(b, low=guess[f"q{i}"][0], high=guess[f"q{i}"][1]) for i, (c, b) in enumerate(brackets.items())}
    counts = df.agg(*[x for i, (c, b) in enumerate(tried.items()) for x in (
        F.count_if(values[c] < F.lit(b.low)).alias(f"b{i}"), F.count_if(b.contains(values[c])).alias(f"k{i}"))]).first()
    for i, (c, b) in enumerate(tried.items()):
        below, inside = counts[f"b{i}"], counts[f"k{i}"]
        if below < b.middle[0] and b.middle[1] <= below + inside:
            brackets[c] = replace(b, below=below, inside=inside, tight=(b.low, b.high) == (brackets[c].low, brackets[c].high))
        else:
            brackets[c].margin *= 8  # The sketch was off: guess again, more widely.


def exact_medians(df: DataFrame, columns: list[str], accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """``(column, n_values, median)``: exact medians of finite values.

    The median is the middle value, or the mean of the two middle values. Each
    column's middle is bracketed by quantile sketches, again and again until no more
    than ``MAX_RANKED`` values lie inside, or only repeats of a few; all columns share each scan. Only the
    values inside a bracket become rows of their own and are ranked.
    """
    spark, schema = df.sparkSession, "column string, n_values bigint, median double"
    if not columns:
        return spark.createDataFrame([], schema)
    counts = df.agg(*[F.count(finite_or_null(F.col(c).cast("double"))).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    brackets = {c: _Bracket(counts[i], inside=counts[i]) for i, c in enumerate(columns)}
    while wide := {c: b for c, b in brackets.items() if b.inside > MAX_RANKED and b.low < b.high and not b.tight}:
        _narrowed(df, wide, accuracy)
        brackets |= wide
    medians = {c: b.low for c, b in brackets.items() if b.low == b.high}
    ranked = {c: b for c, b in brackets.items() if b.n and c not in medians}
    if ranked:
        clean = {c: finite_or_null(F.col(c).cast("double")) for c in ranked}
        inside = F.array(*[F.when(b.contains(clean[c]), F.struct(F.lit(c).alias("column"), clean[c].alias("value"))) for c, b in ranked.items()])
        values = df.select(F.inline(F.filter(inside, lambda pair: pair.isNotNull())))
        places = spark.createDataFrame([(c, b.below, *b.middle) for c, b in ranked.items()], "column string, below bigint, r1 bigint, r2 bigint")
        upto = F.sum("k").over(Window.partitionBy("column").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        rank = F.col("below") + F.col("upto")
        holds = lambda r: (rank >= F.col(r)) & (rank - F.col("k") < F.col(r))
        middle = (values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("k")).withColumn("upto", upto)
                  .join(F.broadcast(places), "column").groupBy("column")
                  .agg(F.max(F.when(holds("r1"), F.col("value"))).alias("v1"), F.max(F.when(holds("r2"), F.col("value"))).alias("v2")))
        medians |= {r["column"]: (r["v1"] + r["v2"]) / 2.0 for r in middle.collect()}
    return spark.createDataFrame([(c, b.n, medians.get(c)) for c, b in brackets.items()], schema)


def approx_medians(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """``(column, n_values, approx_median)`` from one sketch aggregate.

    The returned value is a value of the column whose rank lies within
    ``n / accuracy`` of the middle rank.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = finite_or_null(F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, 0.5, accuracy).alias(f"m{i}")]
    agg = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n{i}").cast("bigint").alias("n_values"),
                                 F.col(f"m{i}").cast("double").alias("approx_median"))
                        for i, c in enumerate(columns)])
    return agg.select(F.inline(entries))


def scaling_stats(df: DataFrame, medians: dict[str, float]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation (1 when 0) after median filling, per column."""
    cols = [c for c, m in medians.items() if m is not None]
    if not cols:
        return {}
    aggs = []
    for i, c in enumerate(cols):
        filled = F.coalesce(finite_or_null(F.col(c).cast("double")), F.lit(float(medians[c])))
        aggs += [F.avg(filled).alias(f"a{i}"), F.stddev_pop(filled).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(cols):
        sd = row[f"s{i}"]
        out[c] = (float(row[f"a{i}"]), float(sd) if sd else 1.0)
    return out


def category_modes(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column, mode, count)``: most frequent non-NULL value, smallest on ties.

    Two aggregates, no window: value counts per column, then the top count
    and the smallest value reaching it. All-NULL columns get a NULL mode.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "column string, mode string, count bigint")
    counts = (_long_values(df, columns, "string", clean=lambda c: c).where(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("count")))
    top = counts.groupBy("column").agg(F.max("count").alias("top"))
    modes = (counts.join(top, "column").where(F.col("count") == F.col("top"))
             .groupBy("column").agg(F.min("value").alias("mode"), F.max("count").alias("count")))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, pos int")
    return (names.join(modes, "column", "left").orderBy("pos")
            .select("column", "mode", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def category_vocabulary(df: DataFrame, modes: dict[str, str | None]) -> DataFrame:
    """``(column, category, position)``: sorted distinct values after mode filling.

    Values are ordered by code point. A column with no value has no rows.
    """
    cols = [c for c, m in modes.items() if m is not None]
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, category string, position int")
    filled = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit(modes[c])).alias(c) for c in cols])
    distinct = _long_values(filled, cols, "string", clean=lambda c: c).distinct()
    # One task per column, holding only that column's distinct categories.
    w = Window.partitionBy("column").orderBy("value")
    return distinct.select("column", F.col("value").alias("category"),
                           (F.row_number().over(w) - 1).cast("int").alias("position"))


def class_weights(df: DataFrame, label: str = "TARGET", scheme: str = "balanced",
                  fixed: dict[int, float] | None = None, n_classes: int = 2) -> dict[int, float]:
    """Row weight per label present: ``n / (n_classes * n_label)`` or a fixed map."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()
              if r[label] is not None}
    if scheme == "balanced":
        total = sum(counts.values())
        return {int(k): total / (n_classes * v) for k, v in counts.items()}
    fixed = fixed or {0: 1.0, 1: 5.0}
    return {int(k): float(fixed[int(k)]) for k in counts}


def weight_column(weights: dict[int, float], label: str = "TARGET") -> Column:
    return F.element_at(F.create_map(*[x for k, v in sorted(weights.items())
                                       for x in (F.lit(k), F.lit(float(v)))]),
                        F.col(label).cast("int"))


@dataclass
class DesignSpec:
    """Fitted design: filled and scaled numeric slots, then one-hot slots."""

    numeric: list[str]
    medians: dict[str, float]
    scaling: dict[str, tuple[float, float]]
    categorical: list[str]
    modes: dict[str, str]
    vocabulary: dict[str, list[str]] = field(default_factory=dict)

    def slots(self) -> list[tuple[int, str]]:
        names = list(self.numeric)
        for c in self.categorical:
            names += [f"{c}={v}" for v in self.vocabulary[c]]
        return list(enumerate(names))

    def numeric_exprs(self) -> list[Column]:
        out = []
        for c in self.numeric:
            mean, scale = self.scaling[c]
            filled = F.coalesce(finite_or_null(F.col(c).cast("double")), F.lit(float(self.medians[c])))
            out.append(((filled - F.lit(mean)) / F.lit(scale)).alias(c))
        return out

    def filled_category(self, c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(self.modes[c]))

    def _indexed(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Each string column's position in its vocabulary, one past the end for unseen values.

        Categories are looked up in a hash table, so the plan doesn't grow with their number.
        """
        places = [f"__i{i}" for i in range(len(self.categorical))]
        indexed = df.select("*", *[self.filled_category(c).alias(f"__c{i}") for i, c in enumerate(self.categorical)])
        for i, c in enumerate(self.categorical):
            indexed = StringIndexerModel.from_labels(self.vocabulary[c], f"__c{i}", places[i], "keep").transform(indexed)
        return indexed, places

    def long_form(self, df: DataFrame, key: str = "SK_ID_CURR") -> DataFrame:
        """One row per (key, numeric slot) and per (key, string column in vocabulary)."""
        entries = []
        for slot, (c, expr) in enumerate(zip(self.numeric, self.numeric_exprs())):
            entries.append(F.struct(F.lit(slot).alias("slot"), F.lit(c).alias("feature"),
                                    expr.cast("double").alias("value")))
        base = len(self.numeric)
        indexed, places = self._indexed(df)
        for i, (c, place) in enumerate(zip(self.categorical, places)):
            size = len(self.vocabulary[c])
            slot = F.when(F.col(place) < size, (F.col(place) + base).cast("int"))
            entries.append(F.struct(slot.alias("slot"), F.concat(F.lit(f"{c}="), F.col(f"__c{i}")).alias("feature"),
                                    F.lit(1.0).alias("value")))
            base += size
        return (indexed.select(F.col(key).alias(key), F.inline(F.array(*entries)))
                .where(F.col("slot").isNotNull()))

    def vectors(self, df: DataFrame, keep: list[str], output: str = "features") -> DataFrame:
        """Design vectors in slot order, sparse where that is shorter, next to the ``keep`` columns."""
        indexed, places = self._indexed(df)
        numeric = [f"__s{i}" for i in range(len(self.numeric))]
        # Of the categories only their number is passed on: as names of slots, empty texts aren't allowed.
        counted = [F.col(p).alias(p, metadata={"ml_attr": {"type": "nominal", "num_vals": len(self.vocabulary[c]) + 1}})
                   for p, c in zip(places, self.categorical)]
        wide = indexed.select(*keep, *[e.alias(s) for s, e in zip(numeric, self.numeric_exprs())], *counted)
        hot = [f"__h{i}" for i in range(len(places))]
        if places:
            # The last position, that of unseen values, gets no slot.
            wide = OneHotEncoder(inputCols=places, outputCols=hot, dropLast=True).fit(wide).transform(wide)
        return VectorAssembler(inputCols=numeric + hot, outputCol=output).transform(wide).select(*keep, output)


def fit_design(train: DataFrame, numeric: list[str], categorical: list[str]) -> DesignSpec:
    """Fit medians, scaling, modes and vocabulary on ``train`` only."""
    med = {r["column"]: r["median"] for r in exact_medians(train, numeric).collect()}
    kept = [c for c in numeric if med.get(c) is not None]
    scaling = scaling_stats(train, {c: med[c] for c in kept})
    modes = {r["column"]: r["mode"] for r in category_modes(train, categorical).collect()}
    cats = [c for c in categorical if modes.get(c) is not None]
    vocab: dict[str, list[str]] = {c: [] for c in cats}
    for r in category_vocabulary(train, {c: modes[c] for c in cats}).orderBy("column", "position").collect():
        vocab[r["column"]].append(r["category"])
    return DesignSpec(kept, {c: med[c] for c in kept}, scaling, cats, {c: modes[c] for c in cats}, vocab)
