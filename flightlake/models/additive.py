"""Additive models with one effect per factor level, such as an individual carrier."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit

from flightlake.sources.literals import create_literal_df
from flightlake.sources.scratch import materialize_with_metrics

_EFFECTS_SCHEMA = "factor string, label string, effect double"
_MAX_LEVELS = 2**31 - 1


@dataclass(frozen=True)
class AdditiveModel:
    """An ``intercept`` and a table of ``effects`` keyed by ``factor`` and ``label``."""

    factors: Sequence[str]
    intercept: float
    effects: DataFrame

    def with_sum(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a column of the intercept plus each row's effects. Null and unseen levels add 0."""
        scored = df.withColumn(output_col, lit(self.intercept))
        for factor in self.factors:
            levels = self.effects.filter(col("factor") == factor)
            lookup = levels.selectExpr("label AS _label", "effect AS _effect")
            scored = (
                scored.join(lookup, expr(f"string({factor}) = _label"), "left")
                .withColumn(output_col, expr(f"{output_col} + coalesce(_effect, 0)"))
                .drop("_label", "_effect")
            )
        return scored


@dataclass(frozen=True)
class Cells:
    """The row count (``weight``) and mean ``target`` for each combination of factor levels."""

    table: DataFrame
    factors: Sequence[str]
    weight: int
    total: float

    @classmethod
    def of(cls, df: DataFrame, factors: Sequence[str], target: Column) -> Cells:
        """Aggregate ``df`` by ``factors`` in a single scan."""
        table, metrics = materialize_with_metrics(
            df.groupBy(*factors).agg(
                count("*").alias("weight"), avg(target).alias("target")
            ),
            weight=expr("coalesce(sum(weight), 0)"),
            total=expr("coalesce(sum(weight * target), 0D)"),
        )
        return cls(table, factors, **metrics)

    def level_weights(self) -> DataFrame:
        """Return the total ``weight`` for each ``factor`` and ``label``."""
        stack_args = ", ".join(
            f"'{factor}', string({factor})" for factor in self.factors
        )
        levels = self.table.selectExpr(
            f"stack({len(self.factors)}, {stack_args}) AS (factor, label)", "weight"
        )
        return levels.groupBy("factor", "label").agg(expr("sum(weight) AS weight"))


def fit_ridge(cells: Cells, penalty: float) -> AdditiveModel:
    """Fit effects around the global mean, minimising squared error plus ``penalty * effect**2``."""
    mean = cells.total / cells.weight if cells.weight else 0.0
    examples = cells.table.withColumn("label", col("target") - mean)
    estimator = LinearRegression(fitIntercept=False, tol=1e-15, maxIter=10_000)
    _, effects = _fit(estimator, cells, examples, prior={0.0: penalty})
    return AdditiveModel(cells.factors, mean, effects)


def fit_logistic(cells: Cells, prior_rows: float) -> AdditiveModel:
    """Fit log-odds effects for a 0/1 target.

    Each effect is regularized with ``prior_rows`` pseudo-observations at the base rate.
    """
    base_rate = (cells.total + 1) / (cells.weight + 2)
    examples = cells.table.selectExpr(
        *cells.factors,
        "stack(2, 1D, weight * target, 0D, weight * (1 - target)) AS (label, weight)",
    ).filter("weight > 0")
    estimator = LogisticRegression(family="binomial", tol=1e-4)
    prior = {1.0: prior_rows * base_rate, 0.0: prior_rows * (1 - base_rate)}
    return AdditiveModel(cells.factors, *_fit(estimator, cells, examples, prior))


def _fit(
    estimator: Predictor,
    cells: Cells,
    examples: DataFrame,
    prior: Mapping[float, float],
) -> tuple[float, DataFrame]:
    """Fit one coefficient per level and return the intercept and the effects.

    Regularization uses pseudo-observations: each level gets extra examples containing only that
    level, with the labels and weights in ``prior``. Unlike the estimators' built-in penalty, this
    isn't rescaled by the data, so it is exact and means the same at any dataset size.
    """
    spark = examples.sparkSession
    if not cells.weight:
        return 0.0, create_literal_df(spark, [], _EFFECTS_SCHEMA)
    level_exprs = ", ".join(f"'{factor}=' || {factor}" for factor in cells.factors)
    observed = examples.selectExpr(
        f"array_compact(array({level_exprs})) AS levels",
        "label",
        "double(weight) AS weight",
    )
    distinct_levels = cells.level_weights().filter("label IS NOT NULL")
    vectorizer = CountVectorizer(
        inputCol="levels", outputCol="features", vocabSize=_MAX_LEVELS
    )
    encoder = vectorizer.fit(
        distinct_levels.selectExpr("array(factor || '=' || label) AS levels")
    )
    levels = encoder.vocabulary
    pseudo_observations = create_literal_df(
        spark,
        [
            ([level], label, float(weight))
            for level in levels
            for label, weight in prior.items()
        ],
        observed.schema.toNullable(),
    )
    training = encoder.transform(observed.union(pseudo_observations.coalesce(1)))
    model = estimator.setWeightCol("weight").fit(training)
    effects = zip(levels, model.coefficients.toArray().tolist(), strict=True)
    rows = [(*level.split("=", 1), effect) for level, effect in effects]
    return model.intercept, create_literal_df(spark, rows, _EFFECTS_SCHEMA)
