"""Association tests between a categorical column and another categorical or numeric column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from flightlake.functions.sql_text import identifier, string_literal
from flightlake.operators.ordering import reindex_by_labels

# Chi-square upper-tail probability, computed with the Commons Math library bundled with Spark.
_CHI_SQUARE_P_VALUE_SQL = """double(reflect('org.apache.commons.math3.special.Gamma', 'regularizedGammaQ',
                                     degrees_of_freedom / 2, statistic / 2))"""


def chi_square(
    df: DataFrame, col_a: str, col_b: str, significance: float = 0.05
) -> DataFrame:
    """Run Pearson's chi-square test of independence, with Yates' correction for 2 x 2 tables.

    Only non-empty cells of the contingency table are built. Each empty cell adds its expected
    count to the statistic; those counts sum to the total minus the non-empty cells' expected counts.
    """
    contingency_df = (
        df.select(col(col_a).alias("a"), col(col_b).alias("b"))
        .groupBy("a", "b")
        .agg(expr("count(a, b) AS observed"))
        .filter("observed > 0")
        .selectExpr(
            "*",
            """sum(observed) OVER (PARTITION BY a) / sum(observed) OVER ()
               * sum(observed) OVER (PARTITION BY b) AS expected""",
        )
    )
    summary_df = contingency_df.selectExpr(
        "coalesce(sum(observed), 0) AS flights",
        "int(greatest(count(DISTINCT a) - 1, 0) * (count(DISTINCT b) - 1)) AS degrees_of_freedom",
        """sum(pow(observed - expected, 2) / expected)
           + if(count(*) < count(DISTINCT a) * count(DISTINCT b), sum(observed - expected), 0)
           AS uncorrected""",
        "max(abs(observed - expected)) AS gap",
    )
    # |observed - expected| is equal across a 2 x 2 table, so the correction is a single factor.
    statistic_sql = """CASE WHEN degrees_of_freedom > 1 THEN uncorrected
                        WHEN degrees_of_freedom = 1 AND gap > 0.5
                        THEN uncorrected * pow(1 - 0.5D / gap, 2)
                        ELSE 0D END AS statistic"""
    return (
        summary_df.selectExpr("flights", "degrees_of_freedom", statistic_sql)
        .withColumn(
            "p_value", expr(f"if(statistic = 0, 1D, {_CHI_SQUARE_P_VALUE_SQL})")
        )
        .withColumn("p_value", expr("if(p_value < 1e-300, 0D, p_value)"))
        .withColumn("dependent", col("p_value") < significance)
    )


def explained_variance(
    df: DataFrame, factors: Sequence[str], measure: str
) -> DataFrame:
    """Run a one-way ANOVA of the measure for each factor in a single scan."""
    measure_sql = identifier(measure)
    factor_cases = " ".join(
        f"WHEN grouping({identifier(name)}) = 0 THEN {string_literal(name)}"
        for name in factors
    )
    level_stats_df = (
        df.filter(f"{measure_sql} IS NOT NULL")
        .groupingSets([[name] for name in factors], *factors)
        .agg(
            expr(f"CASE {factor_cases} END AS factor"),
            expr("count(*) AS n"),
            expr(f"sum({measure_sql}) AS total"),
            # Force zero variance for a constant level to avoid dividing by rounding error.
            expr(
                f"if(min({measure_sql}) = max({measure_sql}), 0D, var_pop({measure_sql}) * count(*)) AS within"
            ),
        )
    )
    grand_mean_sql = (
        "sum(total) OVER (PARTITION BY factor) / sum(n) OVER (PARTITION BY factor)"
    )
    anova_df = (
        level_stats_df.selectExpr(
            "factor", "n", "within", f"total / n - {grand_mean_sql} AS shift"
        )
        .groupBy("factor")
        .agg(
            expr("count(*) AS levels"),
            expr("sum(n) AS n"),
            expr("sum(n * shift * shift) AS across"),
            expr("sum(within) AS within"),
        )
        .selectExpr(
            "factor",
            "levels",
            "try_divide(across, across + within) AS explained_share",
            """try_divide(try_divide(across, levels - 1), try_divide(within, n - levels))
               AS f_statistic""",
        )
    )
    return reindex_by_labels(anova_df, "factor", factors, ["levels"]).drop("position")
