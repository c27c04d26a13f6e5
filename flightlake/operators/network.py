"""Graph algorithms on the route network: PageRank, shortest paths and same-day connections.

Each algorithm scans the flights once to build an edge table, then iterates by joining against it.
State is checkpointed to shared storage between passes, so losing an executor requires recomputing
at most one pass.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, desc, expr, lit

from flightlake.functions.clock import parse_hhmm
from flightlake.operators.selection import filter_valid_dates, filter_operated
from flightlake.operators.summaries import count_by
from flightlake.sources.scratch import materialize, materialize_with_metrics

_ITERATIONS_PER_PASS = 12
_HOPS_PER_PASS = 6


def compute_airport_pagerank(
    flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each airport's ``departures`` and PageRank ``score``, weighting routes by flights.

    Scores are proportional to the solution of ranks = 1 + damping * inflow(ranks), which needs no
    special handling for dangling nodes (airports without departures). Disconnected components slow
    power iteration, so each pass starts from a reduced rank extrapolation (Sidi, 2008) of the
    previous pass's iterates. Iteration stops when the total score error is below ``tolerance``.
    """
    if not (0 < damping < 1 and tolerance > 0):
        raise ValueError("damping must lie between 0 and 1, and tolerance above 0")
    edges = materialize(_build_weighted_edges(flights))
    ranks = edges.filter("stays").selectExpr(
        "origin AS airport", "departures", "1D AS v0"
    )

    last_col = f"v{_ITERATIONS_PER_PASS}"
    previous_col = f"v{_ITERATIONS_PER_PASS - 1}"
    residuals = []
    while True:
        for step in range(_ITERATIONS_PER_PASS):
            ranks = _run_pagerank_iteration(ranks, edges, step, damping)
        iterates, metrics = materialize_with_metrics(
            ranks,
            total=expr(f"coalesce(sum({last_col}), 1D)"),
            change=expr(f"coalesce(sum(abs({last_col} - {previous_col})), 0D)"),
            products=_residual_inner_products(),
        )
        total = metrics["total"]
        residuals.append(metrics["change"])
        if 2 * residuals[-1] / (1 - damping) <= tolerance * total:
            return iterates.select(
                "airport", "departures", (col(last_col) / total).alias("score")
            )
        # Extrapolate only while the residual is within the bound guaranteed by power iteration.
        bound = residuals[0] * damping ** (_ITERATIONS_PER_PASS * (len(residuals) - 1))
        initial_rank = (
            _extrapolate_scores(metrics["products"])
            if residuals[-1] <= bound
            else col(last_col)
        )
        ranks = iterates.select("airport", "departures", initial_rank.alias("v0"))


def find_shortest_paths(flights: DataFrame) -> DataFrame:
    """Find the minimum number of ``legs`` from each airport to every other reachable airport.

    Runs a breadth-first search from all airports at once. Pairs stay partitioned by origin, so the
    hops within a pass need no shuffle as long as the edge table is small enough to broadcast.
    """
    routes = _filter_completed(flights).select("origin", "dest").distinct()
    # Zero-cost self-loops let a single join both retain a pair and extend it.
    edges = materialize(
        routes.selectExpr(
            "origin AS dest",
            "true AS is_newest",
            "stack(2, dest, 1, origin, 0) AS (onward, cost)",
        ).distinct()
    )
    pairs = edges.filter("cost = 1").selectExpr(
        "dest AS origin", "onward AS dest", "1 AS legs"
    )
    depth = 1
    while True:
        # Set the partition count explicitly, since the pairs grow beyond the input size in a pass.
        pairs = pairs.repartition(
            flights.sparkSession.sparkContext.defaultParallelism, "origin"
        )
        for _ in range(_HOPS_PER_PASS):
            pairs = (
                pairs.withColumn("is_newest", expr(f"legs = {depth}"))
                .join(edges, ["dest", "is_newest"], "left")
                .groupBy("origin", expr("coalesce(onward, dest) AS dest"))
                .agg(expr("min(legs + coalesce(cost, 0)) AS legs"))
            )
            depth += 1
        pairs, metrics = materialize_with_metrics(
            pairs, newest=expr(f"count_if(legs = {depth})")
        )
        if not metrics["newest"]:
            return pairs.filter("origin != dest")


def find_busiest_origin(flights: DataFrame) -> str | None:
    """Return the origin with the most flights (ties broken alphabetically), or None if empty."""
    top_row = count_by(flights, "origin").orderBy(desc("flights"), "origin").first()
    return top_row["origin"] if top_row else None


def find_earliest_arrivals(
    flights: DataFrame, hub: str | None, min_connection: int = 30
) -> DataFrame:
    """Find the earliest ``arrival_minute`` per day at every airport reachable from the hub.

    Itineraries use actual flight times and end before local midnight. Each pass expands only the
    arrivals that improved in the previous pass.
    """
    hub_code = lit(hub).cast("string")
    legs = materialize(
        filter_valid_dates(_filter_completed(flights))
        .withColumns(
            {"leaves": parse_hhmm("dep_time"), "lands": parse_hhmm("arr_time")}
        )
        .filter(expr("lands > leaves") & (col("dest") != hub_code))
        .groupBy("flight_date", "origin", "dest", "leaves")
        .agg(expr("min(lands) AS lands"))
    )
    candidate_exprs = (
        "flight_date",
        "dest AS airport",
        "lands AS offered",
        "int(NULL) AS known",
    )
    candidates = legs.filter(col("origin") == hub_code).selectExpr(*candidate_exprs)
    while True:
        reached, metrics = materialize_with_metrics(
            candidates.groupBy("flight_date", "airport").agg(
                expr("least(min(offered), min(known)) AS arrival_minute"),
                expr("min(known) IS NULL OR min(offered) < min(known) AS improved"),
            ),
            improved=count_if("improved"),
        )
        if not metrics["improved"]:
            return reached.drop("improved")
        frontier = reached.filter("improved").withColumnRenamed("airport", "origin")
        candidates = (
            legs.join(frontier, ["flight_date", "origin"])
            .filter(f"leaves >= arrival_minute + {min_connection}")
            .selectExpr(*candidate_exprs)
            .union(
                reached.selectExpr("flight_date", "airport", "NULL", "arrival_minute")
            )
        )


def _filter_operated_with_route(flights: DataFrame) -> DataFrame:
    return filter_operated(flights).filter("origin IS NOT NULL AND dest IS NOT NULL")


def _filter_completed(flights: DataFrame) -> DataFrame:
    return _filter_operated_with_route(flights).filter("diverted = 0")


def _build_weighted_edges(flights: DataFrame) -> DataFrame:
    """Build route edges weighted by their ``share`` of the origin's departures.

    Each airport also gets a zero-weight self-loop, flagged by ``stays``, which preserves the
    airport and its previous iterates through the joins.
    """
    return (
        count_by(_filter_operated_with_route(flights), "origin", "dest")
        .selectExpr("""stack(3, origin, dest, false, flights,
                        origin, origin, true, 0L,
                        dest, dest, true, 0L) AS (origin, dest, stays, flights)""")
        .distinct()
        .selectExpr("*", "sum(flights) OVER (PARTITION BY origin) AS departures")
        .withColumn("share", expr("if(stays, 0D, flights / departures)"))
    )


def _run_pagerank_iteration(
    ranks: DataFrame, edges: DataFrame, step: int, damping: float
) -> DataFrame:
    """Run one PageRank iteration and append the result as a new column."""
    retained_cols = [
        expr(f"max(if(stays, {name}, NULL)) AS {name}") for name in ranks.columns[1:]
    ]
    outgoing = edges.selectExpr("origin AS airport", "dest", "stays", "share")
    return (
        ranks.join(outgoing, "airport", "left")
        .groupBy(expr("dest AS airport"))
        .agg(
            *retained_cols,
            expr(f"1 + double({damping}) * sum(share * v{step}) AS v{step + 1}"),
        )
    )


def _residual_inner_products() -> Column:
    """Return the upper triangle of the Gram matrix of differences between successive iterates."""
    residuals = [f"(v{step + 1} - v{step})" for step in range(_ITERATIONS_PER_PASS)]
    sums = (f"sum({a} * {b})" for a, b in combinations_with_replacement(residuals, 2))
    return expr(f"array({', '.join(sums)})")


def _extrapolate_scores(inner_products: list[float]) -> Column:
    """Return the weighted sum of iterates that minimizes the residual, to seed the next pass."""
    gram = np.zeros((_ITERATIONS_PER_PASS, _ITERATIONS_PER_PASS))
    gram[np.triu_indices(_ITERATIONS_PER_PASS)] = inner_products
    gram += np.triu(gram, 1).T
    scale = np.sqrt(np.diag(gram))
    # The residuals are nearly collinear; a small ridge term keeps the matrix nonsingular.
    conditioned = gram / np.outer(scale, scale) + 1e-14 * np.eye(_ITERATIONS_PER_PASS)
    weights = np.linalg.solve(conditioned, 1 / scale) / scale
    terms = (
        f"{weight:.17e} * v{step}"
        for step, weight in enumerate(weights / weights.sum(), 1)
    )
    return expr(" + ".join(terms))
