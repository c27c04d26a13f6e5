"""Exact-size stratified random sampling.

Each row gets a random key (``_ticket``), a seeded hash of its values, and the rows with the lowest
keys in each stratum are selected. This needs no full sort: a key's value predicts its rank to
within a few square roots of the sample size, so only a narrow band around the cutoff is ranked
(Meng, "Scalable Simple Random Sampling and Stratified Sampling", ICML 2013).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    pmod,
    row_number,
    stddev_samp,
    struct,
    when,
)

from flightlake.functions.sql_text import identifier
from flightlake.sources.scratch import materialize, materialize_with_metrics

SampleSize = int | Callable[[Column], Column]

# Broadcast the quotas of at most this many strata, regardless of the session's settings.
_BROADCAST_STRATA = 10_000

# Target rows sorted per task when numbering duplicates. More rows mean more tasks, not larger ones.
_ROWS_PER_TASK = 400_000

# Rows are counted per hash bucket. A bucket above _SKEW_FACTOR times the mean count is skewed.
_HASH_BUCKETS = 16_384
_SKEW_FACTOR = 16

# Up to this many copies of a row are exploded without another shuffle; the rest go in blocks.
_MAX_LOCAL_COPIES = 1_000
_COPIES_PER_BLOCK = 500_000


def stratified_sample(
    rows: DataFrame,
    strata: Sequence[str],
    size: SampleSize,
    seed: int = 0,
    population_column: str | None = None,
    band_width: float = 6.0,
) -> DataFrame:
    """Sample ``size`` rows per stratum without replacement, keeping smaller strata in full.

    ``size`` is a number or a function of the stratum's row count. The sample is deterministic for
    a given input and seed, regardless of row order or partitioning. ``population_column`` adds the
    stratum's row count. ``band_width``, in standard deviations, affects only performance.
    """
    if band_width <= 0:
        raise ValueError("band_width must be positive")
    population = col("_population")
    output_columns = [
        *rows.columns,
        *([population.alias(population_column)] if population_column else []),
    ]
    quota = least(population, size(population) if callable(size) else lit(size))
    needs_sampling = expr("_quota BETWEEN 1 AND _population - 1")

    keyed = rows.withColumn("_stratum", struct(*strata))
    stratum_sizes = keyed.groupBy("_stratum").agg(expr("count(*) AS _population"))
    quotas, metrics = materialize_with_metrics(
        stratum_sizes.withColumn("_quota", quota),
        strata=count("*"),
        rows=F.sum(population),
        drawn_strata=count_if(needs_sampling),
        entrants=F.sum(when(needs_sampling, population)),
    )
    with_quotas = _with_quotas(keyed, quotas, metrics["strata"], metrics["rows"]).drop(
        "_stratum"
    )
    full_strata = with_quotas.filter("_quota = _population").select(*output_columns)
    if not metrics["drawn_strata"]:
        return full_strata
    randomized = _with_random_keys(
        with_quotas.filter(needs_sampling), rows.columns, seed, metrics["entrants"]
    )
    sampled = _select_lowest_random_keys(
        randomized.withColumn("_stratum", struct(*strata)),
        metrics["drawn_strata"],
        band_width,
    )
    return full_strata.unionByName(sampled.select(*output_columns))


def estimate_means(
    rows: DataFrame, stratum: str, measure: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate each stratum's mean and its standard error from a 1-in-``one_in`` sample.

    The standard error includes the finite population correction.
    """
    sample = stratified_sample(
        rows.select(stratum, measure),
        [stratum],
        lambda population: ceil(population / one_in),
        seed,
        population_column="flights",
    )
    sample_stats = sample.groupBy(stratum, "flights").agg(
        count("*").alias("sample_size"),
        avg(measure).alias("estimated_mean"),
        stddev_samp(measure).alias("deviation"),
    )
    standard_error = expr("deviation * sqrt((1 - sample_size / flights) / sample_size)")
    return sample_stats.withColumn("standard_error", standard_error).drop("deviation")


def _with_quotas(
    rows: DataFrame, quotas: DataFrame, strata_count: int, row_count: int
) -> DataFrame:
    """Add the ``_population`` and ``_quota`` of each row's stratum.

    A shuffle join sorts a whole stratum in one task, so large strata always use a broadcast join.
    """
    if strata_count <= _BROADCAST_STRATA:
        return rows.join(broadcast(quotas), "_stratum")
    # Fewer than _BROADCAST_STRATA strata can exceed this threshold, so the broadcast is bounded.
    large_strata = broadcast(
        quotas.filter(col("_population") > row_count / _BROADCAST_STRATA)
    )
    small_strata_rows = rows.join(large_strata, "_stratum", "left_anti").join(
        quotas, "_stratum"
    )
    return rows.join(large_strata, "_stratum").unionByName(small_strata_rows)


def _with_random_keys(
    rows: DataFrame, columns: Sequence[str], seed: int, row_count: int
) -> DataFrame:
    """Add the random key ``_ticket``, uniform on [0, population] and independent for duplicates."""
    # xxhash64 skips nulls, so null flags are needed to distinguish (null, 5) from (5, null).
    hash_args = ", ".join(
        f"{column} IS NULL, {column}" for column in map(identifier, columns)
    )
    random_key = f"(xxhash64({int(seed)}L, {hash_args}, _copy) / pow(2, 64) + 0.5D) * _population"
    numbered = _number_duplicates(
        rows.selectExpr(f"xxhash64({hash_args}) AS _hash", "*"), row_count
    )
    return numbered.select(*rows.columns, expr(random_key).alias("_ticket"))


def _number_duplicates(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a ``_copy`` index to distinguish duplicate rows, which share a leading ``_hash`` column.

    Grouping mostly distinct rows would hold a task's whole input in memory, so they are numbered
    in partitions of a fixed target size instead. Only rows in skewed buckets are grouped, because
    all copies of a heavily duplicated row would otherwise land in one partition.
    """
    bucket = pmod("_hash", lit(_HASH_BUCKETS))
    skew_threshold = max(_MAX_LOCAL_COPIES, _SKEW_FACTOR * row_count / _HASH_BUCKETS)
    # Safe to collect: fewer than _HASH_BUCKETS / _SKEW_FACTOR buckets can exceed the threshold.
    skewed_buckets = [
        row[0]
        for row in rows.groupBy(bucket)
        .count()
        .filter(col("count") > skew_threshold)
        .collect()
    ]

    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        -(-row_count // _ROWS_PER_TASK),
    )
    duplicate_window = Window.partitionBy(*rows.columns).orderBy("_hash")
    numbered = (
        rows.filter(~bucket.isin(skewed_buckets))
        .repartition(num_partitions, "_hash")
        .withColumn("_copy", row_number().over(duplicate_window).cast("long") - 1)
    )
    if not skewed_buckets:
        return numbered
    return numbered.union(
        _count_and_explode_duplicates(rows.filter(bucket.isin(skewed_buckets))).select(
            *numbered.columns
        )
    )


def _count_and_explode_duplicates(rows: DataFrame) -> DataFrame:
    """Count duplicates and explode to one row per ``_copy``, spreading large groups over tasks."""
    counts = rows.groupBy(*rows.columns).agg(expr("count(*) AS _copies"))
    local_blocks = counts.selectExpr(
        "*", "0L AS _from", f"{_MAX_LOCAL_COPIES} AS _length"
    )
    overflow_blocks = (
        counts.filter(f"_copies > {_MAX_LOCAL_COPIES}")
        .selectExpr(
            "*",
            f"explode(sequence({_MAX_LOCAL_COPIES}, _copies - 1, {_COPIES_PER_BLOCK})) AS _from",
            f"{_COPIES_PER_BLOCK} AS _length",
        )
        .repartition(
            rows.sparkSession.sparkContext.defaultParallelism, "_from", *rows.columns
        )
    )
    copy_index = expr("explode(sequence(_from, least(_from + _length, _copies) - 1))")
    return local_blocks.unionByName(overflow_blocks).withColumn("_copy", copy_index)


def _select_lowest_random_keys(
    rows: DataFrame, strata_count: int, band_width: float
) -> DataFrame:
    """Select the ``_quota`` rows with the lowest random keys in each stratum.

    Retries with a wider band if any stratum's cutoff falls outside it.
    """
    while True:
        margin = f"double({band_width}) * (sqrt(_quota) + 1)"
        candidates = materialize(
            rows.filter(f"_ticket <= _quota + {margin}").withColumn(
                "_sure", expr(f"_ticket < _quota - {margin}")
            )
        )
        remaining_quotas, metrics = materialize_with_metrics(
            candidates.groupBy("_stratum").agg(
                expr("max(_quota) - count_if(_sure) AS _open"),
                expr("count_if(NOT _sure) AS _waiting"),
            ),
            settled=expr("count_if(_open BETWEEN 0 AND _waiting)"),
        )
        if metrics["settled"] == strata_count:
            break
        band_width *= 4

    rank_window = Window.partitionBy("_stratum").orderBy("_ticket", *rows.columns)
    selected_from_band = (
        candidates.filter("NOT _sure")
        .join(remaining_quotas, "_stratum")
        .withColumn("_place", row_number().over(rank_window))
        .filter("_place <= _open")
    )
    return candidates.filter("_sure").unionByName(
        selected_from_band.select(*candidates.columns)
    )
