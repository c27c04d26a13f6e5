"""Build reports from zipped flight files, persisting each stage's output in a single store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from flightlake.jobs.preparation import write_analysis_table
from flightlake.jobs.staging import stage_archives
from flightlake.operators.exploration import build_standard_reports
from flightlake.operators.features import AirportZones, is_missing_zone
from flightlake.operators.sampling import stratified_sample
from flightlake.operators.selection import STUDY_YEARS, filter_operated
from flightlake.sources.literals import create_literal_df
from flightlake.sources.store import TableStore
from flightlake.sources.tables import ANALYSIS_TABLE, STAGED_FLIGHTS_TABLE

SAMPLE = "sample"
REPORTS = "reports"


def explore_archives(
    archives: DataFrame,
    zones: AirportZones,
    store: TableStore,
    years: Sequence[int] = STUDY_YEARS,
    sample_size: int = 250_000,
    seed: int = 0,
) -> DataFrame:
    """Stage new archives, sample each year, analyse the sample and write the standard reports.

    Each stage reads the persisted output of the previous one. Returns one row per year in
    ``years``, with each stage's row count and the mean delay and duration of the analysed flights.
    """
    stage_archives(archives, store, appends=2)
    staged = store.read(STAGED_FLIGHTS_TABLE)
    sample = store.publish(
        SAMPLE,
        stratified_sample(filter_operated(staged, years), ["year"], sample_size, seed),
    )
    write_analysis_table(sample, zones, store, years)
    analysis = store.read(ANALYSIS_TABLE)
    store.publish(REPORTS, build_standard_reports(analysis))

    stage_metrics = [
        staged.groupBy("year").agg(
            expr("count(*) AS staged_rows"),
            expr("count_if(cancelled = 0) AS eligible_rows"),
        ),
        sample.groupBy("year").agg(expr("count(*) AS sampled_rows")),
        zones.attach(analysis.drop("origin_tz", "dest_tz"))
        .groupBy("year")
        .agg(
            expr("count(*) AS analysed_rows"),
            count_if(is_missing_zone()).alias("rows_without_zone"),
            expr("avg(total_delay) AS mean_total_delay"),
            expr("avg(elapsed_minutes) AS mean_elapsed_minutes"),
        ),
    ]
    summary = create_literal_df(store.spark, ((year,) for year in years), "year int")
    for metrics in stage_metrics:
        summary = summary.join(metrics, "year", "left")
    return summary.fillna(
        0, [name for name, dtype in summary.dtypes if dtype == "bigint"]
    )
