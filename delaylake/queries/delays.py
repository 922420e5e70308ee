"""Voyage delay analysis and reports on voyages and delay causes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from delaylake.operators import analysis, causes, voyages
from delaylake.plans import gold
from delaylake.queries.dates import PREVIOUS_REFRESH
from delaylake.sources.datasets import filter_by_load_time, open_dataset
from delaylake.storage.lake import Lake


def voyage_delay_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the analysis of each voyage's vessel, delay, weather, port notices and risk."""
    lake = Lake.scratch(spark)
    gold.publish_analysis(open_dataset(spark, data_dir), lake)
    return lake.gold.analysis.read()


def delayed_voyages_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delayed voyages with their reported reasons, ordered by descending risk."""
    return analysis.delayed_voyages(voyage_delay_analysis(spark, data_dir))


def voyage_delay_latest_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one analysis row per schedule row, joined to the latest notice for its destination."""
    data = open_dataset(spark, data_dir)
    return analysis.delay_analysis_with_latest_notice(
        data.schedules(),
        analysis.vessel_activity(data.positions()),
        analysis.voyage_weather(data.weather()),
        data.enriched_notices(),
    )


def gold_refresh_changes(
    spark: SparkSession, data_dir: str, previous_refresh: datetime = PREVIOUS_REFRESH
) -> DataFrame:
    """Return voyages whose analysis changed due to rows loaded since ``previous_refresh``."""
    data = open_dataset(spark, data_dir)
    inputs = (data.schedules(), data.weather(), data.notices())

    def compute_risk(cutoff: datetime | None) -> DataFrame:
        schedules, weather, notices = (
            filter_by_load_time(df, before=cutoff) for df in inputs
        )
        return analysis.with_risk(schedules, analysis.voyage_weather(weather), notices)

    return analysis.analysis_changes(compute_risk(previous_refresh), compute_risk(None))


def voyage_weather_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather risk score for each voyage."""
    return analysis.voyage_weather(open_dataset(spark, data_dir).weather())


def route_delay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay and late arrival rate per route."""
    return voyages.compute_route_history(open_dataset(spark, data_dir).schedules())


def schedule_eta_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each voyage's estimated and actual arrival times."""
    return voyages.build_eta_history(open_dataset(spark, data_dir).schedules())


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chains of consecutive delayed voyages for each vessel."""
    return voyages.find_delay_chains(open_dataset(spark, data_dir).voyages())


def voyage_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delayed voyage with its destination's latest delay notice and the maximum wave height."""
    data = open_dataset(spark, data_dir)
    voyage_causes = causes.delay_causes(data.voyages(), data.enriched_notices())
    return causes.with_max_wave_height(voyage_causes, data.weather())


def delay_cause_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up delay hours by month and cause, with subtotals."""
    data = open_dataset(spark, data_dir)
    return causes.cause_rollup(
        causes.delay_causes(data.voyages(), data.enriched_notices())
    )


def delay_factor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate wind, waves and port notices with delay to validate the risk weights."""
    data = open_dataset(spark, data_dir)
    return causes.delay_correlations(data.voyages(), data.weather(), data.notices())


def voyage_lookup_timeline(
    spark: SparkSession, data_dir: str, voyage_id: str | None = None
) -> DataFrame:
    """Return a timeline of all records related to a voyage's delay. Defaults to the most delayed voyage."""
    data = open_dataset(spark, data_dir)
    if voyage_id is None:
        voyage_id = causes.most_delayed_voyage(data.voyages())
    return causes.voyage_timeline(
        voyage_id, data.schedules(), data.positions, data.weather, data.enriched_notices
    )
