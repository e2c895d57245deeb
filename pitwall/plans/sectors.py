"""Sector and trace jobs: sector splits, live and ghost comparisons, overlays, maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import materialize
from pitwall.operators import braking, sectors, traces
from pitwall.operators.align import ghost_rows
from pitwall.operators.laps import lap_times, stored_fastest_laps, valid_laps
from pitwall.plans.preparation import prepare
from pitwall.sources.tables import read_raw_readings


def _prepared(spark: SparkSession, root: str, reuse: bool = False) -> DataFrame:
    prepared = prepare(read_raw_readings(spark, root))
    return materialize(prepared) if reuse else prepared


def sector_times(spark: SparkSession, root: str) -> DataFrame:
    return sectors.sector_times(_prepared(spark, root))


def compare_sectors_live(spark: SparkSession, root: str) -> DataFrame:
    return sectors.compare_sectors_live(_prepared(spark, root, reuse=True))


def sector_winner_labels(spark: SparkSession, root: str) -> DataFrame:
    live = sectors.compare_sectors_live(_prepared(spark, root, reuse=True))
    return live.select("session_id", "hero_id", "rival_id", "lap", "sector",
                       *sectors.winner_columns())


def ghost_sector_report(spark: SparkSession, root: str) -> DataFrame:
    """Every car lap against its session's fastest lap, sector by sector."""
    prepared = _prepared(spark, root, reuse=True)
    fastest = stored_fastest_laps(prepared)
    return sectors.ghost_sector_comparison(prepared, ghost_rows(prepared, fastest))


def comparison_trace(spark: SparkSession, root: str) -> DataFrame:
    prepared = _prepared(spark, root, reuse=True)
    keys = (sectors.compare_sectors_live(prepared)
            .select("session_id", "hero_id", "rival_id", "lap").distinct())
    return traces.comparison_trace(prepared, keys)


def lap_trace_by_distance(spark: SparkSession, root: str) -> DataFrame:
    return traces.lap_trace_by_distance(_prepared(spark, root))


def track_outline(spark: SparkSession, root: str) -> DataFrame:
    return traces.track_outline(_prepared(spark, root, reuse=True))


def session_ideal_lap(spark: SparkSession, root: str) -> DataFrame:
    """Theoretical best lap of each session from its best sectors."""
    prepared = _prepared(spark, root, reuse=True)
    return sectors.ideal_laps(sectors.sector_times(prepared),
                              valid_laps(lap_times(prepared)))


def braking_points(spark: SparkSession, root: str) -> DataFrame:
    """Where each driver first brakes in every sector, against the session's fastest lap."""
    prepared = _prepared(spark, root, reuse=True)
    return braking.braking_points(prepared, stored_fastest_laps(prepared))
