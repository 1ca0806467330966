"""Catchment, network-integrity and time-comparison queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spillway.operators import catchments as cm
from spillway.operators import history as h
from spillway.operators import history_stats as hs
from spillway.operators.catchments import path_to_outlet
from spillway.plans.inputs import Inputs


def catchment_spill_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per outlet catchment: size, placed monitors, current and recent spills."""
    inp = Inputs(spark, root)
    paths = path_to_outlet(inp.cells, inp.max_rounds)
    return cm.catchment_spill_summary(inp.latest(as_of), inp.tiles, inp.cells, paths)


def downstream_length_km(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Length of river from each recently spilling monitor to its outlet."""
    inp = Inputs(spark, root)
    paths = path_to_outlet(inp.cells, inp.max_rounds)
    return cm.downstream_length_km(inp.latest(as_of), inp.tiles, paths)


def network_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Per raster tile: completeness, outlets, exits, unknown directions, cycles, longest path."""
    inp = Inputs(spark, root)
    paths = path_to_outlet(inp.cells, inp.max_rounds)
    return cm.network_integrity_check(inp.tiles, inp.table("flow_grid"), paths)


def monitor_density(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per cell: monitors of any state upstream, and per square kilometre."""
    inp = Inputs(spark, root)
    return cm.monitor_density(inp.latest(as_of), inp.tiles, inp.network())


def cell_exposure_minutes(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per cell: historical discharge minutes of all monitors upstream."""
    inp = Inputs(spark, root)
    totals = hs.monitor_discharge_summary(h.discharge_events(h.state_periods(inp.alert_rows, as_of)))
    return cm.cell_exposure_minutes(inp.latest(as_of), inp.tiles, totals, inp.network())


def catchment_daily_exposure(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per outlet catchment and UTC day: discharge minutes of the monitors placed in it."""
    inp = Inputs(spark, root)
    daily = hs.daily_discharge_minutes(h.discharge_events(h.state_periods(inp.alert_rows, as_of)), as_of)
    return cm.daily_exposure(inp.latest(as_of), inp.tiles, path_to_outlet(inp.cells, inp.max_rounds), daily)


def impact_change_between_snapshots(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Impacted cells that appeared, cleared or changed count since the previous poll."""
    inp = Inputs(spark, root)
    return cm.impact_change(inp.status_clean, inp.tiles, inp.network(), as_of)


def impact_timeline(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Spilling monitors and impacted cells per company and scope at every poll of two days."""
    inp = Inputs(spark, root)
    return cm.impact_timeline(inp.status_clean, inp.tiles, inp.companies, inp.network(), inp.max_rounds, as_of)
