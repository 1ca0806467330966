"""How long rivers were affected by discharges, and by whose, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spillway.operators import affected as af
from spillway.operators.history import discharge_events, state_periods
from spillway.plans.inputs import Inputs


def _affected(inp: Inputs, as_of) -> tuple[DataFrame, DataFrame, af.Segments]:
    """Placed monitors that discharged, their discharge pieces, and the river segments below them."""
    discharges = discharge_events(state_periods(inp.alert_rows, as_of))
    placed, sources = af.placed_pieces(inp.latest(as_of), discharges, inp.tiles, as_of)
    return placed, sources, af.river_segments(placed, inp.network(), inp.tiles, inp.max_rounds)


def river_affected_time(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per river cell: how long it lay downstream of a running discharge, overlaps counted once."""
    _, sources, segments = _affected(Inputs(spark, root), as_of)
    return af.river_affected_time(sources, segments)


def affected_river_daily(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per company and day: the greatest extent of affected river, and its total in cell hours."""
    _, sources, segments = _affected(Inputs(spark, root), as_of)
    return af.affected_river_daily(sources, segments)


def overflow_repair_priority(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per overflow: the affected river that would have been clear without it."""
    inp = Inputs(spark, root)
    placed, sources, segments = _affected(inp, as_of)
    return af.overflow_repair_priority(placed, sources, segments, inp.max_rounds)
