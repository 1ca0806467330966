"""Cleaning rules for the raw feed values, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four alert names an alert log may carry once normalised.
KNOWN_ALERTS = ["start", "stop", "offline_start", "offline_stop"]

# Normalised status words and codes, and the state each stands for.
DISCHARGING_VALUES = ["discharging", "1", "1.0"]
DRY_VALUES = ["not discharging", "0", "0.0"]
OFFLINE_VALUES = ["offline", "-1", "-1.0"]

# The state an accepted alert leaves its monitor in.
ALERT_STATE = {
    "start": "discharging",
    "offline_start": "offline",
    "stop": "dry",
    "offline_stop": "dry",
}


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.btrim(col, F.lit(" \t\n\x0b\f\r"))


def collapse_ws(col: Column) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    return strip_ws(F.regexp_replace(col, r"\s+", " "))


def normalize_state(raw: Column) -> Column:
    """Map a raw status value (words or codes feed) to discharging/dry/offline/unknown."""
    s = F.lower(collapse_ws(raw))
    return (
        F.when(s.isin(DISCHARGING_VALUES), F.lit("discharging"))
        .when(s.isin(DRY_VALUES), F.lit("dry"))
        .when(s.isin(OFFLINE_VALUES), F.lit("offline"))
        .otherwise(F.lit("unknown"))
    )


def normalize_alert(raw: Column) -> Column:
    """Trim, lower-case and turn '-' and spaces into '_' (no Unicode folding)."""
    return F.when(raw.isin(KNOWN_ALERTS), raw).otherwise(F.translate(F.lower(strip_ws(raw)), "- ", "__"))


def alert_is_known(normalized: Column) -> Column:
    return normalized.isNotNull() & normalized.isin(KNOWN_ALERTS)


def alert_state(normalized: Column) -> Column:
    """The state an accepted alert sets."""
    expr = None
    for name, state in ALERT_STATE.items():
        expr = (F.when if expr is None else expr.when)(normalized == name, F.lit(state))
    return expr


def reject_reason(raw: Column) -> Column:
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(strip_ws(raw) == "", F.lit("empty"))
        .otherwise(F.lit("unknown"))
    )


def clean_position(x: Column, y: Column) -> tuple[Column, Column]:
    """Null both coordinates when either is null or both are exactly zero."""
    bad = x.isNull() | y.isNull() | ((x == 0.0) & (y == 0.0))
    return F.when(bad, F.lit(None).cast("double")).otherwise(x), F.when(
        bad, F.lit(None).cast("double")
    ).otherwise(y)
