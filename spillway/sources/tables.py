"""Declared schemas of the landed input tables and a schema-checked reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _B, _TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "water_companies": _schema(
        ("company", _S), ("display_name", _S), ("status_format", _S),
        ("in_global_marker", _B), ("active", _B),
    ),
    "grid_tiles": _schema(
        ("tile_id", _L), ("company", _S), ("origin_x", _D), ("origin_y", _D),
        ("cell_size_m", _D), ("n_rows", _I), ("n_cols", _I), ("crs", _S),
    ),
    "flow_grid": _schema(("tile_id", _L), ("row", _I), ("col", _I), ("direction", _S)),
    "edm_status": _schema(
        ("company", _S), ("monitor_id", _L), ("permit_no", _S), ("site_name", _S),
        ("x", _D), ("y", _D), ("state", _S), ("state_since_ts", _TS),
        ("last_stop_ts", _TS), ("receiving_water", _S), ("snapshot_ts", _TS),
    ),
    "edm_alerts": _schema(
        ("seq", _L), ("company", _S), ("monitor_id", _L), ("permit_no", _S),
        ("ts", _TS), ("alert", _S), ("received_ts", _TS),
    ),
    "geo_docs": _schema(
        ("doc_id", _L), ("company", _S), ("kind", _S), ("crs", _S),
        ("created_ts", _TS), ("body", _S),
    ),
    "refresh_runs": _schema(
        ("run_id", _L), ("company", _S), ("product", _S), ("scope", _S),
        ("as_of", _TS), ("data_ts", _TS), ("finished_ts", _TS),
        ("succeeded", _B), ("objects_written", _I), ("error", _S),
    ),
    "feed_polls": _schema(("poll_id", _L), ("company", _S), ("due_ts", _TS)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
