"""Drainage-network traversal: whole blocks of cells at once, then pointer doubling between blocks.

Flow paths can be thousands of cells long, so walking them one join per hop
does not scale. Cells are stored in square blocks of bounded size; within a
block all paths are followed in one task (see ``blocks``). Only the few cells
where flow enters another block take part in doubling: ``jump_k`` maps each to
the one exactly 2**k blocks further (no row when the path ends before), and
``jump_(k+1)`` is ``jump_k`` joined to itself. About log2(blocks on the longest
path) rounds answer every traversal:

* downstream trace: the blocks that each start cell's path enters, then the
  paths within them;
* flow accumulation: what leaves each block is summed along the entries, then
  within the blocks, one row per cell throughout (never all cell pairs);
* roots (outlets, reach heads): classic pointer jumping.

Every round is cut from its lineage with a reliable checkpoint.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.operators import blocks
from spillway.session import materialize

CELL_KEY = ["tile_id", "row", "col"]
BLOCK_KEY = ["tile_id", *blocks.BLOCK_COLS]


class CyclicNetworkError(ValueError):
    """A flow path revisits a cell, so the network is not a forest."""


# Cells per partition of the stored network tables (a few tens of MB each).
CELLS_PER_PARTITION = 1_000_000


def _tile_sizes(tiles: DataFrame) -> tuple[int, int]:
    """(largest tile, all tiles) in cells, from the small tile table."""
    n = F.col("n_rows").cast("long") * F.col("n_cols")
    row = tiles.agg(F.max(n), F.sum(n)).first()
    return int(row[0] or 1), int(row[1] or 1)


def partitions_for(tiles: DataFrame) -> int:
    """Partitions for the network tables: the shuffle width, more for very large networks.

    Never fewer than ``spark.sql.shuffle.partitions``, so joins against the
    stored tables keep their partitioning instead of reshuffling them.
    """
    width = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(width, math.ceil(_tile_sizes(tiles)[1] / CELLS_PER_PARTITION))


def max_rounds_for(tiles: DataFrame) -> int:
    """Rounds after which any remaining pointer must lie on or lead into a cycle.

    A path without cycles has fewer edges than its tile has cells, so 2**k
    at or above the largest tile's cell count cannot be reached.
    """
    biggest = _tile_sizes(tiles)[0]
    return max(1, math.ceil(math.log2(max(biggest, 2)))) + 1


def _doubled(jump: DataFrame, n: int, bound: int) -> tuple[list[DataFrame], bool]:
    """Jump tables (tile_id, row, col, to_row, to_col, hops) over 1, 2, 4... links, and whether some path is longer than 2**bound."""
    jumps: list[DataFrame] = []
    while True:
        jump = materialize(jump.repartition(n, *CELL_KEY))
        if jump.isEmpty():
            return jumps, False
        if len(jumps) >= bound:
            return jumps, True
        jumps.append(jump)
        onward = jump.select("tile_id", F.col("row").alias("to_row"), F.col("col").alias("to_col"), F.col("to_row").alias("_row"), F.col("to_col").alias("_col"), F.col("hops").alias("_hops"))
        jump = jump.join(onward, ["tile_id", "to_row", "to_col"]).select(
            *CELL_KEY, F.col("_row").alias("to_row"), F.col("_col").alias("to_col"), (F.col("hops") + F.col("_hops")).alias("hops")
        )


@dataclass
class DrainageNetwork:
    """Cells of a drainage forest, stored by block, with the links between blocks.

    ``exits`` leads from each cell whose path leaves its block to the cell where
    it enters the next; ``entries`` are the doubling tables of those cells alone.
    """

    cells: DataFrame
    exits: DataFrame
    entries: list[DataFrame]
    cyclic: bool = False
    _area: DataFrame | None = None

    @classmethod
    def build(cls, cells: DataFrame, tiles: DataFrame, strict: bool = True) -> "DrainageNetwork":
        """Store the cells and link their blocks; raise on a cycle when ``strict``."""
        n, bound = partitions_for(tiles), max_rounds_for(tiles)
        cells = materialize(blocks.with_block(cells).repartition(n, *BLOCK_KEY))
        ends = _path_ends(_pointers(cells, ["tile_id"], ["recv_row", "recv_col"], None, blocks.BLOCK_COLS), ["tile_id"])
        left = materialize(ends.where(F.col("cyclic") | (~F.col("done") & blocks.leaves_block("p_row", "p_col"))))
        exits = left.where(~F.col("cyclic")).select(*CELL_KEY, F.col("p_row").alias("to_row"), F.col("p_col").alias("to_col"), "hops")
        entered = exits.select("tile_id", F.col("to_row").alias("row"), F.col("to_col").alias("col")).distinct()
        entries, cyclic = _doubled(exits.join(entered, CELL_KEY, "left_semi"), n, bound)
        cyclic = cyclic or not left.where("cyclic").isEmpty()
        if cyclic and strict:
            raise CyclicNetworkError("a flow path revisits a cell")
        return cls(cells, exits, entries, cyclic)

    @cached_property
    def one_block_each(self) -> bool:
        """Whether no path leaves its block."""
        return self.exits.isEmpty()

    def _require_forest(self) -> None:
        if self.cyclic:
            raise CyclicNetworkError("a flow path revisits a cell")

    def _in_blocks(self, others: DataFrame | None, function, schema: str, own: dict | None = None) -> DataFrame:
        """Apply a function of (cells, others), or of the cells alone, to each block.

        Receivers in other blocks are left out. ``own`` adds columns to the cells.
        """
        stays = ~blocks.leaves_block("recv_row", "recv_col")
        receiver = [F.when(stays, F.col(c)).alias(c) for c in ["recv_row", "recv_col"]]
        added = [value.alias(name) for name, value in (own or {}).items()]
        cells = self.cells.select("company", *CELL_KEY, *receiver, *added, *blocks.BLOCK_COLS).groupBy(*BLOCK_KEY)
        if others is None:
            return cells.applyInPandas(function, schema)
        return cells.cogroup(others.groupBy(*BLOCK_KEY)).applyInPandas(function, schema)

    def paths_in_blocks(self, starts: DataFrame) -> DataFrame:
        """From each distinct start (tile_id, row, col) to every cell (to_row, to_col) on its path within its block, itself included."""
        self._require_forest()
        schema = "tile_id long, src_row int, src_col int, row int, col int, hops int"
        paths = self._in_blocks(blocks.with_block(starts), blocks.paths_downstream, schema)
        return paths.withColumnsRenamed({"row": "to_row", "col": "to_col"}).withColumnsRenamed({"src_row": "row", "src_col": "col"})

    def downstream(self, starts: DataFrame) -> DataFrame:
        """Every cell downstream of each start cell, the start included.

        ``starts`` holds (tile_id, row, col); the result has (tile_id,
        src_row, src_col, row, col, hops).
        """
        self._require_forest()
        starts = materialize(starts.select(*CELL_KEY).distinct())
        schema = "tile_id long, src_row int, src_col int, row int, col int, hops int"
        if self.one_block_each:
            return materialize(self._in_blocks(blocks.with_block(starts), blocks.paths_downstream, schema))
        source = [F.col("row").alias("src_row"), F.col("col").alias("src_col")]
        met = materialize(
            starts.join(self.exits, CELL_KEY).select("tile_id", *source, F.col("to_row").alias("row"), F.col("to_col").alias("col"), "hops")
        )
        for jump in self.entries:
            moved = met.withColumnRenamed("hops", "_met").join(jump, CELL_KEY).select(
                "tile_id", "src_row", "src_col", F.col("to_row").alias("row"), F.col("to_col").alias("col"), (F.col("_met") + F.col("hops")).alias("hops")
            )
            met = materialize(met.unionByName(moved))
        met = met.unionByName(starts.select("tile_id", *source, "row", "col", F.lit(0).cast("long").alias("hops")))
        paths = self.paths_in_blocks(met.select(*CELL_KEY).distinct()).withColumnRenamed("hops", "_on")
        return materialize(
            met.join(paths, CELL_KEY).select(
                "tile_id", "src_row", "src_col", F.col("to_row").alias("row"), F.col("to_col").alias("col"), (F.col("hops") + F.col("_on")).cast("int").alias("hops")
            )
        )

    def _sums(self, weights: DataFrame | None, types: dict[str, str], own: dict | None = None) -> DataFrame:
        """(company, tile_id, row, col, sums, has_row) of every cell below a weight.

        Weights are rows (tile_id, row, col, values), or the ``own`` columns of the cells themselves.
        """
        self._require_forest()
        schema = f"company string, tile_id long, row int, col int, {', '.join(f'`{c}` {t}' for c, t in types.items())}, has_row boolean"
        one, both = blocks.sums_downstream(list(types))
        weights = None if weights is None else blocks.with_block(weights)
        first = self._in_blocks(weights, one if own else both, schema, own)
        if self.one_block_each:
            return materialize(first)
        last = self.cells.where(F.col("recv_row").isNotNull() & blocks.leaves_block("recv_row", "recv_col"))
        total = [F.sum(c).alias(c) for c in types]
        entering = materialize(
            first.join(last.select(*CELL_KEY, "recv_row", "recv_col"), CELL_KEY)
            .groupBy("tile_id", F.col("recv_row").alias("row"), F.col("recv_col").alias("col")).agg(*total)
        )
        for jump in self.entries:
            moved = entering.join(jump, CELL_KEY).select("tile_id", F.col("to_row").alias("row"), F.col("to_col").alias("col"), *types)
            entering = materialize(entering.unionByName(moved).groupBy(*CELL_KEY).agg(*total))
        entering = blocks.with_block(entering)
        return materialize(self._in_blocks(entering if weights is None else weights.unionByName(entering), both, schema, own))

    def accumulate(self, weights: DataFrame, value_cols: list[str]) -> DataFrame:
        """Sum each value over all cells draining through a cell, itself included.

        ``weights`` holds (tile_id, row, col, *value_cols); only cells
        downstream of some weighted cell appear in the result.
        """
        own = materialize(weights.groupBy(*CELL_KEY).agg(*[F.sum(c).alias(c) for c in value_cols]))
        types = {name: kind for name, kind in own.dtypes if name in value_cols}
        return self._sums(own, types).select(*CELL_KEY, *value_cols)

    def upstream_area(self) -> DataFrame:
        """(company, tile_id, row, col, n_cells, upstream_km2) for every cell."""
        if self._area is None:
            own = {"n_cells": F.lit(1).cast("long"), "upstream_km2": F.col("area_km2")}
            self._area = self._sums(None, {"n_cells": "bigint", "upstream_km2": "double"}, own).where("has_row").drop("has_row")
        return self._area


def _pointers(nodes: DataFrame, group_cols: list[str], ptr_cols: list[str], weight_col: str | None, more: list[str]) -> DataFrame:
    """Nodes (row, col) pointing to their successors, roots to themselves, with the hops and length of that step."""
    is_root = F.col(ptr_cols[0]).isNull()
    w = F.col(weight_col).cast("double") if weight_col else F.lit(0.0)
    return nodes.select(
        *group_cols, "row", "col", *more,
        *[F.when(is_root, F.col(n)).otherwise(F.col(pc)).alias(f"p_{n}") for n, pc in zip(["row", "col"], ptr_cols)],
        F.when(is_root, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("hops"),
        F.when(is_root, F.lit(0.0)).otherwise(w).alias("length"),
        is_root.alias("done"),
    )


def _path_ends(pointers: DataFrame, group_cols: list[str]) -> DataFrame:
    """Pointers moved on to the root, or to the first node outside their block (see ``blocks.path_ends``)."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pointers.schema.fields)
    return pointers.groupBy(*group_cols, *blocks.BLOCK_COLS).applyInPandas(blocks.path_ends, f"{schema}, cyclic boolean")


def jump_to_roots(
    nodes: DataFrame,
    group_cols: list[str],
    node_cols: list[str],
    ptr_cols: list[str],
    max_rounds: int,
    weight_col: str | None = None,
) -> DataFrame:
    """Follow pointers to the root of each node by pointer jumping.

    ``nodes`` has one row per node with ``ptr_cols`` naming its successor in
    the same group (nulls for a root). Returns group, node, ``root_*`` node
    columns, ``hops`` to the root, ``length`` (sum of ``weight_col`` along the
    path, when given) and ``cyclic`` for nodes that never reach a root within
    ``max_rounds`` rounds; these have null root and hops.
    """
    key = [*group_cols, *node_cols]

    def moved_on(a: DataFrame, b: DataFrame) -> DataFrame:
        """Nodes of a with the pointers of the nodes in b that they point to; a successor without a row ends the path there."""
        b = b.select(
            *group_cols, *[F.col(n).alias(f"p_{n}") for n in node_cols], *[F.col(f"p_{n}").alias(f"_{n}") for n in node_cols],
            F.col("hops").alias("_hops"), F.col("length").alias("_length"), F.col("done").alias("_done"),
        )
        return a.join(b, [*group_cols, *[f"p_{n}" for n in node_cols]], "left").select(
            *key, *[F.coalesce(f"_{n}", f"p_{n}").alias(f"p_{n}") for n in node_cols],
            (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"),
            (F.col("length") + F.coalesce("_length", F.lit(0.0))).alias("length"),
            F.coalesce("_done", F.lit(True)).alias("done"),
        )

    pointers = blocks.with_block(_pointers(nodes, group_cols, ptr_cols, weight_col, []))
    p = materialize(_path_ends(pointers, group_cols).drop("cyclic", *blocks.BLOCK_COLS))
    crossing = p.filter(~F.col("done"))
    if not crossing.isEmpty():
        # only nodes that some path enters a block by are followed round by round
        entered = crossing.select(*group_cols, *[F.col(f"p_{n}").alias(n) for n in node_cols]).distinct()
        entries = materialize(p.join(entered, key, "left_semi"))
        for _ in range(max_rounds):
            active = entries.filter(~F.col("done"))
            if active.isEmpty():
                break
            entries = materialize(entries.filter(F.col("done")).unionByName(moved_on(active, entries)))
        p = materialize(p.filter(F.col("done")).unionByName(moved_on(crossing, entries)))
    cyc = ~F.col("done")
    return p.select(
        *group_cols,
        *node_cols,
        *[F.when(cyc, None).otherwise(F.col(f"p_{n}")).alias(f"root_{n}") for n in node_cols],
        F.when(cyc, None).otherwise(F.col("hops")).cast("int").alias("hops"),
        F.when(cyc, None).otherwise(F.col("length")).alias("length"),
        cyc.alias("cyclic"),
    )
