"""Following flow paths inside square blocks of cells.

A block holds at most BLOCK_SIDE squared cells of a tile, however large the tile
is, so a task can follow all its paths in arrays. What crosses a block's edge is
left to the caller.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_SIDE = 128
BLOCK_COLS = ["block_row", "block_col"]
NO_CELLS = pd.DataFrame({c: [] for c in ["row", "col", "recv_row", "recv_col"]})


def block_of(cell: str) -> F.Column:
    """The number of the block that a row or column lies in."""
    return F.floor(F.col(cell) / F.lit(BLOCK_SIDE)).cast("int")


def with_block(cells: DataFrame) -> DataFrame:
    return cells.withColumns({"block_row": block_of("row"), "block_col": block_of("col")})


def leaves_block(row: str, col: str) -> F.Column:
    """Whether the cell named by two columns lies in another block than this row's own."""
    return (block_of(row) != block_of("row")) | (block_of(col) != block_of("col"))


def _keys(row: pd.Series, col: pd.Series) -> np.ndarray:
    return (row.to_numpy("int64") << 32) + col.to_numpy("int64")


def _find(ordered: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Position of each key in an ordered array, -1 if it is not there."""
    if not len(ordered):
        return np.full(len(keys), -1)
    at = np.searchsorted(ordered, keys).clip(max=len(ordered) - 1)
    return np.where(ordered[at] == keys, at, -1)


def path_ends(nodes: pd.DataFrame) -> pd.DataFrame:
    """Move each node's pointer (p_row, p_col) along its path to the root or to the first node outside the block.

    ``hops`` and ``length`` grow accordingly. Nodes whose path never ends here
    are marked ``cyclic`` and keep their pointers.
    """
    keys = _keys(nodes["row"], nodes["col"])
    order = np.argsort(keys, kind="stable")
    at = _find(keys[order], _keys(nodes["p_row"], nodes["p_col"]))
    done = nodes["done"].to_numpy(bool).copy()
    onward = np.where(done | (at < 0), -1, order[at])
    # the last node reached that still has a pointer of its own to show
    last, hops, length = np.arange(len(nodes)), nodes["hops"].to_numpy("int64").copy(), nodes["length"].to_numpy("float64").copy()
    for _ in range(len(nodes).bit_length() + 1):
        live = np.flatnonzero(onward >= 0)
        if not len(live):
            break
        to = onward[live]
        hops[live], length[live] = hops[live] + hops[to], length[live] + length[to]
        last[live], done[live], onward[live] = last[to], done[to], onward[to]
    cyclic = onward >= 0
    keep = lambda new, name: np.where(cyclic, nodes[name].to_numpy(), new)
    return nodes.assign(
        p_row=keep(nodes["p_row"].to_numpy()[last], "p_row"), p_col=keep(nodes["p_col"].to_numpy()[last], "p_col"),
        hops=keep(hops, "hops"), length=keep(length, "length"), done=done, cyclic=cyclic,
    )


def _links(cells: pd.DataFrame, others: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All cells of a block as ordered keys, each one's receiver in the block (-1: none), and the keys of ``cells``.

    Receivers and other cells without a row of their own count as cells. Cells
    that drain to another block come without a receiver.
    """
    flows = cells[cells["recv_row"].notna()]
    own, received = _keys(cells["row"], cells["col"]), _keys(flows["recv_row"], flows["recv_col"])
    keys = np.unique(np.concatenate([own, received, _keys(others["row"], others["col"])]))
    to = np.full(len(keys), -1)
    to[np.searchsorted(keys, _keys(flows["row"], flows["col"]))] = np.searchsorted(keys, received)
    return keys, to, own


def _cells(keys: np.ndarray) -> dict[str, np.ndarray]:
    col = ((keys + 2**31) & 0xFFFFFFFF) - 2**31
    return {"row": (keys - col) >> 32, "col": col}


def sums_downstream(values: list[str]):
    """Functions of a block's cells, and of its cells and further weights: sums of all weights above each cell.

    Cells may hold weights themselves. Only cells below some weight are returned.
    """
    columns = ["company", "tile_id", "row", "col", *values, "has_row"]

    def both(cells: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        weighted = [w for w in (cells, others) if len(w) and values[0] in w]
        if not weighted:
            return pd.DataFrame({c: [] for c in columns})
        weights = pd.concat([w[["tile_id", "row", "col", *values]] for w in weighted]) if len(weighted) > 1 else weighted[0]
        if not len(cells):
            cells = NO_CELLS
        keys, to, own = _links(cells, weights)
        at = np.searchsorted(keys, _keys(weights["row"], weights["col"]))
        found = {v: np.bincount(at, weights[v].to_numpy("float64", na_value=0.0), len(keys)) for v in values}
        reached = np.bincount(at, minlength=len(keys)) > 0
        while len(live := np.flatnonzero(to >= 0)):
            for v in values:
                found[v] = found[v] + np.bincount(to[live], found[v][live], len(keys))
            reached[to[live[reached[live]]]] = True
            to[live] = to[to[live]]
        tile = weights["tile_id"].iloc[0]
        company = cells["company"].iloc[0] if len(cells) else None
        out = pd.DataFrame({"company": company, "tile_id": tile, **_cells(keys), **found, "has_row": np.isin(keys, own)})
        return out[reached]

    return lambda cells: both(cells, NO_CELLS), both


def paths_downstream(cells: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
    """Every cell of the block downstream of each start, the start included: (tile_id, src_row, src_col, row, col, hops)."""
    if not len(starts):
        return pd.DataFrame({c: [] for c in ["tile_id", "src_row", "src_col", "row", "col", "hops"]})
    if not len(cells):
        cells = NO_CELLS
    keys, to, _ = _links(cells, starts)
    source = np.unique(np.searchsorted(keys, _keys(starts["row"], starts["col"])))
    at, sources, reached, hops = source, [], [], []
    while len(at):
        sources.append(source)
        reached.append(at)
        hops.append(np.full(len(at), len(hops)))
        at = to[at]
        source, at = source[at >= 0], at[at >= 0]
    src, cell = _cells(keys[np.concatenate(sources)]), _cells(keys[np.concatenate(reached)])
    return pd.DataFrame({"tile_id": starts["tile_id"].iloc[0], "src_row": src["row"], "src_col": src["col"], **cell, "hops": np.concatenate(hops)})
