"""When river cells lay downstream of a running discharge, and which overflow alone kept them so.

Cells with the same monitors upstream are affected at the same times, so times are
worked out once per segment: the stretch from a monitored cell or a confluence to
the next one. Segments form a small drainage network of their own. Time is held as
pieces (start, end and who discharges), cut at UTC midnight. They are moved to every
segment downstream in the same block of cells and laid over each other there, one segment
and day at a time. Only what leaves a block goes on by pointer doubling from block to
block. No task ever holds all discharges of a river mouth.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spillway.functions.timecols import day_start
from spillway.operators.history_stats import US_PER_DAY, US_PER_HOUR, US_PER_MIN
from spillway.operators.network import CELL_KEY, DrainageNetwork, jump_to_roots
from spillway.operators.spills import snap_to_cells
from spillway.session import materialize, ts_lit

MONITOR_KEY = ["company", "monitor_id"]
# In place of a monitor's number: nobody discharges, or several do.
NOBODY, SEVERAL = -2, -1


@dataclass
class Segments:
    """`cells`: every affected cell with the first cell of its segment (head_row, head_col); `network`: one cell per segment, with n_cells."""

    cells: DataFrame
    network: DrainageNetwork


def river_segments(monitored: DataFrame, network: DrainageNetwork, tiles: DataFrame, max_rounds: int, off_raster: bool = False) -> Segments:
    """Segments of all cells downstream of the monitored cells (tile_id, row, col), which are included.

    ``off_raster`` keeps the cells of a tile that monitors lie in or flow leads to but the raster has no row for.
    """
    sources = monitored.select(*CELL_KEY).distinct().withColumn("sources", F.lit(1).cast("long"))
    affected = network.accumulate(sources, ["sources"]).select(*CELL_KEY)
    if off_raster:
        affected = affected.join(network.cells.drop("company"), CELL_KEY, "left").join(tiles.select("tile_id", "company"), "tile_id")
    else:
        affected = affected.join(network.cells, CELL_KEY)
    donors = affected.where("recv_row is not null").groupBy("tile_id", F.col("recv_row").alias("row"), F.col("recv_col").alias("col")).agg(
        F.count("*").alias("n_donors"), F.min(F.struct("row", "col")).alias("donor")
    )
    passing = (F.col("n_donors") == 1) & F.col("sources").isNull()
    marked = materialize(
        affected.join(donors, CELL_KEY, "left").join(sources, CELL_KEY, "left").select(
            "company", *CELL_KEY, "recv_row", "recv_col", F.when(passing, F.col("donor.row")).alias("up_row"), F.when(passing, F.col("donor.col")).alias("up_col")
        )
    )
    heads = jump_to_roots(marked, ["tile_id"], ["row", "col"], ["up_row", "up_col"], max_rounds)
    cells = materialize(
        marked.join(heads, CELL_KEY).select("company", *CELL_KEY, "recv_row", "recv_col", F.col("root_row").alias("head_row"), F.col("root_col").alias("head_col"))
    )
    # a segment flows into the one that its last cell drains to
    starts = cells.where("row = head_row and col = head_col").select("tile_id", F.col("row").alias("recv_row"), F.col("col").alias("recv_col"))
    onward = cells.select("tile_id", "head_row", "head_col", "recv_row", "recv_col").join(starts, ["tile_id", "recv_row", "recv_col"])
    one_each = cells.groupBy("company", "tile_id", "head_row", "head_col").agg(F.count("*").alias("n_cells")).join(onward, ["tile_id", "head_row", "head_col"], "left")
    return Segments(cells, DrainageNetwork.build(one_each.withColumnsRenamed({"head_row": "row", "head_col": "col"}), tiles))


def discharge_pieces(discharges: DataFrame, as_of=None) -> DataFrame:
    """(company, monitor_id, day, t0, t1): discharges cut at UTC midnight, in microseconds; ongoing ones end at as_of, empty ones vanish."""
    t0, t1 = F.unix_micros("start_ts"), F.unix_micros(F.coalesce(F.col("stop_ts"), ts_lit(as_of)))
    whole = discharges.select(*MONITOR_KEY, t0.alias("t0"), t1.alias("t1")).where("t1 > t0")
    days = F.sequence(F.floor(F.col("t0") / US_PER_DAY), F.floor((F.col("t1") - 1) / US_PER_DAY))
    return whole.select("*", F.explode(days).alias("day")).select(
        *MONITOR_KEY, "day", F.greatest("t0", F.col("day") * US_PER_DAY).alias("t0"), F.least("t1", (F.col("day") + 1) * US_PER_DAY).alias("t1")
    )


def lay_over(pieces: DataFrame) -> DataFrame:
    """Per segment and day, the stretches in which one monitor or several discharge, from overlapping pieces.

    A running sum of starts and ends tells how many discharge; while it is one, the
    running sum of their numbers is that monitor's. Stretches are as long as possible.
    """
    several = F.col("who") == SEVERAL
    n, who = F.when(several, 2).otherwise(1), F.when(several, 0).otherwise(F.col("who"))
    edges = F.array(F.struct(F.col("t0").alias("t"), n.alias("n"), who.alias("who")), F.struct(F.col("t1").alias("t"), (-n).alias("n"), (-who).alias("who")))
    line = Window.partitionBy("place", *CELL_KEY, "day").orderBy("t")
    so_far = line.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    count, owner = F.sum("n").over(so_far), F.sum("who").over(so_far)
    # dealt out before each piece becomes two rows, and sorted by one number first, which is faster than by four
    place = F.xxhash64(*CELL_KEY, "day").alias("place")
    steps = pieces.repartition(*CELL_KEY, "day").select(place, *CELL_KEY, "day", F.explode(edges).alias("edge")).select("place", *CELL_KEY, "day", "edge.*")
    steps = steps.withColumn("who", F.when(count == 0, NOBODY).when(count == 1, owner).otherwise(SEVERAL))
    changes = steps.withColumn("before", F.coalesce(F.lag("who").over(line), F.lit(NOBODY))).where("who <> before")
    return changes.withColumn("t1", F.lead("t").over(line)).where(F.col("who") != NOBODY).select(*CELL_KEY, "day", F.col("t").alias("t0"), "t1", "who")


def affected_pieces(sources: DataFrame, segments: Segments) -> DataFrame:
    """Pieces of every segment, from pieces (tile_id, row, col, day, t0, t1, who) at the monitored cells."""
    network, pieces = segments.network, sources.select(*CELL_KEY, "day", "t0", "t1", "who")

    def moved(some: DataFrame, links: DataFrame) -> DataFrame:
        return some.join(links, CELL_KEY).select("tile_id", F.col("to_row").alias("row"), F.col("to_col").alias("col"), "day", "t0", "t1", "who")

    if not network.one_block_each:
        entering = materialize(lay_over(moved(pieces, network.exits)))
        for jump in network.entries:
            entering = materialize(lay_over(entering.unionByName(moved(entering, jump))))
        pieces = pieces.unionByName(entering)
    return materialize(lay_over(moved(pieces, network.paths_in_blocks(pieces.select(*CELL_KEY).distinct()))))


def placed_pieces(latest: DataFrame, discharges: DataFrame, tiles: DataFrame, as_of=None) -> tuple[DataFrame, DataFrame]:
    """The placed monitors that ever discharged, numbered (`who`), and their pieces at their cells."""
    own = materialize(discharge_pieces(discharges, as_of))
    placed = snap_to_cells(latest, tiles).join(own.select(*MONITOR_KEY).distinct(), MONITOR_KEY, "left_semi")
    numbered = materialize(placed.withColumn("who", F.monotonically_increasing_id()))
    return numbered, own.join(numbered, MONITOR_KEY).select(*MONITOR_KEY, *CELL_KEY, "day", "t0", "t1", "who")


def river_affected_time(sources: DataFrame, segments: Segments) -> DataFrame:
    """Per affected cell: total time, number and longest of the unbroken stretches, and the end of the last.

    Stretches that go on past midnight are joined from the pieces that touch a
    midnight, at most two a day; all others are complete as they are.
    """
    pieces = affected_pieces(sources.withColumn("who", F.lit(SEVERAL).cast("long")), segments)
    touches = (F.col("t0") == F.col("day") * US_PER_DAY) | (F.col("t1") == (F.col("day") + 1) * US_PER_DAY)
    line = Window.partitionBy(*CELL_KEY).orderBy("t0")
    begins = F.coalesce(F.lag("t1").over(line) != F.col("t0"), F.lit(True)).cast("long")
    long = pieces.where(touches).withColumn("begins", begins).withColumn("spell", F.sum("begins").over(line))
    long = long.groupBy(*CELL_KEY, "spell").agg(F.min("t0").alias("t0"), F.max("t1").alias("t1")).drop("spell")
    spells = pieces.where(~touches).select(*CELL_KEY, "t0", "t1").unionByName(long)
    length = F.col("t1") - F.col("t0")
    totals = spells.groupBy("tile_id", F.col("row").alias("head_row"), F.col("col").alias("head_col")).agg(
        (F.sum(length) / US_PER_MIN).alias("affected_min"), F.count("*").alias("n_spells"),
        (F.max(length) / US_PER_MIN).alias("longest_min"), F.timestamp_micros(F.max("t1")).alias("last_end_ts"),
    )
    return segments.cells.join(totals, ["tile_id", "head_row", "head_col"]).select("company", *CELL_KEY, "affected_min", "n_spells", "longest_min", "last_end_ts")


def affected_river_daily(sources: DataFrame, segments: Segments) -> DataFrame:
    """Per company and UTC day: the most cells affected at one instant, when that first was, and the day's cell hours.

    Segments count with all their cells. Changes are summed per instant first, so
    that a day's sweep has one row per instant.
    """
    sizes = segments.network.cells.select("company", *CELL_KEY, "n_cells")
    pieces = affected_pieces(sources.withColumn("who", F.lit(SEVERAL).cast("long")), segments).join(sizes, CELL_KEY)
    edges = F.array(F.struct(F.col("t0").alias("t"), F.col("n_cells").alias("n")), F.struct(F.col("t1").alias("t"), (-F.col("n_cells")).alias("n")))
    steps = pieces.select("company", "day", F.explode(edges).alias("edge")).groupBy("company", "day", F.col("edge.t").alias("t")).agg(F.sum("edge.n").alias("n"))
    day = Window.partitionBy("company", "day").orderBy("t")
    n = F.sum("n").over(day.rowsBetween(Window.unboundedPreceding, 0))
    spans = steps.select("company", "day", "t", n.alias("n"), F.coalesce(F.lead("t").over(day) - F.col("t"), F.lit(0)).alias("length"))
    found = spans.groupBy("company", "day").agg(
        F.max(F.struct("n", (-F.col("t")).alias("t"))).alias("peak"), (F.sum(F.col("n") * F.col("length")) / US_PER_HOUR).alias("affected_cell_hours")
    )
    return found.select(
        "company", F.to_date(day_start(F.col("day"))).alias("day"), F.col("peak.n").alias("peak_cells"), F.timestamp_micros(-F.col("peak.t")).alias("peak_ts"), "affected_cell_hours"
    )


def overflow_repair_priority(placed: DataFrame, sources: DataFrame, segments: Segments, max_rounds: int) -> DataFrame:
    """Per placed monitor that discharged: cells downstream, and the cell hours it caused and alone accounts for."""
    sizes = segments.network.cells.select(*CELL_KEY, "n_cells")
    paths = jump_to_roots(segments.network.cells, ["tile_id"], ["row", "col"], ["recv_row", "recv_col"], max_rounds, "n_cells")
    ends = sizes.select("tile_id", F.col("row").alias("root_row"), F.col("col").alias("root_col"), F.col("n_cells").alias("last_cells"))
    below = paths.join(ends, ["tile_id", "root_row", "root_col"]).select(*CELL_KEY, (F.col("length").cast("long") + F.col("last_cells")).alias("n_cells"))
    hours = lambda weight: F.sum((F.col("t1") - F.col("t0")) * weight) / US_PER_HOUR
    own = sources.groupBy("who").agg(hours(F.lit(1)).alias("own_hours"))
    alone = affected_pieces(sources.select(*CELL_KEY, "day", "t0", "t1", "who"), segments).where(F.col("who") != SEVERAL).join(sizes, CELL_KEY).groupBy("who").agg(hours(F.col("n_cells")).alias("alone"))
    return placed.join(below, CELL_KEY).join(own, "who").join(alone, "who", "left").select(
        *MONITOR_KEY, "n_cells", (F.col("own_hours") * F.col("n_cells")).alias("caused_cell_hours"), F.coalesce("alone", F.lit(0.0)).alias("relieved_cell_hours")
    )
