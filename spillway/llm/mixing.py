"""Sampling documents so that sources, languages and topics reach target shares of all words.

Iterative proportional fitting: the words of every (source, lang, topic) cell
are scaled to one marginal after the other until all three agree with their
targets. No cell gets more than the words it has; the others of the same
marginal take up what it lacks. A document is then sampled with a probability
in proportion to its cell's factor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillway.llm.tables import stored, whole_text

MARGINS = ("source", "lang", "topic")
NO_VALUE = "(none)"
# Exponents that flatten the present shares where no targets are given; 1 leaves them as they are.
TEMPER = {"source": 0.7, "lang": 0.7, "topic": 1.0}


def text_topic(text: Column) -> Column:
    """A coarse topic from marks in the text: tables, licence notices, contact data, shouting or prose."""
    return (
        F.when(text.contains(" | "), "table")
        .when(text.contains("rights reserved") | text.contains("icense"), "notice")
        .when(text.contains("@"), "contact")
        .when(text.contains("!! "), "shouting")
        .otherwise("prose")
    )


def _targets(cells: DataFrame, margin: str, given: dict[str, float] | None, temper: float) -> DataFrame:
    """(margin, words, target): given shares, else the present shares to the power `temper`, scaled to 1 over the values that occur."""
    sizes = cells.groupBy(margin).agg(F.sum("words").alias("words"))
    if given is not None:
        share = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in given.items() for x in kv]), F.col(margin)), F.lit(0.0)) if given else F.lit(0.0)
        sizes = sizes.withColumn("raw", share)
    else:
        sizes = sizes.withColumn("raw", F.pow(F.col("words").cast("double"), F.lit(temper)))
    total = sizes.agg(F.greatest(F.sum("raw"), F.lit(1e-300)).alias("total"))
    return sizes.join(F.broadcast(total)).select(margin, "words", (F.col("raw") / F.col("total")).alias("target"))


def _scale(cells: DataFrame, budget: float) -> float:
    """The c with which probabilities min(1, c * ratio) are expected to draw `budget` words."""
    scale = 0.0
    while True:
        capped = F.col("ratio") * scale >= 1
        fixed, free = cells.agg(F.sum(F.when(capped, F.col("words")).otherwise(0)), F.sum(F.when(capped, 0.0).otherwise(F.col("words") * F.col("ratio")))).first()
        if not free:
            return scale or 1.0
        better = (budget - fixed) / free
        if better <= scale * (1 + 1e-9):
            return scale
        scale = better


def share_goals(cells: DataFrame, budget: float, targets: dict[str, dict[str, float]] | None = None, temper: dict[str, float] = TEMPER) -> dict[str, DataFrame]:
    """Per marginal a table (value, target, goal, spent).

    `goal` is the target as far as `budget` words can meet it: a value with too
    few words gives all it has and is `spent`, and the others share the rest in proportion to
    their targets.
    """
    goals = {}
    for margin in MARGINS:
        wanted = stored(_targets(cells, margin, (targets or {}).get(margin), temper.get(margin, 1.0)).withColumn("ratio", F.col("target") / F.col("words")), f"target-{margin}")
        taken = F.least(F.lit(1.0), F.col("ratio") * _scale(wanted, budget))
        goals[margin] = wanted.select(margin, "target", (F.col("words") * taken / budget).alias("goal"), (taken >= 1).alias("spent"))
    return goals


def rake(cells: DataFrame, goals: dict[str, DataFrame], budget: float, tolerance: float = 1e-3, most_sweeps: int = 25) -> DataFrame:
    """Add `fitted`, each cell's share of `budget` words once all marginals are within `tolerance` of their goals.

    `cells` has source, lang, topic and words > 0. No cell is fitted to more
    words than it has; cells of spent values give all of theirs from the start. Goals that no weights can meet together are met as
    closely as the sweeps get.
    """
    most = F.col("words") / budget
    settled, wanted, fitted = F.lit(False), F.lit(True), cells
    for margin in MARGINS:
        fitted = fitted.join(goals[margin].select(margin, F.col("spent").alias(f"spent_{margin}"), (F.col("goal") > 0).alias(f"wanted_{margin}")), margin)
        settled, wanted = settled | F.col(f"spent_{margin}"), wanted & F.col(f"wanted_{margin}")
    fitted = fitted.select(*cells.columns, (settled & wanted).alias("settled"))
    fitted = stored(fitted.withColumn("fitted", F.when(F.col("settled"), most).otherwise(F.col("words").cast("double"))), "settled-cells")
    held, free = F.when(F.col("settled"), F.col("fitted")).otherwise(0.0), F.when(F.col("settled"), 0.0).otherwise(F.col("fitted"))
    for sweep in range(most_sweeps):
        error = F.lit(0.0)
        for margin in MARGINS:
            now = fitted.groupBy(margin).agg(F.sum(held).alias("held"), F.sum(free).alias("free")).join(goals[margin], margin)
            now = now.select(margin, F.when(F.col("free") > 0, F.greatest(F.col("goal") - F.col("held"), F.lit(0.0)) / F.col("free")).otherwise(0.0).alias("factor"))
            fitted = fitted.join(now, margin).withColumn("fitted", F.when(F.col("settled"), F.col("fitted")).otherwise(F.least(F.col("fitted") * F.col("factor"), most)))
            # the first factors of all only bring the total to 1
            error = F.greatest(error, F.abs(F.col("factor") - 1)) if sweep or margin != MARGINS[0] else error
            fitted = fitted.withColumn("error", error).drop("factor")
            error = F.col("error")
        fitted = stored(fitted, "raked-cells")
        worst = fitted.where("fitted > 0 and not settled").agg(F.max("error")).first()[0]
        fitted = fitted.drop("error")
        if worst is None or worst < tolerance:
            break
    return fitted.drop("settled")


def mix_sources(
    documents: DataFrame, keep_share: float = 0.5, targets: dict[str, dict[str, float]] | None = None, temper: dict[str, float] = TEMPER, seed: int = 17,
    topic: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """All rows and columns of `documents`, with a struct column `mix`: topic, n_words, weight, probability, sampled, target_shares, reached_shares.

    About `keep_share` of all words is drawn. `weight` is a cell's target share
    of the words against its present share. `targets` gives wanted shares
    per source, lang or topic; without them the present shares are flattened by
    the exponents in `temper`. Where a value has too few words for its target, all
    of them are drawn and the others fill the budget; `reached_shares` gives the
    expected shares of the row's source, lang and topic among the drawn words,
    beside their `target_shares`. Null sources, languages and topics form a group of
    their own. Texts without words get the probability of their cell if it has
    words elsewhere, else 1. Equal rows share their fate; the choice
    depends only on seed, id and text.
    """
    text = whole_text(documents, text_col)
    label = lambda c: F.coalesce(c.cast("string"), F.lit(NO_VALUE))
    marked = documents.select(
        F.struct(*(documents[c] for c in documents.columns)).alias("row"),
        *(label(documents[m]).alias(m) for m in MARGINS[:2]),
        label(text_topic(text) if topic is None else topic).alias("topic"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        F.xxhash64(documents[id_col], text, F.lit(seed)).alias("draw"),
    )
    cells = stored(marked.groupBy(*MARGINS).agg(F.sum("words").alias("words")).where("words > 0"), "cells")
    total = cells.agg(F.sum("words")).first()[0] or 0
    # bounds need a budget above 0, also where nothing is to be drawn
    budget = max(min(keep_share, 1.0), 1e-9) * max(total, 1)
    goals = share_goals(cells, budget, targets, temper)
    ratio = rake(cells, goals, budget).withColumn("ratio", F.col("fitted") * float(total) / F.col("words"))
    scale = _scale(ratio, keep_share * total) if total else 1.0
    odds = stored(ratio.select(*MARGINS, "words", "ratio", F.least(F.lit(1.0), F.col("ratio") * scale).alias("probability")), "cell-odds")
    drawn_words = F.col("words") * F.col("probability")
    every = odds.agg(F.sum(drawn_words)).first()[0] or 1.0
    for margin in MARGINS:
        reached = odds.groupBy(margin).agg((F.sum(drawn_words) / every).alias(f"reached_{margin}"))
        odds = odds.join(reached.join(goals[margin].select(margin, F.col("target").alias(f"target_{margin}")), margin), margin)
    odds = stored(odds.drop("words"), "cell-shares")
    chance = F.coalesce("probability", F.lit(1.0))
    drawn = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53)) < chance
    return marked.join(odds, list(MARGINS), "left").select(
        "row.*",
        F.struct(
            "topic", F.col("words").alias("n_words"), F.coalesce("ratio", F.lit(1.0)).alias("weight"), chance.alias("probability"), drawn.alias("sampled"),
            *(F.struct(*(F.col(f"{kind}_{m}").alias(m) for m in MARGINS)).alias(f"{kind}_shares") for kind in ("target", "reached")),
        ).alias("mix"),
    )
