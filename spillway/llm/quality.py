"""Quality rules: plain limits, then robust multivariate outliers per language and source.

A document's statistics are transformed to a short vector. For each group a
minimum covariance determinant estimate finds the centre and spread of the
most concentrated three quarters of its documents; a document far from the
centre by Mahalanobis distance is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillway.llm.tables import stored, whole_text

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# Transformed statistics and the least spread that counts as ordinary, in the same units.
LEAST_SPREAD = {"log_words": 0.5, "word_length": 0.6, "symbol_share": 0.35, "line_copies": 0.1, "word_copies": 0.15}
# Median of the chi-square distribution with five degrees of freedom.
_MEDIAN_DISTANCE = 4.351


def _bound(value: Column, use) -> Column:
    """use(value) with the value computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more, the first occurrence included.

    Windows are sorted as (hash, position) packed into one number; equal
    neighbours are repeats, and their positions cover the words to count.
    """
    windows = F.when(
        F.size(words) >= 4,
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))),
    )

    def covered(hashes: Column) -> Column:
        bits = F.length(F.bin(F.size(hashes).cast("long")))
        size = F.call_function("shiftleft", F.lit(1).cast("long"), bits)
        packed = F.sort_array(F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("long"))))
        group = lambda x: F.call_function("shiftright", x, bits)
        repeats = _bound(
            packed,
            lambda s: F.filter(s, lambda x, i: F.coalesce(group(x) == group(F.get(s, i + 1)), F.lit(False)) | F.coalesce((i > 0) & (group(x) == group(F.get(s, F.greatest(i - 1, F.lit(0))))), F.lit(False))),
        )
        places = F.sort_array(F.transform(repeats, lambda x: x.bitwiseAND(size - 1)))
        gaps = _bound(places, lambda p: F.transform(p, lambda x, i: F.when(i == 0, F.lit(3).cast("long")).otherwise(F.least(F.lit(3).cast("long"), x - F.get(p, F.greatest(i - 1, F.lit(0)))))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, g: a + g)

    return F.coalesce(_bound(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long"))), F.lit(0).cast("long"))


def text_statistics(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns of `documents` but the text, and a struct `stats` of counts over the whole text; null counts as empty."""
    text = whole_text(documents, text_col)
    others = F.struct(*(documents[c] for c in documents.columns if c != text_col))
    split = documents.select(others.alias("row"), text.alias("text"), F.array_remove(F.split(text, SPACES), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.regexp_replace(x, SPACES, "")) > 0)
    without = lambda chars: F.length("text") - F.length(F.regexp_replace("text", chars, ""))
    return split.select(
        "row",
        F.struct(
            F.size("words").cast("long").alias("n_words"),
            (F.length("text") - without(SPACES)).cast("long").alias("word_chars"),
            without("[" + SYMBOLS + "]+").cast("long").alias("n_symbols"),
            _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(F.col("words")).alias("n_repeat_words"),
        ).alias("stats"),
    )


def _vector() -> dict[str, Column]:
    s = lambda name: F.col(f"stats.{name}").cast("double")
    words = F.greatest(s("n_words"), F.lit(1.0))
    return {
        "log_words": F.log1p(s("n_words")),
        "word_length": s("word_chars") / words,
        "symbol_share": F.log1p(100 * s("n_symbols") / F.greatest(s("word_chars"), F.lit(1.0))),
        "line_copies": F.log1p(s("n_dup_lines")) / 3,
        "word_copies": F.sqrt(s("n_repeat_words") / words),
    }


def _distance(rows: DataFrame, shapes: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance by forward substitution with each group's Cholesky factor."""
    names = list(LEAST_SPREAD)
    joined = rows.join(shapes, ["lang_group", "source_group"])
    total = F.lit(0.0)
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"mean_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * F.col(f"y_{j}")
        joined = joined.withColumn(f"y_{i}", rest / F.col(f"l_{i}_{i}"))
        total = total + F.col(f"y_{i}") * F.col(f"y_{i}")
    return joined.select(*rows.columns, total.alias("distance"))


def _shapes(rows: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group's rows."""
    names = list(LEAST_SPREAD)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    out = rows.groupBy("lang_group", "source_group").agg(
        *(F.avg(n).alias(f"mean_{i}") for i, n in enumerate(names)),
        *(F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in pairs),
    )
    for i, j in pairs:
        value = F.col(f"c_{i}_{j}") + (LEAST_SPREAD[names[i]] ** 2 if i == j else 0.0)
        for k in range(j):
            value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
        out = out.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(value, F.lit(1e-9))) if i == j else value / F.col(f"l_{j}_{j}"))
    return out.drop(*(f"c_{i}_{j}" for i, j in pairs))


def judge_quality(
    documents: DataFrame, core_share: float = 0.75, steps: int = 4, farthest: float = 100.0, least_group: int = 60, lang_col: str = "lang", source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """All rows and columns of `documents` but the text, with `stats`, `base_failed`, `distance` and `kept`.

    `base_failed`: under 50 words, or more than half of the words lie in
    repeated three-word windows. Other documents are kept while their squared
    distance, scaled so that a group's median is that of normal data, is at
    most `farthest`. The estimates use documents that passed the base rules.

    A (language, source) group of fewer than `least_group` such documents is judged
    by the shape of its whole language, large sources included. Null languages and sources form their own groups.
    Repeated rows are judged alike. No documents give no rows.
    """
    label = lambda c: F.coalesce(F.col(f"row.`{c}`").cast("string"), F.lit("(none)"))
    s = lambda name: F.col(f"stats.{name}")
    failed = (s("n_words") < 50) | (100 * s("n_repeat_words") > 50 * s("n_words"))
    counted = stored(
        text_statistics(documents, text_col).select("row", "stats", failed.alias("base_failed"), label(lang_col).alias("lang_group"), label(source_col).alias("own_source"), *(c.alias(n) for n, c in _vector().items())),
        "text-statistics",
    )
    sizes = counted.groupBy("lang_group", "own_source").agg(F.count_if(~F.col("base_failed")).alias("size"))
    # '=' before a source's name, so that none can be taken for the whole language
    groups = stored(sizes.select("lang_group", "own_source", F.when(F.col("size") >= least_group, F.concat(F.lit("="), "own_source")).otherwise("*").alias("source_group")), "quality-groups")
    placed = counted.join(groups, ["lang_group", "own_source"]).drop("own_source")
    keys = ["lang_group", "source_group"]
    # documents of large sources count for their source, and for their language where a small source needs its shape
    mixed = groups.where("source_group = '*'").select("lang_group").distinct()
    good = placed.where(~F.col("base_failed")).select(*keys, *LEAST_SPREAD)
    for_language = good.where("source_group <> '*'").join(mixed, "lang_group", "left_semi").withColumn("source_group", F.lit("*"))
    passed = stored(good.unionByName(for_language.select(*good.columns)), "passed-statistics")

    middle = passed.groupBy(*keys).agg(*(F.percentile_approx(n, 0.5, 1000).alias(f"mid_{n}") for n in LEAST_SPREAD))
    start = sum((F.pow((F.col(n) - F.col(f"mid_{n}")) / F.lit(spread), F.lit(2.0)) for n, spread in LEAST_SPREAD.items()), F.lit(0.0))
    near = passed.join(middle, keys).select(*passed.columns, start.alias("distance"))
    for _ in range(steps):
        edge = near.groupBy(*keys).agg(F.percentile_approx("distance", core_share, 1000).alias("edge"))
        shapes = stored(_shapes(near.join(edge, keys).where("distance <= edge")), "group-shapes")
        near = _distance(passed, shapes)
    scale = near.groupBy(*keys).agg((F.greatest(F.percentile_approx("distance", 0.5, 1000), F.lit(1e-6)) / _MEDIAN_DISTANCE).alias("scale"))
    # the least spread keeps groups of nearly equal documents from rejecting small differences
    final = stored(shapes.join(scale, keys).withColumn("scale", F.greatest("scale", F.lit(0.25))), "group-scales")
    judged = _distance(placed, final.drop("scale")).join(final.select(*keys, "scale"), keys)
    # a group in which every document failed has no estimate
    missing = placed.join(final.select(*keys), keys, "left_anti").select("row", "stats", "base_failed", F.lit(None).cast("double").alias("distance"))
    every = judged.select("row", "stats", "base_failed", (F.col("distance") / F.col("scale")).alias("distance")).unionByName(missing)
    return every.select("row.*", "stats", "base_failed", "distance", (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= farthest)).alias("kept"))
