"""Secrets in texts, found through a trigram index.

Each rule's regular expression is reduced to a Boolean query over three-letter
sequences that any match must hold. The index lists, for every such trigram, the
texts that hold it. Postings are intersected per rule, and only the texts that are
left are searched with the expression itself. Rules without a mandatory trigram
search every text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from re import _constants as ops
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillway.llm.tables import stored, whole_text


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what matches, and how long group `group` of a match must be to count."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    # a cheap test that texts without a long enough match fail; for rules that search every text
    hint: str = ""


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]+", 32, hint=r"[0-9a-f]{32}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("forge_token", r"gh[opsu]_[A-Za-z0-9]+", 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)
RULES = BASE_RULES + MORE_RULES

_MOST_CHOICES = 16
RUN = 128


def _literals(parsed) -> list[list[str]]:
    """Alternatives of the pattern, each as the literal stretches that every match of it holds."""
    found: list[list[str]] = [[""]]
    for op, value in parsed:
        if op is ops.LITERAL:
            choices = [[chr(value).lower()]]
        elif op is ops.SUBPATTERN:
            choices = _literals(value[3])
        elif op is ops.BRANCH:
            choices = [x for branch in value[1] for x in _literals(branch)]
        elif op is ops.IN and all(kind is ops.LITERAL for kind, _ in value):
            choices = [[chr(c).lower()] for _, c in value]
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT) and value[0] > 0:
            choices = [[*x, ""] if value[1] > 1 else x for x in _literals(value[2])]
        elif op is ops.AT:
            continue
        else:
            choices = [["", ""]]
        if len(found) * len(choices) > _MOST_CHOICES:
            choices = [["", ""]]
        # the last stretch goes on into the first one of what follows
        found = [[*a[:-1], a[-1] + b[0], *b[1:]] for a, b in product(found, choices)]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams: a match holds all of at least one set. Empty if some match need not hold any."""
    clauses = {frozenset(part[i : i + 3] for part in parts for i in range(len(part) - 2)) for parts in _literals(_parser.parse(pattern))}
    return [] if frozenset() in clauses else sorted(clauses, key=sorted)


def trigram_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_key) of the trigrams that some rule asks for."""
    held = F.array_compact(F.array(*(F.when(F.col("low").contains(t), t) for t in trigrams)))
    return texts.select("doc_key", F.lower("text").alias("low")).select("doc_key", F.explode(held).alias("trigram"))


def _candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """(doc_key, kinds): the rules whose trigram query each text answers."""
    rows = [(t, kind, n, len(clause)) for kind, clauses in queries.items() for n, clause in enumerate(clauses) for t in sorted(clause)]
    asked = index.sparkSession.createDataFrame(rows, "trigram string, kind string, clause int, size int")
    met = index.distinct().join(F.broadcast(asked), "trigram").groupBy("doc_key", "kind", "clause", "size").count().where("count = size")
    return met.groupBy("doc_key").agg(F.collect_set("kind").alias("kinds"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sums_before(sizes: Column) -> Column:
    """For each place of an array, the sum of all earlier values: by runs of RUN values first, then within each run."""
    total = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda a, x: a + x)
    number = lambda i: F.floor(i / RUN).cast("int")
    runs = F.transform(F.sequence(F.lit(0), number(F.size(sizes))), lambda r: total(F.slice(sizes, r * RUN + 1, F.lit(RUN))))
    before_runs = lambda sums: F.transform(sums, lambda _, r: total(F.slice(sums, F.lit(1), r)))
    within = lambda i: total(F.slice(sizes, number(i) * RUN + 1, i % RUN))
    return _let(runs, lambda sums: _let(before_runs(sums), lambda before: F.transform(sizes, lambda _, i: F.get(before, number(i)) + within(i))))


def _spans(rule: Rule) -> Column:
    """Matches in order, as kind, start and end in characters; start is the length of all that lies before."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split("text", rule.pattern, -1), lambda g: F.length(g)).alias("gap"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), lambda m: F.length(m)).alias("size"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), lambda m: F.length(m)).alias("counted"),
    )

    def place(matches: Column) -> Column:
        lengths = F.transform(matches, lambda x: (x["gap"] + F.coalesce(x["size"], F.lit(0))).cast("long"))
        placed = F.zip_with(matches, _let(lengths, _sums_before), lambda x, before: F.when(
            x["counted"] >= rule.least,
            F.struct(F.lit(rule.kind).alias("kind"), (before + x["gap"]).alias("start"), (before + x["gap"] + x["size"]).alias("end")),
        ))
        return F.array_compact(placed)

    return _let(found, place)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id column and `spans` of kind, start and end, by start and then in the order of the rules.

    Matches of a rule are the leftmost ones that do not overlap; too short ones
    are dropped and not tried again from within. Null and empty texts have no
    spans. Repeated rows and null ids each keep their row. Other columns are ignored, and no documents give no rows.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    trigrams = sorted({t for clauses in queries.values() for c in clauses for t in c})
    texts = documents.select(documents[id_col], whole_text(documents, text_col).alias("text")).withColumn("doc_key", F.xxhash64(id_col, "text"))
    index = stored(trigram_index(texts, trigrams), "trigram-postings")
    asked = stored(_candidates(index, {k: q for k, q in queries.items() if q}), "secret-candidates")
    placed = texts.join(asked, "doc_key", "left")
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    found = []
    for rule in rules:
        wanted = F.array_contains("kinds", rule.kind) if queries[rule.kind] else F.col("text").rlike(rule.hint or rule.pattern)
        found.append(F.when(F.coalesce(wanted, F.lit(False)), _spans(rule)).otherwise(none))
    order = F.create_map(*[F.lit(x) for n, r in enumerate(rules) for x in (r.kind, n)])
    spans = F.transform(
        F.sort_array(F.transform(F.concat(*found), lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("order"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return placed.select(id_col, spans.alias("spans"))
