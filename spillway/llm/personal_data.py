"""Personal data: fixed patterns, and a linear-chain conditional random field over word shapes.

The patterns find well-formed e-mail addresses, IP addresses, payment cards and
international phone numbers. The random field, trained here from a small labelled
table, adds what is written another way, such as a phone number without its
plus sign or an address with "at" and "dot".
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spillway.llm.wordarrays import Words, find_words, mix, text_chunks

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:long,end:long,pattern:boolean>>"

_BEFORE_AT = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_AFTER_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PART = 4096
# Bytes of text, and rows, that are worked on at once; a word takes about 300 bytes meanwhile.
CHUNK_BYTES = 250_000
CHUNK_ROWS = 2_000


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the address pattern, found from each @ outwards, so that long runs without @ cost nothing."""
    free = 0
    at = text.find("@")
    while at >= 0:
        reach = _LOCAL_PART
        while True:
            low = max(free, at - reach)
            before = _BEFORE_AT.search(text[low:at]) if at > low else None
            if before is None or before.start() > 0 or low == free:
                break
            reach *= 8
        domain = _AFTER_AT.match(text, at) if before else None
        if domain:
            free = domain.end()
            yield low + before.start(), free
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in characters, by start and then in the order of KINDS."""
    found = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


# Made-up lines for training. {..} marks a value of that kind; its words get the label of the kind.
_LINES = """
call {phone} after six | ring me on {phone} please | phone {phone} or write | tel {phone} | tel. {phone} fax | mobile {phone} is best
my number is {phone} thanks | reach us by phone {phone} every day | write to {email} today | email {email} for details | contact {email}
mail {email} or call {phone} | send it to {email} before noon | card {card} expires soon | visa {card} was charged | pay with card {card} now
the host {ip} is down | ip {ip} was blocked | server {ip} answered | room {n} is free | in {year} they left | about {n} people came to the hall
order {long} was sent | item {long} is sold out | see page {n} and page {n} | on {date} at {time} | version {version} is out | it costs {n} or more
the old house on the hill was sold | she said that they would come by at noon | meet us at the dot on the map | look at example five | He was born in {year} and died in {year}
code {long} {long} | totals {n} {n} {n} {n} | from {date} to {date} | {time} to {time} | section {version} applies | THE END! | (see below) | a - b | x = "{hex}"
"""


def _value(kind: str, rng: random.Random) -> str:
    d = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    name, host = rng.choice(["jane", "sam.lee", "info", "kim", "office"]), rng.choice(["example", "mail", "post"])
    return {
        "phone": lambda: rng.choice([f"({d(3)}) {d(3)}-{d(4)}", f"{d(3)} {d(4)} {d(4)}", f"{d(3)}-{d(3)}-{d(4)}", f"0{d(4)} {d(6)}", f"+{d(1)} ({d(3)}) {d(3)}-{d(4)}"]),
        "email": lambda: rng.choice([f"{name} at {host} dot com", f"{name} (at) {host} (dot) org", f"{name}[at]{host}[dot]net", f"{name} [at] {host} [dot] com", f"{name}{d(2)}@{host}.example.com"]),
        "card": lambda: rng.choice([f"{d(4)}.{d(4)}.{d(4)}.{d(4)}", f"{d(4)}/{d(4)}/{d(4)}/{d(4)}", f"{d(4)} {d(4)} {d(4)} {d(4)}"]),
        "ip": lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        "n": lambda: d(rng.randint(1, 5)), "year": lambda: f"19{d(2)}", "long": lambda: d(rng.randint(8, 17)),
        "date": lambda: f"20{d(2)}-{d(2)}-{d(2)}", "time": lambda: f"{d(2)}:{d(2)}", "version": lambda: f"{d(1)}.{d(1)}", "hex": lambda: f"{rng.getrandbits(128):032x}",
    }[kind]()


def labelled_lines(copies: int = 12, seed: int = 7) -> list[tuple[str, list[str]]]:
    """The small training table: lines and one label per word ('' or a kind)."""
    rng, rows = random.Random(seed), []
    for line in re.split(r"[|\n]", _LINES.strip()):
        for _ in range(copies):
            words, labels = [], []
            for part in re.split(r"(\{\w+\})", line.strip()):
                kind = part[1:-1] if part[:1] == "{" else ""
                new = (_value(kind, rng) if kind else part).split()
                if part[:1] == '"' and words:
                    words[-1] += new.pop(0)
                words += new
                labels += [kind if kind in KINDS else ""] * len(new)
            rows.append((" ".join(words), labels[: len(words)]))
    return rows


_kind_of_byte = np.full(256, 1, np.uint64)  # letters, also those outside ASCII
_kind_of_byte[:128] = np.arange(1000, 1128)
_kind_of_byte[97:123], _kind_of_byte[65:91], _kind_of_byte[48:58] = 1, 2, 3


def _shapes(words: Words) -> np.ndarray:
    """Hash of each word's shape: runs of equal character kinds, and how many digits there are."""
    kinds = _kind_of_byte[words.data]
    new = np.ones(len(kinds), bool)
    new[1:] = kinds[1:] != kinds[:-1]
    new[words.start] = True
    runs = np.flatnonzero(new)
    first = np.searchsorted(runs, words.start)
    place = np.arange(len(runs)) - np.repeat(first, np.diff(np.append(first, len(runs)))) if len(first) else np.zeros(0, int)
    place = np.concatenate([np.zeros(len(runs) - len(place), int), place]).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(kinds[runs] * np.uint64(131071) + place))])
    last = np.searchsorted(runs, words.end)
    digits = np.concatenate([[0], np.cumsum(kinds == 3)])
    digits = np.minimum(digits[words.end] - digits[words.start], 20).astype(np.uint64)
    return mix(sums[last] - sums[first] + digits * np.uint64(0x9E3779B97F4A7C15))


@dataclass
class ShapeField:
    """Weights of the random field. Row 0 of each table stands for shapes or words not in the labelled table."""

    shapes: np.ndarray
    words: np.ndarray
    weights: list[np.ndarray]  # shape here, before, after; word here, before, two before, after
    moves: np.ndarray

    def numbers(self, words: Words) -> list[np.ndarray]:
        def look_up(table: np.ndarray, values: np.ndarray) -> np.ndarray:
            at = np.minimum(np.searchsorted(table, values), len(table) - 1)
            return np.where(table[at] == values, at + 1, 0)

        text = words.text_of_word()

        def beside(values: np.ndarray, step: int) -> np.ndarray:
            out = np.zeros_like(values)
            if step > 0:
                out[step:] = np.where(text[step:] == text[:-step], values[:-step], 0)
            else:
                out[:step] = np.where(text[:step] == text[-step:], values[-step:], 0)
            return out

        shape, word = look_up(self.shapes, _shapes(words)), look_up(self.words, words.hashes())
        return [shape, beside(shape, 1), beside(shape, -1), word, beside(word, 1), beside(word, 2), beside(word, -1)]

    def emissions(self, numbers: list[np.ndarray]) -> np.ndarray:
        return sum(w[n] for w, n in zip(self.weights, numbers))

    def decode(self, words: Words) -> np.ndarray:
        """Viterbi labels of all words of a batch.

        Where "no personal data" leads by more than moves between labels can
        ever make up, the best path surely has it; only the stretches between
        such words are decoded, all of equal progress at once.
        """
        scores = self.emissions(self.numbers(words))
        labels = np.zeros(len(scores), np.int64)
        if not len(scores):
            return labels
        into, out = self.moves[:, :1] - self.moves, self.moves[:1] - self.moves
        slack = -into[:, 1:].min(0) - out[1:].min(1)
        open_ = ((scores[:, :1] - scores[:, 1:]) <= slack + 1e-6).any(1)
        text = words.text_of_word()
        at = np.flatnonzero(open_)
        if not len(at):
            return labels
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (np.diff(text[at]) > 0)
        start = at[new]
        length = np.diff(np.append(np.flatnonzero(new), len(at)))
        order = np.argsort(-length, kind="stable")
        start, length = start[order], length[order]
        inside = (start > 0) & (text[start] == text[np.maximum(start - 1, 0)])
        best = scores[start] + np.where(inside[:, None], self.moves[0], 0)
        back = []
        for step in range(1, int(length[0])):
            live = int(np.searchsorted(-length, -step))
            paths = best[:live, :, None] + self.moves
            back.append(paths.argmax(1))
            best[:live] = paths.max(1) + scores[start[:live] + step]
        final = start + length - 1
        inside = (final + 1 < len(text)) & (text[final] == text[np.minimum(final + 1, len(text) - 1)])
        state = (best + np.where(inside[:, None], self.moves[:, 0], 0)).argmax(1)
        labels[final] = state
        for step in range(int(length[0]) - 1, 0, -1):
            live = len(back[step - 1])
            state[:live] = back[step - 1][np.arange(live), state[:live]]
            labels[start[:live] + step - 1] = state[:live]
        return labels


def _rows(texts: list[str]) -> Words:
    (_, _, data, offsets), = text_chunks(pa.array(texts))
    return find_words(data, offsets)


@lru_cache(maxsize=4)
def train(rows: tuple[tuple[str, tuple[str, ...]], ...] | None = None, steps: int = 150) -> ShapeField:
    """Maximum likelihood with a small penalty, by forward-backward over all labelled lines at once."""
    table = rows or labelled_lines()
    words = _rows([t for t, _ in table])
    names = ("", *KINDS)
    gold = np.array([names.index(x) for _, labels in table for x in labels])
    field = ShapeField(np.unique(_shapes(words)), np.unique(words.hashes()), [], np.zeros((len(names), len(names))))
    numbers = field.numbers(words)
    field.weights = [np.zeros((len(t) + 1, len(names))) for t in (*[field.shapes] * 3, *[field.words] * 4)]
    longest = int(np.diff(words.first).max())
    place = words.first[:-1, None] + np.arange(longest)
    real = np.arange(longest) < np.diff(words.first)[:, None]
    place = np.where(real, place, 0)
    pairs = np.zeros_like(field.moves)
    follow = real[:, 1:]
    np.add.at(pairs, (gold[place[:, :-1][follow]], gold[place[:, 1:][follow]]), 1)
    parameters = [*field.weights, field.moves]
    speed = [np.full_like(p, 1e-6) for p in parameters]

    def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis, keepdims=True)
        return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)

    for _ in range(steps):
        e = field.emissions(numbers)[place]
        ahead, behind = [e[:, 0]], [np.zeros_like(e[:, 0])]
        for t in range(1, longest):
            ahead.append(np.where(real[:, t, None], log_sum(ahead[-1][:, :, None] + field.moves, 1) + e[:, t], ahead[-1]))
        for t in range(longest - 1, 0, -1):
            behind.insert(0, np.where(real[:, t, None], log_sum(field.moves + (e[:, t] + behind[0])[:, None], 2), behind[0]))
        total = log_sum(ahead[-1], 1)
        expected = np.zeros((len(gold), len(names)))
        moved = np.zeros_like(pairs)
        for t in range(longest):
            at = real[:, t]
            expected[place[at, t]] = np.exp(ahead[t] + behind[t] - total[:, None])[at]
            if t:
                joint = ahead[t - 1][:, :, None] + field.moves + (e[:, t] + behind[t])[:, None] - total[:, None, None]
                moved += np.exp(joint[at]).sum(0)
        error = -expected
        error[np.arange(len(gold)), gold] += 1
        slopes = []
        for w, n in zip(field.weights, numbers):
            slope = -0.3 * w
            np.add.at(slope, n, error)
            slopes.append(slope)
        slopes.append(pairs - moved - 0.3 * field.moves)
        for p, s, v in zip(parameters, slopes, speed):
            v += s**2
            p += 0.5 * s / np.sqrt(v)
    # a shape never seen in training is no evidence of personal data
    field.weights[0][0] = np.array([4.0] + [0.0] * len(KINDS))
    return field


_DIGITS = {"phone": (7, 15), "card": (12, 19), "ip": (4, 12), "email": (0, 99)}


def _added(text: str, raw: np.ndarray, spans: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """Spans of the random field, given in bytes, that are plausible for their kind."""
    # in UTF-8 every byte begins a character unless its two highest bits are 10
    characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    for kind, a, b in spans:
        start, end = int(characters[a]), int(characters[b])
        while start < end and not (text[start].isalnum() or text[start] in "(+"):
            start += 1
        while end > start and not text[end - 1].isalnum():
            end -= 1
        value = text[start:end]
        low, high = _DIGITS[kind]
        if low <= sum(c.isdigit() for c in value) <= high and (kind != "email" or re.search(r"(?i)\bat\b.*\bdot\b|\bat\b.*\.[a-z]", value)):
            yield kind, start, end


def text_spans(column: pa.Array, field: ShapeField) -> Iterator[tuple[str | None, list[tuple[int, int, str, int, bool]]]]:
    """Each text with its spans (start, place of the kind, kind, end, found by a pattern) in order."""
    names = ("", *KINDS)
    for row, upto, data, offsets in text_chunks(column, CHUNK_BYTES):
        words = find_words(data, offsets)
        labels = field.decode(words)
        hit = np.flatnonzero(labels)
        extra: dict[int, list] = {}
        for i, doc in zip(hit.tolist(), words.text_of_word()[hit].tolist()):
            spans = extra.setdefault(doc, [])
            a, b, kind = int(words.start[i] - offsets[doc]), int(words.end[i] - offsets[doc]), names[labels[i]]
            if spans and spans[-1][3] == i - 1 and spans[-1][0] == kind:
                spans[-1] = (kind, spans[-1][1], b, i)
            else:
                spans.append((kind, a, b, i))
        for doc, text in enumerate(column.slice(row, upto - row).to_pylist()):
            fixed = pattern_spans(text or "")
            found = [(a, KINDS.index(k), k, b, True) for k, a, b in fixed]
            if doc in extra:
                starts, reach = [a for _, a, _ in fixed], [0, *accumulate((b for _, _, b in fixed), max)]
                for k, a, b in _added(text, data[offsets[doc] : offsets[doc + 1]], [s[:3] for s in extra[doc]]):
                    if reach[bisect_left(starts, b)] <= a:  # no pattern that starts before b ends after a
                        found.append((a, KINDS.index(k), k, b, False))
            yield text, sorted(found)


def find_spans(documents: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",), labelled: tuple | None = None) -> DataFrame:
    """The columns `keep` and `spans`: kind, start and end in characters, and whether a fixed pattern found it.

    Spans are ordered by start, then kind. Those of the random field never
    overlap one of a pattern. One row per input row; null and empty texts have
    no spans, and no documents give no rows. `labelled` replaces the built-in training table by rows of (line,
    labels of its words). Columns not kept are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(train(labelled))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[{"kind": k, "start": a, "end": b, "pattern": p} for a, _, k, b, p in spans] for _, spans in text_spans(batch.column("_text"), shared.value)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(out, kind)], [*keep, "spans"])

    kinds = dict(documents.dtypes)
    columns = "".join(f"`{c}` {kinds[c]}, " for c in keep)
    chosen = documents.select(*(documents[c] for c in keep), documents[text_col].cast("string").alias("_text"))
    return chosen.mapInArrow(run, f"{columns}spans {SPANS}")


def redact(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with each span of personal data replaced by its kind in angle brackets.

    Of overlapping spans the one that starts first is replaced and the others
    shrink to what is left of them. Null texts stay null, empty ones empty; repeated rows
    stay, and no documents give no rows. No column is added, so none can clash.
    """
    shared = documents.sparkSession.sparkContext.broadcast(train(None))
    place = documents.columns.index(text_col)

    def clean(text: str | None, spans: list) -> str | None:
        parts, upto = [], 0
        for start, _, kind, end, _ in spans:
            if end > upto:
                parts += [text[upto:start], f"<{kind}>"]
                upto = end
        return "".join([*parts, text[upto:]]) if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole_batch.slice(at, CHUNK_ROWS) for whole_batch in batches for at in range(0, len(whole_batch), CHUNK_ROWS)):
            texts = pa.array([clean(text, spans) for text, spans in text_spans(batch.column(place), shared.value)], pa.string())
            yield pa.RecordBatch.from_arrays([texts if n == place else column for n, column in enumerate(batch.columns)], batch.schema.names)

    whole = documents.withColumn(text_col, documents[text_col].cast("string"))
    return whole.mapInArrow(run, whole.schema)
