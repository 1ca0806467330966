"""Main text of web pages: boosted trees over DOM nodes, decoded along the tree.

Every block element gets the odds of holding main text, from its tag, the
names its author gave it, text and link density of its subtree, depth, and
its siblings. The decisions are then made together: an element that is dropped
takes everything inside it along, so that no kept element has a dropped ancestor.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spillway.llm.boosting import BoostedTrees, fit_trees
from spillway.llm.page_layouts import example_pages

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html "
    "legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul caption".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What a page's head may hold; any other element, and any text, ends the head even without its end tag.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
# In these a closing slash in the start tag counts.
DRAWINGS = frozenset(["svg", "math"])
UNSEEN = frozenset("head script style noscript template title textarea select option button svg iframe object canvas audio video map datalist".split())
# A start tag ends open elements of these kinds, as long as no element of the second kind lies between.
ENDS = {
    **dict.fromkeys(BLOCKS - {"li", "dd", "dt", "td", "th", "tr", "tbody", "thead", "tfoot", "body", "html"}, ({"p"}, {"button", "table", "td", "th", "caption"})),
    "li": ({"li", "p"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt", "p"}, {"dl"}),
    "dt": ({"dd", "dt", "p"}, {"dl"}),
    "td": ({"td", "th", "p"}, {"tr", "table"}),
    "th": ({"td", "th", "p"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th", "p"}, {"table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "tr", "td", "th", "p"}, {"table"})),
}
_NAME = re.compile(r"[a-z]+")
_SPACE = re.compile(r"[\x20\x09-\x0D]+")


class PageTree(HTMLParser):
    """Block elements of a page in order, with their text blocks."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tags, self.names, self.marks = [-1], ["#page"], [()], [1]
        self.link_chars, self.n_tags = [0], [0]
        self.text: list[tuple[int, str]] = []
        self.stack: list[tuple[str, int]] = [("#page", 0)]
        self.hidden = self.links = 0
        self.pieces: list[str] = []
        self.feed(html)
        self.close()
        self.flush()

    def flush(self) -> None:
        if self.pieces:
            text = _SPACE.sub(" ", "".join(self.pieces)).strip(" ")
            if text:
                self.text.append((self.stack[-1][1], text))
            self.pieces = []

    def pop(self, upto: int) -> None:
        """Close all elements from place `upto` of the stack on."""
        if any(tag in BLOCKS for tag, _ in self.stack[upto:]):
            self.flush()
        for tag, _ in self.stack[upto:]:
            self.hidden -= tag in UNSEEN
            self.links -= tag == "a"
        del self.stack[upto:]

    def end_head(self) -> None:
        if self.stack[-1][0] == "head":
            self.pop(len(self.stack) - 1)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in ENDS and not self.hidden:
            ends, stops = ENDS[tag]
            place = None
            for i in range(len(self.stack) - 1, 0, -1):
                if self.stack[i][0] in ends:
                    place = i
                elif self.stack[i][0] in stops:
                    break
            if place is not None:
                self.pop(place)
        node = self.stack[-1][1]
        self.n_tags[node] += 1
        if tag in BLOCKS:
            self.flush()
            held = dict(attrs)
            self.parent.append(node)
            self.tags.append(tag)
            self.names.append(tuple(_NAME.findall(" ".join(filter(None, map(held.get, ("class", "id", "role", "itemprop")))).lower())))
            self.marks.append(held.get("data-main"))
            self.link_chars.append(0)
            self.n_tags.append(1)
            node = len(self.parent) - 1
        elif tag == "br":
            self.pieces.append(" ")
        if tag not in VOID:
            self.stack.append((tag, node))
            self.hidden += tag in UNSEEN
            self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and any(held in DRAWINGS for held, _ in self.stack):
            self.pop(len(self.stack) - 1)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                self.pop(i)
                break
            # the end of an inline element never closes the block around it
            if tag not in BLOCKS and tag not in UNSEEN and self.stack[i][0] in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.hidden:
            self.pieces.append(data)
            if self.links:
                self.link_chars[self.stack[-1][1]] += len(data)


class Extractor:
    """What tags and names say on their own, and the trees that weigh everything."""

    def __init__(self, pages: int = 400, seed: int = 11):
        trees = [PageTree(html) for html in example_pages(pages, seed)]
        y = np.array([int(m or 1) for t in trees for m in t.marks], float)
        self.tag_odds, self.name_odds = self._odds(([tag] for t in trees for tag in t.tags), y), self._odds((names for t in trees for names in t.names), y)
        weight = np.concatenate([np.full(len(t.tags), 1.0) for t in trees])
        self.model: BoostedTrees = fit_trees(self.features(trees), y, weight)

    @staticmethod
    def _odds(groups, y: np.ndarray) -> dict[str, float]:
        seen: dict[str, list[float]] = {}
        for names, label in zip(groups, y):
            for name in set(names):
                counts = seen.setdefault(name, [1.0, 1.0])
                counts[int(label)] += 1
        return {name: math.log(b / a) for name, (a, b) in seen.items()}

    def features(self, trees: list[PageTree]) -> np.ndarray:
        return np.concatenate([self._page_features(t) for t in trees])

    def _page_features(self, t: PageTree) -> np.ndarray:
        n = len(t.tags)
        parent = t.parent
        chars, words, marks, blocks = [0] * n, [0] * n, [0] * n, [0] * n
        for node, text in t.text:
            chars[node] += len(text)
            words[node] += text.count(" ") + 1
            marks[node] += text.count(".") + text.count(",")
            blocks[node] += 1
        own = list(chars)
        links, tags, children = list(t.link_chars), list(t.n_tags), [0] * n
        for i in range(n - 1, 0, -1):
            p = parent[i]
            chars[p] += chars[i]
            words[p] += words[i]
            marks[p] += marks[i]
            blocks[p] += blocks[i]
            links[p] += links[i]
            tags[p] += tags[i]
            children[p] += 1
        depth, place = [0] * n, [0] * n
        met = [0] * n
        tag, name = [self.tag_odds.get(x, 0.0) for x in t.tags], [sum(self.name_odds.get(x, 0.0) for x in names) for names in t.names]
        worst, best = [0.0] * n, [0.0] * n
        for i in range(1, n):
            p = parent[i]
            depth[i] = depth[p] + 1
            place[i] = met[p]
            met[p] += 1
            worst[i] = min(worst[p], name[i], tag[i])
            best[i] = max(best[p], name[i], tag[i])
        p = np.maximum(np.array(parent), 0)
        chars, words, links = np.array(chars, float), np.array(words, float), np.array(links, float)
        children, tag, name = np.array(children), np.array(tag), np.array(name)
        siblings = np.maximum(children[p], 1)
        return np.stack([
            tag, name, tag[p], name[p], np.array(worst), np.array(best), np.array(depth), np.log1p(chars), np.log1p(np.array(own, float)),
            links / np.maximum(chars, 1), chars / np.maximum(np.array(tags), 1), chars / max(chars[0], 1), words / np.maximum(np.array(blocks), 1),
            np.array(marks) / np.maximum(words, 1), children, siblings, np.array(place) / siblings, chars / np.maximum(chars[p] / siblings, 1),
        ], 1)

    def texts(self, pages: list[str]) -> list[str]:
        trees = [PageTree(html) for html in pages]
        if not trees:
            return []
        odds = np.clip(self.model.log_odds(self.features(trees)), -12, 12).tolist()
        out, at = [], 0
        for t in trees:
            kept = decode_tree(t.parent, odds[at : at + len(t.tags)])
            out.append("\n".join(text for node, text in t.text if kept[node]))
            at += len(t.tags)
        return out


def decode_tree(parent: list[int], odds: list[float]) -> list[bool]:
    """The likeliest labels in which a dropped node has no kept descendant.

    Against dropping everything, keeping a node gains its log-odds and
    what is gained below it; a branch is kept where that is positive. Parents come
    before their children; the first node always stays.
    """
    gain = list(odds)
    for i in range(len(parent) - 1, 0, -1):
        if gain[i] > 0:
            gain[parent[i]] += gain[i]
    kept = [True] * len(parent)
    for i in range(1, len(parent)):
        kept[i] = kept[parent[i]] and gain[i] > 0
    return kept


@lru_cache(maxsize=2)
def trained(pages: int = 400, seed: int = 11) -> Extractor:
    return Extractor(pages, seed)


def extract_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns `keep` and the main text of each whole page.

    One row per input row. Null and empty pages, and pages without main text,
    give an empty text. Character references are decoded, white space in a block
    becomes one space, and blocks follow in page order, one per line. Other
    columns are dropped, so none can clash.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trained())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 200):
                batch = whole.slice(at, 200)
                texts = shared.value.texts([h or "" for h in batch.column("_html").to_pylist()])
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(texts, pa.string())], [*keep, "text"])

    kinds = dict(pages.dtypes)
    columns = "".join(f"`{c}` {kinds[c]}, " for c in keep)
    return pages.select(*(pages[c] for c in keep), pages[html_col].cast("string").alias("_html")).mapInArrow(run, f"{columns}text string")
