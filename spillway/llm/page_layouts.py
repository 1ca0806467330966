"""Made-up web pages with known main text, to train the extractor on."""

from __future__ import annotations

import random

# Names that page authors give to containers, by what these hold.
CONTENT_NAMES = "content article post entry story body main text post-content entry-content article-body page-content blog-post single".split()
SIDE_NAMES = {
    "nav": "nav menu navbar navigation topnav breadcrumb breadcrumbs toc pagination".split(),
    "header": "header masthead top-bar logo branding site-header banner-top".split(),
    "footer": "footer site-footer copyright bottom legal colophon".split(),
    "sidebar": "sidebar side-bar aside widget rail related recommended popular more-stories".split(),
    "ad": "ad ads advert advertisement sponsor sponsored promo banner adbox".split(),
    "notice": "cookie cookies notice consent gdpr popup modal alert newsletter subscribe".split(),
    "form": "form search login signup contact-form feedback".split(),
    "comments": "comments comment comment-list reply replies disqus discussion responses".split(),
    "share": "share social sharing tags meta-links follow".split(),
}
SIDE_TAGS = {"nav": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form"}


class _Page:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        self.marks: list[bool] = []

    def words(self, low: int, high: int) -> str:
        rng = self.rng
        text = " ".join("".join(rng.choice("aeionrstlh") for _ in range(rng.randint(2, 10))) + rng.choice(["", "", "", "", "", ","]) for _ in range(rng.randint(low, high)))
        return text[:1].upper() + text[1:] + rng.choice([".", ".", ".", ""])

    def block(self, tag: str, inner: str, main: bool, names: list[str] | None = None) -> str:
        """An element whose mark says whether it holds main text."""
        kind = ""
        if names and self.rng.random() < 0.9:
            kind = f' {self.rng.choice(["class", "class", "id"])}="{self.rng.choice(names)}"'
        return f'<{tag} data-main="{int(main)}"{kind}>{inner}</{tag}>'

    def links(self, tag: str = "li") -> str:
        return "".join(self.block(tag, f'<a href="/{n}">{self.words(1, 4)}</a>', False) for n in range(self.rng.randint(2, 8)))

    def side(self, role: str) -> str:
        rng = self.rng
        named = role in SIDE_TAGS and rng.random() < 0.6
        tag = SIDE_TAGS[role] if named else rng.choice(["div", "div", "section"])
        if role in ("nav", "share"):
            inner = self.block("ul", self.links(), False) if rng.random() < 0.7 else self.links("div")
        elif role == "comments":
            inner = "".join(self.block(rng.choice(["div", "li", "article"]), self.block("p", self.words(4, 70), False), False, SIDE_NAMES[role]) for _ in range(rng.randint(1, 6)))
        elif role == "form":
            inner = f"{self.words(1, 5)}<input name=q><button>{self.words(1, 2)}</button>"
        elif role == "footer":
            inner = rng.choice(["&copy; ", ""]) + self.words(3, 25) + (self.links("p") if rng.random() < 0.3 else "")
        elif role == "sidebar":
            inner = self.block("h3", self.words(1, 4), False) + (self.block("ul", self.links(), False) if rng.random() < 0.6 else self.block("p", self.words(5, 40), False))
        else:
            inner = self.words(2, 35) if rng.random() < 0.6 else self.block("p", self.words(2, 35), False)
        return self.block(tag, inner, False, None if named and rng.random() < 0.5 else SIDE_NAMES[role])

    def main(self) -> str:
        rng = self.rng
        parts = [self.block("h1", self.words(2, 10), True)] if rng.random() < 0.85 else []
        for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 14])):
            kind = rng.random()
            if kind < 0.8:
                parts.append(self.block(rng.choice(["p", "p", "p", "p", "div"]), self.words(1, rng.choice([4, 20, 90, 200])), True))
            elif kind < 0.88:
                parts.append(self.block("h2", self.words(1, 6), True))
            elif kind < 0.94:
                parts.append(self.block("ul", "".join(self.block("li", self.words(1, 15), True) for _ in range(rng.randint(1, 5))), True))
            else:
                parts.append(self.block("blockquote", self.words(5, 40), True))
            if rng.random() < 0.07:
                parts.append(self.side(rng.choice(["ad", "share", "notice", "sidebar", "form"])))
        if rng.random() < 0.2:
            parts.append(self.side("comments"))
        tag = rng.choice(["article", "article", "main", "div", "div", "section"])
        return self.block(tag, "".join(parts), True, None if tag in ("article", "main") and rng.random() < 0.7 else CONTENT_NAMES)

    def html(self) -> str:
        rng = self.rng
        before = [self.side(r) for r in ("header", "nav", "notice", "ad") if rng.random() < 0.55]
        after = [self.side(r) for r in ("share", "ad", "comments", "sidebar", "form", "footer") if rng.random() < 0.45]
        body = "".join([*before, self.main(), *after])
        for _ in range(rng.choice([0, 0, 1, 2])):
            body = self.block("div", body, True, ["wrapper", "container", "page", "site", "row", "layout"])
        return f"<html><head><title>x</title></head><body>{body}</body></html>"


def example_pages(count: int, seed: int = 11) -> list[str]:
    """Pages in which attribute data-main tells elements with main text (1) from others (0)."""
    return [_Page(seed * 100_003 + n).html() for n in range(count)]
