"""Made-up web pages of many layouts, with every text marked as main text or not."""

from __future__ import annotations

import random
from collections.abc import Iterator

SYLLABLES = "an be co da el fi go ha in ju ka le mo na or pe qui re so ta un ve wi xa yo zu ér öl ña ß".split()

# What surrounds main text: usual elements, names in classes and ids, and words in its texts.
SURROUNDINGS = {
    "menu": ("nav ul div", "menu nav navigation navbar breadcrumb breadcrumbs toc tabs links skip pagination pager", "home next back more contact"),
    "header": ("header div", "header masthead topbar branding logo site-header page-header", "welcome log in"),
    "footer": ("footer div", "footer copyright legal colophon bottom site-footer imprint", "© · all rights reserved privacy terms"),
    "sidebar": ("aside div section", "sidebar aside rail widget related recommended trending popular recent-posts secondary teaser", "most read also"),
    "notice": ("div section aside dialog", "cookie cookies consent notice alert gdpr popup modal banner-notice overlay announcement paywall message", "cookies accept we use this site"),
    "advert": ("div aside section", "ad ads advert advertisement adsbygoogle sponsored sponsor promo promotion banner commercial", "sponsored advertisement buy now offer"),
    "form": ("form div fieldset", "form search login signup newsletter subscribe subscription register feedback", "subscribe your e-mail send name"),
    "share": ("div ul", "share sharing social follow tags toolbar buttons meta-links", "share tweet print"),
    "comments": ("section div ol", "comments comment comment-list replies reply discussion disqus respond reader-comments responses", "reply says posted"),
}
MAIN = ("article main div section", "article content main post entry story body text page-content post-content article-body entry-content prose")
WRAPPERS = "page wrapper container content main site layout row col inner outer root app body wrap"


class PageMaker:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.labels: list[int] = []

    def words(self, low: int, high: int) -> str:
        word = lambda: "".join(self.random.choices(SYLLABLES, k=self.random.randint(1, 4)))
        return " ".join(word() for _ in range(self.random.randint(low, high)))

    def sentences(self, count: int) -> str:
        return " ".join(self.words(1, 18).capitalize() + self.random.choice("...!?") for _ in range(count))

    def marked(self, names: str, chance: float = 0.85) -> str:
        """Class or id attributes with usual names, or with names that say nothing."""
        name = self.random.choice(names.split()) if self.random.random() < chance else self.words(1, 1)
        if self.random.random() < 0.3:
            name += self.random.choice([" ", "-", "_"]) + self.random.choice(["box", "block", "wrap", "item", "area", "x1", "left", "list"])
        return f' {self.random.choice(["class", "class", "id"])}="{name}"'

    def leaf(self, tag: str, text: str, main: int, link: bool = False) -> str:
        self.labels.append(main)
        text = text or "x"
        return f'<{tag}><a href="#">{text}</a></{tag}>' if link else f"<{tag}>{text}</{tag}>"

    def surrounding(self, kind: str) -> str:
        tags, names, said = SURROUNDINGS[kind]
        tag = self.random.choice(tags.split())
        # Plain elements need a telling name; those that speak for themselves often have none.
        telling = tag in ("nav", "header", "footer", "aside", "form")
        attributes = "" if telling and self.random.random() < 0.6 else self.marked(names, 0.6 if telling else 0.97)
        own = lambda: self.random.choice([self.words(1, 6), self.random.choice(said.split()), f"{said} {self.words(1, 5)}"])
        texts = []
        for _ in range(self.random.randint(1, 7)):
            if kind in ("menu", "share"):
                texts.append(self.leaf("li", own(), 0, link=self.random.random() < 0.9))
            elif kind in ("comments", "advert", "notice", "sidebar"):
                long = self.random.random() < 0.6
                inner = self.leaf(self.random.choice(["p", "div", "h3", "p"]), self.sentences(self.random.randint(1, 5)) if long else own(), 0, self.random.random() < 0.2)
                if kind == "comments" and self.random.random() < 0.4:
                    inner = f"<article{self.marked(names)}>{inner}</article>"
                texts.append(inner)
            else:
                texts.append(self.leaf(self.random.choice(["p", "div", "h2", "h1"]), self.random.choice([own(), self.sentences(1)]), 0, self.random.random() < 0.3))
            if self.random.random() < 0.25:
                break
        if kind in ("advert", "footer", "notice", "header") and self.random.random() < 0.5:  # text without an element of its own
            while texts:
                texts.pop()
                self.labels.pop()
            self.labels.append(0)
            texts = [self.random.choice([own(), self.sentences(self.random.randint(1, 4))]) or "x"]
        return f"<{tag}{attributes}>{''.join(texts)}</{tag}>"

    def main_text(self) -> str:
        parts = [self.leaf("h1", self.random.choice([self.words(1, 12), self.sentences(1)]), 1)] if self.random.random() < 0.8 else []
        if parts and self.random.random() < 0.15:
            parts = [f"<header>{parts[0]}</header>"]
        for _ in range(self.random.choice([1, 2, 4, 8, 15])):
            chance = self.random.random()
            if chance < 0.62:
                parts.append(self.leaf("p", self.sentences(self.random.choice([1, 1, 2, 5, 9])), 1, link=self.random.random() < 0.03))
            elif chance < 0.70:
                parts.append(self.leaf(self.random.choice(["h2", "h3"]), self.words(1, 8), 1))
            elif chance < 0.76:
                parts.append("<ul>" + "".join(self.leaf("li", self.words(1, 12), 1, self.random.random() < 0.1) for _ in range(3)) + "</ul>")
            elif chance < 0.82:
                parts.append(self.leaf(self.random.choice(["blockquote", "pre", "figcaption", "div"]), self.sentences(1), 1))
            elif chance < 0.84:
                parts.append("<table><tr>" + "".join(self.leaf("td", self.words(1, 3), 1) for _ in range(4)) + "</tr></table>")
            else:
                parts.append(self.surrounding(self.random.choice(["advert", "share", "sidebar", "form", "notice"])))
        tags, names = MAIN
        tag = self.random.choice(tags.split())
        attributes = "" if tag in ("article", "main") and self.random.random() < 0.6 else self.marked(names)
        return f"<{tag}{attributes}>{''.join(parts)}</{tag}>"

    def page(self) -> str:
        before = self.random.sample(["menu", "header", "notice", "advert", "form", "sidebar"], self.random.randint(0, 4))
        after = self.random.sample(["comments", "sidebar", "share", "advert", "form", "notice", "menu", "footer"], self.random.randint(0, 5))
        parts = [self.surrounding(kind) for kind in before]
        if self.random.random() < 0.97:
            parts.append(self.main_text())
        parts += [self.surrounding(kind) for kind in after]
        body = "".join(parts)
        for _ in range(self.random.choice([0, 0, 1, 2])):
            body = f"<div{self.marked(WRAPPERS)}>{body}</div>"
        return f"<html><head><title>{self.words(1, 5)}</title></head><body>{body}</body></html>"


def made_up_pages(count: int, seed: int = 0) -> Iterator[tuple[str, list[int]]]:
    """``count`` pages with a label for each text in page order: 1 for main text, 0 for the rest."""
    for number in range(count):
        maker = PageMaker(seed * 1_000_003 + number)
        html = maker.page()
        if maker.labels:
            yield html, maker.labels
