"""Main text of web pages, by a tree-structured graphical model.

The block elements of a page form a tree. Every element is main text or not;
features of the element (tag, class and id words, text length, links) give each
state a potential, and so does the state of its parent. Sum-product messages up
and down the tree yield the chance that an element is main text, given the whole
page. Both kinds of potentials are fitted to labelled pages, in which the main
text is marked by an attribute ``data-main``.

Text of an element whose chance is at least one half is kept whole, in page
order. Null, empty and text-free pages give an empty text. Broken markup is read
as browsers do: missing end tags are implied, stray ones ignored.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from html import unescape
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.llm.labelled import fit_logistic
from reelsync.llm.words import arrow_udf, table

#: Elements that start a block of text; all others run within one.
BLOCKS = frozenset("""html body article section nav aside header footer main div p ul ol li dl dt dd h1 h2
h3 h4 h5 h6 table caption thead tbody tfoot tr td th blockquote pre figure figcaption form fieldset legend
address details summary dialog hr center button select option""".split())

#: Elements ended by the start of another, without an end tag.
IMPLIED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
           "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}

#: Comments; elements whose content is no text of the page; tags; text.
TOKEN = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(?P<hidden>script|style|title|template|noscript|textarea|svg|iframe)\b.*?(?:</(?P=hidden)\s*>|\Z)
  | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
  | <[a-z/!?][^>]*(?:>|\Z)
  | (?P<text>[^<]+|<)""", re.I | re.S | re.X)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Page:
    """The block elements of a page, parents first, and its text in page order."""

    def __init__(self, html: str):
        self.tags, self.attributes, self.parents = ["#page"], [""], [-1]
        self.texts: list[tuple[int, str]] = []
        self.linked: Counter[int] = Counter()
        self._open, self._run, self._links = [0], [], 0
        self._open_tags: Counter[str] = Counter()
        for token in TOKEN.finditer(html):
            if text := token["text"]:
                self._run.append(unescape(text) if "&" in text else text)
                if self._links:
                    self.linked[self._open[-1]] += len(text)
            elif token["tag"]:
                self._tag(token["tag"].lower(), token["end"], token["attributes"])
        self._flush()

    def _tag(self, tag: str, end: str, attributes: str) -> None:
        if tag == "a":
            self._links = 0 if end else 1
        elif tag == "br":
            self._run.append(" ")
        if tag not in BLOCKS:
            return
        self._flush()
        if end:
            if self._open_tags[tag]:
                while self._close() != tag:
                    pass
            return
        ended = {"p"} | IMPLIED.get(tag, set())
        while self.tags[self._open[-1]] in ended:
            self._close()
        self.tags.append(tag)
        self.attributes.append(attributes)
        self.parents.append(self._open[-1])
        if tag != "hr":
            self._open.append(len(self.tags) - 1)
            self._open_tags[tag] += 1

    def _close(self) -> str:
        """Ends the innermost element and returns its tag."""
        tag = self.tags[self._open.pop()]
        self._open_tags[tag] -= 1
        return tag

    def _flush(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self.texts.append((self._open[-1], text))
            self._run = []


def features(page: Page) -> list[tuple[tuple[str, ...], tuple[str, ...]]]:
    """Of each element, what its tag and names tell, and what its own text tells."""
    sizes, ends = Counter(), {}
    for node, text in page.texts:
        sizes[node] += len(text)
        ends[node] = text[-1]
    found = []
    for node, tag in enumerate(page.tags):
        size = sizes[node]
        told = ("text none",) if not size else (
            f"text {min(size // 40, 3)}", f"links {min(4 * page.linked[node] // size, 4)}",
            "sentence" if ends[node] in ".!?:" else "no sentence")
        found.append((_named(tag, page.tags[page.parents[node]] if node else "", page.attributes[node]), told))
    return found


def _named(tag: str, parent: str, attributes: str) -> tuple[str, ...]:
    names = " ".join(" ".join(m) for m in NAMED.findall(attributes)) if attributes else ""
    return (f"tag {tag}", f"tag {tag} in {parent}",
            *{f"name {w.lower().rstrip('s')}" for w in NAME_WORD.findall(names)})


class TreeModel:
    """Weights of features, and the chances of an element's state given its parent's."""

    def __init__(self, weights: dict[str, float], given_parent: np.ndarray, share: float):
        self.weights = weights
        (self.other_other, self.other_main), (self.main_other, self.main_main) = given_parent.tolist()
        self.share = share

    def marginals(self, page: Page) -> list[float]:
        """The chance of each element to be main text, by messages up and down the tree."""
        get, odds = self.weights.get, self.share / (1 - self.share)
        main, other = [], []
        for named, told in features(page):
            score = sum(get(f, 0.0) for f in named) + sum(get(f, 0.0) for f in told) + self.weights[""]
            chance = 1 / (1 + exp(-max(-30.0, min(30.0, score))))
            main.append(chance / odds)
            other.append(1 - chance)
        parents, n = page.parents, len(main)
        up = [(1.0, 1.0)] * n
        for node in range(n - 1, 0, -1):
            to_other = self.other_other * other[node] + self.other_main * main[node]
            to_main = self.main_other * other[node] + self.main_main * main[node]
            total = to_other + to_main
            up[node] = to_other / total, to_main / total
            parent = parents[node]
            o, m = other[parent] * up[node][0], main[parent] * up[node][1]
            other[parent], main[parent] = o / (o + m), m / (o + m)
        beliefs = [main[0] * self.share / (main[0] * self.share + other[0] * (1 - self.share))]
        for node in range(1, n):
            above = beliefs[parents[node]]
            from_other, from_main = (1 - above) / up[node][0], above / up[node][1]
            o = other[node] * (from_other * self.other_other + from_main * self.main_other)
            m = main[node] * (from_other * self.other_main + from_main * self.main_main)
            beliefs.append(m / (o + m))
        return beliefs

    def extract(self, html: str | None) -> str:
        page = Page(html or "")
        if not page.texts:
            return ""
        beliefs = self.marginals(page)
        return "\n\n".join(text for node, text in page.texts if beliefs[node] >= 0.5)


def train(pages: list[str], penalty: float = 2e-5) -> TreeModel:
    """Fits the model to pages whose main text lies in elements marked ``data-main``.

    ``data-main="no"`` marks an exception inside. An element above both kinds of
    text belongs to the kind that has more of it.
    """
    rows, labels, pairs = [], [], np.ones((2, 2))
    for html in pages:
        page = Page(html)
        marked = [0] * len(page.tags)
        for node in range(1, len(page.tags)):
            mark = page.attributes[node]
            marked[node] = int('"no"' not in mark) if "data-main" in mark else marked[page.parents[node]]
        balance = [0] * len(page.tags)
        for node, text in page.texts:
            balance[node] += len(text) if marked[node] else -len(text)
        for node in range(len(page.tags) - 1, 0, -1):
            balance[page.parents[node]] += balance[node]
        states = [int(b > 0) for b in balance]
        rows += [named + told for named, told in features(page)]
        labels += states
        for node in range(1, len(states)):
            pairs[states[page.parents[node]], states[node]] += 1
    names = {f: i for i, f in enumerate(sorted({"", *(f for row in rows for f in row)}))}
    has = np.zeros((len(rows), len(names)), np.float32)
    for i, row in enumerate(rows):
        has[i, [names[""], *(names[f] for f in row)]] = 1
    weights = fit_logistic(has, np.array(labels), penalty, steps=1000)
    return TreeModel(dict(zip(names, weights.tolist())), pairs / pairs.sum(1, keepdims=True),
                     float(np.mean(labels)))


#: Names that sites give to the parts around an article, by kind of part.
AROUND = {
    "menu": ("nav", "menu", "navbar", "breadcrumbs", "site-nav", "toc", "pagination"),
    "header": ("header", "masthead", "top-bar", "site-header", "banner"),
    "footer": ("footer", "site-footer", "copyright", "legal", "colophon"),
    "sidebar": ("sidebar", "widget", "related", "recommended", "popular-posts", "secondary", "tags"),
    "notice": ("cookie-notice", "consent", "alert", "newsletter", "subscribe", "popup", "modal", "gdpr-banner"),
    "advert": ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "ad-slot"),
    "comments": ("comments", "comment-list", "responses", "disqus", "reader-comments", "replies", "discussion"),
    "share": ("share", "social", "share-buttons", "follow"),
}
TAGS = {"menu": ("nav", "div"), "header": ("header", "div"), "footer": ("footer", "div"),
        "sidebar": ("aside", "div"), "comments": ("section", "div")}
MAIN_NAMES = ("content", "article", "post", "entry-content", "main", "story-body", "article-text", "page")


def labelled_pages(count: int = 500, seed: int = 3) -> list[str]:
    """Pages made up from the usual parts of sites, with the article marked."""
    draw = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join("x" * draw.randint(1, 9) for _ in range(draw.randint(least, most)))

    def sentences() -> str:
        return " ".join(words(4, 20) + "." for _ in range(draw.randint(1, 6)))

    def part(kind: str) -> str:
        tag, name = draw.choice(TAGS.get(kind, ("div",))), draw.choice(AROUND[kind])
        link = f"<a href='x'>{words(1, 3)}</a>"
        inner = {"menu": f"<ul>{f'<li>{link}</li>' * draw.randint(2, 7)}</ul>",
                 "comments": "".join(f"<div class='comment'><p>{sentences()}</p></div>"
                                     for _ in range(draw.randint(1, 4))),
                 "sidebar": f"<h3>{words(1, 3)}</h3><ul><li>{link}</li><li>{link}</li></ul><p>{sentences()}</p>",
                 }.get(kind, draw.choice((words(2, 12) + ".", f"<p>{words(2, 15)}.</p>", link, sentences())))
        names = "" if tag != "div" and draw.random() < 0.6 else f" {draw.choice(('class', 'id'))}='{name}'"
        return f"<{tag}{names} data-main=\"no\">{inner}</{tag}>"

    def form() -> str:
        return f"<form data-main=\"no\"><p>{words(1, 6)}</p><button>{words(1, 2)}</button></form>"

    def article() -> str:
        title = f"<h1>{words(1, 9)}{draw.choice(('.', ''))}</h1>"
        parts = [f"<header>{title}</header>" if draw.random() < 0.2 else title]
        for _ in range(draw.randint(1, 12)):
            parts.append(draw.choices((
                f"<p>{sentences()}</p>", f"<p>{words(1, 4)}.</p>", f"<h2>{words(1, 6)}</h2>",
                f"<ul><li>{words(1, 12)}</li><li>{sentences()}</li></ul>",
                f"<blockquote>{sentences()}</blockquote>", f"<pre>{words(3, 20)}</pre>",
                f"<table><tr><td>{words(1, 3)}</td><td>{words(1, 3)}</td></tr></table>",
                f"<p>{words(3, 9)} <a href='x'>{words(1, 3)}</a> {words(2, 9)}.</p>",
                part(draw.choice(("advert", "share", "notice", "sidebar"))), form()),
                (9, 2, 2, 1, 1, 1, 1, 2, 1, 0.3))[0])
        if draw.random() < 0.2:
            parts.append(part("comments"))
        tag = draw.choice(("article", "main", "div", "div", "div"))
        names = "" if tag != "div" and draw.random() < 0.7 else f" class='{draw.choice(MAIN_NAMES)}'"
        return f"<{tag}{names} data-main>{''.join(parts)}</{tag}>"

    def page() -> str:
        before = [part(k) for k in ("notice", "header", "menu", "advert", "sidebar") if draw.random() < 0.6]
        after = [part(k) for k in ("share", "comments", "sidebar", "advert", "footer") if draw.random() < 0.5]
        if draw.random() < 0.2:
            after.insert(0, form())
        body = "".join([*before, article(), *after])
        return f"<html><body>{f'<div id=wrapper>{body}</div>' if draw.random() < 0.3 else body}</body></html>"

    return [page() for _ in range(count)]


def extract_text(pages: DataFrame, model: TreeModel, html: str = "html") -> DataFrame:
    """``pages`` with the main text as a column ``text``."""
    def main_text(column: pa.Array) -> pa.Array:
        return pa.array([model.extract(x) for x in column.to_pylist()], pa.string())

    return pages.withColumn("text", arrow_udf(main_text, "string")(html))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages, train(labelled_pages())).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
