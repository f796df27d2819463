"""Extract the main text of web pages with boosted trees over their elements.

A page becomes a tree of block elements.  Each element is described by the
density of text and links below it, words in its attributes, its depth and how
it compares with its siblings; boosted trees then estimate whether it belongs
to the article.  The choice for the whole page is made at once: the likeliest
labelling in which nothing below a dropped element is kept.

The trees learn from page layouts composed by ``example_page``, which knows for
every element whether it is part of the article.
"""

from __future__ import annotations

import html
import pickle
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventflow.llm.storage import by_value
from eventflow.llm.trees import Trees, fit_trees

#: Elements that stand on their own in a page; all others run on inside a block.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section select summary "
    "table tbody td textarea tfoot th thead title tr ul option label".split())
#: Elements whose content is never page text.
SILENT = frozenset("script style noscript template head title svg iframe object canvas math textarea select".split())
#: Those of them whose content is tags and text as elsewhere; one left open ends by itself (see ``parse``).
HIDDEN = frozenset("title svg object canvas math select".split())
#: Elements that can stand in the head; any other begins the body, also without a tag for it.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An open element of these ends where another of its group begins.
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
             "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
#: Words in class, id and role that speak for the article or against it.
ARTICLE_WORDS = "article body content entry hentry main post story text prose page-content blog news copy".split()
OTHER_WORDS = ("ad ads advert advertisement banner bar breadcrumb comment comments consent cookie disqus footer "
               "footnote form header login masthead menu meta nav navbar navigation newsletter notice outbrain pager "
               "pagination popup promo promoted recommended related replies respond search share shoutbox sidebar "
               "signup skip social sponsor sponsored subscribe tags toolbar widget alert modal copyright legal").split()

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<silent>script|style|noscript|template|iframe|textarea)\b[^>]*>.*?(?:</(?P=silent)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(?P<end2>/?)(?P<name2>[a-zA-Z][^\s/>]*)(?P<rest2>[^>]*)>", re.S | re.I)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
_ARTICLE, _OTHER = frozenset(ARTICLE_WORDS), frozenset(OTHER_WORDS)


@dataclass
class Element:
    """A block element; ``parts`` holds its own runs of text with their place in the page."""

    tag: str
    parent: int
    attributes: str = ""
    parts: list[tuple[int, str]] = field(default_factory=list)
    link_chars: int = 0


def _tags(page: str) -> tuple[list[tuple[re.Match, str]], set[int]]:
    """The page's tokens with the names of their tags, and which begin a hidden element that has an end tag."""
    tags, waiting, ended = [], {}, set()
    for k, m in enumerate(_TOKEN.finditer(page)):
        name = (m["name"] or m["name2"] or "").lower()
        if name in HIDDEN:
            if m["end"] or m["end2"]:
                if waiting.get(name):
                    ended.add(waiting[name].pop())
            elif name in ("svg", "math") and (m["rest"] or m["rest2"] or "").endswith("/"):
                name = ""
            else:
                waiting.setdefault(name, []).append(k)
        tags.append((m, name))
    return tags, ended


def parse(page: str) -> list[Element]:
    """The page's block elements in document order; the first is the page itself.

    The head ends at its end tag, at text or at an element that can't stand in
    it.  A hidden element ends at its end tag, or where a block around it
    closes; one without an end tag also ends where the next block begins.
    """
    elements, open_ = [Element("html", -1)], [0]
    run, in_link, place = [], False, 0
    in_head, hidden, inside, has_end = False, None, [], False

    def close_run():
        nonlocal run, place
        if run:
            text = " ".join(html.unescape("".join(run)).split())
            if text:
                elements[open_[-1]].parts.append((place, text))
                place += 1
            run = []

    at = 0
    tags, ended = _tags(page)
    for k, (m, name) in enumerate(tags):
        if m.start() > at and hidden is None:
            in_head = in_head and page[at:m.start()].isspace()
            if not in_head:
                run.append(page[at:m.start()])
                if in_link:
                    elements[open_[-1]].link_chars += m.start() - at
        at = m.end()
        if not name:
            continue
        ending = bool(m["end"] or m["end2"])
        if name in ("head", "body"):
            in_head, hidden = name == "head" and not ending, None
        elif hidden is not None:
            if not ending:
                if has_end or name not in BLOCKS or name in ("option", "hr"):
                    if (name in BLOCKS or name in HIDDEN) and name not in EMPTY:
                        inside.append(name)
                    continue
            elif name in inside:
                while inside.pop() != name:
                    pass
                continue
            elif name != hidden and all(elements[i].tag != name for i in open_[1:]):
                continue
            hidden = None
        if not ending:
            in_head = in_head and name in IN_HEAD
            if name in HIDDEN:
                hidden, inside, has_end = name, [], k in ended
                continue
        if name == "a":
            in_link = not ending
        elif name == "br":
            run.append(" ")
        if name not in BLOCKS or name in ("html", "title") or in_head:
            continue
        close_run()
        in_link = False
        if ending:
            for depth in range(len(open_) - 1, 0, -1):
                if elements[open_[depth]].tag == name:
                    del open_[depth:]
                    break
        elif name not in EMPTY:
            while len(open_) > 1 and name in CLOSED_BY.get(elements[open_[-1]].tag, ()):
                open_.pop()
            found = " ".join(_ATTRIBUTE.findall(m["rest"] or m["rest2"] or ""))
            elements.append(Element(name, open_[-1], found))
            open_.append(len(elements) - 1)
    if at < len(page) and hidden is None:
        run.append(page[at:])
    close_run()
    return elements


_TAG_GROUPS = [{"article", "main"}, {"nav", "menu"}, {"footer"}, {"header"}, {"aside", "dialog"},
               {"form", "fieldset", "button", "label", "legend"}, {"p", "blockquote", "pre", "figcaption"},
               {"h1", "h2", "h3", "h4", "h5", "h6"}, {"li", "ul", "ol", "dl", "dt", "dd"},
               {"table", "tr", "td", "th"}, {"section", "div"}]


def features(elements: list[Element]) -> np.ndarray:
    """One row per element: text and link density of its subtree, attribute words, depth, siblings."""
    n = len(elements)
    own = np.array([sum(len(t) for _, t in e.parts) for e in elements], float)
    parent = np.array([e.parent for e in elements])
    links = np.array([e.link_chars for e in elements], float)
    ends = np.array([sum(t.count(".") + t.count(",") for _, t in e.parts) for e in elements], float)
    text, below, marks, linked = own.copy(), np.ones(n), ends, links
    depth, rank, siblings = np.zeros(n), np.zeros(n), np.zeros(n)
    for i in range(n - 1, 0, -1):
        p = parent[i]
        text[p] += text[i]
        below[p] += below[i]
        marks[p] += marks[i]
        linked[p] += linked[i]
        siblings[p] += 1
    said = np.zeros((n, 2))
    above = np.zeros((n, 4))
    groups = np.zeros((n, len(_TAG_GROUPS)))
    seen = [0] * n
    for i, e in enumerate(elements):
        if e.attributes:
            found = {w.lower() for w in _WORD.findall(e.attributes)}
            said[i] = len(found & _ARTICLE), len(found & _OTHER)
        for g, group in enumerate(_TAG_GROUPS):
            if e.tag in group:
                groups[i, g] = 1
        if i:
            p = e.parent
            depth[i] = depth[p] + 1
            rank[i] = seen[p]
            seen[p] += 1
            above[i, :2] = np.maximum(above[p, :2], said[p])
            above[i, 2] = max(above[p, 2], groups[p, 0])
            above[i, 3] = max(above[p, 3], groups[p, 1:6].max())
    up = np.maximum(parent, 0)
    return np.column_stack([
        np.log1p(text), np.log1p(own), linked / np.maximum(1, text), text / below, marks / np.maximum(1, text),
        text / np.maximum(1, text[up]), text / max(1, text[0]), depth, rank, siblings[up], siblings, said, above,
        groups, groups[up]])


def decode(chance: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """The likeliest choice of elements in which a dropped element keeps nothing below it."""
    chance = np.clip(chance, 1e-6, 1 - 1e-6)
    keep, drop = np.log(chance), np.log(1 - chance)
    for i in range(len(chance) - 1, 0, -1):
        keep[parent[i]] += max(keep[i], drop[i])
        drop[parent[i]] += drop[i]
    kept = keep >= drop
    kept[0] = True
    for i in range(1, len(chance)):
        kept[i] &= kept[parent[i]]
    return kept


def example_page(rng: random.Random) -> tuple[str, list[bool]]:
    """Compose a page layout; the answers say for each block element whether the article holds it.

    All words are made up.  An element around the article counts as part of it.
    """
    out, answers = [], []
    word = lambda: "".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randint(2, 9)))

    def say(low, high):
        words = [word() for _ in range(rng.randint(low, high))]
        return " ".join(w + rng.choice(["", "", "", "", ",", "."]) for w in words) + rng.choice([".", ".", ""])

    def block(tag, answer, inner, names=()):
        attribute = f' {rng.choice(["class", "class", "id"])}="{rng.choice(names)}"' \
            if names and rng.random() < 0.85 else ""
        out.append(f"<{tag}{attribute}>")
        answers.append(answer)
        inner()
        if tag != "p" or rng.random() < 0.8:
            out.append(f"</{tag}>")

    write = out.append

    def items(tag="li", low=2, high=9):
        for _ in range(rng.randint(low, high)):
            block(tag, False, lambda: write(f'<a href="/x">{say(1, 4)}</a>'))

    def aside(names, tags=("div", "div", "section", "aside")):
        def inner():
            if rng.random() < 0.3:
                block(rng.choice(["h2", "h3", "h4"]), False, lambda: write(say(1, 4)))
            kind = rng.random()
            if kind < 0.35:
                write(say(2, 25))
            elif kind < 0.7:
                for _ in range(rng.randint(1, 4)):
                    block(rng.choice(["p", "div"]), False, lambda: write(say(2, 40)))
            else:
                block("ul", False, items)
        block(rng.choice(tags), False, inner, names)

    menu = ["nav", "menu", "main-menu", "navbar", "site-navigation", "breadcrumb"]
    notices = ["cookie-notice", "notice", "alert", "consent-banner", "newsletter", "popup", "subscribe"]
    adverts = ["ad", "ads", "advert", "ad-slot", "sponsored", "promo", "banner"]
    comments = ["comments", "comment-list", "replies", "disqus", "reader-comments"]
    sides = ["sidebar", "widget", "related", "recommended", "share", "social", "tags"]

    def stray(chance):
        if rng.random() < chance:
            aside(rng.choice([adverts, notices, sides]))

    def form():
        block("form", False, lambda: [write(f"<input name=q>{say(1, 6)}"), block("button", False, lambda: write(say(1, 2))),
                                      block("label", False, lambda: write(say(1, 5)))], ["search", "login", "signup"])

    def article():
        if rng.random() < 0.8:
            block(rng.choice(["h1", "h1", "h2"]), True, lambda: write(say(1, 12)))
        for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 8, 14])):
            kind = rng.random()
            if kind < 0.75:
                block("p", True, lambda: write(("<b>" if rng.random() < 0.1 else "") + say(1, rng.choice([3, 30, 120]))))
            elif kind < 0.82:
                block(rng.choice(["h2", "h3"]), True, lambda: write(say(1, 8)))
            elif kind < 0.88:
                block(rng.choice(["ul", "ol"]), True, lambda: [
                    block("li", True, lambda: write(say(2, 25))) for _ in range(rng.randint(1, 5))])
            elif kind < 0.92:
                block(rng.choice(["blockquote", "pre"]), True, lambda: write(say(3, 40)))
            elif kind < 0.95:
                block("table", True, lambda: [block("tr", True, lambda: [
                    block("td", True, lambda: write(say(1, 6))) for _ in range(3)]) for _ in range(rng.randint(1, 4))])
            else:
                stray(1)
        if rng.random() < 0.08:
            form()

    def centre():
        stray(0.2)
        tag = rng.choice(["article", "article", "article", "main", "div", "section"])
        names = ["content", "post", "entry-content", "article-body", "story", "main-text", "post-content"]
        if tag in ("article", "main") and rng.random() < 0.5:
            names = ()
        block(tag, True, article, names)
        stray(0.3)
        if rng.random() < 0.35:
            aside(comments, ("div", "section"))

    def body():
        def top():
            write(say(1, 8))
            if rng.random() < 0.5:
                form()
        if rng.random() < 0.5:
            block(rng.choice(["header", "div"]), False, top, ["header", "site-header", "masthead"])
        if rng.random() < 0.8:
            block(rng.choice(["nav", "nav", "div"]), False, lambda: block("ul", False, items), menu)
        stray(0.5)
        if rng.random() < 0.4:
            block("div", True, centre, ["wrapper", "container", "page", "layout"])
        else:
            centre()
        if rng.random() < 0.4:
            aside(sides)
        if rng.random() < 0.9:
            block(rng.choice(["footer", "footer", "div"]), False, lambda: write("&copy; " + say(1, 25)),
                  ["footer", "site-footer", "copyright"])

    answers.append(True)
    write("<html><head><title>t</title></head>")
    block("body", True, body)
    return "".join(out), answers


def train(pages: int = 900, seed: int = 1) -> Trees:
    """Fit the trees on ``pages`` composed layouts."""
    rng = random.Random(seed)
    rows, labels = [], []
    for _ in range(pages):
        page, answers = example_page(rng)
        rows.append(features(parse(page)))
        labels.append(np.array(answers, float))
    return fit_trees(np.concatenate(rows), np.concatenate(labels))


def main_texts(pages: list[str], model: Trees) -> list[str]:
    """The article text of each page: its blocks in page order, joined by one space."""
    parsed = [parse(p) for p in pages]
    chances = model.probability(np.concatenate([features(p) for p in parsed]))
    texts, at = [], 0
    for elements in parsed:
        kept = decode(chances[at:at + len(elements)], np.array([e.parent for e in elements]))
        at += len(elements)
        parts = sorted(part for e, k in zip(elements, kept, strict=True) if k for part in e.parts)
        texts.append(" ".join(text for _, text in parts))
    return texts


def _extracted(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.loads(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                texts = main_texts([p or "" for p in part.column("html").to_pylist()], model)
                yield pa.record_batch({"page_id": part.column("page_id").cast(pa.int64()),
                                       "url": part.column("url"), "text": pa.array(texts, pa.string())})

    return run


def extracted(pages: DataFrame, model: Trees | None = None) -> DataFrame:
    """The main text of every page: page_id, url, text.

    Reads ``page_id``, ``url`` and ``html``.  Character references are decoded
    and white space inside a block becomes one space.  A null page, or one
    without an article, has an empty text.
    """
    shared = by_value(pages.sparkSession, model or train())
    return pages.select("page_id", "url", "html") \
        .mapInArrow(_extracted(shared), "page_id long, url string, text string")
