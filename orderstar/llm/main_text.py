"""Main text of web pages by the maximum-scoring subsequence.

A page is read as one sequence of words and tags. Each tag scores below zero;
each word scores by the elements it stands in. What an element is for follows
from its tag and from the words of its class, id and role: every such word has a
weight, which labelled pages (those whose markup names their article) move up or
down. One linear scan finds the contiguous region with the highest sum. Inside
it, words of elements that are for other matter (adverts, forms, comments and so
on) are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.sources.tables import read_table

#: At most this many labelled pages are used to learn the weights.
TRAINING_PAGES = 400
TAG = re.compile(
    r"<!--.*?(?P<comment_end>-->|\Z)"
    r"|<(?P<raw>script|style|template|textarea|iframe|svg)\b[^>]*+>.*?(?P<raw_end></(?P=raw)\s*+>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?][^>]*+>", re.IGNORECASE | re.DOTALL)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
#: Elements inside a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strong "
                   "strike sub sup time tt u var wbr".split())
#: Elements that never mark other matter, whatever they are called.
PLAIN = INLINE | frozenset("html body thead tbody tfoot tr td th hr input link meta source base col embed area".split())
#: Elements for other matter than the article, and those of them that may have articles of their own.
OTHER_ELEMENTS = frozenset("head title nav footer aside form button select dialog noscript menu".split())
APART_ELEMENTS = frozenset("nav footer aside menu dialog".split())
ARTICLES, ITEMS = frozenset(("article", "main")), frozenset(("li", "dt", "dd"))
#: What a word in a class, id or role is assumed to say before pages are seen: below zero stands for other matter.
#: The words of a name add up, so that "main-nav" is a menu and "has-sidebar" is none.
ASSUMED = {word: weight for weight, words in {
    -3.0: "ad ads advert adverts advertisement advertising sponsor sponsored promo cookie cookies consent notice alert "
          "popup modal comment comments respond menu nav navigation navbar breadcrumb breadcrumbs share sharing related "
          "newsletter subscribe login search widget banner header footer",
    -2.5: "sidebar",
    0.5: "wrap wrapper container page site text body",
    2.0: "content main article post entry story",
    3.0: "has no with without layout",
}.items() for word in words.split()}
#: Words for matter that has articles of its own, such as comments and teasers.
APART_WORDS = frozenset("comment comments respond related".split())
#: How far labelled pages can move a word's weight, and how many words of text count as much as no evidence.
MOST_LEARNED, ASSUMED_WORDS = 1.5, 20
TAG_SCORE, ARTICLE_SCORE, TEXT_SCORE, OTHER_SCORE, OUTSIDE_SCORE = -0.01, 1.0, 0.1, -1.0, -0.5


class Place(NamedTuple):
    """Where text stands: in other matter or not, in an article or not, and the words that name its element."""

    tag: str
    other: bool = False
    apart: bool = False
    article: bool = False
    words: tuple[str, ...] = ()


BODY = Place("body")


def _enter(tag: str, rest: str, outer: Place, weights: Mapping[str, float]) -> Place:
    """The place inside a new element."""
    values = " ".join("".join(m) for m in MARKS.findall(rest)).lower() if "=" in rest else ""
    words = tuple(w for w in re.split(r"[^a-z]+", values) if w)
    said = sum(0.0 if outer.article and w == "header" else weights.get(w, ASSUMED.get(w, 0.0)) for w in words)
    if tag in ARTICLES:  # starts afresh, whatever its wrappers are called, unless they have articles of their own
        return Place(tag, outer.apart, outer.apart, True, words)
    other = tag in OTHER_ELEMENTS or tag == "header" and not outer.article or said < 0
    apart = outer.apart or tag in APART_ELEMENTS or said < 0 and not APART_WORDS.isdisjoint(words)
    return Place(tag, other or outer.other, apart, outer.article, words or outer.words)


def read_page(page: str, weights: Mapping[str, float]) -> Iterator[tuple[Place, str, str]]:
    """The page in order: ``(place, text, "")`` for text, ``(place, "", tag)`` for tags, closing ones with a slash.

    Takes time in proportion to the page: the open elements are kept with their
    places. A ``<`` that no ``>`` follows is text.
    """
    places, names, at = [BODY], Counter(), 0
    last = page.rfind(">") + 1
    for tag in TAG.finditer(page, 0, last):
        if tag.start() > at:
            yield places[-1], page[at:tag.start()], ""
        at = tag.end()
        if tag["comment_end"] == "" or tag["raw_end"] == "":  # never closed: the rest of the page belongs to it
            at = len(page)
        name = (tag["name"] or "").lower()
        if not name:
            continue
        yield places[-1], "", ("/" if tag["close"] else "") + name
        if name in PLAIN:
            continue
        if not tag["close"]:
            if places[-1].tag == "p" or name in ITEMS and places[-1].tag in ITEMS:  # may be left unclosed
                names[places.pop().tag] -= 1
            if not tag["rest"].endswith("/"):
                places.append(_enter(name, tag["rest"], places[-1], weights))
                names[name] += 1
        elif names[name]:
            while True:
                closed = places.pop().tag
                names[closed] -= 1
                if closed == name:
                    break
    if at < len(page):
        yield places[-1], page[at:], ""


def learn_weights(pages: Iterable[str]) -> dict[str, float]:
    """Weights of the words in class, id and role, moved by whether their elements' text lies in a page's article.

    Words with little text stay near what is assumed of them.
    """
    inside, outside = Counter(), Counter()
    for page in pages:
        for place, text, _ in read_page(page, {}):
            if text.strip():
                for word in {*place.words, ""}:
                    (inside if place.article else outside)[word] += len(text.split())
    total_in, total_out = 1 + inside.pop("", 0), 1 + outside.pop("", 0)
    smooth = ASSUMED_WORDS / (total_in + total_out)
    odds = {w: math.log(inside[w] / total_in + smooth) - math.log(outside[w] / total_out + smooth) for w in inside.keys() | outside.keys()}
    return {w: ASSUMED.get(w, 0.0) + max(-MOST_LEARNED, min(MOST_LEARNED, value)) for w, value in odds.items()}


def best_region(scores: Sequence[float]) -> tuple[int, int]:
    """Start and end of the contiguous region with the highest sum; empty if none is above zero."""
    best, region, score, start = 0.0, (0, 0), 0.0, 0
    for i, own in enumerate(scores):
        if score <= 0:
            score, start = 0.0, i
        score += own
        if score > best:
            best, region = score, (start, i + 1)
    return region


def extract(page: str | None, weights: Mapping[str, float]) -> str:
    """The main text of one page: its blocks in order, one per line; empty if no region scores above zero."""
    parts = list(read_page(page or "", weights))
    named = any(tag in ARTICLES for _, _, tag in parts)

    def score(place: Place, text: str) -> float:
        if not text:
            return TAG_SCORE
        if place.other:
            worth = 0.0 if place.article else OTHER_SCORE  # an article goes on after an advert inside it
        else:
            worth = ARTICLE_SCORE if place.article else OUTSIDE_SCORE if named else TEXT_SCORE
        return worth * len(text.split())

    first, last = best_region([score(place, text) for place, text, _ in parts])
    blocks, line = [], []
    for place, text, tag in parts[first:last]:
        if text:
            if not place.other:
                line.append(text)
        elif tag.removeprefix("/") not in INLINE:
            blocks.append(line)
            line = []
        elif tag == "br":
            line.append(" ")
    blocks = (" ".join(html.unescape("".join(b)).split()) for b in [*blocks, line] if b)
    return "\n".join(b for b in blocks if b)


def labelled_pages(pages: DataFrame, most: int = TRAINING_PAGES) -> list[str]:
    """Pages whose markup names an article, at most ``most``, picked evenly by a hash of their ``page_id``."""
    named = pages.filter(F.col("html").rlike("(?i)<article[ >]")).select("page_id").distinct()
    picked = named.orderBy(F.xxhash64("page_id"), "page_id").limit(most)
    rows = pages.select("page_id", "html").join(F.broadcast(picked), "page_id").collect()
    return [r.html for r in rows if r.html]


def extract_pages(pages: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page, from its whole html.

    Null and empty html give an empty text; repeated rows get one result each, an
    empty table none. Pages of any length are read whole, in time proportional to
    it. Without ``weights`` they are learned from the labelled pages among ``pages``.
    """
    weights = dict(weights or learn_weights(labelled_pages(pages)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(v.as_py(), weights) for v in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        read, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of a corpus folder."""
    return extract_pages(read_table(spark, folder, "pages"))
