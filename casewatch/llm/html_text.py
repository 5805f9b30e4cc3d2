"""Main text of web pages as the best-scoring stretch of words and tags.

Each word of a page scores a little above zero and each tag below it, more so
the rarer the tag is inside main text. One linear scan finds the contiguous
stretch with the highest sum. The weights come from pages that mark their main
text with an ``article`` or ``main`` element; other pages need no such mark.
Menus, comments and the like are left out by name, unless they turn out to wrap
the main text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm.storage import corpus_table, sampled

#: Marked pages that the weights are learned from, about.
LABELLED_PAGES = 2000
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)(?:>|["'][^>]*\Z|\Z)|([^<]+|<)""", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that lie beside the main text.
ASIDE = frozenset("head nav header footer aside form button select menu dialog".split())
#: Words in an element's class, id or role that say the same of it. Such elements, and forms, can also wrap a whole page.
ASIDE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    menu nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar social sponsor sponsored
    subscribe toolbar""".split())
#: Words that join those in compound names such as ``share-buttons``. With any other word, as in ``share-price``, a name speaks of the text's subject.
PART_WORDS = frozenset("""area article articles bar block body bottom box button buttons center closed col column container content form global group has header hidden
    icons inner is item items js layout left link links list main media modal open outer page panel post posts primary right row secondary section site slot
    stories sticky text thread top unit visible widget widgets wrap wrapper""".split())
MARKED = ("article", "main")
#: A page is read without its wrappers if what lies outside them scores less than this share of what they hold.
OUTSIDE_SHARE = 0.25
#: Elements within a line of text; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())


@dataclass
class Page:
    """Tokens of a page: tag names ("" for text), texts, their numbers of words, and whether a token lies in an element beside the main text.

    ``beside`` has these elements in order: first and last token, and whether the element can be a wrapper.
    """

    tags: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    words: list[int] = field(default_factory=list)
    aside: list[bool] = field(default_factory=list)
    marked: list[tuple[int, int]] = field(default_factory=list)
    beside: list[tuple[int, int, bool]] = field(default_factory=list)

    def without(self, start: int, end: int) -> Page:
        """The page with the possible wrappers around a stretch taken as plain elements."""
        beside = [b for b in self.beside if not (b[2] and b[0] <= start and end <= b[1])]
        return self if len(beside) == len(self.beside) else replace(self, beside=beside, aside=covered(beside, len(self.tags)))

    def marked_outside(self) -> list[tuple[int, int]]:
        """Marked elements with words that lie in no aside."""
        sums = [0, *accumulate(0 if aside else n for n, aside in zip(self.words, self.aside))]
        return [(start, end) for start, end in self.marked if sums[end] > sums[start]]


def covered(beside: list[tuple[int, int, bool]], n: int) -> list[bool]:
    """Which of ``n`` tokens lie in one of the elements."""
    aside, last = [False] * n, 0
    for start, end, _ in beside:
        for i in range(max(start, last), end + 1):
            aside[i] = True
        last = max(last, end + 1)
    return aside


def named_aside(attributes: str) -> bool:
    """Whether one of an element's names says that it lies beside the main text."""
    for names in _NAMED.findall(attributes):
        for name in "".join(names).split():
            words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
            if words & ASIDE_WORDS and words <= ASIDE_WORDS | PART_WORDS:
                return True
    return False


def parse(source: str | None) -> Page:
    """Splits a page; comments, scripts and the like are left out, unfinished tags at its end too."""
    page, opened = Page(), {}
    for raw, close, name, attributes, text in _TOKEN.findall(source or ""):
        if text:
            page.tags.append("")
            page.texts.append(text)
        elif name:
            name, at = name.lower(), len(page.tags)
            page.tags.append(name)
            page.texts.append(" " if name == "br" else "")
            if close:
                if opened.get(name):
                    start, is_aside = opened[name].pop()
                    if is_aside:
                        page.beside.append((start, at, name == "form" or name not in ASIDE))
                    elif name in MARKED:
                        page.marked.append((start, at))
            elif name not in INLINE or name in ("a", "span"):
                beside = name in ASIDE or bool(attributes) and name not in ("html", "body", *MARKED) and named_aside(attributes)
                opened.setdefault(name, []).append((at, beside))
    page.beside.sort()
    page.words = [len(text.split()) for text in page.texts]
    page.aside = covered(page.beside, len(page.tags))
    if page.marked and not page.marked_outside():
        # An article without the page's heading can be a comment or a teaser.
        headings = [0, *accumulate(tag == "h1" for tag in page.tags)]
        sure = [m for m in page.marked if page.tags[m[0]] == "main" or headings[m[1]] > headings[m[0]]]
        return page.without(*min(sure)) if sure else page
    return page


def unwrapped(page: Page) -> Page:
    """The page without the wrappers of its largest text, if more words lie directly in one wrapper than outside all asides.

    Nothing is a wrapper beside a marked element that has words of its own.
    """
    if not any(b[2] for b in page.beside):
        return page
    held, around, coming = Counter(), [], 0
    for i, n in enumerate(page.words):
        while coming < len(page.beside) and page.beside[coming][0] == i:
            while around and around[-1][1] < i:
                around.pop()
            start, end, wraps = page.beside[coming]
            around.append((start, end, wraps and (not around or around[-1][2])))
            coming += 1
        while around and around[-1][1] < i:
            around.pop()
        if n and (not around or around[-1][2]):
            held[around[-1] if around else None] += n
    largest = max(held, key=held.get, default=None)
    if largest is None or held[largest] <= held[None] or any(not start < largest[0] < end for start, end in page.marked_outside()):
        return page
    return page.without(*largest[:2])


@dataclass(frozen=True)
class Weights:
    """Score of a word, and (negative) scores of tags by name."""

    word: float = 0.3
    tags: dict[str, float] = field(default_factory=dict)
    other: float = -2.0

    def scores(self, page: Page) -> list[float]:
        """Scores of the tokens; what lies beside the main text neither adds nor parts."""
        return [0.0 if aside else self.tags.get(tag, self.other) if tag else self.word * words for tag, words, aside in zip(page.tags, page.words, page.aside)]


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end (exclusive) of the contiguous part with the largest positive sum; the first of equal ones."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, s in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += s
        if total > best:
            best, found = total, (start, i + 1)
    return found


def render(page: Page, start: int, end: int) -> str:
    """The text of a stretch: one line per block, references decoded, white space evened out."""
    blocks, now = [], []
    for tag, text, aside in zip(page.tags[start:end], page.texts[start:end], page.aside[start:end]):
        if tag and tag not in INLINE:
            blocks.append("".join(now))
            now = []
        elif not aside:
            now.append(text)
    blocks.append("".join(now))
    return "\n".join(filter(None, (" ".join(html.unescape(b).split()) for b in blocks)))


def main_text(source: str | None, weights: Weights) -> str:
    """The main text of a page; empty for NULL, empty and wordless pages."""
    page = parse(source)
    scores = weights.scores(page)
    start, end = best_stretch(scores)
    if (inner := unwrapped(page)) is not page:
        inner_scores = weights.scores(inner)
        a, b = best_stretch(inner_scores)
        if sum(scores[start:end]) < OUTSIDE_SHARE * sum(inner_scores[a:b]):
            page, start, end = inner, a, b
    return render(page, start, end)


def learn_weights(sources: list[str]) -> Weights:
    """Weights from pages with one marked element.

    A tag scores the log ratio of its counts inside and outside marked text, but
    never above -0.1. The score of a word is the one that recovers most marked
    texts. Without marked pages the defaults hold.
    """
    pages = [p.without(*p.marked[0]) for p in map(parse, sources) if len(p.marked) == 1]
    if not pages:
        return Weights()
    inside, outside = Counter(), Counter()
    for p in pages:
        (start, end), = p.marked
        for i, tag in enumerate(p.tags):
            if tag:
                (inside if start < i < end else outside)[tag] += 1
    tags = {t: min(-0.1, math.log((inside[t] + 0.5) / (outside[t] + 0.5))) for t in inside | outside}
    wanted = [render(p, *p.marked[0]) for p in pages]
    options = [Weights(w, tags) for w in (0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0, 2.0)]
    right = [sum(render(p, *best_stretch(w.scores(p))) == t for p, t in zip(pages, wanted)) for w in options]
    best = [w for w, n in zip(options, right) if n == max(right)]
    return best[len(best) // 2]


def extract(pages: DataFrame, weights: Weights) -> DataFrame:
    """``pages`` (page_id, url, html) with their main text and its length; repeated rows stay."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source.as_py(), weights) for source in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(read, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = corpus_table(spark, source_dir, "pages")
    marked = pages.where(F.lower("html").rlike("<(article|main)[ >]"))
    return extract(pages, learn_weights([r.html for r in sampled(marked, "page_id", LABELLED_PAGES).select("html").collect()]))
