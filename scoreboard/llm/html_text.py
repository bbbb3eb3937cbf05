"""The main text of web pages, found by text density.

Each element of a page has a density: characters outside links per tag, where tags
that only format words do not count.  Article text is dense, navigation is not.
The element whose children have the largest sum of densities holds the core of the
article.  It grows to the article or main element around it, or else to the elements
that stay dense enough on the way up to the page's body.  Parts that
their tag, class, id or role marks as menus, adverts, comments and the like count
for nothing and are left out, however much text they hold.  Only where a page has no
other text is the fullest part with such a label searched too, unless it holds comments.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreboard.llm.tables import read
from scoreboard.llm.words import with_computed

#: An element around the core belongs to the article down to this share of the core's density.
MIN_SHARE = 0.5
_MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)
                         |(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z))""", re.S | re.X)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
#: Elements that never hold article text.
ASIDE = frozenset("""head nav footer aside form script style textarea title noscript iframe template button select svg
    canvas object menu dialog audio video xmp noembed noframes""".split())
#: Words in a class, id or role that mark parts beside the article.
ASIDE_LABELS = frozenset("""ad ads adsense advert adverts advertisement advertising sponsor sponsored promo promotion
    banner nav navbar navigation menu menubar breadcrumb breadcrumbs sidebar sidebars cookie cookies consent gdpr
    notice notices notification alert popup modal overlay newsletter subscribe signup login social share sharing related
    recommended recommendations widget widgets footer contentinfo complementary masthead toolbar pagination pager
    search""".split())
COMMENT_LABELS = frozenset("comment comments commentlist disqus respond reply replies".split())
#: Words that make a name such as with-sidebar or comments-open tell what else is there.
LAYOUT_WORDS = frozenset("with has no without open closed enabled".split())
#: Names of articles, which outweigh other labels than those of comments.
ARTICLE_NAMES = frozenset("article entry post story".split())
#: How an element is marked as beside the article: by a label, by a label of comments, or for good.
LABELLED, COMMENTS, OUT = 1, 2, 3
#: Elements that end an open element of the same group, as their end tags may be left out.
SIBLINGS = {t: g for g in (frozenset(["li"]), frozenset(["dt", "dd"]), frozenset(["td", "th"]), frozenset(["tr"]),
                           frozenset(["option"])) for t in g}
#: Elements that such an end passes through on its way to the open element.
PASSED = INLINE | {"p", "td", "th"}


class _Page:
    """A page's elements in document order, so that an element's descendants follow it directly."""

    def __init__(self, source: str) -> None:
        self.parent, self.tag = [-1], ["html"]
        self.aside: list[int] = [0]
        self.pieces: list[tuple[int, str | None]] = []  # (element, text); a null text ends a block
        self.open = [0]
        self.count: Counter[str] = Counter()
        at = 0
        while match := _MARKUP.search(source, at):
            self._text(source[at:match.start()])
            at = match.end()
            closing, tag = match[1], (match[2] or "").lower()
            if closing:
                self._close(tag)
            elif tag:
                self._start(tag, match[3])
                if tag in RAW:
                    end = re.compile(rf"</{re.escape(tag)}(?=[\s/>]|\Z)", re.I).search(source, at)
                    at = end.start() if end else len(source)
        self._text(source[at:])

    def _text(self, text: str) -> None:
        if text:
            self.pieces.append((self.open[-1], text))

    def _pop_to(self, depth: int) -> None:
        for element in self.open[depth:]:
            self.count[self.tag[element]] -= 1
            if self.tag[element] not in INLINE:
                self.pieces.append((element, None))
        del self.open[depth:]

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            group = SIBLINGS.get(tag, frozenset(["p"]))
            depth = len(self.open) - 1
            while self.tag[self.open[depth]] not in group and self.tag[self.open[depth]] in PASSED:
                depth -= 1
            if self.tag[self.open[depth]] in group:
                self._pop_to(depth)
        above = self.open[-1]
        element = len(self.tag)
        self.parent.append(above)
        self.tag.append(tag)
        self.aside.append(self._beside(tag, attributes, above))
        if tag == "main" or tag == "article" and not self.aside[element] and all(self.aside[e] != COMMENTS for e in self.open):
            for outer in self.open:  # a wrapper's label says nothing about the article in it
                self.aside[outer] = self.aside[outer] if self.aside[outer] == OUT else 0
        if tag == "br":
            self.pieces.append((above, " "))
        elif tag not in INLINE:
            self.pieces.append((above, None))
        if tag not in VOID:
            self.open.append(element)
            self.count[tag] += 1

    def _beside(self, tag: str, attributes: str, above: int) -> int:
        if tag in ASIDE or self.aside[above] == OUT:
            return OUT
        if tag == "header":
            return 0 if any(self.tag[e] in ("article", "main") for e in self.open) else OUT
        if not attributes.strip() or tag in ("html", "body"):
            return 0
        if _HIDDEN.search(attributes):
            return OUT
        names = [{w.lower() for w in _LABEL_WORD.findall(name)} for x in _LABELS.findall(attributes) for name in x.split()]
        labels = {word for words in names if not words & LAYOUT_WORDS for word in words}
        if tag in ("article", "main"):  # an article within another one or among comments can be a comment
            inner = self.count["article"] or any(self.aside[e] == COMMENTS for e in self.open)
            return COMMENTS if labels & COMMENT_LABELS and inner else 0
        if labels & COMMENT_LABELS:
            return COMMENTS
        return LABELLED if labels & ASIDE_LABELS and not any(len(words) == 1 and words <= ARTICLE_NAMES for words in names) else 0

    def _close(self, tag: str) -> None:
        if self.count[tag]:
            depth = len(self.open) - 1
            while self.tag[self.open[depth]] != tag:
                depth -= 1
            self._pop_to(depth)

    def _left_out(self) -> list[bool]:
        """Whether each element is beside the article."""
        n = len(self.tag)
        self.linked, never, held = [False] * n, [False] * n, [0] * n
        for e in range(1, n):
            self.linked[e] = self.tag[e] == "a" or self.linked[self.parent[e]]
            never[e] = never[self.parent[e]] or self.aside[e] in (COMMENTS, OUT)
        for element, text in self.pieces:
            if text and not never[element] and not self.linked[element]:
                held[element] += len(text.strip())
        own = [e for e in range(n) if held[e]]
        for e in range(n - 1, 0, -1):
            held[self.parent[e]] += held[e]
        while True:
            beside = [False] * n
            for e in range(1, n):
                beside[e] = beside[self.parent[e]] or self.aside[e] != 0
            if not own or not all(beside[e] for e in own):
                return beside
            labelled = [e for e in range(1, n) if self.aside[e] == LABELLED and not beside[self.parent[e]]]
            self.aside[max(labelled, key=held.__getitem__)] = 0

    def core(self) -> tuple[int, int]:
        """First and last element of the article."""
        n = len(self.tag)
        beside = self.beside = self._left_out()
        linked = self.linked
        chars, tags, last = [0] * n, [0] * n, list(range(n))
        for element, text in self.pieces:
            if text and not beside[element] and not linked[element]:
                chars[element] += len(text.strip())
        for e in range(n - 1, 0, -1):
            above = self.parent[e]
            last[above] = max(last[above], last[e])
            if not beside[e]:
                chars[above] += chars[e]
                tags[above] += tags[e] + (self.tag[e] not in INLINE or self.tag[e] == "a")
        density = [c / max(1, t) for c, t in zip(chars, tags)]
        sums = [d if not t else 0.0 for d, t in zip(density, tags)]
        for e in range(1, n):
            if not beside[e] and self.tag[e] not in INLINE:
                sums[self.parent[e]] += density[e]
        best = max(range(n), key=lambda e: (sums[e], -e))
        around = [best]
        while around[-1]:
            around.append(self.parent[around[-1]])
        marked = [e for e in around if self.tag[e] in ("article", "main")]
        if marked:
            best = marked[0]
        else:
            for e in around[1:]:
                if self.tag[e] in ("body", "html") or density[e] < MIN_SHARE * density[best]:
                    break
                best = e
        return best, last[best]

    def text(self) -> str:
        first, last = self.core()
        blocks: list[str] = []
        current: list[str] = []
        for element, text in [*self.pieces, (first, None)]:
            if text is None:
                if current:
                    blocks.append(" ".join(html.unescape("".join(current)).split()))
                    current = []
            elif first <= element <= last and not self.beside[element]:
                current.append(text)
        return "\n".join(b for b in blocks if b)


def main_text(source: str | None) -> str:
    """The article text of one page, a line per block; empty for a null or empty page."""
    return _Page(source).text() if source else ""


TEXT = T.StructType([T.StructField("text", T.StringType())])


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole ``html``, in its place.

    Null and empty pages, and pages without an article, give an empty text.  Broken and cut-off markup is read
    as far as it goes.  Repeated pages each get their text.  A column of ``pages`` named ``text`` is replaced.
    """
    def compute():
        return lambda batch: [pa.array([main_text(x) for x in batch.column("html").to_pylist()], pa.string())]

    return with_computed(pages, TEXT, compute).drop("html")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored web page."""
    return extract_text(read(spark, root, "pages")) \
        .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
