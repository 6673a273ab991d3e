"""Main text of web pages by tag-path ratios.

Texts with the same path of tags from the root usually have the same job on a page: all
paragraphs of an article share one path, all entries of a menu another. So the length of text
and its punctuation are added up per path, not judged text by text, and a one-word paragraph
counts as much as its longest neighbour. Each path's two ratios (characters and punctuation
marks per text) are smoothed with those of the texts whose container it sits in, which
carries headings and short lists along with the article around them. Their product is
compared with the page's best path: what stays far below it is not content.

Long texts can still be something else. Parts that HTML or their class names mark as menus,
adverts, comments and the like are left out before the paths are compared, and links count as
no text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.corpus import read
from ledgerlens.llm.wordcodes import text_slices

LEAST_SCORE = 0.1  # of the best path's score, from which a path counts as content
ARTICLE_WEIGHT = 10  # how much more paths inside an article or main element count

# Elements by what HTML says they are for.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_NO_CONTENT = frozenset("head title script style noscript template svg iframe object form button select textarea nav "
                        "aside footer dialog".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu".split())
_LISTS = frozenset("ul ol dl table".split())
_TWINS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}

# Words in class names and ids of parts that are not the article.
_MARKED = re.compile(r"(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|"
                     r"masthead|cookies?|consent|notices?|newsletter|subscribe|subscription|popup|modal|share|sharing|social|related|"
                     r"recommended|comments?|replies|disqus|login|signup|search|toolbar|widget|disclaimer|copyright)")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_CUT_OFF = re.compile("<[!?/a-zA-Z]")  # what is left to parse of a page that ends inside a tag or comment
_PUNCTUATION = re.compile(r"[.,;:!?…、。！，？؟۔।]")


def _set_apart(tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element is marked as something other than the article."""
    if tag in _NO_CONTENT or (tag == "header" and not in_article) or "hidden" in attributes:
        return True
    if tag in ("html", "body", "main"):
        return False
    if (attributes.get("role") or "").lower() in _ROLES:
        return True
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = [w.lower() for w in _WORDS.findall(name)]
        # "comment-list" and "top-banner" name such a part; "with-sidebar" names what stands beside it.
        if words and words[0] not in ("has", "with", "no") and (
                _MARKED.fullmatch(words[0]) or _MARKED.fullmatch(words[-1])):
            return True
    return False


class _Page(HTMLParser):
    """Reads a page into blocks of text, each with the number of its tag path."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.paths: dict[tuple[int, str], int] = {}  # (path of the parent, element) to path
        self.parents, self.tags, self.in_article = [0, 0], ["", ""], [False, False]  # nothing, and the page
        self.open: list[tuple[str, int, bool]] = [("", 1, False)]  # tag, path, set apart
        self.blocks: list[tuple[int, str, int]] = []  # path, text, characters outside links
        self.counts = Counter()  # open elements by tag
        self.parts: list[str] = []
        self.plain = self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.open[-1][1], text, min(self.plain, len(text))))
        self.parts, self.plain = [], 0

    def _path(self, tag: str, attributes: dict[str, str | None]) -> int:
        parent = self.open[-1][1]
        label = f"{tag}.{re.sub('[0-9]+', '', attributes.get('class') or '')}"
        path = self.paths.setdefault((parent, label), len(self.parents))
        if path == len(self.parents):
            self.parents.append(parent)
            self.tags.append(tag)
            self.in_article.append(self.in_article[parent] or tag in ("article", "main"))
        return path

    def _close(self, depth: int) -> None:
        self.end_block()
        self.counts.subtract(tag for tag, _, _ in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        self.end_block()
        if tag in _VOID:
            return
        self.links = 0
        if self.open[-1][0] == "p":
            self._close(-1)
        twins = _TWINS.get(tag, ())  # an open one ends where the next begins
        for depth in range(len(self.open) - 1, 0, -1) if any(self.counts[t] for t in twins) else ():
            if self.open[depth][0] in _LISTS:
                break
            if self.open[depth][0] in twins:
                self._close(depth)
                break
        attributes = dict(attrs)
        path = self._path(tag, attributes)
        apart = self.open[-1][2] or _set_apart(tag, attributes, self.in_article[path])
        self.open.append((tag, path, apart))
        self.counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        for depth in range(len(self.open) - 1, 0, -1) if self.counts[tag] else ():
            if self.open[depth][0] == tag:
                self._close(depth)
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.parts.append(data)
            if not self.links:
                self.plain += len(data)


def _content_paths(page: _Page) -> list[bool]:
    """Which tag paths hold the page's main text."""
    n = len(page.parents)
    # Characters outside links, all characters, punctuation marks and texts: of each path, and of what
    # each element holds directly.
    own, held = [[0, 0, 0, 0] for _ in range(n)], [[0, 0, 0, 0] for _ in range(n)]
    for path, text, plain in page.blocks:
        for sums in (own[path], held[page.parents[path]]):
            for k, value in enumerate((plain, len(text), len(_PUNCTUATION.findall(text)), 1)):
                sums[k] += value
    around = [held[0]]  # what the elements around a path hold, from the root down
    for path in range(1, n):
        around.append([x + y for x, y in zip(around[page.parents[path]], held[path])])
    below = [[0, 0, 0, 0] for _ in range(n)]  # what the elements directly inside hold
    for path in range(1, n):
        below[page.parents[path]] = [x + y for x, y in zip(below[page.parents[path]], held[path])]

    scores = [0.0] * n
    for path in range(1, n):
        plain, chars, marks, texts = own[path]
        if 2 * plain > chars:  # mostly links: a menu, wherever it stands
            holder = page.parents[path]
            if page.tags[path] in _HEADINGS:  # it belongs to what follows it
                holder = page.parents[holder] if page.tags[holder] == "header" else holder
                near = [x + y for x, y in zip(around[holder], below[holder])]
            else:
                near = around[holder]
            length = (plain / texts + near[0] / near[3]) / 2
            punctuation = (marks / texts + near[2] / near[3]) / 2
            # A page without any punctuation still has texts of different lengths.
            scores[path] = length * (punctuation + 0.1) * (ARTICLE_WEIGHT if page.in_article[path] else 1)
    least = LEAST_SCORE * max(scores)
    return [score > 0 and score >= least for score in scores]


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in page order, one per line."""
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    if not _CUT_OFF.match(page.rawdata):
        page.close()
    page.end_block()
    content = _content_paths(page)
    return "\n".join(text for path, text, _ in page.blocks if content[path])


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in text_slices(whole, "html")):
        texts = [main_text(h) for h in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for each row of ``pages``.

    Character references are decoded, and white space inside a block becomes one space. Blocks of the
    article are neither dropped nor shortened. A null or empty page, or one without main text, has an
    empty text. Repeated rows get equal results, an empty table gives none, and other columns are ignored.
    """
    return pages.select("page_id", "url", "html").mapInArrow(
        _extracted, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page in ``folder``."""
    return extract_text(read(spark, folder, "pages"))
