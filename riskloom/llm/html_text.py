"""Main text of web pages by tree scoring.

The page is read into a tree of its block elements. Every paragraph passes points
for its length and commas to its parent, and half to its grandparent; links take
points away in proportion to their share of an element's text. The element with
the most points is the article's body. An article or main element around it belongs
to the article as a whole, with siblings that have a fair share of points; without
one, so does all text beside the body that isn't mostly links.
Menus, page headers and footers, sidebars, notices, adverts, forms, comments of
readers, scripts and styles never count and are left out inside the article too.
Names and forms don't mark an element that wraps the article itself.

Defined results: null, empty and textless pages give an empty text. Broken markup
is read as far as it goes; an unclosed element ends with its parent.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.batches import in_small_batches

# A tag without its ">" ends before the next one, so broken markup is read once, not again from every tag.
_ATTRIBUTES = r"""(?:"[^"]*+"|'[^']*+'|[^<>])*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|object|title)\b{_ATTRIBUTES}>.*?(?:</\1\s*+>|\Z)"
    rf"|<[!?][^<>]*+>?|<(/?)([a-z][a-z0-9:-]*+)({_ATTRIBUTES})>?",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that run inside a line of text; all others are blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr br".split()
)
#: Elements that have no content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of an article.
CLUTTER = frozenset("nav footer aside button select dialog menu head".split())
#: Words in a class, id or role that mark such parts.
CLUTTER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo "
    "promoted related reply replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those of them that mark what readers wrote, which can be longer than the article.
READER_NAMES = frozenset("comment comments disqus reply replies".split())
#: Words that can stand beside them: a name marks such a part only if all its words do.
_PART_WORDS = frozenset(
    "aligned area articles block body bottom box button buttons col column container content desktop fixed floating form global group "
    "inner inline item items large layer left link links list main mobile outer overlay page panel posts primary region right row "
    "secondary section site slot small sticky thread top unit wrap wrapper zone".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that an opening tag of the same kind, or of another block for p, closes.
_CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
_SCOPES = frozenset("ul ol dl table".split())
_WHOLE_PAGE = frozenset("html body main article".split())


class Element:
    """A block element with its own texts and points; ``marks`` are the words that make it look like clutter."""

    __slots__ = ("tag", "parent", "clutter", "marks", "points", "size", "linked", "depth")

    def __init__(self, tag: str, parent: Element | None, clutter: bool, marks: frozenset[str] = frozenset()):
        self.tag, self.parent, self.clutter, self.marks = tag, parent, clutter, marks
        self.points, self.size, self.linked = 0.0, 0, 0
        self.depth: int = parent.depth + 1 if parent else 0

    def upwards(self) -> Iterator[Element]:
        """This element and all around it."""
        here: Element | None = self
        while here is not None:
            yield here
            here = here.parent


def _is_clutter(tag: str, attributes: str, parent: Element) -> bool:
    if parent.clutter or tag in CLUTTER:
        return True
    if tag == "header":  # an article's own header holds its title
        return all(above.tag not in ("article", "main") for above in parent.upwards())
    return bool(attributes) and tag not in _WHOLE_PAGE and bool(_HIDDEN.search(attributes))


def _marks(tag: str, attributes: str) -> frozenset[str]:
    """Words in the names of an element that mark clutter."""
    found = {"form"} if tag == "form" else set()
    if not attributes or tag in ("html", "body", "main") or tag in _HEADINGS:
        return frozenset(found)
    for _, *values in _NAMES.findall(attributes):
        for name in "".join(values).split():
            words = {part.lower() for part in _NAME_PART.findall(name) if len(part) > 1}
            if not words - CLUTTER_NAMES - _PART_WORDS:
                found |= words & CLUTTER_NAMES
    # A paragraph may be called a comment or a reply where the article makes one; readers' comments stand in a part of their own.
    return frozenset(found - READER_NAMES if tag == "p" else found)


def _around(blocks: list[tuple[Element, str]]) -> list[Element]:
    """The elements of the blocks and all around them, outer ones first."""
    found: set[Element] = set()
    for element, _ in blocks:
        for above in element.upwards():
            if above in found:
                break
            found.add(above)
    return sorted(found, key=lambda e: e.depth)


def _totals(elements: list[Element]) -> dict[Element, tuple[int, int]]:
    """Characters of text, and of linked text, in each element and all that it holds."""
    sums = {e: (e.size, e.linked) for e in elements}
    for e in reversed(elements):
        if e.parent is not None:
            (size, linked), (inner, inner_linked) = sums[e.parent], sums[e]
            sums[e.parent] = size + inner, linked + inner_linked
    return sums


def _inside(elements: list[Element], chosen: Callable[[Element], bool]) -> set[Element]:
    """The chosen ones of ``elements`` (outer ones first) and all elements in them."""
    found: set[Element] = set()
    for e in elements:
        if e.parent in found or chosen(e):
            found.add(e)
    return found


def _without_marked(blocks: list[tuple[Element, str]]) -> list[tuple[Element, str]]:
    """The blocks outside marked elements, but for marked ones that wrap the article."""
    elements = _around(blocks)
    if not any(e.marks for e in elements):
        return blocks
    unlinked = {e: size - linked for e, (size, linked) in _totals(elements).items()}
    marked: dict[Element | None, int] = {None: 0}
    for e in elements:
        marked[e] = marked[e.parent] + bool(e.marks)
    articles = [e for e in elements if e.tag in ("article", "main")]
    if articles:
        wrappers = set(min(articles, key=lambda e: (marked[e], -unlinked[e])).upwards())
    else:
        total = max(unlinked.values())
        wrappers = {e for e, size in unlinked.items() if 3 * size > 2 * total and e.marks.isdisjoint(READER_NAMES)}
    dropped = _inside(elements, lambda e: bool(e.marks) and e not in wrappers)
    return [(element, text) for element, text in blocks if element not in dropped]


def read_blocks(page: str) -> list[tuple[Element, str]]:
    """Blocks of text in page order, each with its element; clutter is left out."""
    here = Element("", None, False)
    blocks: list[tuple[Element, str]] = []
    texts: list[str] = []
    open_tags: Counter[str] = Counter()
    linked = links = 0
    end = 0

    def close_block() -> None:
        nonlocal linked
        if texts:
            if not here.clutter and (text := " ".join(html.unescape("".join(texts)).split())):
                blocks.append((here, text))
                here.size += len(text)
                here.linked += min(linked, len(text))
            texts.clear()
        linked = 0

    def leave(tags: set[str], within: frozenset[str] = frozenset()) -> None:
        """Close the nearest open element of these tags, and all in it, unless one of ``within`` comes first."""
        nonlocal here
        if not any(open_tags[t] for t in tags):
            return
        last = here
        while last.parent is not None and last.tag not in tags and last.tag not in within:
            last = last.parent
        if last.tag in tags:
            while here is not last.parent:
                open_tags[here.tag] -= 1
                here = here.parent

    for found in _MARKUP.finditer(page):
        if found.start() > end:
            texts.append(page[end : found.start()])
            linked += (found.start() - end) * bool(links)
        end = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                texts.append(" ")
            elif tag == "a":
                links = 0 if found[2] else 1
            continue
        close_block()
        if found[2]:
            leave({tag})
            continue
        if tag in VOID:
            continue
        if here.tag == "p":
            leave({"p"})
        closes = _CLOSED_BY.get(tag, set())
        for _ in closes:
            leave(closes, _SCOPES)
        here = Element(tag, here, _is_clutter(tag, found[4], here), _marks(tag, found[4]))
        open_tags[tag] += 1
    texts.append(page[end:])
    close_block()
    return _without_marked(blocks)


def main_text(page: str | None) -> str:
    """The article's blocks, joined by blank lines."""
    blocks = read_blocks(page or "")
    if not blocks:
        return ""
    for element, text in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        container = element if element.parent is None or element.tag in ("div", "body", "article", "section", "main") else element.parent
        container.points += points
        if container.parent is not None:
            container.parent.points += points / 2
    elements = _around(blocks)
    sizes = _totals(elements)
    scores = {e: e.points * (1 - linked / size) for e, (size, linked) in sizes.items()}
    best = max(scores, key=lambda e: (scores[e], e.depth))
    around = list(best.upwards())
    whole = next((e for tag in ("article", "main") for e in around if e.tag == tag), None)
    kept, loose = {whole or best}, set()
    if whole is not None:
        least = max(3.0, scores[best] / 5)
        kept |= {e for e in sizes if e.parent is whole.parent and scores[e] >= least}
    else:
        loose = {e for e in around[1:] if 3 * e.linked <= e.size}
        outer = set(around[1:])
        kept |= {e for e, (size, linked) in sizes.items() if e.parent in outer and e not in outer and 3 * linked <= size}
    kept = _inside(elements, kept.__contains__) | loose
    return "\n\n".join(text for element, text in blocks if element in kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch.column("html")]
        yield pa.record_batch(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html)."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(in_small_batches(_extract), "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{tables}/pages.parquet"))
