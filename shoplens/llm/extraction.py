"""Main text of web pages, as the contiguous region of the largest sum of word and tag weights.

A page is a sequence of words, which score positive, and tags, which score negative.
The weights are log-odds of lying inside or outside the article, learned from pages that
mark their article up. One linear scan finds the best region. Words in navigation,
adverts, comments and the like score nothing, and are left out of the text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoplens.llm.text import slices

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|[^<]+|<", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements that never hold article text.
ASIDE = frozenset("head nav header footer aside form button select dialog iframe object menu".split())
#: Words of class, id and role that name parts beside the article.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsored sponsor promo banner menu nav navbar navigation breadcrumb "
    "breadcrumbs sidebar header footer comment comments disqus replies notice cookie cookies consent alert popup "
    "modal newsletter subscribe share sharing social related recommended complementary contentinfo search".split())
#: Elements without content or end tag.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that do not end a block of text.
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time "
    "tt u var wbr".split())
#: Last words of longer names that speak for content after all.
CONTENT_NAMES = frozenset("article body content entry main page post story text".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: What a start tag ends if it is still open, and the elements beyond which it ends nothing.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "optgroup": {"option", "optgroup"},
            "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
            "tbody": {"td", "th", "tr", "thead", "tbody"}, "tfoot": {"td", "th", "tr", "thead", "tbody"}} | dict.fromkeys(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p "
    "pre section table ul".split(), {"p"})
BOUNDS = frozenset("article aside blockquote body button dl footer form header main menu nav object ol section select table td th ul".split())
#: Elements that mark an article up, and what a weight is at most.
ARTICLE, LIMIT = frozenset(["article", "main"]), 12.0
WORD = "#word"


def _tokens(page: str) -> list[tuple[str, str, bool, bool]]:
    """Each tag name or text of a page, whether it lies beside the article, and whether in a marked article.

    Elements without an end tag end where HTML ends them. If a form or an element with the name of an aside turns
    out to hold the article, it is read again as an ordinary one.
    """
    matches, found, stack, ordinary = list(_TOKEN.finditer(page)), [], [], set()
    at, article, seen = 0, 0, False
    aside, start = None, (0, [], 0)  # open elements outside the aside, and where to read it again
    while at < len(matches):
        match, at = matches[at], at + 1
        name = (match[3] or "").lower()
        if not name:
            text = match[0]
            if text[0] != "<" or text == "<":
                found.append((WORD, text, aside is not None, article > 0))
            continue
        ends, inside = bool(match[2]), aside is not None
        (_end if ends else _close_before)(stack, name)
        if inside and len(stack) <= aside:
            aside = None
        if not ends and name not in EMPTY:
            if aside is None and at not in ordinary and (name in ASIDE or _named_aside(name, match[4])):
                aside, start = len(stack), (at, stack[:], len(found))
            stack.append(name)
            holder = stack[aside] if aside is not None else ""
            if holder and not seen and (name in ARTICLE and holder not in ASIDE - {"form"} or (holder, name) == ("form", "h1")):
                ordinary.add(start[0])
                at, stack, aside = start[0] - 1, start[1], None
                del found[start[2]:]
                continue
        found.append((name, "", inside or aside is not None, article > 0 and name not in ARTICLE))
        if name in ARTICLE:
            seen, article = True, max(0, article + (-1 if ends else 1))
    return found


def _close_before(stack: list[str], name: str) -> None:
    """Ends the open elements that a start tag ends, such as the list item before the next one."""
    ended = ENDED_BY.get(name, ())
    for k in reversed(range(len(stack) if ended else 0)):
        if stack[k] in ended:
            del stack[k:]
        elif stack[k] in BOUNDS:
            return


def _end(stack: list[str], name: str) -> None:
    """Ends an element and all that is open in it; inline ones never end a block."""
    for k in reversed(range(len(stack))):
        if stack[k] == name:
            del stack[k:]
            return
        if name in INLINE and stack[k] not in INLINE:
            return


def _named_aside(name: str, attributes: str) -> bool:
    """Whether class, id or role name a part beside the article; headings and names such as market-share-story don't."""
    if name in HEADINGS or "=" not in attributes:
        return False
    for names in _NAMES.findall(attributes):
        for whole in "".join(names).lower().split():
            parts = re.split("[_-]+", whole)
            if not ASIDE_NAMES.isdisjoint(parts) and not (len(parts) > 2 and parts[-1] in CONTENT_NAMES):
                return True
    return False


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside, outside = Counter(), Counter()
    for part in slices(batches, "html"):
        for page in part.column("html").to_pylist():
            found = _tokens(page or "")
            if any(name in ARTICLE for name, *_ in found):
                for name, text, aside, article in found:
                    if text or not aside:
                        (inside if article and not aside else outside)[name] += len(text.split()) if text else 1
    names = list(inside | outside)
    yield pa.RecordBatch.from_arrays(
        [pa.array(names, pa.string()), pa.array([inside[n] for n in names], pa.int64()),
         pa.array([outside[n] for n in names], pa.int64())], ["name", "inside", "outside"])


def tag_weights(pages: DataFrame) -> dict[str, float]:
    """Weight of a word and of each tag, from all pages (html) with an article or main element.

    A word weighs at least 3, a tag at most -0.1. Custom elements (with a hyphen) share one weight.
    """
    name = F.when(F.col("name").contains("-"), "-").otherwise(F.substring("name", 1, 12))
    counts = (pages.where("html is not null").select("html").mapInArrow(
        _counted, "name string, inside long, outside long").groupBy(name.alias("name")).agg(
        F.log((F.sum("inside") + 1) / (F.sum("outside") + 1)).alias("odds"))
        .orderBy(F.desc(F.abs("odds")), "name").limit(1000))
    odds = {row["name"]: row["odds"] for row in counts.collect()}
    weights = {n: max(-LIMIT, min(-0.1, o)) * (3 if o < 0 else 1) for n, o in odds.items()}
    return weights | {WORD: min(LIMIT, max(3.0, odds.get(WORD, 3.0)))}


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text of the best region of one page."""
    found = _tokens(page or "")
    best = total = 0.0
    start, region = 0, (0, 0)
    for i, (name, text, aside, _) in enumerate(found):
        if text:
            total += 0 if aside else len(text.split()) * weights[WORD]
        else:
            total += -0.01 if aside or name in INLINE else weights.get("-" if "-" in name else name[:12], -0.5)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, region = total, (start, i + 1)
    pieces = []
    for name, text, aside, _ in found[slice(*region)]:
        if text and not aside:
            pieces.append(html.unescape(text))
        elif not text and name not in INLINE:
            pieces.append(" ")
    return " ".join("".join(pieces).split())


def extracted_texts(pages: DataFrame) -> DataFrame:
    """The main text of each page (page_id, url, html): ``page_id``, ``url`` and ``text``.

    Blocks are joined by one space, white space within them is one space, and character
    references are decoded. Null, empty and textless pages give an empty text. Unclosed
    and cut off markup is read as far as it goes. Equal pages give equal texts.
    """
    weights = tag_weights(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = [main_text(page, weights) for page in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")).mapInArrow(run, "page_id long, url string, text string")
