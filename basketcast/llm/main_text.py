"""The main text of web pages, found as the best-scoring stretch of the page.

A page is read as a sequence of words and tags.  Words score positive and tags negative; how much a tag costs is learned
from pages whose text is known: a tag that mostly stands outside the text costs much, one inside it little.  One scan
finds the stretch with the largest sum.  Elements that never hold an article's text, such as menus, forms, adverts or reader
comments, are passed over wherever they stand.  A form around most of the page only loses its fields.  An element that is only named
like one in part, or that holds nearly all words of the page, stays; its first words do not count.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED_PAGES = 2000
UNKNOWN_TAG = -0.2
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^>"'])*+)>|<[!?/a-zA-Z][^>]*+(?:>|\Z)""", re.S)
ATTRIBUTES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "title"}
PASSED_OVER = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog"} | RAW
NAMES = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|header|footer|masthead|sidebar|widget|"
         r"related|share|sharing|social|comments?|commentlist|replies|disqus|cookies?|consent|gdpr|notice|alert|popup|modal|"
         r"newsletter|subscribe|signup|login|search|copyright|complementary|contentinfo|navigation)")
BOILERPLATE = re.compile(rf"(?:^|\s){NAMES}(?:$|\s)", re.I)
PARTLY = re.compile(rf"(?:^|[\s_-]){NAMES}(?:$|[\s_-])", re.I)
MARKED, MARKED_WEIGHT, MOST_MARKS = "!marked", -1.0, 10
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
HEADING_NAMES = re.compile(r"(?:^|\s)(?:header|masthead|banner)(?=$|\s)", re.I)  # on a heading these name the heading itself
WRAPPER_PERCENT = 80
FORM_PERCENT = 50
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", MARKED}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "details", "dialog", "div", "dl", "dd", "dt", "fieldset", "figcaption",
          "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "section",
          "table", "tbody", "td", "th", "tr", "ul"}
#: Elements without a needed end tag: the tags that end them, and the elements inside which these tags do not.
ENDED_BY = {"p": (BLOCKS, ()), "li": ({"li"}, ("ul", "ol", "menu")), "dt": ({"dt", "dd"}, ("dl",)), "dd": ({"dt", "dd"}, ("dl",)),
            "tr": ({"tr", "thead", "tbody", "tfoot"}, ("table",)), "td": ({"td", "th", "tr", "thead", "tbody", "tfoot"}, ("table",)),
            "th": ({"td", "th", "tr", "thead", "tbody", "tfoot"}, ("table",))}


def _after_raw(page: str, at: int, name: str) -> int:
    close = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
    return close.end() if close else len(page)


def _element(page: str, at: int, name: str, most: int | None = None) -> tuple[int, int]:
    """Where the element ``name`` ends whose content starts at ``at``, and its number of words; without a name, the whole rest.

    With ``most``, reading stops once that many words are found.
    """
    depth, words = 1, 0
    enders, scopes = ENDED_BY.get(name, ((), ()))
    for found in MARKUP.finditer(page, at):
        if found.start() < at:
            continue
        words += len(page[at:found.start()].split())
        if most is not None and words >= most:
            return found.start(), words
        at, tag, closes = found.end(), (found[2] or "").lower(), bool(found[1])
        if tag in RAW and tag != name and not closes:
            at = _after_raw(page, at, tag)
        elif tag in scopes:
            depth += -1 if closes else 1
            if not depth:
                return found.start(), words
        elif tag and enders and depth == 1 and (tag in enders or tag == name):
            return (at if closes and tag == name else found.start()), words
        elif tag and tag == name and not enders:
            depth += -1 if closes else 1
            if not depth:
                return at, words
    return len(page), words + len(page[at:].split())


def read_page(page: str) -> Iterator[tuple[str, str]]:
    """(tag, text) parts of a page outside the elements that are passed over: text has the tag ``""``."""
    at, n_words = 0, None
    for found in MARKUP.finditer(page):
        if found.start() < at:
            continue
        if found.start() > at:
            yield "", html.unescape(page[at:found.start()])
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if not found[1] and name in RAW:
            at = _after_raw(page, at, name)
            continue
        if not found[1] and name not in EMPTY and name not in ("html", "body", "main", "article"):
            marks = " ".join(a or b or c for a, b, c in ATTRIBUTES.findall(found[3]))
            if name in HEADINGS:
                marks = HEADING_NAMES.sub("", marks)
            if name in PASSED_OVER or BOILERPLATE.search(marks):
                end, inside = _element(page, at, name)
                n_words = _element(page, 0, "")[1] if n_words is None else n_words
                least = FORM_PERCENT if name == "form" else WRAPPER_PERCENT
                if name in PASSED_OVER - {"form"} or 100 * inside < least * n_words:
                    at = end
                    continue
            if PARTLY.search(marks):
                yield from [(MARKED, "")] * min(MOST_MARKS, _element(page, at, name, MOST_MARKS)[1])
        yield f"{found[1]}{name}", ""
    if at < len(page):
        yield "", html.unescape(page[at:])


def best_stretch(parts: list[tuple[str, str]], weights: dict[str, float]) -> tuple[int, int]:
    """Start and end of the stretch of parts with the largest sum: each word counts 1, each tag its weight."""
    best = total = 0.0
    start, stretch = 0, (0, 0)
    for k, (tag, text) in enumerate(parts):
        total += weights.get(tag, weights[""]) if tag else len(text.split())
        if total <= 0:
            total, start = 0.0, k + 1
        elif total > best and not tag:
            best, stretch = total, (start, k + 1)
    return stretch


def page_text(page: str | None, weights: dict[str, float]) -> str:
    """The main text: white space inside a block becomes one blank, blocks are joined by line ends."""
    parts = list(read_page(page or ""))
    start, end = best_stretch(parts, weights)
    pieces = []
    for tag, text in parts[start:end]:
        name = tag.lstrip("/")
        pieces.append(" ".join(re.split(r"\s+", text)) if not tag else " " if name == "br" else "" if name in INLINE else "\n")
    blocks = (" ".join(block.split()) for block in "".join(pieces).split("\n"))
    return "\n".join(block for block in blocks if block)


def learn_weights(labelled: DataFrame) -> dict[str, float]:
    """Tag weights from pages with known text: rows (html, text), of which at most ``LABELLED_PAGES`` are used.

    The text of a page reaches from the first to the last longer part that the known text contains, and over its neighbours as
    far as the known text contains them too.  Tags for single words, such as ``b``, cost nothing.  Another tag's weight is a multiple of
    the logarithm of how often it stands inside against outside, and never positive.  ``""`` has the weight of unknown tags.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for row in batch.to_pylist():
                known, parts = " ".join(row["text"].split()), list(read_page(row["html"]))
                texts = [(k, " ".join(text.split())[:60] in known, len(text) > 20) for k, (_, text) in enumerate(parts) if text.split()]
                sure = [n for n, (_, found, long) in enumerate(texts) if found and long]
                if not sure:
                    continue
                low, high = sure[0], sure[-1]
                while low and texts[low - 1][1]:
                    low -= 1
                while high + 1 < len(texts) and texts[high + 1][1]:
                    high += 1
                for k, (tag, _) in enumerate(parts):
                    if tag and tag.lstrip("/") not in INLINE:
                        (inside if texts[low][0] <= k <= texts[high][0] else outside)[tag] += 1
        tags = sorted(inside | outside)
        yield pa.RecordBatch.from_pydict({"tag": pa.array(tags, pa.string()), "inside": pa.array([inside[t] for t in tags], pa.int64()),
                                          "outside": pa.array([outside[t] for t in tags], pa.int64())})

    sample = labelled.select(F.col("html").cast("string"), F.col("text").cast("string")).dropna().orderBy(
        F.xxhash64("html", "text")).limit(LABELLED_PAGES)
    counts = sample.mapInArrow(count, "tag string, inside long, outside long").groupBy("tag").agg(
        F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).orderBy(
        F.desc(F.expr("inside + outside")), "tag").limit(LABELLED_PAGES).collect()
    free = {f"{slash}{name}": 0.0 for name in INLINE for slash in ("", "/")}
    return {"": UNKNOWN_TAG} | free | {row["tag"]: min(-0.01, 3 * log((row["inside"] + 0.5) / (row["outside"] + 0.5))) for row in counts} | {
        MARKED: MARKED_WEIGHT}


def extract_texts(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    A null page, or one without text, has the text ``""``.
    """
    weights = learn_weights(labelled)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [page_text(page.as_py(), weights) for page in part.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
