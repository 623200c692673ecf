"""Main text of web pages, by removal of each site's template.

Menus, banners and footers are the same on many pages of a host, articles are
not. Every element outside an article is hashed with all it holds, the different pages
of a host that have the same element are counted, and elements that recur on a
good part of them are deleted. Hosts with few pages show no template, so elements whose tag, role or
class says that they aren't part of the text go as well. Where a page marks its articles, only these are kept.

Parsing and hashing take time in proportion to the page, however deep its elements are nested and whatever is left unclosed:
an element's hash follows from sums over the page's words.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.storage import limit_batches, saved
from rivulet.llm.urls import url_parts
from rivulet.sources.tables import read_table

#: An element on at least so many different pages of a host, and on such a share of them, belongs to its template.
TEMPLATE_PAGES, TEMPLATE_SHARE = 10, 0.1
#: Stands for the page itself among its elements.
_PAGE = -1

_COMMENT = r"(?s)<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)"
_MARKUP = re.compile(_COMMENT + r"""(?:((?:[^"'>]++|"[^"]*+"|'[^']*+')*+>)|([^>]*>))""")
#: The same where quotes don't matter, as one was never closed.
_UNQUOTED = re.compile(_COMMENT + "()([^>]*>)")
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose content is not markup.
_RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_CONTENT = {"article", "main"}
_BESIDE = {"aside", "button", "dialog", "footer", "head", "menu", "nav", "select", "svg"}
_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar", "navigation", "search"}
_CLASSES = re.compile(r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sidebar|signup|social|sponsor\w*|subscribe)(?:$|[-_])", re.I)


#: How surely an element is no part of the text: a form or a class may also belong to a wrapper of the whole page.
_PERHAPS, _SURELY = 1, 2


def _stands_beside(tag: str, attributes: str, in_content: bool) -> int:
    """Whether an element's tag, role, class or id marks it as no part of the text."""
    if tag in _BESIDE or tag == "header" and not in_content:
        return _SURELY
    if tag in ("html", "body"):
        return 0
    if tag == "form":
        return _PERHAPS
    for name, *values in _NAMES.findall(attributes):
        value = "".join(values)
        if value.lower() in _ROLES if name.lower() == "role" else any(map(_CLASSES.match, value.split())):
            return _PERHAPS
    return 0


def parse_page(html: str) -> tuple[list[str], list[tuple[str, int, int, int, bool]]]:
    """The page's text in pieces, and its block elements as ``(tag, first piece, end, beside the text, in an article)``.

    Open elements end where an enclosing one does, and a paragraph at the next block.
    """
    pieces: list[str] = []
    elements: list[tuple[str, int, int, int, bool]] = []
    open_: list[tuple[str, int, int, bool]] = []
    names: Counter[str] = Counter()

    def close(depth: int) -> None:
        while len(open_) > depth:
            tag, start, beside, content = open_.pop()
            names[tag] -= 1
            if tag not in _INLINE or beside:
                elements.append((tag, start, len(pieces), beside, content))

    at, end, markup = 0, len(html), _MARKUP
    last = html.rfind(">") + 1  # no element starts beyond, but a comment may
    while at < end:
        found = markup.search(html, at, last) if at < last else None
        if not found:
            comment = html.find("<!--", max(at, last - 3))
            pieces.append(unescape(html[at : comment if comment >= 0 else end]))
            break
        if text := html[at : found.start()]:
            pieces.append(unescape(text))
        at = found.end()
        if not found[2]:
            if found[0].startswith("<!--") and not found[0].endswith("-->"):
                break
            continue
        if found[4]:
            markup = _UNQUOTED
        tag = found[2].lower()
        if tag not in _INLINE:
            pieces.append(" ")
        if found[1]:
            if names[tag]:
                close(max(depth for depth in range(len(open_) - 1, -1, -1) if open_[depth][0] == tag) if open_[-1][0] != tag else len(open_) - 1)
        elif tag in _RAW:
            closing = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
            at = closing.end() if closing else end
        elif tag not in _VOID:
            if tag not in _INLINE and names["p"]:
                for depth in range(len(open_) - 1, -1, -1):
                    if open_[depth][0] == "p":
                        close(depth)
                    if depth >= len(open_) or open_[depth][0] not in _INLINE:
                        break
            content = bool(open_) and (open_[-1][3] or open_[-1][0] in _CONTENT)
            open_.append((tag, len(pieces), _stands_beside(tag, found[3] or found[4], content), content))
            names[tag] += 1
    close(0)
    return pieces, elements


_PRIME, _BASE = (1 << 61) - 1, 0x9E3779B97F4A7C1


class _Words:
    """The words of a parsed page, to count and hash those of any element at once."""

    def __init__(self, pieces: list[str]):
        text = "".join(pieces)
        found = [(word.start(), word[0]) for word in re.finditer(r"\S+", text)]
        places = [start for start, _ in found]
        self.before = [bisect_left(places, at) for at in accumulate(map(len, pieces), initial=0)]
        self.sums = list(accumulate((xxhash.xxh64_intdigest(word) for _, word in found), lambda total, word: (total * _BASE + word) % _PRIME, initial=0))

    def count(self, start: int, end: int) -> int:
        return self.before[end] - self.before[start]

    def hash(self, tag: str, start: int, end: int) -> int:
        """A hash of an element with all its text."""
        low, high = self.before[start], self.before[end]
        words = (self.sums[high] - self.sums[low] * pow(_BASE, high - low, _PRIME)) % _PRIME
        return (words ^ xxhash.xxh64_intdigest(f"{tag} {high - low}")) & (2**63 - 1)


def _holds(starts: list[int], start: int, end: int) -> bool:
    """Whether one of the ordered ``starts`` lies in the element from ``start`` to ``end``."""
    at = bisect_left(starts, start)
    return at < len(starts) and starts[at] < end


def _spans(marked: list[tuple[int, int]], size: int) -> list[bool]:
    """For each of ``size`` pieces whether one of the spans ``marked`` holds it."""
    change = [0] * (size + 1)
    for start, end in marked:
        change[start] += 1
        change[end] -= 1
    return [depth > 0 for depth in accumulate(change)]


def subtrees(pieces: list[str], elements: list[tuple[str, int, int, int, bool]]) -> set[int]:
    """Hashes of all elements of a parsed page outside articles that hold text but no article."""
    articles = sorted(start for tag, start, *_ in elements if tag in _CONTENT)
    # No element with words of an article is hashed, so these, most of the page, are left out.
    inside = _spans([(start, end) for tag, start, end, *_ in elements if tag in _CONTENT], len(pieces))
    words = _Words(["" if skip else piece for piece, skip in zip(pieces, inside)])
    return {
        words.hash(tag, start, end)
        for tag, start, end, _, content in elements
        if not content and tag not in _CONTENT and words.count(start, end) and not _holds(articles, start, end)
    }


def main_text(html: str | None, template: set[int]) -> str:
    """The page's text without the elements of the template and those beside the text.

    A page with articles, or else a main element, gives only what these hold, but for the parts beside the text in them; articles within another,
    such as comments, don't count, nor do those in a part beside the text if there are others. On a page without either, a form or an element with a
    telling class is a wrapper and stays if it holds more than half of the words.
    """
    pieces, elements = parse_page(html or "")
    size = len(pieces)
    bounds = lambda chosen: [(start, end) for tag, start, end, beside, _ in elements if chosen(tag, beside) and start < end]
    articles = bounds(lambda tag, _: tag == "article")
    inner = _spans([(start + 1, end) for start, end in articles], size)
    kept = [(start, end) for start, end in articles if not inner[start]] or bounds(lambda tag, _: tag == "main")
    if kept:
        starts = sorted(start for start, _ in kept)
        aside = _spans([(start, end) for tag, start, end, beside, _ in elements if beside and tag not in _CONTENT and start < end], size)
        apart = [(start, end) for start, end in kept if not aside[start]]
        wanted = _spans(apart or kept, size)
        gone = _spans(bounds(lambda tag, beside: beside), size) if apart else _spans([
            (start, end) for _, start, end, beside, _ in elements if beside and start < end and not _holds(starts, start, end)
        ], size)
        return " ".join("".join(piece for piece, keep, drop in zip(pieces, wanted, gone) if keep and not drop).split())
    words = _Words(pieces)
    gone = _spans([
        (start, end)
        for tag, start, end, beside, _ in elements
        if beside == _SURELY or beside and 2 * words.count(start, end) <= words.count(0, size) or template and words.hash(tag, start, end) in template
    ], size)
    return " ".join("".join(piece for piece, drop in zip(pieces, gone) if not drop).split())


def _list_subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The elements of each page, with a hash of the page's text by which copies are known."""
    for batch in batches:
        rows = []
        for host, html in zip(batch["host"], batch["html"]):
            pieces, elements = parse_page(html or "")
            content = xxhash.xxh64_intdigest(" ".join("".join(pieces).split())) >> 1
            rows += [(host, content, x) for x in (_PAGE, *subtrees(pieces, elements))]
        yield pd.DataFrame(rows, columns=["host", "content", "subtree"])


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets: dict[str, set[int]] = {}
        texts = []
        for host, html, template in zip(batch["host"], batch["html"], batch["template"]):
            if host not in sets:
                sets[host] = set() if template is None else set(np.asarray(template).tolist())
            texts.append(main_text(html, sets[host]))
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(x) for x in texts]})


def extract_texts(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    White space within a block is one space, and so is what parts blocks. Null and empty pages have an
    empty text. Pages without a host count as one site. Repeated rows are returned as they come; pages
    with the same text count once for the template. Further columns are ignored.
    """
    limit_batches(pages.sparkSession)
    rows = pages.select("page_id", "url", url_parts(F.col("url"))[0].alias("host"), "html")
    found = rows.select("host", "html").mapInPandas(_list_subtrees, "host string, content long, subtree long").distinct()
    counts = saved(found.groupBy("host", "subtree").count().where(F.col("count") >= template_pages), "site-elements")
    sizes = counts.where(F.col("subtree") == _PAGE).select("host", F.col("count").alias("pages"))
    common = counts.where(F.col("subtree") != _PAGE).join(sizes, "host").where(F.col("count") >= TEMPLATE_SHARE * F.col("pages"))
    templates = common.groupBy("host").agg(F.collect_list("subtree").alias("template"))
    # Written first, so that Spark knows the size and leaves the pages where they are while the templates are small.
    joined = rows.join(saved(templates, "site-templates"), "host", "left")
    return joined.select("page_id", "url", "host", "html", "template").mapInPandas(_extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, as plain text."""
    return extract_texts(read_table(spark, folder, "pages"))
