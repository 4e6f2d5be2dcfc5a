"""Main text of web pages by the maximum-scoring subsequence of words and tags.

A page is read as one sequence: words score positive, tags negative, and the
contiguous stretch with the highest sum is the content region, found by one
linear scan.  What a tag costs is learned from pages whose markup names the
article (an ``article`` or ``main`` element): as many words as the text after
such a tag needs before it more likely belongs to the article than to a menu,
advert or footer.  So the scan also finds the article of pages that name none
of their parts.  Where parts are named, menus, adverts, notices, forms, reader
comments and the like inside the region are left out of the text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, elements whose content is no markup, then tags with their attributes, also cut off at the page's end.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^\"'<>])*+)(?:>|(?=<)|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
MAIN = {"article", "main"}
LEFT_OUT = {"head", "nav", "aside", "footer", "form", "button", "select", "iframe", "object", "dialog", "menu"}
CONTAINERS = MAIN | LEFT_OUT | {"div", "section", "header", "ul", "ol", "table", "body", "blockquote", "figure", "p", "span"}
INLINE = set("a abbr b bdi bdo cite code del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
# Parts of class, id and role values that mark something other than the article.
BOILERPLATE = re.compile(
    r"\b(?:class|id|role)\s*=\s*[\"']?[^\"'>]*?(?<![a-z])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|contentinfo"
    r"|cookies?|disqus|footer|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|repl(?:y|ies)|share|sharing|sidebar|social|sponsor(?:ed)?"
    r"|subscribe|toolbar|widget)(?![a-z])",
    re.I,
)
COMMENTS = re.compile(r"comment|repl|disqus", re.I)
# The class of an article that is itself a reader's comment.
COMMENT = re.compile(r"\bclass\s*=\s*[\"']?(?:[^\"'>]*\s)?(?:comment|reply)(?![\w-])", re.I)
# Elements that only name a part of the page; the scan takes them all for ``div``, so that it learns nothing from their names.
NAMED = MAIN | {"nav", "aside", "footer", "header", "section", "body", "menu", "dialog", "form"}
# What a word scores by where it stands; in links less, as menus consist of them.
WORD = {"text": 1.0, "outside": -1.5, "left_out": -0.5, "skipped": 0.0}
LINK_WORD, LEAST_TAG_COST, MARKED_TAG_COST = 0.2, 0.1, 0.0001
UNKNOWN_TAG_COST = 3.0  # without any labelled page


def read_page(page: str) -> tuple[list[tuple[str, float, str]], bool]:
    """The page as items (kind, number of words, text), tags having kind ``<name>``; and whether it names its main element.

    Text kinds: ``text``, ``outside`` (outside the main element of a page that has
    one), ``left_out``, and ``skipped`` (left out, but inside the main element, so it
    says nothing about where the article ends).  Words in links count ``LINK_WORD`` each.
    """
    items: list[tuple[str, float, str]] = []
    stack: list[tuple[str, bool, bool]] = []  # open containers: name, left out, reader comments
    at, link, marked, inner = 0, False, re.search(r"<(?:article|main)\b", page, re.I) is not None, 0

    def text(piece: str) -> None:
        if piece:
            kind = ("skipped" if inner else "left_out") if stack and stack[-1][1] else "outside" if marked and not inner else "text"
            items.append((kind, len(piece.split()) * (LINK_WORD if link else 1), html.unescape(piece) if "&" in piece else piece))

    for m in TOKEN.finditer(page):
        text(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        items.append((f"<{'div' if name in NAMED else name}>", 0, "" if name in INLINE else " "))
        if name == "a":
            link = not m[2]
        if name not in CONTAINERS:
            continue
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                inner -= sum(n in MAIN for n, _, _ in stack[depth:])
                del stack[depth:]
            continue
        out, comments = bool(stack) and stack[-1][1], bool(stack) and stack[-1][2]
        if name in MAIN and out and not comments:  # an unclosed menu or advert ends where the article begins
            out = False
        # On body, main and article such words tell what else the page has; only an article inside another, or a comment, is judged by them.
        judged = name not in ("body", "main", "article") or (name == "article" and inner and (any(n == "article" for n, _, _ in stack) or COMMENT.search(m[4])))
        boiler = BOILERPLATE.search(m[4]) if m[4] and judged else None
        if name in LEFT_OUT or boiler or (name == "header" and not inner):
            out, comments = True, comments or bool(boiler and COMMENTS.search(m[4]))
        if name in ("p", "span") and not boiler:
            continue
        stack.append((name, out, comments))
        inner += name in MAIN
    text(page[at:])
    return items, marked


def blocks(items: list[tuple[str, float, str]]) -> Iterator[tuple[str, int, int]]:
    """Stretches of the page without a block tag inside: the tag before it, first item, and the item after its last."""
    tag, start = "<div>", 0
    for i, (kind, _, gap) in enumerate(items):
        if kind[0] == "<" and gap:
            if i > start:
                yield tag, start, i
            tag, start = kind, i + 1
    if len(items) > start:
        yield tag, start, len(items)


def tag_cost(sizes: dict[tuple[int, bool], int]) -> float:
    """The number of words up to which texts count as boilerplate, so that the fewest words are misjudged.

    ``sizes`` has the number of texts by their size in words and whether they are content.
    """
    wrong = sum(size * n for (size, content), n in sizes.items() if not content)
    best, cost = wrong, LEAST_TAG_COST
    for size in sorted({size for size, _ in sizes}):
        wrong += size * (sizes.get((size, True), 0) - sizes.get((size, False), 0))
        if wrong < best:
            best, cost = wrong, float(size)
    return cost


def learn_weights(pages: DataFrame, max_pages: int = 20_000) -> dict[str, float]:
    """Cost per tag, in words, from about ``max_pages`` of the pages that name their main element; ``<>`` stands for all other tags."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for page in batch["html"]:
                items = read_page(page)[0]
                for tag, start, stop in blocks(items):
                    size = sum(n for _, n, _ in items[start:stop])
                    if size:
                        step = 2 ** max(0, int(math.log2(size)) - 6)  # long texts by about a hundredth of their size
                        seen[tag, math.ceil(size / step) * step, any(n and kind == "text" for kind, n, _ in items[start:stop])] += 1
            yield pd.DataFrame([(*key, n) for key, n in seen.items()], columns=["tag", "size", "content", "n"])

    labelled = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")).select("html", F.xxhash64("html").alias("h"))
    share = max_pages / max(1, labelled.count())
    drawn = labelled.where(F.pmod("h", F.lit(1_000_000)) < share * 1_000_000).select("html")
    rows = drawn.mapInPandas(counted, "tag string, size long, content boolean, n long").groupBy("tag", "size", "content").agg(F.sum("n").alias("n"))
    sizes: dict[str, Counter] = {"<>": Counter()}
    for r in rows.collect():  # at most the tag names of ``max_pages`` pages, each with some hundred sizes
        for tag in (r["tag"], "<>"):
            sizes.setdefault(tag, Counter())[r["size"], r["content"]] += r["n"]
    return {tag: tag_cost(found) if found else UNKNOWN_TAG_COST for tag, found in sizes.items()}


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Text of the best-scoring region; empty when the page has no words that count for content."""
    items, marked = read_page(page or "")
    best, span, total, begin = 0.0, (0, 0), 0.0, 0
    for tag, start, stop in blocks(items):
        words = sum(WORD[kind] * n for kind, n, _ in items[start:stop] if kind[0] != "<")
        # Where the main element is named, words outside it already mark its ends.
        total += words - (MARKED_TAG_COST if marked or not words else weights.get(tag, weights["<>"]))
        if total <= 0:
            total, begin = 0.0, stop
        elif total > best:
            best, span = total, (begin, stop)
    return " ".join("".join(t for kind, _, t in items[span[0] : span[1]] if kind[0] == "<" or kind == "text").split())


def extract_pages(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """One row per page: page_id, url, text and its length.  Null and empty pages give an empty text."""

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page, weights) for page in batch.pop("html")]
            yield batch.assign(text=texts, n_chars=[len(t) for t in texts])

    types = dict(pages.dtypes)
    schema = f"page_id {types['page_id']}, url {types['url']}, text string, n_chars long"
    return pages.select("page_id", "url", "html").mapInPandas(extracted, schema)
