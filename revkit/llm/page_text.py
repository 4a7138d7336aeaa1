"""Main text of web pages.

Markup comes first: what a page declares as its article is the main text, and what it declares as
menu, footer, advert and the like is not.  Then the pages of a host are compared by hashes of their
blocks, and of every run of a fixed number of tokens outside articles: what several different
pages share is removed.  Passages of a declared article stay unless most pages of the host have them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revkit.llm.common import materialize

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^<>]*>|<(/?)([a-z][a-z0-9-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^<>])*+)>", re.I | re.S)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Whole class names, ids and roles; ``has-sidebar`` or ``comments-open`` describe a layout, not a side part.
SIDE_NAME = re.compile(
    r"(?<!\S)(?:(?:site|main|top|global|primary|secondary)[_-])?"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|newsletter|subscribe|sidebar|menu|"
    r"breadcrumbs?|share|sharing|social|related|comments?|replies|footer|nav|navigation|navbar|popup|modal|search)"
    r"(?:[_-](?:banner|bar|box|buttons?|form|items?|links?|lists?|menu|notice|posts|articles|slot|unit|widget))?(?!\S)", re.I)
SIDE_TAGS = {"head", "nav", "footer", "aside", "button", "select", "menu", "dialog", "iframe", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements whose start ends an open paragraph, and those that end an earlier one of their kind within a list or row.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3",
                  "h4", "h5", "h6", "header", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
ENDS_ITEM = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BREAK = "\0"  # between blocks; no character of a page
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}


def split_page(page: str | None) -> tuple[bool, list[str], list[str]]:
    """Whether the page declares an article, its blocks of main text, and those outside the article.

    Without an article, all undeclared text counts as main text.
    A form, or a part named like a side part, is layout if it holds the page's article.  It is not if
    an article stands outside such parts, or if it lies outside the page's main element: teasers and
    comments are often written as articles too.  On a page without an article, a form around most of
    the text is layout.
    """
    page = (page or "").replace(BREAK, "")
    pieces: list[tuple[str, int, int]] = []  # text, innermost named side part, enclosing articles
    stack: list[tuple[str, int, int, int]] = []  # tag, enclosing side tags, and the same two
    opened: Counter[str] = Counter()
    around, forms = [0], set()  # for each named side part the next one around it; 0 is the page
    mains: list[int] = []  # the named side part around each
    articles: list[tuple[int, bool]] = []  # the same, and whether a main element is around it
    side = named = main = at = 0

    def close(depth: int) -> None:
        nonlocal side, named, main
        _, side, named, main = stack[depth]
        opened.subtract(above[0] for above in stack[depth:])
        del stack[depth:]

    for tag in TAG.finditer(page):
        if not side and tag.start() > at:
            pieces.append((html.unescape(page[at:tag.start()]), named, main))
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            pieces.append((BREAK, 0, 0))
            pieces.append((BREAK, 0, 1))
        if tag[2]:
            if opened[name]:
                close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name))
        elif name not in VOID and not tag[4].endswith("/"):
            ended = {"p"} if name in ENDS_PARAGRAPH else ENDS_ITEM.get(name, set())
            depth = len(stack) - 1
            while ended and depth >= 0 and (stack[depth][0] in INLINE or stack[depth][0] == "p") and stack[depth][0] not in ended:
                depth -= 1
            if depth >= 0 and stack[depth][0] in ended:
                close(depth)
            stack.append((name, side, named, main))
            opened[name] += 1
            names = " ".join(x for a in ATTRIBUTE.findall(tag[4]) for x in a) if tag[4] else ""
            if name in SIDE_TAGS or (name == "header" and not main):
                side += 1
            elif name in {"article", "main"}:
                if not side:
                    if name == "main":
                        mains.append(named)
                    else:
                        articles.append((named, opened["main"] > 0))
                    main += 1
            elif name == "form" or (name not in {"body", "html"} and SIDE_NAME.search(names)):
                around.append(named)
                named = len(around) - 1
                if name == "form":
                    forms.add(named)
    if not side and at < len(page):
        pieces.append((html.unescape(page[at:]), named, main))
    held = [part for part, in_main in articles if in_main or 0 not in mains] or mains
    layout = {0} | (set() if 0 in held else set(held))
    if not held and forms:
        size = np.bincount([part for _, part, _ in pieces], [len(text) for text, _, _ in pieces], len(around))
        for part in range(len(around) - 1, 0, -1):  # parts are numbered from the outside in
            size[around[part]] += size[part]
        layout |= {part for part in forms if 2 * size[part] > size[0]}
    for part in range(len(around) - 1, 0, -1):
        if part in layout:
            layout.add(around[part])
    shown = [True]
    for part in range(1, len(around)):
        shown.append(part in layout and shown[around[part]])
    parts_of: tuple[list[str], list[str]] = [], []
    for text, part, inside in pieces:
        if shown[part]:
            parts_of[bool(inside) != bool(held)].append(text)
    main_text, other = ([" ".join(x) for b in "".join(texts).split(BREAK) if (x := b.split())] for texts in parts_of)
    return bool(held), main_text, other


def passages(host: str, declared: bool, blocks: list[str], other: list[str], window: int) -> tuple[list[int], list[int], list[int]]:
    """Hashes of the passages to compare within a host, their first tokens and their tokens.

    Blocks outside the article only count for other pages and cover no tokens of this one.
    """
    seed = xxhash.xxh64_intdigest(host)
    sizes = [b.count(" ") + 1 for b in blocks]
    keys = [xxhash.xxh64_intdigest(b, seed) for b in blocks + other]
    starts = [0, *np.cumsum(sizes, dtype=int).tolist()][:len(sizes)] + [0] * len(other)
    sizes += [0] * len(other)
    if not declared:
        words = " ".join(blocks).split(" ")
        runs = range(len(words) - window + 1)
        keys += [xxhash.xxh64_intdigest(" ".join(words[i:i + window]), seed ^ 1) for i in runs]
        starts += runs
        sizes += [window] * len(runs)
    return np.array(keys, dtype=np.uint64).view(np.int64).tolist(), starts, sizes


def extract(pages: DataFrame, window: int = 12, min_pages: int = 2, article_pages: int = 10, article_share: float = 0.5,
            id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract the main text of every page.

    Returns one row per input row: ``page_id``, ``url``, ``text`` with white space collapsed
    (empty if there is none) and ``n_chars``.  Blocks of any length, and runs of ``window`` or more
    tokens, that at least ``min_pages`` different pages of the host share are removed; copies of
    a page count once.  A block of a declared article is removed only if at least
    ``article_pages`` pages and more than ``article_share`` of the host's pages have it.
    A null page has an empty text; pages without a host in their url form one host.
    """
    @F.pandas_udf("declared boolean, text string, page bigint, keys array<bigint>, starts array<int>, sizes array<int>")
    def split(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, htmls in batches:
            rows = []
            for host, page in zip(hosts, htmls):
                declared, blocks, other = split_page(page)
                digest = xxhash.xxh64_intdigest(BREAK.join([*blocks, "", *other])) >> 1
                rows.append((declared, " ".join(blocks), digest, *passages(host, declared, blocks, other, window)))
            yield pd.DataFrame(rows, columns=["declared", "text", "page", "keys", "starts", "sizes"])

    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    parsed = materialize(
        pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"), split(host, F.col(html_col)).alias("p"))
        .select("page_id", "url", "host", "p.*").withColumn("row", F.monotonically_increasing_id()), "page-text")

    found = parsed.select("host", "page", "row", "declared", F.explode(F.arrays_zip("keys", "starts", "sizes")).alias("p"))
    shared = materialize(found.select("p.keys", "page").distinct().groupBy("keys").agg(F.count("*").alias("n"))
                         .filter(F.col("n") >= min_pages), "shared-passages")
    hosts = parsed.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("n_host"))
    repeated = (found.filter("p.sizes > 0").select("host", "row", "declared", "p.*").join(shared, "keys")
                .filter(~F.col("declared") | (F.col("n") >= article_pages)).join(hosts, "host")
                .filter(~F.col("declared") | (F.col("n") > F.col("n_host") * article_share)))
    covered = materialize(repeated.groupBy("row").agg(F.collect_list(F.struct("starts", "sizes")).alias("runs")), "covered")

    @F.pandas_udf("string")
    def unique_runs(texts: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.Series:
        out = []
        for text, first, n in zip(texts, starts, sizes):
            words = text.split(" ")
            change = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(change, np.asarray(first), 1)
            np.add.at(change, np.asarray(first) + np.asarray(n), -1)
            keep = np.cumsum(change)[:-1] == 0
            out.append(" ".join(w for w, k in zip(words, keep) if k))
        return pd.Series(out, dtype=object)

    cleaned = parsed.join(covered, "row").select("page_id", "url", unique_runs("text", "runs.starts", "runs.sizes").alias("text"))
    whole = parsed.join(covered.select("row"), "row", "left_anti").select("page_id", "url", "text")
    return whole.unionByName(cleaned).withColumn("n_chars", F.length("text").cast("bigint"))
