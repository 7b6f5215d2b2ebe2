"""Main text of web pages.

Markup and the names that pages give their parts tell menus, adverts, forms and
the like from the rest. Every page is then compared with those whose URL paths are
nearest on the same host: lines that stand in most of them, in one order, belong to
the site's template, the others to the page itself. Lines that the page marks as its
article are text in any case.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelatlas.llm.tables import shared

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([A-Za-z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|hidden|aria-hidden|style|itemprop)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?![\w-])""", re.I)
#: Words of a class or id, without what it only says of the page, as in ``no-sidebar``.
_NAME = re.compile(r"(?<![A-Za-z])(?:no|has|with|without)[-_][\w-]+|([A-Z]?[a-z]+|[A-Z]+)")
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_RAW = set("script style noscript template textarea title iframe noembed xmp".split())
_BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul""".split())
#: An open element of these ends where the next such one begins.
_CLOSED_BY = {"p": _BLOCKS, "li": {"li"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
_NEVER_TEXT = _RAW | set("head nav footer aside form button select option svg canvas object audio video map menu dialog".split())
_ROLES = set("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
#: Words in a class or id that name a part beside the article.
_BESIDE = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu sidebar footer masthead breadcrumb
    breadcrumbs cookie cookies consent gdpr notice notices notification popup modal overlay newsletter subscribe subscription signup login share sharing social comment
    comments disqus respond replies related recommended widget pagination pager toolbar topbar""".split())
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Pages before and after one that it is compared with, and pages that a task compares at a time.
NEAR, BLOCK = 3, 512


class Line(NamedTuple):
    text: str
    article: bool  # stands in an element that marks the article


def page_lines(source: str) -> list[Line]:
    """The blocks of a page that are not known to stand beside its article."""
    lines, parts, open_ = [], [], []  # open_: name, whether its text is left out, whether it is in the article, whether it is a header
    at, skip, article, header = 0, False, False, False
    names_open: Counter = Counter()

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append(Line(text, article))

    def pop() -> None:
        nonlocal skip, article, header
        names_open[open_.pop()[0]] -= 1
        _, skip, article, header = open_[-1] if open_ else ("", False, False, False)

    while m := _TAG.search(source, at):
        if not skip:
            parts.append(source[at : m.start()])
        at = m.end()
        end, name, rest = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        if not name:
            continue
        name = name.lower()
        if name in _BLOCKS:
            close_block()
        elif name in ("br", "td", "th") and not skip:
            parts.append(" ")
        if end:
            if names_open[name]:
                while open_[-1][0] != name:
                    pop()
                pop()
            continue
        if name in _VOID or rest.endswith("/") and name not in _BLOCKS:
            continue
        while open_ and name in _CLOSED_BY.get(open_[-1][0], ()):
            pop()
        given = {a[1].lower(): a[2] or a[3] or a[4] or "" for a in _ATTRIBUTE.finditer(rest)} if rest.strip() else {}
        names = {w.lower() for w in _NAME.findall(f"{given.get('class', '')} {given.get('id', '')}")} if name not in ("html", "body", "main") else set()
        beside = name in _NEVER_TEXT or given.get("role", "").lower() in _ROLES or names & _BESIDE or "hidden" in given or given.get("aria-hidden") == "true"
        beside = beside or "display:none" in given.get("style", "").replace(" ", "").lower()
        is_header = header or name == "header" or "header" in names
        # Of a header only the article's headings are text.
        left_out = is_header and not (article and name in _HEADINGS)
        is_article = article or name in ("article", "main") or given.get("role") == "main" or given.get("itemprop") == "articleBody"
        skip_all = bool(open_) and open_[-1][1] and not open_[-1][3]
        skip, article, header = bool(skip_all or beside or left_out), is_article, is_header and not beside and not skip_all
        open_.append((name, skip, article, header))
        names_open[name] += 1
        if name in _RAW:
            close = re.compile(rf"</{name}(?=[\s/>]|\Z)", re.I).search(source, at)
            at = close.start() if close else len(source)
    if not skip:
        parts.append(source[at:])
    close_block()
    return lines


def common_lines(a: list[str], b: list[str]) -> list[int]:
    """Places in ``a`` of a longest common subsequence with ``b``."""
    where: dict[str, list[int]] = {}
    for j, text in enumerate(b):
        where.setdefault(text, []).append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i, text in enumerate(a):
        for j in reversed(where.get(text, ())):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            ends[k : k + 1], chains[k : k + 1] = [j], [chain]
    found, chain = [], chains[-1] if chains else None
    while chain:
        found.append(chain[0])
        chain = chain[1]
    return found[::-1]


def own_lines(lines: list[int], others: list[list[int]]) -> list[bool]:
    """For each line whether at most half of the other pages share it."""
    seen = Counter(i for other in others for i in common_lines(lines, other))
    return [2 * seen[i] <= len(others) for i in range(len(lines))]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each page, and for each line whether the page marks it as its article."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            pages = [page_lines(source.as_py() or "") for source in part.column("html")]
            lines = pa.array([[x.text for x in page] for page in pages], pa.list_(pa.string()))
            marked = pa.array([[x.article for x in page] for page in pages], pa.list_(pa.bool_()))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], lines, marked], [*part.schema.names[:-1], "lines", "marked"])


def _difference_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages come sorted by block and place; those of the adjoining blocks are only compared with."""
    held: deque = deque()  # the page in turn is in the middle
    found: list[tuple] = []

    def judge(page: dict) -> None:
        near = [x["lines"] for x in held if x is not page and x["block"] == page["block"] and x["host"] == page["host"] and abs(x["at"] - page["at"]) <= NEAR]
        if near and page["host"] and not page["guest"]:
            found.append((page["page_id"], page["digest"], own_lines(page["lines"], near)))

    def take() -> pa.RecordBatch:
        columns = [pa.array([r[k] for r in found], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.list_(pa.bool_())))]
        found.clear()
        return pa.RecordBatch.from_arrays(columns, ["page_id", "digest", "own"])

    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            for page in batch.slice(start, 256).to_pylist():
                held.append(page)
                if len(held) > NEAR:
                    judge(held[-1 - NEAR])
                if len(held) > 2 * NEAR:
                    held.popleft()
            yield take()
    for page in list(held)[-NEAR:]:
        judge(page)
    yield take()


def _compare_pages(parsed: DataFrame) -> DataFrame:
    """For each page with neighbours on its host, which of its lines are its own.

    Lines are compared by their hashes, so that no texts are moved. Pages get places
    in the order of hosts and paths, then blocks of places with the pages just beside
    them: a page meets the same neighbours however the table is partitioned.
    """
    site = r"^[A-Za-z][A-Za-z0-9+.-]*://"
    hashed = parsed.select(
        F.lower(F.coalesce(F.regexp_extract("url", site + r"([^/?#]*)", 1), F.lit(""))).alias("host"), F.regexp_extract("url", site + r"[^/?#]*([^?#]*)", 1).alias("path"),
        "page_id", "digest", F.transform("lines", lambda x: F.xxhash64(x)).alias("lines"))
    order = ["host", "path", "page_id", "digest"]
    ranged = hashed.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = shared(ranged.withColumn("part", F.spark_partition_id()).withColumn("local", F.monotonically_increasing_id()), "ranged-pages")
    before = ranged.groupBy("part").agg(F.min("local").alias("first"), F.count("*").alias("n")).selectExpr("part", "first", "sum(n) OVER (ORDER BY part) - n AS before")
    placed = ranged.join(F.broadcast(before), "part").withColumn("at", F.expr("before + local - first"))  # one row per partition
    around = F.array_distinct(F.expr(f"transform(array(at - {NEAR}, at, at + {NEAR}), a -> greatest(a, 0) div {BLOCK})"))
    dealt = placed.withColumn("block", F.explode(around)).withColumn("guest", F.expr(f"block <> at div {BLOCK}"))
    dealt = dealt.select("block", "at", "guest", "page_id", "digest", "host", "lines").repartition("block").sortWithinPartitions("block", "at")
    compared = dealt.mapInArrow(_difference_pages, "page_id long, digest long, own array<boolean>")
    # Rows that repeat a page have one verdict.
    return compared.groupBy("page_id", "digest").agg(F.max("own").alias("own"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page, one line per block of the page.

    Returns ``page_id``, ``url`` and ``text`` for every row; pages without main
    text, also null and empty ones, have an empty text. The text is what the page
    marks as its article and what no template shares. Pages without neighbours on
    their host, or without a URL, are judged by their markup alone; so are pages
    that share all their lines with their neighbours. Rows with equal ids are pages
    of their own. Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.xxhash64(url_col, html_col).alias("digest"), F.col(html_col).alias("html"))
    parsed = rows.mapInArrow(_parse, "page_id long, url string, digest long, lines array<string>, marked array<boolean>")
    own = _compare_pages(parsed).select(F.col("page_id").alias("_id"), F.col("digest").alias("_digest"), "own")
    judged = parsed.join(own, F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
    text = "filter(lines, (x, i) -> get(marked, i) OR coalesce(get(own, i), false))"
    return judged.withColumn("text", F.expr(text)).select("page_id", "url", F.array_join(F.when(F.size("text") > 0, F.col("text")).otherwise(F.col("lines")), "\n").alias("text"))
