"""Main text of web pages, found by the template that the pages of a site share.

Pages of one host are written by one template. Its tokens are the structural elements of a page (a
container such as ``article`` or ``div class="post"``, by its path from the root) and blocks of text.

* Text that recurs on most pages of a host belongs to the template, whatever its container is called, unless it
  stands among an article's own text.
* Class names that stand on few pages of a host say something about the page, so paths leave them out.
* Elements that occur equally often on each page have equal occurrence vectors and form an equivalence
  class. Classes whose elements stand once on each of their pages are valid. They nest: the class of
  all pages is the skeleton, and those of fewer pages, such as one kind of article, lie within it.

The slot of a class is its deepest element that holds most of the text of its pages. A page's text is
taken from the innermost slot it has, without template text and without parts that are marked as
navigation, notices, adverts or the like.

Occurrence vectors are compared by a hash over pages, and text is summed, so a host's pages are
reduced before they are shuffled and never meet in one task. What is left of a host are a few paths,
names and hashes of texts.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.llm.tables import read_corpus
from switchboard.session import stage

# Markup: comments, elements whose content is no text, and tags. A tag that isn't closed before the next one is text.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"""
                    r"""|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
CONTAINERS = {"html", "body", "main", "article", "section", "div", "nav", "aside", "header", "footer", "form", "table", "ul", "ol", "dl"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "pre", "blockquote", "figure",
                       "figcaption", "hr", "address", "head"}
ASIDE_TAGS = {"nav", "aside", "footer", "form", "head", "button"}
NEVER_ASIDE = {"html", "body", "main", "article"}
# Class names, ids and roles that mark parts beside the article.
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies",
               "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share",
               "sidebar", "social", "sponsored", "subscribe", "widget"}
MOST = 0.8           # share of the text that a part must hold to be a slot
TEMPLATE_PAGES = 5   # pages a host must have before text that recurs on more than half of them is its template's
LEAST_SHARE = 10     # names and classes count if they stand on at least one in so many pages of a host


class Page:
    """The containers of a page and its blocks of text, both in order. Container 0 is the page itself."""

    def __init__(self, page: str):
        self.parent, self.tag, self.names = [0], [""], [[]]
        self.blocks: list[tuple[int, str]] = []
        stack, pieces, at = [0], [], 0
        for m in MARKUP.finditer(page):
            pieces.append(page[at:m.start()])
            at = m.end()
            tag = (m[3] or "").lower()
            if tag == "br":
                pieces.append(" ")
            if tag not in BLOCKS:
                continue
            self._close(stack[-1], pieces)
            if tag not in CONTAINERS and tag != "head":
                continue
            if m[2]:
                for k in range(len(stack) - 1, 0, -1):
                    if self.tag[stack[k]] == tag:
                        del stack[k:]
                        break
            elif not m[4].endswith("/"):
                self.parent.append(stack[-1])
                self.tag.append(tag)
                self.names.append(" ".join(next(filter(None, n), "") for n in NAMES.findall(m[4])).split())
                stack.append(len(self.tag) - 1)
        pieces.append(page[at:])
        self._close(stack[-1], pieces)

    def _close(self, container: int, pieces: list[str]) -> None:
        if text := " ".join(html.unescape("".join(pieces)).split()):
            self.blocks.append((container, text))
        pieces.clear()

    def sizes(self, blocks: list[tuple[int, str]]) -> list[int]:
        """Characters of ``blocks`` within each container."""
        size = [0] * len(self.tag)
        for i, text in blocks:
            size[i] += len(text)
        for i in range(len(size) - 1, 0, -1):
            size[self.parent[i]] += size[i]
        return size

    def article_blocks(self) -> list[tuple[int, str]]:
        """Blocks outside the containers that are marked as being beside the article.

        A name or a form around most of the page's text marks nothing.
        """
        size, aside, in_article = self.sizes(self.blocks), [False], [False]
        for i in range(1, len(self.tag)):
            tag, above = self.tag[i], self.parent[i]
            marked = (tag in ASIDE_TAGS or tag == "header" and not in_article[above]
                      or any(n.lower() in ASIDE_NAMES for n in self.names[i]))
            if tag in NEVER_ASIDE or tag not in ("head", "nav", "footer") and size[i] >= MOST * size[0]:
                marked = False
            aside.append(aside[above] or marked)
            in_article.append(in_article[above] or tag == "article")
        return [(i, text) for i, text in self.blocks if not aside[i]]

    def paths(self, names: set[int]) -> list[str]:
        """The path of each container, with those of its names that are in ``names``."""
        out = [""]
        for i in range(1, len(self.tag)):
            own = [] if self.tag[i] in ("html", "body") else [n for n in self.names[i] if digest(n) in names]
            out.append(f"{out[self.parent[i]]}/{self.tag[i]}" + "".join(f".{n}" for n in own))
        return out


def digest(text: str) -> int:
    """A 64-bit hash that is the same in every process."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _with_hosts(rows: DataFrame, hosts: DataFrame, large: DataFrame) -> DataFrame:
    """``rows`` with the columns of their host in ``hosts``.

    Rows of ``large`` hosts get them where they lie, from a broadcast, so no task receives all rows
    of a large host. Only rows of smaller hosts are shuffled.
    """
    there = rows.join(F.broadcast(large.select("host").join(hosts, "host", "left")), "host")
    others = rows.join(F.broadcast(large.select("host")), "host", "left_anti").join(hosts, "host", "left")
    return there.unionByName(others)


def template_tokens(pages: DataFrame, sizes: DataFrame, large: DataFrame) -> DataFrame:
    """``host, names, texts``: hashes of the names and of the blocks of text that belong to each host's template."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, bool, int], int] = defaultdict(int)
            for host, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                page = Page(text or "")
                for name in {n for own in page.names for n in own}:
                    seen[host, True, digest(name)] += 1
                for block in {t for _, t in page.blocks}:
                    seen[host, False, digest(block)] += 1
            yield _batch([(*k, n) for k, n in seen.items()], ["host", "named", "token", "pages"],
                         [pa.string(), pa.bool_(), pa.int64(), pa.int64()])

    tokens = (pages.select("host", "html").mapInArrow(describe, "host string, named boolean, token long, pages long")
              .groupBy("host", "named", "token").agg(F.sum("pages").alias("pages")).where(f"named OR pages > {TEMPLATE_PAGES // 2}"))
    return (_with_hosts(tokens, sizes, large)
            .where(f"IF(named, pages * {LEAST_SHARE} >= n, n >= {TEMPLATE_PAGES} AND pages * 2 > n)")
            .groupBy("host").agg(F.collect_list(F.expr("IF(named, token, NULL)")).alias("names"),
                                 F.collect_list(F.expr("IF(named, NULL, token)")).alias("texts")))


def main_slots(pages: DataFrame) -> DataFrame:
    """``host, slots``: paths of the main slots in the template of each host. ``pages`` has ``id, host, html, names, texts``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Per host and path: a hash of the occurrence vector so far, pages, occurrences, characters of text in it and on its pages.
            seen: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0, 0, 0, 0])
            known: dict[str, tuple[set[int], set[int]]] = {}
            for i, (key, host, text) in enumerate(zip(*(c.to_pylist() for c in batch.columns[:3]), strict=True)):
                if host not in known:
                    known[host] = set(batch.column(3)[i].as_py() or ()), set(batch.column(4)[i].as_py() or ())
                names, texts = known[host]
                page = Page(text or "")
                own = page.sizes([b for b in page.article_blocks() if digest(b[1]) not in texts])
                count, size = defaultdict(int), defaultdict(int)
                for path, n in zip(page.paths(names), own, strict=True):
                    count[path] += 1
                    size[path] += n
                for path, n in count.items():
                    row = seen[host, path]
                    row[0] ^= hash((key, n)) & 0x7FFFFFFFFFFFFFFF
                    for k, more in enumerate((1, n, size[path], own[0]), 1):
                        row[k] += more
            yield _batch([(*k, *v) for k, v in seen.items()], ["host", "path", "vector", "pages", "occurrences", "size", "whole"],
                         [pa.string(), pa.string(), *[pa.int64()] * 5])

    sums = ("pages", "occurrences", "size", "whole")
    tokens = (pages.select("id", "host", "html", "names", "texts")
              .mapInArrow(describe, "host string, path string, vector long, " + ", ".join(f"{c} long" for c in sums))
              .groupBy("host", "path").agg(F.bit_xor("vector").alias("vector"), *(F.sum(c).alias(c) for c in sums)))
    # Read twice below; without this, all pages would be parsed twice.
    fit = stage(tokens.where(f"pages = occurrences AND size > 0 AND size >= {MOST} * whole"), "page-slots")
    # The page itself has the empty path, so the most pages of any path are all pages with text of their own.
    return (fit.join(fit.groupBy("host").agg(F.max("pages").alias("n")), "host").where(f"pages * {LEAST_SHARE} >= n")
            .groupBy("host", "vector").agg(F.max(F.struct(F.expr("size(split(path, '/'))").alias("depth"), "path")).alias("best"))
            .groupBy("host").agg(F.collect_set("best.path").alias("slots")))


def text_in(text: str, slots: set[str], names: set[int], texts: set[int]) -> str:
    """The article of a page: its blocks within the innermost of ``slots`` that it has, without notices of the template.

    A notice is a container that holds nothing but the template's ``texts``. Headings and the like that articles of a
    host share stand beside text of their own, or right in the slot, and stay. If nothing is left, the template's texts
    count too, and then what lies outside the slot.
    """
    page = Page(text)
    blocks = page.article_blocks()
    paths = page.paths(names)
    slot = max((p for p in paths if p in slots), key=lambda p: p.count("/"), default="")
    own = page.sizes([(i, t) for i, t in blocks if digest(t) not in texts])
    inside = [(i, t) for i, t in blocks if f"{paths[i]}/".startswith(f"{slot}/")]
    for some in (inside, blocks):
        if kept := [t for i, t in some if own[i] or slot and paths[i] == slot] or [t for _, t in some]:
            return "\n\n".join(kept)
    return ""


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html", largest: int = 1000) -> DataFrame:
    """``page_id, url, text``: the main text of every page, its blocks joined by an empty line.

    A null or empty page has an empty text. Pages without an address share one template. Pages of
    the ``largest`` hosts are not shuffled; the result doesn't depend on it.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?i)^[a-z][a-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.col(key).cast("long").alias("id"), F.col(url).alias("url"), host.alias("host"), F.col(page).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[str, list[set]] = {}
            texts = []
            for i, (host, p) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3), strict=True)):
                if host not in known:
                    known[host] = [set(batch.column(k)[i].as_py() or ()) for k in (4, 5, 6)]
                texts.append(text_in(p.as_py() or "", *known[host]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    sizes = stage(rows.groupBy("host").agg(F.count(F.lit(1)).alias("n")), "hosts")
    large = stage(sizes.orderBy(F.desc("n"), "host").limit(largest).select("host"), "large-hosts")
    tokens = stage(template_tokens(rows, sizes, large), "template-tokens")
    slots = main_slots(_with_hosts(rows, tokens, large))
    templates = stage(tokens.join(slots, "host", "full"), "templates")
    return (_with_hosts(rows, templates, large).select("id", "url", "host", "html", "slots", "names", "texts")
            .mapInArrow(extract, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return main_text(read_corpus(spark, folder, "pages", "page_id", "url", "html")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
