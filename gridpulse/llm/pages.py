"""Main text of web pages: markup first, then what the pages of a host share.

A page is cut into blocks of text. Where its markup says what a block is, that
decides: menus, footers, adverts, comments and the like go, the article stays. An
element may be named like a sidebar and yet hold the article; if a page shows no other,
that one counts.
What lies outside any such container is judged by its host. Every passage of a few
tokens is counted over all pages of the host, however many there are, and blocks
that passages of several distinct pages cover are boilerplate; the rest is the text.
Pages that are largely equal, such as a print view, count as one.

A page of which nothing unique is left keeps its blocks. Null and empty pages have
an empty text, and pages without a host are judged together.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.llm.near_duplicates import near_duplicate_groups
from gridpulse.llm.storage import stored
from gridpulse.llm.words import NOT_SPACE, find_words, mix, text_slices, window_hashes

#: Tokens of a passage, and distinct pages that must share it, for it to be boilerplate.
PASSAGE = 8
PAGES = 3
#: Similarity from which pages count as one.
ALIKE = 0.7

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>""")
MARK = re.compile(r"""(class|id|role|hidden|aria-hidden|style|type)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

# Elements by what they hold.
RAW = frozenset("script style noscript template textarea title iframe svg math object".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
AROUND = frozenset("nav footer aside form button select dialog menu head".split())
ARTICLE = frozenset("article main".split())

# Words of class, id and role attributes that tell the purpose of an element.
AROUND_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs footer foot header masthead banner sidebar aside complementary "
    "widget ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent "
    "gdpr notice alert popup modal overlay newsletter subscribe subscription signup login search share sharing social "
    "related recommended comment comments respond reply replies discussion disqus pagination pager toolbar topbar "
    "contentinfo copyright disclaimer dialog alertdialog".split()
)
ARTICLE_NAMES = frozenset("article articlebody main maincontent content post entry story".split())
# Articles of these kinds are teasers, adverts or remarks, not the page's own.
OTHER_ARTICLES = frozenset(
    "comment comments reply related recommended teaser promo promotion ad advert advertisement sponsored sidebar widget".split()
)
NAME = re.compile(r"[a-z]+")
# A class with one of these words tells how a page is set up, not what the element is: has-sidebar, comments-open.
SETTINGS = frozenset("no not has have with without is are open opened closed enabled disabled on off active inactive".split())

#: Text that goes, text by a name only, text of unknown purpose, the article, and an article within the second.
DROPPED, NAMED, OPEN, KEPT, BURIED = range(5)


class Element(NamedTuple):
    """An open element and the zone of the text in it."""

    name: str
    zone: int


def purpose(marks: dict[str, str]) -> set[str]:
    """Words of an element's class, id and role that say what it is."""
    found: set[str] = set()
    for key in ("class", "id", "role"):
        for name in marks.get(key, "").split():
            words = set(NAME.findall(name))
            if not words & SETTINGS:
                found |= words
    return found


def zone_of(name: str, attributes: str, outer: int) -> int:
    """Zone of an element inside another: what is dropped stays so, unless it was for a name and an article follows."""
    if outer == DROPPED or name in AROUND:
        return DROPPED
    marks = {key.lower(): value.strip("\"'").lower() for key, value in MARK.findall(attributes)} if attributes else {}
    if "hidden" in marks or marks.get("aria-hidden") == "true" or "display:none" in marks.get("style", "").replace(" ", ""):
        return DROPPED
    words = purpose(marks)
    article = BURIED if outer in (NAMED, BURIED) else KEPT
    if name in ARTICLE:
        return NAMED if words & OTHER_ARTICLES else article
    if outer == NAMED:
        return NAMED
    if name == "header":
        return outer if outer in (KEPT, BURIED) else DROPPED
    if words & AROUND_NAMES and name not in ("html", "body"):
        return NAMED
    return article if words & ARTICLE_NAMES and name in ("div", "section", "td") else outer


def blocks(page: str) -> list[tuple[int, str]]:
    """Zone and text of each block, in page order, white space folded."""
    out: list[tuple[int, str]] = []
    stack = [Element("", OPEN)]
    parts: list[str] = []

    def end_block() -> None:
        if text := " ".join("".join(parts).split()):
            out.append((stack[-1].zone, text))
        parts.clear()

    at = 0
    while at < len(page):
        begin = page.find("<", at)
        if begin < 0:
            begin = len(page)
        if begin > at and stack[-1].zone >= OPEN:
            parts.append(html.unescape(page[at:begin]))
        if begin == len(page):
            break
        if page.startswith("<!--", begin):
            close = page.find("-->", begin + 4)
            at = close + 3 if close >= 0 else len(page)
            continue
        tag = TAG.match(page, begin)
        if not tag:
            if page[begin + 1 : begin + 2].isalpha():
                break  # a tag that the end of the page cuts off
            parts.append("<")
            at = begin + 1
            continue
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        closing, attributes = tag[1] or tag[4], tag[3] or tag[6] or ""
        if name == "br":
            parts.append(" ")
        elif name not in INLINE:
            end_block()
        if name in RAW:
            if not closing and not attributes.endswith("/"):
                close = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(page, at)
                at = close.end() if close else len(page)
        elif closing:
            if any(x.name == name for x in stack[1:]):
                while stack.pop().name != name:
                    pass
        elif name not in VOID and (name not in INLINE or attributes):
            if name in ("p", "li", "td", "tr", "dd", "dt", "option") and stack[-1].name == name:
                stack.pop()
            zone = zone_of(name, attributes, stack[-1].zone)
            if name in INLINE and zone != stack[-1].zone:
                end_block()
            stack.append(Element(name, zone))
    end_block()
    return out


def tokens_of(blocks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every token of a page, and the block that it is in."""
    hashes, of_block = [], []
    for at, _, data, offsets in text_slices(pa.array(blocks, pa.large_string())):
        words = find_words(data, offsets, NOT_SPACE)
        hashes.append(words.hashes)
        of_block.append(at + np.repeat(np.arange(len(offsets) - 1), np.diff(words.first)))
    return np.concatenate(hashes), np.concatenate(of_block)


def passages_of(host: str, tokens: np.ndarray) -> np.ndarray:
    """Hash of host and passage from each token on."""
    own = np.uint64(xxhash.xxh64_intdigest(host.encode()))
    return mix(window_hashes(tokens, PASSAGE) ^ own).view(np.int64)


def unique_blocks(host: str, blocks: list[str], repeated: list[int]) -> list[str]:
    """Blocks of a page that repeated passages do not mostly cover, or all if there are none."""
    tokens, block = tokens_of(blocks)
    start = np.flatnonzero(np.isin(passages_of(host, tokens), np.array(repeated, np.int64)))
    edge = np.zeros(len(tokens) + 1, np.int64)
    edge[start] += 1
    edge[start + PASSAGE] -= 1
    covered = np.cumsum(edge[:-1]) > 0
    good = np.bincount(block, covered, len(blocks)) * 2 < np.bincount(block, minlength=len(blocks))
    return [text for text, keep in zip(blocks, good, strict=True) if keep] or blocks


@F.arrow_udf(returnType=T.ArrayType(T.LongType()))
def passages(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Distinct passages of each page."""
    for hosts, pages in columns:
        read = zip(hosts.to_pylist(), pages.to_pylist(), strict=True)
        yield pa.array([np.unique(passages_of(host, tokens_of(own)[0])) for host, own in read], pa.list_(pa.int64()))


@F.arrow_udf(returnType=T.StringType())
def unique_text(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Text of each page without the blocks that its repeated passages cover."""
    for rows in columns:
        read = zip(*(column.to_pylist() for column in rows), strict=True)
        yield pa.array([" ".join(unique_blocks(host, own, repeated or [])) for host, own, repeated in read], pa.string())


@F.arrow_udf(returnType=T.StructType().add("text", "string").add("open", T.ArrayType(T.StringType())))
def read_markup(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The article's text, or the open blocks of a page whose markup shows no article."""
    kind = pa.struct([("text", pa.string()), ("open", pa.list_(pa.string()))])
    for documents in columns:
        out = []
        for page in documents:
            found = blocks(page.as_py() or "")
            article = [text for zone, text in found if zone == KEPT] or [text for zone, text in found if zone == BURIED]
            rest = [] if article else [text for zone, text in found if zone == OPEN]
            out.append({"text": " ".join(article), "open": rest})
        yield pa.array(out, kind)


def judged_by_host(pages: DataFrame) -> DataFrame:
    """Give pages without an article their text. pages: id, host, open and others."""
    found = pages.select("id", F.explode(passages.asNondeterministic()("host", "open")).alias("passage"))
    groups = near_duplicate_groups(pages.select(F.col("id").alias("doc_id"), F.concat_ws(" ", "open").alias("text")), ALIKE)
    groups = stored(groups.select(F.col("doc_id").alias("id"), "component_id"))
    distinct = found.join(groups, "id").select("passage", "component_id").distinct()
    count = distinct.groupBy("passage").agg(F.count("*").alias("pages"))
    repeated = stored(count.where(F.col("pages") >= PAGES).select("passage"))
    own = found.join(repeated, "passage").groupBy("id").agg(F.collect_list("passage").alias("repeated"))
    text = unique_text.asNondeterministic()("host", "open", "repeated")
    return pages.join(own, "id", "left").withColumn("text", text)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every page. pages: page_id, url, html."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    read = pages.select("page_id", "url", host.alias("host"), read_markup.asNondeterministic()("html").alias("r"))
    read = stored(read.select("page_id", "url", "host", "r.*", F.monotonically_increasing_id().alias("id")))
    names = ["page_id", "url", "text"]
    done, rest = read.where(F.size("open") == 0).select(*names), read.where(F.size("open") > 0)
    return done if rest.isEmpty() else done.unionByName(judged_by_host(rest).select(*names))


def page_texts(spark, tables: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_text(spark.read.parquet(f"{tables}/pages.parquet")).withColumn("n_chars", F.length("text").cast("bigint"))
