"""Main text of web pages by site style trees.

A page is cut into blocks of text, each with its place: the elements around it with
their classes. Pages of one host are merged into a tree of such places. A place that
says the same on most pages has low entropy and is part of the site, not of the
article, also inside the main element. Such branches are removed from each page. Names
tell only where to look first: in the main element, then outside of menus, adverts and
comments, then anywhere. Hosts with few pages are judged by what holds for such places
on all hosts.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import own_columns, prepare_workers, small_side, stored

# Comments, elements whose content is not text, and tags; quoted attribute values may hold ">".
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|\]\]>|<[!?][^>]*>?"
    r"|<(script|style|title|textarea|noscript|template|svg|math|iframe|object|select|button)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that do not break a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark output q ruby rt rp "
             "s samp small span strike strong sub sup time tt u var wbr".split())
# Elements without an end; a line break is white space within its block.
EMPTY = set("area base br col embed hr img input link meta param source track".split())
# What a new block ends by itself, and the elements where that stops.
SELF_CLOSING = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
                "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
CLOSES_PARAGRAPH = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                       "header hr main nav ol p pre section table ul".split())
MAIN = {"article", "main"}
# Elements that cannot hold a page's article; one that is still open when it starts was not closed.
AROUND = {"nav", "header", "footer", "ul", "ol", "form", "head"}
NOISE_ELEMENTS = {"nav", "footer", "aside", "form", "fieldset", "dialog", "menu", "head"}
NOISE_NAMES = set("ad ads advert advertisement adverts advertising banner sponsor sponsored promo promotion nav navbar navigation menu "
                  "menubar breadcrumb breadcrumbs sidebar aside footer header masthead cookie cookies consent gdpr notice notices alert "
                  "popup modal overlay newsletter subscribe subscription signup login search form comment comments respond replies "
                  "disqus discussion share sharing social related recommended recommendations complementary contentinfo".split())


def page_blocks(page: str | None) -> list[tuple[str, bool, bool, str]]:
    """(place, in the main element, named as noise, text) of each block of a page, in order."""
    blocks: list[tuple[str, bool, bool, str]] = []
    stack: list[tuple[str, str, bool]] = []
    text: list[str] = []

    def end_block() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            names = [name for name, _, _ in stack]
            # What stands around the article says nothing about it; an article inside an article is a comment.
            main = next((names.index(name) for name in ("article", "main") if name in names), None)
            noise = any(noise for _, _, noise in stack[main or 0:])
            blocks.append(("/".join(label for name, label, _ in stack if name not in INLINE), main is not None, noise, line))

    at = 0
    page = page or ""
    for match in MARKUP.finditer(page):
        text.append(page[at:match.start()])
        at = match.end()
        name = (match[3] or "").lower()
        if not name:
            continue
        if name in EMPTY:
            if name == "hr":
                end_block()
            else:
                text.append(" " if name == "br" else "")
            continue
        if name not in INLINE:
            end_block()
        if match[2]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
                if name in INLINE and stack[k][0] not in INLINE:
                    break
            continue
        if name in MAIN:
            while stack and stack[-1][0] in AROUND | {"li", "p", "a"}:
                stack.pop()
        closes = SELF_CLOSING.get(name, set()) | ({"p"} if name in CLOSES_PARAGRAPH else set())
        for k in range(len(stack) - 1, -1, -1) if closes else ():
            if stack[k][0] in closes:
                del stack[k:]
                break
            if stack[k][0] not in INLINE:
                break
        names = sorted({word for found in NAMES.findall(match[4] or "") for word in "".join(found).lower().split()}) if match[4] else []
        words = {part for word in names for part in re.split(r"[^a-z]+", word)}
        in_main = any(element in MAIN for element, _, _ in stack)
        noise = name in NOISE_ELEMENTS or name == "header" and not in_main or bool(words & NOISE_NAMES) and name not in ("html", "body") and name not in MAIN
        # Numbers in names tell pages apart, not places.
        stack.append((name, ".".join([name, *(re.sub(r"\d+", "0", word) for word in names)]), noise))
    text.append(page[at:])
    end_block()
    return blocks


BLOCKS = "array<struct<place:string,main:boolean,noise:boolean,text:string>>"


def read_blocks(pages: DataFrame) -> DataFrame:
    """(page_id, url, host, blocks) for every row of ``pages``."""
    prepare_workers(pages.sparkSession)
    block = pa.struct([("place", pa.string()), ("main", pa.bool_()), ("noise", pa.bool_()), ("text", pa.string())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("place", "main", "noise", "text"), b)) for b in page_blocks(page)] for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], batch["host"], pa.array(found, pa.list_(block))],
                                             ["page_id", "url", "host", "blocks"])

    host = F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1))
    texts = own_columns(pages, ["page_id", "url", "html"]).select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(host, F.lit("")).alias("host"), F.col("html").cast("string"))
    return texts.mapInArrow(parse, f"page_id long, url string, host string, blocks {BLOCKS}")


def place_importance(blocks: DataFrame, min_pages: int) -> DataFrame:
    """(host, place, importance) from (host, story, place, text) rows: the merged tree of each host.

    Importance is the entropy of the place's texts, 0 where all pages say the same and 1
    where all differ. Pages with the same ``story`` count as one, since sites show an article
    under many addresses. Places seen fewer than ``min_pages`` times on a host have the mean
    entropy of that place on all hosts.
    """
    once = blocks.select("host", "story", "place", F.xxhash64("text").alias("text")).distinct()
    texts = once.groupBy("host", "place", "text").agg(F.count("*").alias("n"))
    sums = texts.groupBy("host", "place").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.log("n")).alias("nlogn"))
    own = sums.withColumn("entropy", F.when(F.col("n") > 1, 1 - F.col("nlogn") / (F.col("n") * F.log("n"))).otherwise(1.0))
    overall = own.where(F.col("n") >= min_pages).groupBy("place").agg(F.avg("entropy").alias("usual"))
    entropy = F.when(F.col("n") >= min_pages, F.col("entropy")).otherwise(F.coalesce("usual", F.lit(1.0)))
    return own.join(overall, "place", "left").select("host", "place", entropy.alias("importance"))


def extract_main_text(pages: DataFrame, min_importance: float = 0.3, min_pages: int = 8) -> DataFrame:
    """(page_id, url, text) for every row of ``pages``: the article's blocks, one a line.

    The article is what the main element holds besides noise; on pages without one, all but
    noise; and where names call everything noise, the whole page. Branches of the host's tree
    below ``min_importance`` are removed from it. Null, empty and wordless pages have an empty
    text. Repeated rows each keep their row. Pages without a host form one. ``pages`` may hold
    any other columns; an empty table gives an empty result.
    """
    article = F.filter("blocks", lambda b: b["main"] & ~b["noise"])
    unnamed = F.filter("blocks", lambda b: ~b["noise"])
    likely = F.when(F.size(article) > 0, article).when(F.size(unnamed) > 0, unnamed).otherwise(F.col("blocks"))
    parsed = stored(read_blocks(pages).select("page_id", "url", "host", likely.alias("blocks")), "page-blocks")
    blocks = parsed.select("host", F.xxhash64(F.transform("blocks", lambda b: b["text"])).alias("story"), F.inline("blocks"))
    removed = (place_importance(blocks, min_pages).where(F.col("importance") < min_importance)
               .groupBy("host").agg(F.collect_set("place").alias("removed")))
    left = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("removed", b["place"]), F.lit(False)))
    return (parsed.join(small_side(stored(removed, "page-blocks")), "host", "left")
            .select("page_id", "url", F.array_join(F.transform(left, lambda b: b["text"]), "\n").alias("text")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
