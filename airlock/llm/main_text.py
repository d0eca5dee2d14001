"""The main text of web pages.

The containers around each text of a page say whether it belongs to the
article.  Texts that most pages of a host have in the same place are its
template and are left out.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlock.llm.tables import table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select|button)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
#: Elements that hold others and so say where a text stands.
CONTAINERS = frozenset(
    "html body main article section div nav header footer aside form ul ol dl table figure menu dialog fieldset details".split()
)
#: Elements that run on within a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
ASIDE_TAGS = frozenset("nav footer aside form menu dialog fieldset".split())
ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer discussion disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices notification outbrain "
    "pagination popup promo promotion recommended related replies reply respond share sharing sidebar social sponsor sponsored "
    "subscribe subscription taboola toolbar widget".split()
)
MAIN_TAGS = frozenset(["article", "main"])
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: On so many different pages a text stands at least to be part of a host's template.
LEAST_PAGES = 5
#: The pages of a host meet its template in so many parts, so that a large host is spread.
HOST_PARTS = 64


def _container(tag: str, attributes: str) -> str:
    """The tag, marked ``!`` if its names say it is no part of an article."""
    names = {w.lower() for found in NAMED.findall(attributes) for w in WORDS.findall(" ".join(found))}
    return f"{tag}!" if tag not in ("html", "body", "article", "main") and names & ASIDE_NAMES else tag


def parts(page: str | None) -> list[tuple[str, str]]:
    """A page's texts, each with the containers around it.  Inline tags don't interrupt a text."""
    texts: list[tuple[str, str]] = []
    around: list[str] = []
    held: list[str] = []

    def end_text() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            texts.append(("/".join(around), text))

    page, at = page or "", 0
    for token in TOKEN.finditer(page):
        held.append(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "br":
            held.append(" ")
        if not tag or tag in INLINE:
            continue
        end_text()
        if tag not in CONTAINERS:
            continue
        if not token["close"]:
            around.append(_container(tag, token["attributes"]))
        else:
            depth = next((k for k in reversed(range(len(around))) if around[k].rstrip("!") == tag), None)
            if depth is not None:
                del around[depth:]
    held.append(page[at:])
    end_text()
    return texts


def article_slots(places: set[str]) -> set[str]:
    """The slots that hold the article: those in an article or main element if the page has any, but none set apart."""

    def apart(place: str) -> bool:
        names = place.split("/")
        inside = False
        for name in names:
            inside |= name in MAIN_TAGS
            if name[-1:] == "!" or name in ASIDE_TAGS or (name == "header" and not inside):
                return True
        return False

    kept = {place for place in places if not apart(place)}
    for tag in ("article", "main"):
        if inner := {place for place in kept if tag in place.split("/")}:
            return inner
    return kept


def article(page: str | None) -> list[tuple[str, str]]:
    """The texts in a page's article slots, each with the containers around it."""
    texts = parts(page)
    kept = article_slots({place for place, _ in texts})
    return [(place, text) for place, text in texts if place in kept]


def _number(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def fixed_texts(pages: DataFrame) -> DataFrame:
    """One row per ``host`` with a template: the numbers of its ``fixed`` texts.

    These stand in the same place on more than half of the host's pages, and
    on ``LEAST_PAGES`` at least.  Pages with the same article count once.
    """

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article(page.as_py()) for page in batch.column(1)]
            whole = pa.array([_number(*(text for _, text in found)) for found in texts], pa.int64())
            each = pa.array([sorted({_number(*one) for one in found}) for found in texts], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), whole, each], ["host", "article", "texts"])

    distinct = (
        pages.where("host <> ''").select("host", "html").mapInArrow(numbered, "host string, article long, texts array<long>")
        .groupBy("host", "article").agg(F.first("texts").alias("texts"))
    )
    # The number of pages is counted as a text that each of them has.
    counted = distinct.select("host", F.explode(F.concat(F.array(F.lit(None).cast("long")), "texts")).alias("text")).groupBy("host", "text").count()
    of_host = counted.where("text is null").select("host", F.col("count").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    return (
        counted.where(F.col("text").isNotNull() & (F.col("count") >= LEAST_PAGES)).join(of_host, "host")
        .where(2 * F.col("count") > F.col("pages")).groupBy("host").agg(F.collect_list("text").alias("fixed"))
    )


def main_text(pages: DataFrame, id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """The article of each page: its blocks in page order, joined by one space.

    Left out are menus, page headers, footers, sidebars, notices, adverts,
    forms, scripts, styles, comments of readers, and texts that most pages of a
    host have in the same place.  Returns the id, ``url``
    and ``text``, which is empty for null, empty or textless pages.  Pages
    without a host in their address have no template.  Repeated rows
    are returned as often as given.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[^/?#]*//([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.col(page).alias("html"), host.alias("host"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for content, fixed in zip(batch.column(2), batch.column(3), strict=True):
                fixed = set(fixed.as_py() or ())
                found.append(" ".join(text for place, text in article(content.as_py()) if not fixed or _number(place, text) not in fixed))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.string())], ["id", "url", "text"])

    fixed = fixed_texts(rows).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    id_type = rows.schema["id"].dataType.simpleString()
    return (
        rows.withColumn("part", F.pmod(F.xxhash64("url", "html"), F.lit(HOST_PARTS)).cast("int"))
        .join(fixed, ["host", "part"], "left").select("id", "url", "html", "fixed")
        .mapInArrow(extracted, f"id {id_type}, url string, text string").withColumnRenamed("id", id)
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
