"""The main text of web pages, by rules on blocks in two passes.

A page is cut into blocks at its block-level tags. The first pass decides blocks by what the markup says
about them (menus, adverts, forms and the like go; the rest of an article stays) and, where it says
nothing, by their length, their share of link text and their density of function words. Short blocks
that stay ambiguous take, in the second pass, the label of the nearest decided blocks around them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import text_slices

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |(?!<svg\b[^>]*/>)<(script|style|title|textarea|noscript|template|iframe|svg|select|button)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:[^>=]|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>
    |<[a-z!?/][^>]*(?:>|\Z)""",
    re.S | re.I | re.X,
)
NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup svg time tt u var wbr".split())
#: Elements that never hold main text, and words in class, id or role that say so.
ASIDE_TAGS = frozenset("nav footer aside form menu dialog".split())
ASIDE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies dialog disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related respond
    search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
#: Those that also occur in names of ordinary content, as in ad-hoc or share-prices: all other parts of such a
#: name must then speak of an aside or of layout.
DOUBTFUL_WORDS = frozenset("ad ads alert menu notice promo related respond search share social".split())
LAYOUT_WORDS = frozenset("area bar block bottom box button buttons container group inner item items left links list main outer panel right section slot top unit wrap wrapper".split())
#: Common function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    """a and are as at be by for from in is it of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich sie und von zu
    au ce dans du elle en est et il la le les pas pour que qui sur un une
    al como con de del el es las lo los no para por se su y""".split()
)
SHORT, LONG = 70, 200
GOOD, BAD, OPEN = 1, 0, None


class Block(NamedTuple):
    text: str
    label: int | None


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE_TAGS or (tag == "header" and not in_article):
        return True
    names = " ".join(NAMED.findall(attributes)) if attributes else ""
    return bool(names) and tag not in ("html", "body", "article", "main") and any(map(_names_aside, re.findall(r"[a-z][\w-]*", names.lower())))


def _names_aside(name: str) -> bool:
    parts = set(re.findall("[a-z]+", name))
    return bool(parts & ASIDE_WORDS) and (not parts & ASIDE_WORDS <= DOUBTFUL_WORDS or parts <= ASIDE_WORDS | LAYOUT_WORDS)


def _judge(text: str, linked: int, in_article: bool) -> int | None:
    """The first pass for a block that isn't in an aside."""
    if in_article:
        return GOOD
    if linked > 0.3 * len(text):
        return BAD
    if len(text) < SHORT:
        return OPEN
    words = text.lower().split()
    density = sum(word.strip(".,;:!?\"'()") in FUNCTION_WORDS for word in words) / len(words)
    return GOOD if density >= 0.3 or (density >= 0.15 and len(text) >= LONG) else BAD


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, with their labels after the first pass."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked = articles = depth = 0
    aside = ""  # the tag of the outermost aside around this place, if any
    in_link = False

    def close() -> None:
        nonlocal linked
        if text := " ".join(unescape("".join(parts)).split()):
            blocks.append(Block(text, BAD if aside else _judge(text, linked, articles > 0)))
        parts.clear()
        linked = 0

    at = 0
    for token in TOKEN.finditer(html):
        if token.start() > at:
            parts.append(html[at : token.start()])
            linked += in_link * (token.start() - at)
        at = token.end()
        raw, end, tag, attributes = token.groups()
        if raw or not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            in_link = tag == "a" and not end or in_link and tag != "a"
            continue
        if tag == "br":
            parts.append(" ")
            continue
        close()
        in_link = False
        if tag in ("article", "main"):
            articles = max(0, articles + (-1 if end else 1))
            aside = "" if not end and articles == 1 else aside  # an aside left open ends here
        if aside:
            depth += (tag == aside) * (-1 if end else 1)
            aside = aside if depth else ""
        elif not end and not attributes.endswith("/") and _is_aside(tag, attributes, articles > 0):
            aside, depth = tag, 1
    parts.append(html[at:])
    close()
    return blocks


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks joined by single spaces; empty if there is none.

    A short block is kept if the nearest decided blocks before and after it are, or if only one of them
    is and it is nearer; at equal distance it goes with the one after it, as a heading does.
    """
    blocks = page_blocks(html or "")
    before, after = ([(BAD, len(blocks))] * len(blocks) for _ in range(2))
    for near, order in ((before, range(len(blocks))), (after, range(len(blocks) - 1, -1, -1))):
        label, distance = BAD, len(blocks)
        for i in order:
            label, distance = (label, distance + 1) if blocks[i].label is OPEN else (blocks[i].label, 0)
            near[i] = (label, distance)

    def kept(i: int) -> bool:
        (left, far_left), (right, far_right) = before[i], after[i]
        return bool(left and right or left and far_left < far_right or right and far_right <= far_left)

    return " ".join(block.text for i, block in enumerate(blocks) if kept(i))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``, from its whole ``html``.

    A null or empty page has an empty text. Repeated rows stay.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html"):
                texts = [main_text(html) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    chosen = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return chosen.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every row of the table ``pages``."""
    return extract_pages(spark.read.parquet(f"{base}/pages.parquet"))
