"""Main text of web pages, by deducing the template that pages of one host share.

A position is the chain of containers (elements that hold blocks, told apart by tag and class)
from the root of a page down to one of them.  Positions that hold the same text on most pages of a
host belong to its template, and so do those on most pages that hold mostly links.  What varies
from page to page fills the template's slots.  Slots of menus, adverts and the like are left out
by their names; the others are the main text.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.storage import attach, small_batches, stored

#: Elements that are never text.
SILENT = "script style noscript template textarea title iframe svg select object".split()
CONTAINERS = set("body main article section div aside nav header footer form ul ol dl table figure details dialog fieldset menu".split())
#: Elements that don't end a block of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
BOILERPLATE_TAGS = set("nav aside footer form dialog menu".split())
MAIN_TAGS = {"article", "main"}
#: Words in a class, id or role that mark what isn't the article.
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer login menu modal nav navbar navigation "
    "newsletter notice pagination popup promo promoted recommended related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Some of these also name parts of a story, so within one they only count for lists of links and short remarks.
AMBIGUOUS_WORDS = set("banner disclaimer notice pagination promoted recommended related reply respond share social sponsor toolbar widget".split())
#: Characters from which on a text with few links is prose, wherever it stands.
PROSE = 200
#: Whatever their names, these are left out with all they hold.
SIDE_TAGS = set("nav aside footer".split())
#: Different stories of a host from which on repeated text is taken for its template.
LEAST_STORIES = 2
_SILENT = "|".join(SILENT)
_PIECE = re.compile(rf"<!--.*?(?:-->|\Z)|<({_SILENT})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Container(NamedTuple):
    name: str
    #: Tells apart containers of equal names on a page.
    serial: int
    #: Hash of the names from the root down to here.
    position: int

    @property
    def tag(self) -> str:
        return self.name.split(" ", 1)[0]


Block = tuple[tuple[Container, ...], float, str]


def pieces(page: str) -> Iterator[tuple[str, str, str]]:
    """The page as (kind, tag, value): text, open or close; what is never text is passed over."""
    at = 0
    for match in _PIECE.finditer(page):
        if match.start() > at:
            yield "text", "", page[at : match.start()]
        at = match.end()
        if match[1]:
            yield "close", match[1].lower(), ""
        elif match[3]:
            names = " ".join(sorted(filter(None, (a or b or c for a, b, c in _NAMES.findall(match[4]))))) if match[4] else ""
            yield ("close" if match[2] else "open"), match[3].lower(), names
    if at < len(page):
        yield "text", "", page[at:]


def blocks(page: str) -> Iterator[Block]:
    """Blocks of text with the containers around them and the share of the text in links."""
    around: list[Container] = []
    opened = 0
    held: list[str] = []
    linked, in_link = 0, False

    def ended() -> Iterator[Block]:
        if text := " ".join("".join(held).split()):
            yield tuple(around), linked / len(text), text
        held.clear()

    for kind, tag, value in pieces(page):
        if kind == "text":
            text = html.unescape(value)
            held.append(text)
            linked += len(text) * in_link
            continue
        if tag in INLINE:
            in_link = kind == "open" if tag == "a" else in_link
            if tag == "br":
                held.append(" ")
            continue
        yield from ended()
        linked, in_link = 0, False
        if tag in CONTAINERS:
            if kind == "open":
                opened += 1
                name = f"{tag} {value}".rstrip()
                around.append(Container(name, opened, zlib.crc32(f">{name}".encode(), around[-1].position if around else 0)))
            else:
                last = next((i for i in reversed(range(len(around))) if around[i].tag == tag), None)
                del around[len(around) if last is None else last :]
    yield from ended()


def is_boilerplate(container: str, prose: bool = False) -> bool:
    """Does the tag, class, id or role say so?  ``prose`` that is part of a story needs a clear name."""
    tag, *names = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", container).lower())
    return tag in BOILERPLATE_TAGS or not (BOILERPLATE_WORDS - AMBIGUOUS_WORDS if prose else BOILERPLATE_WORDS).isdisjoint(names)


def story(found: list[Block]) -> int:
    """Hash of the page's three longest blocks: equal for pages that show one story at several addresses."""
    longest = sorted({text for *_, text in found}, key=lambda text: (-len(text), text))[:3]
    return zlib.crc32("\n".join(longest).encode()) << 31 | min(sum(map(len, longest)), (1 << 31) - 1)


def around_story(found: list[Block]) -> set[Container]:
    """Containers whose names say nothing against their text, as they hold the page's story.

    These are body, main, the longest article, and all that enclose main or that article.  On
    a page with neither, they are those that hold most of its text.
    """
    held: Counter[Container] = Counter()
    outer, total = {}, 0
    for around, _, text in found:
        if SIDE_TAGS.isdisjoint(c.tag for c in around):
            total += len(text)
            for i, c in enumerate(around):
                held[c] += len(text)
                outer[c] = around[: i + 1]
    articles = [c for c in held if c.tag == "article"]
    stories = [c for c in held if c.tag == "main"] + ([max(articles, key=held.__getitem__)] if articles else [])
    spared = {c for story in stories for c in outer[story]} or {c for c in held if 2 * held[c] > total}
    return spared | {c for c in held if c.tag == "body"}


def held_text(found: list[Block]) -> dict[int, tuple[int, int, float, int]]:
    """What each position holds: containers, characters, those in links, and a hash of the text.

    Position 0 is the whole page.
    """
    held: dict[int, list] = {}
    for around, share, text in found:
        data = text.encode() + b"\n"
        for position, serial in ((0, 0), *((c.position, c.serial) for c in around)):
            at = held.setdefault(position, [0, 0, 0.0, 0, None])
            at[0] += serial != at[4]
            at[1] += len(text)
            at[2] += share * len(text)
            at[3], at[4] = zlib.crc32(data, at[3]), serial
    return {position: (n, chars, linked, crc << 31 | min(chars, (1 << 31) - 1)) for position, (n, chars, linked, crc, _) in held.items()}


def main_text(found: list[Block], template: dict[int, tuple[int | None, bool]]) -> str:
    """The text of a page's slots that aren't boilerplate.

    ``template`` has, by position, the hash of the text that repeats there and whether the
    position holds mostly links.  If articles and long prose are most of what is left, short
    text outside of them is left out too.  A page of which only repeated text would be left keeps that.
    """
    spared, held = around_story(found), held_text(found)
    in_story = {c for around, *_ in found for i, c in enumerate(around) if any(outer.tag in MAIN_TAGS for outer in around[:i])}

    def left_out(c: Container) -> bool:
        _, chars, linked, _ = held[c.position]
        prose = c in in_story and chars >= PROSE and 4 * linked < chars
        return c not in spared and (is_boilerplate(c.name, prose) or c.tag not in MAIN_TAGS and template.get(c.position, (None, False))[1])

    def repeats(c: Container) -> bool:
        return template.get(c.position, (None, False))[0] == held.get(c.position, (0, 0, 0, -1))[3]

    kept: list[tuple[bool, bool, str]] = []
    for around, share, text in found:
        if any(map(left_out, around)):
            continue
        article = any(c.tag in MAIN_TAGS for c in around)
        prose = len(text) >= PROSE and 4 * share < 1
        if not article and any(c.tag == "header" for c in around):
            continue
        kept.append((article or prose, any(map(repeats, around)), text))
    kept = [k for k in kept if not k[1]] or kept
    inside = sum(len(text) for article, _, text in kept if article)
    alone = 2 * inside > sum(len(text) for *_, text in kept)
    return "\n".join(text for article, _, text in kept if article or not alone)


def page_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract the main text of every page: id, url, text and n_chars.

    Null and empty pages give an empty text.  Pages without a host share one template.
    """
    small_batches(pages.sparkSession)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("page"))
    rows = rows.withColumn("host", F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit(""))))

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for host, page in zip(*(batch.column(i).to_pylist() for i in range(2))):
                found = list(blocks(page or ""))
                told = story(found)
                out += [(host, told, position, n, chars, int(linked), text if position else told) for position, (n, chars, linked, text) in held_text(found).items()]
            columns = list(zip(*out)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i else pa.string()) for i, c in enumerate(columns)], ["host", "page", "position", "n", "chars", "linked", "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    # Pages with one story count once, or the story would look like the template.
    seen = rows.select("host", "page").mapInArrow(positions, "host string, page long, position long, n long, chars long, linked long, text long").dropDuplicates(["host", "page", "position", "text"])
    texts = stored(seen.groupBy("host", "position", "text").agg(F.count("*").alias("pages"), F.max("n").alias("most"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked")), "texts")
    hosts = texts.where("position = 0").groupBy("host").agg(F.sum("pages").alias("all"))
    held = texts.where("position <> 0").groupBy("host", "position").agg(
        F.sum("pages").alias("pages"), F.max("most").alias("most"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked"), F.max(F.struct("pages", "text")).alias("top"))
    members = held.join(hosts, "host").where("2 * pages > all").select(
        "host", "position", F.when((2 * F.col("top.pages") > F.col("all")) & (F.col("all") >= LEAST_STORIES), F.col("top.text")).alias("text"), F.expr("most = 1 and 2 * linked > chars").alias("links"))
    template = stored(members.where("text is not null or links").groupBy("host").agg(F.collect_list(F.struct("position", "text", "links")).alias("template")), "templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, members in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                texts.append(main_text(list(blocks(page or "")), {m["position"]: (m["text"], m["links"]) for m in members or []}))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], [id_col, url_col, "text", "n_chars"])

    found = attach(rows, template, ["host"], "left").select("id", "url", "page", "template")
    return found.mapInArrow(extract, f"`{id_col}` {kind}, `{url_col}` string, text string, n_chars long")
