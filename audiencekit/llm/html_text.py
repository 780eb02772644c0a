"""Main text of web pages by deducing the template of each host.

Pages of one host share a template. Its tokens are page regions (paths of
container elements with their classes). Regions whose number of occurrences agrees
on every page of the host form an equivalence class; classes found on enough pages,
each region inside another of the template, nest into the host's template.
Texts are tokens too: one that stands in a region on every page as often as the region opens is in the
region's class, so it is template, and the slot is what the region holds between such texts. A slot is boilerplate if its element
says so (navigation, footer, advert, comments and the like), if nearly all its text
is links, or if it says the same on nearly every page; the text of all other slots
is the page's.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.storage import stored
from audiencekit.llm.url_filter import url_host

#: A comment, a declaration or a tag. Each ends with the page if nothing else ends it, so nothing is scanned twice.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)""",
    re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[a-z]+")

SILENT = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "textarea", "select", "button", "object"}
CONTAINERS = {
    "html", "head", "body", "nav", "header", "footer", "aside", "article", "main", "section", "div", "form", "dialog",
    "ul", "ol", "table", "figure", "menu", "details", "fieldset",
}
BREAKS = CONTAINERS | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "br", "hr", "tr", "td", "th", "dl", "dt", "dd", "pre", "blockquote",
    "figcaption", "caption", "thead", "tbody", "tfoot", "address", "summary", "legend", "option", "title",
}
BOILERPLATE_ELEMENTS = {"nav", "header", "footer", "aside", "form", "dialog", "menu", "head", "fieldset"}
#: Words in a class, ID or role that mark a region as not part of the text.
BOILERPLATE_NAMES = {
    "ad", "ads", "adv", "advert", "adverts", "advertisement", "banner", "sponsor", "sponsored", "promo", "comment", "comments",
    "disqus", "reply", "replies", "cookie", "cookies", "consent", "notice", "notices", "alert", "popup", "modal", "newsletter",
    "subscribe", "signup", "login", "sidebar", "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "header",
    "masthead", "footer", "copyright", "related", "recommended", "share", "sharing", "social", "search", "widget", "pagination",
    "pager", "complementary", "contentinfo",
}
TEXT_ELEMENTS = {"article", "main"}

MIN_PAGES = 5
MIN_SHARE = 0.3
SAME_SHARE = 0.9
LINK_SHARE = 0.8
HIDDEN_SHARE = 0.9
#: Regions nested deeper than this count as the one around them.
MAX_DEPTH = 64
#: Names that mark a region as boilerplate only outside an article.
PAGE_NAMES = {"search"}


@dataclass
class Block:
    """A run of text between breaks, and the region that holds it."""

    region: str
    text: str
    link_chars: int


def read_blocks(html: str) -> tuple[list[Block], Counter]:
    """Text blocks in page order and how often each region opens. Unclosed
    elements end with the one around them; a tag cut off by the page's end, and the
    content of scripts, styles and the head, is no text."""
    blocks: list[Block] = []
    regions: Counter = Counter()
    stack: list[tuple[str, str]] = []
    open_tags: Counter = Counter()
    text: list[str] = []
    links, in_link, silent, at = 0, False, "", 0

    def finish() -> None:
        nonlocal links
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            blocks.append(Block(stack[-1][1] if stack else "", joined, links))
        text.clear()
        links = 0

    for match in MARKUP.finditer(html):
        if not silent and match.start() > at:
            text.append(html[at : match.start()])
            links += (match.start() - at) * in_link
        at = match.end()
        tag = (match[2] or "").lower()
        if silent:
            if match[1] and tag == silent or silent == "head" and tag == "body":
                silent = ""
            else:
                continue
        if not tag:
            continue
        if tag in BREAKS:
            finish()
        if tag == "a":
            in_link = not match[1]
        if match[1]:
            while open_tags[tag]:
                closed = stack.pop()[0]
                open_tags[closed] -= 1
                if closed == tag:
                    break
            continue
        if tag in SILENT:
            silent = "" if match[3].endswith("/") else tag
        elif tag in CONTAINERS:
            region = stack[-1][1] if stack else ""
            if len(stack) < MAX_DEPTH:
                names = sorted({w for found in NAMES.findall(match[3]) for w in WORD.findall("".join(found).lower())})
                region = f"{region}/{'.'.join([tag, *names])}"
                regions[region] += 1
            stack.append((tag, region))
            open_tags[tag] += 1
    if not silent:
        text.append(html[at:])
        links += (len(html) - at) * in_link
    finish()
    return blocks, regions


def around(region: str) -> list[str]:
    """The region and those that enclose it, outermost first."""
    steps = region.split("/")
    return ["/".join(steps[: i + 1]) for i in range(1, len(steps))]


def named(region: str) -> bool:
    """Whether the region's own names mark it as boilerplate. Those of the page, of
    its main part and of an article tell of their content (``has-sidebar``), but an
    article within another is a comment on it."""
    outer, _, step = region.rpartition("/")
    kind, *names = step.split(".")
    if kind in {"html", "body", "main"} or kind == "article" and "/article" not in outer:
        return False
    return not BOILERPLATE_NAMES.isdisjoint(set(names) - PAGE_NAMES if "/article" in outer else names)


def plain_boilerplate(region: str) -> bool:
    """Whether the region's own element marks it as boilerplate. The header of an
    article holds its headline."""
    outer, _, step = region.rpartition("/")
    kind = step.partition(".")[0]
    return kind in BOILERPLATE_ELEMENTS and not (kind == "header" and "/article" in outer)


def named_boilerplate(blocks: list[Block]) -> set[str]:
    """The regions of a page's blocks that lie in boilerplate by element or name.

    Names do not count on a region around the page's text: around its main part,
    around an article that is longer than all text outside such regions, and, while
    nearly all text would be dropped, on the outermost region with most of it."""
    chars: Counter = Counter()
    for block in blocks:
        chars[block.region] += len(block.text)
    paths = {region: around(region) for region in chars}
    dropped = {r for r, path in paths.items() if any(map(plain_boilerplate, path))}
    inside: Counter = Counter()
    for region in chars.keys() - dropped:
        for p in paths[region]:
            inside[p] += chars[region]
    marked = {p for p in inside if named(p)}
    total = sum(chars[r] for r in chars.keys() - dropped)

    def hidden() -> set[str]:
        return {r for r in chars.keys() - dropped if not marked.isdisjoint(paths[r])}

    plain = total - sum(chars[r] for r in hidden())
    for p in inside:
        kind, *names = p.rpartition("/")[2].split(".")
        if kind == "main" or kind == "article" and BOILERPLATE_NAMES.isdisjoint(names) and inside[p] > plain:
            marked -= set(around(p))
    while sum(chars[r] for r in hidden()) > HIDDEN_SHARE * total:
        wrappers = [p for p in marked if 2 * inside[p] > total]
        if not wrappers:
            break
        marked.remove(min(wrappers, key=lambda p: (p.count("/"), p)))
    return dropped | hidden()


REGIONS = "host string, region string, page long, opened int, chars long, links long, words string, text long"


def text_hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(errors="surrogatepass"), digest_size=8).digest(), signed=True)


def page_regions(pages: DataFrame) -> DataFrame:
    """The tokens of each distinct page of a host: its regions, with how often each opens and
    its own text's length, link share and hash; and the texts in them (``text`` is a text's hash), with
    how often each stands there. Pages with equal regions and texts
    are one, so that a page's copies do not pass for a template."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(*(batch.column(c).to_pylist() for c in ("host", "html"))):
                blocks, regions = read_blocks(html or "")
                texts = defaultdict(list)
                for block in blocks:
                    texts[block.region].append(block)
                page = text_hash(repr((blocks, regions)))
                for region, opened in regions.items():
                    own = texts[region]
                    chars = sum(len(b.text) for b in own)
                    links = sum(b.link_chars for b in own)
                    rows.append((host, region, page, opened, chars, links, "\n".join(b.text for b in own), None))
                for (region, text), uses in Counter((b.region, text_hash(b.text)) for b in blocks).items():
                    rows.append((host, region, page, uses, 0, 0, None, text))
            columns = list(zip(*rows)) or [()] * 8
            kinds = [pa.string(), pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.int64()]
            names = [c.split()[0] for c in REGIONS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    found = pages.mapInArrow(run, REGIONS)
    return found.withColumn("words", F.xxhash64("words")).distinct()


def templates(pages: DataFrame) -> DataFrame:
    """``(host, boilerplate, template, texts)`` of ``pages(host, html)``: the
    regions of each host's template, those of them that are boilerplate by
    what they hold, and the texts that are part of the template. Hosts with fewer than ``MIN_PAGES`` distinct
    pages have none.

    A text is part of the template if it is in the equivalence class of the region that holds it: on every
    page it stands there as often as the region opens. What else the region holds is its slot.

    An occurrence vector is kept as its sum weighted by page hashes, so regions of
    a class meet without their pages being listed, and a host of any size costs
    partial sums.
    """
    rows = stored(page_regions(pages), "regions")
    vector = F.sum((F.col("opened") * F.xxhash64("page").cast("decimal(20,0)")).cast("decimal(38,0)"))
    regions = rows.groupBy("host", "region", "text").agg(
        F.count("*").alias("pages"), vector.alias("vector"), F.sum("chars").alias("chars"), F.sum("links").alias("links")
    )
    alike = rows.where("chars > 0").groupBy("host", "region", "words").count()
    alike = alike.groupBy("host", "region").agg(F.max("count").alias("alike"))
    sizes = rows.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("host_pages")).where(f"host_pages >= {MIN_PAGES}")
    regions = regions.join(alike, ["host", "region"], "left").join(sizes, "host")
    # a class is valid if it is common enough; its regions nest if their parents are in the template
    classes = regions.where(F.col("pages") >= MIN_SHARE * F.col("host_pages")).groupBy("host", "pages", "vector")
    classes = classes.agg(F.collect_list(F.struct("region", "chars", "links", "alike", "pages", "text")).alias("tokens"))
    is_text = lambda token: token["text"].isNotNull()
    classes = classes.withColumn("regions", F.filter("tokens", lambda t: ~is_text(t)))
    outside = lambda t: ~t["region"].rlike(f"/({'|'.join(TEXT_ELEMENTS)})")
    fixed = F.filter("tokens", lambda t: is_text(t) & outside(t) & F.array_contains("regions.region", t["region"]))
    fixed = F.transform(fixed, lambda t: F.struct(t["region"].alias("region"), t["text"].alias("text")))
    template = classes.withColumn("fixed", fixed).groupBy("host").agg(
        F.flatten(F.collect_list("regions")).alias("found"), F.flatten(F.collect_list("fixed")).alias("texts")
    )
    names = F.col("found.region")
    nested = F.filter("found", lambda r: (F.size(F.split(r["region"], "/")) == 2) | F.array_contains(names, F.regexp_extract(r["region"], "^(.*)/", 1)))
    template = template.select("host", nested.alias("found"), "texts")
    dull = F.filter(
        "found",
        lambda r: (r["chars"] > 0)
        & outside(r)
        & ((r["links"] > LINK_SHARE * r["chars"]) | (r["alike"] >= SAME_SHARE * r["pages"])),
    )
    texts = F.filter("texts", lambda t: F.array_contains("found.region", t["region"]))
    return template.select("host", dull["region"].alias("boilerplate"), F.col("found.region").alias("template"), texts.alias("texts"))


def slot(region: str, template: set[str]) -> str:
    """The nearest region of the template at or around ``region``."""
    while region and region not in template:
        region = region.rpartition("/")[0]
    return region


def main_text(html: str | None, template: set[str], boilerplate: set[str], texts: set[tuple[str, int]] = frozenset()) -> str:
    """The blocks of a page outside boilerplate, one a line. Each region is a slot between the ``texts`` that the template
    has at its beginning and end; what repeats in the midst of other text belongs to it."""
    blocks = read_blocks(html or "")[0]
    dropped = named_boilerplate(blocks)
    dropped |= {r for r in {b.region for b in blocks} - dropped if slot(r, template) in boilerplate}
    blocks = [b for b in blocks if b.region not in dropped]
    varied: dict[str, list[int]] = defaultdict(list)
    for i, block in enumerate(blocks):
        if not texts or (block.region, text_hash(block.text)) not in texts:
            varied[block.region].append(i)
    return "\n".join(b.text for i, b in enumerate(blocks) if b.region in varied and varied[b.region][0] <= i <= varied[b.region][-1])


def extracted(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` of every row of ``pages(page_id, url, html)``.

    NULL or empty html gives an empty text. Pages without a host, and of hosts too
    small for a template, are judged by element names alone. Repeated rows are
    returned each; other columns are ignored.
    """
    rows = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    found = stored(templates(rows.select("host", "html")), "templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[str, tuple[set, ...]] = {}
            texts = []
            for host, html, template, dull, fixed in zip(*(batch.column(c) for c in ("host", "html", "template", "boilerplate", "texts"))):
                name = host.as_py()
                if name not in known:
                    own = {(t["region"], t["text"]) for t in fixed.as_py() or ()}
                    known[name] = set(template.as_py() or ()), set(dull.as_py() or ()), own
                texts.append(main_text(html.as_py(), *known[name]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return rows.join(found, "host", "left").mapInArrow(run, "page_id long, url string, text string")
