"""The main text of web pages by tree scoring.

Every paragraph passes points for its length and its commas to the elements around it, half
as many with each level. Points count less the more of an element's text lies in links. The element
with the most points is the article; neighbours that look like parts of it are kept, while menus,
forms, adverts, comments and other page furniture are left out wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.session import ship_package, table_path

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
PARAGRAPH = frozenset("p pre td th li dt dd blockquote h1 h2 h3 h4 h5 h6 figcaption".split())
NO_TEXT = frozenset(
    "script style head title noscript template textarea select option button form fieldset nav footer aside iframe object svg math canvas audio video dialog menu".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = frozenset({"article", "main"})
# An opening tag on the left ends an open element named on the right, unless a container stands between them.
ENDS = {tag: ("p",) for tag in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()}
ENDS |= {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
CONTAINERS = frozenset("article aside body div dl footer form header main nav ol section table ul".split())
# Parts of class names, IDs and roles that mark page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|comments?|replies|respond|disqus|sidebar|side|nav|navbar|navigation|menu|footer|masthead|toolbar"
    r"|notices?|alert|cookies?|consent|gdpr|popup|modal|overlay|share|sharing|social|related|recommended|widget|breadcrumbs?|pagination|pager"
    r"|newsletter|subscribe|signup|login|search|complementary|contentinfo)(?=$|[\s_-])",
    re.I,
)



def is_furniture(hint: str, in_text: bool) -> bool:
    """Whether class names, ID and role mark page furniture; for a paragraph of an article, one word that says otherwise is enough."""
    return bool(FURNITURE.search(hint)) and not (in_text and re.search(r"[a-z]", FURNITURE.sub("", FURNITURE.sub("", hint)), re.I))


# A tag that the end of the page cuts off.
CUT_OFF = re.compile(r"<[a-zA-Z/!][^<>]*\Z")


class PageTree(HTMLParser):
    """Elements of a page (tag, parent, whether furniture) and its text blocks in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.dropped = ["html"], [0], [False]
        self.open = [0]
        self.blocks: list[tuple[int, list[str], int]] = []
        self.fresh = True
        self.links = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.add(" ")
        if tag not in INLINE and tag != "br":
            self.fresh = True
        for ended in ENDS.get(tag, ()):
            for depth in range(len(self.open) - 1, 0, -1):
                name = self.tags[self.open[depth]]
                if name == ended:
                    self.leave(depth)
                    break
                if name in CONTAINERS:
                    break
        if tag in VOID:
            return
        parent = self.open[-1]
        about = dict(attrs)
        style = (about.get("style") or "").replace(" ", "").lower()
        hint = " ".join(about.get(k) or "" for k in ("class", "id", "role"))
        inside = any(self.tags[i] in ARTICLE for i in self.open)
        self.tags.append(tag)
        self.parents.append(parent)
        self.dropped.append(
            self.dropped[parent]
            or tag in NO_TEXT
            or (tag == "header" and not inside)
            or "hidden" in about
            or about.get("aria-hidden") == "true"
            or "display:none" in style
            or (tag not in ARTICLE and tag != "body" and is_furniture(hint, inside and tag in PARAGRAPH))
        )
        self.open.append(len(self.tags) - 1)
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.fresh = True
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[depth]]
            if name == tag:
                return self.leave(depth)
            if tag in INLINE and name not in INLINE:
                return None
        return None

    def leave(self, depth: int) -> None:
        self.links -= sum(self.tags[i] == "a" for i in self.open[depth:])
        del self.open[depth:]

    def handle_data(self, data: str) -> None:
        self.add(data)

    def add(self, data: str) -> None:
        owner = self.open[-1]
        if self.dropped[owner]:
            return
        while owner and self.tags[owner] in INLINE:
            owner = self.parents[owner]
        if self.fresh or not self.blocks:
            self.blocks.append((owner, [], 0))
            self.fresh = False
        first, parts, linked = self.blocks[-1]
        parts.append(data)
        self.blocks[-1] = (first, parts, linked + len(data.strip()) * (self.links > 0))


def main_text(html: str | None) -> str:
    """The article of one page as a single line of text; empty if there is none."""
    page = PageTree(CUT_OFF.sub("", html or ""))
    blocks = [(owner, text, linked) for owner, parts, linked in page.blocks if (text := " ".join("".join(parts).split()))]
    if not blocks:
        return ""
    size = len(page.tags)
    points, length, linked = [0.0] * size, [0] * size, [0] * size
    for owner, text, in_links in blocks:
        length[owner] += len(text)
        linked[owner] += in_links
        share = (1 + text.count(",") + min(len(text) / 100, 30)) * (len(text) >= 25)
        at = page.parents[owner] if page.tags[owner] in PARAGRAPH else owner
        while share > 0.01:
            points[at] += share
            share /= 2
            if at == 0:
                break
            at = page.parents[at]
    for i in range(size - 1, 0, -1):
        length[page.parents[i]] += length[i]
        linked[page.parents[i]] += linked[i]
    value = [points[i] * (1 - min(1, linked[i] / length[i])) if length[i] else 0.0 for i in range(size)]
    best = max(range(size), key=lambda i: (value[i], -i))
    if value[best] <= 0:
        best = 0
    at = best
    while at:
        if page.tags[at] in ARTICLE:
            best = at
            break
        at = page.parents[at]
    kept = [False] * size
    for i in range(size):
        beside = page.parents[i] == page.parents[best] and i and page.tags[best] not in ARTICLE
        long = page.tags[i] in PARAGRAPH and (length[i] >= 80 or page.tags[i] in HEADINGS) and linked[i] < length[i] / 4
        kept[i] = i == best or kept[page.parents[i]] or (beside and (value[i] >= max(10, value[best] / 5) or long))
    return " ".join(text for owner, text, _ in blocks if kept[owner])


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and html become page_id, url, text and n_chars.

    Null or empty html, and a page without an article, give an empty text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    ship_package(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars."""
    return extract_text(spark.read.parquet(table_path(root, "pages")))
