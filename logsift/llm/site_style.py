"""Main text of web pages, by comparing each page with the others of its site.

The element trees of all pages of a host are merged into one site style tree: nodes are
element paths, with classes and ids. What a site repeats on page after page (or fills from
a few variants) is furniture, inside articles too; what differs from page to page is
content. The importance of a node is 1 less the mean entropy of its texts over the pages that
have the node: 0 if all show the same, 1 if each shows its own. Nodes of low importance are
cut from each page, and so is a single text that most pages repeat in a node of varied ones,
such as a notice among the paragraphs. A heading in an article, such as "Summary", may be on every
page: it goes only if the text below it goes. Pages with the same texts count once, so an article
does not become furniture by being copied.

Menus, forms and adverts can differ on every page and still are no content. Elements that
declare themselves as such are therefore left out in any case.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from logsift.llm.storage import stored
from logsift.llm.url_filter import split_url

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var".split())
NEVER_CONTENT = frozenset("head title nav footer aside form script style noscript template iframe object svg canvas button select textarea dialog menu".split())
CONTENT = frozenset(["article", "main"])
# Elements that the start of another one ends, and the elements in which that holds.
ENDED_BY = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "tr table"),
    "th": ("td th", "tr table"), "article": ("nav", ""), "main": ("nav", ""),
}
ARTICLE_HEADING = r"(^|>)(article|main)(\.[^>]*)?>(.*>)?h[1-6](\.[^>]*)?$"
# Class and id words of page furniture.
FURNITURE = frozenset("""
ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr
header masthead menu modal nav navbar navigation newsletter notice popup promo related replies share sharing sidebar
social sponsor sponsored subscribe toolbar widget
""".split())
MIN_PAGES = 10
LOW_IMPORTANCE = 0.3
COMMON_SHARE = 0.5


class _Blocks(HTMLParser):
    """Collects the text blocks of a page with the element path of each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, bool]] = []  # tag, node name, dropped, in an article
        self.blocks: list[dict[str, str]] = []
        self.text: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            path = ">".join(node for tag, node, *_ in self.open if tag not in INLINE)
            self.blocks.append({"path": path, "text": text})

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        if tag not in INLINE:
            self.end_paragraph()
            self.end_unclosed(*ENDED_BY.get(tag, ("", "")))
        names = " ".join(value or "" for key, value in attrs if key in ("class", "id")).lower().split()
        dropped, article = self.open[-1][2:] if self.open else (False, False)
        named = tag not in ("html", "body") and any(FURNITURE & set(re.split("[-_]+", name)) for name in names)
        dropped = dropped or named or tag in NEVER_CONTENT or (tag == "header" and not article)
        self.open.append((tag, ".".join([tag, *names]), dropped, article or tag in CONTENT))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return

    def end_paragraph(self) -> None:
        """A block element ends a paragraph that is still open around it."""
        at = len(self.open) - 1
        while at >= 0 and self.open[at][0] in INLINE:
            at -= 1
        if at >= 0 and self.open[at][0] == "p":
            del self.open[at:]

    def end_unclosed(self, ended: str, within: str) -> None:
        """End the innermost of the ``ended`` elements, if it is open inside the nearest element ``within`` which it belongs."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in ended.split():
                del self.open[at:]
                return
            if self.open[at][0] in within.split():
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)


def page_blocks(html: str | None) -> list[dict[str, str]]:
    """Text blocks of a page outside declared furniture: path and text.

    White space in a block, non-breaking spaces included, becomes one space.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def _node(block: Column) -> Column:
    return F.xxhash64(block["path"])


def _text(block: Column) -> Column:
    return F.xxhash64(block["path"], block["text"])


def repeated_parts(pages: DataFrame) -> DataFrame:
    """Per ``host``, the ``parts`` to cut: hashes of unimportant nodes, and of texts that most pages with their node show.

    Only nodes that at least MIN_PAGES different pages have are judged.
    """
    blocks = pages.select("host", F.xxhash64("blocks.text").alias("page"), F.explode("blocks").alias("block"))
    blocks = blocks.select("host", "page", _node(F.col("block")).alias("node"), _text(F.col("block")).alias("text"))
    sizes = blocks.select("host", "node", "page").distinct().groupBy("host", "node").agg(F.count("*").alias("pages"))
    sizes = sizes.where(F.col("pages") >= MIN_PAGES)
    texts = blocks.distinct().groupBy("host", "node", "text").agg(F.count("*").alias("shown"))
    entropy = F.sum(F.col("shown") * F.log("shown")) / F.sum("shown")
    nodes = texts.groupBy("host", "node").agg(entropy.alias("entropy")).join(sizes, ["host", "node"])
    low = nodes.where(1 - F.col("entropy") / F.log("pages") < LOW_IMPORTANCE).select("host", F.col("node").alias("part"))
    often = texts.where(F.col("shown") > COMMON_SHARE * MIN_PAGES).join(sizes, ["host", "node"])
    common = often.where(F.col("shown") > COMMON_SHARE * F.col("pages")).select("host", F.col("text").alias("part"))
    return low.union(common).groupBy("host").agg(F.collect_list("part").alias("parts"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url and text (empty if there is none).

    Blocks are joined in page order by one space. A null page counts as empty; pages of
    null or unreadable url are compared with each other.
    """
    @arrow_udf("array<struct<path:string,text:string>>")
    def blocks(html: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("path", pa.string()), ("text", pa.string())]))
        return pa.array([page_blocks(page.as_py()) for page in html], kind)

    parsed = stored(pages.select("page_id", "url", split_url(F.col("url"))[0].alias("host"), blocks("html").alias("blocks")), "page-blocks")
    # Stored, its size is known: if it is small, the page texts need not be shuffled to meet it.
    repeated = stored(repeated_parts(parsed), "repeated-parts")

    def kept(block: Column) -> Column:
        return F.col("parts").isNull() | ~(F.array_contains("parts", _node(block)) | F.array_contains("parts", _text(block)))

    def heading(block: Column) -> Column:
        return block["path"].rlike(ARTICLE_HEADING)

    def heads_kept_text(block: Column, at: Column) -> Column:
        below = F.filter(F.slice("blocks", at + 2, F.size("blocks")), lambda b: ~heading(b))
        return heading(block) & F.coalesce(kept(F.get(below, F.lit(0))), F.lit(False))

    content = F.filter("blocks", lambda b, at: kept(b) | heads_kept_text(b, at))
    return parsed.join(repeated, "host", "left").select(
        "page_id", "url", F.array_join(F.transform(content, lambda b: b["text"]), " ").alias("text"))
