"""Main text of web pages by a style tree for each site.

The pages of a host are merged into one tree.  A node is a path of elements
with their class names; it knows how its pages fill it (content) and what it
is made of there (presentation).  What a site repeats on page after page has
low entropy in both and so low importance, and such branches are cut.

Menus or adverts whose words change with each page look as varied as articles,
so what a page declares comes first: elements and names that stand for menus,
forms, adverts or comments are cut, and if there is an ``<article>`` or
``<main>``, only what lies within counts.  The tree decides on all that is left,
but a heading stays with the text that it heads.
"""

from __future__ import annotations

import re
from html import unescape

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.links import saved
from starloom.sources.tables import read_table

#: Share of content in a node's importance; the rest is presentation.
CONTENT_SHARE = 0.9
LEAST_IMPORTANCE = 0.2
#: A node seen on fewer distinct pages tells nothing about its site.
LEAST_PAGES = 3

#: Elements whose text is never part of an article.
CUT_TAGS = frozenset("""head nav footer aside form script style noscript template svg math iframe object button select
    textarea dialog menu canvas audio video""".split())
#: Class names, ids and roles that stand for other things than the article, without numbers.
CUT_NAMES = frozenset("""ad ads advert advertisement banner sponsored promo sidebar menu nav navigation navbar breadcrumb
    breadcrumbs footer header masthead cookie cookies consent notice gdpr comment comments disqus replies share sharing social
    related recommended newsletter subscribe signup popup modal contentinfo complementary search
    ad-container ad-slot ad-banner cookie-banner cookie-notice cookie-consent main-nav site-nav main-menu nav-menu
    site-header page-header site-footer page-footer comment-list comments-area comment-section related-posts related-articles
    share-buttons social-links newsletter-signup widget-area""".split())
#: Within an article these hold its heading.
HEADING_NAMES = frozenset(("header", "page-header"))
KEPT_TAGS = frozenset(("article", "main"))
#: Parts that some sites wrap round the whole page, so a declared article within them counts all the same.
WRAPPING_TAGS = frozenset(("form",))
WRAPPING_NAMES = frozenset("banner complementary header modal page-header popup search social".split())
#: Elements that hold the article whatever their names say.
NEVER_CUT = KEPT_TAGS | {"html", "body"}

#: Elements that stay within a line of text.
INLINE_TAGS = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q
    rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag here ends an open element of the same kind.
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<""", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_RAW_END = {tag: re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE) for tag in ("script", "style", "textarea", "title")}

Block = tuple[str, str]
BLOCKS = "array<struct<node string, text string>>"


def blocks(html: str | None) -> list[Block]:
    """(node, text) of each block of text that isn't declared to be something else.

    If a page declares an article, only what lies within it counts.
    """
    found: list[tuple[str, bool, str]] = []
    # tag, path, whether it is cut for good, cut unless an article is declared in it, or in an article
    open_tags: list[tuple[str, str, bool, bool, bool]] = [("", "", False, False, False)]
    text: list[str] = []
    # inline elements that are cut, from the outermost one on, and how deep in the page they began
    hidden: list[str] = []
    hidden_in = 0
    end = 0
    html = html or ""

    def add(part: str) -> None:
        if not hidden and not any(open_tags[-1][2:4]):
            text.append(part)

    def close_block() -> None:
        words = " ".join(unescape("".join(text)).split())
        text.clear()
        if words:
            found.append((open_tags[-1][1], open_tags[-1][4], words))

    while token := _TOKEN.search(html, end):
        add(html[end:token.start()])
        end = token.end()
        closing, tag, attributes = token[1], (token[2] or "").lower(), token[3]
        if not tag:
            if token[0] == "<":
                add("<")
            continue
        if tag in INLINE_TAGS:
            if tag in ("br", "img", "input"):
                add(" ")
            elif hidden:
                if tag == hidden[0]:
                    hidden.pop() if closing else hidden.append(tag)
            elif attributes and not closing and tag not in VOID_TAGS and not CUT_NAMES.isdisjoint(_names(attributes)):
                hidden, hidden_in = [tag], len(open_tags)
            continue
        close_block()
        if closing:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
                if len(open_tags) < hidden_in:
                    hidden.clear()
            continue
        if tag in CLOSES_ITSELF and open_tags[-1][0] == tag:
            open_tags.pop()
            if len(open_tags) < hidden_in:
                hidden.clear()
        if tag in _RAW_END:
            after = _RAW_END[tag].search(html, end)
            end = after.end() if after else len(html)
            continue
        if tag in VOID_TAGS or attributes.endswith("/"):
            continue
        _, path, gone, wrapped, kept = open_tags[-1]
        names = _names(attributes)
        if tag in KEPT_TAGS:
            wrapped, kept = False, kept or not gone
        elif tag not in NEVER_CUT:
            declared = (CUT_NAMES - HEADING_NAMES if kept else CUT_NAMES).intersection(names)
            wrapped = wrapped or tag in WRAPPING_TAGS or tag == "header" and not kept or not declared.isdisjoint(WRAPPING_NAMES)
            gone = gone or tag in CUT_TAGS - WRAPPING_TAGS or not declared <= WRAPPING_NAMES
        # the way to a node is known by its hash, so deep pages take no more memory
        open_tags.append((tag, f"{xxhash.xxh64_hexdigest(path)}>{'.'.join((tag, *names))}", gone, wrapped, kept))
    add(html[end:])
    close_block()
    declared = any(kept for _, kept, _ in found)
    return [(path, words) for path, kept, words in found if kept or not declared]


def _names(attributes: str) -> list[str]:
    """An element's class names, id and role, in lower case with hyphens and without numbers."""
    found = " ".join("".join(m) for m in _NAMES.findall(attributes)) if "=" in attributes else ""
    return re.sub(r"-*\d+", "", found.lower().replace("_", "-")).split()


_HEADING = re.compile(r">h[1-6](?:\.[^>]*)?$").search


def without_nodes(found: list[Block], cut: list[str]) -> str:
    """The text of all blocks but those of the nodes ``cut``; a heading stays if what follows it does."""
    nodes, left, follows = set(cut), [], False
    for node, words in reversed(found):
        if node not in nodes or follows and _HEADING(node):
            left.append(words)
            follows = True
        else:
            follows = False
    return "\n".join(reversed(left))


def site(url: Column) -> Column:
    """The host of an address in lower case; empty if it has none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))


def node_importance(nodes: DataFrame) -> DataFrame:
    """(site, node, importance) from one row per page and node: site, page, node, presentation, content.

    Each measure is the entropy of its values over the pages that have the
    node, relative to all of them being different.  Pages alike in all their
    text count once.  Counts are summed up before rows move, so a host with a
    third of all pages is no burden to one task.
    """
    pages = nodes.distinct()

    def entropy(of: str) -> DataFrame:
        counts = pages.groupBy("site", "node", of).agg(F.count("*").alias("n"))
        sums = counts.groupBy("site", "node").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log2("n")).alias("s"))
        share = (F.log2("pages") - F.col("s") / F.col("pages")) / F.log2("pages")
        return sums.select("site", "node", "pages", F.when(F.col("pages") > 1, share).otherwise(1.0).alias(of))

    both = entropy("presentation").join(entropy("content").drop("pages"), ["site", "node"])
    importance = CONTENT_SHARE * F.col("content") + (1 - CONTENT_SHARE) * F.col("presentation")
    return both.select("site", "node", F.when(F.col("pages") < LEAST_PAGES, 1.0).otherwise(importance).alias("importance"))


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): the article of every page, one line per block.

    White space within a block becomes one space.  Null html counts as empty;
    a page without an article has empty text.  Repeated rows all stay.
    """
    page = F.xxhash64("page_id", "url", "html")
    parsed = pages.select("page_id", "url", page.alias("page"), F.udf(blocks, BLOCKS)("html").alias("blocks"))
    of_sites = parsed.select("page", site(F.col("url")).alias("site"), "blocks").filter((F.size("blocks") > 0) & (F.col("site") != ""))
    by_node = saved(
        of_sites.select("page", "site", F.xxhash64("blocks").alias("all"), F.explode("blocks").alias("b"))
        .groupBy("page", "site", "all", F.col("b.node").alias("node"))
        .agg(F.count("*").alias("presentation"), F.sum(F.xxhash64("b.text").cast("decimal(38,0)")).alias("content")))
    low = node_importance(by_node.drop("page").withColumnRenamed("all", "page")).filter(F.col("importance") < LEAST_IMPORTANCE)
    cut = (by_node.join(low, ["site", "node"]).groupBy("page").agg(F.collect_set("node").alias("cut")))
    whole = F.array_join(F.transform("blocks", lambda b: b["text"]), "\n")
    some = F.udf(lambda found, nodes: None if nodes is None else without_nodes(found, nodes), "string")
    text = F.coalesce(some(F.when(F.col("cut").isNotNull(), F.col("blocks")), F.col("cut")), whole)
    return (parsed.join(cut, "page", "left").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def main_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    return main_text(read_table(spark, root, "pages"))
