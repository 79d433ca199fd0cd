"""Main text of web pages, by container paths that the pages of a host agree on.

Each page's containers are scored by the text they hold; the best one's path of tags and
classes is the page's vote. The path with most votes on a host is then used on all of its
pages, which corrects pages whose own best container is not the article.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillroll.llm.shared import join_groups, staged
from tillroll.llm.url_filter import url_parts
from tillroll.sources.tables import read_table

# Comments, declarations and tags. A quote matters only behind an equals sign, and only if it is closed.
MARKUP = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)>", re.S)
OPEN_COMMENT = re.compile("<!--.*", re.S)
ATTRIBUTE = re.compile(r"([^\s=\"'>/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
TOKEN = re.compile(r"[a-z]+")
# Their content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
          "math", "mfrac", "mi", "mn", "mo", "mrow", "msqrt", "msub", "msup", "mtext", "semantics"}
CONTAINERS = {"article", "body", "div", "main", "section", "table", "tbody", "td", "tr"}
# Elements, roles, and words in a class or id that mark what surrounds an article.
AROUND = {"nav", "footer", "aside", "button", "select", "menu", "dialog", "template", "svg", "canvas", "object",
          "head", "audio", "video", "annotation"} | RAW
AROUND_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert",
                "menu", "menubar", "toolbar", "form"}
AROUND_WORDS = {"ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo",
                "promotion", "banner", "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar",
                "footer", "masthead", "cookie", "cookies", "consent", "gdpr", "notice", "notices", "newsletter",
                "subscribe", "subscription", "popup", "modal", "overlay", "comment", "comments", "disqus", "respond",
                "replies", "related", "recommended", "share", "sharing", "social", "widget", "toolbar", "pagination",
                "pager", "skip"}
# What such names go on with. A name in an article that says more, like share-price, is the article's own.
ADDED_WORDS = {"area", "bar", "block", "box", "button", "buttons", "container", "form", "group", "icons", "inner", "item",
               "items", "link", "links", "list", "panel", "post", "posts", "section", "signup", "slot", "stories",
               "top", "bottom", "unit", "wrap", "wrapper", "articles", "content", "header", "title", "media", "text"}
ARTICLE_WORDS = {"article", "content", "post", "entry", "story", "text", "body", "main"}
# An element with such a word stays if it holds more than this share of the page's text.
MOST = 0.5
# A container is left for one inside it only if that one holds this share of its text.
HOLDS = 0.8
# The host's path is used on a page if it holds at least this share of what the page's own best container does.
LEAST = 0.2
# It needs no such share, only some text, if it won at least this share of the host's pages.
AGREED = 0.75
# Elements that a path names at most, from the innermost one up.
DEPTH = 32


def _attributes(source: str) -> dict[str, str]:
    return {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(source)}


def _surrounds(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Whether an element is hidden, or by its tag or role a menu, form, advert or the like."""
    if tag in AROUND or tag == "header" and not in_article:
        return True
    if not attributes:
        return False
    if "hidden" in attributes or attributes.get("aria-hidden") == "true" or attributes.get("role", "").lower() in AROUND_ROLES:
        return True
    return "display:none" in attributes.get("style", "").replace(" ", "").lower()


def _sounds_around(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Whether a class or id names a menu, notice, comment section or the like; wrappers of articles have such names too.

    So have forms: some sites wrap whole pages in one.
    """
    if tag in ("form", "fieldset"):
        return True
    if not attributes or tag in ("article", "main", "body", "html"):
        return False
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".lower()
    if in_article:
        found = [set(TOKEN.findall(name)) for name in names.split()]
        return any(words & AROUND_WORDS and words <= AROUND_WORDS | ADDED_WORDS for words in found)
    words = set(TOKEN.findall(names))
    return bool(words & AROUND_WORDS) or "header" in words and not words & ARTICLE_WORDS


def _without_surroundings(blocks: list[tuple[str, int]], containers: list[tuple[int, str]],
                          doubtful: set[int]) -> list[tuple[str, int]]:
    """Leave out doubtful containers that hold neither an article or main element nor most of the text."""
    held, article = [0] * len(containers), [False] * len(containers)
    for text, at in blocks:
        held[at] += len(text)
    for i in range(len(containers) - 1, 0, -1):
        parent, path = containers[i]
        held[parent] += held[i]
        article[parent] |= article[i] or path.rpartition("/")[2].partition(".")[0] in ("article", "main")
    out = [False] * len(containers)
    for i in range(1, len(containers)):
        out[i] = out[containers[i][0]] or i in doubtful and not article[i] and held[i] <= MOST * held[0]
    return [block for block in blocks if not out[block[1]]]


def blocks_of(page: str) -> tuple[list[tuple[str, int]], list[tuple[int, str]]]:
    """Text blocks of a page in order, each with its innermost container; and the containers.

    A container has its parent's number and its path: tags with their classes, digits left
    out, from the outermost element on. Blocks inside menus, notices, scripts and the like
    are left out; one that only its class or id tells stays if it holds an article or main
    element or most of the page's text. White space in a block is one space, and character references are decoded.
    """
    containers: list[tuple[int, str]] = [(-1, "")]
    blocks: list[tuple[str, int]] = []
    open_tags: list[tuple[str, int, bool]] = []  # tag, container, left out
    doubtful: set[int] = set()
    parts: list[str] = []
    open_counts: dict[str, int] = defaultdict(int)
    last_end = page.rfind(">")  # Behind it nothing is markup but an open comment.
    now, skipping, in_article, at = 0, False, 0, 0

    def end_block() -> None:
        if parts:
            if text := " ".join("".join(parts).split()):
                blocks.append((text, now))
            parts.clear()

    while True:
        found = MARKUP.search(page, at) if at <= last_end else OPEN_COMMENT.search(page, at)
        segment = page[at:found.start() if found else len(page)]
        if segment and not skipping:
            parts.append(html.unescape(segment) if "&" in segment else segment)
        if not found:
            break
        at = found.end()
        if not found.re.groups or not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if tag not in INLINE and not skipping:
                end_block()
            if open_counts[tag]:
                place = next(i for i in reversed(range(len(open_tags))) if open_tags[i][0] == tag)
                in_article -= sum(t[0] in ("article", "main") for t in open_tags[place:])
                for closed, _, _ in open_tags[place:]:
                    open_counts[closed] -= 1
                _, now, skipping = open_tags[place]
                del open_tags[place:]
            continue
        if tag == "br":
            parts.append(" ")
        attributes = _attributes(found[3]) if found[3] and not skipping else {}
        named = not skipping and _sounds_around(tag, attributes, in_article > 0)
        around = not skipping and (_surrounds(tag, attributes, in_article > 0) or named and tag in INLINE)
        if tag not in INLINE and tag != "br" and not skipping:
            end_block()
        if tag in RAW:
            close = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif tag not in VOID and not found[3].rstrip().endswith("/") and (
                around or named or tag in CONTAINERS or any(t[0] == tag for t in open_tags[-1:])):
            open_tags.append((tag, now, skipping))
            open_counts[tag] += 1
            in_article += tag in ("article", "main")
            if around:
                skipping = True
            elif not skipping:
                classes = sorted(re.sub(r"\d+", "", attributes.get("class", "")).lower().split())
                above = containers[now][1].split("/")[1 - DEPTH:] if now else []
                containers.append((now, "/".join([*above, ".".join([tag, *classes]).replace("/", "")])))
                now = len(containers) - 1
                if named:
                    doubtful.add(now)
    end_block()
    return _without_surroundings(blocks, containers, doubtful) if doubtful else blocks, containers


def best_path(blocks: list[tuple[str, int]], containers: list[tuple[int, str]]) -> tuple[str, int]:
    """Path and text length of the smallest container that still holds most of the page's text."""
    held = [0] * len(containers)
    inside = defaultdict(list)
    for text, at in blocks:
        held[at] += len(text)
    for i in range(len(containers) - 1, 0, -1):
        held[containers[i][0]] += held[i]
        inside[containers[i][0]].append(i)
    now = 0
    while True:
        last = containers[now][1].rpartition("/")[2].partition(".")[0]
        child = max(inside[now], key=held.__getitem__, default=None)
        articles = [i for i in inside[now] if containers[i][1].rpartition("/")[2].partition(".")[0] in ("article", "main")]
        if articles:
            child = max(articles, key=held.__getitem__)
        if child is None or not held[child] or last == "article" or not articles and held[child] < HOLDS * held[now]:
            return containers[now][1], held[now]
        now = child


def text_at(blocks: list[tuple[str, int]], containers: list[tuple[int, str]], path: str | None, agreed: bool = False) -> str:
    """The text of all containers with the path, in page order.

    That of the page's best one if there is none, or if it holds next to nothing here
    and the host's pages have not ``agreed`` on the path.
    """
    def inside(path: str) -> list[str]:
        within = [False] * len(containers)
        for i, (parent, own) in enumerate(containers):
            within[i] = own == path or parent >= 0 and within[parent]
        return [text for text, at in blocks if within[at]]

    best, held = best_path(blocks, containers)
    found = inside(path) if path is not None else []
    return "\n".join(found if found and (agreed or sum(map(len, found)) >= LEAST * held) else inside(best))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract the article of every page.

    Returns one row per page: ``page_id``, ``url``, ``text`` (blocks joined by line feeds,
    empty if there is none) and ``n_chars``. Menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and reader comments are left out.

    Hosts vote with small rows; the pages themselves are read twice but not shuffled unless
    there are more hosts than can be broadcast. Of paths with equal votes the one with more
    text wins, then the first by name. Pages with a null or odd URL share the empty host.
    Null html counts as empty. Repeated rows each get their text. Other columns are ignored.
    """
    host, _ = url_parts(F.col(url_col))
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"),
                         F.col(html_col).cast("string").alias("html"))
    id_kind = pages.schema["page_id"].dataType.simpleString()

    def vote(batches):
        for batch in batches:
            best = [best_path(*blocks_of(x.as_py() or "")) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([p for p, _ in best], pa.string()), pa.array([n for _, n in best], pa.int64())],
                ["host", "path", "held"])

    def extract(batches):
        for batch in batches:
            texts = [text_at(*blocks_of(x.as_py() or ""), path, agreed)
                     for x, path, agreed in zip(batch.column(2), batch.column(3).to_pylist(), batch.column(4).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string, held long") \
        .groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"), F.sum("held").alias("held"))
    order = Window.partitionBy("host").orderBy(F.expr("held > 0").desc(), F.desc("votes"), F.desc("held"), "path")
    winners = staged(votes.withColumn("pages", F.sum("votes").over(Window.partitionBy("host")))
                     .withColumn("place", F.row_number().over(order)).where("place = 1")
                     .select("host", "path", "pages", (F.col("votes") >= AGREED * F.col("pages")).alias("agreed")), "host-paths")
    return join_groups(pages, winners, ["host"], "pages").select("page_id", "url", "html", "path", "agreed") \
        .mapInArrow(extract, f"page_id {id_kind}, url string, text string, n_chars long")


def extract_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The articles of all pages."""
    return extract_text(read_table(spark, root, "pages"))
