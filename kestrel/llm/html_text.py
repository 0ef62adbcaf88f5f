"""Main text of web pages, by containers that the pages of a host agree on.

Pages of one host tend to share a template.  Each page scores its containers
by the running text in them and votes for the path of the best one, a chain
of tags and classes without numbers.  The votes are summed by host, and all
pages of the host are read again under the winning path.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.storage import stored

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>", re.S)
_ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_NAME = re.compile(r"[a-z]+")
_IS_ARTICLE = re.compile(r">(?:article|main)(?:\.[^>]*)?\Z")

#: The pages of a host are dealt to so many tasks.
SHARES = 16

#: Elements whose content is not read as HTML: they end at their first end tag.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in ("script", "style", "noscript", "iframe", "noembed", "noframes", "textarea", "title")}
#: Elements whose content is never text of the page.
SILENT = {"template", "svg", "math", "foreignobject", "object", "canvas", "video", "audio", "button", "select"}
#: Elements around the article.
AROUND = {"nav", "aside", "footer", "form", "dialog", "menu"}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "table", "tr", "td", "center"}
BLOCKS = CONTAINERS | AROUND | {"header", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "pre", "blockquote",
                                "figure", "figcaption", "th", "tbody", "thead", "tfoot", "caption", "address", "hr", "br", "details", "summary", "hgroup"}
#: Open elements that end where one of these starts in the same list or table.
ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"},
         "tbody": {"tbody", "thead"}, "tfoot": {"tbody", "thead"}}
LISTS = {"", "ul", "ol", "menu", "dl", "table"}
EMPTY = {"br", "hr", "img", "input", "meta", "link", "wbr", "area", "base", "col", "embed", "source", "track", "param"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup"}
#: A class, id or role marks a part as not of the article if it is made of these words and of PLACES only.
UNWANTED = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner", "nav", "navbar",
            "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer", "cookie", "cookies", "consent", "gdpr", "notice", "notices",
            "popup", "modal", "overlay", "newsletter", "subscribe", "subscription", "signup", "login", "share", "sharing", "social", "comment",
            "comments", "reply", "replies", "respond", "disqus", "related", "recommended", "widget", "pagination", "pager", "toolbar", "masthead",
            "search", "complementary", "contentinfo"}
COMMENTS = {"comment", "comments", "reply", "replies", "respond", "disqus"}
#: Words that mark a container as the article itself.
ARTICLE = {"article", "content", "entry", "main", "post", "story", "text", "body"}
#: Words that say where a part is or how it is built.
PLACES = {"area", "bar", "block", "bottom", "box", "button", "buttons", "column", "container", "form", "global", "group", "icons", "inner", "item", "items",
          "left", "link", "links", "list", "outer", "page", "panel", "posts", "articles", "stories", "primary", "right", "row", "secondary", "section", "site",
          "slot", "thread", "top", "unit", "wrap", "wrapper"}


def _mark(tag: str, names: list[set[str]], inside: bool) -> str:
    """Why an element may be left out: it is "silent", "comments" or "around"
    the article; empty if it is a part like others."""
    if tag in SILENT:
        return "silent"
    if tag not in BLOCKS or tag in HEADINGS or tag in ("html", "body", "main"):
        return ""
    unwanted = [n for n in names if n & UNWANTED and n <= UNWANTED | ARTICLE | PLACES]
    if any(n & COMMENTS for n in unwanted):
        return "comments"
    if tag == "article":
        return ""
    header = not inside and (tag == "header" or any("header" in n and n <= PLACES | {"header", "main"} for n in names))
    return "around" if tag in AROUND or unwanted or header else ""


def _left_out(containers, texts, marks: list[str], articles: list[int]) -> set[int]:
    """The marked containers that are left out, with all they hold.

    A part around the article stays if it holds the longest article or main
    element, or most of the running text: of that element if the part is in
    it, of the page if there is none.  Comments, often longer than what they
    are about, must hold all of it.
    """
    silent, comments, size = [], [], [0] * len(containers)
    for i, (parent, _, _) in enumerate(containers):
        silent.append(marks[i] == "silent" or parent >= 0 and silent[parent])
        comments.append(marks[i] == "comments" or parent >= 0 and comments[parent])
    for box, text, link, _ in texts:
        if not link and not silent[box]:
            while box >= 0:
                size[box] += len(text)
                box = containers[box][0]
    core = max((i for i in articles if size[i] and not comments[i]), key=size.__getitem__, default=0)
    around, box = set(), core
    while box >= 0:
        around.add(box)
        box = containers[box][0]
    out, within = set(), {core}
    for i, (parent, _, _) in enumerate(containers):
        if parent in within:
            within.add(i)
        most = i in within and (size[i] == size[core] if marks[i] == "comments" else 2 * size[i] > size[core]) and size[i] > 0
        if parent in out or marks[i] == "silent" or marks[i] and i not in around and not most:
            out.add(i)
    return out


def read_page(page: str) -> tuple[list[tuple[int, str, bool]], list[tuple[int, str, bool, bool]]]:
    """Containers as (parent, path, is an article by name) and runs of text as
    (container, text, is in a link, stands apart from the text before); parts
    around the article are left out.

    Every element ends at its end tag, with its parent, or where the next block
    (after p) or item starts.
    """
    containers, texts = [(-1, "", False)], []
    reasons, articles = [""], []  # why each container may be left out; the article and main elements
    stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # open blocks: tag, container, in the article, in a link
    at, link, pieces, endless, apart = 0, False, [], set(), True

    def flush(inline=False):
        """End a run of text; an inline end does not part it from the next one."""
        nonlocal apart
        read = html.unescape("".join(pieces))
        text = " ".join(read.split())
        pieces.clear()
        if text:
            texts.append((stack[-1][1], text, link, apart or read[0].isspace()))
            apart = False
        apart = apart or not inline or read[-1:].isspace()

    def close(i):
        nonlocal link
        link = stack[i][3]
        del stack[i:]

    while token := _TOKEN.search(page, at):
        pieces.append(page[at:token.start()])
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if tag in RAW:
            flush(inline=tag in ("script", "style"))
            if not token[1] and tag not in endless:
                end = RAW[tag].search(page, at)
                if end:
                    at = end.end()
                elif tag in ("script", "style"):
                    at = len(page)
                else:
                    endless.add(tag)
            continue
        block = tag in BLOCKS
        if block or tag == "a" or tag in SILENT:
            flush(inline=tag == "a")
            if tag == "a":
                link = not token[1]
        if token[1]:
            if block or tag in SILENT:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] == tag:
                        close(i)
                        break
            continue
        names = []
        marks = ""
        if token[3]:
            found = {a[0].lower(): a[1] or a[2] or a[3] for a in _ATTRIBUTE.findall(token[3])}
            names = [set(_NAME.findall(name)) for name in " ".join(found.values()).lower().split()]
            marks = ".".join(sorted(re.sub(r"\d+", "#", c) for c in found.get("class", "").split()))
        if block and tag != "br":
            while stack[-1][0] in ("p", "svg", "math"):
                close(len(stack) - 1)
            if tag in ITEMS:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] in ITEMS[tag]:
                        close(i)
                        break
                    if stack[i][0] in LISTS:
                        break
        if tag in EMPTY or tag in ("svg", "math") and token[3].endswith("/"):
            continue
        _, box, inside, _ = stack[-1]
        reason = _mark(tag, names, inside)
        if tag in CONTAINERS or reason:
            named = tag in ("article", "main") or any(n & ARTICLE for n in names) and not reason and tag not in ("html", "body")
            containers.append((box, f"{containers[box][1]}>{tag}{'.' if marks else ''}{marks}", named))
            reasons.append(reason)
            box = len(containers) - 1
            if tag in ("article", "main"):
                inside = True
                articles.append(box)
        if block or reason:
            stack.append((tag, box, inside, link))
    pieces.append(page[at:])
    flush()
    out = _left_out(containers, texts, reasons, articles) if any(reasons) else ()
    return containers, [text for text in texts if text[0] not in out]


def _widened(containers, texts, boxes: set[int]) -> set[int]:
    """For each of ``boxes``, the smallest container around it that has all
    running text of the page or, in an article or main element, of the
    outermost of these."""
    size = [0] * len(containers)
    for box, text, link, _ in texts:
        while box >= 0 and not link:
            size[box] += len(text)
            box = containers[box][0]
    wide = set()
    for best in boxes:
        chain = [best]
        while containers[chain[-1]][0] >= 0:
            chain.append(containers[chain[-1]][0])
        last = max((i for i, box in enumerate(chain) if _IS_ARTICLE.search(containers[box][1])), default=len(chain) - 1)
        for box in chain[:last + 1]:
            if size[box] > size[best]:
                best = box
        wide.add(best)
    return wide


def best_container(containers, texts) -> tuple[int, float]:
    """The container of the article and the score of its best part.

    Text counts in full for the container it stands in and for all that are
    articles by name, and less with each step outwards for others.  From the
    best one the search goes outwards while that adds running text, so that a
    title or a part beside it is not lost.
    """
    score = [0.0] * len(containers)
    for box, text, link, _ in texts:
        weight = 0.0 if link else float(len(text))
        share = 1.0
        while box >= 0:
            score[box] += weight * (1.0 if containers[box][2] else share)
            share *= 0.7
            box = containers[box][0]
    best = max(range(len(score)), key=lambda i: (score[i], containers[i][2], i))
    return _widened(containers, texts, {best}).pop(), score[best]


def main_text(page: str, path: str | None) -> str:
    """Text under ``path`` and what belongs to it on this page, or under the
    page's own best container."""
    containers, texts = read_page(page)
    chosen = {i for i, c in enumerate(containers) if c[1] == path}
    for attempt in (_widened(containers, texts, chosen), {best_container(containers, texts)[0]}):
        out = []
        for box, text, _, apart in texts:
            while box >= 0 and box not in attempt:
                box = containers[box][0]
            if box >= 0:
                out.append(f" {text}" if apart and out else text)
        if out:
            return "".join(out)
    return ""


def _votes(batches):
    for batch in batches:
        paths, scores = [], []
        for page in batch.column("html").to_pylist():
            containers, texts = read_page(page or "")
            best, score = best_container(containers, texts)
            paths.append(containers[best][1])
            scores.append(score)
        yield pa.record_batch([batch.column("host"), pa.array(paths, pa.string()), pa.array(scores, pa.float64())], names=["host", "path", "score"])


def _texts(batches):
    for batch in batches:
        out = [main_text(page or "", path) for page, path in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist())]
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(out, pa.string())], names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of each of ``pages`` (page_id, url, html).

    Left out are menus, headers, footers, sidebars, notices, adverts, forms,
    scripts and reader comments.  Character references are decoded, white
    space is folded to single spaces, and blocks are joined in page order by
    one space.  Returns one row per input row: ``page_id``, ``url``, ``text``
    (empty if there is none or html is null) and ``n_chars``.  Pages without a
    host vote among themselves.
    """
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"),
                         F.lower(F.coalesce(F.regexp_extract("url", r"://([^/?#]*)", 1), F.lit(""))).alias("host"))
    votes = pages.select("host", "html").mapInArrow(_votes, "host string, path string, score double")
    won = votes.groupBy("host", "path").agg(F.sum("score").alias("score")).groupBy("host").agg(
        F.max_by("path", F.struct("score", "path")).alias("path"))
    # one short row per host and share: once stored, Spark knows whether they are few enough
    # to go to the pages; if not, a large host's pages still meet them in several tasks
    won = stored(won, "host-paths").withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    pages = pages.withColumn("share", F.pmod(F.xxhash64("page_id", "url"), F.lit(SHARES)).cast("int"))
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(won, ["host", "share"], "left").select("page_id", "url", "html", "path").mapInArrow(
        _texts, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
