"""Main text of web pages, by deducing the template that pages of a host share.

A page is a sequence of tokens: its elements, each known by the path of named
elements down to it, and its blocks of text.  Tokens that occur equally often
on every page of a host have equal occurrence vectors and form a class; a class
that spans most of the host's pages is part of the template.  Template classes
nest by their paths.  What remains between them are slots, whose text varies
from page to page; the element that holds the article's slots is found from how
much varying text lies below it, and an ``article`` or ``main`` element wins.

An occurrence vector is compared by a hash that adds up over pages, so classes
are found with plain aggregations: no host's pages come together in one task,
and a host holding a third of all pages is summed map-side first.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import map_slices, written

#: No match gives back what it has taken, so broken markup takes no longer to read than sound markup.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
                    r"|<[!?][^>]*+(?:>|\Z)|[^<]++|<", re.DOTALL)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_ARTICLE = re.compile(r"/(article|main)\b")
_SPACE = re.compile(r"\s+")

_RAW = {"script", "style", "template", "noscript", "iframe", "textarea", "title", "svg", "object"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements inside a line of text; every other one starts and ends a block.
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
           "i", "img", "input", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span",
           "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that end where another of their kind begins.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
_SCOPES = {"ul", "ol", "dl", "table", "div", "section", "article", "blockquote", "body"}
_ASIDE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
#: Words in a class, id or role that mark what is not the article.
_ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "promotion",
                "banner", "cookie", "cookies", "consent", "gdpr", "notice", "notices", "notification", "alert", "popup",
                "modal", "newsletter", "subscribe", "subscription", "signup", "login", "search", "sidebar", "widget",
                "related", "recommended", "recommendations", "share", "sharing", "social", "menu", "nav", "navbar",
                "navigation", "breadcrumb", "breadcrumbs", "pagination", "footer", "comment", "comments", "reply",
                "replies", "respond", "discussion", "disqus", "complementary", "contentinfo"}
_HEADER_WORDS = {"header", "masthead"}
#: Elements nested deeper than this, which is where browsers stop nesting too, go by the path of the one around them.
_DEEPEST = 512


def blocks(page: str) -> list[tuple[str, str, bool]]:
    """A page's text blocks in order: path of the element around it, text, whether it can be the article's."""
    found, parts, at = [], [], 0
    # Open elements: tag, path, whether the tags around allow an article, and the elements around with telling names.
    stack = [("", "", True, ())]
    # For each element with a telling name, whether the page's first article may still lie in it, and whether it does.
    before_article, overruled, articles = [], set(), 0

    def close_block():
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            found.append((stack[-1][1], text, *stack[-1][2:]))

    while at < len(page) and (token := _TOKEN.match(page, at)):
        at = token.end()
        closing, tag = token[1], (token[2] or "").lower()
        if not tag:
            if token[0][0] != "<" or token[0] == "<":
                parts.append(token[0])
            continue
        if tag in _RAW and not closing:
            if not token[3].endswith("/"):
                end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag in _INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        close_block()
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if stack[-1][0] == "p":  # a paragraph ends where another block starts
            stack.pop()
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in _SIBLINGS.get(tag, ()):
                del stack[i:]
                break
            if stack[i][0] in _SCOPES:
                break
        if tag not in _VOID:
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(token[3])).lower()
            words = set(re.split(r"[^a-z]+", names))
            inside = _ARTICLE.search(stack[-1][1])
            plain = tag not in ("html", "body", "main", "article")
            aside = plain and (tag in _ASIDE_TAGS or not inside and tag == "header")
            marks = stack[-1][3]
            if not plain and tag in ("main", "article"):
                # A name says nothing against the element that holds the article; one after it may hold comments.
                overruled.update(mark for mark in marks if before_article[mark])
                articles += tag == "article"
            elif plain and (words & _ASIDE_WORDS or not inside and words & _HEADER_WORDS):
                marks += (len(before_article),)
                before_article.append(not articles)
            label = "".join("." + name for name in re.sub(r"\d+", "#", names).replace("/", "|").split())
            # A long list of classes is known by its hash, which keeps whole paths short.
            label = tag + (label if len(label) <= 60 else f".{zlib.crc32(label.encode('utf-8', 'replace')):08x}")
            path = f"{stack[-1][1]}/{label}" if len(stack) <= _DEEPEST else stack[-1][1]
            stack.append((tag, path, stack[-1][2] and not aside, marks))
    close_block()
    # Where names would discard the whole page, the one around most of its text belongs to a wrapper and is ignored.
    usable = [(marks, len(text)) for _, text, fits, marks in found if fits]
    while usable and not any(overruled.issuperset(marks) for marks, _ in usable):
        held = Counter()
        for marks, size in usable:
            held[next(mark for mark in marks if mark not in overruled)] += size
        overruled.add(max(held, key=held.get))
    return [(path, text, fits and overruled.issuperset(marks)) for path, text, fits, marks in found]


def _text_hash(text: str) -> int:
    data = text.encode("utf-8", "replace")
    return zlib.crc32(data) << 31 ^ zlib.adler32(data)


def page_tokens(pages: DataFrame) -> DataFrame:
    """(host, page, path, text, n, chars): how often each token occurs on a page.

    ``text`` is a hash of a block, or 0 for the element itself; ``chars`` counts text that can be the article's.
    """
    def counted(batch):
        rows = []
        for host, page, source in zip(*(column.to_pylist() for column in batch.columns)):
            seen, chars = Counter(), Counter()
            for path, text, usable in blocks(source):
                for token in ((path, 0), (path, _text_hash(text))):
                    seen[token] += 1
                    chars[token] += len(text) if usable else 0
            rows += [(host, page, *token, n, chars[token]) for token, n in seen.items()]
        columns = zip(*rows) if rows else [[]] * 6
        kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["host", "page", "path", "text", "n", "chars"])

    return pages.select(host_of("url").alias("host"), F.xxhash64("html"), F.coalesce("html", F.lit(""))).mapInArrow(
        map_slices(counted, 500), "host string, page long, path string, text long, n long, chars long")


def host_of(url: str):
    """Lower-case host of a url; empty for a null url or one without a host."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))


def templates(pages: DataFrame, least_pages: int = 3, many_pages: int = 8, least_share: float = 0.8) -> DataFrame:
    """One row a host: ``main``, the path of the element with the article, and ``fixed``, template text in it.

    Equal pages count as one.  Fixed text is on ``least_share`` of a host's pages, or on all of them where there are
    fewer than ``many_pages``.  Fewer than ``least_pages`` cannot tell a template from a text that was posted twice.
    """
    once = page_tokens(pages).dropDuplicates(["host", "page", "path", "text"])
    tokens = written(once.groupBy("host", "path", "text").agg(
        F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page", "n")).alias("vector"), F.sum("chars").alias("chars")),
        "page-tokens")
    # Tokens with one vector are a class; the most widespread class spans the host's template.
    classes = tokens.groupBy("host", "vector").agg(F.max("pages").alias("spans"), F.count("*").alias("members"))
    hosts = classes.groupBy("host").agg(F.max("spans").alias("host_pages"))
    valid = classes.join(hosts, "host").where(
        (F.col("host_pages") >= least_pages) & (
            F.col("spans") >= F.col("host_pages") * F.when(F.col("host_pages") < many_pages, 1.0).otherwise(least_share)))
    judged = tokens.where("text != 0").join(valid.select("host", "vector", "spans"), ["host", "vector"], "left")
    slots = judged.where("spans is null").groupBy("host", "path").agg(F.sum("chars").alias("chars"))
    # Each element's varying text counts for all elements around it.
    steps = F.split("path", "/")
    above = slots.select("host", "chars", F.explode(F.transform(
        F.sequence(F.lit(2), F.greatest(F.size(steps), F.lit(2))),
        lambda n: F.array_join(F.slice(steps, 1, n), "/"))).alias("main"))
    weighed = above.groupBy("host", "main").agg(F.sum("chars").alias("chars"))
    total = slots.groupBy("host").agg(F.sum("chars").alias("total"))
    named = F.col("main").rlike(r"/(article|main)(\.[^/]*)?$")
    holds = F.col("chars") >= F.lit(0.6) * F.col("total")
    chosen = (weighed.join(total, "host").where("chars > 0").groupBy("host").agg(F.max_by(
        "main", F.struct(named, holds, F.when(holds, F.length("main")).otherwise(0), "chars")).alias("main")))
    fixed = judged.where("spans is not null").groupBy("host").agg(
        F.collect_set(F.struct("path", "text")).alias("fixed"))
    return chosen.join(fixed, "host", "left")


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page: its article's blocks, joined by blank lines.

    A null or empty page, and one without an article, has empty text.
    """
    # The written table's size tells Spark whether it can be broadcast.
    found = written(templates(pages), "page-templates")

    def extracted(batch):
        ids, urls, sources, mains, fixed = (column.to_pylist() for column in batch.columns)
        texts = []
        for source, main, constant in zip(sources, mains, fixed):
            usable = [(path, text) for path, text, fits in blocks(source or "") if fits]
            inside = [x for x in usable if main and (x[0] + "/").startswith(main + "/")]
            # A page that departs from its host's template may still name its article.
            inside = inside or [x for x in usable if _ARTICLE.search(x[0])] or usable
            template = {(x["path"], x["text"]) for x in constant or ()}
            # Within an article element, text that many pages share is the article's own, such as its headings.
            inside = [text for path, text in inside
                      if "/article" in path or (path, _text_hash(text)) not in template]
            texts.append("\n\n".join(inside))
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                           pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", "url", "html", host_of("url").alias("host")).join(found, "host", "left")
    return rows.select(F.col("page_id").cast("long"), "url", "html", "main", "fixed").mapInArrow(
        map_slices(extracted, 500), "page_id long, url string, text string, n_chars long")
