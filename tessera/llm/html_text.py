"""Main text of web pages, with site templates found by counting.

Pages of one site share menus, notices and adverts.  Every container element of
every page is hashed with all that it holds, Spark counts in how many pages of
the same host each hash occurs, and containers that recur in many of them are
deleted.  Elements whose tag or class says that they are no part of the article
(menus, forms, comments) go too, however rare.  The text of the ``article`` or
``main`` element is what remains, or that of the whole body without one.

Paragraphs, headings and other blocks of running text are never deleted alone:
an article may well repeat a sentence of other pages.  Pages with one and the
same article count once, so copies of an article do not make it a template.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cached_property
from hashlib import blake2b
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.ordering import checkpointed
from tessera.llm.batches import map_batches

#: A container is a template when this share of a host's pages, and at least MIN_PAGES, have it.
TEMPLATE_SHARE = 0.1
MIN_PAGES = 5

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|iframe|noscript|template|svg|xmp)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)(?:>|\Z)"
    r"|<(?P<end2>/?)(?P<tag2>[a-z][^\s/>]*)[^>]*+(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role|hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr img".split())
#: Elements that never belong to an article's text.
DROPPED = frozenset("nav aside footer form head button select menu dialog object canvas".split())
ARTICLE = frozenset(("article", "main"))
CONTAINERS = frozenset("div section aside nav header footer form ul ol table figure details center".split())
#: A start tag closes an open element of these kinds, up to the nearest boundary.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
BOUNDARIES = frozenset("ul ol dl table article main section div body".split())
COMMENTS = re.compile(r"^(?:comments?|disqus|respond|replies|reader-?comments?)(?:[-_].*)?$|[-_]comments?$")
ASIDE_NAMES = re.compile(
    r"^(?:ads?|advert\w*|sponsor\w*|promo\w*|banners?|side-?bar|cookies?|consent|gdpr|notices?|newsletter|subscribe|sign-?up|"
    r"share|sharing|social|bread-?crumbs?|menus?|nav\w*|pagination|pager|related|recommended|pop-?up|modal|widget|footer|"
    r"top-?bar|tool-?bar|skip-?link|paywall|contentinfo|complementary|navigation|search|form|alert)(?:[-_].*)?$|"
    r"^(?:site|page|global)[-_]?(?:header|footer|nav|menu|notice|banner)$|[-_](?:ads?|advert|sidebar|menu|nav|notice|footer|banner|cookies?)$")


class Page:
    """The elements of a page with their extents, and its text runs."""

    def __init__(self, html: str):
        self.html = html
        self.tags, self.parents, self.starts, self.ends = ["#root"], [-1], [0], [len(html)]
        self.dropped: list[str] = [""]
        self.inside = [False]  # whether the element is or lies in an article or main element
        self.open_tags: Counter = Counter()
        self.runs: list[tuple[int, str]] = []
        stack, at = [0], 0
        for m in _MARKUP.finditer(html):
            if m.start() > at:
                self.runs.append((stack[-1], html[at:m.start()]))
            at = m.end()
            tag = (m["tag"] or m["tag2"] or "").lower()
            if not tag:
                continue
            if tag not in INLINE:
                self.runs.append((stack[-1], " "))
            if m["end"] or m["end2"]:
                self._close(stack, (tag,), m.end(), ())
                continue
            if tag not in INLINE and tag not in VOID or tag == "hr":
                self._close(stack, ("p",), m.start(), BOUNDARIES)
            if tag in CLOSES:
                self._close(stack, CLOSES[tag], m.start(), BOUNDARIES)
            if tag in VOID or (m["attributes"] or "").endswith("/") and tag not in CONTAINERS:
                continue
            self._open(stack, tag, m["attributes"] or "", m.start())
        self.runs.append((stack[-1], html[at:]))

    def _close(self, stack, tags, end, boundaries) -> None:
        if not any(self.open_tags[tag] for tag in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            tag = self.tags[stack[depth]]
            if tag in tags:
                for node in stack[depth:]:
                    self.ends[node] = end
                    self.open_tags[self.tags[node]] -= 1
                del stack[depth:]
                return
            if tag in boundaries:
                return

    def _open(self, stack, tag, attributes, start) -> None:
        why = "tag" if tag in DROPPED else ""
        in_article = self.inside[stack[-1]]
        if tag == "header" and not in_article:
            why = "tag"
        if attributes and not why:
            why = _named(tag, attributes, in_article)
        if tag in ARTICLE and not why:
            for node in stack:
                # A frame around the article may be named after what else it holds, as in "with-sidebar".
                if self.dropped[node] == "name":
                    self.dropped[node] = ""
        stack.append(len(self.tags))
        self.tags.append(tag)
        self.open_tags[tag] += 1
        self.inside.append(in_article or tag in ARTICLE)
        self.parents.append(stack[-2])
        self.starts.append(start)
        self.ends.append(len(self.html))
        self.dropped.append(why)

    def text(self, templates=frozenset()) -> str:
        """The article's text without dropped elements and templates; white space is one space."""
        gone, scope = [False] * len(self.tags), [""] * len(self.tags)
        for n in range(1, len(self.tags)):
            up, tag = self.parents[n], self.tags[n]
            gone[n] = gone[up] or bool(self.dropped[n])
            scope[n] = tag if tag in ARTICLE and scope[up] != "article" else scope[up]
            if not gone[n] and templates and tag in CONTAINERS and not self.inside[n]:
                gone[n] = self.hashes[n] in templates
        for wanted in ("article", "main", None):
            text = unescape("".join(t for n, t in self.runs if not gone[n] and (wanted is None or scope[n] == wanted)))
            if text and not text.isspace():
                return " ".join(text.split())
        return ""

    @cached_property
    def hashes(self) -> list[int]:
        """A hash of every element with all that it holds, put together from those of its children."""
        parts: list[list[bytes]] = [[] for _ in self.tags]
        at, found = list(self.ends), [0] * len(self.tags)
        for n in range(len(self.tags) - 1, -1, -1):
            # All children stand behind their parent and are done; they come last to first.
            own = parts[n]
            own.append(" ".join(self.html[self.starts[n]:max(at[n], self.starts[n])].split()).encode("utf-8", "replace"))
            digest = blake2b(b"\0".join(own), digest_size=8).digest()
            found[n] = int.from_bytes(digest, "little", signed=True)
            up = self.parents[n]
            if up >= 0:
                behind = self.html[min(self.ends[n], at[up]):at[up]]
                parts[up] += [" ".join(behind.split()).encode("utf-8", "replace"), digest]
                at[up] = self.starts[n]
        return found

    def containers(self) -> list[int]:
        """Distinct hashes of the page's containers outside its article."""
        return sorted({self.hashes[n] for n, tag in enumerate(self.tags) if tag in CONTAINERS and not self.inside[n]})


def _named(tag: str, attributes: str, in_article: bool) -> str:
    """Why an element's class, id, role or style tells that it is no part of an article, if it does.
    Inside an article only hidden elements and comments are known by their names."""
    for name, value in _NAMES.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "style" and re.search(r"display\s*:\s*none", value):
            return "hidden"
        if name in ("class", "id", "role") and tag not in ("html", "body"):
            for word in value.split():
                if COMMENTS.search(word):
                    return "comments"
                if tag not in ARTICLE and not in_article and ASIDE_NAMES.search(word) and not word.startswith(("with-", "has-", "no-")):
                    return "name"
    return ""


def site_templates(pages: DataFrame, share: float = TEMPLATE_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``host, templates``: hashes of the containers that recur across each host's pages (``host, html``).

    A host's list holds at most ``1 / share`` times the mean number of containers of its pages.
    """
    def run(batches):
        for batch in batches:
            rows = []
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                page = Page(html)
                article = int.from_bytes(blake2b(page.text().encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
                rows.append((host, article, page.containers()))
            yield dict(zip(("host", "article", "containers"), zip(*rows))) if rows else {"host": [], "article": [], "containers": []}

    found = checkpointed(map_batches(pages.where("host <> ''").select("host", "html"), run,
                                     "host string, article long, containers array<bigint>"))
    sizes = found.groupBy("host", "article").agg(F.lit(1).alias("one")).groupBy("host").agg(F.count("one").alias("pages"))
    recurring = (found.select("host", "article", F.explode("containers").alias("container")).distinct()
                 .groupBy("host", "container").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages))
    return (recurring.join(sizes, "host").where(F.col("n") >= share * F.col("pages"))
            .groupBy("host").agg(F.collect_list("container").alias("templates")))


def main_texts(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key, url, text, n_chars`` of every row; a null page has an empty text.

    Pages without a host in their url are read without site templates.
    """
    source = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"),
                          F.lower(F.coalesce(F.regexp_extract(url, r"^\s*[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))).alias("host"))
    templates = checkpointed(site_templates(source))
    kind = source.schema["key"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            texts = [Page(h).text(frozenset(t or ())) for h, t in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield {"key": batch.column(0), "url": batch.column(1), "text": texts, "n_chars": [len(t) for t in texts]}

    joined = source.join(templates, "host", "left").select("key", "url", "html", "templates")
    return map_batches(joined, run, f"key {kind}, url string, text string, n_chars long").withColumnRenamed("key", key)
