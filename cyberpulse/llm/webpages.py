"""Main text of web pages, with site templates removed.

Pages of one site share menus, banners and footers.  Every container's subtree is
hashed, Spark counts in how many pages of its host each hash occurs, and
subtrees that recur across many pages are deleted before the text is read.
Elements whose name, role or class says that they are not the article (menus,
forms, adverts, comments and so on) go as well, however rare their content.

Paragraphs, headings, table cells and single words are content even if many
pages have them, so only recurring containers are deleted: boxes, sections, lists and
tables, but inside an ``article`` or ``main`` element only those that hold mostly
links.  Pages count as one if their text is the same, so a story that a site shows
under many addresses is no template.
"""

from __future__ import annotations

import hashlib
import html
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyberpulse.llm.common import cut_lineage

# Element names of the HTML standard, by what they mean here.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
LEFT_OUT = frozenset("""head script style noscript template iframe object svg math canvas audio video nav header footer
aside form button select textarea input dialog menu title xmp noembed noframes""".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td
tfoot th thead tr ul caption""".split())
BOXES = frozenset("address center details dir div fieldset section".split())
LISTS = frozenset("dl ol table ul".split())
ARTICLE = frozenset("article main".split())
# What an open element is closed by, where end tags may be left out.
CLOSED_BY = {"p": BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption", "body", "html"},
             "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr", "tbody"},
             "th": {"td", "th", "tr", "tbody"}, "tr": {"tr", "tbody", "tfoot"}, "option": {"option"},
             "head": {"body"}}
# Words of class, id and role values that mark a part as no article text.
MARKED = re.compile(r"""(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|gdpr|popup|modal|
newsletter|subscribe|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead|comments?|commentlist|disqus|respond|
share|sharing|social|related|recommended|widget|pagination|search|login|complementary|contentinfo)(?![a-z])""", re.VERBOSE)
LAYOUT = re.compile(r"\S*(?:has|with|no)-\S*")     # says what stands beside the article, as in "with-sidebar"
COMMENTS = re.compile(r"comments?|commentlist|disqus|respond")
# A quote starts an attribute's value only after an equals sign, and the page may end inside one.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?>=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+)(>|\Z)""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*)))?""")
# An id or a class is often made from a heading or a layout, as in "related-work" or "header-fixed": it marks a part
# only if it has no other words than these.
BESIDE = frozenset("""area articles bar block body bottom box button buttons col column container content desktop div entry form global
icons inner item items js left link links list main message mobile outer overlay page panel placeholder post posts primary right row
secondary section signup site slot sticky stories text thread title toggle top unit wp wrap wrapper""".split())
# Single words that are more often a heading than a part when an article has them as an id.
TOPICS = frozenset("""ad ads banner consent cookie cookies footer gdpr header login menu modal nav navigation notice pagination popup
search social widget""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
SPACE = re.compile(r"\s+")

MIN_PAGES = 5        # pages of a host from which a subtree can be a template
MIN_SHARE = 0.2      # of the host's pages
MANY_PAGES = 1000    # from which it is one whatever the share
BROADCAST_BYTES = 8_000_000     # of templates that every task may hold


@dataclass
class Element:
    name: str
    marked: str = ""            # as no article text: "hidden", "comments", "header" or "part"
    topic: bool = False         # marked as such only outside articles
    parts: list = field(default_factory=list)   # texts and elements in page order

    def digest(self, into: list[tuple["Element", int]]) -> bytes:
        """Hash of names and text of the subtree; adds every element to ``into``."""
        h = hashlib.blake2b(self.name.encode("utf-8", "replace"), digest_size=8)
        for part in self.parts:
            h.update(b"\0" + part.encode("utf-8", "replace") if isinstance(part, str) else b"\1" + part.digest(into))
        value = h.digest()
        into.append((self, int.from_bytes(value, "little", signed=True)))
        return value


def _mark_of(value: str) -> str:
    """What a whole id or class name marks an element as, if anything."""
    words = [word for word in re.split("[^a-z]+", value) if len(word) > 1]
    marks = [word for word in words if MARKED.fullmatch(word)]
    if not marks or not all(word in marks or word in BESIDE for word in words):
        return ""
    if any(COMMENTS.fullmatch(word) for word in marks):
        return "comments"
    return "header" if marks == ["header"] else "part"


def _marks(name: str, attributes: str) -> tuple[str, bool]:
    """What an element is marked as, and whether it is so outside articles only."""
    found, topic = [], False
    for key, *values in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values).lower()
        if key == "hidden" or key == "aria-hidden" and value == "true":
            return "hidden", False
        if key in ("class", "role"):
            found += map(_mark_of, LAYOUT.sub("", value).split())
        if key == "id" and name not in HEADINGS and (mark := _mark_of(LAYOUT.sub("", value))):
            topic |= value in TOPICS
            found.append("" if value in TOPICS else mark)
    found = [mark for mark in found if mark]
    return ("comments" if "comments" in found else found[0], False) if found else ("", topic)


MAX_DEPTH = 200     # deeper elements become their ancestor's direct children


def parse(page: str) -> Element:
    """The element tree of a page; tolerates missing and stray end tags."""
    root = Element("html")
    open_elements = [root]
    at = 0
    while at < len(page):
        tag = TOKEN.search(page, at)
        if tag is None:
            open_elements[-1].parts.append(page[at:])
            break
        if tag.start() > at:
            open_elements[-1].parts.append(page[at:tag.start()])
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if tag[1]:
            if any(e.name == name for e in open_elements[1:]):
                while open_elements.pop().name != name:
                    pass
            continue
        if not tag[4]:
            break   # the page ends inside a tag
        if name == "html":
            continue
        # An element whose end tag is left out may have inline elements open in it.
        for depth in range(len(open_elements) - 1, 0, -1):
            above = open_elements[depth].name
            if name in CLOSED_BY.get(above, ()):
                del open_elements[depth:]
                break
            if above in BLOCKS:
                break
        element = Element(name, *_marks(name, tag[3]))
        open_elements[-1].parts.append(element)
        if name in VOID:
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
            element.parts.append(page[at:end.start() if end else len(page)])
            at = end.end() if end else len(page)
        elif not tag[3].endswith("/") or name in BLOCKS:
            if len(open_elements) < MAX_DEPTH:
                open_elements.append(element)
    return root


def _is_left_out(element: Element, in_article: bool) -> bool:
    if element.name in ("html", "body", "main") or element.name == "article" and element.marked not in ("hidden", "comments"):
        return False
    return element.name in LEFT_OUT or bool(element.marked) or element.topic and not in_article


def _articles(element: Element, through: bool) -> list[Element]:
    """The outermost articles of a subtree.  With ``through``, also those inside parts
    that are otherwise left out, but for hidden ones and comments."""
    found = []
    for part in element.parts:
        if isinstance(part, str):
            continue
        if _is_left_out(part, False):
            if through and part.marked not in ("hidden", "comments"):
                found += _articles(part, through)
        elif part.name in ARTICLE:
            found.append(part)
        else:
            found += _articles(part, through)
    return found


def articles_of(root: Element) -> list[Element]:
    """The articles of a page.  A layout element such as a form or a "wrapper sidebar"
    may hold the whole page, so if there are none outside such parts, those inside count."""
    return _articles(root, False) or _articles(root, True)


def template_candidates(root: Element) -> dict[int, int]:
    """Hashes of the subtrees that may be deleted as templates, by the ``id`` of their elements."""
    elements: list[tuple[Element, int]] = []
    root.digest(elements)
    hashes = {id(e): value for e, value in elements}
    articles = articles_of(root)
    starts = {id(article) for article in articles}
    found = {}

    def walk(element: Element, in_article: bool, in_link: bool) -> tuple[int, int, bool]:
        """Letters in and outside links, and whether the subtree holds an article."""
        links = other = 0
        holds = id(element) in starts
        in_article, in_link = in_article or holds, in_link or element.name == "a"
        for part in element.parts:
            if isinstance(part, str):
                size = len(part) - part.count(" ")
                links, other = (links + size, other) if in_link else (links, other + size)
            elif not _is_left_out(part, in_article):
                own_links, own_other, own_holds = walk(part, in_article, in_link)
                links, other, holds = links + own_links, other + own_other, holds or own_holds
        if not holds and (element.name in BOXES or element.name in LISTS) and (not in_article or links > other):
            found[id(element)] = hashes[id(element)]
        return links, other, holds

    for top in articles or [root]:
        walk(top, False, False)
    return found


def main_text(root: Element, templates: frozenset[int] = frozenset()) -> str:
    """The article's blocks, one to a line.

    If the page has an ``article`` or ``main`` element, only text inside one
    counts; otherwise all text that is left.  A page that holds nothing but
    recurring parts keeps them.
    """
    deleted = {e for e, value in template_candidates(root).items() if value in templates} if templates else ()
    blocks: list[list[str]] = [[]]
    articles = articles_of(root)

    def read(element: Element, headings_only: bool = False) -> None:
        block = element.name in BLOCKS and not headings_only
        if block:
            blocks.append([])
        for part in element.parts:
            if isinstance(part, str):
                if not headings_only:
                    blocks[-1].append(html.unescape(part))
            elif part.name == "br":
                blocks[-1].append(" ")
            elif _is_left_out(part, bool(articles)):
                # An article's own header holds its title.
                if articles and (part.marked == "header" or part.name == "header" and not part.marked):
                    read(part, headings_only=True)
            elif id(part) not in deleted:
                read(part, headings_only and part.name not in HEADINGS)
        if block:
            blocks.append([])

    for element in articles or [root]:
        read(element)
    lines = (SPACE.sub(" ", "".join(block)).strip() for block in blocks)
    text = "\n".join(line for line in lines if line)
    return text if text or not deleted else main_text(root)


def _host(url):
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _containers(pages: DataFrame) -> DataFrame:
    """A row for each different ``subtree`` of each page that can be a template and one
    with none, with the page's columns but ``html`` and a hash of its ``text``."""
    keys = [name for name in pages.columns if name != "html"]

    def convert(batches):
        for batch in batches:
            lists, texts = [], []
            for page in batch.column("html").to_pylist():
                root = parse(page)
                lists.append([None, *set(template_candidates(root).values())])
                text = hashlib.blake2b(main_text(root).encode("utf-8", "replace"), digest_size=8).digest()
                texts.append(int.from_bytes(text, "little", signed=True))
            rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
            yield pa.record_batch([*(batch.column(key).take(pa.array(rows)) for key in keys), pa.array([h for x in lists for h in x], pa.int64()),
                                   pa.array(np.array(texts, dtype=np.int64)[rows])], names=[*keys, "subtree", "text"])

    return pages.where("html is not null").mapInArrow(convert, ", ".join(f"{key} string" for key in keys) + ", subtree long, text long")


def site_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``subtree``, the hash, of every container that recurs on a host.

    It is a template if it occurs in at least ``MIN_PAGES`` pages of the host and
    either in a share of ``MIN_SHARE`` of them or in ``MANY_PAGES``, so that large
    hosts lose the boxes of their sections too.  Pages with the same text count once.
    """
    counted = cut_lineage(_containers(pages.select(_host(F.col("url")).alias("host"), "html")).groupBy("host", "subtree")
                          .agg(F.count_distinct("text").alias("n")).where((F.col("n") >= MIN_PAGES) | F.col("subtree").isNull()))
    total = counted.where("subtree is null").select("host", F.col("n").alias("pages"))
    return (counted.where("subtree is not null").join(total, "host")
            .where(F.col("n") >= F.least(MIN_SHARE * F.col("pages"), F.lit(float(MANY_PAGES)))).select("host", "subtree"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    Character references are decoded, white space inside a block is one blank,
    and blocks are joined by line ends.  A null or empty page has empty text.
    Pages without a host in their address are compared with each other.  Repeated rows
    give repeated results and count as one page of their site.
    """
    own = pages.select(F.col("page_id").cast("long"), "url", "html", _host(F.col("url")).alias("host"))
    templates = cut_lineage(site_templates(pages))
    size = templates.agg(F.sum(F.length("host") + 8)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        by_host = templates.groupBy("host").agg(F.collect_list("subtree").alias("subtrees")).collect()
        known = pages.sparkSession.sparkContext.broadcast({r.host: frozenset(r.subtrees) for r in by_host})
        own = own.withColumn("templates", F.lit(None).cast("array<long>"))
    else:       # every page gets only the templates that it has, found by host and hash
        known = None
        own = own.withColumn("content", F.md5("html"))
        present = (_containers(own.select("host", "content", "html")).join(templates, ["host", "subtree"])
                   .groupBy("host", "content").agg(F.collect_set("subtree").alias("templates")))
        own = own.join(present, ["host", "content"], "left")

    def convert(batches):
        for batch in batches:
            page_id, url, pages, hosts, lists = batch.columns
            texts = [main_text(parse(page), known.value.get(host, frozenset()) if known else frozenset(own or ())) if page else ""
                     for page, host, own in zip(pages.to_pylist(), hosts.to_pylist(), lists.to_pylist())]
            yield pa.record_batch([page_id, url, pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return (own.select("page_id", "url", "html", "host", "templates")
            .mapInArrow(convert, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
