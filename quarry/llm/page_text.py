"""Main text of web pages by removal of site templates.

Each page's element subtrees are hashed, and Spark counts on how many different pages of a
host each of them occurs. Subtrees that recur on a good share of the host's pages are the
site's template and are deleted.
Elements that are never article text by their very kind or name (menus, footers, forms,
adverts, reader comments, ...) go as well, so that a site with few pages comes out clean too.

Where a page marks its article, nothing in the article is deleted for recurring, since many
articles may share a passage.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import broadcast_if_small, identified, stored

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Never article text, wherever they stand.
DROPPED = frozenset(
    "aside button dialog footer head iframe input menu nav noscript object option script select style svg template textarea title".split()
)
#: Class names and ids that give an element away.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer login menu "
    "modal nav navbar navigation newsletter notice overlay popup promo related reply share sidebar signup social sponsor sponsored subscribe widget".split()
)
#: What may follow one of them in a longer name, as in ``comment-list`` (a layout's ``has-sidebar`` drops nothing).
DROPPED_PARTS = frozenset(
    "area banner bar block box buttons container content form inner item items links list modal notice panel popup posts section slot stories thread unit widget wrapper".split()
)
#: Those that are templates only outside the article, since articles have headers of their own.
OUTER_NAMES = frozenset(("header", "masthead", "topbar"))
ARTICLES = frozenset(("article", "main"))
#: What a head may hold; anything else begins the body, even where the head isn't closed.
HEAD_CONTENT = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
#: Text in the page's article, and in one that is, or stands in, an element to drop.
OWN, SPARE = 1, 2
#: Text in a form outside any article. Some sites put their whole page into one.
FORM = 3
#: Starting one of these ends an open element of the listed kinds.
CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
CONTAINERS = BLOCKS - {"body", "html", "article", "main"}


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*+>""", re.S)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content isn't markup.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())


def _names_dropped(names: set[str]) -> bool:
    """Whether a class name or id is, or begins with, one that gives an element away."""
    if names & DROPPED_NAMES:
        return True
    parts = [re.split("[-_]+", name) for name in names]
    return any(len(p) > 1 and p[0] in DROPPED_NAMES and p[1] in DROPPED_PARTS for p in parts)


class _Page:
    """Text blocks of a page, each with the subtrees that hold it."""

    def __init__(self, html: str):
        self.open: list[tuple[str, int, bool, int, int]] = []  # tag, place in parts, dropped, in an article or form (OWN, SPARE, FORM or 0), number
        self.parts: list[str] = []
        self.subtrees: dict[int, int] = {}  # element's number: hash
        self.blocks: list[tuple[list[str], tuple[int, ...], int]] = []
        self.has_article = self.has_mark = False
        self.fresh = True
        self.count = at = 0
        while found := TAG.search(html, at):
            self._data(html[at : found.start()])
            at = found.end()
            if found[2]:
                tag = found[2].lower()
                if found[1]:
                    self._close(tag)
                else:
                    self._start(tag, found[3])
                    if tag in RAW:
                        end = re.compile(f"</{tag}", re.I).search(html, at)
                        at = end.start() if end else len(html)
        self._data(html[at:])
        self._end(0)

    def _start(self, tag: str, attributes: str) -> None:
        if self.open and (tag == "body" or self.open[-1][0] == "head" and tag not in HEAD_CONTENT):
            self._close("head")
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in CLOSES.get(tag, ()):
                self._end(k)
                break
            if self.open[k][0] in CONTAINERS and self.open[k][0] != "p":
                break
        self.fresh |= tag in BLOCKS
        self.parts.append(f"<{tag}>")
        if tag in VOID:
            if tag == "br":
                self._data(" ")
            return
        dropped, inside = self.open[-1][2:4] if self.open else (False, 0)
        given = {name.lower(): "".join(values).lower() for name, *values in NAMES.findall(attributes)} if "=" in attributes else {}
        if tag not in ("html", "body"):
            names = set(f"{given.get('class', '')} {given.get('id', '')}".split()) if given else frozenset()
            outside = inside not in (OWN, SPARE)
            dropped |= tag in DROPPED or _names_dropped(names) or outside and (tag == "header" or bool(names & OUTER_NAMES))
            if tag == "form":
                dropped, inside = dropped or not outside, FORM if outside else inside
        if tag in ARTICLES or given.get("role") == "main":
            if dropped:
                dropped, inside = False, SPARE
            elif inside != SPARE:
                inside, self.has_mark = OWN, True
                self.has_article |= tag == "article"
        self.count += 1
        self.open.append((tag, len(self.parts) - 1, dropped, inside, self.count))

    def _close(self, tag: str) -> None:
        self.fresh |= tag in BLOCKS
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self._end(k)
                break

    def _data(self, data: str) -> None:
        if not data:
            return
        if self.open and self.open[-1][0] == "head" and not data.isspace():
            self._close("head")
        self.parts.append(data)
        dropped, inside = self.open[-1][2:4] if self.open else (False, 0)
        if dropped:
            return
        if self.fresh or not self.blocks:
            self.blocks.append(([], tuple(x[4] for x in self.open), inside))
            self.fresh = False
        self.blocks[-1][0].append(unescape(data) if "&" in data else data)

    def _end(self, at: int) -> None:
        """Close the open elements from place ``at`` on."""
        for tag, start, _, inside, number in reversed(self.open[at:]):
            if tag in CONTAINERS and inside not in (OWN, SPARE):
                self.subtrees[number] = _hash("".join(self.parts[start:]))
            self.fresh |= tag in BLOCKS
        del self.open[at:]

    def lines(self) -> list[tuple[str, list[int]]]:
        """The article's blocks, without an article the page's, and the hashes of the subtrees that hold each.

        An article in an element to drop counts only if the page has no other: it may be a
        reader's comment, or the main one in an oddly named wrapper. Forms count if a page
        without an article has most of its text in them.
        """
        found = []
        sizes = {FORM: 0, 0: 0}
        for words, _, inside in self.blocks:
            if inside in sizes:
                sizes[inside] += sum(map(len, words))
        takes = {OWN: True, SPARE: not self.has_article, FORM: not self.has_mark and sizes[FORM] > sizes[0], 0: not self.has_mark}
        for words, holders, inside in self.blocks:
            if takes[inside]:
                line = " ".join("".join(words).split())
                if line:
                    found.append((line, [self.subtrees[h] for h in holders if h in self.subtrees]))
        return found


def page_texts(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", min_pages: int = 8, min_share: float = 0.1) -> DataFrame:
    """Each page's main text: ``key, url, text, n_chars``.

    A subtree is template if at least ``min_pages`` pages of its host with different texts
    have it, and at least the share ``min_share`` of all such pages; copies of one page count
    once. Nothing inside a marked article is template. Character references are decoded, white space
    within a block becomes one space, blocks are joined by a line break in page order. A page
    without article text, or with a null html, has an empty text. Pages without a host share
    an empty one. Every row gives one row; other columns are left out.
    """
    block = pa.struct([("text", pa.string()), ("holders", pa.list_(pa.int64()))])
    parsed_type = pa.struct([("content", pa.int64()), ("subtrees", pa.list_(pa.int64())), ("blocks", pa.list_(block))])

    @F.arrow_udf("struct<content: bigint, subtrees: array<bigint>, blocks: array<struct<text: string, holders: array<bigint>>>>")
    def parsed(pages: pa.Array) -> pa.Array:
        found = []
        for value in pages:
            page = _Page(value.as_py() or "")
            lines = page.lines()
            content = _hash("\n".join(line for line, _ in lines))
            found.append({"content": content, "subtrees": list(set(page.subtrees.values())), "blocks": [{"text": t, "holders": h} for t, h in lines]})
        return pa.array(found, parsed_type)

    host = F.lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))
    source = identified(pages).select("_row", F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"), parsed(html).alias("p"))
    read = stored(source.select("_row", "key", "url", "host", "p.*"), "pages")
    subtrees = read.select("_row", "host", "content", F.explode("subtrees").alias("subtree"))
    # hosts so large that the share asks for more than ``min_pages``
    sizes = read.select("host", "content").distinct().groupBy("host").agg((F.count("*") * min_share).alias("least")).where(F.col("least") > min_pages)
    recurring = subtrees.select("host", "subtree", "content").distinct().groupBy("host", "subtree").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages)
    template = recurring.join(broadcast_if_small(stored(sizes, "hosts")), "host", "left").where("least is null or pages >= least").select("host", "subtree")
    # only pages with a subtree that holds text have to look up their templates
    held = F.exists("blocks", lambda b: F.size(b["holders"]) > 0)
    own = subtrees.join(template, ["host", "subtree"]).groupBy("_row").agg(F.collect_list("subtree").alias("template"))
    looked_up = read.where(held).join(own, "_row", "left").withColumn("template", F.coalesce("template", F.array().cast("array<bigint>")))
    left = looked_up.withColumn("blocks", F.filter("blocks", lambda b: ~F.arrays_overlap(b["holders"], F.col("template"))))
    texts = read.where(~held).select("key", "url", "blocks").unionByName(left.select("key", "url", "blocks"))
    text = F.array_join(F.col("blocks.text"), "\n")
    return texts.select(F.col("key").alias(key), F.col("url").alias(url), text.alias("text"), F.length(text).cast("long").alias("n_chars"))
