"""Main text of web pages, without what the templates of their sites repeat.

Every element's subtree is hashed and counted per host. Subtrees that recur on
many different pages of a host belong to its template and are deleted, together
with elements whose tag or class says that they aren't part of the article.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstmatch.session import stored
from burstmatch.llm.urls import url_host

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|iframe|noscript|xmp|noembed|noframes)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z][^>]*+>|<[!?/][^>]*+>", re.S | re.I)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

# Elements that stand in a line of text; all others start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                   "nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold the main text.
DROPPED = frozenset("aside button canvas datalist dialog fieldset footer head map menu nav object select "
                    "svg template audio video".split())
# Words in a class, id or role that mark such an element, and those that may stand
# beside them in its name, as in "reader-comments". Names with other words hold the
# text: "has-sidebar", "content-with-sidebar".
DROPPED_WORDS = frozenset(
    "ad ads adbox advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice "
    "pagination popup promo promoted recommended related respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget widgets".split())
BESIDE_THEM = frozenset(
    "area articles bar block bottom box button buttons consent container form global group icons inner left "
    "links list main message mobile outer page panel post posts primary reader right secondary section side site "
    "slot thread top unit user wrap wrapper".split())
ARTICLE = frozenset(("article", "main"))
# Elements that no name drops.
_NEVER_BY_NAME = frozenset(("html", "body", *ARTICLE))
# A start tag that ends an open element of the same kind.
_CLOSED_BY = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"),
              "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_NOT_IN_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                      "header hr main nav ol pre section table ul".split())


# What is known about an element that its name, or being a form, speaks against.
_UNWANTED, _IF_NOTHING_ELSE, _WANTED = range(3)


class _Element:
    __slots__ = ("tag", "dropped", "in_article", "first_block", "content", "doubted", "outer", "worth")

    def __init__(self, tag: str, dropped: bool, in_article: bool, first_block: int,
                 outer: _Element | None = None, doubtful: bool = False):
        self.tag, self.dropped, self.in_article, self.first_block = tag, dropped, in_article, first_block
        self.content = blake2b(tag.encode(), digest_size=8)
        # The next doubtful elements: this one or around it, and around that one.
        self.doubted, self.outer = self if doubtful else outer, outer
        self.worth = _IF_NOTHING_ELSE if tag == "form" else _UNWANTED


def _worth(doubted: _Element | None) -> int:
    """The least worth of a doubtful element and those around it."""
    worth = _WANTED
    while doubted:
        worth, doubted = min(worth, doubted.worth), doubted.outer
    return worth


def _holds_article(doubted: _Element | None, tag: str) -> None:
    """Lists of related pages and comments are articles too, so one in an element
    of such a name only counts where the page has no other."""
    while doubted:
        found = _WANTED if tag == "main" or doubted.tag == "form" else _IF_NOTHING_ELSE
        doubted.worth, doubted = max(doubted.worth, found), doubted.outer


@functools.lru_cache(maxsize=10_000)
def _unwanted_name(attributes: str) -> bool:
    names = [set(name.split("-")) for found in _NAMES.findall(attributes) for value in found
             for name in value.lower().replace("_", "-").split()]
    return any(name & DROPPED_WORDS and name <= DROPPED_WORDS | BESIDE_THEM for name in names)


def read_page(html: str, on_subtree: Callable[[int], bool] | None = None) -> list[str]:
    """The text blocks of a page, in order.

    ``on_subtree`` gets the hash of each closed element that could belong to the
    template; it returns whether to delete the element. Nothing inside an article
    could, however often it recurs. If the page has an article or main element with
    text, only the blocks in it are returned; one in an element of an unwanted name
    counts if the page has no other text. A form counts if it holds an article or
    most of the page's text.
    """
    blocks: list[tuple[str, bool, _Element | None]] = []
    text: list[str] = []
    stack = [_Element("", False, False, 0)]

    def end_block() -> None:
        block = " ".join(unescape("".join(text)).split()) if text else ""
        text.clear()
        if block:
            top = stack[-1]
            top.content.update(block.encode(errors="replace"))
            if not top.dropped:
                blocks.append((block, top.in_article, top.doubted))

    def close(element: _Element) -> None:
        digest = element.content.digest()
        stack[-1].content.update(digest)
        candidate = not element.dropped and len(blocks) > element.first_block and _worth(element.doubted) and \
            element.tag not in ("html", "body") and not element.in_article
        if candidate and on_subtree and on_subtree(int.from_bytes(digest, "little", signed=True)):
            del blocks[element.first_block:]

    def pop_to(tags: tuple[str, ...], stop: tuple[str, ...] = ()) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                end_block()
                while len(stack) > depth:
                    close(stack.pop())
                return
            if stack[depth].tag in stop:
                return

    at = 0
    for found in _MARKUP.finditer(html):
        if found.start() > at:
            text.append(html[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
        elif found[2]:
            pop_to((tag,))
        else:
            end_block()
            if tag in _NOT_IN_P:
                pop_to(("p",), ("table", "td", "button"))
            if tag in _CLOSED_BY:
                pop_to(_CLOSED_BY[tag], ("ul", "ol", "dl", "table", "select", "article", "div", "section"))
            if tag not in VOID:
                top = stack[-1]
                in_article = top.in_article or tag in ARTICLE
                dropped = top.dropped or tag in DROPPED or (tag == "header" and not in_article)
                if tag in ARTICLE and not dropped:
                    _holds_article(top.doubted, tag)
                doubtful = not dropped and tag not in _NEVER_BY_NAME and (tag == "form" or _unwanted_name(found[4]))
                stack.append(_Element(tag, dropped, in_article, len(blocks), top.doubted, doubtful))
    text.append(html[at:])
    end_block()
    while len(stack) > 1:
        close(stack.pop())
    in_forms: dict[_Element, int] = {}
    total = 0
    for block, _, doubted in blocks:
        if _worth(doubted):
            total += len(block)
            while doubted:
                if doubted.tag == "form" and doubted.worth == _IF_NOTHING_ELSE:
                    in_forms[doubted] = in_forms.get(doubted, 0) + len(block)
                doubted = doubted.outer
    for form, size in in_forms.items():
        form.worth = _WANTED if 2 * size > total else _UNWANTED
    judged = [(block, inside, _worth(doubted)) for block, inside, doubted in blocks]
    return ([block for block, inside, worth in judged if inside and worth == _WANTED]
            or [block for block, _, worth in judged if worth == _WANTED]
            or [block for block, inside, worth in judged if inside and worth == _IF_NOTHING_ELSE])


def template_subtrees(pages: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """``key, page, subtrees``: which subtrees of a page at least ``min_pages``
    pages and ``min_share`` of all pages of its host have, from rows of ``key,
    page, host, html``. Pages of equal text count once, so that a text under many
    URLs isn't taken for template. ``page`` tells rows of equal keys apart; pages
    without such subtrees are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, contents, subtrees = [], [], []
            for row, html in enumerate(batch.column(3).to_pylist()):
                found: set[int] = set()
                text = "\n".join(read_page(html or "", lambda subtree: found.add(subtree)))
                content = blake2b(text.encode(errors="replace"), digest_size=8).digest()
                # The row without a subtree stands for the page itself.
                rows += [row] * (len(found) + 1)
                contents += [int.from_bytes(content, "little", signed=True)] * (len(found) + 1)
                subtrees += [None, *found]
            row = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(row) for i in range(3)), pa.array(contents, pa.int64()),
                 pa.array(subtrees, pa.int64())], ["key", "page", "host", "content", "subtree"])

    kind = pages.schema["key"].dataType.simpleString()
    found = stored(pages.select("key", "page", "host", "html").mapInArrow(
        run, f"key {kind}, page long, host string, content long, subtree long"), "page-subtrees")
    common = stored(found.select("host", "subtree", "content").distinct().groupBy("host", "subtree")
                    .agg(F.count("*").alias("n")).where(F.col("n") >= min_pages), "common-subtrees")
    # Only on large hosts does the share ask for more than min_pages.
    large = common.where(F.col("subtree").isNull() & (F.col("n") * min_share > min_pages)).select(
        "host", (F.col("n") * min_share).alias("least"))
    template = common.join(large, "host", "left").where(F.col("n") >= F.coalesce("least", F.lit(0.0)))
    return (found.join(template.select("host", "subtree"), ["host", "subtree"]).groupBy("key", "page")
            .agg(F.collect_set("subtree").alias("subtrees")))


def extract_main_text(pages: DataFrame, min_pages: int = 10, min_share: float = 0.05, html: str = "html",
                      url: str = "url", key: str = "page_id") -> DataFrame:
    """``key, url, text, n_chars`` for every row of ``pages``.

    ``text`` joins the blocks of the main text by an empty line: character
    references decoded, white space inside a block turned into one space. It is
    empty for a null or empty page. ``min_pages`` is how many pages of a host,
    and ``min_share`` which part of them, must share a subtree for it to be
    template; pages of equal text count once. Rows with equal keys are read
    each on its own; other columns are ignored.
    """
    host = url_host(F.col(url))
    rows = pages.select(F.col(key).alias("key"), F.xxhash64(host, F.col(html)).alias("page"),
                        F.col(url).alias("url"), host.alias("host"), F.col(html).alias("html"))
    # Listed by page, not by host: the template of a large site may have any size.
    templates = stored(template_subtrees(rows, min_pages, min_share), "page-templates").select(
        F.col("key").alias("of"), F.col("page").alias("of_page"), "subtrees")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, subtrees in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                template = frozenset(subtrees or ())
                texts.append("\n\n".join(read_page(page or "", template.__contains__)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["key", "url", "text"])

    kind = rows.schema["key"].dataType.simpleString()
    out = (rows.join(templates, F.col("key").eqNullSafe(F.col("of")) & (F.col("page") == F.col("of_page")), "left")
           .select("key", "url", "html", "subtrees")
           .mapInArrow(run, f"key {kind}, url string, text string"))
    return out.select(F.col("key").alias(key), "url", "text", F.length("text").cast("long").alias("n_chars"))
