"""Main text of web pages, with each site's templates removed.

A page is read into a tree of elements.  What is never main text goes by its
tag or by what its class and id call it (menus, adverts, notices, reader
comments and the like), unless it holds most of the page and its headline.  What a site repeats on its pages goes by counting:
every container's subtree is hashed, Spark counts the distinct articles of a
host that stand beside it, and subtrees found with many of them are deleted
from all pages.  Pages with the same article text count once, so an article
that a site publishes many times keeps its text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.batches import map_rows
from ledgerscope.operators.components import with_key_value
from ledgerscope.operators.rounds import saved

#: A subtree is a template when it is beside this many distinct articles of its host, and beside the square root of
#: their number: chance repeats need more on a large host, but what one section of it repeats still goes.
MIN_PAGES = 5
#: Elements nested deeper than this count as text of the element at this depth.
MAX_DEPTH = 250

#: Comments, declarations and tags; the second form is for pages with a stray quote, where no quote counts.
_PIECE, _PLAIN_PIECE = (re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][A-Za-z0-9:-]*)({rest})>", re.DOTALL)
                        for rest in (r"""(?:[^>"']|"[^"]*"|'[^']*')*+""", "[^>]*+"))
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_RAW = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in ("script", "style", "textarea", "title", "noscript", "iframe")}
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var".split())
_CONTAINERS = frozenset("aside div dl fieldset footer form header menu nav ol section table ul".split())
_NEVER_TEXT = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object script select style "
                        "svg template textarea title".split())
#: Words of class, id or role that mark what is not main text.
_MARKED = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies "
                    "disqus footer header menu modal nav navbar navigation newsletter notice popup promo related search "
                    "share sharing sidebar social sponsor sponsored subscribe widget".split())
#: Words beside which they describe the element or its page instead ("with-sidebar", "category-social").
_DESCRIBING = frozenset("cat category closed disabled enabled format has layout no open tag type with without".split())
#: Words whose header is the headline's.
_STORY = frozenset("article entry post story".split())
_COMMENTS = frozenset("comment comments disqus".split())
#: An opening tag that ends an open element of the same group.
_CLOSES = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"},
           "dd": {"dt", "dd"}, "option": {"option"}}


@dataclass
class Element:
    tag: str
    #: What class, id and role call the element, by the words of ``_MARKED``.
    marks: frozenset[str] = frozenset()
    inside: list[Element | str] = field(default_factory=list)
    #: Characters of text inside, and the tags among h1, article and main.
    length: int = 0
    holds: frozenset[str] = frozenset()
    #: Whether the element holds most of the page's text.
    large: bool = False


def parse(page: str | None) -> Element:
    """The element tree; unclosed and stray tags are read the way browsers do in the common cases."""
    page = page or ""
    root = Element("html")
    stack, at, too_deep = [root], 0, 0
    start, last, piece = page.find("<"), page.rfind(">"), _PIECE
    while 0 <= start < last or page.startswith("<!--", start) and start >= 0:
        match = piece.match(page, start)
        if not match:
            if piece is _PIECE and re.match("</?[A-Za-z]", page[start:start + 3]):
                # Quotes that never close would make every later tag look for its end over the whole page.
                piece = _PLAIN_PIECE
            else:
                start = page.find("<", start + 1)
            continue
        if start > at:
            stack[-1].inside.append(html.unescape(page[at:start]))
        at = match.end()
        start = page.find("<", at)
        closing, tag, rest = match[1], (match[2] or "").lower(), match[3] or ""
        if not tag:
            continue
        if closing and too_deep:
            too_deep -= 1
            continue
        if closing:
            open_tags = [element.tag for element in stack]
            if tag in open_tags[1:]:
                del stack[len(open_tags) - 1 - open_tags[::-1].index(tag):]
            continue
        if tag in _RAW and not rest.endswith("/"):
            end = _RAW[tag].search(page, at)
            at = end.end() if end else len(page)
            start = page.find("<", at)
            continue
        if tag not in _INLINE and tag not in _VOID:
            # A block ends an open paragraph, and an item the item before it, with what is open inside.
            ends = _CLOSES.get(tag, {"p"})
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in ends:
                    del stack[depth:]
                    break
                if stack[depth].tag not in _INLINE:
                    break
        names = " ".join(filter(None, (part for found in _NAMES.findall(rest) for part in found))).lower() if rest else ""
        element = Element(tag, _marks(names) if names else frozenset())
        stack[-1].inside.append(element)
        if tag not in _VOID and not rest.endswith("/"):
            if len(stack) < MAX_DEPTH:
                stack.append(element)
            else:
                too_deep += 1
    stack[-1].inside.append(html.unescape(page[at:]))
    _measure(root)
    _find_large(root, root.length)
    return root


def _marks(names: str) -> frozenset[str]:
    """Marking words of the names, without those that only describe."""
    found = set()
    for name in names.split():
        words = set(re.split(r"[^a-z0-9]+", name))
        if marked := words & _MARKED:
            if words.isdisjoint(_DESCRIBING) and not (marked == {"header"} and words & _STORY):
                found |= marked
    return frozenset(found)


def _measure(element: Element) -> None:
    holds = {element.tag} & {"h1", "article", "main"}
    for part in element.inside:
        if isinstance(part, str):
            element.length += len(part)
        elif part.tag not in _NEVER_TEXT:
            _measure(part)
            element.length += part.length
            holds |= part.holds
    element.holds = frozenset(holds)


def _find_large(element: Element, total: int) -> None:
    """Marks the chain of elements that hold more than half of the page's text."""
    while element:
        element.large = True
        element = next((part for part in element.inside if isinstance(part, Element) and 2 * part.length > total), None)


def _hash(element: Element, seen: dict[int, int]) -> int:
    """Hash of a subtree's tags and words; ``seen`` collects those of containers by object."""
    state = xxhash.xxh64(element.tag)
    for part in element.inside:
        if isinstance(part, str):
            state.update(" ".join(part.split()))
        else:
            state.update(_hash(part, seen).to_bytes(8, "little"))
    value = state.intdigest()
    if element.tag in _CONTAINERS:
        seen[id(element)] = value - (1 << 63)
    return value


def article_and_containers(page: str | None) -> tuple[int, list[int]]:
    """Hash of the main text, and those of the containers that hold text and aren't already left out by rule."""
    root = parse(page)
    seen: dict[int, int] = {}
    _hash(root, seen)
    article = xxhash.xxh64_intdigest(_text_of(root, {}, frozenset(), compare=False).encode("utf-8", "surrogatepass"))
    return article - (1 << 63), sorted({seen[id(e)] for e in _text_elements(root, False) if id(e) in seen})


def _left_out(element: Element, in_article: bool) -> bool:
    if element.tag in _NEVER_TEXT or element.tag == "header" and not in_article:
        return True
    marks = element.marks - {"header"} if in_article else element.marks
    # Long reader comments can outweigh the article, and be articles themselves, but have no headline.
    wraps_page = element.large and ("h1" in element.holds or element.holds and marks.isdisjoint(_COMMENTS))
    return bool(marks) and not wraps_page and element.tag not in ("html", "body", "main")


def _text_elements(element: Element, in_article: bool) -> Iterator[Element]:
    for part in element.inside:
        if isinstance(part, Element) and not _left_out(part, in_article):
            yield part
            yield from _text_elements(part, in_article or part.tag in ("article", "main"))


def main_text(page: str | None, templates: frozenset[int] = frozenset()) -> str:
    """Blocks of the main text, two line ends apart.

    If the page has a ``main`` element, only its inside counts.  If there are
    articles, only they count, unless they lack a headline and the text beside
    them is longer: then they are teasers of other pages.
    """
    root = parse(page)
    seen: dict[int, int] = {}
    if templates:
        _hash(root, seen)
    return _text_of(root, seen, templates)


def _text_of(root: Element, seen: dict[int, int], templates: frozenset[int], compare: bool = True) -> str:
    def read(tops: list[Element], skipped: frozenset[int]) -> str:
        blocks: list[list[str]] = [[]]

        def add(element: Element, in_article: bool) -> None:
            for part in element.inside:
                if isinstance(part, str):
                    blocks[-1].append(part)
                elif part.tag == "br":
                    blocks[-1].append(" ")
                elif part.tag in _VOID:
                    if part.tag != "img":
                        blocks.append([])
                elif not _left_out(part, in_article) and id(part) not in skipped and seen.get(id(part)) not in templates:
                    inline = part.tag in _INLINE
                    if not inline:
                        blocks.append([])
                    add(part, in_article or part.tag in ("article", "main"))
                    if not inline:
                        blocks.append([])
                elif part.tag not in _INLINE:
                    blocks.append([])

        for top in tops:
            blocks.append([])
            add(top, top is not root)
        return "\n\n".join(filter(None, (" ".join("".join(block).split()) for block in blocks)))

    def outermost(tops: list[Element], tag: str) -> list[Element]:
        elements = [e for top in tops for e in _text_elements(top, top is not root) if e.tag == tag]
        nested = {id(inner) for e in elements for inner in _text_elements(e, True)}
        return [e for e in elements if id(e) not in nested]

    tops = outermost([root], "main") or [root]
    articles = outermost(tops, "article")
    if not articles:
        return read(tops, frozenset())
    text = read(articles, frozenset())
    if not compare or any("h1" in article.holds for article in articles):
        return text
    beside = read(tops, frozenset(id(article) for article in articles))
    return beside if len(beside) > len(text) else text


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """``id_col``, ``url_col``, ``text`` and ``n_chars`` of every page.

    Templates are counted per host over its distinct article texts; pages
    without a readable host share one.  Null pages and pages without main text have empty text.
    Rows that share an id lose the templates of both; rows without an id lose
    none.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1), F.lit("")))
    kind = pages.schema[id_col].dataType.simpleString()
    found = saved(map_rows(pages.select(F.col(id_col).alias("id"), host.alias("host"), html_col), ["id", "host", html_col],
                           f"id {kind}, host string, article bigint, hashes array<bigint>", lambda ids, hosts, texts: (
                               ids, hosts, *zip(*map(article_and_containers, texts)))), "page-subtrees")
    sizes = found.groupBy("host").agg(F.count_distinct("article").alias("pages")).filter(F.col("pages") >= min_pages)
    subtrees = found.filter(F.col("id").isNotNull()).select("id", "host", "article", F.explode("hashes").alias("hash")).select(
        "id", "article", F.struct("host", "hash").alias("subtree"))
    counted = subtrees.groupBy("subtree").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("article").alias("articles")
                                              ).filter(F.col("articles") >= min_pages)
    templates = saved(counted.join(sizes, counted["subtree.host"] == sizes["host"]).filter(
        F.col("articles") >= F.sqrt("pages")).select("subtree", "n", F.lit(True).alias("template")), "site-templates")
    total = templates.agg(F.sum("n")).first()[0] or 0
    of_page = with_key_value(subtrees.drop("article"), templates, "subtree", "template", total).groupBy("id").agg(
        F.collect_set("subtree.hash").alias("templates"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))

    def extract(ids, urls, texts, lists):
        out = [main_text(text, frozenset(hashes or ())) for text, hashes in zip(texts, lists)]
        return ids, urls, out, [len(text) for text in out]

    return map_rows(rows.join(of_page, "id", "left"), ["id", "url", "html", "templates"],
                    f"id {kind}, url string, text string, n_chars bigint", extract
                    ).withColumnsRenamed({"id": id_col, "url": url_col})
