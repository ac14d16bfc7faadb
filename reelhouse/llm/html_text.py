"""Main text of web pages, with site templates removed.

Each element's subtree is hashed, and Spark counts on how many pages of a host
the same subtree stands. Subtrees that recur on many pages are the site's
template (menus, banners, notices) and go. Within what a page itself marks as
its article, only boxes that a large share of the host's pages repeat go, so a
paragraph that several articles quote stays. Elements that by their kind or
class are no article text go too.

Versions of one page repeat each other's text as well. So what only few pages
share, or less than half of a site, is doubtful: where it makes up most of a
page without an article, its paragraphs and its largest box stay.

Null pages and pages without text give an empty text. Pages without a host
have no template; pages that share an id share their templates' removal.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.texts import add_columns, saved, slices, strings

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>?|<[!?][^>]*>?""", re.S
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)""", re.I)
#: Pages from which on a subtree on half of a site is template for certain.
SURE_PAGES = 10
#: Characters of repeated text that make more than a menu.
LONG = 200
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
#: Elements that are never part of an article's text.
ASIDE = frozenset(
    "script style textarea title noscript iframe head nav footer aside form template svg button select menu dialog object".split()
)
#: Elements within a line of text; all others start and end a block.
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that are part of a text; in an article, a box is any other element.
PROSE = INLINE | frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup li dt dd tr td th thead tbody tfoot caption blockquote pre figcaption summary header".split()
)
#: Words in a class, id or role that mark what is no article text.
ASIDE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
    footer menu nav navbar navigation newsletter notice popup promo related share sidebar social sponsor sponsored
    subscribe widget""".split()
)
#: Start tags that end an open element of the second kind.
CLOSES = {
    **dict.fromkeys("li".split(), ("li",)),
    **dict.fromkeys("dt dd".split(), ("dt", "dd")),
    **dict.fromkeys("tr".split(), ("tr", "td", "th")),
    **dict.fromkeys("td th".split(), ("td", "th")),
    **dict.fromkeys("option".split(), ("option",)),
    **dict.fromkeys(
        """address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main
        menu nav ol p pre section table ul""".split(),
        ("p",),
    ),
}
#: Elements that such an early end does not reach out of.
HOLDS = frozenset("article aside body div footer form header main nav ol section table ul dl".split())


class Element:
    __slots__ = ("inside", "marks", "tag")

    def __init__(self, tag: str, marks: str) -> None:
        self.tag, self.marks, self.inside = tag, marks, []


def parse(page: str) -> Element:
    """The page's element tree; texts stay as they are written, end tags may be missing."""
    root = Element("html", "")
    open_elements, at, position = [root], 0, 0
    while found := TAG.search(page, position):
        if found.start() > at:
            open_elements[-1].inside.append(page[at : found.start()])
        at = position = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if any(e.tag == tag for e in open_elements[1:]):
                while open_elements.pop().tag != tag:
                    pass
            continue
        for k in range(len(open_elements) - 1, 0, -1):
            if open_elements[k].tag in CLOSES.get(tag, ()):
                del open_elements[k:]
                break
            if open_elements[k].tag in HOLDS:
                break
        element = Element(tag, " ".join([m[1].strip("\"'") for m in ATTRIBUTE.findall(found[3])]).lower())
        open_elements[-1].inside.append(element)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}", re.I).search(page, at)
            position = end.start() if end else len(page)
            element.inside.append(page[at:position])
            at = position
            open_elements.append(element)
        elif tag not in VOID:
            open_elements.append(element)
    if at < len(page):
        open_elements[-1].inside.append(page[at:])
    return root


def is_article(element: Element) -> bool:
    return element.tag in ("article", "main") or "main" in element.marks.split()


def is_aside(element: Element, in_article: bool) -> bool:
    """Whether the element's kind or class marks it as no article text."""
    if element.tag in ("html", "body"):
        return False
    if element.tag in ASIDE or (element.tag == "header" and not in_article):
        return True
    if not element.marks:
        return False
    # an article's class also tells its state, as in comments-open, so only whole names count there
    names = element.marks.split() if is_article(element) else re.split(r"[\s_-]+", element.marks)
    return not ASIDE_WORDS.isdisjoint(names)


def asides_of(root: Element) -> set[int]:
    """The ``id`` of each element that is no article text, without those that hold the article.

    What holds the whole page can be named after its layout (``has-sidebar``)
    or be a form. So if no article stands outside all asides, the longest text
    with a main heading or an article of its own decides: the asides around it
    are none.
    """
    around: dict[int, int] = {}
    sizes, headed, has_article = {0: 0}, [0], False
    waiting = [(root, 0, False, False)]
    while waiting:
        element, aside, in_article, in_own = waiting.pop()
        if is_aside(element, in_article):
            around[id(element)] = aside
            if element.tag == "header" or (element.tag in ASIDE and element.tag != "form"):
                continue
            aside = id(element)
            sizes[aside] = 0
        article = is_article(element)
        in_article, in_own = in_article or article, in_own or element.tag == "article"
        if article or element.tag == "h1":
            headed.append(aside)
        for part in element.inside:
            if isinstance(part, Element):
                waiting.append((part, aside, in_article, in_own))
            elif size := len(part.strip()):
                sizes[aside] += size
                has_article |= in_own and not aside
    if not has_article:
        holder = max(headed, key=sizes.__getitem__)
        while holder:
            holder = around.pop(holder)
    return set(around)


def walk(root: Element, without: set[int] | frozenset[int] = frozenset()) -> Iterator[tuple[Element, bool]]:
    """Each element twice, when it starts (True) and when it ends, without recursion."""
    waiting = [(root, True)]
    while waiting:
        element, starts = waiting.pop()
        yield element, starts
        if starts:
            waiting.append((element, False))
            waiting += [(x, True) for x in reversed(element.inside) if isinstance(x, Element) and id(x) not in without]


def subtree_hashes(root: Element, asides: set[int]) -> tuple[dict[int, int], int, dict[int, int]]:
    """A signed 64-bit hash of each subtree that may be template, by the element's ``id``, one of the page, and all sizes.

    Those are all subtrees with text outside articles (even hashes), and boxes
    that hold less than half of their article (odd hashes). Asides are left
    out, as they never reach the text.
    """
    hashes: dict[int, int] = {}
    found: dict[int, int] = {}
    sizes: dict[int, int] = {}
    holds_article: set[int] = set()
    boxes: list[Element] = []
    depth = 0
    for element, starts in walk(root, asides):
        article = is_article(element)
        if starts:
            depth += article
            continue
        key, size = id(element), 0
        seen = xxhash.xxh64(f"{element.tag}\0{element.marks}")
        for part in element.inside:
            if isinstance(part, str):
                words = " ".join(part.split())
                seen.update(words)
                size += len(words)
            elif id(part) in hashes:
                seen.update(f"\1{hashes[id(part)]}")
                size += sizes[id(part)]
                if id(part) in holds_article:
                    holds_article.add(key)
        hashes[key], sizes[key] = seen.intdigest() - (1 << 63), size
        depth -= article
        if article:
            holds_article.add(key)
            if not depth:
                found |= {id(x): hashes[id(x)] | 1 for x in boxes if 2 * sizes[id(x)] < size}
                boxes.clear()
        elif size and key not in holds_article:
            if not depth:
                found[key] = hashes[key] & ~1
            elif element.tag not in PROSE:
                boxes.append(element)
    return found, hashes[id(root)], sizes


def repeated_parts(root: Element, asides: set[int], template: frozenset[int], doubtful: frozenset[int]) -> set[int]:
    """The ``id`` of each element to leave out as template."""
    hashes, _, sizes = subtree_hashes(root, asides)
    gone = {key for key, subtree in hashes.items() if subtree in template}
    if not any(hashes[key] in doubtful for key in gone):
        return gone
    elements = {id(x): x for x, starts in walk(root, asides) if starts}
    if any(map(is_article, elements.values())):
        return gone
    nested = {id(y) for key in gone for y, _ in walk(elements[key]) if id(y) != key}
    lost = sum(sizes[key] for key in gone - nested)
    if lost < LONG or 2 * lost < sizes[id(root)]:
        return gone
    whole = sizes[id(root)]
    stays = lambda key: hashes[key] in doubtful and (elements[key].tag in PROSE or 2 * sizes[key] > whole)
    return {key for key in gone if not stays(key)}


def main_text(page: str, template: frozenset[int] = frozenset(), doubtful: frozenset[int] = frozenset()) -> str:
    """The page's article, or all its text if it marks none, without asides and template.

    Articles within a main element stand for it if they hold most of its text.
    """
    root = parse(page)
    asides = asides_of(root)
    gone = asides | repeated_parts(root, asides, template, doubtful) if template else asides

    def read(top: Element) -> tuple[str, list[Element]]:
        """The text, and the articles met."""
        done, line, articles = [], [], []
        waiting: list = [top]
        while waiting:
            part = waiting.pop()
            if part is None:
                done.append("".join(line))
                line.clear()
            elif isinstance(part, str):
                line.append(part)
            elif part is top or id(part) not in gone:
                if part is not top and is_article(part):
                    articles.append(part)
                edge = [] if part.tag in INLINE else [None]
                waiting += [*edge, *reversed(part.inside), *edge]
        return " ".join([w for t in [*done, "".join(line)] for w in html.unescape(t).split()]), articles

    def outermost(articles: list[Element]) -> list[Element]:
        nested = {id(x) for a in articles for x, _ in walk(a) if x is not a}
        return [a for a in articles if id(a) not in nested]

    text, articles = read(root)
    texts = []
    for article in outermost(articles):
        text, inner = read(article)
        if article.tag != "article" and (inner := [a for a in inner if a.tag == "article"]):
            own = " ".join([t for a in outermost(inner) if (t := read(a)[0])])
            text = own if 2 * len(own) >= len(text) else text
        texts.append(text)
    return " ".join([t for t in texts if t]) if articles else text


def host_of(url: str | None) -> str | None:
    try:
        return urlsplit(url or "").hostname
    except ValueError:
        return None


def templates(
    pages: DataFrame, page_id: str, url: str, page: str, min_pages: int, share: float, article_share: float, salts: int = 16
) -> DataFrame:
    """``(page_id, template, doubtful)``: the hashes of each page's subtrees that its host repeats."""

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "html"):
                rows = []
                for key, link, text in zip(*(piece.column(k).to_pylist() for k in range(3))):
                    if text and (host := host_of(link)):
                        root = parse(text)
                        found, whole, _ = subtree_hashes(root, asides_of(root))
                        # the row without a subtree counts the page itself
                        rows += [(key, host, h, whole) for h in (None, *set(found.values()))]
                columns = zip(*rows) if rows else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                    names=["page_id", "host", "subtree", "whole"],
                )

    named = pages.select(F.col(page_id).cast("bigint").alias("page_id"), F.col(url).alias("url"), F.col(page).alias("html"))
    seen = named.where("page_id is not null").mapInArrow(subtrees, "page_id bigint, host string, subtree bigint, whole bigint")
    # copies of one page count once, or they would take each other for template
    counts = saved(seen.groupBy("host", "subtree").agg(F.count_distinct("whole").alias("n")).where(F.col("n") >= min_pages))
    # a large site has many subtrees, and its menu is on all its pages: share them out
    each_salt = F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt")
    salt_of = lambda column: F.pmod(F.xxhash64(column), F.lit(salts)).cast("int")
    hosts = counts.where("subtree is null").select("host", F.col("n").alias("n_pages"), each_salt)
    repeated = (
        counts.where("subtree is not null")
        .withColumn("salt", salt_of("subtree"))
        .join(hosts, ["host", "salt"])
        .where(F.col("n") >= F.when(F.col("subtree") % 2 == 0, share).otherwise(article_share) * F.col("n_pages"))
        .withColumn("sure", (F.col("n") >= SURE_PAGES) & (2 * F.col("n") >= F.col("n_pages")))
        .select("host", "subtree", "sure", each_salt)
    )
    return (
        seen.where("subtree is not null")
        .withColumn("salt", salt_of("page_id"))
        .join(repeated, ["host", "subtree", "salt"])
        .groupBy("page_id")
        .agg(
            F.collect_set("subtree").alias("template"),
            F.collect_set(F.when(~F.col("sure"), F.col("subtree"))).alias("doubtful"),
        )
    )


def with_main_text(
    pages: DataFrame,
    page_id: str = "page_id",
    url: str = "url",
    page: str = "html",
    min_pages: int = 3,
    share: float = 0.1,
    article_share: float = 0.3,
) -> DataFrame:
    """Add ``text``, the main text of each page.

    A subtree is template if it stands on that ``share`` of its host's
    different pages, and on ``min_pages`` at least; a box within an article
    needs ``article_share``.
    """
    found = templates(pages, page_id, url, page, min_pages, share, article_share)
    found = found.withColumnsRenamed({"page_id": "_of", "template": "_template", "doubtful": "_doubtful"})
    joined = pages.join(found, pages[page_id] == found["_of"], "left").drop("_of")

    def start():
        def compute(piece: pa.RecordBatch) -> list:
            known = zip(*(piece.column(c).to_pylist() for c in ("_template", "_doubtful")))
            return [[main_text(t, *(frozenset(k or ()) for k in both)) for t, both in zip(strings(piece, page), known)]]

        return compute

    return add_columns(joined, page, "text string", start).drop("_template", "_doubtful")
