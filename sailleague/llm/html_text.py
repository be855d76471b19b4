"""Extract the main text of web pages by the containers that pages of a host agree on.

1. Each page is parsed into elements, and every container is scored by the
   running text in it: characters in paragraphs of its own, less those in links.
2. The best container's path votes for its host.  A path names the tags and
   classes from the page's root down, with digits generalised, so pages of one
   template agree.  Votes are summed in Spark, and each host keeps its best path.
3. The pages are read again, and the text is taken from the elements on the
   host's path.  A page without such an element keeps its own best container.

Menus, headers and footers of the page, sidebars, notices, adverts, forms,
scripts, styles and reader comments are never part of the text, wherever they
stand.  A name such as ``sidebar`` can also stand on the wrapper around the whole
page, so an element is not left out for its name if it holds the page's article
(see ``_leave_out``).  Character references are decoded, white space inside a block becomes one
space, and blocks are joined by one space.

A null or empty page has an empty text.  Pages without a URL count as one host.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sailleague.llm.batches import annotate_texts, read_table, text_column, text_slices
from sailleague.llm.packed import write_table

MARKUP = re.compile(
    r"""<!--(?:.*?-->|.*)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(?P<odd_end>/?)(?P<odd>[a-zA-Z][^\s/>]*)[^>]*>|[^<]+|<""",
    re.S,
)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|style|aria-hidden)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = RAW | set("head nav footer aside form button select svg canvas object audio video dialog menu".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
CLOSES_PARAGRAPH = set("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split())
# Elements that end at the next one of these, unless one of the barriers stands between.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BARRIERS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}
# Words in class names, IDs and roles that mark what is not the article.
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|commentlist|complementary|contentinfo|cookies?|consent|disqus|footer|masthead|"
    r"menu|modal|nav|navbar|navigation|newsletter|notice|notification|popup|promo|promoted|related|replies|respond|share|sharing|sidebar|sidenav|site-header|page-header|social|sponsored|sponsor|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
# Names that say how a page is laid out, not what an element is: has-sidebar, no-sidebar, comments-open.
LAYOUT = re.compile(r"(?<!\S)(?:(?:has|no|with|without)[_-]\S+|\S+[_-](?:open|closed|enabled|disabled)(?!\S))", re.I)
# Discussions are left out however long they are, unless they hold the page's main element.
DISCUSSION = re.compile(r"(?:^|[\s_-])(?:comments?|commentlist|disqus|replies|respond)(?:$|[\s_-])", re.I)
# Inserts are left out even where they are longer than the article, unless they hold it.
INSERT = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|banner|cookies?|consent|modal|newsletter|notice|notification|popup|promo|promoted|sponsored|sponsor|subscribe)(?:$|[\s_-])", re.I
)
HEADING = re.compile(r">h[1-6][^>]*$")
# Share of a page's running text that its article's container holds at least.
NEARLY_ALL = 0.9
# Characters of host paths that are sent to every executor at most.
SMALL_TABLE = 20_000_000
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass
class Element:
    tag: str
    path: str
    dropped: bool
    parent: Element | None
    named: Element | None = None  # the nearest element, itself or around it, with a name of what is not the article
    article: bool = False  # an article or main element, or inside one
    discussion: bool = False
    insert: bool = False


@dataclass
class Page:
    """Elements in page order, and all kept text as (element, text, in a link); None as text is a break between blocks."""

    elements: list[Element]
    texts: list[tuple[Element, str | None, bool]]


@lru_cache(10_000)
def _marks(rest: str) -> tuple[str, bool, bool, bool, bool]:
    """What an element's attributes say: its classes as part of a path, and whether it is hidden, named as boilerplate, a discussion, an insert."""
    marks = {m[1].lower(): html.unescape((m[2] or "").strip("\"'")) for m in ATTRIBUTE.finditer(rest)} if rest.strip() else {}
    names = LAYOUT.sub(" ", " ".join(marks.get(k, "") for k in ("class", "id", "role")))
    hidden = "hidden" in marks or marks.get("aria-hidden") == "true" or bool(HIDDEN.search(marks.get("style", "")))
    classes = "".join("." + c for c in sorted(set(re.sub(r"\d+", "#", marks.get("class", "")).split())))
    return classes, hidden, bool(BOILERPLATE.search(names)), bool(DISCUSSION.search(names)), bool(INSERT.search(names))


def _leave_out(page: Page) -> None:
    """Drop the elements named as boilerplate, but for those around the page's article.

    Such an element stays if it holds an article where none stands elsewhere, or most
    of the page's running text and no article stands outside it.  Inserts only stay for
    the former, discussions never.
    """
    total, elsewhere, sizes, holds = 0, False, {}, set()
    for element, text, linked in page.texts:
        if text is None or linked or element.discussion or not (size := len(text.strip())):
            continue
        total += size
        elsewhere |= element.article and not element.named and not HEADING.search(element.path)
        around = element.named
        while around:
            sizes[id(around)] = sizes.get(id(around), 0) + size
            if element.article and not around.article:
                holds.add(id(around))
            around = around.parent.named
    for element in page.elements[1:]:
        if element.named is element and not element.dropped:
            most, article = 2 * sizes.get(id(element), 0) > total, id(element) in holds
            element.dropped = element.discussion or not (article and (most or not elsewhere) or most and not elsewhere and not element.insert)
        element.dropped |= element.parent.dropped
    page.texts = [x for x in page.texts if x[1] is None or not x[0].dropped]


def read_page(source: str) -> Page:
    """Parse a page forgivingly: unclosed and stray tags are closed or skipped as browsers do."""
    root = Element("", "", False, None)
    stack, elements, texts = [root], [], []
    at = 0
    links = 0
    named = False

    def close(count: int) -> None:
        nonlocal links
        for _ in range(count):
            links -= stack.pop().tag == "a"

    while m := MARKUP.match(source, at):
        at = m.end()
        tag = (m["tag"] or m["odd"] or "").lower()
        if not tag:
            if m[0][:2] not in ("<!", "<?") and not stack[-1].dropped:
                texts.append((stack[-1], html.unescape(m[0]), links > 0))
            elif m[0].startswith("<![CDATA[") and not stack[-1].dropped:
                texts.append((stack[-1], m[0][9:-3], links > 0))
            continue
        if tag not in INLINE:
            texts.append((stack[-1], None, False))
        if m["end"] or m["odd_end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            # A stray end tag of an inline element closes no block around it.
            if depth and not (tag in INLINE and any(e.tag not in INLINE for e in stack[depth + 1 :])):
                close(len(stack) - depth)
            continue
        if tag in CLOSES_PARAGRAPH:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == "p"), 0)
            if depth and all(e.tag in INLINE for e in stack[depth + 1 :]):
                close(len(stack) - depth)
        if tag in SIBLINGS:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in BARRIERS[tag]:
                    break
                if stack[i].tag in SIBLINGS[tag]:
                    close(len(stack) - i)
                    break
        if tag in EMPTY:
            continue
        classes, hidden, boilerplate, discussion, insert = _marks(m["rest"] or "")
        parent = stack[-1]
        dropped = parent.dropped or tag in DROPPED or (tag == "header" and not parent.article) or hidden
        path = parent.path if tag in INLINE else parent.path + ">" + tag + classes
        element = Element(tag, path, dropped, parent, parent.named, parent.article or tag in ("article", "main"), parent.discussion)
        if boilerplate and tag not in ("html", "body", "article", "main"):
            element.named, element.discussion, element.insert = element, parent.discussion or discussion, insert
            named = True
        around = element if tag == "main" else None
        while around and around.discussion:
            around.discussion, around = False, around.parent
        elements.append(element)
        if tag in RAW:
            end = re.compile(f"</{tag}\\b[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        if not (m["rest"] or "").endswith("/") or tag not in ("path", "g", "use", "rect", "circle"):
            stack.append(element)
            links += tag == "a"
    page = Page([root, *elements], texts)
    if named:
        _leave_out(page)
    return page


def best_container(page: Page) -> tuple[Element, float]:
    """The article or main element around the most running text; without one, the smallest element that holds nearly all of it."""
    scores: dict[int, float] = {}
    running: dict[int, int] = {}
    known = {id(e): e for e in page.elements}
    for element, text, linked in page.texts:
        if text is None or not (size := len(text.strip())):
            continue
        block = element
        while block.tag in INLINE and block.parent:
            block = block.parent
        container = block.parent if block.tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "pre", "blockquote", "td") and block.parent else block
        running[id(container)] = running.get(id(container), 0) + (0 if linked else size)
        scores[id(container)] = scores.get(id(container), 0.0) + (-size if linked else size)
        if container.parent:
            scores[id(container.parent)] = scores.get(id(container.parent), 0.0) + (-size if linked else size) / 2
    if not scores:
        return page.elements[0], 0.0
    key = max(scores, key=lambda k: (scores[k], known[k].path.count(">")))
    around = known[key]
    while around.parent and around.tag not in ("article", "main"):
        around = around.parent
    if around.tag in ("article", "main"):
        return around, scores[key]
    held = dict.fromkeys(known, 0)
    for element in reversed(page.elements):  # children stand behind their parents
        held[id(element)] += running.get(id(element), 0)
        if element.parent:
            held[id(element.parent)] += held[id(element)]
    enough = [e for e in page.elements if held[id(e)] >= NEARLY_ALL * held[id(page.elements[0])]]
    return enough[-1], scores[key]


def container_text(page: Page, path: str | None) -> str:
    """The text of the elements on a path, or of the page's own best container where there is none."""
    chosen = {id(e) for e in page.elements if path is not None and e.path == path and e.tag not in INLINE and not e.dropped}
    if not chosen:
        chosen = {id(best_container(page)[0])}
    inside: dict[int, bool] = {}

    def within(element: Element | None) -> bool:
        seen = []
        while element is not None and id(element) not in inside and id(element) not in chosen:
            seen.append(id(element))
            element = element.parent
        found = element is not None and (id(element) in chosen or inside[id(element)])
        inside.update(dict.fromkeys(seen, found))
        return found

    parts = [" " if text is None else text for element, text, _ in page.texts if within(element)]
    return " ".join("".join(parts).split())


def host(url: str):
    """The lower-case host of a URL column, without port; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def vote_paths(pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """Per host, the container path with the most votes (ties: more text, then the path's order)."""

    def annotate(texts: pa.Array):
        found = [best_container(read_page(t)) for t in texts.to_pylist()]
        return {"path": pa.array([e.path if score > 0 else None for e, score in found], pa.string()), "score": [s for _, s in found]}

    votes = (
        annotate_texts(pages.select(host(url).alias("host"), F.col(source).alias("html")), annotate, "path string, score double", "host", "html")
        .filter(F.col("path").isNotNull())
        .groupBy("host", "path")
        .agg(F.count("*").alias("votes"), F.sum("score").alias("score"))
    )
    return votes.groupBy("host").agg(F.max_by("path", F.struct("votes", "score", "path")).alias("path"))


def extract_texts(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """Per page: key, URL, and the main text."""
    rows = pages.select(F.col(key), F.col(url), F.col(source).cast("string").alias("html"), host(url).alias("host"))
    # One short row for each host: few hosts go to the pages, so that large hosts need not meet in one task.
    paths = write_table(vote_paths(pages, url, source), "host-paths")
    small = (paths.agg(F.sum(F.length("host") + F.length("path"))).first()[0] or 0) <= SMALL_TABLE
    joined = rows.join(F.broadcast(paths) if small else paths, "host", "left").select(key, url, "html", "path")
    schema = T.StructType([*joined.schema[:2], T.StructField("text", T.StringType())])

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, 2):
                texts = [container_text(read_page(s), p) for s, p in zip(text_column(part, 2).to_pylist(), part.column(3).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], names=schema.fieldNames())

    return joined.mapInArrow(run, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    found = extract_texts(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
