"""Extract the main text of web pages by tag-path ratios.

All text of a page that stands under the same path of tags (``html/body/
article/p``) is judged together: how long and how punctuated are its nodes on
average? Both ratios are smoothed over neighbouring nodes and multiplied;
nodes above a threshold are content. The smallest element that holds all
content is the article, and all of its text is returned, short paragraphs
included. If a page marks nearly all of its content as ``<article>`` or
``<main>``, only these count. Menus, headers, footers, sidebars, notices, adverts,
forms and reader comments never count, wherever they stand; but a name such as
``has-sidebar`` on an element around the article itself means nothing.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from statistics import fmean, pstdev

import pyarrow as pa
from pyspark.sql import DataFrame

from stratasnap.llm import texts

# Elements whose content is no text for readers.
UNREADABLE = "script|style|noscript|template|svg|iframe|object|textarea|select|title"
# Elements around an article, or parts of one that aren't its text.
AROUND = frozenset("nav header footer aside form button dialog menu head datalist".split())
# Names in class and id attributes, also as the last word of longer names such as site-footer.
NOISE = frozenset("""ad ads advert adverts advertisement advertisements adsbygoogle sponsor
sponsored promo promotion banner cookie cookies consent gdpr notice popup modal overlay
newsletter subscribe subscription signup login share sharing social related recommended
recommendations sidebar nav navbar navigation menu breadcrumb breadcrumbs pagination pager footer
masthead comment comments disqus respond replies widget""".split())
# Words that may follow them: ad-box and comment-list are noise, notice-period is not.
PLACES = frozenset("""area bar block bottom box container content frame inline inner item items left
link links list menu module panel posts right section slot thread title top unit widget wrap
wrapper""".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())
COMMENTS = frozenset("comment comments disqus respond replies".split())
NEVER_NOISE = frozenset(("html", "body", "main", "article"))
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label
mark q ruby s samp small span strike strong sub sup time tt u var wbr""".split())
# An opening tag of the first kind ends open elements of the second, up to a container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_P = frozenset("""address article aside blockquote div dl fieldset figure footer form h1 h2 h3
h4 h5 h6 header hr main nav ol p pre section table ul""".split())
CONTAINERS = frozenset("html body div article main section table ul ol dl td th".split())

TAG = re.compile(rf"""<!--.*?(?:-->|\Z)
    |<(?P<raw>{UNREADABLE})\b(?:(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
    |<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |</?[a-z][^>]*>|<[!?/][^>]*>""", re.I | re.S | re.X)
ATTRIBUTE = re.compile(r"""([a-z-]+)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")


@dataclass
class Element:
    name: str
    parent: Element | None
    path: str
    noise: bool
    comments: bool = False  # marked as noise by a name of reader comments


@dataclass
class Page:
    """Text nodes in page order: the element they stand in, and their text."""

    elements: list[Element] = field(default_factory=list)
    owners: list[Element] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    breaks: list[bool] = field(default_factory=list)  # a block begins before the node


def is_noise_name(name: str) -> bool:
    words = re.split(r"[_-]+", name)
    while len(words) > 1 and (words[-1] in PLACES or words[-1].isdigit()):
        words.pop()
    return words[-1] in NOISE


def is_noise(name: str, attributes: str) -> bool:
    if name in AROUND:
        return True
    if not attributes or name in NEVER_NOISE:
        return False
    for key, value in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'").lower()
        if key in ("class", "id") and any(map(is_noise_name, value.split())):
            return True
        if key == "role" and value in ROLES or key == "aria-hidden" and value == "true":
            return True
        if key == "style" and re.search(r"display\s*:\s*none", value):
            return True
    return re.search(r"(?<![\w-])hidden(?![\w=-])", re.sub(r"""=\s*("[^"]*"|'[^']*')""", "",
                                                           attributes)) is not None


def read_page(source: str) -> Page:
    page, at, block = Page(), 0, True
    top = Element("", None, "", False)

    def close(names: set[str] | frozenset[str], within: frozenset[str]) -> None:
        nonlocal top
        element = top
        while element.parent is not None:
            if element.name in names:
                top = element.parent
                return
            if element.name in within:
                return
            element = element.parent

    for tag in TAG.finditer(source):
        if tag.start() > at:
            page.owners.append(top)
            page.parts.append(html.unescape(source[at:tag.start()]))
            page.breaks.append(block)
            block = False
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        block = block or name not in INLINE
        if tag["end"]:
            close({name}, frozenset())
        elif name not in VOID:
            if name in ENDS_P:
                close({"p"}, CONTAINERS)
            elif name in ENDS:
                close(ENDS[name], CONTAINERS - ENDS[name])
            noise = is_noise(name, tag["attributes"])
            top = Element(name, top, top.path if name in INLINE else f"{top.path}/{name}", noise,
                          noise and not COMMENTS.isdisjoint(
                              re.split(r"[^a-z]+", tag["attributes"].lower())))
            page.elements.append(top)
    if at < len(source):
        page.owners.append(top)
        page.parts.append(html.unescape(source[at:]))
        page.breaks.append(block)
    spread_noise(page)
    return page


def spread_noise(page: Page) -> None:
    """Count all that noise elements hold as noise, unless they hold the page's article.

    That is the longest ``<article>`` or ``<main>``, if longer than all text
    outside noise. On pages that have none with text there, it is what holds over
    half of the content; reader comments only if all other text is noise.
    """
    nodes = [i for i, part in enumerate(page.parts) if part.strip()]
    marked = [e for e in page.elements if e.noise]
    if not marked or not nodes:
        return
    inside: set[int] = set()
    for element in page.elements:
        if element.noise or id(element.parent) in inside:
            inside.add(id(element))
    lengths = [(i, len(page.parts[i].strip())) for i in nodes]
    text = content_sums(lengths, page)
    clear = sum(n for i, n in lengths if id(page.owners[i]) not in inside)
    article = max((e for e in page.elements if e.name in ("article", "main")),
                  key=lambda e: text.get(id(e), 0), default=None)
    longest = text.get(id(article), 0)
    if longest > clear:
        while article is not None:
            article.noise = False
            article = article.parent
    elif not longest or id(article) in inside:
        content = content_nodes(page, nodes)
        sums, half = content_sums(content, page), sum(n for _, n in content) / 2
        for e in marked:
            e.noise = sums.get(id(e), 0) <= half or e.comments and clear > 0
    for e in page.elements:
        e.noise = e.noise or e.parent.noise


def smooth(values: list[float]) -> list[float]:
    """Each value averaged with its neighbours, which weigh half."""
    around = [values[0], *values, values[-1]]
    return [(a + 2 * b + c) / 4 for a, b, c in zip(around, around[1:], around[2:], strict=False)]


def content_nodes(page: Page, nodes: list[int]) -> list[tuple[int, float]]:
    """Nodes whose smoothed path ratios stand out, with the length of their text."""
    length, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for i in nodes:
        path = page.owners[i].path
        count[path] += 1
        length[path] += len(page.parts[i].strip())
        marks[path] += len(PUNCTUATION.findall(page.parts[i]))
    paths = [page.owners[i].path for i in nodes]
    text_ratio = smooth([length[p] / count[p] for p in paths])
    mark_ratio = smooth([(1 + marks[p]) / count[p] for p in paths])
    fused = [a * b for a, b in zip(text_ratio, mark_ratio, strict=True)]
    threshold = min(fmean(fused), pstdev(fused)) if len(set(fused)) > 1 else 0
    return [(i, len(page.parts[i].strip())) for i, x in zip(nodes, fused, strict=True)
            if x >= threshold]


def content_sums(content: list[tuple[int, float]], page: Page) -> dict[int, float]:
    """Length of the content in each element that holds some, by the element's id."""
    sums: dict[int, float] = defaultdict(float)
    for i, n in content:
        sums[id(page.owners[i])] += n
    for element in reversed(page.elements):  # those inside an element come after it
        if id(element) in sums:
            sums[id(element.parent)] += sums[id(element)]
    return sums


def marked_article(element: Element | None) -> Element | None:
    """The nearest ``<article>`` or ``<main>`` around an element, or itself."""
    while element is not None and element.name not in ("article", "main"):
        element = element.parent
    return element


def article_element(content: list[tuple[int, float]], page: Page, share: float = 0.9) -> Element:
    """The smallest element with all content; whole articles if they hold ``share`` of it."""
    marked = [x for x in content if marked_article(page.owners[x[0]])]
    if marked and sum(n for _, n in marked) >= share * sum(n for _, n in content):
        content = marked
    sums, total = content_sums(content, page), sum(n for _, n in content)
    element = page.owners[content[0][0]]
    while element.parent is not None and sums[id(element)] < total:
        element = element.parent
    if article := marked_article(element):
        return article
    if element.name not in CONTAINERS and element.parent is not None:
        return element.parent
    return element


def main_text(source: str | None) -> str:
    """Blocks of the article joined by single spaces; empty for null, empty or textless pages."""
    page = read_page(source or "")
    nodes = [i for i, owner in enumerate(page.owners) if not owner.noise and page.parts[i].strip()]
    if not nodes:
        return ""
    article = article_element(content_nodes(page, nodes), page)
    inside: dict[int, bool] = {}

    def within(element: Element | None) -> bool:
        chain = []
        while element is not None and id(element) not in inside:
            if element is article:
                inside[id(element)] = True
                break
            chain.append(element)
            element = element.parent
        answer = element is not None and inside[id(element)]
        inside.update((id(e), answer) for e in chain)
        return answer

    out = []
    for owner, part, starts_block in zip(page.owners, page.parts, page.breaks, strict=True):
        if starts_block:
            out.append(" ")
        if not owner.noise and within(owner):
            out.append(part)
    return " ".join("".join(out).split())


def extract(pages: DataFrame, source: str = "html", name: str = "text",
            keep: list[str] | None = None) -> DataFrame:
    """Append the main text of each page and its length in code points (``n_chars``)."""
    def make() -> Callable:
        def compute(column: pa.Array) -> list:
            found = [main_text(x) for x in column.to_pylist()]
            return [pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())]
        return compute

    return texts.map_texts(pages, source, f"{name} string, n_chars bigint", make, keep)
