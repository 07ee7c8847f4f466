"""The main text of web pages, found by scoring the page's tree.

Every paragraph gives points for its length and commas to the elements around it, fewer the
further out, and an element's points are discounted by how much of its text is links. The best
element is kept with those of its siblings that score well. Menus, page headers and footers,
sidebars, adverts, forms, comments and the like are left out wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

# Elements that start a new block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary
table tbody td tfoot th thead tr ul""".split())
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
# Elements that are never part of an article.
DROPPED = RAW | frozenset("""applet aside audio button canvas dialog footer head map menu nav noscript
object select svg template video""".split())
# Words in an element's class, id or role that mark it as no part of the article.
DROPPED_NAMES = frozenset("""ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs
comment comments complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav
navbar navigation newsletter notice notification outbrain pagination popup promo promotion recommended
related replies search share sharing sidebar signup social sponsor sponsored subscribe taboola toolbar
widget""".split())
ARTICLE = frozenset(("article", "main"))
# An open element that a new one of the key ends, unless an element of _BARRIER lies between.
CLOSED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
             "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_BARRIER = frozenset("ul ol dl table div article section body blockquote".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none", re.I)
# Blocks of text, no containers. Their names tell more of their topic than of the page's layout.
TEXTS = frozenset("p h1 h2 h3 h4 h5 h6 li pre blockquote td dd dt figcaption".split())
# How many containers a paragraph gives points to.
_NEAREST = 5
# Words of a name; "has-sidebar" and the like tell of a neighbour, not of the element itself.
_WORDS = re.compile(r"(?:has|with|no|without)[-_]\w+|[A-Z]?[a-z]+|[A-Z]+")


class Element:
    __slots__ = ("tag", "parent", "dropped", "link", "points", "chars", "linked", "order", "kept", "prose")

    def __init__(self, tag: str, parent: Element | None, dropped: bool, order: int, link: bool = False):
        self.tag, self.parent, self.dropped, self.order = tag, parent, dropped, order
        self.link = link or (parent is not None and parent.link)
        self.points, self.chars, self.linked, self.prose, self.kept = 0.0, 0, 0, 0, False

    def within(self) -> Iterator[Element]:
        """This element and those around it, from the inside out."""
        at: Element | None = self
        while at is not None:
            yield at
            at = at.parent


def _attributes(text: str) -> dict[str, str]:
    """An element's attributes by name, in lower case; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), "".join(values))
    return found


def _unwanted(tag: str, attributes: dict[str, str], parent: Element) -> bool:
    if parent.dropped or tag in DROPPED:
        return True
    if tag == "header" and not any(e.tag in ARTICLE for e in parent.within()):
        return True
    if not attributes or tag in ("html", "body") or tag in ARTICLE:
        return False
    if "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true" or _INVISIBLE.search(
            attributes.get("style", "")):
        return True
    enough = all if tag in TEXTS else any
    names = [name for key in ("class", "id", "role") for name in attributes.get(key, "").split()]
    return any((words := _WORDS.findall(name)) and enough(word.lower() in DROPPED_NAMES for word in words) for name in names)


def _blocks(html: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """The page's elements, and its blocks of text with the element that each stands in."""
    root = Element("", None, False, 0)
    elements, blocks, at, pos = [root], [], root, 0
    block, runs = root, []  # the open block and its text so far

    def end_block(next_block: Element) -> None:
        nonlocal block, runs
        if runs:
            text = " ".join(unescape("".join(runs)).split())
            if text:
                blocks.append((block, text))
            runs = []
        block = next_block

    def holder(element: Element) -> Element:
        return next(e for e in element.within() if e.tag in BLOCKS or e.parent is None)

    def text(upto: int) -> None:
        if upto > pos and not at.dropped:
            part = html[pos:upto]
            runs.append(part)
            if at.link:
                block.linked += len(part)

    for found in iter(lambda: _MARKUP.search(html, pos), None):
        text(found.start())
        pos = found.end()
        closing, name, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not name:
            continue
        tag = name.lower()
        if closing:
            target = next((e for e in at.within() if e.tag == tag), None)
            if target is not None and target.parent is not None:
                if tag in BLOCKS or holder(at) is not holder(target.parent):
                    end_block(holder(target.parent))
                at = target.parent
            continue
        if tag == "a" and at.link:  # links never hold links: the open one was left open
            at = next(e for e in at.within() if e.tag == "a").parent
        if tag in BLOCKS:
            ended = ("p",) + CLOSED_BY.get(tag, ())
            target = None
            for e in at.within():
                if e.tag in ended:
                    target = e
                if e.tag in _BARRIER:
                    break
            if target is not None:
                at = target.parent
        if tag == "br" and not at.dropped:
            runs.append(" ")
        if tag in VOID:
            if tag == "hr":
                end_block(holder(at))
            continue
        named = _attributes(attributes)
        element = Element(tag, at, _unwanted(tag, named, at), len(elements), tag == "a" and "href" in named)
        elements.append(element)
        if tag in BLOCKS:
            end_block(element)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(html, pos)
            pos = end.end() if end else len(html)
        elif not attributes.rstrip().endswith("/") or tag in BLOCKS:
            at = element
    text(len(html))
    end_block(root)
    return elements, blocks


def _value(element: Element) -> float:
    return element.points * (1 - min(1.0, element.linked / element.chars)) if element.chars else 0.0


def main_text(html: str | None) -> str:
    """The article of a page: character references decoded, white space inside a block made one
    space, blocks joined by one space in page order. Empty for null, empty or article-less html."""
    elements, blocks = _blocks(html or "")
    for element, text in blocks:
        points, far = 1 + text.count(",") + len(text) / 100, 0
        element.chars += len(text)
        element.prose += len(text) if element.tag in TEXTS else 0
        for outer in element.within():
            if outer.tag not in TEXTS:  # what stands around a paragraph is its container
                outer.points += points / 2**far
                far += 1
                if far == _NEAREST:
                    break
    for e in elements:
        e.linked = min(e.linked, e.chars)
    for e in reversed(elements):  # from the inside out
        if e.parent is not None:
            e.parent.chars += e.chars
            e.parent.linked += e.linked
            e.parent.prose += e.prose
    # A form is no article, unless it is wrapped around one.
    forms = {e.order for e in elements if e.tag == "form" and not 2 * e.prose > elements[0].chars}
    if forms:
        for e in elements:
            e.dropped |= e.order in forms or (e.parent is not None and e.parent.dropped)
        blocks = [(element, text) for element, text in blocks if not element.dropped]
    if not blocks:
        return ""
    best = max((e for e in elements if not e.dropped), key=lambda e: (_value(e), -e.order))
    if not best.chars:
        best = elements[0]
    # The author's own mark for the whole article, where there is one, is its container.
    best = next((e for e in best.within() if e.tag in ARTICLE), best)
    best.kept, least = True, _value(best) / 5
    for e in elements:
        if e.parent is best.parent and e is not best and best.tag not in ARTICLE and best.parent:
            plain = e.chars and e.linked < 0.25 * e.chars
            e.kept = bool(e.tag == "p" and plain or e.tag in ("h1", "h2") or _value(e) >= least > 0)
        e.kept |= e.parent is not None and e.parent.kept
    return " ".join(text for element, text in blocks if element.kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
             pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id``, ``url``, ``html``).
    Null html counts as empty and gives an empty text; null and repeated ids pass through."""
    return pages.selectExpr("cast(page_id as bigint)", "url", "html").mapInArrow(
        _extract, "page_id bigint, url string, text string, n_chars bigint")
