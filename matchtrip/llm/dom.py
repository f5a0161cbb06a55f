"""A small, quick DOM for pages: tags, classes and text, tolerant of unclosed tags."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|noscript|textarea)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>",
    re.S | re.I,
)
_MARKS = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var".split())
#: An open tag of the first kind ends when one of the second starts.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


#: Words of classes and ids that name a site's header, with ``header`` or ``masthead`` among them.
_HEADER_MARKS = frozenset("header masthead site page global main top wrap wrapper container inner outer fixed sticky".split())


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    marks: str = ""
    children: list[Element | str] = field(default_factory=list)
    #: Whether the page's main part or a first-level heading is inside.
    leads: bool = False
    #: Whether this is the header of the site, not of an article.
    site_header: bool = False

    def elements(self) -> list[Element]:
        return [child for child in self.children if isinstance(child, Element)]

    def own_text(self) -> str:
        return " ".join("".join(child for child in self.children if isinstance(child, str)).split())


def _names_header(element: Element) -> bool:
    if element.tag == "header":
        return True
    if "header" not in element.marks and "masthead" not in element.marks or element.tag not in ("div", "section", "table"):
        return False
    names = [set(re.findall("[a-z]+", mark)) for mark in element.marks.split()]
    return any(words <= _HEADER_MARKS and words & {"header", "masthead"} for words in names)


def parse(html: str | None) -> Element:
    """The page as a tree below a nameless root; scripts, styles and comments are left out.

    Headers outside ``article`` and ``main`` are the site's.  On pages that have neither,
    one with a first-level heading is taken for the article's.
    """
    root, at, headers, parts = Element(""), 0, [], False
    stack = [root]
    html = html or ""
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            stack[-1].children.append(unescape(html[at : token.start()]))
        at = token.end()
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if token["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag not in INLINE and tag not in VOID:  # a block ends an open paragraph
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag not in INLINE), 0)
            if depth and (stack[depth].tag == "p" or tag in _ENDS.get(stack[depth].tag, ())):
                del stack[depth:]
        marks = " ".join(" ".join(value.strip("\"'").lower() for _, value in _MARKS.findall(token["rest"])).replace(">", " ").split()) if token["rest"] else ""
        element = Element(tag, marks)
        stack[-1].children.append(element)
        if tag in ("article", "main"):
            parts = True
            for above in stack:
                above.site_header = False  # it holds more than a header
        elif _names_header(element) and not any(above.tag in ("article", "main") for above in stack):
            element.site_header = True
            headers.append(element)
        if tag in ("h1", "main"):
            for above in reversed(stack):
                if above.leads:
                    break
                above.leads = True
        if tag not in VOID and not token["rest"].endswith("/"):
            stack.append(element)
    if at < len(html):
        stack[-1].children.append(unescape(html[at:]))
    for header in headers:
        header.site_header &= parts or not header.leads
    return root
