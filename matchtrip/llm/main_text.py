"""The main text of pages by wrapper induction.

Some pages of each host are aligned, node by node, by simple tree matching.  Nodes with
the same text on all of them belong to the host's template; nodes whose text varies are
its slots.  The smallest element that holds every slot of running text is the host's
content element.  Its path and the template's texts beside it are the wrapper that all
pages of the host are read by: a page's text is all that the template does not explain.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchtrip.llm.dom import INLINE, Element, parse
from matchtrip.llm.tables import map_rows, read, saved
from matchtrip.session import ship_package

#: Pages of a host that its wrapper is induced from, at most.
MAX_EXAMPLES = 6
#: Levels of elements that are aligned; what lies deeper is text of the last one.
LEVELS = 200
#: Siblings beyond which rows of them are aligned as lists.
LONG_LIST = 60
_OTHER_TAGS = frozenset("head nav footer aside form menu dialog button select iframe object svg".split())
_OTHER_MARKS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "consent disclaimer footer menu modal nav navbar navigation newsletter notice popup promo promotion related search share "
    "sharing sidebar social sponsored subscribe widget".split()
)
#: Words that say nothing of an element's kind: ``site-footer`` is a footer, ``related-work`` is no list of related pages.
_PLAIN_MARKS = frozenset(
    "area article articles bar block blog body bottom box col column container content desktop div entry fixed global group header "
    "holder id inner item items js layout left link links list main mobile outer page panel post posts primary right row secondary "
    "section site slot sticky text title top unit widgets wp wrap wrapper".split()
)
#: Elements that names never tell anything about.
_OWN_TAGS = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt td th figcaption".split())
_RUNNING = frozenset("p blockquote pre".split())


@lru_cache(maxsize=1 << 14)
def _marked_other(marks: str) -> bool:
    """Whether a class, id or role consists of words for menus and the like, and plain ones."""
    for mark in marks.split():
        words = {word for word in re.split(r"[^a-z]+", mark) if len(word) > 1}
        if not words.isdisjoint(_OTHER_MARKS) and words <= _OTHER_MARKS | _PLAIN_MARKS:
            return True
    return False


def is_other(element: Element, content: Collection[str] = ()) -> bool:
    """Menus, site headers, footers, sidebars, notices, adverts, forms and comments, by tag or class.

    A class does not count for what holds the page's main part or first heading, nor
    if it is in ``content``.
    """
    if element.tag in _OTHER_TAGS or element.site_header:
        return True
    if not element.marks or element.leads or element.tag in _OWN_TAGS or element.marks in content:
        return False
    return _marked_other(element.marks)


@dataclass(slots=True, eq=False)
class Shape:
    """Names of an element and all below it.  Equal shapes of two pages are one object."""

    name: tuple[str, str]
    parts: tuple[Shape, ...]
    size: int


class TreeMatcher:
    """Simple tree matching: the most nodes of two trees that pair up in order.

    Sizes are kept for each pair of shapes, so that repeated rows and cards are compared
    once.  Equal shapes at either end of two rows of siblings pair up without a search, which
    never gives fewer pairs.  Beyond ``LONG_LIST`` siblings, the first of a name goes with the
    other page's first, the second with its second and so on, as items of a list do.
    """

    def __init__(self) -> None:
        self.shapes: dict[tuple, Shape] = {}
        self.of: dict[Element, Shape] = {}
        self.sizes: dict[tuple[Shape, Shape], int] = {}

    def shape(self, element: Element) -> Shape:
        if element not in self.of:
            parts = tuple(map(self.shape, element.elements()))
            name = (element.tag, element.marks)
            self.of[element] = self.shapes.setdefault((name, parts), Shape(name, parts, 1 + sum(part.size for part in parts)))
        return self.of[element]

    def size(self, a: Shape, b: Shape) -> int:
        if a is b:
            return a.size
        if a.name != b.name:
            return 0
        if (a, b) not in self.sizes:
            self.sizes[a, b] = 1 + sum(self.size(a.parts[i], b.parts[j]) for i, j in self.siblings(a.parts, b.parts))
        return self.sizes[a, b]

    def siblings(self, left: tuple[Shape, ...], right: tuple[Shape, ...]) -> list[tuple[int, int]]:
        """Places of the siblings that pair up."""
        shorter = min(len(left), len(right))
        head = next((i for i in range(shorter) if left[i] is not right[i]), shorter)
        tail = next((i for i in range(shorter - head) if left[-1 - i] is not right[-1 - i]), shorter - head)
        pairs = [(i, i) for i in range(head)] + [(len(left) - 1 - i, len(right) - 1 - i) for i in range(tail)]
        xs, ys = range(head, len(left) - tail), range(head, len(right) - tail)
        if min(len(xs), len(ys)) and max(len(xs), len(ys)) > LONG_LIST:
            places = defaultdict(deque)
            for j in ys:
                places[right[j].name].append(j)
            return pairs + [(i, places[left[i].name].popleft()) for i in xs if places[left[i].name]]
        best = [[0] * (len(ys) + 1)]
        for i in xs:
            row = [0]
            for n, j in enumerate(ys):
                row.append(max(best[-1][n] + self.size(left[i], right[j]), best[-1][n + 1], row[n]))
            best.append(row)
        m, n = len(xs), len(ys)
        while m and n:
            found = self.size(left[xs[m - 1]], right[ys[n - 1]])
            if found and best[m][n] == best[m - 1][n - 1] + found:
                m, n = m - 1, n - 1
                pairs.append((xs[m], ys[n]))
            elif best[m][n] == best[m - 1][n]:
                m -= 1
            else:
                n -= 1
        return pairs

    def pairs(self, a: Element, b: Element) -> Iterator[tuple[Element, Element]]:
        """Elements of both trees that pair up, from the roots down."""
        waiting = [(a, b)] if (a.tag, a.marks) == (b.tag, b.marks) else []
        while waiting:
            a, b = waiting.pop()
            yield a, b
            left, right = a.elements(), b.elements()
            waiting += [(left[i], right[j]) for i, j in self.siblings(self.shape(a).parts, self.shape(b).parts)]


def outline(element: Element, levels: int = LEVELS, content: Collection[str] = ()) -> Element:
    """What is aligned of a page: no menus and the like, and a run of like paragraphs as one."""
    out, last = Element(element.tag, element.marks, leads=element.leads, site_header=element.site_header), None
    for child in element.children:
        if isinstance(child, str):
            out.children.append(child)
        elif is_other(child, content):
            continue
        elif not levels:
            out.children.append(" ".join(text_blocks(child, content)))
        elif last and child.tag in _PROSE and (child.tag, child.marks) == (last.tag, last.marks):
            last.children.append(" ".join(["", *text_blocks(child, content)]))
        else:
            last = outline(child, levels - 1, content)
            out.children.append(last)
    return out


def induce(pages: list[str]) -> str:
    """Path of the content element, as ``tag.class`` steps, or '' if the pages show none.

    If all text that varies stands in elements named like menus, the names of those
    with running text follow, one a line; they tell nothing on this host.  Then come
    the texts beside the path that are the same on all pages.
    """
    trees = [parse(page) for page in dict.fromkeys(pages)]
    if not trees:
        return ""
    base, slots = align([outline(tree) for tree in trees])
    content = []
    if not slots[base]:
        named = {e.marks for tree in trees for e in _all(tree) if _marked_other(e.marks)}
        whole, varying = align([outline(tree, content=named) for tree in trees])
        holders = [e for e in _all(whole) if e.marks in named and varying[e]]
        content = sorted({e.marks for e in holders if any(varying[inner] and inner.tag in _RUNNING for inner in _all(e))})
        base, slots = align([outline(tree, content=content) for tree in trees])
    # Where only headings vary, the pages may share one text, so running text is no template.
    told = any(slots[e] and e.tag in _RUNNING for e in _all(base))
    path, here, fixed = [], base, set()
    while inside := [child for child in here.elements() if slots[child]]:
        if len(inside) > 1 or here.tag == "article" or inside[0].tag in _PROSE or inside[0].tag in INLINE or slots[here] > slots[inside[0]]:
            break
        fixed |= {_fixed(child, " ".join(text_blocks(child, content))) for child in here.elements() if not slots[child] and (told or not _runs(child))}
        fixed.add(_fixed(here, here.own_text(), "own"))
        here = inside[0]
        path.append(f"{here.tag}.{here.marks}")
    return "\n".join([">".join(path), *content, *sorted(fixed - {""})])


def _runs(element: Element) -> bool:
    return element.tag in _RUNNING or any(e.tag in _RUNNING for e in _all(element))


def _fixed(element: Element, text: str, kind: str = "all") -> str:
    """Names a text of the host's template by its element; '' if there is none."""
    return f"{element.tag}.{element.marks}>{kind}>{blake2b(text.encode('utf-8', 'replace'), digest_size=8).hexdigest()}" if text else ""


def align(trees: list[Element]) -> tuple[Element, dict[Element, int]]:
    """The first tree, and how many texts that vary between the trees each of its elements holds."""
    base, texts, matcher = trees[0], {}, TreeMatcher()
    for tree in trees[1:]:
        for own, other in matcher.pairs(base, tree):
            texts.setdefault(own, {own.own_text()}).add(other.own_text())
    slots: dict[Element, int] = {}

    def count(element: Element) -> int:
        varies = len(texts.get(element, "??")) > 1  # unmatched nodes are no template
        slots[element] = int(bool(element.own_text()) and varies) + sum(map(count, element.elements()))
        return slots[element]

    count(base)
    return base, slots


def extract(html: str | None, wrapper: str | None) -> str:
    """Text blocks of the page, one a line, without the host's template around the content.

    All elements that fit the wrapper's path are followed.  What stands beside them is
    left out only if it has the very text that it has on the host's other pages.
    """
    path, *rest = (wrapper or "").split("\n")
    content, fixed = [line for line in rest if ">" not in line], {line for line in rest if ">" in line}
    known = {line.rpartition(">")[0] for line in fixed}
    page = parse(html)
    here = [page]
    for step in path.split(">") if path else []:
        inside = []
        for element in here:
            if f"{element.tag}.{element.marks}>own" in known and _fixed(element, element.own_text(), "own") in fixed:
                element.children = [" " if isinstance(child, str) else child for child in element.children]
            for child in element.elements():
                name = f"{child.tag}.{child.marks}"
                if f"{name}>all" in known and _fixed(child, " ".join(text_blocks(child, content))) in fixed:
                    child.children = []
                elif name == step and not is_other(child, content):
                    inside.append(child)
        here = inside
    return "\n".join(text_blocks(page, content))


def text_blocks(element: Element, content: Collection[str] = ()) -> list[str]:
    """Texts of the blocks inside an element, without menus and the like, however deep it is."""
    blocks: list[list[str]] = [[]]
    waiting: list[Element | str | None] = element.children[::-1]
    while waiting:
        child = waiting.pop()
        if child is None:  # the edge of a block
            blocks.append([])
        elif isinstance(child, str):
            blocks[-1].append(child)
        elif child.tag in ("br", "wbr"):
            blocks[-1].append(" " * (child.tag == "br"))
        elif not is_other(child, content):
            edge = [None] * (child.tag not in INLINE)
            waiting += [*edge, *reversed(child.children), *edge]
    return [text for block in blocks if (text := " ".join("".join(block).split()))]


def _all(element: Element) -> Iterator[Element]:
    waiting = element.elements()[::-1]
    while waiting:
        yield (child := waiting.pop())
        waiting += reversed(child.elements())


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper``, from at most ``MAX_EXAMPLES`` pages of each host."""
    keyed = _with_host(pages).where("host is not null and html is not null").withColumn("key", F.xxhash64("url", "page_id"))
    order = Window.partitionBy("host").orderBy("key")
    chosen = keyed.select("host", "key").distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= MAX_EXAMPLES)
    examples = keyed.join(saved(chosen.select("host", "key"), "examples"), ["host", "key"]).dropDuplicates(["host", "key"])

    def wrap(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": group.host[:1], "wrapper": [induce(group.sort_values("key").html.tolist())]})

    ship_package(pages.sparkSession)
    return examples.select("host", "key", "html").groupBy("host").applyInPandas(wrap, "host string, wrapper string")


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract("url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url`` and ``text``, which is empty if there is none.

    A page without a host, or unlike its host's others, is read whole but for menus and
    the like.  Null pages count as empty.
    """
    wrappers = saved(induce_wrappers(pages), "wrappers")

    def read_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist())
            text = pa.array([extract(html, wrapper) for html, wrapper in rows], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), text], ["page_id", "url", "text"])

    return map_rows(_with_host(pages).join(wrappers, "host", "left"), read_all, "page_id long, url string, text string")


def pages_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of ``pages``, with its length."""
    found = extract_main_text(read(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
