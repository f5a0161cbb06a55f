"""Alignment of page trees, site headers and texts that repeat on a host."""

from __future__ import annotations

import time
from itertools import product
from random import Random

import pytest

from matchtrip.llm.dom import Element
from matchtrip.llm.main_text import TreeMatcher, extract, induce


def most_pairs(a: Element, b: Element) -> int:
    """Plain simple tree matching: the size of the largest match."""
    if (a.tag, a.marks) != (b.tag, b.marks):
        return 0
    left, right = a.elements(), b.elements()
    best = {(i, j): 0 for i, j in product(range(len(left) + 1), range(len(right) + 1))}
    for i, j in product(range(len(left)), range(len(right))):
        best[i + 1, j + 1] = max(best[i, j] + most_pairs(left[i], right[j]), best[i, j + 1], best[i + 1, j])
    return 1 + best[len(left), len(right)]


def test_alignment_pairs_as_many_nodes_as_plain_matching():
    rng = Random(1)

    def tree(depth: int) -> Element:
        return Element(rng.choice("ab") if depth < 4 else "a", children=[tree(depth - 1) for _ in range(rng.randint(0, 4))] if depth else [])

    for _ in range(150):
        a, b, matcher = tree(4), tree(4), TreeMatcher()
        pairs = list(matcher.pairs(a, b))
        assert len(pairs) == matcher.size(matcher.shape(a), matcher.shape(b)) == most_pairs(a, b)
        assert len({x for x, _ in pairs}) == len({y for _, y in pairs}) == len(pairs)


def test_pages_of_very_many_rows_take_seconds():
    rng = Random(2)
    cells = ["<td>{}</td>", "<td><b>{}</b></td>", "<td><a>{}</a><i>x</i></td>"]

    def page(rows: int) -> str:
        body = "".join(f"<tr class=r{rng.randint(0, 2)}>{''.join(rng.choice(cells).format(rng.random()) for _ in range(3))}</tr>" for _ in range(rows))
        return f"<body><div class=top>Always here</div><div class=c><table>{body}</table></div>"

    pages = [page(20_000), page(15_000)]
    start = time.perf_counter()
    text = extract(pages[0], induce(pages))
    assert time.perf_counter() - start < 60
    assert text.count("\n") == 3 * 20_000 - 1 and "Always here" not in text


@pytest.mark.parametrize("header", ["<header>{}</header>", "<div class=header>{}</div>", "<div class='site-header'><h1>{}</h1></div>"])
def test_site_headers_go_and_those_of_articles_stay(header):
    pages = [f"<body>{header.format(f'Visitor {i}')}<article><header><h1>Title {i}</h1></header><p>Text {i}</p></article>" for i in range(3)]
    for wrapper in ("", induce(pages)):
        assert [extract(page, wrapper) for page in pages] == [f"Title {i}\nText {i}" for i in range(3)]


def test_headers_without_an_article_element():
    page = "<body class='has-header'><div class=header>Shop</div><div><header><h1>Title</h1></header><div class='section-header'>Part</div><p>Text</p></div>"
    assert extract(page, "") == "Title\nPart\nText"
    assert extract("<div class=header>Shop<main>Text</main></div>", "") == "Shop\nText"


@pytest.mark.parametrize("holder", ["article", "div"])
def test_text_that_pages_share_below_their_own_headings_stays(holder):
    pages = [f"<body><{holder}><h1>Title {i}</h1><div class=b><p>Shared text</p></div></{holder}>" for i in range(3)]
    wrapper = induce(pages)
    assert [extract(page, wrapper) for page in pages] == [f"Title {i}\nShared text" for i in range(3)]


def test_text_that_repeats_in_articles_stays():
    pages = [f"<body><div>Template</div><article><div class=b><p>Shared text</p></div><div class=c><p>Text {i}</p></div></article>" for i in range(3)]
    wrapper = induce(pages)
    assert [extract(page, wrapper) for page in pages] == [f"Shared text\nText {i}" for i in range(3)]
