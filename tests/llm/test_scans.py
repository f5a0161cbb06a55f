"""Secrets, licences, page text and quality against plain versions; all secrets are made up."""

from __future__ import annotations

import re
import zlib
from collections import Counter

from matchtrip.llm.licenses import LICENSES, find_licenses, scan_licenses, words_of
from matchtrip.llm.main_text import extract, extract_main_text, induce
from matchtrip.llm.quality import score_quality
from matchtrip.llm.secrets import BASE62, find_secrets, joined, scan_secrets
from tests.llm.conftest import sentence


def test_secrets_of_every_kind():
    body, value, check = "a1B2c3D4e5" * 3, zlib.crc32(b"a1B2c3D4e5" * 3), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        check = BASE62[digit] + check
    assert joined(find_secrets(f"ghp_{body}{check}")) == "hub_token:0:40"
    assert find_secrets(f"ghp_{body}000000") == []
    assert joined(find_secrets("é PassWord = 'abc123' x")) == "assign:2:20"
    assert find_secrets("token=abc") == [] and joined(find_secrets("token=token=abc")) == "assign:0:15"
    assert joined(find_secrets("AKIA" + "Z" * 16 + " " + "0f" * 12)) == "access:0:20,hex:21:45"


def test_secret_scan_of_odd_texts(make_docs):
    rows = scan_secrets(make_docs([None, "", "İ secret: " + "q" * 9])).collect()
    assert [len(r.secrets) for r in sorted(rows, key=lambda r: r.doc_id)] == [0, 0, 1]


def test_licences_and_suppression(make_docs):
    phrases, stated = find_licenses(words_of("Licensed under the Apache License, Version 2.0. CC-BY-NC cc by nc"))
    assert [(d.label, d.first) for d in sorted(phrases, key=lambda d: d.first)] == [("apache-2", 3), ("cc-by-nc", 8), ("cc-by-nc", 11)]
    assert [(d.label, d.first, d.last) for d in stated if d.label == "apache-2"] == [("apache-2", 0, 7)]
    rows = scan_licenses(make_docs([None, "GNU General Public License, version 3"])).collect()
    assert sorted((r.n_words, r.labels, r.n_base) for r in rows) == [(0, "", 0), (6, "gpl-3", 0)]


def test_every_licence_name_is_found_on_its_own():
    for label, _, names in LICENSES:
        for name in names:
            for optional in ("", r"\1\2"):  # without and with the parts that may be left out
                text = re.sub(r"\(\?:([^)]*)\)\?|(.)\?", optional, name).replace("[1-4]", "4")
                phrases, stated = find_licenses(words_of(text))
                assert label in {d.label for d in phrases + stated}, text


def test_licences_stated_very_often():
    phrases, stated = find_licenses(words_of("under the MIT license, " * 20_000))
    assert [d.first for d in phrases] == list(range(0, 80_000, 4))
    assert [(d.label, d.first, d.last) for d in stated] == [("mit", i, i + 3) for i in range(0, 80_000, 4)]


def test_main_text_by_wrapper(spark):
    page = "<html><body><nav><a>Menu {0}</a></nav><div class='ad'>Buy {0}</div><div class=body><h1>Title {0}</h1><p>One &amp; {0}<br>more<p>Two\n {0}</div><p>Same everywhere</p><footer>End {0}</footer></body></html>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)] + [(9, None, None), (10, "http://b.example/", "<p>Lone<script>x</script>")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3\nOne & 3 more\nTwo 3"
    assert (found[9], found[10]) == ("", "Lone")


def test_main_text_of_deep_and_long_pages():
    deep = "<div>" * 3000 + "<p>inside {0}</p>" + "</div>" * 3000
    assert extract(deep.format(1), induce([deep.format(1), deep.format(2)])) == "inside 1"
    long = ["<ul class=menu><li>Home</ul><div class=text>" + "".join(f"<p>{k} {i}</p>" for i in range(3000 + k)) + "</div>" for k in (1, 2)]
    assert induce(long) == "div.text"
    assert extract(long[1], "div.text").count("\n") == 3001


def test_names_do_not_hide_the_main_text():
    page = (
        "<body class='has-sidebar'><div class=sidebar>Aside {0}</div><div class='site-footer'>Foot {0}</div><article><h2 id=social-policy>Policy {0}</h2>"
        "<section id=related-work><p>Work {0}</section><div class=related-posts>More {0}</div></article></body>"
    )
    pages = [page.format(i) for i in range(3)]
    assert extract(pages[1], induce(pages)) == extract(pages[1], None) == "Policy 1\nWork 1"
    titled = "<div class=menu><h1>Soups {0}</h1><p>Leek {0}</div>"
    assert extract(titled.format(1), None) == "Soups 1\nLeek 1"
    dishes = ["<div>Our kitchen</div><div class=menu><p>Leek soup {0}</div><div class=ad>Buy {0}</div>".format(i) for i in range(3)]
    assert extract(dishes[2], induce(dishes)) == "Leek soup 2"


def test_all_that_the_template_does_not_explain_is_kept():
    page = "<body>Skip<div>Banner for all</div><div><p>Story {0}</div></body>"
    pages = [page.format(i) for i in range(3)]
    assert [extract(p, induce(pages)) for p in pages] == ["Story 0", "Story 1", "Story 2"]
    sections = ["<main>" + "".join(f"<section><p>Part {i} {k}</section>" for k in range(i)) + "</main>" for i in (1, 2, 3)]
    assert extract(sections[2], induce(sections)) == "Part 3 0\nPart 3 1\nPart 3 2"
    wrapper = induce(["<div class=text><p>One</div>", "<div class=text><p>Two</div>"])
    assert extract("<div class=text><p>Three</div><div class=more><p>Four</div>", wrapper) == "Three\nFour"


def _counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside)


def test_quality_counts_and_verdicts(spark, make_docs):
    good = [" ".join(sentence(i, 120)) for i in range(20)]
    texts = [None, "", "short", "a\na\n\n b\na", " ".join(sentence(300, 30) * 3), *good, *[" ".join(f"{w}%%%" for w in t.split()) for t in good[:3]]]
    trusted = spark.createDataFrame([(i,) for i in range(6, 26)], "doc_id long")
    rows = sorted(score_quality(make_docs(texts), trusted).collect(), key=lambda r: r.doc_id)
    assert [tuple(r[1:6]) for r in rows] == [_counts(t) for t in texts]
    assert [r.base_failed for r in rows[:5]] == [True] * 5
    assert all(r.kept for r in rows[5:25]) and not any(r.kept for r in rows[25:])
    assert score_quality(make_docs([]), trusted).count() == 0
