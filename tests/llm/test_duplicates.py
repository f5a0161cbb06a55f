"""Exact, near and passage duplicates against brute force over small tables."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from corpus_pipeline import without_near_copies
from matchtrip.llm import near_duplicates
from matchtrip.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from matchtrip.llm.passages import shared_passages
from tests.llm.conftest import sentence

ODD = [None, "", " \t", "one word", "one  word", "one\nword", "a" * 200_000]


def test_exact_groups_and_rows_that_stay(make_docs):
    docs = make_docs([*ODD, *["hot copy"] * 50], [7, 3, 5, 9, 8, 8, 1, *range(100, 150)])
    rows = exact_duplicates(docs).collect()
    groups: dict[str, list[int]] = {}
    for row in docs.collect():
        groups.setdefault(re.sub("[ \t-\r]+", " ", row.text or ""), []).append(row.doc_id)
    want = {hashlib.sha256(text.encode()).hexdigest(): (min(ids), len(ids)) for text, ids in groups.items()}
    assert len(rows) == docs.count()
    assert all(want[r.text_sha256] == (r.keep_id, r.group_size) for r in rows)
    assert sum(r.kept for r in rows) == len(groups)  # one row stays, also of two with the same id
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(first for first, _ in want.values())


def test_null_ids_and_no_rows(make_docs):
    rows = exact_duplicates(make_docs(["same", "same", "other"], [None, 4, None])).collect()
    assert sorted((r.keep_id or 0, r.kept) for r in rows) == [(0, True), (4, False), (4, True)]
    assert exact_duplicates(make_docs([])).count() == near_duplicates.near_duplicates(make_docs([])).count() == 0
    assert shared_passages(make_docs([])).count() == drop_exact_duplicates(make_docs([])).count() == 0


def _components(texts: dict[int, str | None]) -> dict[int, int]:
    """Classes by comparing all pairs of shingle sets."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    found = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                    found[i] = found[j] = min(found[i], found[j])
    return found


def test_near_duplicates_equal_all_pairs(make_docs, monkeypatch):
    base = sentence(1, 150)
    texts = list(ODD)
    for i in range(30):  # copies with one to three changed words
        copy = list(base)
        for k in range(i % 4):
            copy[(i * 37 + k * 41) % 150] = f"changed{i}{k}"
        texts.append(" ".join(copy))
    texts += [" ".join(sentence(i, 60)) for i in range(10, 15)] + [" ".join(base).upper()]
    docs = make_docs(texts)
    want = _components({i + 1: t for i, t in enumerate(texts)})
    for block in (near_duplicates.BLOCK, 4):  # groups in one block and in many
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        rows = near_duplicates.near_duplicates(docs).collect()
        assert {r.doc_id: r.component_id for r in rows} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert near_duplicates.keep_one_of_each(docs).columns == docs.columns


def test_training_data_keeps_one_of_documents_that_share_four_fifths(spark, make_docs):
    base = sentence(1, 204)
    copy = [f"changed{i}" if i in (30, 80, 130, 180) else word for i, word in enumerate(base)]  # 180 of 220 shingles shared
    docs = make_docs([" ".join(base), " ".join(copy), " ".join(sentence(2, 204))])
    assert sorted(r.doc_id for r in without_near_copies(spark, docs, "").collect()) == [1, 3]
    assert near_duplicates.keep_one_of_each(docs).count() == 3


def test_signatures_meet_at_the_distance_of_the_similarity():
    assert [near_duplicates.chunks_for(percent) for percent in (85, 80)] == [10, 12]
    a = np.zeros(near_duplicates.SIZE, dtype=np.uint16)
    for seed in range(200):
        b = a.copy()
        b[np.random.default_rng(seed).choice(len(b), 23, replace=False)] = 1
        keys = near_duplicates.chunk_keys(np.stack([a, b]), near_duplicates.chunks_for(80))
        assert (keys[0] == keys[1]).any()


def test_passages_in_the_middle_of_texts_are_found(make_docs):
    passage = sentence(2, 80)
    texts = [" ".join(sentence(i, 100) + passage + sentence(i + 50, 90)) for i in range(3, 6)]
    texts += [" ".join(sentence(i, 300)) for i in range(200, 206)] + ODD
    rows = shared_passages(make_docs(texts)).collect()
    assert {r.doc_id for r in rows} == {1, 2, 3} and {r.first_doc_id for r in rows} == {1}
    assert all(95 <= r.start_word and r.end_word <= 185 for r in rows)
    assert {r.doc_id for r in rows if r.kept} == {1}


def test_passages_are_found_from_their_first_word_to_their_last(make_docs):
    texts, want = [], {}
    for i, size in enumerate([51, 60, 80, 150, 400] * 4):
        passage = [f"p{i}x{k}" for k in range(size)]
        for copy in range(3):
            before = [f"b{i}x{copy}x{k}" for k in range(40 * copy + i)]
            texts.append(" ".join(before + passage + [f"a{i}x{copy}x{k}" for k in range(70 - 30 * copy)]))
            want[len(texts)] = (len(before), len(before) + size)
    found: dict[int, set[tuple[int, int]]] = {}
    for r in shared_passages(make_docs(texts)).collect():
        found.setdefault(r.doc_id, set()).add((r.start_word, r.end_word))
    assert found == {i: {want[i]} for i in found}
    assert len(found) >= 54  # a passage of few words may hold no anchor
