"""Votes of labelled neighbours against plain cosines, and on held-out documents."""

from __future__ import annotations

import numpy as np

from matchtrip.llm import quality_votes
from matchtrip.llm.tables import read
from tests.llm.conftest import sentence


def _texts(first: int, n: int) -> list[tuple[str, int]]:
    """Made-up sentences, and ones with a table or a repeated word in their middle."""
    out = []
    for i in range(first, first + n):
        words = sentence(i, 80)
        if i % 4 == 0:
            words[30:60] = [f"{w} |" for w in words[30:60]] if i % 8 else [words[30]] * 30
        out.append((" ".join(words), int(i % 4 != 0)))
    return out


def test_scores_are_weighted_votes_of_the_nearest(make_docs):
    voters = quality_votes.fit(_texts(0, 400), 0.7)
    new = _texts(1000, 40)
    odd = [None, "", " \n", "word", "x" * 300_000]
    rows = quality_votes.vote_quality(make_docs([text for text, _ in new] + odd).repartition(3), voters).collect()
    scores = {r.doc_id: r.score for r in rows}
    for i, (text, label) in enumerate(new, 1):
        vector = quality_votes.terms(text) @ voters.projection
        cosines = voters.vectors @ vector / np.linalg.norm(vector)
        nearest = np.argsort(-cosines)[: quality_votes.NEIGHBOURS]
        votes = cosines[nearest].clip(0) ** quality_votes.POWER
        assert abs(scores[i] - (votes * voters.labels[nearest]).sum() / votes.sum()) < 1e-4
        assert (scores[i] >= quality_votes.GOOD) == label
    assert [scores[i] for i in (41, 42, 43)] == [0.7] * 3 and len(rows) == 45


def test_without_labels_or_rows(spark, make_docs):
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    voters = quality_votes.fit_voters(make_docs(["some text"]), labels)
    assert [r.score for r in quality_votes.vote_quality(make_docs(["some text", None]), voters).collect()] == [0.5, 0.5]
    assert quality_votes.vote_quality(make_docs([]), voters).count() == 0


def test_held_out_documents_are_told_apart(spark, sf_medium):
    labels = read(spark, sf_medium, "labels")
    rows = quality_votes.documents_quality_votes(spark, sf_medium).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows) > 50
