"""Quality of documents by the votes of their nearest labelled neighbours.

A text becomes counts of its words and of its patterns of three characters, in which only
kinds of characters differ: letters, capitals, digits, blanks, punctuation.  The patterns
show tables, repeated marks and shouting, the words what a text is about.  A singular
value decomposition of the labelled texts reduces these terms to a few latent dimensions.
Every document is compared with every labelled vector, in blocks, and the labels of the
most similar ones are averaged by a power of their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtrip.llm.shingles import word_hashes
from matchtrip.llm.tables import chosen_by_hash, map_rows, read
from matchtrip.llm.toxicity import held_out

#: Labelled documents of each class that the model holds, at most.
MAX_EXAMPLES = 2000
DIMENSIONS = 32
NEIGHBOURS = 15
#: Votes weigh as this power of the cosine.
POWER = 8
#: A document with this score or more counts as good.
GOOD = 0.3
#: Documents that are compared with all examples at once.
BLOCK = 512
WORD_TERMS, KINDS = 512, 16
#: Weight of words that repeat the one before, against other terms.
REPEATED = 2
PATTERN_TERMS = KINDS**3


def _kinds() -> np.ndarray:
    """Kind of each byte; bytes of 128 and more belong to letters of other alphabets."""
    kinds = np.full(256, 7, dtype=np.int64)
    for first, last, kind in (("a", "z", 1), ("A", "Z", 2), ("0", "9", 3)):
        kinds[ord(first) : ord(last) + 1] = kind
    kinds[128:] = 1
    kinds[list(b" \t")], kinds[list(b"\r\n")], kinds[list(b".,?;:")], kinds[ord("!")] = 0, 4, 5, 6
    marks = np.frombuffer(b"#*$%&|<>@=/\\_-+\"'()[]{}~^`", dtype=np.uint8)
    kinds[marks] = 8 + np.arange(len(marks)) % 8
    return kinds


_KIND = _kinds()


def terms(text: str | None) -> np.ndarray:
    """Square roots of the rate of each pattern and word, and of words that repeat the one before."""
    counts = np.zeros(PATTERN_TERMS + WORD_TERMS + 1)
    raw = (text or "").encode()
    for start in range(0, len(raw) - 2, 1 << 22):
        k = _KIND[np.frombuffer(raw[start : start + (1 << 22) + 2], dtype=np.uint8)]
        counts[:PATTERN_TERMS] += np.bincount((k[:-2] * KINDS + k[1:-1]) * KINDS + k[2:], minlength=PATTERN_TERMS)
    words = word_hashes(text or "")
    if not len(words):
        return np.zeros(len(counts), dtype=np.float32)
    counts[PATTERN_TERMS:-1] = np.bincount((words >> np.uint64(40)).astype(np.int64) % WORD_TERMS, minlength=WORD_TERMS)
    counts[-1] = (words[1:] == words[:-1]).sum()
    found = np.sqrt(1000 / len(raw) * counts).astype(np.float32)
    found[-1] *= REPEATED
    return found


@dataclass(frozen=True)
class Voters:
    """The map from terms to latent dimensions, labelled vectors of length one and their labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def latent(self, texts: list[str | None]) -> np.ndarray:
        found = np.array([terms(text) for text in texts]) @ self.projection
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Share of the votes for label 1; texts without words get the share of all labels."""
        out = np.full(len(texts), self.prior)
        nearest = min(NEIGHBOURS, len(self.labels))
        for start in range(0, len(texts) if nearest else 0, BLOCK):
            cosines = self.latent(texts[start : start + BLOCK]) @ self.vectors.T
            least = np.partition(cosines, -nearest, axis=1)[:, -nearest, None]
            votes = np.where(cosines >= least, cosines.clip(0, 1), 0).astype(np.float64) ** POWER  # equals of the last one vote too
            total = votes.sum(axis=1)
            np.divide(votes @ self.labels, total, out=out[start : start + BLOCK], where=total > 0)
        return out.clip(0, 1)


def fit(examples: list[tuple[str, int]], prior: float) -> Voters:
    """Weigh terms by their rarity among the examples, and find the latent dimensions."""
    found = np.array([terms(text) for text, _ in examples] or np.zeros((0, PATTERN_TERMS + WORD_TERMS + 1)), dtype=np.float32)
    used = np.flatnonzero(found.any(axis=0))
    projection = np.zeros((found.shape[1], min(DIMENSIONS, len(used))), dtype=np.float32)
    if len(used):
        rarity = np.log((1 + len(found)) / (1 + (found[:, used] > 0).sum(axis=0))) + 0.2
        weighted = found[:, used] * rarity
        _, axes = np.linalg.eigh(weighted.T @ weighted)
        projection[used] = rarity[:, None] * axes[:, ::-1][:, : projection.shape[1]]
    vectors = found @ projection
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return Voters(projection, vectors, np.array([label for _, label in examples], dtype=np.float64), prior)


def fit_voters(docs: DataFrame, labels: DataFrame) -> Voters:
    """Fit on at most ``MAX_EXAMPLES`` documents of each class; ``labels`` has ``doc_id`` and ``quality`` (0 or 1)."""
    labels = labels.where("quality in (0, 1)")
    totals = dict(labels.groupBy("quality").count().collect())
    chosen = [chosen_by_hash(labels.where(F.col("quality") == label), MAX_EXAMPLES).withColumn("voted", F.lit(label)) for label in (0, 1)]
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    examples = sorted((row.text, row.voted) for row in rows.select("text", "voted").collect())
    return fit(examples, (totals.get(1, 0) + 1) / (sum(totals.values()) + 2))


def vote_quality(docs: DataFrame, voters: Voters) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row.

    A null text counts as empty.  Texts without words, and all texts where no document is
    labelled, score the share of good labels.  Repeated rows score alike, and an empty
    table gives an empty result.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(voters.scores(batch.column("text").to_pylist()))], ["doc_id", "score"])

    return map_rows(docs.select("doc_id", "text"), vote, "doc_id long, score double")


def documents_quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every row of ``documents``, learned from labels outside the held-out part."""
    docs = read(spark, data_dir, "documents")
    voters = fit_voters(docs, read(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    scored = vote_quality(docs, voters)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
