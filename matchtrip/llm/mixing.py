"""Mixing documents to target shares by iterative proportional fitting.

The words of all documents are summed by source, language and topic.  Raking scales
these cells until their sums along each of the three meet the targets; the ratio of a
fitted cell to its observed words weighs the cell's documents, and they are sampled by
probabilities in proportion to it.  Topics are the clusters of hashed word counts.

There may be any number of sources, so Spark holds their cells and scales them, a row a
source.  Only the sums of each language and topic over all sources reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtrip.llm.shingles import word_hashes
from matchtrip.llm.tables import map_rows, read, saved
from matchtrip.session import ship_package

TOPICS = 8
DIMENSIONS = 128
#: Targets are in proportion to the observed share to this power: below 1, small ones gain.
TEMPER = 0.7
#: Share of all words that the sample keeps.
KEEP = 0.8
SEED = 20
#: Relative error of the marginals at which raking ends, and the most rounds it takes.
CLOSE, ROUNDS = 1e-6, 60


def word_vector(hashes: np.ndarray) -> np.ndarray:
    """Square roots of hashed word counts, at length one."""
    counts = np.sqrt(np.bincount((hashes >> np.uint64(40)).astype(np.int64) % DIMENSIONS, minlength=DIMENSIONS))
    return counts / max(np.linalg.norm(counts), 1e-9)


def word_vectors(docs: DataFrame) -> DataFrame:
    """``n_words`` and the packed word vector of each document that has words."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_hashes(text) for text in batch.column("text").to_pylist()]
            vectors = [word_vector(hashes).astype("<f4").tobytes() for hashes in found]
            yield pa.RecordBatch.from_arrays([pa.array(map(len, found), pa.int64()), pa.array(vectors, pa.binary())], ["n_words", "vector"])

    vectors = map_rows(docs.where("text is not null").select("text"), profile, "n_words long, vector binary")
    return saved(vectors.where("n_words > 0"), "word-vectors")


def _points(vectors: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), "<f4").reshape(-1, DIMENSIONS).astype(float)


def _least_alike(vectors: DataFrame, centres: np.ndarray) -> tuple[float, np.ndarray]:
    """The point with most words unlike its nearest centre, that of the longest text among equals, and how many they are."""

    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                packed, words = batch.column("vector").to_pylist(), batch.column("n_words").to_numpy()
                unlike = words * np.maximum(1 - 1e-6 - (_points(packed) @ centres.T).max(axis=1), 0)
                at = min(np.flatnonzero(unlike == unlike.max()), key=lambda i: (-words[i], packed[i]))
                columns = [pa.array([unlike[at]]), pa.array([words[at]], pa.int64()), pa.array([packed[at]], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["unlike", "n_words", "vector"])

    found = map_rows(vectors, least, "unlike double, n_words long, vector binary").orderBy(F.desc("unlike"), F.desc("n_words"), "vector").first()
    return found.unlike, _points([found.vector])


def _cluster_sums(vectors: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Sum of the points nearest to each centre, each as often as its text has words."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centres)
        for batch in batches:
            points = _points(batch.column("vector").to_pylist())
            nearest = (points @ centres.T).argmax(axis=1)
            sums += (nearest == np.arange(len(centres))[:, None]) * batch.column("n_words").to_numpy().astype(float) @ points
        yield pa.RecordBatch.from_arrays([pa.array([sums.ravel().tolist()], pa.list_(pa.float64()))], ["sums"])

    rows = map_rows(vectors, add, "sums array<double>").collect()
    return np.sum([row.sums for row in rows], axis=0).reshape(centres.shape)


def learn_topics(docs: DataFrame, topics: int = TOPICS) -> np.ndarray:
    """Cluster centres of the word vectors of all documents.

    A text counts by its words, so short ones, which say little of a topic, take part without
    making topics of their own.  The vectors are written once.  Spark compares them with the centres in each round, and only
    sums per centre leave the tasks.
    """
    vectors = word_vectors(docs)
    longest = vectors.orderBy(F.desc("n_words"), "vector").first()
    if longest is None:
        return np.zeros((1, DIMENSIONS))
    centres = _points([longest.vector])
    for _ in range(topics - 1):  # the next centre is the text with most words unlike those before
        unlike, point = _least_alike(vectors, centres)
        if unlike == 0:
            break
        centres = np.vstack([centres, point])
    for _ in range(20):
        sums, before = _cluster_sums(vectors, centres), centres
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-9), before)
        if np.abs(centres - before).max() < 1e-9:
            break
    return centres


def with_cells(docs: DataFrame, centres: np.ndarray) -> DataFrame:
    """Every row packed as ``doc`` beside its ``source``, ``lang``, ``topic`` and ``n_words``."""

    @F.pandas_udf("topic int, n_words long")
    def profile(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = []
            for text in batch:
                hashes = word_hashes(text or "")
                found.append((int((centres @ word_vector(hashes)).argmax()), len(hashes)))
            yield pd.DataFrame(found, columns=["topic", "n_words"])

    ship_package(docs.sparkSession)
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("source", "lang")]
    packed = docs.select(F.struct("*").alias("doc"), *named, profile("text").alias("profile"))
    return packed.select("doc", "source", "lang", "profile.*")


def _shares(names: list, words: np.ndarray, given: dict[str, float] | None) -> np.ndarray:
    """Target words of each value: by the shares ``given``, or by the observed ones, tempered."""
    share = np.array([given.get(str(name), 0.0) for name in names]) if given else (words / words.sum()) ** TEMPER
    return share / max(share.sum(), 1e-300) * words.sum()


def _source_rows(cells: DataFrame, places: dict[tuple[str, int], int], given: dict[str, float] | None) -> DataFrame:
    """A row for each source: its target words, and the place and words of its cells."""
    spark = cells.sparkSession
    placed = cells.join(spark.createDataFrame([(*k, i) for k, i in places.items()], "lang string, topic int, place int"), ["lang", "topic"])
    rows = placed.groupBy("source").agg(F.collect_list(F.struct("place", F.col("words").cast("double").alias("words"))).alias("held"), F.sum("words").alias("n"))
    if given:
        shares = spark.createDataFrame([(str(k), float(v)) for k, v in given.items()], "source string, share double")
        rows = rows.join(shares, "source", "left").na.fill(0.0, ["share"])
    else:
        rows = rows.withColumn("share", F.pow("n", F.lit(TEMPER)))
    rows = saved(rows, "source-cells")
    total, shares = rows.agg(F.sum("n"), F.sum("share")).first()
    return rows.select("source", (F.col("share") * (total / shares if shares else 0.0)).alias("target"), "held")


def _scaled(batch: pa.RecordBatch, factors: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, place, words and weight of all cells, with each source scaled to its target."""
    held = batch.column("held")
    row = np.repeat(np.arange(len(batch)), np.diff(held.offsets.to_numpy()))
    place, words = (held.flatten().field(i).to_numpy() for i in (0, 1))
    sums = np.bincount(row, words * factors[place], minlength=len(batch))
    scale = np.divide(batch.column("target").to_numpy(), sums, out=np.zeros(len(batch)), where=sums > 0)
    return row, place, words, scale[row] * factors[place]


def _summed(sources: DataFrame, function: Callable[..., np.ndarray], factors: np.ndarray) -> np.ndarray:
    """Sum over all sources of an array that ``function`` makes of their scaled cells."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [function(*_scaled(batch, factors)[1:]) for batch in batches if len(batch)]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([sum(parts).tolist()], pa.list_(pa.float64()))], ["sums"])

    return np.sum([row.sums for row in map_rows(sources, add, "sums array<double>").collect()], axis=0)


def rake(cells: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep: float = KEEP) -> DataFrame:
    """``weight`` and sampling ``probability`` of each cell (``source``, ``lang``, ``topic``, ``words``).

    Weighted words meet the targets of all three marginals as far as the cells allow; the
    probability is min(1, c * weight) with the c at which ``keep`` of all words should stay.
    """
    targets = targets or {}
    inner = sorted((r.lang, r.topic, r.n) for r in cells.groupBy("lang", "topic").agg(F.sum("words").alias("n")).collect())
    schema = "source string, lang string, topic int, weight double, probability double"
    if not inner:
        return cells.sparkSession.createDataFrame([], schema)
    langs, topics = (sorted({x[i] for x in inner}) for i in (0, 1))
    axes = [np.array([values.index(x[i]) for x in inner]) for i, values in enumerate((langs, topics))]
    words = np.array([x[2] for x in inner], dtype=float)
    wanted = [_shares(values, np.bincount(axis, words), targets.get(name)) for name, values, axis in zip(("lang", "topic"), (langs, topics), axes)]
    sources = _source_rows(cells, {x[:2]: i for i, x in enumerate(inner)}, targets.get("source"))

    factors = np.ones(len(inner))
    for _ in range(ROUNDS):
        fitted = _summed(sources, lambda place, words, weight: np.bincount(place, words * weight, minlength=len(factors)), factors)
        if all(np.abs(np.bincount(axis, fitted) - target).max() <= CLOSE * target.sum() for axis, target in zip(axes, wanted)):
            break
        for _ in range(20):
            for axis, target in zip(axes, wanted):
                sums = np.bincount(axis, fitted)
                scale = np.divide(target, sums, out=np.zeros_like(sums), where=sums > 0)[axis]
                fitted, factors = fitted * scale, factors * scale

    choices, expected = keep * 2.0 ** np.arange(-2, 61), keep * words.sum()
    for _ in range(5):  # each round narrows the range of c to one of its parts
        kept = _summed(sources, lambda _, words, weight: np.array([(np.minimum(1, c * weight) * words).sum() for c in choices]), factors)
        at = int(np.clip(np.searchsorted(kept, expected * (1 - 1e-12)), 1, len(choices) - 1))
        choices = np.linspace(choices[at - 1], choices[at], 65)
    chosen = choices[-1]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, place, _, weight = _scaled(batch, factors)
            columns = [batch.column("source").take(pa.array(row)), pa.array([inner[i][0] for i in place], pa.string())]
            columns += [pa.array([inner[i][1] for i in place], pa.int32()), pa.array(weight), pa.array(np.minimum(1, chosen * weight))]
            yield pa.RecordBatch.from_arrays(columns, ["source", "lang", "topic", "weight", "probability"])

    return saved(map_rows(sources, weigh, schema), "weights")


def mix(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep: float = KEEP) -> DataFrame:
    """Every row packed as ``doc`` with its cell, ``weight``, ``probability`` and ``selected``.

    ``targets`` gives shares for the values of ``source``, ``lang`` and ``topic``; where
    it has none, they follow the observed shares, tempered.  A null source or language
    is a value of its own (``''``).  Documents without words are never left out.  Rows of
    equal ``doc_id`` and cell are selected together.
    """
    centres = learn_topics(docs)
    cells = with_cells(docs, centres).groupBy("source", "lang", "topic").agg(F.sum("n_words").alias("words"))
    weights = rake(saved(cells.where("words > 0"), "cells"), targets, keep)
    placed = with_cells(docs, centres).join(weights, ["source", "lang", "topic"], "left").na.fill(1.0, ["weight", "probability"])
    chance = F.pmod(F.xxhash64("doc.doc_id", F.lit(SEED)), F.lit(1 << 30)) / (1 << 30)
    return placed.select(
        "doc", "source", "lang", "topic", "n_words", "weight", "probability", ((F.col("n_words") == 0) | (chance < F.col("probability"))).alias("selected")
    )


def documents_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell, weight and sampling decision of every row of ``documents``."""
    return mix(read(spark, data_dir, "documents")).select("doc.doc_id", "source", "lang", "topic", "n_words", "weight", "probability", "selected")


def sample_mixture(docs: DataFrame, **options) -> DataFrame:
    """The selected documents, with their columns."""
    return mix(docs, **options).where("selected").select("doc.*")
