"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

Each document's set of word shingles gets a signature of ``SIZE`` minimum hashes
of 16 bits.  The signature is split into chunks.  If two signatures differ in fewer
places than twice the number of chunks, then by the pigeonhole principle they differ
in at most one place of some chunk; a key for each choice of a place to leave out
therefore brings every such pair together.  The documents of a bucket
are compared by their whole signatures, those that come close are gathered, and
links are confirmed on the full shingle sets.

The number of chunks follows from the similarity that links documents: at most one pair
in 100,000 of just that similarity differs in more places.  At 0.85 this takes 10 chunks
(up to 19 places of 48), at 0.8 it takes 12 (up to 23).
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtrip.llm.groups import components, link_members
from matchtrip.llm.shingles import min_hashes, mix, shingle_set
from matchtrip.llm.tables import map_rows, read, saved

SIZE = 48
#: Share of the pairs at the least similarity that may lie beyond the distance guaranteed.
MISSED = 1e-5
BLOCK = 256


def chunks_for(percent: int) -> int:
    """The fewest chunks that bring documents together which share ``percent`` per cent."""
    differ = 1 - percent / 100
    chances = [comb(SIZE, n) * differ**n * (1 - differ) ** (SIZE - n) for n in range(SIZE + 1)]
    return next((n for n in range(1, SIZE // 2) if sum(chances[2 * n :]) <= MISSED), SIZE // 2)


def _key_places(chunks: int) -> list[np.ndarray]:
    """The places of the signature that make up each key."""
    return [np.delete(chunk, i) for chunk in np.array_split(np.arange(SIZE), chunks) for i in range(len(chunk))]


def chunk_keys(signatures: np.ndarray, chunks: int) -> np.ndarray:
    """All keys of each signature; rows of the result belong to rows of the input."""
    keys = []
    for i, places in enumerate(_key_places(chunks)):
        key = np.full(len(signatures), i + 1, dtype=np.uint64)
        for place in places:
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + signatures[:, place].astype(np.uint64))
        keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: size and digest of its shingle set, and its signature."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signs = [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(found))
                digests.append(int(np.bitwise_xor.reduce(mix(found))) if len(found) else 0)
                signs.append(min_hashes(found, SIZE).tobytes())
            digests = np.array(digests, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests), pa.array(signs, pa.binary())],
                ["doc_id", "n_shingles", "digest", "signature"],
            )

    return map_rows(docs.select("doc_id", "text"), sign, "doc_id long, n_shingles long, digest long, signature binary")


def _close(chunks: int):
    def close(group: pa.Table) -> np.ndarray:
        signs = np.frombuffer(b"".join(group["signature"].to_pylist()), dtype=np.uint16).reshape(group.num_rows, SIZE)
        return (signs[:, None, :] != signs[None, :, :]).sum(axis=2) < 2 * chunks

    return close


def _similar(shingle_words: int, percent: int):
    def similar(group: pa.Table) -> np.ndarray:
        return overlaps([shingle_set(text, shingle_words) for text in group["text"].to_pylist()], percent)

    return similar


def overlaps(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which two of the sets share ``percent`` per cent of their union or more."""
    sizes = np.array([len(s) for s in sets])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    rank = np.cumsum(counts > 1) - 1
    common = counts[codes] > 1
    codes, owner = rank[codes[common]], owner[common]
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for start in range(0, int(codes[-1]) + 1 if len(codes) else 0, 4096):
        part = slice(*np.searchsorted(codes, [start, start + 4096]))
        has = np.zeros((len(sets), 4096), dtype=np.float32)
        has[owner[part], codes[part] - start] = 1
        shared += has @ has.T
    union = sizes[:, None] + sizes[None, :] - shared
    return (100 * shared >= percent * union) & (union > 0)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 85) -> DataFrame:
    """One row per document with the smallest ``doc_id`` of its class.

    Documents are linked when they share ``percent`` per cent or more of the
    union of their distinct word shingles; a class is what links connect.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (true for
    the document that stands for its class).

    A null text counts as empty, and a document without words is linked with
    nothing.  Rows with the same ``doc_id`` count as one document.  A null
    ``doc_id`` is linked with nothing and kept, with a null class.
    """
    signed = saved(signatures(docs, shingle_words), "signatures")
    # Documents with equal sets are one node from here on.
    sets = signed.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "digest")
    nodes = saved(sets.agg(F.min("doc_id").alias("id"), F.min("signature").alias("signature")), "nodes")

    chunks = chunks_for(percent)
    close = components(link_members(_buckets(nodes, chunks), _close(chunks), BLOCK))
    gathered = close.union(close.select("component", "component").distinct()).withColumnRenamed("component", "grp")
    texts = docs.select(F.col("doc_id").alias("id"), "text").where("text is not null")
    # The documents gathered have no bound, so they are not to be broadcast at any size.
    links = link_members(texts.join(gathered.hint("merge"), "id"), _similar(shingle_words, percent), BLOCK)

    same_set = signed.where("n_shingles > 0 and doc_id is not null").join(nodes.drop("signature"), ["n_shingles", "digest"])
    same_set = same_set.where("doc_id <> id").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    classes = components(links.union(same_set)).withColumnRenamed("id", "doc_id")
    found = signed.select("doc_id", "n_shingles").join(classes, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def _buckets(nodes: DataFrame, chunks: int) -> DataFrame:
    """Members of every bucket of two or more, with their signatures."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                signs = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint16)
                keys = chunk_keys(signs.reshape(batch.num_rows, SIZE), chunks)
                ids = np.repeat(batch.column("id").to_numpy(), keys.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(ids)], ["grp", "id"])

    rows = map_rows(nodes.select("id", "signature"), keyed, "grp long, id long").repartition("grp")
    shared = rows.groupBy("grp").agg(F.count("*").alias("n")).where("n > 1").select("grp")
    return rows.join(shared, "grp").join(nodes.select("id", "signature"), "id")


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The documents that stand for their class, with all their columns."""
    gone = near_duplicates(docs, **options).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def documents_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near-duplicate documents of the whole ``documents`` table."""
    return near_duplicates(read(spark, data_dir, "documents"))
