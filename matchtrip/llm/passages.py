"""Passages that different documents share, by MinHash banding of paragraphs.

Shared passages seldom begin and end with a line, so texts are cut by content: a
paragraph is the ``WIDTH`` words from each anchor on, and a word is an anchor if the hash
of the three words from it is the least among ``REACH`` words on both sides.  Wherever a
passage stands, it has the same anchors.  Paragraphs that collide in one of ``BANDS``
bands are joined, links are confirmed by the exact Jaccard similarity of their word
shingles, and connected paragraphs are one passage, of which the first copy stays.
Each copy is then compared with the first one word by word, on both sides of the
paragraph, so that the whole run of words that they share is found.

Two paragraphs at a similarity of 0.8 collide with a probability of 0.95; a passage of 50
words or more has two anchors or more on average.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchtrip.llm.groups import components, link_members, with_last
from matchtrip.llm.near_duplicates import overlaps
from matchtrip.llm.shingles import mix, word_hashes_of
from matchtrip.llm.tables import map_rows, read, saved

WIDTH = 16
REACH = 7
SHINGLE = 5
BANDS, ROWS = 3, 2
PERCENT = 80
BLOCK = 256
_SHIFTS = sorted(range(-WIDTH // 2 + 2, WIDTH // 2 - 1), key=abs)
#: Texts are hashed together until they have this many characters.
CHARACTERS = 50_000
_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    runs = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for i in range(size if len(runs) else 0):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(runs)]
    return mix(runs)


def _least_around(ranks: np.ndarray) -> np.ndarray:
    """The least value within ``REACH`` of each place, by minima over spans of doubling width."""
    least, width, span = np.pad(ranks, REACH, constant_values=np.iinfo(np.uint64).max), 2 * REACH + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[: len(ranks)], least[width - span :])


def paragraphs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each paragraph its text's number, its first word there, and its shingles, a row each."""
    words, counts = word_hashes_of(texts)
    n = WIDTH - SHINGLE + 1
    if len(words) < WIDTH:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros((0, n), dtype=np.uint64)
    owner, ends = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts)
    left = ends[owner] - np.arange(len(words))  # words from here to the text's end
    ranks = _runs(words, 3)
    # Texts lie so far apart that none is in reach of another.
    inside = np.flatnonzero(left[: len(ranks)] >= 3)
    spread = inside + REACH * owner[inside]
    placed = np.full(spread[-1] + 1 if len(spread) else 0, np.iinfo(np.uint64).max, dtype=np.uint64)
    placed[spread] = ranks[inside]
    starts = inside[(_least_around(placed)[spread] == ranks[inside]) & (left[inside] >= WIDTH)] if len(spread) else inside
    shingles = np.lib.stride_tricks.sliding_window_view(_runs(words, SHINGLE), n)[starts]
    return owner[starts], starts - (ends - counts)[owner[starts]], shingles


def _cut(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``paragraphs`` of many texts, some at a time."""
    found, some, size, first = [], [], 0, 0
    for i, text in enumerate(texts.to_pylist(), 1):
        some.append(text)
        size += len(text or "")
        if size > CHARACTERS or i == len(texts):
            owner, starts, shingles = paragraphs(some)
            found.append((owner + first, starts, shingles))
            some, size, first = [], 0, i
    return tuple(map(np.concatenate, zip(*found)))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """A key for each band of every paragraph."""
    least = np.stack([mix(shingles * seed).min(axis=1) for seed in _SEEDS], axis=1).reshape(len(shingles), BANDS, ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :].repeat(len(shingles), axis=0)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + least[:, :, row])
    return keys


def digests(shingles: np.ndarray) -> np.ndarray:
    """A hash of all words of each paragraph, in order."""
    found = np.zeros(len(shingles), dtype=np.uint64)
    for column in range(shingles.shape[1]):
        found = found * np.uint64(0x9E3779B97F4A7C15) + shingles[:, column]
    return mix(found)


def _paragraph_rows(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row per paragraph with some of ``doc_id``, ``start``, ``digest`` and ``shingles``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            owner, starts, shingles = _cut(batch.column("text"))
            out = {
                "doc_id": lambda: batch.column("doc_id").take(pa.array(owner)),
                "start": lambda: pa.array(starts.astype(np.int32)),
                "digest": lambda: pa.array(digests(shingles).view(np.int64)),
                "shingles": lambda: pa.array([row.tobytes() for row in shingles.astype(np.uint32)], pa.binary()),
            }
            yield pa.RecordBatch.from_arrays([out[name]() for name in columns], list(columns))

    docs = docs.select("doc_id", "text").where("doc_id is not null")
    return map_rows(docs, cut, ", ".join(f"{name} {kind}" for name, kind in columns.items()))


def _colliding(docs: DataFrame) -> DataFrame:
    """``grp`` and ``id``: buckets with two different paragraphs or more, and those."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                shingles = _cut(batch.column("text"))[2]
                ids, first = np.unique(digests(shingles), return_index=True)
                keys = band_keys(shingles[first])
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids.repeat(BANDS).view(np.int64))], ["grp", "id"])

    rows = map_rows(docs.where("doc_id is not null").select("text"), keyed, "grp long, id long")
    rows = rows.repartition("grp").sortWithinPartitions("grp", "id")

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((2, 0), dtype=np.int64)
        for last, batch in with_last(batches):
            found = np.concatenate([rest, [column.to_numpy() for column in batch.columns]], axis=1)
            new = np.ones(found.shape[1], dtype=bool)
            new[1:] = (found[:, 1:] != found[:, :-1]).any(axis=0)
            found = found[:, new]
            if not last:  # the last bucket may go on
                end = np.searchsorted(found[0], found[0, -1]) if found.shape[1] else 0
                found, rest = found[:, :end], found[:, end:]
            same = np.zeros(found.shape[1] + 1, dtype=bool)
            same[1:-1] = found[0, 1:] == found[0, :-1]
            found = found[:, same[1:] | same[:-1]]
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["grp", "id"])

    return map_rows(rows, shared, "grp long, id long")


def _similar(group: pa.Table) -> np.ndarray:
    return overlaps([np.unique(np.frombuffer(s, dtype=np.uint32)) for s in group["shingles"].to_pylist()], PERCENT)


def _similar_pairs(a: pa.Table, b: pa.Table) -> np.ndarray:
    """Which rows of ``a`` and ``b`` share enough of their distinct shingles."""
    a, b = (np.sort(np.frombuffer(b"".join(t["shingles"].to_pylist()), dtype=np.uint32).reshape(t.num_rows, -1)) for t in (a, b))
    new_a, new_b = (np.pad(x[:, 1:] != x[:, :-1], ((0, 0), (1, 0)), constant_values=True) for x in (a, b))
    shared = sum((new_a[:, i] & (a[:, i, None] == b).any(axis=1)).astype(np.int64) for i in range(a.shape[1]))
    return 100 * shared >= PERCENT * (new_a.sum(axis=1) + new_b.sum(axis=1) - shared)


def shared_passages(docs: DataFrame) -> DataFrame:
    """Passages that two or more documents share: one row per document and run of words.

    ``start_word`` and ``end_word`` (exclusive) bound the run that it shares with the first copy,
    ``first_doc_id`` is the smallest document that has it, and ``kept`` is false for
    the copies to remove.  Texts under ``WIDTH`` words, null texts and rows without a
    ``doc_id`` have no paragraphs; rows of equal ``doc_id`` count as one document.
    """
    colliding = saved(_colliding(docs), "colliding")
    places = saved(_paragraph_rows(docs, {"doc_id": "long", "start": "int", "digest": "long"}), "paragraphs")
    wanted = colliding.select(F.col("id").alias("digest")).distinct()
    held = _paragraph_rows(docs, {"digest": "long", "shingles": "binary"}).join(wanted, "digest", "left_semi")
    held = held.groupBy(F.col("digest").alias("id")).agg(F.min("shingles").alias("shingles"))
    classes = components(link_members(colliding.join(held, "id"), _similar, BLOCK, _similar_pairs)).withColumnRenamed("id", "digest")

    placed = places.join(classes, "digest", "left").select("doc_id", "start", F.coalesce("component", "digest").alias("passage"))
    owners = placed.groupBy("passage").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last_doc_id"))
    owners = owners.where("first.doc_id < last_doc_id").select("passage", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"))
    anchors = F.collect_list(F.struct("start", F.coalesce("first_doc_id", F.lit(0)).alias("first_doc_id"), F.coalesce("first_start", F.lit(-1)).alias("first_start")))
    held = placed.join(owners, "passage", "left").groupBy("doc_id").agg(anchors.alias("anchors"), F.count("first_start").alias("n"))
    stretches = saved(_stretches(docs, held.where("n > 0").drop("n")), "stretches")
    firsts = stretches.where("doc_id = first_doc_id").groupBy("first_doc_id").agg(F.min(F.struct("bounds", "words")).alias("first"))
    firsts = saved(firsts.select("first_doc_id", F.col("first.bounds").alias("first_bounds"), F.col("first.words").alias("first_words")), "first-copies")
    found = _extended(stretches.join(firsts, "first_doc_id")).distinct()
    # Runs that touch are one run of words.
    order = Window.partitionBy("doc_id", "first_doc_id").orderBy("start_word", "end_word")
    before = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = found.withColumn("begins", F.coalesce(F.col("start_word") > before, F.lit(True)).cast("int"))
    runs = runs.withColumn("run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("doc_id", "first_doc_id", "run")
    runs = runs.agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"))
    return runs.select("doc_id", (F.col("doc_id") == F.col("first_doc_id")).alias("kept"), "first_doc_id", "start_word", "end_word")


def _stretches(docs: DataFrame, held: DataFrame) -> DataFrame:
    """Per document and first copy: where they match, and the words around that they may share.

    A paragraph that no other document has ends what can be shared: a run that held it
    with ``REACH`` words before it would have the same anchor in both documents.  So a
    match lies in the stretch of words between two such paragraphs.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, out = batch.column("anchors"), []
            ends, all_anchors = lists.offsets.to_numpy(), [lists.values.field(i).to_numpy() for i in range(3)]
            for i, (doc_id, text) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("text"))):
                starts, owners, places = (column[ends[i] : ends[i + 1]] for column in all_anchors)
                order = np.argsort(starts, kind="stable")
                starts, owners, places = starts[order], owners[order], places[order]
                words = word_hashes_of([text.as_py()])[0].astype(np.uint32)
                shared = places >= 0
                alone = starts[~shared]
                lows = np.maximum(np.concatenate([[0], alone - REACH]), 0)
                highs = np.minimum(np.concatenate([alone + WIDTH, [len(words)]]), len(words))
                stretch = np.searchsorted(alone, starts)
                for owner in np.unique(owners[shared]):
                    mine = shared & (owners == owner)
                    used = np.unique(stretch[mine])
                    bounds = np.stack([lows[used], np.maximum(highs[used], lows[used])], axis=1).astype(np.int32)
                    matches = np.stack([starts[mine], places[mine]], axis=1).astype(np.int32)
                    out.append((doc_id, int(owner), matches.tobytes(), bounds.tobytes(), b"".join(words[a:b].tobytes() for a, b in bounds)))
            types = [pa.int64()] * 2 + [pa.binary()] * 3
            columns = [pa.array(column, kind) for column, kind in zip(zip(*out) if out else [()] * 5, types)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "first_doc_id", "matches", "bounds", "words"])

    texts = docs.select("doc_id", "text").where("text is not null").join(held.hint("merge"), "doc_id")
    return map_rows(texts, cut, "doc_id long, first_doc_id long, matches binary, bounds binary, words binary")


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words are the same from the start on."""
    n, at, step = min(len(a), len(b)), 0, 32
    while at < n:
        differ = a[at : min(at + step, n)] != b[at : min(at + step, n)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return n


def shared_runs(matches: np.ndarray, own: tuple[np.ndarray, np.ndarray], first: tuple[np.ndarray, np.ndarray]) -> list[tuple[int, int, int, int]]:
    """Bounds in both documents of the runs around matching paragraphs.

    ``own`` and ``first`` are the bounds of a document's stretches and their words.
    """

    def around(stretches: tuple[np.ndarray, np.ndarray], start: int) -> tuple[np.ndarray, int]:
        bounds, words = stretches
        i = max(np.searchsorted(bounds[:, 0], start, "right") - 1, 0)
        if i and bounds[i - 1, 1] >= start + WIDTH:  # stretches overlap where paragraphs do
            i -= 1
        begin = int((bounds[:i, 1] - bounds[:i, 0]).sum())
        return words[begin : begin + bounds[i, 1] - bounds[i, 0]], start - int(bounds[i, 0])

    out, reached = [], {}
    for start, place in matches.tolist():
        if reached.get(start - place, -1) >= start + WIDTH:
            continue
        (words, at), (first_words, first_at) = around(own, start), around(first, place)
        # Similar paragraphs may begin some words apart, and differ at their edges.
        middle = at + WIDTH // 2
        for shift in _SHIFTS:
            other = first_at + WIDTH // 2 + shift
            if other >= 2 and np.array_equal(words[middle - 2 : middle + 3], first_words[other - 2 : other + 3]):
                less = _equal_words(words[:middle][::-1], first_words[:other][::-1])
                more = _equal_words(words[middle:], first_words[other:])
                own_middle, first_middle = start + WIDTH // 2, place + WIDTH // 2 + shift
                reached[own_middle - first_middle] = own_middle + more
                out.append((own_middle - less, own_middle + more, first_middle - less, first_middle + more))
                break
        else:
            out.append((start, start + WIDTH, place, place + WIDTH))
    return out


def _extended(pairs: DataFrame) -> DataFrame:
    """The shared runs of documents and first copies, a row for each of both."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            columns = [batch.column(name) for name in ("doc_id", "first_doc_id", "matches", "bounds", "words", "first_bounds", "first_words")]
            for doc_id, first_id, *packed in zip(*columns):
                doc_id, first_id = doc_id.as_py(), first_id.as_py()
                matches, bounds, words, first_bounds, first_words = (
                    np.frombuffer(value.as_buffer(), dtype=kind) for value, kind in zip(packed, (np.int32, np.int32, np.uint32, np.int32, np.uint32))
                )
                matches = matches.reshape(-1, 2)
                if doc_id == first_id:  # the first copy's run comes from the others; these are repeats in one document
                    found.update((doc_id, first_id, start, start + WIDTH) for start, place in matches.tolist() if start != place)
                    continue
                for start, end, first_start, first_end in shared_runs(matches, (bounds.reshape(-1, 2), words), (first_bounds.reshape(-1, 2), first_words)):
                    found |= {(doc_id, first_id, start, end), (first_id, first_id, first_start, first_end)}
            types = [pa.int64()] * 2 + [pa.int32()] * 2
            out = [pa.array(column, kind) for column, kind in zip(zip(*found) if found else [()] * 4, types)]
            yield pa.RecordBatch.from_arrays(out, ["doc_id", "first_doc_id", "start_word", "end_word"])

    return map_rows(pairs, extend, "doc_id long, first_doc_id long, start_word int, end_word int")


def documents_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared passages of the whole ``documents`` table."""
    return shared_passages(read(spark, data_dir, "documents"))
