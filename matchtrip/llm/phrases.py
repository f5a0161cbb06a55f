"""Phrases whose words stand together far more often than chance, by set-oriented mining.

The relation of occurrences is kept in order of text, piece and position: one row a
document, with the id of the phrase that starts at each of its words, and 0 where none does.  One round
makes phrases longer by a word:

* merge-join the relation with itself on adjacent positions, since two phrases of k words
  that start side by side make one of k + 1;
* count the groups of equal phrases with Spark;
* semi-join the joined relation with the frequent groups and write it for the next round.

The semi-join goes through a bit map of fixed size that holds all frequent groups, so
what each task is sent does not grow with the corpus.  A rare phrase that slips through is
counted and dropped in the next round, so results are exact whatever the map holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchtrip.llm.shingles import hashed_runs, mix
from matchtrip.llm.tables import map_rows, read, saved

MIN_COUNT = 100
MAX_WORDS = 5
BEST = 2000
#: Size of the bit map of frequent groups, as a power of two: 8 MB.
MAP_BITS = 26
#: Occurrences, or bytes of text, that are worked on at once.
CHUNK = 1 << 19
#: Rows of the relation that are worked on at once.
ROWS = 1000
#: Long rows are written and read in groups of 8 MB, which a task holds in memory.
ROW_GROUPS = {"parquet.block.size": 8 << 20}
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_PIECE_END = re.compile(b"[" + re.escape(_PIECE_ENDS) + b"]")
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(_PIECE_ENDS)] = 2


def _blocks(text: str | None) -> Iterator[bytes]:
    """The text in blocks of about ``CHUNK`` bytes that end where a piece does."""
    raw = (text or "").encode()
    start = 0
    while len(raw) - start > CHUNK and (end := _PIECE_END.search(raw, start + CHUNK)):
        yield raw[start : end.end()]
        start = end.end()
    yield raw[start:]


def _words(raw: bytes, lang: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Id of each word, with 0 after the last one of a piece, and where the words start and end."""
    read = np.frombuffer(raw, dtype=np.uint8)
    kind = _KIND[read]
    hashes, starts, ends = hashed_runs(read, kind == 0)
    hashes = mix(hashes + np.uint64(crc32(lang.encode()))) | np.uint64(1)
    piece = np.cumsum(kind == 2)[starts]
    return np.insert(hashes, np.flatnonzero(np.diff(piece, append=-1)) + 1, 0), starts, ends


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The id of each word of some texts with its count."""
    waiting, size = [], 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            for block in _blocks(text.as_py()):
                waiting.append(_words(block, lang)[0])
                size += len(waiting[-1])
                if size >= CHUNK:
                    yield _counted(np.concatenate(waiting))
                    waiting, size = [], 0
    if waiting:
        yield _counted(np.concatenate(waiting))


def _counted(ids: np.ndarray) -> pa.RecordBatch:
    found, counts = np.unique(ids[ids != 0], return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["id", "n"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, since rows made from texts are long."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            yield batch.slice(start, ROWS)


def _on_first_row(n_rows: int, columns: dict[str, pa.Array]) -> pa.Array:
    """All values as a list of structs in the first of ``n_rows``; the other lists are empty."""
    values = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return pa.ListArray.from_arrays(pa.array([0] + [len(values)] * n_rows, pa.int32()), values)


def _occurrences(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The relation of single words, with the language and number of words of each text.

    ``made_of`` lists the frequent words with their ids, once for each task that meets them.
    """

    def relate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed: set[int] = set()
        for batch in _slices(batches):
            rows, sizes, names = [], [], {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                blocks = []
                for raw in _blocks(text.as_py()):
                    ids, starts, ends = _words(raw, lang)
                    blocks.append(ids)
                    words, first = np.unique(ids[ids != 0], return_index=True)
                    known = _in_map(words, frequent)
                    for word, at in zip(words[known].tolist(), first[known].tolist()):
                        if word not in listed:
                            listed.add(word)
                            names[word] = raw[starts[at] : ends[at]].lower().decode(), lang
                rows.append(b"".join(ids.tobytes() for ids in blocks))
                sizes.append(sum(np.count_nonzero(ids) for ids in blocks))
            made_of = {
                "id": pa.array(np.array(list(names), dtype=np.uint64).view(np.int64)),
                "word": pa.array([word for word, _ in names.values()], pa.string()), "lang": pa.array([lang for _, lang in names.values()], pa.string()),
            }
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.binary()), batch.column("lang"), pa.array(sizes, pa.int64()), _on_first_row(len(rows), made_of)],
                ["phrases", "lang", "n_words", "made_of"],
            )

    return map_rows(texts, relate, "phrases binary, lang string, n_words long, made_of array<struct<id: long, word: string, lang: string>>")


def phrase_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Id of the phrase that two phrases make which start one word apart; never 0."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right) | np.uint64(1)


def _in_map(ids: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    slot = ids >> np.uint64(64 - MAP_BITS)
    return (frequent[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) != 0


def _frequent_map(ids: DataFrame) -> np.ndarray:
    """Bit map of the ids; at most one row for each of its words reaches Spark's driver."""
    slot = F.shiftrightunsigned("id", 64 - MAP_BITS)
    words = ids.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(id, {64 - MAP_BITS}) & 63 as int))")).alias("bits"))
    found = words.toArrow()
    bits = np.zeros(1 << (MAP_BITS - 6), dtype=np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def _joined(ids: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places where frequent phrases start side by side, with both phrases."""
    usable = (ids != 0) & _in_map(ids, frequent)
    at = np.flatnonzero(usable[:-1] & usable[1:])
    return at, ids[at], ids[at + 1]


def _ids_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    column = batch.column("phrases").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not column.buffers()[2]:
        return np.zeros(0, dtype=np.uint64), offsets
    return np.frombuffer(column.buffers()[2], dtype=np.uint64)[offsets[0] // 8 : offsets[-1] // 8], offsets - offsets[0]


def _group_counts(occurrences: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``id`` and count ``n`` of the phrases that are longer by a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            ids, _ = _ids_of(batch)
            for start in range(0, len(ids) - 1, CHUNK):
                _, left, right = _joined(ids[start : start + CHUNK + 1], frequent)
                yield _counted(phrase_ids(left, right))

    return map_rows(occurrences.select("phrases"), count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _extended(occurrences: DataFrame, frequent: np.ndarray, longer: np.ndarray) -> DataFrame:
    """The relation of phrases that are longer by a word, of the frequent groups only.

    ``made_of`` lists the phrases with the two that make them, once for each task that meets them.
    """

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = np.zeros(0, dtype=np.uint64)
        for batch in _slices(batches):
            ids, offsets = _ids_of(batch)
            out, found = np.zeros(len(ids), dtype=np.uint64), [np.zeros((3, 0), dtype=np.uint64)]
            for start in range(0, len(ids) - 1, CHUNK):
                at, left, right = _joined(ids[start : start + CHUNK + 1], frequent)
                joined = phrase_ids(left, right)
                known = _in_map(joined, longer)
                out[start + at[known]] = joined[known]
                found.append(np.stack([joined, left, right])[:, known])
            kept = out != 0
            kept[1:] |= out[:-1] != 0  # one 0 is enough to part two phrases
            ends = np.concatenate([[0], np.cumsum(kept)])[offsets // 8] * 8
            rows = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(ends), pa.py_buffer(out[kept])])
            parts = np.concatenate(found, axis=1)
            parts = parts[:, np.unique(parts[0], return_index=True)[1]]
            parts = parts[:, ~np.isin(parts[0], listed, assume_unique=True)]
            listed = np.concatenate([listed, parts[0]])
            made_of = {name: pa.array(values.view(np.int64)) for name, values in zip(("id", "left", "right"), np.ascontiguousarray(parts))}
            yield pa.RecordBatch.from_arrays([rows.cast(pa.binary()), _on_first_row(len(batch), made_of)], ["phrases", "made_of"])

    return map_rows(occurrences.select("phrases"), extend, "phrases binary, made_of array<struct<id: long, left: long, right: long>>")


def _parts(occurrences: DataFrame) -> DataFrame:
    return occurrences.select(F.explode("made_of").alias("part")).select("part.*").distinct()


def _named(groups: DataFrame, shorter: DataFrame) -> DataFrame:
    """Adds text and counts of the parts to the phrases, from those of the phrases that they are made of.

    ``heads`` has the counts of the first 1, 2, ... words, ``tails`` those of the last ones.
    """
    left = shorter.select("lang", F.col("id").alias("left"), F.col("words").alias("before"), "heads")
    right = shorter.select(F.col("id").alias("right"), F.element_at("words", -1).alias("last"), "tails")
    found = groups.join(left, "left").join(right, "right")
    more = [F.concat(c, F.array("n")).alias(c) for c in ("heads", "tails")]
    return found.select("lang", "id", "left", "right", "n", F.concat("before", F.array("last")).alias("words"), *more)


def collocations(docs: DataFrame, least: int = MIN_COUNT, most_words: int = MAX_WORDS, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language by how far their words attract each other.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, pieces into words at blanks
    and tabs; A-Z count as a-z.  A phrase of ``a >= least`` occurrences among the ``n`` words
    of its language, cut into a first part of ``l`` and a rest of ``r`` occurrences, scores
    floor(1000 a n / (l r)) at the cut where that is lowest (the first such cut).  A phrase
    that only occurs inside one longer phrase of the result's kind is left out.

    A null text has no words, a null language is ``und``; repeated rows count each time, and
    an empty table gives no phrases.  Texts of any length are read in blocks.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    counts = map_rows(texts, _word_counts, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = saved(counts.where(F.col("n") >= least), "phrase-counts")
    frequent = _frequent_map(counts)
    occurrences = saved(_occurrences(texts, frequent), "occurrences", **ROW_GROUPS)
    totals = occurrences.groupBy("lang").agg(F.sum("n_words").alias("total"))
    known = counts.join(_parts(occurrences), "id")
    known = known.select("lang", "id", F.array("word").alias("words"), F.array("n").alias("heads"), F.array("n").alias("tails"))

    found = []
    for _ in range(2, most_words + 1):
        counts = saved(_group_counts(occurrences, frequent).where(F.col("n") >= least), "phrase-counts")
        longer = _frequent_map(counts)
        occurrences, frequent = saved(_extended(occurrences, frequent, longer), "occurrences", **ROW_GROUPS), longer
        known = saved(_named(counts.join(_parts(occurrences), "id"), known), "phrases")
        found.append(known)
    phrases = reduce(DataFrame.union, found)
    parts = phrases.select(F.explode(F.array("left", "right")).alias("id"), "n").distinct()
    return _best(phrases.join(parts, ["id", "n"], "left_anti").join(totals, "lang"), best)


def _best(phrases: DataFrame, best: int) -> DataFrame:
    whole = phrases.withColumn("cut", F.explode(F.expr("sequence(1, size(words) - 1)")))
    whole = whole.withColumn("l", F.expr("heads[cut - 1]")).withColumn("r", F.expr("tails[size(words) - cut - 1]"))
    exact = {c: f"cast({c} as decimal(38, 0))" for c in ("n", "total", "l", "r")}
    whole = whole.withColumn("score", F.expr(f"(1000 * {exact['n']} * {exact['total']}) div ({exact['l']} * {exact['r']})"))
    cut = F.min(F.struct("score", "cut", "l", "r")).alias("cut")
    scored = whole.groupBy("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), F.col("total").alias("n")).agg(cut)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def documents_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of every language in the whole ``documents`` table."""
    return collocations(read(spark, data_dir, "documents"))
