"""Packing token sequences by bin completion over a histogram of lengths.

How many pieces have each length, at most ``capacity`` numbers, is all that packing
needs to know.  For the longest piece left, a branch-and-bound search looks for the
filling of the remaining room that wastes least, starting from the best-fit one; the
filling is repeated as often as its lengths last.  Every piece then finds its place from
its rank among the pieces of its length, which is counted by partition, so no length
and no group of copies ever meets in one task.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchtrip.llm.tables import map_rows, read, saved

CAPACITY = 2048
END_OF_TEXT = 0
#: Nodes that the search for one filling visits before it settles for the best so far.
MAX_NODES = 2000
#: Words whose ids a worker remembers, and as many from before.
REMEMBERED = 100_000
#: Tokenizers take these separators for symbols, unlike ``str.split``.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_WORD = re.compile(rf"[\S{_SEPARATORS}]+")


class WordEncoder:
    """Ids of a tokenizer that never joins words across white space, a word at a time.

    Ids are bytes, four to an id, little-endian.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            words = _WORD.findall(text) if any(c in text for c in _SEPARATORS) else text.split()
            if new := set(words).difference(self._known):
                if len(self._known) > REMEMBERED:  # words in use move over from what was known before
                    self._known, self._before = {}, self._known
                    new = set(words)
                self._learn(new)
            yield b"".join(map(self._known.__getitem__, words))

    def _learn(self, words: set[str]) -> None:
        self._known.update((word, self._before[word]) for word in words if word in self._before)
        if unseen := list(words.difference(self._before)):
            found = self._tokenizer.encode(" ".join(unseen), add_special_tokens=False)
            ids = np.array(found.ids, dtype="<u4").tobytes()
            starts = np.maximum.accumulate(np.array([start for start, _ in found.offsets] or [0]))
            cuts = [4 * int(n) for n in np.searchsorted(starts, np.cumsum([0, *(len(word) + 1 for word in unseen)]))]
            self._known.update((word, ids[start:end]) for word, start, end in zip(unseen, cuts, cuts[1:]))


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


@dataclass(frozen=True)
class Filling:
    """``copies`` sequences that hold the same lengths, from number ``first`` on."""

    lengths: tuple[int, ...]
    copies: int
    first: int


class _Lengths:
    """Which lengths are left, with quick access to the largest that fits."""

    def __init__(self, counts: dict[int, int]):
        self.counts = Counter({length: n for length, n in counts.items() if n})
        self._bits = sum(1 << length for length in self.counts)
        self._tokens = np.zeros(max(self.counts, default=0) + 1, dtype=np.int64)
        for length, n in self.counts.items():
            self._tokens[length] = length * n

    def largest(self, room: int) -> int:
        """The largest length left of at most ``room``, or 0."""
        return max((self._bits & ((1 << (room + 1)) - 1)).bit_length() - 1, 0) if room > 0 else 0

    def tokens(self) -> np.ndarray:
        """For each length, the tokens of all pieces left that are no longer."""
        return np.cumsum(self._tokens)

    def take(self, length: int, n: int) -> None:
        self.counts[length] -= n
        self._tokens[length] -= length * n
        if not self.counts[length]:
            self._bits ^= 1 << length


def _complete(left: _Lengths, longest: int, room: int) -> tuple[int, ...]:
    """``longest`` and the lengths that fill the ``room`` beside it with least waste, largest first.

    Each branch is filled by the largest piece that fits, since a smaller one in its
    place would be dominated.  A branch ends where all pieces that may still go in would
    leave at least as much room as the best filling does.
    """
    best, waste, nodes, tokens = (longest,), room, 0, left.tokens()
    branches = [(best, room, longest)]
    while branches and waste and nodes < MAX_NODES:
        chosen, space, top = branches.pop()
        if space - tokens[min(space, top)] >= waste:
            continue
        nodes += 1
        length = left.largest(min(space, top))
        while length and chosen.count(length) >= left.counts[length]:
            length = left.largest(length - 1)
        if not length:
            continue
        branches.append((chosen, space, length - 1))  # later: the next smaller length instead
        filled = (*chosen, length)
        if space - length < waste:
            best, waste = filled, space - length
        if space > length:
            branches.append((filled, space - length, length))
    return best


def fill_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[Filling]:
    """Sequences of at most ``capacity`` that take up all pieces, given how many have each length."""
    left, fillings, first = _Lengths(counts), [], 0
    while longest := left.largest(capacity):
        filled = _complete(left, longest, capacity - longest)
        need = Counter(filled)
        copies = min(left.counts[length] // n for length, n in need.items())
        for length, n in need.items():
            left.take(length, n * copies)
        fillings.append(Filling(filled, copies, first))
        first += copies
    return fillings


def _places(fillings: list[Filling]) -> dict[str, np.ndarray]:
    """For runs of ranks within a length: first sequence, offset, and pieces a sequence."""
    ranks: Counter = Counter()
    rows = []
    for filling in fillings:
        offset = 0
        for length, n in Counter(filling.lengths).items():
            rows.append((length, ranks[length], filling.first, offset, n))
            ranks[length] += n * filling.copies
            offset += n * length
    rows.sort()
    return dict(zip(("length", "rank", "first", "offset", "n"), np.array(rows, dtype=np.int64).reshape(-1, 5).T))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Documents as token ids with an end mark, cut into pieces only where longer than ``capacity``.

    ``part`` and ``rank`` number the pieces of one length within a partition.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ranks = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            encoded = encoder(definition).encode([text or "" for text in batch.column("text").to_pylist()])
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                ids += END_OF_TEXT.to_bytes(4, "little")
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    held = ids[start : start + 4 * capacity]
                    length = len(held) // 4
                    rows.append((doc_id, piece, start // 4, length, zlib.crc32(held), part, ranks[length], held if keep_ids else None))
                    ranks[length] += 1
            if rows:
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank long, ids binary"
    return map_rows(docs.select("doc_id", "text"), cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its place there), and with
    ``keep_ids`` the ids themselves as ``ids``.  A null or empty text is one piece that
    holds the end mark alone.  Repeated rows are packed once each.
    """
    pieces = saved(token_pieces(docs, tokenizer, capacity, keep_ids), "pieces")
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ranks_before"))
    places = _places(fill_sequences(dict(pieces.groupBy("length").count().collect()), capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (places["length"] << 44) | places["rank"]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (length << 44) | rank, side="right") - 1
            turn = rank - places["rank"][at]
            sequence = places["first"][at] + turn // places["n"][at]
            offset = places["offset"][at] + turn % places["n"][at] * length
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(offset)], [*kept.schema.names, "sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    ranked = pieces.join(starts, ["part", "length"]).select(*columns, (F.col("rank") + F.col("ranks_before")).alias("rank"))
    schema = ranked.drop("rank").select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return map_rows(ranked, place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id`` and its pieces' ``ids`` in order, as one binary."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # one sequence, so bounded
    joined = F.aggregate(pieces, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all ``documents`` in sequences of 2048 tokens."""
    return pack_documents(read(spark, data_dir, "documents"), default_tokenizer())
