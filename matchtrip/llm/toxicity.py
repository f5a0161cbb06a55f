"""Toxic documents by compression distance.

Two zstandard dictionaries hold the words typical of toxic and of ordinary text.
Each window of a text, one word by default, is compressed with both; the bytes
that the toxic dictionary saves are the window's margin.  A document is judged by
how many windows reach a calibrated margin, against the rates at which they do in
toxic and in ordinary documents.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import exp, log

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtrip.llm.tables import chosen_by_hash, map_rows, read

#: Labelled documents of each class that the model is fitted on, at most.
MAX_EXAMPLES = 2500
TOXIC_BYTES, ORDINARY_BYTES = 32_000, 60_000
MARGINS = range(2, 7)
#: Windows whose margin a worker remembers.
REMEMBERED = 100_000
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Both dictionaries and every window end with this.  The encoder looks for no match in
#: its last bytes, so a short window would never match anything without it.
_TAIL = bytes(range(33, 97)) + b"|"


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, the margin that counts, and its rate a word in either class."""

    toxic: bytes
    ordinary: bytes
    margin: int = 3
    toxic_rate: float = 0.0
    ordinary_rate: float = 0.0
    prior: float = 0.0

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic, from 0 to 1; without a fitted rate, 0."""
        if not self.toxic_rate:
            return 0.0
        words = _WORD.findall((text or "").lower())
        margin = _margins(self.toxic, self.ordinary)
        hits = sum(margin(word) >= self.margin for word in words)
        return self.probability(hits, len(words))

    def probability(self, hits: int, n_words: int) -> float:
        odds = self.prior + hits * log(self.toxic_rate / self.ordinary_rate) - n_words * (self.toxic_rate - self.ordinary_rate)
        return 1 / (1 + exp(-max(-30.0, min(30.0, odds))))


def _encoder(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=14, chain_log=14, search_log=5, min_match=3, target_length=32,
        strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    words = zstandard.ZstdCompressionDict(dictionary + _TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=settings)


@lru_cache(maxsize=4)
def _margins(toxic: bytes, ordinary: bytes):
    """Bytes that the toxic dictionary saves on a window."""
    by_toxic, by_ordinary = _encoder(toxic), _encoder(ordinary)

    @lru_cache(maxsize=REMEMBERED)
    def margin(window: str) -> int:
        raw = f" {window} ".encode("utf-8", "surrogatepass") + _TAIL
        return len(by_ordinary.compress(raw)) - len(by_toxic.compress(raw))

    return margin


def _contexts(texts: list[str]) -> Counter:
    """For each word, the number of different words before it; near copies add nothing."""
    pairs = set()
    for text in texts:
        words = _WORD.findall(text.lower())
        pairs.update(zip(["", *words], words))
    return Counter(word for _, word in pairs)


def _dictionary(weights: dict[str, float], size: int) -> bytes:
    """The words of most weight, the heaviest last, where matches cost least."""
    words, total = [], 0
    for word in sorted(weights, key=lambda w: (-weights[w], w)):
        raw = f" {word} ".encode("utf-8", "surrogatepass")
        if (total := total + len(raw)) > size:
            break
        words.append(raw)
    return b"".join(reversed(words))


def fit(examples: list[tuple[str, int]], toxic_share: float) -> ToxicityModel:
    """Fit on (text, 0 or 1): two thirds for the dictionaries, the rest to calibrate."""
    parts: dict[tuple[bool, int], list[str]] = {(held, label): [] for held in (False, True) for label in (0, 1)}
    for text, label in examples:
        parts[zlib.crc32(text.encode("utf-8", "surrogatepass")) % 3 == 0, label].append(text)
    if not all(parts.values()):
        return ToxicityModel(b"", b"")
    ordinary, toxic = _contexts(parts[False, 0]), _contexts(parts[False, 1])
    share = sum(toxic.values()) / (sum(toxic.values()) + sum(ordinary.values()))
    typical = {}
    for word, n in toxic.items():
        expected = (n + ordinary[word]) * share
        gain = n * log(n / expected) + (ordinary[word] and ordinary[word] * log(ordinary[word] / (n + ordinary[word]) / (1 - share)))
        if gain > 4 and n * (1 - share) > 8 * share * ordinary[word]:
            typical[word] = gain
    dictionaries = _dictionary(typical, TOXIC_BYTES), _dictionary(ordinary, ORDINARY_BYTES)
    margin = _margins(*dictionaries)
    measured = [(label, [margin(word) for word in _WORD.findall(text.lower())]) for (held, label), texts in parts.items() if held for text in texts]
    best, model = float("-inf"), ToxicityModel(*dictionaries)
    for least in MARGINS:
        hits = [(label, sum(m >= least for m in margins), len(margins)) for label, margins in measured]
        rates = [(1 + sum(h for l, h, _ in hits if l == label)) / (1 + sum(n for l, _, n in hits if l == label)) for label in (0, 1)]
        if rates[1] <= rates[0]:
            continue
        tried = ToxicityModel(*dictionaries, least, rates[1], rates[0], log(toxic_share / (1 - toxic_share)))
        chances = [(label, tried.probability(h, n)) for label, h, n in hits]
        quality = sum(log(max(p if label else 1 - p, 1e-4)) for label, p in chances)
        if quality > best:
            best, model = quality, tried
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most ``MAX_EXAMPLES`` documents of each class.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  Where a class is missing, the
    model scores every text 0.
    """
    labels = labels.where("toxic in (0, 1)")
    totals = dict(labels.groupBy("toxic").count().collect())
    chosen = [chosen_by_hash(labels.where(F.col("toxic") == label), MAX_EXAMPLES).withColumn("toxic_label", F.lit(label)) for label in (0, 1)]
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    examples = sorted((row.text, row.toxic_label) for row in rows.select("text", "toxic_label").collect())
    return fit(examples, (totals.get(1, 0) + 1) / (sum(totals.values()) + 2))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs`` and a last one, ``toxicity``, from 0 to 1.

    Null and empty texts are scored too, as texts without words.  Any older column
    named ``toxicity`` is replaced.
    """
    docs = docs.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(text.as_py()) for text in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "toxicity"])

    return map_rows(docs, score, docs.select("*", F.lit(0.0).alias("toxicity")).schema)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels a model may not learn from: one in five, by a checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def learned_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    return fit_toxicity(docs, read(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))


def documents_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from labels outside the held-out part."""
    docs = read(spark, data_dir, "documents")
    scored = score_toxicity(docs.select("doc_id", "text"), learned_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents with a toxicity under one half, with their columns."""
    return score_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)
