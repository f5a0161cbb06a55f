"""Quality of documents by a hashed n-gram likelihood ratio, in DataFrame operations only.

Words and word pairs are hashed into ``BUCKETS``.  Their counts over all documents
make the raw multinomial, those of trusted documents the target one.  A document
scores the mean, over its words and pairs, of log(target / raw); it is kept if the
score is ``MIN_SCORE`` or more.  The base rules look at length and at repetition.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtrip.llm.tables import read

BUCKETS = 16384
WINDOW = 8
#: A document may be 6 % less likely, for each word or pair, in trusted text than in the corpus.
MIN_SCORE = -0.06


def _hashed(docs: DataFrame) -> DataFrame:
    """Adds ``word`` and ``pair``: a hash for each word and for each two words in a row."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), "[ \\t-\\r]+"), "")
    hashed = docs.withColumn("word", F.transform(words, lambda w: F.xxhash64(w)))
    starts = F.slice("word", F.lit(1), F.greatest(F.size("word") - 1, F.lit(0)))
    return hashed.withColumn("pair", F.transform(starts, lambda w, i: F.xxhash64(w, F.get("word", i + 1))))


def _bucket(gram: Column) -> Column:
    return F.pmod(gram, F.lit(BUCKETS)).cast("int")


def _bucket_counts(docs: DataFrame) -> list[int]:
    """How many words and pairs of all texts fall in each bucket, and one more."""
    grams = _hashed(docs.select("text")).select(F.explode(F.concat("word", "pair")).alias("gram"))
    counts = [1] * BUCKETS
    for bucket, n in grams.groupBy(_bucket(F.col("gram"))).count().collect():  # a row per bucket at most
        counts[bucket] += n
    return counts


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """log(target / raw) of every bucket, with one added to each count.

    ``trusted`` has the ``doc_id`` of trusted documents, all of which are counted.
    Without any the ratios are 0.
    """
    # Trusted documents grow with the corpus, so they are joined in the same way at every size.
    known = docs.select("doc_id", "text").join(trusted.select("doc_id").hint("merge"), "doc_id", "left_semi")
    raw, target = _bucket_counts(docs), _bucket_counts(known)
    if sum(target) == BUCKETS:
        return [0.0] * BUCKETS
    shift = log(sum(raw) / sum(target))
    return [log(t / r) + shift for t, r in zip(target, raw)]


def _repeated_words() -> Column:
    """Words that lie in a window of words which the text has twice or more; needs ``same``."""
    gap = lambda start, i: F.least(F.coalesce(F.get("same", i + 1) - start, F.lit(WINDOW)), F.lit(WINDOW))
    return F.aggregate(F.transform("same", gap), F.lit(0).cast("long"), lambda total, n: total + n)


def score_quality(docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Adds base counts, ``score``, ``base_failed`` and ``kept`` to each document's ``doc_id``.

    A null text counts as empty.  A document of under 20 words, or with more than
    30 % of its words in repeated windows, fails the base rules and is not kept.
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    ratios = F.split(F.lit(",".join(f"{x:.6f}" for x in log_ratios(docs, trusted))), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    found = _hashed(docs.select("doc_id", "text")).select(
        "doc_id",
        F.size("word").cast("long").alias("n_words"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.aggregate(F.concat("word", "pair"), F.lit(0.0), lambda total, gram: total + F.get(ratios, _bucket(gram))).alias("total"),
        F.transform(
            F.slice("word", F.lit(1), F.greatest(F.size("word") - (WINDOW - 1), F.lit(0))),
            lambda w, i: F.xxhash64(w, *[F.get("word", i + k) for k in range(1, WINDOW)]),
        ).alias("window"),
    )
    # Equal windows stand side by side once sorted; most texts have none and skip the sort.
    repeats = F.size(F.array_distinct("window")) < F.size("window")
    placed = F.sort_array(F.transform("window", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    found = found.withColumn("placed", F.when(repeats, placed)).drop("window")
    twin = lambda x, i: F.coalesce(F.get("placed", i - 1)["w"] == x["w"], F.lit(False)) | F.coalesce(F.get("placed", i + 1)["w"] == x["w"], F.lit(False))
    same = F.sort_array(F.transform(F.filter("placed", twin), lambda x: x["i"]))
    found = found.withColumn("same", same).withColumn("n_repeat_words", F.coalesce(_repeated_words(), F.lit(0).cast("long")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    score = F.col("total") / F.greatest(2 * F.col("n_words") - 1, F.lit(1))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select(*counts, failed.alias("base_failed"), (~failed & (score >= min_score)).alias("kept"), score.alias("score"))


def documents_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every row of ``documents``; documents labelled as good are the trusted ones."""
    good = read(spark, data_dir, "labels").where("quality = 1")
    return score_quality(read(spark, data_dir, "documents"), good)
