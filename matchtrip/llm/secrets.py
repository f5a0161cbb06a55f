"""Secrets in texts: keywords first, then anchored patterns, then checksums.

An Aho-Corasick automaton finds the keywords of all kinds in one pass; a kind's
pattern is tried only where its keyword stands.  Tokens that carry a checksum of
their own are reported only if it is right.  Runs of hexadecimal digits have no
keyword and are found by a plain scan.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from matchtrip.llm.tables import map_rows, read

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
Span = tuple[str, int, int]


def _crc32_suffix(match: re.Match) -> bool:
    """Whether the last six characters are the CRC-32 of the ones before, in base 62."""
    value, digits = zlib.crc32(match["body"].encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits == match["check"]


@dataclass(frozen=True)
class Kind:
    """A kind of secret: its pattern stands where one of its lower-case keywords starts."""

    name: str
    keywords: tuple[str, ...]
    pattern: str
    valid: Callable[[re.Match], bool] = lambda match: True


_HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = (
    Kind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match["value"]) >= 6,
    ),
    Kind("access", ("akia",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    Kind("hub_token", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), r"gh[pousr]_(?P<body>[A-Za-z0-9]{30})(?P<check>[A-Za-z0-9]{6})\b", _crc32_suffix),
    Kind("package_token", ("npm_",), r"npm_(?P<body>[A-Za-z0-9]{30})(?P<check>[A-Za-z0-9]{6})\b", _crc32_suffix),
    Kind("chat_token", ("xoxb-", "xoxp-", "xoxa-", "xoxr-"), r"xox[bpar]-[0-9]{10,13}-[0-9A-Za-z-]{20,}"),
    Kind("payment_key", ("sk_live_", "rk_live_"), r"[sr]k_live_[0-9A-Za-z]{24,}"),
    Kind("map_key", ("aiza",), r"AIza[0-9A-Za-z_-]{35}"),
    Kind("private_key", ("-----begin ",), r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
)
ORDER = {name: i for i, name in enumerate(["assign", "access", "hex", *[kind.name for kind in KINDS[2:]]])}
BASE = ("assign", "access", "hex")


@cache
def _automaton() -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for kind in KINDS:
        for word in kind.keywords:
            words.add_word(word, (len(word), kind, re.compile(kind.pattern, re.ASCII)))
    words.make_automaton()
    return words


def _lower(text: str) -> str:
    """Lower case without a change of length."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)


def find_secrets(text: str | None) -> list[Span]:
    """(kind, start, end) in code points, by start; spans of one kind don't overlap."""
    text = text or ""
    found = [("hex", match.start(), match.end()) for match in _HEX.finditer(text)]
    done: dict[str, int] = {}
    hits = [(last - size + 1, kind, pattern) for last, (size, kind, pattern) in _automaton().iter(_lower(text))]
    for start, kind, pattern in sorted(hits, key=lambda hit: hit[0]):
        if start >= done.get(kind.name, 0) and (match := pattern.match(text, start)):
            done[kind.name] = match.end()
            if kind.valid(match):
                found.append((kind.name, start, match.end()))
    return sorted(found, key=lambda span: (span[1], ORDER[span[0]]))


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, an array of (kind, start, end).

    A null text counts as empty and has none.  Repeated rows give repeated results.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [
                [{"kind": name, "start": start, "end": end} for name, start, end in find_secrets(text.as_py())]
                for text in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "secrets"])

    return map_rows(docs.select("doc_id", "text"), scan, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def documents_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and places of the secrets in every row of ``documents``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, secrets in zip(batch.column("doc_id").to_pylist(), batch.column("secrets").to_pylist()):
                spans = [(s["kind"], s["start"], s["end"]) for s in secrets]
                base = [span for span in spans if span[0] in BASE]
                counts = {f"n_{name}": sum(span[0] == name for span in base) for name in BASE}
                rows.append({"doc_id": doc_id, **counts, "base_sha256": sha256(joined(base).encode()).hexdigest(), "spans": joined(spans)})
            fields = [("doc_id", pa.int64()), *[(f"n_{name}", pa.int64()) for name in BASE], ("base_sha256", pa.string()), ("spans", pa.string())]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    columns = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_rows(scan_secrets(read(spark, data_dir, "documents")), digest, columns)
