"""Licence statements in texts, by ordered signature rules.

A text is reduced to its words, in lower case and one space apart.  Every licence
of the list below gives a rule for each way of stating it, a few hundred in all.  An
Aho-Corasick automaton finds which licences a text may name, and only their patterns
are tried.  Rules come by priority; a detection inside a kept one is suppressed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from matchtrip.llm.tables import map_rows, read

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Label, keyword that each of the names holds, and the licence's names as patterns over words.
LICENSES = (
    ("agpl-3", "affero", ("gnu affero general public license(?: version)? v?3",)),
    ("gpl-3", "general public", ("gnu general public license(?: version)? v?3",)),
    ("gpl-3", "gpl", ("gpl v?3",)),
    ("gpl-2", "general public", ("gnu general public license(?: version)? v?2",)),
    ("gpl-2", "gpl", ("gpl v?2",)),
    ("lgpl-3", "lesser", ("gnu lesser general public license(?: version)? v?3",)),
    ("lgpl-3", "lgpl", ("lgpl v?3",)),
    ("lgpl-2.1", "lesser", ("gnu lesser general public license(?: version)? v?2 1",)),
    ("lgpl-2.1", "lgpl", ("lgpl v?2 1",)),
    ("gfdl-1.3", "documentation", ("gnu free documentation license(?: version)? 1 3",)),
    ("apache-2", "apache", ("apache license(?: version)? 2(?: 0)?", "apache 2 0 license", "apache 2")),
    ("apache-1.1", "apache", ("apache(?: software)? license(?: version)? 1 1",)),
    ("mit", "mit", ("mit license", "mit licence")),
    ("mit", "expat", ("expat license",)),
    ("bsd-2-clause", "bsd", ("bsd 2 clause license", "bsd 2 clause", "simplified bsd license")),
    ("bsd-3-clause", "bsd", ("bsd 3 clause license", "bsd 3 clause", "new bsd license", "modified bsd license")),
    ("bsd-4-clause", "bsd", ("bsd 4 clause license", "bsd 4 clause", "original bsd license")),
    ("0bsd", "bsd", ("zero clause bsd license",)),
    ("0bsd", "0bsd", ("0bsd",)),
    ("isc", "isc", ("isc license", "isc licence")),
    ("mpl-2", "mozilla", ("mozilla public license(?: version)? v?2(?: 0)?",)),
    ("mpl-1.1", "mozilla", ("mozilla public license(?: version)? v?1 1",)),
    ("epl-2", "eclipse", ("eclipse public license(?: version)? v?2(?: 0)?",)),
    ("epl-1", "eclipse", ("eclipse public license(?: version)? v?1(?: 0)?",)),
    ("eupl-1.2", "european", ("european union public licence(?: version)? v?1 2",)),
    ("cddl-1", "distribution", ("common development and distribution license(?: version)? 1 0",)),
    ("artistic-2", "artistic", ("artistic license(?: version)? 2(?: 0)?",)),
    ("zlib", "zlib", ("zlib license", "zlib libpng license")),
    ("boost-1", "boost", ("boost software license(?: version)? 1 0",)),
    ("unlicense", "unlicense", ("the unlicense",)),
    ("wtfpl", "wtfpl", ("wtfpl",)),
    ("ofl-1.1", "font", ("sil open font license(?: version)? 1 1",)),
    ("odbl-1", "database", ("open database license(?: version)? 1 0", "open data commons open database license")),
    ("psf-2", "python", ("python software foundation license(?: version)? 2",)),
    ("postgresql", "postgresql", ("postgresql license",)),
    ("ms-pl", "microsoft", ("microsoft public license",)),
    ("ms-rl", "microsoft", ("microsoft reciprocal license",)),
    ("cc0-1", "cc0", ("cc0 1 0 universal", "cc0 1 0", "cc0")),
    ("cc-by-nc-nd", "nd", ("cc by nc nd(?: [1-4] 0)?",)),
    ("cc-by-nc-sa", "sa", ("cc by nc sa(?: [1-4] 0)?",)),
    ("cc-by-nd", "nd", ("cc by nd(?: [1-4] 0)?",)),
    ("cc-by-sa", "sa", ("cc by sa(?: [1-4] 0)?",)),
    ("cc-by-sa", "attribution", ("creative commons attribution share ?alike(?: [1-4] 0)?",)),
    ("cc-by-nc", "nc", ("cc by nc(?: [1-4] 0)?",)),
    ("cc-by-nc", "attribution", ("creative commons attribution non ?commercial(?: [1-4] 0)?",)),
    ("cc-by", "cc by", ("cc by [1-4] 0",)),
    ("cc-by", "creative", ("creative commons attribution [1-4] 0",)),
)
#: Ways of stating a licence: pattern around its name, priority, score.
STATEMENTS = (
    (r"spdx license identifier {name}", 1, 1.0),
    (r"(?:licen[sc]ed|released|distributed|published|available|covered|provided) under (?:the )?(?:terms of )?(?:the |an? )?{name}", 2, 1.0),
    (r"subject to (?:the )?(?:terms of )?(?:the )?{name}", 3, 0.9),
    (r"under (?:the )?(?:terms of )?(?:the )?{name}", 4, 0.9),
    (r"licen[sc]e (?:is )?(?:the )?{name}", 5, 0.8),
    (r"{name}", 6, 0.6),
)
#: Phrases that count wherever their words stand in a row.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


@dataclass(frozen=True)
class Detection:
    """A licence stated from word ``first`` to word ``last``."""

    label: str
    first: int
    last: int
    priority: int
    score: float


@cache
def _automaton() -> ahocorasick.Automaton:
    rules: dict[str, list] = {}
    for label, keyword, names in LICENSES:
        for name in names:
            for around, priority, score in STATEMENTS:
                pattern = re.compile(f"(?<= ){around.format(name=f'(?:{name})')}(?= )")
                rules.setdefault(f" {keyword} ", []).append((priority, label, score, pattern))
    for phrase, label in PHRASES.items():
        rules.setdefault(f" {phrase} ", []).append((0, label, 0.9, re.compile(f"(?<= ){phrase}(?= )")))
    words = ahocorasick.Automaton()
    for keyword, found in rules.items():
        words.add_word(keyword, (keyword, found))
    words.make_automaton()
    return words


def words_of(text: str | None) -> list[str]:
    """Words in lower case; only A-Z are changed."""
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))


def find_licenses(words: list[str]) -> tuple[list[Detection], list[Detection]]:
    """Places of the fixed phrases, and what the rules leave after suppression."""
    text = f" {' '.join(words)} "
    gates = dict(hit for _, hit in _automaton().iter(text))
    starts = list(accumulate((len(word) + 1 for word in words), initial=1))
    found = []
    for rules in gates.values():
        for priority, label, score, pattern in rules:
            for match in pattern.finditer(text):
                first = bisect_left(starts, match.start())
                found.append(Detection(label, first, first + match[0].count(" "), priority, score))
    phrases = [d for d in found if d.priority == 0]
    kept: list[Detection] = []
    longest = max((d.last - d.first for d in found), default=0)
    ends: dict[int, int] = {}  # by first word, the last one of the longest detection kept
    for new in sorted((d for d in found if d.priority), key=lambda d: (d.priority, d.first - d.last, d.first, d.label)):
        if all(ends.get(first, -1) < new.last for first in range(new.last - longest, new.first + 1)):
            kept.append(new)
            ends[new.first] = new.last
    return phrases, kept


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: its words, phrases found, and the labels of all detections.

    ``n_base`` counts places of the fixed phrases, ``first_word`` and ``last_word`` are
    the first and last of them (null without any).  ``score`` is that of the surest
    detection, 0 without any.  A null text counts as empty.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                phrases, stated = find_licenses(words)
                starts = [d.first for d in phrases]
                labels = {d.label for d in phrases}
                rows.append((
                    len(words), len(phrases), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)),
                    ",".join(sorted(labels | {d.label for d in stated})), max((d.score for d in phrases + stated), default=0.0),
                ))
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 7, types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return map_rows(docs.select("doc_id", "text"), scan, schema)


def documents_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in every row of ``documents``."""
    return scan_licenses(read(spark, data_dir, "documents"))
