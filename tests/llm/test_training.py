"""Toxicity, mixing and packing: held-out accuracy, marginals, and an exact round trip."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchtrip.llm.mixing import learn_topics, mix, rake, sample_mixture, word_vector
from matchtrip.llm.packing import default_tokenizer, fill_sequences, pack_documents, sequences
from matchtrip.llm.shingles import word_hashes
from matchtrip.llm.toxicity import ToxicityModel, fit, score_toxicity
from tests.llm.conftest import sentence

INSULTS = ["grobnik", "vlatzer", "zumpfig", "krottel"]  # made up


def _labelled(seeds: range) -> list[tuple[str, int]]:
    out = []
    for seed in seeds:
        words, pick = sentence(seed, 80), random.Random(seed)
        for _ in range(3 * (seed % 2)):
            words[pick.randrange(80)] = pick.choice(INSULTS)
        out.append((" ".join(words), seed % 2))
    return out


def test_toxicity_on_held_out_texts(make_docs):
    model = fit(_labelled(range(400)), 0.3)
    held = _labelled(range(1000, 1100))
    assert sum((model.score(text) >= 0.5) == bool(label) for text, label in held) >= 95
    docs = make_docs([None, "", held[1][0]])
    rows = sorted(score_toxicity(docs, model).collect(), key=lambda r: r.doc_id)
    assert rows[0].toxicity == rows[1].toxicity < 0.5 <= rows[2].toxicity
    assert ToxicityModel(b"", b"").score("nothing was learned") == 0


def test_raking_meets_all_marginals_of_any_number_of_sources(spark):
    random_state = np.random.default_rng(1)
    cells = [(f"s{i}", lang, t, int(random_state.integers(10, 1000))) for i in range(5000) for lang in ("de", "en", "fr") for t in range(2)]
    targets = {"source": {f"s{i}": 1 + i % 7 for i in range(5000)}, "lang": {"de": 5, "en": 3, "fr": 2}, "topic": {"0": 4, "1": 6}}
    rows = rake(spark.createDataFrame(cells, "source string, lang string, topic int, words long"), targets, keep=0.3).collect()
    weights = {r[:3]: (r.weight, r.probability) for r in rows}
    total = sum(n for *_, n in cells)
    assert len(rows) == len(cells)
    for axis, name in enumerate(("source", "lang", "topic")):
        sums: dict[str, float] = {}
        for *cell, n in cells:
            sums[str(cell[axis])] = sums.get(str(cell[axis]), 0) + n * weights[tuple(cell)][0]
        whole = sum(targets[name].values())
        assert all(abs(sums[k] / total - share / whole) < 1e-5 * share for k, share in targets[name].items())
    assert abs(sum(n * weights[tuple(cell)][1] for *cell, n in cells) / total - 0.3) < 1e-6


def test_sample_has_the_shares_of_its_targets(make_docs, spark):
    texts = [" ".join(sentence(i, 50)) for i in range(6000)]
    docs = spark.createDataFrame([(i, t, ["de", "en", None][i % 3], f"s{(i // 3) % 4}") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    targets = {"source": {"s0": 4, "s1": 3, "s2": 2, "s3": 1}, "lang": {"de": 1, "en": 2, "": 1}}
    found = sample_mixture(docs, targets=targets, keep=0.4).toPandas().fillna("")
    for name, wanted in targets.items():
        shares = found.groupby(name).size() / len(found)
        assert all(abs(shares[k] - share / sum(wanted.values())) < 0.03 for k, share in wanted.items())
    assert abs(len(found) / len(texts) - 0.4) < 0.03


def test_topics_are_learned_from_every_document(spark):
    ids = [r.id for r in spark.range(4060).orderBy(F.xxhash64("id")).collect()]
    rare = " ".join(f"zorb{i % 7}" for i in range(60))  # made-up words of the last 60 documents in the order of hashes
    texts = [" ".join(sentence(i, 55)) for i in range(50)]
    rows = [(id_, rare if place >= 4000 else texts[place % 50]) for place, id_ in enumerate(ids)]
    centres = learn_topics(spark.createDataFrame(rows, "doc_id long, text string"))
    assert (centres @ word_vector(word_hashes(rare))).max() > 0.999


def test_short_texts_take_part_in_topics(spark):
    short = "zorb zirb zarb"  # made-up words
    texts = [short] * 4000 + [" ".join(sentence(i, 55)) for i in range(50)]
    centres = learn_topics(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert (centres @ word_vector(word_hashes(short))).max() > 0.9


def test_mixture_keeps_columns_and_odd_rows(make_docs):
    docs = make_docs([None, "", *[" ".join(sentence(i, 60)) for i in range(60)]])
    rows = mix(docs, keep=0.5).collect()
    assert len(rows) == 62 and 15 < sum(r.selected for r in rows) < 50
    assert sample_mixture(docs).columns == docs.columns
    assert sample_mixture(make_docs([])).count() == 0


def test_filling_uses_every_piece_once_and_wastes_little():
    pick = random.Random(4)
    lengths = [pick.randint(1, 2048) for _ in range(5000)]
    counts = {n: lengths.count(n) for n in set(lengths)}
    fillings = fill_sequences(counts)
    used = sorted(n for f in fillings for n in f.lengths * f.copies)
    assert used == sorted(lengths) and all(sum(f.lengths) <= 2048 for f in fillings)
    assert sum(f.copies for f in fillings) <= 1.01 * sum(lengths) / 2048 + 1


def test_first_filling_wastes_the_least_possible():
    pick = random.Random(6)
    for _ in range(200):
        lengths = [pick.randint(5, 60) for _ in range(pick.randint(1, 9))]
        rest = sorted(lengths)[:-1]
        sums = {0}
        for n in rest:
            sums |= {total + n for total in sums}
        most = max(total for total in sums if total + max(lengths) <= 100)
        first = fill_sequences({n: lengths.count(n) for n in lengths}, 100)[0]
        assert sum(first.lengths) == max(lengths) + most and not Counter(first.lengths) - Counter(lengths)


def test_packed_sequences_hold_the_documents(make_docs):
    texts = [None, "", "Ein Text, <|endoftext|> und mehr!", "x" * 40, "a\x1cb\x85c\u2003d", *[" ".join(sentence(i, 30 * i)) for i in range(1, 25)]]
    packed = pack_documents(make_docs(texts), default_tokenizer(), capacity=256, keep_ids=True)
    held = {r.sequence_id: np.frombuffer(bytes(r.ids), dtype="<u4") for r in sequences(packed).collect()}
    tokenizer = Tokenizer.from_file(default_tokenizer())
    got: dict[int, dict[int, list[int]]] = {}
    for r in packed.collect():
        got.setdefault(r.doc_id, {})[r.start] = held[r.sequence_id][r.offset : r.offset + r.length].tolist()
    for i, text in enumerate(texts, 1):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [n for start in sorted(got[i]) for n in got[i][start]] == want
    assert pack_documents(make_docs([]), default_tokenizer()).count() == 0
