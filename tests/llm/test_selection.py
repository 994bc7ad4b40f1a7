"""Repeated passages, whitening and importance resampling against plain restatements.

All texts and vectors are made up for these tests.
"""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import importance, repeats, whitening

SPACED = re.compile("[\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_corpus():
    """Texts of few words that quote one another, repeat themselves, and share whole passages."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["é", "Ünï", "漢字"]
    passages = [[draw.choice(words) for _ in range(draw.randint(10, 40))] for _ in range(12)]
    texts = []
    for _ in range(150):
        parts = [draw.choice(passages) if draw.random() < 0.5 else [draw.choice(words) for _ in range(draw.randint(1, 20))]
                 for _ in range(draw.randint(1, 6))]
        texts.append(draw.choice([" ", "  ", "\n"]).join(w for part in parts for w in part))
    texts += [None, "", " ", "a " * 200, "a " * 150, texts[0], texts[0].upper(), "x" * 5000, " ".join(passages[0][:13])]
    return [(i * 3 - 50, text) for i, text in enumerate(texts)]


def repeated_words(rows, window=13):
    """Per id: which words lie in a window that a smaller id holds."""
    first, result = {}, {}
    texts = {i: [w for w in SPACED.split(t or "") if w] for i, t in sorted(rows)}
    for i, words in texts.items():
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k : k + window]), i)
    for i, words in texts.items():
        gone = np.zeros(len(words), bool)
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < i:
                gone[k : k + window] = True
        result[i] = (words, gone)
    return result


def test_repeats_equal_brute_force(spark):
    rows = made_up_corpus()
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, factors string").repartition(5)
    want = repeated_words(rows)
    texts = dict(rows)
    found = repeats.find_repeats(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        words, gone = want[row.doc_id]
        assert (~repeats.kept_words(len(words), row.factors) == gone).all()
        for f in row.factors:  # every factor stands in its source
            assert f.source < row.doc_id
            copied = words[f.start : f.start + f.length]
            held = [w for w in SPACED.split(texts[f.source]) if w]
            windows = {tuple(held[k : k + 13]) for k in range(len(held) - 12)}
            assert all(tuple(copied[k : k + 13]) in windows for k in range(len(copied) - 12))
    cut = repeats.remove_repeats(docs)
    assert cut.columns == docs.columns
    for row in cut.collect():
        words, gone = want[row.doc_id]
        assert row.factors == "kept"
        if gone.any():
            assert SPACED.sub(" ", row.text).strip() == " ".join(w for w, g in zip(words, gone) if not g)
        else:
            assert row.text == texts[row.doc_id]


def test_repeats_of_odd_tables(spark):
    kind = "doc_id long, text string"
    passage = " ".join(f"p{i}" for i in range(20))
    assert repeats.find_repeats(spark.createDataFrame([], kind)).count() == 0
    # null ids, rows that repeat, and two texts under one id
    rows = [(None, passage), (None, passage), (1, passage), (1, passage), (2, passage), (2, "other"), (2, None)]
    found = repeats.find_repeats(spark.createDataFrame(rows, kind)).collect()
    assert sorted((str(r.doc_id), str(r.text)[:2], len(r.factors)) for r in found) == [
        ("1", "p0", 0), ("1", "p0", 0), ("2", "No", 0), ("2", "ot", 0), ("2", "p0", 1), ("None", "p0", 0), ("None", "p0", 0)]


@pytest.mark.parametrize("size", [1, 5, 40])
def test_rank_one_updates(size):
    draw = np.random.default_rng(size)
    for x in (draw.normal(size=(300, size)) * 10.0 ** draw.integers(-2, 3, size) + 1e4,
              np.repeat(draw.normal(size=(2, size)), 100, axis=0), np.zeros((9, size))):
        spectrum = whitening.Spectrum.empty(size)
        for part in np.array_split(x, 4):
            spectrum.add(len(part), part.mean(axis=0), part - part.mean(axis=0))
        want = (x - x.mean(axis=0)).T @ (x - x.mean(axis=0))
        close = 1e-9 * max(np.abs(want).max(), 1e-9)
        assert np.abs(spectrum.vectors.T @ spectrum.vectors - np.eye(size)).max() < 1e-9
        assert np.abs(spectrum.vectors * spectrum.values @ spectrum.vectors.T - want).max() < close


def test_whitening_equals_dense_solution(spark, monkeypatch):
    draw = np.random.default_rng(4)
    x = np.floor(draw.normal(size=(500, 6)) @ draw.normal(size=(6, 6)) * 1000 + 1e5).astype(np.int64)
    rows = spark.createDataFrame([(i, v.tolist(), "own") for i, v in enumerate(x)], "vec_id int, x array<long>, score string").repartition(7)
    monkeypatch.setattr(whitening, "MERGED_AT_ONCE", 2)  # so that spectra are combined in several steps
    model = whitening.fit_whitening(rows, "x", 4)
    y = (len(x) * x - x.sum(axis=0)) / len(x)
    values, vectors = np.linalg.eigh(y.T @ y / len(x))
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-12) and np.isclose(model.total_variance, values.sum())
    assert np.allclose(np.abs(model.components @ vectors[:, ::-1][:, :4]), np.eye(4), atol=1e-10)
    assert whitening.identity_error(rows, "x", model) < 1e-9
    found = {r.vec_id: r for r in whitening.whiten(rows, "x", model).collect()}
    assert [found[i].deviation for i in range(500)] == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose([found[i].whitened for i in range(500)], y @ model.components.T / np.sqrt(model.variances))
    assert found[0].score == "own"
    # one vector repeated explains nothing, and an empty table has no model
    assert len(whitening.fit_whitening(rows.select(F.array(F.lit(5).cast("long"), F.lit(7).cast("long")).alias("x")), "x").variances) == 0
    assert whitening.fit_whitening(rows.where("false"), "x") is None


def plain_features(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % importance.BUCKETS for r in runs]


def test_features_of_texts_cut_anywhere(monkeypatch):
    texts = [t for _, t in made_up_corpus()] + ["One, TWO; three-four", "z" * 700 + " y " + "é" * 300, "a-b" * 99]
    for slice_bytes in (1, 50, 1 << 17):
        monkeypatch.setattr(importance, "_SLICE", slice_bytes)
        found = [[] for _ in texts]
        n_words = np.zeros(len(texts), int)
        for owner, buckets, run in importance.feature_buckets(texts):
            np.add.at(n_words, owner[run == 1], 1)
            for i, bucket in zip(owner.tolist(), buckets.tolist()):
                found[i].append(bucket)
        want = [plain_features(t) for t in texts]
        assert n_words.tolist() == [n for n, _ in want]
        assert [sorted(f) for f in found] == [sorted(f) for _, f in want]


def test_resampling_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(importance, "SAMPLES_PER_SEGMENT", 1)  # several segments, although rows are few
    corpus = [(i, t) for i, t in made_up_corpus()] * 2
    target = ["w1 w2 w3 w4", None, "w5 w1 w2"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in corpus], "doc_id long, text string, rank int").repartition(4)
    found = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30)
    features = [plain_features(t) for _, t in corpus]
    s, t = (np.bincount(sum(f, []), minlength=importance.BUCKETS) for f in ([f for _, f in features], [plain_features(x)[1] for x in target]))
    gains = [math.floor(1000 * math.log((b + 1) * (int(s.sum()) + 10000) / ((a + 1) * (int(t.sum()) + 10000)))) for a, b in zip(s.tolist(), t.tolist())]
    scored = []
    for (i, _), (n, buckets) in zip(corpus, features):
        luck = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in buckets)
        scored.append((i, n, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((luck + 0.5) / 2**32)))))
    long_enough = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    drawn = long_enough[: 30 * len(long_enough) // 100]
    rows = found.collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(scored)
    assert [(r.doc_id, r.score) for r in sorted((r for r in rows if r["rank"]), key=lambda r: r["rank"])] == [(r[0], r[4]) for r in drawn]
    assert sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, len(drawn) + 1))


def test_resampling_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(none, none).count() == 0
    one = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert [(r.weight, r["rank"]) for r in importance.resample(one, none).collect()] == [(0, None)] * 2
