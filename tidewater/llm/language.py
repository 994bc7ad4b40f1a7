"""Language identification: sparse multinomial logistic regression on character n-grams.

Letters are lower-cased, everything else is a word border, and all pairs and triples of
neighbouring characters are hashed to features. Their weights are TF-IDF: the share of a text's
n-grams times the log of how rare the feature is over all labelled documents. The regression
is fitted by follow-the-regularised-leader with an elastic-net penalty, which leaves most
weights at zero; a temperature fitted on rows set aside makes its scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tidewater.llm.frames import add_columns
from tidewater.session import work_dir
from tidewater.sources.tables import materialize

FEATURE_BITS = 15
FEATURES = 1 << FEATURE_BITS
UNKNOWN = "und"
ENCODED = "zxx"  # the language code of what is not language
_SLICE = 1 << 20


def _features(text: str) -> Iterator[np.ndarray]:
    """Features of all n-grams of a text, in slices; nothing if it has no letter."""
    previous = " "
    for at in range(0, len(text), _SLICE):
        part = previous + text[at : at + _SLICE].lower()
        points = np.frombuffer(part.encode("utf-32-le"), np.uint32).astype(np.uint64)
        if part.isascii():
            letters = (points >= 97) & (points <= 122)
        else:
            letters = np.fromiter(map(str.isalpha, part), bool, len(part))
        codes = np.where(letters, points, np.uint64(32))
        pairs = codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
        triples = pairs[:-1] * np.uint64(0x165667B19E3779F9) + codes[2:] * np.uint64(0x85EBCA77C2B2AE63)
        grams = np.concatenate([pairs[letters[:-1] | letters[1:]], triples[letters[1:-1]]])
        if len(grams):
            yield (grams >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        previous = part[-2:]


@dataclass
class LanguageModel:
    """Weights per feature and language, with inverse document frequencies multiplied in."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        total, count = np.zeros(len(self.languages)), 0
        for grams in _features(text or ""):
            total += self.weights[grams].sum(axis=0, dtype=np.float64)
            count += len(grams)
        if not count or not self.languages:
            return UNKNOWN, 0.0
        chances = softmax((total / count + self.bias) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(docs: DataFrame, text: str = "text") -> np.ndarray:
    """In how many texts each feature occurs; the last entry counts the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(FEATURES + 1, np.int64)
        seen = np.zeros(FEATURES + 1, bool)
        for batch in batches:
            for value in batch.column(0).to_pylist():
                seen[:] = False
                seen[FEATURES] = True
                for grams in _features(value or ""):
                    seen[grams] = True
                found += seen
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["feature", "n"])

    rows = docs.select(text).mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect()
    result = np.zeros(FEATURES + 1)
    for row in rows:  # at most FEATURES + 1 rows
        result[row.feature] = row.n
    return result


def fit_ftrl(
    examples: Sequence[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 4,
    alpha: float = 2.0, beta: float = 0.01, l1: float = 1e-4, l2: float = 1e-3, seed: int = 7, state: np.ndarray | None = None,
) -> np.ndarray:
    """Weights (features + a bias row, by class) from ``(features, values, class)`` examples.

    ``state``, zeros at first, takes what was learnt, so that a later call goes on from there.
    """
    z, n = np.zeros((2, FEATURES + 1, classes)) if state is None else state

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at, x, label = examples[i]
            w = weights(at)
            error = softmax(x @ w)
            error[label] -= 1
            g = np.outer(x, error)
            more = np.sqrt(n[at] + g * g)
            z[at] += g - (more - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(slice(None))


def train(
    docs: DataFrame, text: str = "text", lang: str = "lang", fit_rows: int = 4000, frequencies: np.ndarray | None = None
) -> LanguageModel:
    """Fit a model to the labelled rows of ``docs``.

    Feature frequencies cover every labelled row, unless the ``document_frequencies`` of a larger
    corpus are given. The regression is fitted to ``fit_rows``
    different texts at most (but one of each language at least), as many of each language
    where there are enough, chosen by a hash of the text; a fifth of them is set aside for the
    temperature. Rows with a null text or language are ignored. Without labelled rows,
    everything is ``und``.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    copies = labelled.groupBy("lang", F.xxhash64("text").alias("hash")).agg(F.count("*").alias("n"))
    sizes = copies.groupBy("lang").agg(F.sum("n").alias("rows"), F.count("*").alias("texts")).orderBy("lang").collect()
    languages = [r.lang for r in sizes]
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros(0))
    if frequencies is None:
        frequencies = document_frequencies(labelled)
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1

    quota = max(fit_rows // len(languages), 1)
    enough = quota + 6 * quota**0.5 + 12  # expecting so many, a draw practically never falls short of the quota
    share = F.create_map(*(F.lit(v) for r in sizes for v in (r.lang, min(enough / r.texts, 1.0))))
    place = F.xxhash64("text") / 2.0**64 + 0.5
    chosen = labelled.withColumn("place", place).where(F.col("place") <= share[F.col("lang")]).distinct()

    def count(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        rows = []
        for value in batch.column("text").to_pylist():
            at, n = _counted(value)
            rows.append((at.astype("<i4").tobytes(), n.astype("<i4").tobytes()))
        return {name: pa.array([r[i] for r in rows], pa.binary()) for i, name in enumerate(("at", "n"))}

    examples = []
    drawn = add_columns(chosen, "at binary, n binary", count, drop=["text"]).where("octet_length(at) > 0").orderBy("lang", "place").collect()
    for lang, rows in groupby(drawn, key=lambda row: row["lang"]):
        for row in islice(rows, quota):
            at, n = (np.frombuffer(row[name], "<i4").astype(kind) for name, kind in (("at", np.int64), ("n", float)))
            examples.append((np.append(at, FEATURES), np.append(n / n.sum() * idf[at], 0.1), languages.index(lang)))
    aside, used = examples[::5], [e for i, e in enumerate(examples) if i % 5]
    w = fit_ftrl(used or examples, len(languages))
    model = LanguageModel(languages, (w[:-1] * idf[:, None]).astype(np.float32), w[-1] * 0.1)
    if aside:
        logits = np.array([x @ w[at] for at, x, _ in aside])
        labels = np.array([label for _, _, label in aside])
        tried = np.geomspace(0.02, 50, 200)
        losses = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
        model.temperature = float(tried[int(np.argmin(losses))])
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", drop: Sequence[str] = (), prefix: str = ""
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability, to every row, under these names after ``prefix``.

    Whole texts are read. A null text or one without a letter is ``und`` with a score of 0.
    Given columns of these names are replaced.
    """

    def predict(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found = [model.predict(t) for t in batch.column(text).to_pylist()]
        return {prefix + "lang_pred": pa.array([f[0] for f in found], pa.string()), prefix + "score": pa.array([f[1] for f in found], pa.float64())}

    return add_columns(docs, f"{prefix}lang_pred string, {prefix}score double", predict, drop)


def _counted(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The features of a text and how often each occurs."""
    counts = np.zeros(FEATURES, np.int64)
    for grams in _features(text):
        counts += np.bincount(grams, minlength=FEATURES)
    at = np.flatnonzero(counts)
    return at, counts[at]


def train_on_all(texts: DataFrame, languages: Sequence[str], frequencies: np.ndarray) -> LanguageModel:
    """Fit a model to every row of ``texts`` (``text, lang``), none of them null.

    Each task fits the regression to the rows it holds, block by block, and the weights are averaged
    by the number of rows behind them.
    """
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1
    classes = {name: i for i, name in enumerate(languages)}

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = np.zeros((2, FEATURES + 1, len(classes)))
        weights, rows = np.zeros(state.shape[1:]), 0
        for batch in batches:
            examples = []
            for value, name in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                at, n = _counted(value)
                if len(at):
                    examples.append((np.append(at, FEATURES), np.append(n / n.sum() * idf[at], 0.1), classes[name]))
            if examples:  # the first block several times, as there may be no other
                weights = fit_ftrl(examples, len(classes), epochs=1 if rows else 4, state=state)
                rows += len(examples)
        place = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(place, weights.size)), pa.array(np.append(weights.ravel()[place] * rows, float(rows)))], ["place", "total"]
        )

    total = np.zeros((FEATURES + 1) * len(classes) + 1)
    for row in texts.mapInArrow(fit, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).collect():
        total[row.place] = row.total  # at most one for each weight
    w = (total[:-1] / max(total[-1], 1.0)).reshape(-1, len(classes))
    return LanguageModel(list(languages), (w[:-1] * idf[:, None]).astype(np.float32), w[-1] * 0.1)


def _code() -> Column:
    """``text``, or bytes without any pattern, in base64 or as hexadecimal digits: one of the four, by a hash."""
    noise = F.unhex(F.concat(*(F.sha2(F.concat(F.lit(f"{i} "), F.col("text")), 512) for i in range(8))))
    plain, kind = F.encode("text", "utf-8"), F.expr("pmod(xxhash64(text, 'code'), 4)")
    return F.when(kind == 0, F.base64(plain)).when(kind == 1, F.hex(plain)).when(kind == 2, F.base64(noise)).otherwise(F.hex(noise))


def drop_encoded(docs: DataFrame, text: str = "text", lang: str = "lang", min_chars: int = 64) -> DataFrame:
    """``docs`` without null texts, texts without a letter, and encoded data such as base64.

    A model learns to tell the labelled languages from encoded texts. A document goes if the
    model doubts that it is encoded at most twice as much as it does for 99 % of encoded texts,
    and less than for 99 % of the labelled documents. Other languages than the
    labelled ones stay below that. Texts of fewer than ``min_chars`` characters are too short
    to tell a code from an odd word; all of them with a letter are kept. Without labelled rows, so is every
    text with a letter.

    Feature frequencies, the model and both limits come from all labelled texts with a letter, and
    from one encoded text made of each.
    """
    spark = docs.sparkSession
    lettered = docs.where(F.col(text).rlike(r"\p{L}"))
    labelled = lettered.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    frequencies = document_frequencies(labelled)
    if not frequencies[-1]:
        return lettered
    languages = sorted({row.lang for row in labelled.select("lang").distinct().collect()} | {ENCODED})
    both = F.array(F.struct("text", "lang"), F.struct(_code().alias("text"), F.lit(ENCODED).alias("lang")))
    model = train_on_all(labelled.select(F.inline(both)), languages, frequencies)

    sure = F.when(F.col("__lang_pred") == ENCODED, F.col("__score")).otherwise(0.0)
    long_enough = F.length(text) >= min_chars
    found = materialize(spark, identify_languages(lettered, model, text, prefix="__"), work_dir(spark, "language") + "/found")
    codes = labelled.select(_code().alias("text")).where(F.length("text") >= min_chars)
    least = identify_languages(codes, model, drop=["text"], prefix="__").agg(F.percentile_approx(sure, 0.01)).first()[0]
    if least is None:  # no encoded text is long enough
        return lettered
    most = found.where(F.col(lang).isNotNull() & (F.col(lang) != ENCODED) & long_enough).agg(F.percentile_approx(sure, 0.99)).first()[0]
    return found.where(~long_enough | (1 - sure > 2 * (1 - least)) | (sure <= (most or 0.0))).select(docs.columns)
