"""Toxicity of texts, by a support vector machine with a subsequence kernel on words.

Two words are alike by the subsequences of three characters they share, gaps
included: each counts less the further it is spread out. So an insult with
characters put in between, or with another ending, stays close to the plain
one. The kernel is reduced to a few landmark words (the Nyström method), on
whose features a linear machine is trained with words of labelled sentences.
The kernel of a word with all landmarks, weighted by the machine, is a sum over
the word's own subsequences; these sums are kept as one table, so that a text is
scored in one pass whatever the number of landmarks.

A text's score follows from its most suspicious word and from how much of the
text is suspicious.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra._ship import ship_by_value
from cuadra.session import materialize

SPREAD, DECAY = 7, 0.5  # a subsequence's widest spread in characters, and its loss of weight a character
LANDMARKS = 300
SAMPLE_TEXTS = 6000  # labelled texts of each kind that the machine is trained on
SAMPLE_WORDS = 4000  # their most telling words, and as many of the common and of the other words
TELLING = 3.0  # standard deviations by which a telling word is more frequent in toxic texts
CAUTION = 4.0  # how much more often a word must occur in toxic texts to speak for toxicity
SLICE = 1 << 20  # characters scored at once

# Each byte's code, of 64: 0 between words, letters in either case, digits, and the bytes of other scripts.
CODES = bytes(
    ord(chr(b).lower()) - 96 if chr(b).isascii() and chr(b).isalpha() else 27 + b - 48 if 48 <= b < 58 else 37 + b % 27 if b >= 128 else 0
    for b in range(256))
INSIDE = b"-_*'.^~"  # characters that are ignored within words
SPELLED_OUT = re.compile(rb"(?<=\0[^\0])\0+(?=[^\0]\0)")  # gaps between single letters


def letters(text: str | None) -> np.ndarray:
    """The text's codes, with one 0 before, between and after words; letters spelled out one by one are a word."""
    raw = b"\0" + (text or "").encode().translate(CODES, INSIDE) + b"\0"
    codes = np.frombuffer(SPELLED_OUT.sub(b"", raw), np.uint8)
    return codes[np.concatenate([[True], (codes[1:] | codes[:-1]) > 0])]


def widths() -> list[tuple[int, int]]:
    """Places of a subsequence's second and third character after its first."""
    return [(j, k) for k in range(2, SPREAD) for j in range(1, k)]


def lengths(size: np.ndarray) -> np.ndarray:
    """Length of a word's vector of weighted subsequences, by its number of characters and the 0 before it."""
    total = np.zeros(len(size))
    for _, k in widths():
        total += np.maximum(0, size + 1 - k) * DECAY ** (2 * k - 4)
    return np.sqrt(np.maximum(total, 1))


def word_sums(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each word, the sum of the table's values over its subsequences, as a part of the word's length."""
    gaps = np.flatnonzero(codes == 0)
    size = np.diff(gaps)
    if not len(size):
        return np.zeros(0, np.float32)
    left = np.repeat(gaps[1:], size) - np.arange(gaps[-1])  # characters up to the next gap
    c = np.concatenate([codes, np.zeros(SPREAD, np.uint8)]).astype(np.int32)
    n, first, second, total = gaps[-1], c << 12, c << 6, np.zeros(gaps[-1], np.float32)
    for k in range(2, SPREAD):
        ends = first[:n] + c[k: n + k]
        some = table[ends + second[1: n + 1]]
        for j in range(2, k):
            some += table[ends + second[j: n + j]]
        total += some * ((left >= k) * np.float32(DECAY ** (k - 2)))
    return np.add.reduceat(total, gaps[:-1]) / lengths(size).astype(np.float32)


def subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word's number, subsequence and weight, for all subsequences of some words; a word's weights are part of its length."""
    codes = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)
    gaps = np.flatnonzero(codes == 0)
    size, n = np.diff(gaps), gaps[-1]
    left, word = np.repeat(gaps[1:], size) - np.arange(n), np.repeat(np.arange(len(size)), size)
    c = np.concatenate([codes, np.zeros(SPREAD, np.uint8)]).astype(np.int64)
    found = []
    for j, k in widths():
        ok = left >= k
        found.append((word[ok], ((c[:n] << 12) + (c[j: n + j] << 6) + c[k: n + k])[ok], np.full(ok.sum(), DECAY ** (k - 2))))
    word, sub, weight = (np.concatenate(x) for x in zip(*found))
    return word, sub, weight / lengths(size)[word]


@dataclass
class ToxicityModel:
    table: np.ndarray  # the machine's weight of each subsequence
    constant: float
    scale: np.ndarray  # turns a text's evidence into a score


def fit_words(words: list[bytes], toxic: np.ndarray, clean: np.ndarray, landmarks: list[bytes], decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """The machine's table and constant: each word stands on both sides with the given weights."""
    at, sub, weight = subsequences(landmarks)
    columns, column = np.unique(sub, return_inverse=True)
    marks = np.zeros((len(landmarks), len(columns)), np.float32)
    np.add.at(marks, (at, column), weight)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    ok = values > 1e-6 * values.max()
    project = marks.T @ (vectors[:, ok] / np.sqrt(values[ok]))  # subsequences to Nyström features

    x = np.zeros((len(words), project.shape[1] + 1))
    x[:, -1] = 1
    for start in range(0, len(words), 200):
        at, sub, weight = subsequences(words[start: start + 200])
        place = np.minimum(np.searchsorted(columns, sub), len(columns) - 1)
        known = np.flatnonzero(columns[place] == sub)
        known = known[np.argsort(at[known], kind="stable")]
        if len(known):
            own, first = np.unique(at[known], return_index=True)
            x[start + own, :-1] = np.add.reduceat(project[place[known]] * weight[known, None], first)

    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), decay)
    ridge[-1] = 1e-9
    for _ in range(30):  # Newton steps on the squared hinge loss
        f = x @ w
        up, down = toxic * (f < 1), clean * (f > -1)
        new = np.linalg.solve((x.T * (up + down)) @ x + np.diag(ridge), x.T @ (up - down))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    table = np.zeros(64 ** 3, np.float32)
    table[columns] = project @ w[:-1]
    return table, float(w[-1])


def fit_machine(insults: list[tuple[bytes, float]], clean: list[tuple[bytes, float]]) -> tuple[np.ndarray, float]:
    """Trains twice: words of toxic texts that the first machine takes for ordinary ones do not teach the second.

    Toxic texts hold rare but harmless words too, which look like those of
    clean texts. The second machine also learns from insults with a character put in.
    """
    others, weight = zip(*clean) if clean else ((), ())
    for again in (False, True):
        words, toxic = (list(x) for x in zip(*insults))
        marks = words[: LANDMARKS * 2 // 3]
        marks += others[-(LANDMARKS - len(marks)):]
        if again:
            for place in (1, 2, 3):
                words += [w[:place] + bytes([1 + (7 * place + len(w)) % 26]) + w[place:] for w, _ in insults]
                toxic += [n / 3 for _, n in insults]
        nothing = [0.0] * len(words), [0.0] * len(others)
        table, constant = fit_words([*words, *others], np.array([*toxic, *nothing[1]]), np.array([*nothing[0], *weight]), marks)
        margin = word_sums(np.frombuffer(b"\0" + b"\0".join(w for w, _ in insults) + b"\0", np.uint8), table) + constant
        insults = [x for x, m in zip(insults, margin) if m > -0.5] or insults
    return table, constant


def evidence(text: str | None, model: ToxicityModel) -> np.ndarray:
    """The most suspicious word's margin, the sum of positive margins (as a logarithm) and their share of the text."""
    codes = letters(text)
    best, total, n = 0.0, 0.0, 0
    gaps, start = np.flatnonzero(codes == 0), 0
    while start < len(gaps) - 1:
        end = max(start + 1, int(np.searchsorted(gaps, gaps[start] + SLICE)) - 1)
        margins = np.maximum(word_sums(codes[gaps[start]: gaps[end] + 1], model.table) + np.float32(model.constant), 0)
        best, total, n, start = max(best, float(margins.max())), total + float(margins.sum()), n + len(margins), end
    return np.array([min(best, 2.0), np.log1p(total), min(1.0, 20 * total / (n + 5)), 1.0])


def fit_scale(x: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression of the label on the evidence."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - toxic)) + 1e-3 * w
        w = w - np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + 1e-3 * np.eye(len(w)), slope)
    return w


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Trains on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks with 1 or 0.

    At most about SAMPLE_TEXTS texts of each kind are used, chosen at random.
    The labels are drawn first, so that only the drawn texts leave their place.
    """
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    held = {r.toxic: r.n for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    none = ToxicityModel(np.zeros(64 ** 3, np.float32), 0.0, np.array([0.0, 0.0, 0.0, -3.0 if held.get(0) or not held else 3.0]))
    if len(held) < 2:
        return none
    share = F.when(F.col("toxic") == 1, SAMPLE_TEXTS / held[1]).otherwise(SAMPLE_TEXTS / held[0])
    drawn = materialize(labels.where(F.rand(7) < share))
    sample = materialize(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id").select("text", "toxic"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(*batch.columns):
                words = list({w[:64] for w in letters(text.as_py()).tobytes().split(b"\0") if w})
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.repeat(toxic, len(words))], ["word", "toxic"])

    texts = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(texts) < 2:
        return none
    words = materialize(sample.mapInArrow(split, "word binary, toxic int").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    usual = F.col("clean") * (CAUTION * texts[1] / texts[0])  # toxic texts that would hold a word of no meaning, with caution
    telling = (F.col("toxic") - usual) / F.sqrt(usual + 1)
    kinds = [telling >= TELLING, (telling < TELLING) & (F.col("clean") > 0)]
    most = [words.where(kinds[0]).orderBy(F.desc(telling), "word"), words.where(kinds[1]).orderBy(F.desc("clean"), "word"), words.where(kinds[1]).orderBy(F.xxhash64("word"), "word")]
    insults, common, other = ([(bytes(r.word), r.toxic, r.clean) for r in w.limit(SAMPLE_WORDS).collect()] for w in most)
    if not insults:
        return none
    seen = {w for w, _, _ in common}
    other = [x for x in other if x[0] not in seen]
    stands_for = (words.where(kinds[1]).count() - len(common)) / max(1, len(other))
    clean = [(w, n) for w, _, n in common] + [(w, n * stands_for) for w, _, n in other]
    table, constant = fit_machine([(w, n / texts[1]) for w, n, _ in insults], [(w, n * CAUTION / texts[0]) for w, n in clean])

    model = ToxicityModel(table, constant, np.zeros(4))
    seen = sample.select("toxic", evidence_of(F.col("text"), model).alias("x")).collect()
    toxic = np.array([r.toxic for r in seen], float)
    model.scale = fit_scale(np.array([r.x for r in seen]), toxic, np.where(toxic == 1, 1.0, held[0] / held[1] * texts[1] / texts[0]))
    return model


def evidence_of(text: Column, model: ToxicityModel) -> Column:
    held = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def seen(texts: pa.Array) -> pa.Array:
        return pa.array((evidence(t.as_py(), held.value).tolist() for t in texts), pa.list_(pa.float64()))

    return seen(text)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The text's score from 0 to 1; texts without words (null, empty) get that of a text without suspicious words."""
    held = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        m = held.value
        return pa.array((float(1 / (1 + np.exp(-np.clip(evidence(t.as_py(), m) @ m.scale, -30, 30)))) for t in texts), pa.float64())

    return scored(text)


ship_by_value(__name__)
