"""Document quality from weak labels.

Heuristic labellers look at a document's symbols, capitals, repeated words,
table bars and so on; each gives one verdict, junk or fine, where it applies
and abstains elsewhere. How often each is right is not known:
expectation-maximisation over the counts of all documents' vote patterns
estimates every labeller's accuracy from how it agrees with the others, and
from these the chance that a document with given votes is junk. These chances
train a linear scorer over hashed features, which also judges documents on
which the labellers disagree or abstain.
"""

from __future__ import annotations

import operator
import statistics
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra._ship import ship_by_value

# Measures of a document, each with the highest value that is usual in prose
# and the value from which a labeller of that name calls the document junk.
MEASURES = {
    "symbols": (0.05, 0.10),  # share of ASCII characters that are no letter, digit or space
    "capitals": (0.12, 0.30),  # share of capitals among ASCII letters
    "repeats": (0.05, 0.20),  # share of words that equal the word before
    "bars": (0.01, 0.15),  # share of words that are a table bar
    "loud": (0.02, 0.20),  # exclamation pairs a word
    "sameness": (0.75, 0.92),  # share of words that occurred before within a stretch; the median stretch counts
}
# Two labellers call a document fine: one if every measure is usual, one if it
# has few symbols and few repeated words.
LABELLERS = (*MEASURES, "usual", "plain")
PLAIN = 0.08
STRETCH = 200  # words; longer texts repeat more of their words, so sameness is taken over stretches of one length
FEW_WORDS = 12  # a document of fewer words gets no votes and teaches nothing
FEW_CHARS = 60  # added to the size of which features are shares, so that a short text shows little of them

FEATURES = 1024  # hashed features: runs of three character kinds, and binned measures
UPPER, LOWER, DIGIT = (bytes(c for c in range(128) if chr(c).isascii() and test(chr(c))) for test in (str.isupper, str.islower, str.isdigit))
SPACES = b" \t\r\n\x0b\x0c"
HIGH = bytes(range(128, 256))
# Each byte's kind: capitals, small letters, digits, other scripts, spaces, and every symbol for itself.
KINDS = bytes(1 if c in UPPER else 2 if c in LOWER else 3 if c in DIGIT else 4 if c >= 128 else 5 if c in SPACES else 6 + c % 26 for c in range(256))


def sameness(words: list[str]) -> float:
    """Share of repeated words in the median stretch of the whole text; the last stretch ends with the text.

    The median is what most of the text is like: neither a repetitive opening
    nor an ordinary one hides the rest.
    """
    starts = [*range(0, len(words) - STRETCH, STRETCH), max(0, len(words) - STRETCH)]
    stretches = (words[i: i + STRETCH] for i in starts)
    return statistics.median(1 - len(set(s)) / len(s) for s in stretches)


def measures(text: str | None) -> list[float]:
    """The labellers' measures, in the order of MEASURES; zeros without words."""
    raw, words = (text or "").encode(), (text or "").split()
    n = len(words)
    if not n:
        return [0.0] * len(MEASURES)
    ascii_chars = len(raw) - len(raw.translate(None, bytes(range(128))))
    upper = len(raw) - len(raw.translate(None, UPPER))
    letters = len(raw) - len(raw.translate(None, UPPER + LOWER))
    symbols = len(raw.translate(None, UPPER + LOWER + DIGIT + SPACES + HIGH))
    return [
        symbols / (ascii_chars + FEW_CHARS), upper / (letters + FEW_CHARS), sum(map(operator.eq, words, words[1:])) / n,
        words.count("|") / n, raw.count(b"!!") / n, sameness(words),
    ]


def votes(text: str | None, values: list[float]) -> str:
    """One letter a labeller: j(unk), f(ine) or - (abstains); nothing for a few words."""
    if len((text or "").split(None, FEW_WORDS)) < FEW_WORDS:
        return ""
    usual = all(v <= fine for v, (fine, _) in zip(values, MEASURES.values()))
    return "".join("j" if v >= junk else "-" for v, (_, junk) in zip(values, MEASURES.values())) + "-f"[usual] + "-f"[values[0] < PLAIN and values[2] < PLAIN]


def features(text: str | None, values: list[float]) -> np.ndarray:
    """Shares of hashed runs of three character kinds, and one feature for each measure's bin."""
    kinds = np.frombuffer((text or "").encode().translate(KINDS), np.uint8).astype(np.uint32)
    out = np.zeros(FEATURES, np.float32)
    half = FEATURES // 2
    if len(kinds) > 2:
        runs = ((kinds[:-2] * 1024 + kinds[1:-1] * 32 + kinds[2:]) * np.uint32(2654435769)) >> np.uint32(16)
        out[:half] = np.bincount(runs % half, minlength=half) * (10 / (len(runs) + FEW_CHARS))
    for i, v in enumerate(values):
        out[half + i * 40 + min(39, int(v * 40))] = 1
    return out


def fit_labellers(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """The chance of junk for each vote pattern, by expectation-maximisation.

    Every labeller speaks up at one rate in junk and at another in fine
    documents, independently of the others given the truth; the two rates are
    its accuracy. Each starts out as right more often than wrong, which tells
    junk from fine.
    """
    if not patterns:
        return {}
    count = np.array(list(patterns.values()), float)
    speaks = np.array([[v != "-" for v in p] for p in patterns], float)
    calls_junk = np.arange(len(LABELLERS)) < len(MEASURES)
    rates = np.where(calls_junk, [[0.4], [0.04]], [[0.2], [0.9]])  # junk, fine
    prior = np.array([0.2, 0.8])
    for _ in range(rounds):
        joint = np.log(prior) + speaks @ np.log(rates).T + (1 - speaks) @ np.log(1 - rates).T
        chance = np.exp(joint - joint.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        weight = chance * count[:, None]
        prior = (weight.sum(axis=0) + 1) / (count.sum() + 2)
        rates = (weight.T @ speaks + 0.1) / (weight.sum(axis=0)[:, None] + 0.2)
    return dict(zip(patterns, chance[:, 0].tolist()))


def fit_scorer(x: np.ndarray, y: np.ndarray, counts: np.ndarray, rounds: int = 400, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression on soft labels by accelerated gradient steps; the last weight is the constant.

    A row stands for as many equal ones as ``counts`` says.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    part = (counts / counts.sum()).astype(np.float32)
    widest = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # the direction along which the loss bends most bounds the step
        widest = x.T @ (part * (x @ widest))
        bend = np.linalg.norm(widest)
        widest /= bend
    w = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(rounds):
        slope = x.T @ (part * (1 / (1 + np.exp(-(x @ ahead))) - y)) + decay * ahead
        before, w = w, ahead - slope / (0.26 * bend + decay)
        ahead = w + i / (i + 3) * (w - before)
    return w


def judged(text: Column) -> Column:
    """Votes of a text, as one string."""

    @F.arrow_udf("string")
    def voted(texts: pa.Array) -> pa.Array:
        return pa.array((votes(t, measures(t)) for t in texts.to_pylist()), pa.string())

    return voted.asNondeterministic()(text)  # so that a filter on the votes does not count them a second time


def sampled_texts(docs: DataFrame, share: float) -> DataFrame:
    """About ``share`` as many texts as there are rows: text, and how many sampled rows it stands for.

    A text's chance to be chosen, by its hash, grows with its copies up to
    certainty. It comes back once, with a count that gives every text its
    share of the rows.
    """
    copies = docs.groupBy(F.xxhash64("text").alias("text_hash")).agg((F.count("*") * F.lit(share)).alias("expected"))
    chosen = copies.where(F.pmod("text_hash", F.lit(1_000_003)) < F.col("expected") * 1_000_003)
    texts = docs.select("text", F.xxhash64("text").alias("text_hash")).join(F.broadcast(chosen), "text_hash")
    return texts.select("text", F.greatest("expected", F.lit(1.0)).alias("stands_for")).distinct()


def quality(docs: DataFrame, sample_rows: int = 20_000, out: str = "junk_chance") -> DataFrame:
    """Adds each document's chance of being junk, from 0 to 1.

    The labellers' rates come from the votes on all documents; the scorer is
    fitted on at most about ``sample_rows`` different texts, weighted by their copies.
    A document without words (null or empty text) gives no evidence and has
    the chance 0.
    """
    spark = docs.sparkSession
    patterns = {r.votes: r.n for r in docs.select(judged(F.col("text")).alias("votes")).where("votes != ''").groupBy("votes").agg(F.count("*").alias("n")).collect()}
    chances, total = fit_labellers(patterns), sum(patterns.values())

    @F.arrow_udf("struct<votes: string, x: binary>")
    def featured(texts: pa.Array) -> pa.Array:
        rows = ((t, measures(t)) for t in texts.to_pylist())
        return pa.array(({"votes": votes(t, m), "x": features(t, m).astype(np.float16).tobytes()} for t, m in rows), pa.struct({"votes": pa.string(), "x": pa.binary()}))

    share = min(1.0, sample_rows / max(1, total))
    some = sampled_texts(docs, share).select("stands_for", featured.asNondeterministic()(F.col("text")).alias("f"))
    sample = some.select("stands_for", "f.*").where("votes != ''").collect()
    x = np.frombuffer(b"".join(r.x for r in sample), np.float16).reshape(-1, FEATURES).astype(np.float32)
    y, counts = (np.array(v, np.float32) for v in ([chances.get(r.votes, 0.0) for r in sample], [r.stands_for for r in sample]))
    weights = spark.sparkContext.broadcast(fit_scorer(x, y, counts) if sample else np.zeros(FEATURES + 1, np.float32))

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        w = weights.value
        for texts in batches:
            yield pa.array((float(1 / (1 + np.exp(-(features(t, measures(t)) @ w[:-1] + w[-1])))) if t and not t.isspace() else 0.0 for t in texts.to_pylist()), pa.float64())

    return docs.withColumn(out, scored(F.col("text")))


ship_by_value(__name__)
