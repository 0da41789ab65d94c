"""Languages of whole texts as mixtures.

Every language has a model of character n-grams, counted over all training
documents. A document is cut into short stretches; expectation-maximisation
estimates which share of them each language wrote. Languages join the
document's set one by one while the likelihood that the best further language
adds outweighs a penalty for one more (Bayes information criterion).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra._ship import ship_by_value

GRAM = 4  # bytes an n-gram
BUCKETS = 2**16  # hashed n-grams
STRETCH = 48  # n-grams that are taken to be in one language
TEMPER = 0.35  # n-grams overlap; the weight of one n-gram's likelihood
BATCH_BYTES = 4_000_000  # text bytes scored at once


def letters_only() -> bytes:
    """Small letters, one blank for everything else in ASCII, other bytes as they are."""
    return bytes(ord(chr(b).lower()) if chr(b).isalpha() and b < 128 else b if b >= 128 else 32 for b in range(256))


LETTERS = letters_only()


def grams(text: str | None) -> np.ndarray:
    """The bucket of each n-gram of a text, in order; runs of blanks count as one.

    A text of a single letter is filled up with blanks to one n-gram.
    """
    letters = b" ".join((text or "").lower().encode().translate(LETTERS).split())
    if not letters:
        return np.zeros(0, np.int64)
    raw = np.frombuffer((b" " + letters + b" ").ljust(GRAM), np.uint8).astype(np.uint32)
    n = len(raw) - GRAM + 1
    code = raw[:n].copy()
    for i in range(1, GRAM):
        code = code << np.uint32(8) | raw[i: i + n]
    return (code * np.uint32(2654435769) >> np.uint32(16)).astype(np.int64)


def gram_counts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts of every n-gram bucket by language, over all rows with a language.

    Each task adds up its own rows before anything is shuffled.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if lang not in totals:
                    totals[lang] = np.zeros(BUCKETS, np.int64)
                found = grams(text)
                if len(found) > BUCKETS // 8:
                    totals[lang] += np.bincount(found, minlength=BUCKETS)
                else:
                    np.add.at(totals[lang], found, 1)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(total[at], pa.int64())], ["lang", "gram", "n"])

    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    return rows.mapInArrow(counted, "lang string, gram int, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def language_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order, and the log-likelihood of each n-gram bucket in each of them.

    Its size is the number of languages times the number of buckets, for any
    number of documents.
    """
    per_lang = gram_counts(docs).groupBy("lang").agg(F.collect_list(F.struct("gram", "n")).alias("grams")).toLocalIterator()
    counts = {}
    for row in per_lang:
        counts[row.lang] = np.zeros(BUCKETS)
        at, n = np.array([tuple(g) for g in row.grams], np.int64).T
        counts[row.lang][at] = n
    langs = sorted(counts)
    if not langs:
        return [], np.zeros((BUCKETS, 0), np.float32)
    likely = np.stack([(counts[x] + 0.5) / (counts[x].sum() + 0.5 * BUCKETS) for x in langs], axis=1)
    return langs, np.log(likely).astype(np.float32)


def mix(likely: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Shares of the languages (columns) over the stretches (rows), and the log-likelihood."""
    top = likely.max(axis=1, keepdims=True)
    chance = np.exp(likely - top)
    share = np.full(likely.shape[1], 1 / likely.shape[1])
    for _ in range(rounds):
        joint = chance * share
        share = (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)
    return share, float(np.log((chance * share).sum(axis=1)).sum() + top.sum())


def languages_of(likely: np.ndarray, penalty: float = 1.0) -> dict[int, float]:
    """The chosen languages (columns of ``likely``) and their shares.

    A further language must raise the log-likelihood by more than ``penalty``
    times half the logarithm of the number of stretches, plus a constant.
    """
    sums = likely.sum(axis=0)
    chosen, best, share = [int(sums.argmax())], float(sums.max()), np.ones(1)
    cost = penalty * (3 + np.log(len(likely)) / 2)
    while len(chosen) < likely.shape[1]:
        # No mixture with one more language can gain more than its lead where it leads.
        leads = np.maximum(likely - likely[:, chosen].max(axis=1, keepdims=True), 0).sum(axis=0)
        further = int(leads.argmax())
        if leads[further] + float(likely[:, chosen].max(axis=1).sum()) - best <= cost:
            break
        new_share, total = mix(likely[:, [*chosen, further]])
        if total - best <= cost:
            break
        chosen, best, share = [*chosen, further], total, new_share
    return dict(zip(chosen, share.tolist()))


class Scorer:
    """Language shares of texts; scores many texts' n-grams in one look-up."""

    def __init__(self, langs: list[str], likely: np.ndarray):
        self.langs, self.likely = langs, likely

    def all(self, texts: list[str | None]) -> Iterator[list[dict]]:
        some, size = [], 0
        for text in texts:
            some.append(text)
            size += len(text or "")
            if size > BATCH_BYTES:
                yield from self.some(some)
                some, size = [], 0
        yield from self.some(some)

    def some(self, texts: list[str | None]) -> Iterator[list[dict]]:
        for text in texts:
            found = grams(text)
            if not len(found) or not self.langs:
                yield []
                continue
            starts = np.arange(0, len(found), STRETCH)
            likely = np.add.reduceat(self.likely[found], starts, axis=0).astype(float) * TEMPER
            shares = languages_of(likely)
            yield [{"lang": self.langs[i], "share": min(1.0, x)} for i, x in sorted(shares.items(), key=lambda x: (-x[1], x[0]))]


def language_shares(docs: DataFrame, text: Column, model: tuple[list[str], np.ndarray]) -> Column:
    """Array of (lang, share), largest share first; empty for texts without a letter, or without any learned language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<struct<lang: string, share: double>>")
    def shares(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(*shared.value)
        for texts in batches:
            yield pa.array(scorer.all(texts.to_pylist()), pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()})))

    return shares(F.when(text.rlike(r"\p{L}"), text))


ship_by_value(__name__)
