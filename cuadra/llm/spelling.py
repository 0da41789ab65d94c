"""Spelling variants in a vocabulary: words one letter apart, and the common form of rare ones.

Two words one edit apart agree in their first or in their second half. So words
are dealt out by each half in turn, and every lot gets an FM-index over its
delimited words: a search matches one half exactly from its end of the word and
extends over the other half, allowing one replaced or inserted character. The
index reads words from their end; for an exact first half, words are indexed
back to front. All words of a lot are searched together, as arrays of
suffix-rank intervals.

A pair of lengths m and m + 1 is found by the shorter word. A half that more
words share than one index holds is spread over several, each of which is
searched for all of the half's words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra._ship import ship_by_value
from cuadra.session import materialize

LEAST_LETTERS = 7
LETTERS = r"[A-Za-zÀ-ÿ]{%d,}"
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
INDEX_WORDS = 20_000  # words of one index
HELD_WORDS = 200_000  # different words that a task counts before it passes them on
NARROW = 32  # intervals up to this width are followed suffix by suffix, wider ones by letter


def vocabulary(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = 2,
               text_of: Callable[..., str | None] | None = None) -> DataFrame:
    """Words of the column ``text`` and how often each occurs: word, n.

    A word is a whole run of Latin letters; only A-Z are lower-cased. Null and
    empty texts have none. ``text_of`` makes each row's text from all its columns
    where they hold it in another form; so a task needs one Python worker, not two.
    """
    pattern = LETTERS % least_letters
    make = text_of or (lambda text: text)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, held = re.compile(pattern).findall, Counter()
        for batch in batches:
            for row in zip(*batch.columns):
                text = make(*[value.as_py() for value in row])
                held.update(find((text or "").translate(LOWER)))
                if len(held) > HELD_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
                    held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])

    words = (docs if text_of else docs.select("text")).mapInArrow(counted, "word string, n bigint")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class WordIndex:
    """FM-index over sorted words with a delimiter before, between and after them.

    Delimiters rank in the order of the words that follow them, so a search that
    ends with a delimiter ends at the word's own number.
    """

    def __init__(self, words: list[str], alphabet: np.ndarray):
        flat = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), np.uint32)
        text = np.searchsorted(alphabet, flat).astype(np.int64)
        ends = text == 0
        self.text, self.starts, self.size = text, np.flatnonzero(ends)[:-1] + 1, len(text)
        rank = np.where(ends, np.cumsum(ends) - 1, text + len(words) + 1)
        reach = 1
        while True:  # suffixes sorted by their first 1, 2, 4, ... characters
            after = np.zeros_like(rank)
            after[:-reach] = rank[reach:] + 1
            both = rank * (rank.max() + 2) + after
            order = np.argsort(both, kind="stable")
            new = np.concatenate([[0], np.cumsum(np.diff(both[order]) > 0)])
            rank = np.empty_like(rank)
            rank[order] = new
            if new[-1] == self.size - 1:
                break
            reach *= 2
        self.before = text[order - 1]  # the character before each suffix
        by_letter = np.argsort(self.before, kind="stable")
        self.places = self.before[by_letter] * (self.size + 1) + by_letter
        self.step_of = np.empty(self.size, np.int64)
        self.step_of[by_letter] = np.arange(self.size)

    def step(self, letter: np.ndarray | int, rank: np.ndarray) -> np.ndarray:
        """An interval's bound after one more character to the left."""
        return np.searchsorted(self.places, letter * (self.size + 1) + rank)

    def letters_before(self, low: np.ndarray, high: np.ndarray, letters: int) -> tuple[np.ndarray, ...]:
        """Every way to extend the intervals by a letter: interval's number, letter, new bounds."""
        width = high - low
        few = np.flatnonzero(width <= NARROW)
        own = np.repeat(few, width[few])
        row = np.arange(len(own)) - np.repeat(np.cumsum(width[few]) - width[few], width[few]) + low[own]
        to = self.step_of[row]
        found = [(own, self.before[row], to, to + 1)]
        wide = np.flatnonzero(width > NARROW)
        for letter in range(1, letters if len(wide) else 0):
            a, b = self.step(letter, low[wide]), self.step(letter, high[wide])
            ok = a < b
            found.append((wide[ok], np.full(ok.sum(), letter), a[ok], b[ok]))
        own, letter, a, b = (np.concatenate(x) for x in zip(*found))
        ok = letter > 0
        return own[ok], letter[ok], a[ok], b[ok]


def one_edit_apart(words: list[str], queries: list[str], exact: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of queries and of words that agree in the last ``exact`` letters and differ by one edit before.

    ``words`` are sorted and distinct. The queries have one length; found are words of that
    length and, with an inserted letter, of one more.
    """
    flat, held = (np.frombuffer("".join(x).encode("utf-32-le"), np.uint32) for x in (queries, words))
    alphabet = np.unique(np.concatenate([np.zeros(1, np.uint32), flat, held]))
    index = WordIndex(words, alphabet)
    letters = np.searchsorted(alphabet, flat).astype(np.int64).reshape(len(queries), -1)
    length = letters.shape[1]

    query = np.arange(len(queries))
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(words) + 1)
    for at in range(length - 1, length - exact - 1, -1):
        low, high = index.step(letters[query, at], low), index.step(letters[query, at], high)
        query, low, high = (x[low < high] for x in (query, low, high))
    edited = [np.zeros(0, np.int64)] * 3  # query and interval of searches that have used their edit
    for left in range(length - exact, -1, -1):  # letters of the query yet to match
        own, letter, a, b = index.letters_before(low, high, len(alphabet))
        ok = letter != letters[query[own], left - 1] if left else np.ones(len(own), bool)
        new = [query[own[ok]], a[ok], b[ok]]
        edited = [np.concatenate(x) for x in zip(edited, new)]  # a letter inserted
        if left:
            edited = advance(index, letters[:, left - 1], edited)
            edited = [np.concatenate(x) for x in zip(edited, new)]  # a letter replaced
            query, low, high = advance(index, letters[:, left - 1], [query, low, high])
    query, low, _ = advance(index, np.zeros(len(queries), np.int64), edited)
    return query, low - 1


def advance(index: WordIndex, letter: np.ndarray, searches: list[np.ndarray]) -> list[np.ndarray]:
    """Searches extended by their query's next letter, without those that end there."""
    query, low, high = searches
    low, high = index.step(letter[query], low), index.step(letter[query], high)
    ok = low < high
    return [query[ok], low[ok], high[ok]]


def near_words(words: DataFrame) -> DataFrame:
    """For each word of (word, n) with others one edit away: word, n_near, and the most frequent of them as ``best`` (n, word)."""
    length = F.char_length("word")
    lots = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("m")).where("m > 1")
    lots = lots.withColumn("back", F.explode(F.array(F.lit(False), F.lit(True))))
    first = F.expr("m div 2").cast("int")
    lots = lots.withColumn("exact", F.when(F.col("back"), first).otherwise(F.col("m") - first))
    half = F.when(F.col("back"), F.expr("substring(word, 1, exact)")).otherwise(F.expr("right(word, exact)"))
    lots = materialize(lots.withColumn("half", F.xxhash64(half)))

    # Lots of one length share indexes by the half's hash; a half with too many words is cut into pieces.
    halves = lots.groupBy("m", "back", "half").agg(F.count("*").alias("n_half"))
    crowded = halves.where(F.col("n_half") > INDEX_WORDS).withColumn("pieces", F.ceil(F.col("n_half") / INDEX_WORDS).cast("int")).drop("n_half")
    indexes = lots.groupBy("m", "back").agg(F.ceil(F.count("*") / INDEX_WORDS).alias("indexes"))
    lots = lots.join(indexes, ["m", "back"]).join(crowded, ["m", "back", "half"], "left")
    lot = F.when(F.col("pieces").isNull(), F.pmod("half", "indexes")).otherwise(F.col("half"))
    lots = lots.withColumn("lot", lot).withColumn("pieces", F.coalesce("pieces", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), "pieces")
    lots = lots.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).withColumn("indexed", F.col("piece") == own)
    lots = lots.withColumn("searched", F.char_length("word") == F.col("m")).where("indexed or searched")
    lots = lots.withColumn("crowded", F.col("pieces") > 1)

    def searched(key: tuple, lot: pa.Table) -> pa.Table:
        """Each pair of the lot from both sides: word, near, near_n."""
        back, exact, m = key[1].as_py(), lot["exact"][0].as_py(), key[0].as_py()
        words, counts = np.array(lot["word"].to_pylist(), object), lot["n"].to_numpy()
        turned = np.array([w[::-1] for w in words], object) if back else words
        rows = np.flatnonzero(np.array(lot["indexed"].to_pylist(), bool))
        rows = rows[np.argsort(turned[rows])]
        asks = np.flatnonzero(np.array(lot["searched"].to_pylist(), bool))
        if not len(rows) or not len(asks) or len(lot) < 2:
            return pairs([], [], [])
        query, word = one_edit_apart(turned[rows].tolist(), turned[asks].tolist(), exact)
        query, word = asks[query], rows[word]
        if not back:  # pairs that also agree in their first half are found there
            start = m - exact
            ok = np.array([a[:start] != b[:start] for a, b in zip(words[query], words[word])], bool)
            query, word = query[ok], word[ok]
        longer = np.array([len(w) > m for w in words[word]], bool)  # these do not search for the shorter word
        a, b = np.concatenate([query, word[longer]]), np.concatenate([word, query[longer]])
        return pairs(words[a], words[b], counts[b])

    columns = ["m", "back", "crowded", "lot", "piece"]
    found = lots.select(*columns, "exact", "word", "n", "indexed", "searched").groupBy(*columns).applyInArrow(searched, "word string, near string, near_n bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    found = found.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    return found.withColumn("best", F.struct((-F.col("best.n")).alias("n"), F.col("best.word").alias("word")))


def pairs(word: list[str], near: list[str], near_n: list[int]) -> pa.Table:
    return pa.table({"word": pa.array(word, pa.string()), "near": pa.array(near, pa.string()), "near_n": pa.array(near_n, pa.int64())})


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Groups the words of (word, n) under their common forms: word, form, root, n, n_near, form_n.

    A word's form is the most frequent word one edit away (ties: the smallest), if
    that occurs ``ratio`` times as often or more; ``root`` follows the forms to the
    last. Words must be distinct; null words are left out.
    """
    words = materialize(words.where("word is not null").select("word", "n"))
    near = near_words(words)
    rows = words.join(near, "word", "left")
    is_form = F.col("best.n") >= F.col("n") * ratio
    rows = materialize(rows.select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.n")).alias("form_n")))

    # Each step along the forms multiplies n, so few steps reach the end; a round doubles them.
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    most, steps = rows.agg(F.max("n")).first()[0] or 1, 1
    while ratio ** steps < most:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        steps *= 2
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


ship_by_value(__name__)
