"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random

import pytest

from cuadra.llm import spelling


def near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced character."""
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def made_up_words() -> dict[str, int]:
    random.seed(5)
    words = {"aaaaaaa": 5, "aaaaaaaa": 60, "aaaaaaaaa": 700, "ññññüüü": 2, "ññññüü": 30, "x" * 3000: 4, "x" * 2999 + "y": 40}
    bases = ["".join(random.choice("abcé") for _ in range(random.randint(7, 12))) for _ in range(60)]
    for _ in range(900):
        w = random.choice(bases)
        for _ in range(random.randint(0, 3)):
            i = random.randrange(len(w))
            w = w[:i] + random.choice(["", "a", "bé", "c"]) + w[i + random.randint(0, 1):]
        words[w] = random.choice([2, 2, 3, 20, 20, 30, 250, 4000])
    return words


@pytest.mark.parametrize("index_words", [40_000, 37])
def test_variants_equal_brute_force(spark, monkeypatch, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    monkeypatch.setattr(spelling, "NARROW", 4)
    words = made_up_words()
    rows = spelling.spelling_variants(spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n bigint, form string")).collect()
    assert len(rows) == len(words)
    forms = {}
    for w, n in words.items():
        others = [v for v in words if near(w, v)]
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[w] = (best if best and words[best] >= 10 * n else None, len(others))
    for r in rows:
        root = r.word
        while forms[root][0]:
            root = forms[root][0]
        assert (r.form, r.n_near, r.root, r.n, r.form_n) == (*forms[r.word], root, words[r.word], words.get(r.form))


def test_vocabulary(spark):
    texts = [("Straßen STRASSEN strassen×x, strasse",), ("Élanvital élanvital élanvital",), (None,), ("",), ("strassen1strassen",)]
    rows = spelling.vocabulary(spark.createDataFrame(texts, "text string")).collect()
    assert {tuple(r) for r in rows} == {("strassen", 3), ("élanvital", 2)}
    assert spelling.spelling_variants(spelling.vocabulary(spark.createDataFrame([], "text string"))).count() == 0
