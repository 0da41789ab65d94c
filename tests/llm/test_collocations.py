"""Collocations against counts of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cuadra.llm import collocations


def brute_force(docs, wanted, least):
    counts = defaultdict(Counter)
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i: i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, f in counts.items():
        kept = []
        for p, a in f.items():
            if len(p) > 1 and a >= least:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                if not any(len(q) > len(p) and p in (q[:2], q[1:]) and b >= least and 100 * b >= 50 * a for q, b in f.items()):
                    kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(c for p, c in f.items() if len(p) == 1)
        rows += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:wanted], 1)]
    return sorted(rows)


@pytest.mark.parametrize(("wanted", "frontier", "slice"), [(2000, 300_000, 2 << 20), (12, 9, 50)])
def test_equals_brute_force(spark, monkeypatch, wanted, frontier, slice):
    monkeypatch.setattr(collocations, "FRONTIER", frontier)
    monkeypatch.setattr(collocations, "SLICE", slice)
    rng = random.Random(2)
    words = ["a", "of", "The", "Ünder", "tall", "tree", "GREEN", "x", "y", "z", "\0", "a\0"]
    weights = [9, 9, 9, 1, 1, 1, 1, 2, 2, 2, 1, 1]
    docs = []
    for i in range(160):
        text = [rng.choices(words, weights)[0] + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", " "]) for _ in range(rng.choice([1, 5, 60]))]
        text.insert(len(text) // 2, rng.choice(["new york city ", "new york ", "once upon a time ", ""]))
        docs.append(("".join(text), rng.choice(["en", "de", None, "und"])))
    docs += [(None, "en"), ("", "fr"), (" .\n", None), ("again and again " * 3000, "xx"), ("one, two, three", "yy")]
    found = collocations.collocations(spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, n int"), wanted=wanted, least=3)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(docs, wanted, 3)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
