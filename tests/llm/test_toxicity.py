"""Toxicity on made-up sentences: invented insults among invented harmless words."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cuadra.llm import toxicity

INSULTS = ["grobnik", "flurzel", "smackwort"]  # made up for the test


def sentence(rng: random.Random, toxic: int, insults: list[str] = INSULTS) -> str:
    words = ["".join(rng.choice(["ba", "te", "lo", "mi", "su", "ran", "del"]) for _ in range(rng.randint(1, 4))) for _ in range(40)]
    for _ in range(2 * toxic):
        words.insert(rng.randrange(40), rng.choice(insults))
    return " ".join(words).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [(sentence(rng, i % 4 == 0), int(i % 4 == 0), "x") for i in range(600)] + [(None, 1, "x"), ("", 0, "x"), ("grobnik", None, "x")]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id bigint, text string, label int, toxic string")
    return toxicity.toxicity_model(frame, frame.select("doc_id", F.col("label").alias("toxic")))


def scores(spark, model, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", toxicity.toxicity(F.col("text"), model).alias("score"))
    return [r.score for r in rows.orderBy("i").collect()]


def test_unseen_sentences(spark, model):
    rng = random.Random(8)
    toxic = [i % 3 == 0 for i in range(150)]
    found = scores(spark, model, [sentence(rng, t) for t in toxic])
    assert np.mean([(s >= 0.5) == t for s, t in zip(found, toxic)]) >= 0.98


def test_gapped_and_inserted_characters(spark, model):
    rng = random.Random(9)
    for hidden in ("f.l.u.r.z.e.l", "F L U R Z E L", "grob-nik", "smackxwort"):
        assert min(scores(spark, model, [sentence(rng, 1, [hidden]) for _ in range(5)])) >= 0.5, hidden


def test_odd_texts(spark, model):
    clean = sentence(random.Random(1), 0)
    found = scores(spark, model, [None, "", " \n", "日本語" * 50_000, (clean + " ") * 10_000, "x" * 3_000_000])
    assert all(0 <= s < 0.5 for s in found)
    none = toxicity.toxicity_model(*[spark.createDataFrame([], f"doc_id bigint, {c}") for c in ("text string", "toxic int")])
    assert scores(spark, none, ["grobnik", None]) == pytest.approx([0.047] * 2, abs=0.001)


def test_sums_equal_the_kernel():
    words = [b"\1\2\3\1\2", b"\7\7\7\7", b"\5", b"\1\2\3\4\5\6\7\10\11"]
    rng = np.random.default_rng(0)
    table = rng.normal(size=64 ** 3).astype(np.float32)
    at, sub, weight = toxicity.subsequences(words)
    wanted = np.bincount(at, weight * table[sub], minlength=4)
    assert toxicity.word_sums(np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8), table) == pytest.approx(wanted, abs=1e-5)
