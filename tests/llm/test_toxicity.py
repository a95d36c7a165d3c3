"""The toxicity classifier on labelled texts made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest

from brewlake.llm import toxicity

SYLLABLES = ["ta", "ren", "vo", "lis", "mak", "dun", "pel", "sor", "bi", "en"]
# Made-up insults.
INSULTS = ["zugfrok", "wibbrax", "quozzel"]


def sentence(draw: random.Random, insults: list[str]) -> str:
    words = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(draw.randint(4, 60))]
    for insult in insults:
        words.insert(draw.randrange(len(words) + 1), insult)
    return " ".join(words) + "."


def seen(text: str) -> np.ndarray:
    return toxicity.symbols(np.frombuffer(text.encode(), np.uint8))


@pytest.fixture(scope="module")
def labelled() -> list[tuple[str, bool]]:
    draw = random.Random(1)
    return [(sentence(draw, draw.choices(INSULTS, k=3) if i % 5 == 0 else []), i % 5 == 0) for i in range(400)]


@pytest.fixture(scope="module")
def model(labelled):
    return toxicity.fit([seen(t) for t, _ in labelled], np.array([y for _, y in labelled]))


def test_kernel_is_the_sum_over_shared_subsequences():
    def plainly(a, b):
        count = lambda s, u: sum(
            toxicity.DECAY ** (k - i - 2) for i in range(len(s)) for j in range(i + 1, len(s)) for k in range(j + 1, min(len(s), i + toxicity.SPAN))
            if (s[i], s[j], s[k]) == u
        )
        every = {(s[i], s[j], s[k]) for s in (a, b) for i in range(len(s)) for j in range(i + 1, len(s)) for k in range(j + 1, len(s))}
        return sum(count(a, u) * count(b, u) for u in every)

    a, b = seen("abcab dca"), seen("cab bcad")
    (ka, va), (kb, vb) = toxicity.profile(a), toxicity.profile(b)
    shared, ia, ib = np.intersect1d(ka, kb, return_indices=True)
    assert len(shared) and abs(va[ia] @ vb[ib] - plainly(list(a), list(b))) < 1e-9


def test_strongest_stretches_are_the_greatest_sums():
    draw = np.random.default_rng(2)
    weights, text = draw.normal(size=toxicity.SUBSEQUENCES).astype(np.float32), draw.integers(1, 28, 90)
    at_start = np.zeros(len(text) + toxicity.WINDOW)
    for weight, keys in toxicity.subsequences(text):
        at_start[: len(keys)] += weight * weights[keys]
    sums = [at_start[i : i + toxicity.WINDOW].sum() for i in range(len(text) + 1)]
    best = toxicity.strongest(text, weights)
    assert abs(best[0][0] - max(sums)) < 1e-6 and len(best) == toxicity.STRONGEST
    starts = sorted(at for _, at in best)
    assert all(b - a >= toxicity.WINDOW for a, b in zip(starts, starts[1:]))


def test_held_out_texts_and_disguised_insults(model):
    draw = random.Random(9)
    clean = [model.score(seen(sentence(draw, []))) for _ in range(100)]
    plain = [model.score(seen(sentence(draw, draw.choices(INSULTS, k=3)))) for _ in range(100)]
    # One character put into each insult, or a dot.
    disguise = lambda w: w[: (at := draw.randint(2, 5))] + draw.choice("xh.*") + w[at:]
    disguised = [model.score(seen(sentence(draw, [disguise(w) for w in draw.choices(INSULTS, k=3)]))) for _ in range(100)]
    assert np.mean(np.array(clean) < 0.5) >= 0.97
    assert np.mean(np.array(plain) >= 0.5) >= 0.97
    assert np.mean(np.array(disguised) >= 0.5) >= 0.9


def test_scores_of_odd_rows(spark, model, labelled):
    # The columns score and toxic clash with those used inside.
    schema = "doc_id long, text string, score string, toxic int"
    long_text = labelled[1][0] * 3000 + " ".join(INSULTS)
    rows = [(1, None, "x", 1), (1, None, "x", 1), (2, "", "x", 1), (3, "\n", None, None), (4, long_text, "x", 0), (None, "é" * 50, "x", 0), (5, labelled[0][0], "x", 0)]
    docs = spark.createDataFrame(rows, schema)
    found = toxicity.scores(docs, model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    by_id = {r.doc_id: r.score for r in found}
    assert by_id[1] == by_id[2] and by_id[1] < 0.5 < min(by_id[4], by_id[5])
    assert toxicity.scores(spark.createDataFrame([], schema), model).count() == 0


def test_training_rows(spark, labelled):
    docs = spark.createDataFrame([(i, t, "en") for i, (t, _) in enumerate(labelled)] + [(None, "x", "en"), (900, None, None)], "doc_id long, text string, lang string")
    # A null, an unknown and a repeated label.
    labels = spark.createDataFrame([(i, int(y)) for i, (_, y) in enumerate(labelled)] + [(0, 0), (None, 1), (900, None), (901, 7)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert model.score(seen(labelled[5][0])) > 0.5 > model.score(seen(labelled[6][0]))
    none = toxicity.train(docs, labels.limit(0))
    assert none.score(seen("anything")) == 0.5
