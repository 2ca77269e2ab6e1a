"""The network tells held-out text in order from the same words shuffled."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from clickgraph.llm import fluency


def made_up_text(chance: random.Random, n: int) -> str:
    """Phrases that follow a simple grammar, made up for the test."""
    choices = ["the", "a"], ["red", "old", "big"], ["dog", "cat", "car"], ["runs", "sits"]
    return " ".join(chance.choice(words) for _ in range(n) for words in choices)


@pytest.mark.parametrize("tasks", [2, 32])
def test_held_out_text_beats_its_shuffled_words(spark, tasks):
    chance = random.Random(1)
    docs = spark.createDataFrame([(i, made_up_text(chance, 200)) for i in range(80)], "doc_id int, text string").repartition(tasks)
    model = fluency.train_fluency(docs)
    held_out = [made_up_text(chance, 12) for _ in range(50)]
    shuffled = [" ".join(chance.sample(t.split(), len(t.split()))) for t in held_out]
    rows = [(i, t, 0) for i, t in enumerate(held_out + shuffled)] + [(None, None, 0), (200, " ", 0)]
    scored = fluency.score_documents(spark.createDataFrame(rows, "doc_id int, text string, n_words int"), model)
    found = {r.doc_id: r for r in scored.collect()}
    assert np.mean([found[i].mean_log_likelihood > found[i + 50].mean_log_likelihood for i in range(50)]) >= 0.95
    assert found[0].n_words == 48 and np.isclose(found[0].log_likelihood / 48, found[0].mean_log_likelihood)
    assert tuple(found[None])[1:] == tuple(found[200])[1:] == (0, 0.0, None)


def test_each_document_trains_once(spark, monkeypatch):
    trained = []

    def keep(texts, network):
        trained.extend(r.text for r in texts.collect())
        return network

    monkeypatch.setattr(fluency, "trained_once", keep)
    texts = [f"made up {i}" for i in range(40)]
    fluency.train_fluency(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert sorted(trained) == sorted(texts)


def test_empty_corpus(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert fluency.score_documents(docs, fluency.train_fluency(docs)).count() == 0


@pytest.mark.parametrize("alike", [1, 3])
def test_rare_words_cost_more_and_unseen_ones_most(spark, monkeypatch, alike):
    # Made-up words: w0 is the most frequent, and so on; as many as ``alike`` are equally frequent.
    docs = spark.createDataFrame(
        [(i, " ".join(f"w{k}" if j == 0 else f"w{k}x{j}" for k in range(600) if i < 600 - k for j in range(alike))) for i in range(600)],
        "doc_id int, text string")
    words = [f"w{k}" for k in range(600)] + [f"never{k}" for k in range(300)]
    asked = spark.createDataFrame(list(enumerate(words)), "doc_id int, text string")
    found = []
    for common in (fluency.COMMON, 1):
        monkeypatch.setattr(fluency, "COMMON", common)
        model = fluency.train_fluency(docs)
        found.append([r.log_likelihood for r in fluency.score_documents(asked, model).orderBy("doc_id").collect()])
    assert len(model.common) == 0 and model.counted.count() == 600 * alike
    assert np.allclose(*found)
    assert max(found[0][600:]) < min(found[0][:590])
    assert np.mean(found[0][200:300]) > np.mean(found[0][400:500]) > np.mean(found[0][500:600])


def small_network() -> fluency.Fluency:
    frequent = np.unique(fluency.hashed_words(pa.array(["a b c d e f g"]))[0])
    return fluency.Fluency.untrained(frequent, np.arange(1.0, 8), np.ones(fluency.SHARED))


def test_every_word_trains():
    network = small_network()
    for n in (1, 7, 5 * fluency.BATCH + 3):
        assert network.train(network.words(pa.array(["a b c d e f g " * n]))) == 7 * n
    seen = network.squares.copy()
    network.train(network.words(pa.array(["", "a b", None])))
    near = fluency.Weights.of(network.squares - seen).near.any(axis=2)
    # Of the places around, one on either side has a word; the others are empty.
    assert [set(np.flatnonzero(row)) - {fluency.CLASSES} for row in near] == [
        set(), {network.words(pa.array(["a"])).classes[0]}, {network.words(pa.array(["b"])).classes[0]}, set()]


def plain_log(network: fluency.Fluency, classes: list[int], at: int) -> float:
    """The log-probability of one word's class, one sum after the other."""
    w = fluency.Weights.of(network.values.astype(float))
    near = [classes[at + k] if 0 <= at + k < len(classes) else fluency.CLASSES for k in fluency.NEAR]
    hidden = [math.tanh(sum(w.near[i][c][j] for i, c in enumerate(near))) for j in range(fluency.WIDTH)]
    group, member = divmod(classes[at], fluency.MEMBERS)
    result = 0.0
    for out, bias, found in ((w.top, w.top_bias, group), (w.out[group], w.bias[group], member)):
        logits = [sum(h * out[j][k] for j, h in enumerate(hidden)) + b for k, b in enumerate(bias)]
        result += logits[found] - math.log(sum(map(math.exp, logits)))
    anywhere = network.usual[classes[at]]
    return math.log((1 - fluency.ANYWHERE) * math.exp(result) + fluency.ANYWHERE * math.exp(anywhere))


def test_scores_and_slopes_equal_a_plain_calculation():
    network = small_network()
    texts = pa.array(["a b other c a", None, "g", "unknown f e d c b a"])
    network.train(network.words(texts))
    words = network.words(texts)
    parts = [list(words.classes[a:b]) for a, b in zip(words.before, words.before[1:])]
    plain = [plain_log(network, part, at) for part in parts for at in range(len(part))]
    assert np.allclose(network.class_logs(words), plain, atol=1e-4)

    order = np.argsort(words.classes // fluency.MEMBERS, kind="stable")
    slopes = np.zeros_like(network.values)
    network.predict([c[order] for c in words.around()], words.classes[order], fluency.Weights.of(slopes))
    for at in np.argsort(-np.abs(slopes))[:400:40]:
        sums = []
        for step in (0.01, -0.01):
            moved = fluency.Fluency(network.frequent, network.usual, network.values.copy())
            moved.values[at] += step
            sums.append(moved.predict([c[order] for c in words.around()], words.classes[order]).sum())
        assert np.isclose((sums[0] - sums[1]) / 0.02, slopes[at], rtol=0.02, atol=0.02)
