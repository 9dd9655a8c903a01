"""Whitening, conversation repair and the quality classifier."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from ridelake.llm import repair
from ridelake.llm.classifier import Learner, classify_quality
from ridelake.llm.repair import conversation_report, repair_conversations
from ridelake.llm.whitening import Spectrum, whiten_vectors

VECTORS = "vec_id long, embedding array<float>, x int, n string"


def whitened(spark, vectors, how=Spectrum()):
    rows = [(i, v, 1, "n") for i, v in enumerate(vectors)]
    found = whiten_vectors(spark.createDataFrame(rows, VECTORS), how).collect()
    return {(r.vec_id, r.component): r for r in found}


def expected(vectors):
    """Mean, eigenvalues and eigenvectors of the distinct vectors of integers."""
    x = np.unique(np.floor(256 * np.array(vectors, np.float32).astype(float)), axis=0)
    values, turn = np.linalg.eigh(np.cov(x.T, bias=True))
    return x, values[::-1], turn[:, ::-1]


def test_whitening_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 50)) * np.linspace(1, 0.3, 50)).astype(np.float32).tolist()
    vectors += vectors[:40]
    odd = [None, [], [None] * 50, [float("nan")] * 50, [float("inf")] + [0.0] * 49]
    found = whitened(spark, vectors + odd, Spectrum(block=12))
    x, values, turn = expected(vectors)
    assert set(found) == {(i, k) for i in range(340) for k in range(1, 5)}
    for k in range(4):
        got = np.array([found[i, k + 1].whitened for i in range(340)])
        want = (np.floor(256 * np.array(vectors, np.float32).astype(float)) - x.mean(0)) @ turn[:, k] / np.sqrt(values[k])
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-8
        assert found[0, k + 1].explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
    sums = [int(s) for s in x.sum(0)]
    for i in (0, 7, 339):
        own = np.floor(256 * np.array(vectors[i], np.float32).astype(float)).astype(int).tolist()
        assert found[i, 1].deviation == sum((len(x) * a - s) ** 2 for a, s in zip(own, sums, strict=True))
        assert found[i, 2].n == len(x) == 300
        assert found[i, 3].identity_error < 1e-9 and found[i, 3].residual < 1e-11


def test_whitening_of_few_or_equal_vectors(spark):
    assert whitened(spark, []) == {}
    assert whitened(spark, [[1.0, 2.0]] * 5) == {}
    line = whitened(spark, [[float(i), 2.0 * i, 0.0] for i in range(5)] + [[0.5], [1.5]])
    assert {k for _, k in line} == {1} and len(line) == 7
    assert abs(line[0, 1].whitened) == pytest.approx(2**0.5)
    assert abs(line[5, 1].whitened) == pytest.approx(1.0)
    square = whitened(spark, [[float(a), float(b)] for a in (0, 1) for b in (0, 1)])  # equal eigenvalues
    assert square[0, 1].explained == pytest.approx(0.5) and square[0, 2].identity_error < 1e-9
    huge = whitened(spark, [[1e12 * i, float(i % 3)] for i in range(9)])
    assert huge[0, 1].deviation is None and huge[4, 1].deviation is not None


def cheapest(turns):
    """Every sequence of edits tried on turns of (role, text), given in order.

    More than two inserted turns in a row never pay.
    """
    seen, faults = set(), []
    for role, text in turns:
        body = re.sub(r"[ \t-\r]+$", "", text)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    best = None
    inserted = [list(p) for n in range(3) for p in itertools.product(["user", "assistant"], repeat=n)]

    def go(i, cost, audit, out):
        nonlocal best
        shape = "".join(role[:1] for role, _ in out)
        if not re.fullmatch(r"s?(ua)*u?", shape) or best and cost > best[0]:
            return
        for roles in inserted:
            now, price, letters = out + [(r, "") for r in roles], cost + 5 * len(roles), audit + "I" * len(roles)
            if i == len(turns):
                if re.fullmatch(r"(s?(ua)+)?", "".join(role[:1] for role, _ in now)):
                    best = min(best or (price, letters, now), (price, letters, now))
                continue
            role, text = turns[i]
            go(i + 1, price + 2, letters + "D", now)
            if faults[i] in (None, "truncated"):
                extra = 5 * (faults[i] == "truncated")
                go(i + 1, price + extra, letters + "K", now + [(role, text)])
                for new in ("user", "assistant"):
                    go(i + 1, price + 1 + extra, letters + "R", now + [(new, text)])

    go(0, 0, "", [])
    return faults, best


def made_up_conversations():
    """Invented turns, in the order in which the operator takes them."""
    rng = random.Random(8)
    roles, texts = ["user", "assistant", "system", "tool", "User"], ["Yes.", "No", "", " \t", "Why? ", "It is so!"]
    out = {}
    for i in range(150):
        shape = ["system", "user", "assistant"] if i % 3 else ["user", "assistant"]
        turns = [(shape[k] if k < len(shape) and rng.random() < 0.8 else rng.choices(roles, [4, 4, 2, 1, 1])[0], rng.choices(texts, [6, 2, 1, 1, 3, 3])[0] if rng.random() < 0.5 else f"Turn {k}.") for k in range(rng.randint(1, 5))]
        out[i] = turns
    return out


def test_repair_against_all_edits(spark):
    conversations = made_up_conversations()
    rows = [(i, 2 * k, role, text, "x", 1) for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string, step int").repartition(5)
    found = {r.conv_id: r for r in conversation_report(repair_conversations(turns)).collect()}
    assert set(found) == set(conversations)
    for i, turns in conversations.items():
        faults, (cost, audit, left) = cheapest(turns)
        row = found[i]
        assert (row.cost, row.audit) == (cost, audit), turns
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
        assert (row.blank, row.duplicate, row.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
        assert row.gaps == len(turns) - 1


def test_repair_of_odd_rows(spark):
    """Made-up turns: missing numbers, roles and texts, repeated rows, no conversation."""
    rows = [(1, None, "user", "A."), (1, 3, "assistant", "B."), (1, 3, "assistant", "B."), (2, 0, None, "A."), (2, 1, "assistant", "B."), (3, None, "user", None), (None, 0, "user", "A.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    edits = repair_conversations(turns)
    found = {r.conv_id: (r.audit, r.cost, r.gaps, r.blank, r.duplicate) for r in conversation_report(edits).collect()}
    assert found == {1: ("KKD", 2, 0, 0, 1), 2: ("RK", 1, 0, 0, 0), 3: ("D", 2, 0, 1, 0)}
    assert [(r.role, r.text) for r in edits.where("conv_id = 2").orderBy("step").collect()] == [("user", "A."), ("assistant", "B.")]
    assert conversation_report(repair_conversations(turns.limit(0))).count() == 0


def test_long_conversations_keep_their_edits(monkeypatch):
    """Cutting the edits off early changes nothing."""
    rng = random.Random(2)
    initials = rng.choices("uuuas", k=3000)
    found = []
    for size in (10**9, 7):
        monkeypatch.setattr(repair, "_FREEZE", size)
        parser = repair.Parser()
        for initial in initials:
            parser.read(initial, None)
        found.append(parser.edits())
    assert found[0] == found[1] and len(found[0]) >= 3000


def test_classifier_on_texts_it_has_not_seen(spark):
    """Invented words, so that no word of the held-out texts was seen before."""
    rng = random.Random(6)

    def words(n):
        return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n)]

    rows = []
    for i in range(400):
        good = words(rng.randint(5, 60))
        junk = rng.choice([[w.upper() + "!!" for w in good], [w + "###" for w in good], [w for w in good for _ in range(9)]])
        rows.append((i, " ".join(good if i % 2 else junk), "x", 3))
    rows += [(1000, None, "x", 3), (1001, "", "x", 3), (1002, " \n", "x", 3), (1, rows[1][1], "x", 3), (1003, "word " * 300_000, "x", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, label int").repartition(3)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, label int")
    found = classify_quality(docs, labels, Learner(shard=100)).collect()
    assert len(found) == len(rows)
    scores = {r.doc_id: r for r in found}
    assert sum(scores[i].predicted == i % 2 for i in range(300, 400)) >= 97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    assert scores[1000].score == scores[1001].score == scores[1002].score
    assert scores[1003].predicted == 0
    unlabelled = classify_quality(docs, labels.limit(0))
    assert {r.score for r in unlabelled.collect()} == {0.5}
    assert classify_quality(docs.limit(0), labels).count() == 0
