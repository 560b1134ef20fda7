"""Spelling variants, hard negatives and language identification against brute force and held-out texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from geosight.llm import hard_negatives, language_id
from geosight.llm.spelling_variants import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def variants_by_hand(texts: list[str | None]) -> dict[str, tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: sorted((v for v in words if one_edit(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: near[w][0] if near[w] and words[near[w][0]] >= 10 * n else None for w, n in words.items()}
    report = {}
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        report[w] = (form[w], root, n, len(near[w]), words[form[w]] if form[w] else None)
    return report


def test_spelling_variants_against_brute_force(spark):
    """Made-up words over few letters, so that many are one edit apart, with counts that build chains of forms."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abñÀé", k=rng.randint(6, 8))) for _ in range(300)]
    words += ["aaaaaaa"] * 1 + ["aaaaaaaa", "baaaaaaa", "bbaaaaaa"]
    counts = [rng.choice((1, 2, 3, 30)) for _ in range(300)] + [2, 2, 25, 400]
    tokens = [w for w, n in zip(words, counts, strict=True) for _ in range(n)]
    rng.shuffle(tokens)
    texts = [" ".join(tokens[i:i + 40]) for i in range(0, len(tokens), 40)]
    texts += [None, "", "12 34", "Letters7Letters", "LETTERS", "short words only", texts[0], texts[0], "x" * 50_000]
    docs = spark.createDataFrame([(t, "other") for t in texts], "text string, word string").repartition(3)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()}
    want = variants_by_hand(texts)
    assert found == want
    assert any(form and form != root for form, root, *_ in want.values())


def test_spelling_variants_of_nothing(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def negatives_by_hand(rows: list[tuple]) -> set[tuple]:
    rows = [(i, label, np.floor(256 * np.array(v, float)).astype(int)) for i, v, label in rows
            if None not in (i, v, label) and None not in v and np.isfinite(np.array(v, float)).all()]
    found = set()
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-int(vector @ v), i, other) for i, other, v in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and -30 * score <= -100 * s[0] <= -90 * score]
            found |= {(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(inside[:10])}
    return found


@pytest.mark.parametrize("hot", [False, True])
def test_hard_negatives_against_brute_force(spark, monkeypatch, hot):
    """Made-up vectors; ``hot``: a third of them are equal."""
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_PASS", 30)
    monkeypatch.setattr(hard_negatives, "SAMPLED", 8)
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.2, (4, 12))
    vectors = centres[rng.integers(0, 4, 700)] + rng.normal(0, 0.2, (700, 12))
    if hot:
        vectors[::3] = vectors[0]
    rows = [(i, [float(x) for x in np.float32(v)], int(rng.integers(0, 3))) for i, v in enumerate(vectors)]
    rows[10] = (10, None, 1)
    rows[20] = (20, [None] + rows[20][1][1:], 1)
    rows[30] = (30, [float("nan")] + rows[30][1][1:], 1)
    rows[31] = (31, [float("inf")] + rows[31][1][1:], 1)
    rows[40] = (40, rows[40][1], None)
    rows += [(700, [0.0] * 12, 0), (710, rows[0][1], 77)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, window string")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == negatives_by_hand(rows)


def test_hard_negatives_of_nothing(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0


def test_threshold_join_leaves_out_dimensions():
    rng = np.random.default_rng(1)
    rows, anchors = np.floor(rng.normal(0, 50, (300, 20))), np.floor(rng.normal(0, 50, (40, 20)))
    rows[:, 8:] = np.floor(rows[:, 8:] / 20)
    exact = anchors @ rows.T
    least = np.quantile(exact, 0.97, axis=1)
    found = {(a, r): s for part in hard_negatives.pairs_above(rows, anchors, least) for a, r, s in zip(*part, strict=True)}
    assert found == {(a, r): exact[a, r] for a, r in np.argwhere(exact >= least[:, None])}


def test_languages_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("score", F.lit("x"))
    found = language_id.language_report(docs, F.col("doc_id") % 3 == 1).where("held_out").join(
        docs.select("doc_id", "lang"), "doc_id").where("lang is not null").toPandas()
    assert len(found) > 200 and (found["lang"] == found["lang_pred"]).mean() >= 0.98


def test_language_of_odd_texts(spark):
    """Made-up rows: no letters, no text, one letter, a long text, copies."""
    rows = [(1, "the house and the garden", "en"), (2, "das Haus und der Garten", "de"), (3, "the end", None),
            (4, None, "en"), (5, "", "de"), (6, "12 ½ ?!", "en"), (7, "ü", None), (8, "the house " * 50_000, None),
            (9, "das Haus und der Garten", "de"), (9, "das Haus und der Garten", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(2)
    found = {r.doc_id: r for r in language_id.language_report(docs, F.col("doc_id") == 7).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 8, 9)] == ["en", "de", "en", "en", "de"]
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i in (4, 5, 6))
    assert found[7].held_out and found[7].lang_pred == "de" and 0 < found[7].score <= 1
    assert language_id.language_report(docs.limit(0), F.lit(False)).count() == 0
    nothing = language_id.language_report(docs.withColumn("lang", F.lit(None).cast("string")), F.lit(False))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_ngrams_stay_inside_their_text():
    model = language_id.LanguageModel(["a", "b"], np.log([0.5, 0.5]),
                                      np.random.default_rng(2).normal(-3, 1, (2, 257)).astype(np.float32) * [[1] * 256 + [0]])
    texts = [b"one", b"", b"two words", b"?", "ñandú x".encode()]
    together = model.predict(texts)
    for i, text in enumerate(texts):
        alone = model.predict([text])
        assert alone[0][0] == together[0][i] and alone[1][0] == pytest.approx(together[1][i])
