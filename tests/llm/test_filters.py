"""Quality rules, benchmark search, near-duplicates and repeated passages against brute force on small rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from geosight.llm import decontamination, near_duplicates, quality_rules, repeated_passages

SCHEMA = "doc_id long, text string, n_hit string"
_rng = random.Random(3)


def prose(n: int, rng: random.Random = _rng) -> list[str]:
    """Made-up words."""
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: copies, near copies, a shared passage, odd and empty ones; the last column has a clashing name."""
    base, shared = prose(300), prose(70)
    edited = [" ".join(base[:i] + ["edit"] + base[i + 1:]) for i in range(0, 300, 13)]
    texts = [" ".join(base), " ".join(base), *edited, None, "", " \n ", "one", "one", "three short words"]
    texts += [" ".join(prose(40) + shared + prose(60)) for _ in range(12)]
    texts += [" ".join(prose(30_000)), " ".join(["same"] * 400), "\n".join(["a line that repeats again"] * 40)]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


def texts_of(documents) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in documents.collect()}


def test_text_counts():
    text = "A b\nc  d\nA b\n\n| $x"
    counts = dict(zip(quality_rules.COUNTS, quality_rules.text_counts(text.encode()), strict=True))
    assert (counts["n_words"], counts["word_chars"], counts["n_symbols"], counts["n_dup_lines"]) == (8, 9, 2, 1)
    assert quality_rules.text_counts(b"") == (0,) * len(quality_rules.COUNTS)
    assert quality_rules.text_counts("é ü".encode())[1] == 2


def test_repeated_words_against_brute_force():
    rng = random.Random(5)
    for _ in range(200):
        ids = [rng.randint(0, 2) for _ in range(rng.randint(0, 60))]
        windows = [tuple(ids[i:i + 8]) for i in range(len(ids) - 7)]
        seen, hit = Counter(windows), set()
        for i, w in enumerate(windows):
            if seen[w] > 1:
                hit.update(range(i, i + 8))
        assert quality_rules.repeated_words(np.array(ids, int)) == len(hit)


def test_quality_on_held_out_labels(spark, sf001):
    docs, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    model = quality_rules.fit_quality(docs, labels.where("doc_id % 2 = 0"))
    found = quality_rules.quality_report(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id").where(
        "NOT base_failed").collect()
    good, bad = [r.kept for r in found if r.quality == 1], [r.kept for r in found if r.quality == 0]
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.15


def test_quality_of_odd_rows(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_rules.fit_quality(documents, none)
    report = {r.doc_id: r for r in quality_rules.quality_report(documents, model).collect()}
    assert len(report) == documents.count()
    assert all(r.kept == (not r.base_failed) for r in report.values())
    kept = quality_rules.keep_good(documents, model)
    assert kept.columns == documents.columns and kept.count() == sum(r.kept for r in report.values())
    assert quality_rules.quality_report(documents.limit(0), model).count() == 0


def test_benchmark_hits_against_brute_force(spark, documents):
    texts = texts_of(documents)
    some = texts[0].split()
    items = [(1, " ".join(some[20:45]).upper()), (2, "three SHORT, words"), (3, None), (4, "..."), (5, "never seen here"),
             (2, " ".join(some[100:130])), (None, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    patterns = defaultdict(set)
    for item, text in items:
        words = decontamination.words_of((text or "").encode())
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            patterns[tuple(words[i:i + n])].add("" if item is None else str(item))
    for passes in (1 << 20, 60):
        found = decontamination.benchmark_hits(documents, benchmark, passes).collect()
        assert len(found) == len(texts)
        for r in found:
            words, hit, names = decontamination.words_of(texts[r.doc_id].encode()), set(), set()
            for n in {len(p) for p in patterns}:
                for i in range(len(words) - n + 1):
                    if here := patterns.get(tuple(words[i:i + n])):
                        hit.update(range(i, i + n))
                        names |= here
            assert (r.n_words, r.n_hit, r.hit_items) == (len(words), len(hit), sorted(names))
    clean = decontamination.drop_contaminated(documents, benchmark)
    assert clean.columns == documents.columns and {r.n_hit for r in clean.collect()} == {"x"}
    assert decontamination.drop_contaminated(documents, benchmark.limit(0)).count() == len(texts)


def test_bands_reach_the_recall():
    bands, rows = near_duplicates.bands_and_rows(0.8, 0.999, 256)
    assert bands * rows <= 256 and (1 - 0.8**rows) ** bands <= 0.001


def test_near_duplicates_against_brute_force(documents):
    texts = texts_of(documents)
    sets = {i: frozenset(near_duplicates.shingles(t.encode()).tolist()) for i, t in texts.items()}
    links, group = Counter(), {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(documents).collect()}
    assert found == {i: (group[i], links[i]) for i in sets}
    kept = near_duplicates.keep_first(documents)
    assert {r.doc_id for r in kept.collect()} == set(group.values()) and kept.columns == documents.columns
    assert near_duplicates.near_duplicates(documents.limit(0)).count() == 0


def test_large_groups_are_compared_in_blocks(documents, monkeypatch):
    whole = sorted(near_duplicates.near_duplicates(documents).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)
    assert sorted(near_duplicates.near_duplicates(documents).collect()) == whole


def covered(texts: dict[int, str], length: int = 50) -> dict[int, set[int]]:
    """Words inside any run of ``length`` words that stands in two documents."""
    seen, words = defaultdict(set), {i: t.lower().split() for i, t in texts.items()}
    for i, w in words.items():
        for s in range(len(w) - length + 1):
            seen[tuple(w[s:s + length])].add(i)
    out = defaultdict(set)
    for i, w in words.items():
        for s in range(len(w) - length + 1):
            if len(seen[tuple(w[s:s + length])]) > 1:
                out[i].update(range(s, s + length))
    return dict(out)


def test_repeated_passages_against_brute_force(documents):
    texts, found = texts_of(documents), defaultdict(set)
    for r in repeated_passages.repeated_passages(documents).collect():
        found[r.doc_id].update(range(r.start_word, r.start_word + r.n_words))
    assert dict(found) == covered(texts)


def test_cutting_leaves_one_copy(documents):
    texts = texts_of(documents)
    cut = repeated_passages.cut_repeats(documents)
    left = texts_of(cut)
    assert cut.columns == documents.columns and not covered(left)
    assert set(covered(texts)) >= {i for i in texts if left.get(i) != texts[i]}
    words = {w for t in texts.values() for w in t.split()}
    assert words == {w for t in left.values() for w in t.split()}
    assert repeated_passages.cut_repeats(documents.limit(0)).count() == 0


def test_passages_that_end_in_a_common_phrase(spark):
    """Made-up texts: 15 pairs share a passage each, and all passages end in a phrase of many other texts."""
    rng = random.Random(5)
    phrase, texts = prose(30, rng), []
    for _ in range(15):
        own = prose(25, rng)
        texts += [" ".join(prose(30, rng) + own + phrase + prose(60, rng)) for _ in range(2)]
    texts += [" ".join(prose(30, rng) + phrase + prose(60, rng)) for _ in range(150)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    found = defaultdict(set)
    for r in repeated_passages.repeated_passages(rows).collect():
        found[r.doc_id].update(range(r.start_word, r.start_word + r.n_words))
    assert dict(found) == covered(texts_of(rows))
    assert not covered(texts_of(repeated_passages.cut_repeats(rows)))


def test_one_word_repeated_for_more_than_a_block(spark):
    texts = [" ".join(["same"] * 120_000), " ".join(["other", *["same"] * 60])]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    found = repeated_passages.repeated_passages(rows).collect()
    assert sorted(map(tuple, found)) == [(0, 0, 120_000), (1, 1, 60)]
