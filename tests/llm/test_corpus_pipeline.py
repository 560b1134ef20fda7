"""All stages in a row over small made-up tables: which documents remain, and what is left of their texts."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

_rng = random.Random(9)


def prose(n: int) -> list[str]:
    return ["".join(_rng.choices("abcdefghij", k=_rng.randint(3, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base, shared, item = prose(200), prose(70), prose(15)
    near = base[:100] + ["changed"] + base[101:]
    return {
        0: " ".join(base), 1: " ".join(base), 2: " ".join(near),
        3: " ".join(prose(80) + shared + prose(40)), 4: " ".join(prose(60) + shared + prose(90)),
        5: " ".join(prose(50) + item + prose(50)), 6: " ".join(prose(120)), 7: None, 8: "", 9: "too short",
        10: "the same words again and again " * 40, 100: " ".join(item),
    }


@pytest.mark.parametrize("with_length", [False, True])
def test_which_documents_remain(spark, texts, tmp_path, with_length):
    schema = "doc_id long, text string, __id string, __node string" + (", n_chars int" if with_length else "")
    rows = [(i, t, "x", "y") + ((len(t or ""),) if with_length else ()) for i, t in texts.items() if i < 100]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in (0, 3, 6)] + [(9, 0), (99, 1)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", texts[100]), ("b", None)], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(kept) == [0, 3, 4, 6]
    assert kept[6].text == texts[6] and kept[6]["__id"] == "x"
    # The shared passage stays in one of the two documents.
    lengths = sorted((len(kept[i].text.split()) - len(texts[i].split())) for i in (3, 4))
    assert lengths == [-70, 0]
    if with_length:
        assert all(r.n_chars == len(r.text) for r in kept.values())


def test_empty_tables(spark, tmp_path):
    for name, schema in (("documents", "doc_id long, text string"), ("labels", "doc_id long, quality int"),
                         ("benchmark", "item_id string, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
