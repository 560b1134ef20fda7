"""Quality rules for documents: text statistics judged by an isolation forest.

Each text gets a few counts (symbols, repeated lines, repeated word windows,
capitals).  Random trees split the space of the resulting ratios; a text that
few splits isolate is unlike the bulk.  The score from which on a text is
rejected is calibrated on labelled rows, so that hardly any text labelled
good is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosight.llm.batches import text_slices

#: Most labelled rows the forest and its threshold are fitted on.
LABELLED_ROWS = 20_000
#: Share of the rows labelled good that the threshold may reject.
CLEAN_LOSS = 0.002
TREES, TREE_ROWS, TREE_DEPTH = 100, 256, 10
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_bangs")


def repeated_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """Words inside windows that occur at least twice; ``window`` is a power of two.

    Windows are named exactly by doubling: equal pairs of equal halves get
    equal numbers, so no hash can confuse two of them.
    """
    names, width = ids.astype(np.int64), 1
    while width < window:
        if len(names) <= width:
            return 0
        pairs = names[:-width] * (int(names.max()) + 1) + names[width:]
        distinct, names, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(distinct) == len(pairs):
            return 0
        width *= 2
    starts = np.flatnonzero(counts[names] > 1)
    edges = np.zeros(len(ids) + 1, np.int64)
    edges[starts] += 1
    np.subtract.at(edges, starts + window, 1)
    return int(np.count_nonzero(np.cumsum(edges)))


def text_counts(text: bytes) -> tuple[int, ...]:
    """The counts of one UTF-8 text, in the order of ``COUNTS``."""
    words = text.split()
    ids: dict[bytes, int] = {}
    numbers = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    joined = b"".join(words)
    return (
        len(words),
        len(joined.decode("utf-8", "replace")),
        len(text) - len(text.translate(None, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated_words(numbers),
        len(lines),
        len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        text.count(b"!"),
    )


def features(counts: np.ndarray) -> np.ndarray:
    """Ratios that don't depend on the length of the text, one row per text."""
    c = {name: counts[:, i].astype(float) for i, name in enumerate(COUNTS)}
    words, lines, chars = (np.maximum(c[n], 1) for n in ("n_words", "n_lines", "word_chars"))
    return np.column_stack([
        np.minimum(c["n_symbols"] / words, 1), np.minimum(c["n_bangs"] / words, 1), c["n_capitals"] / chars,
        c["n_dup_lines"] / lines, c["n_repeat_words"] / words,
    ])


def _expected_depth(n: np.ndarray | float) -> np.ndarray:
    """Mean depth at which n rows are told apart by random splits."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1),
                    np.where(n == 2, 1.0, 0.0))


class IsolationForest:
    """Trees of random splits; rows that are alone after few splits score near 1."""

    def __init__(self, usual: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = TREES,
                 tree_rows: int = TREE_ROWS, seed: int = 7):
        """``usual``: rows that should be hard to isolate; ``low`` and ``high``: range of each column in which to split.

        Splits are drawn from that whole range rather than from the span of
        the usual rows, so a column in which all of these agree still tells
        the unusual ones apart.
        """
        rng = np.random.default_rng(seed)
        self.size = min(tree_rows, len(usual))
        self.trees = [
            self._grow(usual[rng.choice(len(usual), self.size, replace=False)], low, high, rng) for _ in range(trees)
        ]

    @staticmethod
    def _grow(rows: np.ndarray, low: np.ndarray, high: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Nodes as rows of (feature or -1, split, left child, right child, expected depth of a leaf's rows)."""
        nodes, todo = [[]], [(0, rows, low, high, 0)]
        while todo:
            at, part, low, high, depth = todo.pop()
            splittable = np.flatnonzero(high > low)
            if depth >= TREE_DEPTH or len(part) < 2 or not len(splittable):
                nodes[at] = [-1, 0, at, at, depth + float(_expected_depth(len(part)))]
                continue
            f = int(rng.choice(splittable))
            split = rng.uniform(low[f], high[f])
            under, over = high.copy(), low.copy()
            under[f] = over[f] = split
            nodes[at] = [f, split, len(nodes), len(nodes) + 1, 0]
            todo += [(len(nodes), part[part[:, f] <= split], low, under, depth + 1),
                     (len(nodes) + 1, part[part[:, f] > split], over, high, depth + 1)]
            nodes += [[], []]
        return np.array(nodes, float)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the higher, the more unlike the rest."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for tree in self.trees:
            at = np.zeros(len(rows), int)
            while (inner := tree[at, 0] >= 0).any():
                node = tree[at]
                value = rows[every, np.maximum(node[:, 0], 0).astype(int)]
                at = np.where(inner, np.where(value <= node[:, 1], node[:, 2], node[:, 3]), at).astype(int)
            total += tree[at, 4]
        return 2 ** (-total / len(self.trees) / max(float(_expected_depth(self.size)), 1e-9))


def threshold(scores: np.ndarray, good: np.ndarray, clean_loss: float = CLEAN_LOSS) -> float:
    """Highest score that is kept: at most ``clean_loss`` of the good rows lie above it."""
    if not good.any() or good.all():
        return 1.0
    return float(np.quantile(scores[good], 1 - clean_loss, method="higher"))


class QualityModel:
    """The fitted forest and the score above which a text is rejected."""

    def __init__(self, counts: np.ndarray, good: np.ndarray):
        self.forest, self.limit = None, 1.0
        if good.any():
            rows = features(counts)
            self.forest = IsolationForest(rows[good], rows.min(axis=0), rows.max(axis=0))
            # Short and repetitive texts fall to the fixed rules and don't take up the allowed loss.
            judged = ~base_failed(counts)
            self.limit = threshold(self.forest.scores(rows[judged]), good[judged]) if judged.any() else 1.0

    def kept(self, counts: np.ndarray) -> np.ndarray:
        unlike = self.forest.scores(features(counts)) > self.limit if self.forest else np.zeros(len(counts), bool)
        return ~base_failed(counts) & ~unlike


def base_failed(counts: np.ndarray) -> np.ndarray:
    """The fixed rules: under 20 words, or over 30 % of the words in repeated windows."""
    words, repeated = counts[:, COUNTS.index("n_words")], counts[:, COUNTS.index("n_repeat_words")]
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)


def _counts(texts: list[bytes]) -> np.ndarray:
    return np.array([text_counts(t) for t in texts], np.int64).reshape(len(texts), len(COUNTS))


def fit_quality(documents: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> QualityModel:
    """Fit on at most ``labelled_rows`` rows of ``labels`` (doc_id, quality: 1 good, 0 bad), picked by a hash.

    Without good rows the model keeps all that passes the fixed rules.
    """
    picked = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", (F.col("quality") == 1).alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(labelled_rows)
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(_counts(texts).tolist(), pa.list_(pa.int64())),
                                              part.column("good")], ["counts", "good"])

    # The labelled side is bounded by labelled_rows, so it can be broadcast.
    rows = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "good")
    found = rows.mapInArrow(count, "counts array<bigint>, good boolean").toArrow()
    counts = np.array(found["counts"].to_pylist(), np.int64).reshape(-1, len(COUNTS))
    return QualityModel(counts, np.array(found["good"].to_pylist(), bool))


def quality_report(documents: DataFrame, model: QualityModel) -> DataFrame:
    """One row per document with its counts, whether the fixed rules reject it and whether it is kept.

    A NULL text has no words; an empty table gives an empty report.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            counts = _counts(texts)
            columns = [pa.array(counts[:, COUNTS.index(n)]) for n in names]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *columns, pa.array(base_failed(counts)), pa.array(model.kept(counts))],
                ["doc_id", *names, "base_failed", "kept"])

    key = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, {', '.join(f'{n} bigint' for n in names)}, base_failed boolean, kept boolean"
    return documents.select("doc_id", "text").mapInArrow(judge, schema)


def keep_good(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that the model keeps, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield part.filter(pa.array(model.kept(_counts(texts))))

    return documents.mapInArrow(keep, documents.schema)
