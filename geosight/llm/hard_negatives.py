"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Scores are inner products of quantised vectors.  For every anchor and
positive a window of scores is filled with the best rows of other labels.  A
sample of the rows tells how high the threshold of each window may start; all
rows above it are found by a threshold join, and the thresholds of windows
that stay short are lowered.

The join indexes each block of rows by dimension.  It leaves out the trailing
dimensions of a row that can't lift any score over the threshold by
themselves, adds up the scores over the index, drops pairs that the norms of
the rest can't save, and completes the scores of the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geosight.config import new_run_dir
from geosight.sources.storage import written_once

POSITIVES, NEGATIVES = 5, 10
#: The scores of a positive's negatives, in percent of its own.
LOWEST, HIGHEST = 30, 90
SCALE = 256
#: Anchors sent to the workers at once; more of them take several passes over the rows.
ANCHORS_PER_PASS = 1 << 14
#: One row in so many sets the first thresholds, which start at the sample's row of this rank.
SAMPLED, START_RANK = 64, 2
#: Scores held at once inside a task.
PAIRS = 1 << 22
FAR = 1 << 62

RESULT = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
          "positive_score bigint, negative_score bigint")


def quantised(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector) with every component as floor(scale * x).

    Rows without an id or label and rows with a missing or non-finite
    component take no part.  Missing trailing components count as 0.
    """
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", finite)
    return embeddings.where(usable).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"), vector.alias("vector"))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector, cut or filled with zeros to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values, out = vectors.flatten().to_numpy(zero_copy_only=False), np.zeros((len(lengths), width))
    if (lengths == width).all():
        return values.reshape(-1, width)
    at = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    inside = at < width
    out[np.repeat(np.arange(len(lengths)), lengths)[inside], at[inside]] = values[inside]
    return out


@dataclass
class Anchors:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


@dataclass
class Windows:
    """Stretches of rows in the order of falling score and rising id, each for one anchor (sorted by ``anchor``).

    A stretch starts after (``high``, ``high_id``) and ends with (``low``, ``low_id``).
    """

    anchor: np.ndarray
    high: np.ndarray
    low: np.ndarray
    high_id: np.ndarray
    low_id: np.ndarray

    @classmethod
    def between(cls, anchor: np.ndarray, low: np.ndarray, high: np.ndarray) -> Windows:
        """All rows that score from ``low`` to ``high``."""
        most = np.full(len(anchor), np.iinfo(np.int64).max)
        return cls(anchor, high + 1, low, most, most)

    def take(self, keep: np.ndarray) -> Windows:
        return Windows(*(getattr(self, f)[keep] for f in self.__dataclass_fields__))


def pairs_above(vectors: np.ndarray, anchors: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor, row, score) of all pairs that score at least ``least`` of their anchor, block by block."""
    squares = np.cumsum(vectors[:, ::-1] ** 2, axis=1)[:, ::-1]
    rest = np.sqrt(np.concatenate([squares, np.zeros((len(vectors), 1))], axis=1))
    reach = rest * np.sqrt((anchors ** 2).sum(axis=1).max(initial=0))
    indexed = (reach >= least.min(initial=FAR) - 1).sum(axis=1).clip(max=vectors.shape[1])
    first, last = int(indexed.min(initial=vectors.shape[1])), int(indexed.max(initial=0))
    inside = np.arange(vectors.shape[1]) < indexed[:, None]
    index, omitted = np.where(inside, vectors, 0)[:, :last], np.where(inside, 0, vectors)[:, first:]
    left_out = rest[np.arange(len(vectors)), indexed]
    step = max(1, PAIRS // max(1, len(vectors)))
    for start in range(0, len(anchors), step):
        part = anchors[start:start + step]
        scores = part[:, :last] @ index.T
        slack = np.sqrt((part[:, first:] ** 2).sum(axis=1))[:, None] * left_out + 0.5
        a, r = np.nonzero(scores + slack >= least[start:start + step, None])
        total = scores[a, r]
        for k in range(0, len(a) if first < vectors.shape[1] else 0, PAIRS // 16):
            at = slice(k, k + PAIRS // 16)
            total[at] += np.einsum("ij,ij->i", part[a[at], first:], omitted[r[at]])
        enough = total >= least[a + start]
        yield a[enough] + start, r[enough], total[enough].astype(np.int64)


def best_in_windows(rows: DataFrame, anchors: Anchors, windows: Windows, want: int, same_label: bool) -> DataFrame:
    """(window, vec_id, score): the first ``want`` rows of each window that share the anchor's label, or don't."""
    order = np.argsort(-(anchors.vectors ** 2).sum(axis=0), kind="stable")
    wide = anchors.vectors[:, order]
    least = np.full(len(wide), float(FAR))
    np.minimum.at(least, windows.anchor, windows.low.astype(float))
    starts = np.searchsorted(windows.anchor, np.arange(len(wide) + 1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            labels = np.array(batch.column("label").to_pylist(), object)
            vectors = matrix(batch.column("vector"), wide.shape[1])[:, order]
            for a, r, score in pairs_above(vectors, wide, least):
                fits = ((anchors.labels[a] == labels[r]) == same_label) & (anchors.ids[a] != ids[r])
                a, r, score = a[fits], r[fits], score[fits]
                n = starts[a + 1] - starts[a]
                pair = np.repeat(np.arange(len(a)), n)
                w = starts[a][pair] + np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n)
                vec, score = ids[r][pair], score[pair]
                inside = ((score < windows.high[w]) | ((score == windows.high[w]) & (vec > windows.high_id[w]))) & (
                    (score > windows.low[w]) | ((score == windows.low[w]) & (vec <= windows.low_id[w])))
                w, vec, score = w[inside], vec[inside], score[inside]
                by = np.lexsort((vec, -score, w))
                w, vec, score = w[by], vec[by], score[by]
                top = np.arange(len(w)) - np.searchsorted(w, w) < want
                yield pa.RecordBatch.from_arrays(
                    [pa.array(w[top].astype(np.int64)), pa.array(vec[top]), pa.array(score[top])], ["window", "vec_id", "score"])

    return first_rows(rows.mapInArrow(search, "window bigint, vec_id bigint, score bigint"), want)


def first_rows(found: DataFrame, want: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= want)


def fill_windows(rows: DataFrame, anchors: Anchors, windows: Windows, want: int, same_label: bool) -> DataFrame:
    """As :func:`best_in_windows`, with thresholds that start high and are lowered for windows that stay short."""
    sampled = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(SAMPLED)) == 0)
    seen = best_in_windows(sampled, anchors, windows, want, same_label).toArrow().to_pandas()
    todo, parts = np.arange(len(windows.anchor)), []
    current = windows
    for rank in (START_RANK, want):
        # The sample's row of the last rank is a sure bound: all rows hold as many before it.
        low, low_id = windows.low.copy(), windows.low_id.copy()
        at = seen[seen["rank"] == rank]
        low[at["window"]], low_id[at["window"]] = at["score"], at["vec_id"]
        current = Windows(current.anchor, current.high, low[todo], current.high_id, low_id[todo])
        names = rows.sparkSession.createDataFrame(pa.table({"window": np.arange(len(todo)), "of": todo}))
        found = best_in_windows(rows, anchors, current, want, same_label).drop("rank")
        parts.append(written_once(
            found.join(names, "window").select(F.col("of").alias("window"), "vec_id", "score"), "negative-windows"))
        counts = parts[-1].groupBy("window").count().toArrow().to_pandas()
        full = np.zeros(len(windows.anchor), bool)
        full[counts["window"][counts["count"] >= want]] = True
        short = ~full[todo] & ((low != windows.low) | (low_id != windows.low_id))[todo]
        if not short.any():
            break
        todo = todo[short]
        current = Windows(current.anchor[short], current.low[short], current.low[short], current.low_id[short],
                          current.low_id[short])
    return first_rows(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]), want)


def _mine(rows: DataFrame, anchors: Anchors, positives: int, negatives: int) -> DataFrame:
    every = np.arange(len(anchors.ids))
    far = np.full(len(every), FAR)
    best = fill_windows(rows, anchors, Windows.between(every, -far, far), positives, True).toArrow().to_pandas()
    best = best.sort_values(["window", "rank"])
    score = best["score"].to_numpy()
    low, high = -(-LOWEST * score // 100), HIGHEST * score // 100
    some = low <= high
    best, windows = best[some], Windows.between(best["window"].to_numpy()[some], low[some], high[some])
    found = fill_windows(rows, anchors, windows, negatives, False)
    pairs = rows.sparkSession.createDataFrame(pa.table({
        "window": np.arange(len(best)), "anchor_id": anchors.ids[best["window"]],
        "positive_id": best["vec_id"].to_numpy(), "positive_score": best["score"].to_numpy()}))
    return found.join(pairs, "window").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = POSITIVES,
                   negatives: int = NEGATIVES) -> DataFrame:
    """For each anchor row and positive, the best rows of other labels within the window of scores.

    ``embeddings`` has vec_id, label and embedding; ``is_anchor`` picks the
    rows to mine for.  Rows that :func:`quantised` leaves out take no part.
    Equal scores go by vec_id; a repeated id counts as a row each time, but
    only once as an anchor.  A positive with a score below 0, or without rows
    in its window, gives no row; an empty table gives an empty result.
    Scores are exact up to 2^53.
    """
    spark = embeddings.sparkSession
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = written_once(quantised(embeddings).repartition(blocks), "vectors")
    chosen = rows.where(is_anchor).dropDuplicates(["vec_id"])
    passes = -(-chosen.count() // ANCHORS_PER_PASS)
    folder = new_run_dir(spark, "negatives")
    spark.createDataFrame([], RESULT).write.parquet(folder)
    for k in range(passes):
        part = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == k).toArrow()
        width = max((len(v) for v in part["vector"].to_pylist()), default=0)
        anchors = Anchors(part["vec_id"].to_numpy(), np.array(part["label"].to_pylist(), object),
                          matrix(part["vector"], width))
        if len(part):
            _mine(rows, anchors, positives, negatives).write.mode("append").parquet(folder)
    return spark.read.schema(RESULT).parquet(folder)
