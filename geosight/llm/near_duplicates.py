"""Near-duplicate documents: a join on the Jaccard similarity of five-word shingles.

MinHash values are grouped into bands; two texts that agree in a whole band
are candidates.  The number of bands and rows follows from the wanted recall.
Texts with equal shingle sets are one node, so exact copies cost nothing, and
band groups only tie their members to one representative.  The candidates'
full shingle sets are then compared inside each tied group, in blocks of
bounded size, so neither a pair nor a whole group is ever written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosight.llm.batches import LOWER, text_slices
from geosight.llm.language_model import mixed
from geosight.operators.components import component_labels
from geosight.sources.storage import written_once

SHINGLE_WORDS, SIMILARITY, RECALL = 5, 0.8, 0.9995
#: Most MinHash values for each text.
MAX_HASHES = 256
#: Texts in a block, and shingles whose owners are compared at once.
BLOCK, COLUMNS = 1024, 4096


def bands_and_rows(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = MAX_HASHES) -> tuple[int, int]:
    """The most rows for which the bands that reach ``recall`` at ``similarity`` fit into ``hashes`` values.

    More rows mean fewer false candidates; a pair is missed by every band with
    probability (1 - similarity^rows)^bands.
    """
    best = (max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity))), 1) if similarity < 1 else (1, 1)
    for rows in range(2, hashes + 1):
        chance = similarity**rows
        bands = math.ceil(math.log(1 - recall) / math.log(1 - chance)) if chance < 1 else 1
        if bands * rows > hashes:
            break
        best = (bands, rows)
    return best


def shingles(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words, A-Z lower-cased.

    A text of fewer words is one shingle; a text without words has none.
    """
    words = text.translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
    own = hashes[np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))]
    size = min(size, len(own))
    runs = np.zeros(len(own) - size + 1, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + own[i:len(own) - size + 1 + i]
    return np.unique(mixed(runs))


def _node(own: np.ndarray) -> int:
    """One number for a set of shingles."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(own.tobytes()))))


class BandHasher:
    """Band hashes of shingle sets."""

    def __init__(self, bands: int, rows: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self.factors = rng.integers(0, 2**31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
        self.offsets = rng.integers(0, 2**32, bands * rows, np.uint32)

    def __call__(self, own: np.ndarray) -> np.ndarray:
        least = np.full(len(self.factors), 2**32 - 1, np.uint32)
        short = (own >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(short), 256):
            part = short[start:start + 256]
            np.minimum(least, (part[:, None] * self.factors + self.offsets).min(axis=0), out=least)
        value = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in least.reshape(self.bands, self.rows).T:
            value = mixed(value * np.uint64(0x9E3779B97F4A7C15) + row)
        return value.view(np.int64)


def _labels(texts: np.ndarray) -> np.ndarray:
    """Smallest index in the connected component of every row of a symmetric boolean matrix."""
    labels = np.arange(len(texts))
    while True:
        least = np.where(texts, labels, len(texts)).min(axis=1, initial=len(texts))
        new = np.minimum(labels, least)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _links(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which texts of two lists are at least so similar."""
    sizes = np.array([len(s) for s in left + right])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, column, shared = np.unique(np.concatenate(left + right), return_inverse=True, return_counts=True)
    several = shared > 1
    place = (np.cumsum(several) - 1)[column]
    keep = several[column]
    owner, place = owner[keep], place[keep]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(several.sum()), COLUMNS):
        a, b = np.searchsorted(place, [start, start + COLUMNS])
        rows, at = np.unique(owner[a:b], return_inverse=True)
        has = np.zeros((len(rows), COLUMNS), np.float32)
        has[at, place[a:b] - start] = 1
        cut = int(np.searchsorted(rows, len(left)))
        common[np.ix_(rows[:cut], rows[cut:] - len(left))] += has[:cut] @ has[cut:].T
    either = sizes[:len(left), None] + sizes[None, len(left):] - common
    return common / np.maximum(either, 1).astype(float) >= similarity


def _compare(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Rows (task, side, node, copies, shingles), sorted by task, to (node, links, peer)."""
    def result(rows: list[tuple]) -> pa.RecordBatch:
        # A node may come from several rows of one id; it counts once.
        sides = [list({r[1]: r for r in rows if r[0] == side}.values()) for side in (0, 1)]
        sets = [[np.frombuffer(r[3], np.uint64) for r in side] for side in sides]
        if sides[1]:
            found = _links(*sets, similarity)
            n = len(sides[0])
            near = np.zeros((n + len(sides[1]),) * 2, bool)
            near[:n, n:], near[n:, :n] = found, found.T
        else:
            near = _links(sets[0], sets[0], similarity)
            np.fill_diagonal(near, False)
        rows = sides[0] + sides[1]
        node, copies = np.array([r[1] for r in rows], np.int64), np.array([r[2] for r in rows], np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(node), pa.array(near @ copies), pa.array(node[_labels(near)])], ["node", "links", "peer"])

    current, rows = None, []
    for batch in batches:
        for task, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if task != current and rows:
                yield result(rows)
                rows = []
            current = task
            rows.append(row)
    if rows:
        yield result(rows)


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """(doc_id, class_id, n_links) of every row of ``documents`` (doc_id, text).

    ``class_id`` is the smallest doc_id that is reached over links;
    ``n_links`` counts the other rows with a similarity of at least
    ``similarity``, copies included.  A text without words has no links and is
    a class of its own.
    """
    documents = documents.select("doc_id", "text")
    hasher = BandHasher(*bands_and_rows(similarity, recall))
    key = documents.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            sets = [shingles(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([hasher(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "node", "bands"])

    signed = written_once(documents.mapInArrow(sign, f"doc_id {key}, node bigint, bands array<bigint>"), "signatures")
    nodes = signed.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
    banded = nodes.select("node", F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.min("node").alias("v"), F.max("node").alias("most")).where("v < most")
    tied = component_labels(banded.join(met, "band").where("node != v").select(F.col("node").alias("u"), "v").distinct())
    tied = tied.join(nodes.drop("bands"), "node")

    # Groups of more than BLOCK texts are compared block by block; each pair of blocks is a task.
    sizes = tied.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    placed = tied.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    sets = _shingle_sets(documents, placed.select("doc_id", "node", "copies", "component", "blocks", "block"))
    tasks = sets.withColumn("other", other).select(
        F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
        (F.col("block") > F.col("other")).cast("int").alias("side"), "node", "copies", "shingles")
    compared = written_once(
        tasks.repartition("task").sortWithinPartitions("task").mapInArrow(
            lambda batches: _compare(batches, similarity), "node bigint, links bigint, peer bigint"), "links")
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    classes = component_labels(compared.where("node != peer").select(F.col("node").alias("u"), F.col("peer").alias("v")))
    first = classes.join(nodes.select("node", "doc_id"), "node").groupBy("component").agg(F.min("doc_id").alias("class_id"))
    found = nodes.select("node", "copies", F.col("doc_id").alias("own")).join(links, "node", "left").join(
        classes.join(first, "component").select("node", "class_id"), "node", "left")
    return signed.select("doc_id", "node").join(found, "node", "left").select(
        "doc_id", F.coalesce("class_id", "own", "doc_id").alias("class_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))


def _shingle_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (doc_id, node, ...) with the shingles of each node, made anew from its text."""
    names = wanted.columns

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            sets = [shingles(t) for t in texts]
            # Other texts under the same doc_id are left out.
            same = [_node(s) == n for s, n in zip(sets, part.column("node").to_pylist(), strict=True)]
            found = pa.RecordBatch.from_arrays([*(part.column(n) for n in names[1:]),
                                                pa.array([s.tobytes() for s in sets], pa.binary())],
                                               [*names[1:], "shingles"])
            yield found.filter(pa.array(same))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in wanted.schema if f.name != "doc_id")
    own = documents.withColumnRenamed("doc_id", "_id")
    return own.join(wanted, F.col("_id").eqNullSafe(F.col("doc_id"))).select(*names, "text").mapInArrow(
        make, f"{fields}, shingles binary")


def keep_first(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class of near-duplicates: the one with the smallest doc_id, with all its columns.

    Repeated rows of that doc_id all stay.
    """
    classes = near_duplicates(documents, similarity)
    kept = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
