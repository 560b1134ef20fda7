"""Passages that repeat across documents, found with a sparse suffix array.

Only suffixes that start at content-selected places are kept: the places where
the hash of ten words is the least in a window, so that any passage of
``LENGTH`` words holds one of them wherever it stands.  Suffixes whose first
ten words occur in one text only are dropped.  The rest are sorted over the
whole cluster by the words that follow; neighbours are compared, and a match
is extended to the right and to the left.  Of two matching suffixes one stays
in the array and meets the next neighbour, until no neighbours match, which
leaves one owner for every repeated passage.  Only the rows at the borders of
the sorted blocks go on to a further, much smaller round.

Neighbours are enough where two suffixes share their first ten words.  Where
more do, the two with the longest match can lie far apart, as what precedes
them does not count in the order.  All windows of ``LENGTH`` words around such
places are therefore also grouped by their hashes, so that equal ones meet.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosight.llm.batches import LOWER, text_slices
from geosight.llm.language_model import mixed
from geosight.sources.storage import written_once

#: Words of a passage that counts as repeated, and words that are hashed to select places.
LENGTH, GRAM = 50, 10
#: Sorted suffixes compared at once, and rows at each border that meet the next block.
BLOCK_ROWS, BORDER = 100_000, 8
#: Following suffixes that each one is compared with.
NEIGHBOURS = 4

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_FIELDS = "node bigint, pos int, rep_left int, rep_right int, cut_left int, cut_right int, ahead binary, behind binary"
_NAMES = ["node", "pos", "rep_left", "rep_right", "cut_left", "cut_right", "ahead", "behind"]


def text_node(text: bytes) -> int:
    """One number for a text."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(text))))


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words in turn, A-Z lower-cased."""
    words = text.translate(LOWER).split()
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
    return hashes[np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))]


def _over_windows(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest value of every window, by doubling."""
    have = 1
    while have * 2 <= width:
        values = pick(values[:-have], values[have:])
        have *= 2
    return pick(values[:len(values) - width + have], values[width - have:]) if width > have else values


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each place on."""
    runs = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[i:len(runs) + i]
    return mixed(runs)


def selected_places(words: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """(places, hashes of the ``gram`` words there): at least one place fully inside any ``length`` words."""
    if len(words) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    runs, width = run_hashes(words, gram), length - gram + 1
    least = _over_windows(runs, width, np.minimum)
    # A place is selected if it is the least of some window around it.
    edge = np.zeros(width - 1, np.uint64)
    places = np.flatnonzero(_over_windows(np.concatenate([edge, least, edge]), width, np.maximum) == runs)
    return places, runs[places]


def windows_around(words: np.ndarray, places: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, pa.Array]:
    """(hashes, starts of each) of the distinct windows that hold the ``gram`` words at one of the places."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.maximum(places - (length - gram), 0), 1)
    np.add.at(edges, places + 1, -1)
    starts = np.flatnonzero(np.cumsum(edges)[:len(words) - length + 1])
    hashes = run_hashes(words, length)[starts].view(np.int64)
    order = np.argsort(hashes, kind="stable")
    distinct, first = np.unique(hashes[order], return_index=True)
    offsets = np.append(first, len(starts)).astype(np.int32)
    return distinct, pa.ListArray.from_arrays(offsets, pa.array(starts[order].astype(np.int32)))


def _binary(codes: np.ndarray) -> pa.Array:
    """Rows of 16-bit codes as binary values that sort like the codes."""
    data = np.ascontiguousarray(codes, ">u2")
    offsets = np.arange(len(data) + 1, dtype=np.int32) * (data.shape[1] * 2)
    return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def contexts(words: np.ndarray, places: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the words from each place on, and of those before it backwards; 0 lies outside the text."""
    codes = (words >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
    codes = np.concatenate([np.zeros(length, np.uint16), codes, np.zeros(length, np.uint16)])
    at = places[:, None] + length
    return codes[at + np.arange(length)], codes[at - 1 - np.arange(length - gram)]


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each two rows."""
    differ = (a != b) | (a == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def match_neighbours(node: np.ndarray, ahead: np.ndarray, behind: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(extents, rows still in the array) for sorted suffixes.

    ``extents`` holds, for each row, how far repeated text reaches to the left
    and right, and how far text reaches that a smaller node owns.
    """
    extents, active = np.zeros((len(node), 4), np.int32), np.arange(len(node))
    while len(active) > 1:
        own = node[active]
        run = np.concatenate([[0], np.cumsum(own[1:] != own[:-1])])
        starts = np.append(np.flatnonzero(np.diff(run, prepend=-1)), len(active))
        # Each suffix meets the next few, and the nearest ones of other texts on both sides.
        every = np.arange(len(active))
        pairs = [(every[:-step], every[step:]) for step in range(1, NEIGHBOURS + 1)]
        pairs += [(every, starts[run + 1]), (starts[run] - 1, every)]
        a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
        inside = (a >= 0) & (b < len(active))
        a, b = active[a[inside]], active[b[inside]]
        other = node[a] != node[b]
        a, b = a[other], b[other]
        right, left = _common(ahead[a], ahead[b]), _common(behind[a], behind[b])
        hit = left + right >= length
        if not hit.any():
            break
        a, b, reach = a[hit], b[hit], np.column_stack([left[hit], right[hit]])
        for rows in (a, b):
            np.maximum.at(extents, (rows[:, None], [[0, 1]]), reach)
        loser = np.where(node[a] > node[b], a, b)
        np.maximum.at(extents, (loser[:, None], [[2, 3]]), reach)
        active = np.setdiff1d(active, loser)
    return extents, active


def _match(batches: Iterator[pa.RecordBatch], length: int, border: int) -> Iterator[pa.RecordBatch]:
    """Matches of one sorted partition, block by block; border rows keep their words for the next round."""
    def block(rows: pa.Table) -> pa.RecordBatch:
        node, pos = rows["node"].to_numpy(), rows["pos"]
        ahead, behind = (
            np.frombuffer(b"".join(rows[c].to_pylist()), ">u2").reshape(len(node), -1) for c in ("ahead", "behind"))
        extents, active = match_neighbours(node, ahead, behind, length)
        passed_on = np.zeros(len(node), bool)
        if border:
            passed_on[active[:border]] = passed_on[active[-border:]] = True
        keep = np.flatnonzero(passed_on | (extents[:, 0] + extents[:, 1] > 0))
        words = [pa.array([v if p else None for v, p in zip(rows[c].take(keep).to_pylist(), passed_on[keep], strict=True)],
                          pa.binary()) for c in ("ahead", "behind")]
        return pa.RecordBatch.from_arrays(
            [pa.array(node[keep]), pos.take(keep).combine_chunks(), *(pa.array(e) for e in extents[keep].T), *words], _NAMES)

    pending, n = [], 0
    for batch in batches:
        pending.append(batch)
        n += batch.num_rows
        if n >= BLOCK_ROWS:
            yield block(pa.Table.from_batches(pending))
            pending, n = [], 0
    if n:
        yield block(pa.Table.from_batches(pending))


def _sorted_matches(suffixes: DataFrame, length: int) -> DataFrame:
    """Matches of all suffixes (node, pos, ahead, behind) in the order of their words."""
    order, found, last = ["ahead", "behind", "node", "pos"], None, False
    rows = suffixes.repartitionByRange(*order)
    while True:
        border = 0 if last else BORDER
        matches = written_once(rows.sortWithinPartitions(*order).mapInArrow(
            lambda batches, border=border: _match(batches, length, border), _FIELDS), "matches")
        hits = matches.where("rep_left + rep_right > 0").drop("ahead", "behind")
        found = hits if found is None else found.unionByName(hits)
        if last:
            return found
        borders = matches.where("ahead IS NOT NULL").select(*order)
        n = borders.count()
        last = n <= BLOCK_ROWS
        rows = borders.repartition(1) if last else borders.repartitionByRange(-(-n // BLOCK_ROWS), *order)


def _equal_windows(windows: DataFrame, length: int) -> DataFrame:
    """Matches of all windows (node, window, starts) that stand in several texts; the smallest node owns them."""
    owners = windows.groupBy("window").agg(F.min("node").alias("owner"), F.max("node").alias("last")).where("owner < last")
    size, none = F.lit(length), F.lit(0)
    return windows.join(owners, "window").select(
        "node", F.explode("starts").alias("pos"), none.alias("rep_left"), size.alias("rep_right"), none.alias("cut_left"),
        F.when(F.col("node") > F.col("owner"), size).otherwise(none).alias("cut_right"))


def _spans(left: str, right: str, where: str) -> F.Column:
    """Sorted (start, end) word spans of all matches of a text."""
    span = F.struct((F.col("pos") - F.col(left)).alias("start"), (F.col("pos") + F.col(right)).alias("end"))
    return F.array_sort(F.collect_set(F.when(F.expr(where), span)))


def _merged(spans: F.Column) -> F.Column:
    """Overlapping or touching spans as one."""
    def add(done, s):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (s["start"] <= F.try_element_at(done, F.lit(-1))["end"]),
                      F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(joined))).otherwise(
                          F.concat(done, F.array(s)))

    return F.aggregate(spans, F.array().cast("array<struct<start:int,end:int>>"), add)


def repeated_spans(documents: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """(doc_id, node, n_words, first_id, copies, repeated, owned) for each row of ``documents`` (doc_id, text).

    ``repeated`` holds the (start, end) word spans that also stand in another
    text, ``owned`` those of them that stay in another text when repeats are
    cut.  A text with exact copies repeats as a whole if it has ``length``
    words; ``first_id`` is the smallest doc_id of its copies.  Texts of fewer
    words, NULL included, have no spans.  Words are compared by 15-bit codes,
    so once in some 30,000 ends a span is a word too long.
    """
    documents = documents.select("doc_id", "text")
    key = documents.schema["doc_id"].dataType.simpleString()

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            words = [word_hashes(t) for t in texts]
            grams = [selected_places(w, length, gram)[1].view(np.int64) for w in words]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([text_node(t) for t in texts], pa.int64()),
                 pa.array([len(w) for w in words], pa.int64()), pa.array(grams, pa.list_(pa.int64()))],
                ["doc_id", "node", "n_words", "grams"])

    rows = written_once(documents.mapInArrow(
        select, f"doc_id {key}, node bigint, n_words bigint, grams array<bigint>"), "places")
    nodes = rows.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
                                     F.first("grams").alias("grams"))
    distinct = F.array_distinct("grams")
    places = nodes.select("node", "first_id", (F.size("grams") > F.size(distinct)).alias("again"),
                          F.explode(distinct).alias("gram"))
    shared = places.groupBy("gram").agg(
        F.min("node").alias("a"), F.max("node").alias("b"), ((F.count(F.lit(1)) > 2) | F.max("again")).alias("crowded"),
    ).where("a < b").select("gram", "crowded")
    wanted = places.join(shared, "gram").groupBy("node", "first_id").agg(
        F.collect_set("gram").alias("grams"), F.collect_set(F.when(F.col("crowded"), F.col("gram"))).alias("crowded"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            checks = zip(texts, part.column("node").to_pylist(), part.column("grams"), part.column("crowded"), strict=True)
            for text, node, grams, crowded in checks:
                if text_node(text) != node:
                    continue  # another text under the same doc_id
                words = word_hashes(text)
                at, found = selected_places(words, length, gram)
                found = found.view(np.int64)
                many = at[np.isin(found, crowded.values.to_numpy())]
                at = at[np.isin(found, grams.values.to_numpy())]
                ahead, behind = contexts(words, at, length, gram)
                names = ["node", "pos", "ahead", "behind", "window", "starts"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), node)), pa.array(at.astype(np.int32)), _binary(ahead), _binary(behind),
                     pa.nulls(len(at), pa.int64()), pa.nulls(len(at), pa.list_(pa.int32()))], names)
                if len(many):
                    windows, starts = windows_around(words, many, length, gram)
                    n = len(windows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, node)), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()),
                         pa.nulls(n, pa.binary()), pa.array(windows), starts], names)

    texts = documents.withColumnRenamed("doc_id", "_id").join(wanted, F.col("_id").eqNullSafe(F.col("first_id")))
    rows_of_texts = written_once(texts.select("node", "grams", "crowded", "text").mapInArrow(
        suffixes, "node bigint, pos int, ahead binary, behind binary, window bigint, starts array<int>"), "suffixes")
    found = _sorted_matches(rows_of_texts.where("pos IS NOT NULL").select("node", "pos", "ahead", "behind"), length)
    found = found.unionByName(_equal_windows(
        rows_of_texts.where("window IS NOT NULL").select("node", "window", "starts"), length))
    spans = found.groupBy("node").agg(
        _merged(_spans("rep_left", "rep_right", "true")).alias("repeated"),
        _merged(_spans("cut_left", "cut_right", "cut_left + cut_right > 0")).alias("owned"))
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").cast("int").alias("end")))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return rows.drop("grams").join(nodes.drop("grams").join(spans, "node", "left"), "node").withColumn(
        "repeated", F.when((F.col("copies") > 1) & (F.col("n_words") >= length), whole)
        .otherwise(F.coalesce("repeated", none))).withColumn("owned", F.coalesce("owned", none))


def repeated_passages(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, start_word, n_words) of every passage that also stands in another document."""
    return repeated_spans(documents, length).select("doc_id", F.explode("repeated").alias("span")).select(
        "doc_id", F.col("span.start").alias("start_word"), (F.col("span.end") - F.col("span.start")).alias("n_words"))


def without_spans(text: bytes, spans: list[dict]) -> bytes:
    """The text without the given word spans and the white space after them."""
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    out, at = [], 0
    for span in spans:
        out.append(text[at:starts[span["start"]]])
        at = starts[span["end"]]
    return b"".join([*out, text[at:]])


def cut_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents, each repeated passage cut from all texts but one; what is left empty by this is dropped.

    Of exact copies of at least ``length`` words, the one with the smallest
    doc_id stays.  Rows that differ in other columns but share doc_id and text
    are handled alike.
    """
    found = repeated_spans(documents, length)
    gone = (F.col("copies") > 1) & (F.col("n_words") >= length) & ~F.col("doc_id").eqNullSafe(F.col("first_id"))
    cuts = found.where(gone | (F.size("owned") > 0)).select(
        F.col("doc_id").alias("__id"), F.col("node").alias("__node"), gone.alias("__gone"),
        F.col("owned").alias("__cuts")).dropDuplicates(["__id", "__node"])

    # Own names for the other columns, as they may be called like those that the join adds.
    names = [c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(documents.columns)]
    renamed = documents.toDF(*names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            new, keep = [], []
            own = zip(texts, part.column("text").to_pylist(), part.column("__node").to_pylist(),
                      part.column("__gone").to_pylist(), part.column("__cuts").to_pylist(), strict=True)
            for raw, text, node, gone, spans in own:
                hit = node is not None and node == text_node(raw)
                left = without_spans(raw, spans).decode() if hit and spans else text
                new.append(left)
                keep.append(not (hit and (gone or spans and not left.strip())))
            columns = [pa.array(new, pa.string()) if n == "text" else part.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(keep))

    # Texts under one doc_id are told apart by their hash, so rows of a repeated id may meet several cuts.
    whole = renamed.join(cuts, F.col("doc_id").eqNullSafe(F.col("__id")), "left").mapInArrow(cut, renamed.schema)
    return whole.toDF(*documents.columns)
