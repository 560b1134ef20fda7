"""Language-model scores of documents from a log-frequency Bloom filter.

Word counts of all training texts give the unigram model.  The counts of all
word pairs are quantised on a log scale and held in a Bloom filter: a pair of
level 3 is stored as three members (pair, 1), (pair, 2), (pair, 3), and a
count is read by probing level after level until one is missing.  The filter
grows with the corpus, so it is cut into small parts, which workers build; a
bounded number of them is broadcast and probed at a time.

The vocabulary that is broadcast has a proven bound: of N tokens, at most K
words can make up N / K tokens or more each.  Rarer words share classes by
their hashes: the pair model gives the probability of the class, and exact
counts, which come through a join, that of the word within it.

A pair's stored count, less a discount, is its share of the word before; what
remains goes to all words by their unigram probabilities.  So the
probabilities after each word add up to 1, but for false hits of the filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geosight.llm.batches import LOWER, text_slices
from geosight.sources.storage import written_once

#: Most words that are broadcast, and classes that the other ones share.
MAX_WORDS, CLASSES = 1 << 22, 1 << 16
#: Stands for the end of a text; no word holds white space.
END = b"\n"
#: Size of a filter part, and the pairs it takes so that about half its bits are set.
PART_BITS, PART_PAIRS = 1 << 23, 220_000
#: Parts that are broadcast together: 64 MB.
PASS_PARTS = 64
#: Words that a member probes on the first level, where a false hit makes up a pair, and on the others; bits in each.
FIRST_PROBES, OTHER_PROBES, PROBE_BITS = 4, 1, 6
#: Pairs that are probed together: many, as the last levels hold few of them, but few enough for the processor's cache.
CHUNK = 1 << 16
#: Pairs that a task holds at once, unless a single text has more.
SLICE_PAIRS = 1 << 19
#: Taken off every stored pair count, for pairs that were never seen.
DISCOUNT = 0.75
#: Prime that deals the pairs of a word over the filter parts.
SPREAD = 1_000_003
#: How the place of a token is stored.
PLACE = np.dtype("<i4")
#: Counts summed in a task before they are passed on, and rows that are passed on at once.
PENDING, PASSED_ROWS = 2_000_000, 1 << 16


def count_levels(most: int = 1 << 50) -> np.ndarray:
    """The counts that are told apart: each is an eighth above the one before, and at least 1."""
    levels = [1]
    while levels[-1] < most:
        levels.append(max(levels[-1] + 1, levels[-1] * 9 // 8))
    return np.array(levels, np.int64)


LEVELS = count_levels()
#: The two bits of a word that each number of 12 bits stands for.
BIT_PAIRS = np.uint64(1) << np.arange(4096, dtype=np.uint64) % 64 | np.uint64(1) << np.arange(4096, dtype=np.uint64) // 64


def mixed(keys: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit keys."""
    x = keys.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The filter part that holds each pair; ``part_column`` is the same in SQL."""
    return ((keys >> 32) * SPREAD + (keys & 0xFFFFFFFF)) % parts


def part_column(key: str, parts: int) -> Column:
    return (F.shiftright(key, 32) * F.lit(SPREAD) + F.col(key).bitwiseAND(F.lit(0xFFFFFFFF))) % F.lit(parts)


class CountFilter:
    """Bloom filter of quantised counts, in words of 64 bits: a member sets a few bits in each word that it probes."""

    def __init__(self, bits: np.ndarray | int = PART_BITS, parts: int = 1):
        """An empty filter of so many bits (a power of two), or the words of equally large parts in a row."""
        self.bits = np.zeros(bits // 64, np.uint64) if isinstance(bits, int) else bits
        self.part_words = len(self.bits) // parts

    def _probes(self, keys: np.ndarray, level: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(word of a part, bits in it) of each probe."""
        spread = mixed(keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64))
        for _ in range(OTHER_PROBES if level else FIRST_PROBES):
            mask = np.zeros(len(keys), np.uint64)
            for i in range(0, PROBE_BITS, 2):
                mask |= BIT_PAIRS[(spread >> np.uint64(6 * i) & np.uint64(4095)).astype(np.int64)]
            yield (spread >> np.uint64(36) & np.uint64(self.part_words - 1)).astype(np.int64), mask
            spread = mixed(spread + np.uint64(1))

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        levels = np.searchsorted(LEVELS, counts, side="right")
        for level in range(int(levels.max(initial=0))):
            left = levels > level
            keys, levels = keys[left], levels[left]
            for word, mask in self._probes(keys, level):
                np.bitwise_or.at(self.bits, word, mask)

    def counts(self, keys: np.ndarray, part: np.ndarray | None = None) -> np.ndarray:
        """The quantised counts of keys in their parts (the first by default); 0 where the first level is missing."""
        found = np.zeros(len(keys), np.int64)
        first = np.zeros(len(keys), np.int64) if part is None else part * self.part_words
        for start in range(0, len(keys), CHUNK):
            left = np.arange(start, min(start + CHUNK, len(keys)))
            for level, count in enumerate(LEVELS):
                hit = np.ones(len(left), bool)
                for word, mask in self._probes(keys[left], level):
                    hit &= self.bits[first[left] + word] & mask == mask
                left = left[hit]
                if not len(left):
                    break
                found[left] = count
        return found


def pair_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows of a batch, the pairs of their ``places``, number of pairs of each), about ``SLICE_PAIRS`` at once.

    A pair is (place before, place) as one key.
    """
    for batch in batches:
        stored = batch.column("places")
        lengths = pc.binary_length(stored).to_numpy() // PLACE.itemsize
        for at in np.split(np.arange(len(stored)), np.flatnonzero(np.diff(np.cumsum(lengths) // SLICE_PAIRS)) + 1):
            if len(at):
                rows = batch.slice(at[0], len(at))
                places = np.frombuffer(b"".join(rows.column("places").to_pylist()), PLACE).astype(np.int64)
                # Every text closes with the same end, so the last place also stands before the first one.
                yield rows, np.roll(places, 1) << 32 | places, lengths[at[0]:at[-1] + 1]


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes of the distinct tokens, number of every token in turn, tokens per text); END closes each text."""
    tokens, lengths = [], []
    for text in texts:
        before = len(tokens)
        tokens += text.translate(LOWER).split()
        tokens.append(END)
        lengths.append(len(tokens) - before)
    numbers = {w: i for i, w in enumerate(dict.fromkeys(tokens))}
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers)).view(np.int64)
    return hashes, np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens)), np.array(lengths, np.int64)


def _summed(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Sums counts by key over many slices before passing them on."""
    keys, counts, pending = [], [], 0

    def total() -> Iterator[pa.RecordBatch]:
        key, n = np.concatenate(keys), np.concatenate(counts)
        keys.clear()
        counts.clear()
        # Slices that are sorted already are only merged.
        order = np.argsort(key, kind="stable")
        key, n = key[order], n[order]
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        key, n = key[starts], np.add.reduceat(n, starts)
        for at in range(0, len(key), PASSED_ROWS):
            rows = slice(at, at + PASSED_ROWS)
            yield pa.RecordBatch.from_arrays([pa.array(key[rows]), pa.array(n[rows])], ["key", "n"])

    for key, n in parts:
        keys.append(key)
        counts.append(n)
        pending += len(key)
        if pending >= PENDING:
            yield from total()
            pending = 0
    if pending:
        yield from total()


@dataclass
class Model:
    """What the workers need besides the filter.

    Frequent words have the places 0, 1, ... in the order of their hashes; the
    classes of the other words follow.
    """

    words: np.ndarray  # sorted hashes of the frequent words
    chance: np.ndarray  # unigram probability of each place
    total: int
    distinct: int
    followed: np.ndarray | None = None  # how often a place is followed by another token
    rest: np.ndarray | None = None  # share of its followers that goes to all words

    @property
    def log_norm(self) -> float:
        return float(np.log10(self.total + 0.5 * (self.distinct + 1)))

    def places(self, hashes: np.ndarray) -> np.ndarray:
        classes = len(self.words) + (hashes & (CLASSES - 1))
        if not len(self.words):
            return classes
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, classes)

    def probabilities(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of the second place after the first, given the pairs' stored counts."""
        before, place = pairs >> 32, pairs & 0xFFFFFFFF
        seen = np.where(counts > 0, (counts - DISCOUNT) / np.maximum(self.followed[before], 1), 0.0)
        return seen + self.rest[before] * self.chance[place]


def count_words(texts: DataFrame) -> tuple[Model, DataFrame]:
    """The unigram model, and the exact counts (key, n) of all words, from all rows of ``texts`` (text)."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for _, part in text_slices(batches):
                hashes, numbers, _ = tokens_of(part)
                yield hashes, np.bincount(numbers)
        return _summed(parts())

    counts = written_once(texts.select("text").mapInArrow(words, "key bigint, n bigint").groupBy("key")
                    .agg(F.sum("n").alias("n")), "word-counts")
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count(F.lit(1)).alias("distinct")).first()
    is_frequent = F.col("n") * MAX_WORDS >= sums.total
    frequent = counts.where(is_frequent).toArrow()
    keys, n = frequent["key"].to_numpy(), frequent["n"].to_numpy()
    order = np.argsort(keys)
    shared = counts.where(~is_frequent).groupBy(F.col("key").bitwiseAND(F.lit(CLASSES - 1)).alias("class")).agg(
        F.sum(F.col("n") + 0.5).alias("n")).toArrow()
    # Words that were never seen have half a count between them.
    classes = np.full(CLASSES, 0.5 / CLASSES)
    classes[shared["class"].to_numpy()] += shared["n"].to_numpy()
    chance = np.concatenate([n[order] + 0.5, classes]) / (sums.total + 0.5 * (sums.distinct + 1))
    return Model(keys[order], chance, sums.total, sums.distinct), counts


def numbered(documents: DataFrame, model: Model) -> DataFrame:
    """Every row of ``documents`` (doc_id, text, held_out) with the places of its tokens, and sums over them."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for part, texts in text_slices(batches):
            hashes, numbers, lengths = tokens_of(texts)
            places = m.places(hashes)[numbers]
            frequent = places < len(m.words)
            known = np.log10(m.chance[places])
            starts, ends = np.cumsum(lengths) - lengths, np.concatenate([[0], np.cumsum(lengths)]) * PLACE.itemsize
            rare = np.add.reduceat((~frequent).astype(np.int64), starts)
            offsets = np.concatenate([[0], np.cumsum(rare)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("held_out"), pa.array(lengths), pa.array(lengths - rare),
                pa.array(np.add.reduceat(np.where(frequent, known, 0.0), starts)),
                pa.array(np.add.reduceat(np.where(frequent, 0.0, known), starts)),
                pa.ListArray.from_arrays(offsets, pa.array(hashes[numbers[~frequent]])),
                pa.Array.from_buffers(pa.binary(), len(lengths), [
                    None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(places.astype(PLACE))]),
            ], ["doc_id", "held_out", "n_tokens", "n_frequent", "base", "classes", "rare", "places"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return written_once(documents.select("doc_id", "text", "held_out").mapInArrow(
        number, f"doc_id {key}, held_out boolean, n_tokens bigint, n_frequent bigint, base double, classes double, "
                "rare array<bigint>, places binary").withColumn("row", F.monotonically_increasing_id()), "tokens")


def count_pairs(tokens: DataFrame, model: Model) -> DataFrame:
    """(key, n) of all pairs of ``places`` in ``tokens``; completes ``model``."""
    places = len(model.chance)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _summed(np.unique(found, return_counts=True) for _, found, _ in pair_slices(batches))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        followed, given = np.zeros(places), np.zeros(places)
        for batch in batches:
            before, n = batch.column("key").to_numpy() >> 32, batch.column("n").to_numpy()
            np.add.at(followed, before, n)
            np.add.at(given, before, LEVELS[np.searchsorted(LEVELS, n, side="right") - 1] - DISCOUNT)
        at = np.flatnonzero(followed)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(followed[at]), pa.array(given[at])],
                                         ["place", "followed", "given"])

    counted = written_once(tokens.select("places").mapInArrow(pairs, "key bigint, n bigint").groupBy("key")
                           .agg(F.sum("n").alias("n")), "pair-counts")
    # One row for each place, whose number is bounded.
    sums = counted.mapInArrow(contexts, "place bigint, followed double, given double").groupBy("place").agg(
        F.sum("followed").alias("followed"), F.sum("given").alias("given")).toArrow()
    place, followed = sums["place"].to_numpy(), sums["followed"].to_numpy()
    model.followed, model.rest = np.zeros(places), np.ones(places)
    model.followed[place] = followed
    model.rest[place] = 1 - sums["given"].to_numpy() / followed
    return counted


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together until they have ``PENDING`` rows."""
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= PENDING:
            yield pa.Table.from_batches(waiting)
            waiting, rows = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def filter_parts(pairs: DataFrame, bits: int = PART_BITS, part_pairs: int = PART_PAIRS) -> tuple[DataFrame, int]:
    """(part, bits) of the filter of ``pairs`` (key, n), and the number of parts; a part without pairs has no row."""
    parts = max(1, -(-pairs.count() // part_pairs))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built: dict[int, CountFilter] = {}
        for rows in gathered(batches):
            part, key, n = (c.to_numpy() for c in rows.columns)
            for k in np.unique(part):
                built.setdefault(int(k), CountFilter(bits)).add(key[part == k], n[part == k])
        for k, found in built.items():
            yield pa.RecordBatch.from_pydict({"part": [k], "bits": [found.bits.tobytes()]})

    dealt = pairs.select(part_column("key", parts).alias("part"), "key", "n").repartition("part")
    return written_once(dealt.mapInArrow(build, "part bigint, bits binary"), "pair-filter"), parts


def pair_scores(tokens: DataFrame, model: Model, filters: DataFrame, parts: int) -> DataFrame:
    """(row, score): summed log10 probabilities of the pairs of each row of ``tokens``."""
    context, scores = tokens.sparkSession.sparkContext, None
    shared = context.broadcast(model)
    for first in range(0, parts, PASS_PARTS):
        found = filters.where(F.col("part").between(first, first + PASS_PARTS - 1)).toArrow()
        words = len(found["bits"][0].as_buffer()) // 8 if len(found) else 1
        bits = np.zeros((min(PASS_PARTS, parts - first), words), np.uint64)
        for k, stored in zip(found["part"].to_pylist(), found["bits"], strict=True):
            bits[k - first] = np.frombuffer(stored.as_buffer(), np.uint64)
        part_filter = context.broadcast(CountFilter(bits.reshape(-1), len(bits)))
        del found, bits

        def probe(batches: Iterator[pa.RecordBatch], first=first, part_filter=part_filter) -> Iterator[pa.RecordBatch]:
            for rows, pairs, lengths in pair_slices(batches):
                of = np.repeat(np.arange(len(lengths)), lengths)
                if parts > PASS_PARTS:
                    here = part_of(pairs, parts) // PASS_PARTS == first // PASS_PARTS
                    pairs, of = pairs[here], of[here]
                # A frequent pair takes many probes, so each is looked up once.
                pairs, at = np.unique(pairs, return_inverse=True)
                counts = part_filter.value.counts(pairs, part_of(pairs, parts) - first)
                value = np.log10(shared.value.probabilities(pairs, counts))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("row"), pa.array(np.bincount(of, value[at], len(lengths)))], ["row", "score"])

        part = written_once(tokens.select("row", "places").mapInArrow(probe, "row bigint, score double"), "pair-scores")
        # Its results are stored, so nothing will ask for these parts again.
        part_filter.destroy()
        scores = part if scores is None else scores.unionByName(part)
    return scores if parts <= PASS_PARTS else scores.groupBy("row").agg(F.sum("score").alias("score"))


def score_documents(documents: DataFrame, held_out: Column, bits: int = PART_BITS,
                    part_pairs: int = PART_PAIRS) -> DataFrame:
    """Scores of all ``documents`` (doc_id, text) under a model of those that are not held out.

    ``base_score`` is the log10 probability under the smoothed unigram model,
    ``score`` the one under the pair model.  A NULL text has only its end; a
    NULL ``held_out`` means false.  Words are told apart by 64-bit hashes.
    """
    rows = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model, counts = count_words(rows.where(~F.col("held_out")))
    tokens = numbered(rows, model)
    filters, parts = filter_parts(count_pairs(tokens.where(~F.col("held_out")), model), bits, part_pairs)
    rare = (
        tokens.select("row", F.explode("rare").alias("key")).join(counts, "key", "left")
        .groupBy("row").agg(F.count("n").alias("n_rare"),
                            F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.5)) - model.log_norm).alias("rare_base"))
    )
    rare_base = F.coalesce("rare_base", F.lit(0.0))
    return tokens.join(rare, "row", "left").join(pair_scores(tokens, model, filters, parts), "row").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base") + rare_base).alias("base_score"),
        # The pair model went as far as the classes of rare words.
        (F.col("score") + rare_base - F.col("classes")).alias("score"),
    )
