"""Spelling variants: words that differ by one letter, and the usual form of each.

Comparing every word with every other is out of reach, and so is looking up
each word with one letter changed to any other.  Letters are therefore hashed
to a few symbols first: a word in that small alphabet has few neighbours one
edit away, and these are joined with the reduced vocabulary.  Pairs found
that way are compared as written.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosight.llm.batches import LOWER, text_slices
from geosight.sources.storage import written_once

MIN_CHARS, MIN_COUNT = 7, 2
#: A near word is the usual form of a word from so many times its count on.
DOMINANCE = 10
#: Size of the reduced alphabet: more symbols give more neighbours, but fewer pairs that turn out different.
SYMBOLS = 8
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 1 << 19
#: Place value of the letters in a word's key, and its inverse; keys wrap at 64 bits.
PLACE = 0x9E3779B97F4A7C15
INVERSE = pow(PLACE, -1, 1 << 64)


def word_counts(documents: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the runs of Latin letters in all texts, with A-Z in lower case; a NULL text has none."""
    runs = re.compile("[a-zÀ-ÿ]{%d,}" % min_chars)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for _, texts in text_slices(batches):
            found.update(runs.findall(b"\n".join(texts).translate(LOWER).decode("utf-8", "replace")))
            if len(found) > HELD_WORDS:
                yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})
                found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                         ["word", "n"])

    counted = documents.select("text").mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def neighbour_keys(words: list[str], symbols: int = SYMBOLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key of each reduced word, index of a word, key of a neighbour of that word).

    The neighbours are the reduced word itself, every deletion, and every
    replacement by a higher symbol.  The other edits lead the same way back,
    so they are generated from the other word of a pair.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    symbol = letters.astype(np.uint64) % np.uint64(symbols) + np.uint64(1)
    powers = np.cumprod(np.full(int(lengths.max(initial=0)) + 1, PLACE, np.uint64), dtype=np.uint64)[place]

    upto = np.concatenate([[np.uint64(0)], np.cumsum(symbol * powers, dtype=np.uint64)])
    starts = np.cumsum(lengths) - lengths
    before = upto[:-1] - upto[starts][owner]
    whole = upto[starts + lengths] - upto[starts]
    deleted = before + (whole[owner] - before - symbol * powers) * np.uint64(INVERSE)
    owners, keys = [np.arange(len(words)), owner], [whole, deleted]
    for step in range(1, symbols):
        higher = symbol + np.uint64(step) <= symbols
        owners.append(owner[higher])
        keys.append(whole[owner[higher]] + np.uint64(step) * powers[higher])
    owner, key = np.concatenate(owners), np.concatenate(keys).view(np.int64)
    order = np.lexsort((key, owner))
    owner, key = owner[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (key[1:] != key[:-1])
    return whole.view(np.int64), owner[new], key[new]


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """(word, near, near_n) for every ordered pair of ``words`` (word, n) exactly one letter apart."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, owner, key = neighbour_keys(batch.column("word").to_pylist(), symbols)
            offsets = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(key))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own), lists], ["word", "n", "own", "keys"])

    reduced = words.select("word", "n").mapInArrow(keyed, "word string, n bigint, own bigint, keys array<bigint>")
    edited = reduced.select("word", "n", "own", F.explode("keys").alias("key"))
    vocabulary = reduced.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("own").alias("key"))
    # Two words with the same reduced form find each other twice.
    once = (F.col("own") != F.col("key")) | (F.col("word") < F.col("near"))
    links = edited.join(vocabulary, "key").where(once & (F.levenshtein("word", "near", 1) == 1))
    ends = F.array(F.struct("word", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return links.select(F.inline(ends))


def with_roots(words: DataFrame) -> DataFrame:
    """Adds ``root``, the last word on the way from form to form; ``words`` has word, n and form.

    Each form is at least ``DOMINANCE`` times as frequent, so the way is
    short; every round doubles the part of it that is known.
    """
    most = words.agg(F.max("n")).first()[0] or 1
    roots = words.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, DOMINANCE))))):
        roots = written_once(roots, "spelling-roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(documents: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """One row per word: its usual form, the root of its group, and its near words.

    A word's ``form`` is its most frequent near word (ties: the first in code
    point order) if that is ``DOMINANCE`` times as frequent as the word, else
    NULL.  ``n_near`` counts the near words, ``form_n`` is the form's count.
    Only ``text`` is read; an empty table gives an empty report.
    """
    words = written_once(word_counts(documents, min_chars, min_count), "spelling-words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= DOMINANCE * F.col("n")
    report = words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(usual, -F.col("best.less")).alias("form_n"))
    return with_roots(written_once(report, "spelling-forms")).select("word", "form", "root", "n", "n_near", "form_n")
