"""Language identification: multinomial naive Bayes over hashed character n-grams.

Every text is reduced to its letters, in lower case, with one space between
words.  Its n-grams are hashed to a fixed number of buckets, and a text
scores in each language the sum of the log-probabilities of its buckets.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geosight.llm.batches import text_slices

#: N-grams of one to so many characters.
LONGEST = 4
#: Most bytes of the table of log-probabilities; many languages share it with fewer buckets each.
MODEL_BYTES, MOST_BUCKETS = 32 << 20, 1 << 16
#: About how many texts of each language the model is fitted on; of more, a share is picked by hash.
TEXTS_PER_LANGUAGE = 50_000
SMOOTHING = 0.5
UNKNOWN = "und"
SPACE = 32


@cache
def letter_table() -> np.ndarray:
    """For each code point its lower-case letter or combining mark, or a space if it is neither."""
    table = np.full(0x110000, SPACE, np.uint32)
    for code in range(0x110000):
        if unicodedata.category(chr(code))[0] in "LM":
            table[code] = ord(chr(code).lower()[0])
    return table


def letters_of(text: bytes) -> np.ndarray:
    """The text's letters with a space before, between and after its words; empty if it has none."""
    codes = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    codes = np.concatenate([[SPACE], letter_table()[codes], [SPACE]]).astype(np.uint32)
    blank = codes == SPACE
    codes = codes[np.concatenate([[True], ~(blank[1:] & blank[:-1])])]
    return codes if len(codes) > 1 else codes[:0]


def ngram_buckets(letters: np.ndarray, ends: np.ndarray, buckets: int) -> Iterator[np.ndarray]:
    """For each size of n-gram the bucket at every place; ``buckets`` itself where it would pass the text's end."""
    shift = np.uint32(32 - (buckets.bit_length() - 1))
    hashes = np.zeros(len(letters), np.uint32)
    for size in range(1, min(LONGEST, len(letters)) + 1):
        reach = len(letters) - size + 1
        hashes = (hashes[:reach] + letters[size - 1:]) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> np.uint32(15)
        found = np.full(len(letters), buckets, np.int64)
        found[:reach] = np.where(np.arange(size, len(letters) + 1) <= ends[:reach],
                                 (hashes * np.uint32(0x85EBCA6B)) >> shift, buckets)
        yield found


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(letters of all texts, number of letters of each, end of the text at every place)."""
    parts = [letters_of(t) for t in texts]
    lengths = np.array([len(p) for p in parts], np.int64)
    return np.concatenate([np.zeros(0, np.uint32), *parts]), lengths, np.repeat(np.cumsum(lengths), lengths)


@dataclass
class LanguageModel:
    """Languages in code point order, their log share of the texts, and log-probability of each bucket in each."""

    languages: list[str]
    prior: np.ndarray
    table: np.ndarray

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """(most probable language, its probability) of each text; ``und`` and 0 for one without letters."""
        letters, lengths, ends = _joined(texts)
        some = np.flatnonzero(lengths)
        if not len(some) or not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        starts = (np.cumsum(lengths) - lengths)[some]
        total = np.tile(self.prior, (len(some), 1))
        for found in ngram_buckets(letters, ends, self.table.shape[1] - 1):
            for i, row in enumerate(self.table):
                total[:, i] += np.add.reduceat(row[found], starts, dtype=np.float64)
        best = total.argmax(axis=1)
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        names[some] = np.array(self.languages, object)[best]
        scores[some] = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return names.tolist(), scores


def fit_languages(documents: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on ``documents`` (doc_id, text, lang); rows without a text or language teach nothing."""
    labelled = documents.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, 2), np.float32))
    buckets = min(MOST_BUCKETS, 1 << int(math.log2(max(2, MODEL_BYTES // 4 // len(languages)))))
    number = {name: i for i, name in enumerate(languages)}
    width = buckets + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * width, np.int64)
        for part, texts in text_slices(batches):
            letters, lengths, ends = _joined(texts)
            row = np.repeat([number[name] * width for name in part.column("lang").to_pylist()], lengths)
            for found in ngram_buckets(letters, ends, buckets):
                counts += np.bincount(row + found, minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["cell", "n"])

    shares = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, texts_per_language / n))])
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20))
    cells = picked.select("text", "lang").mapInArrow(count, "cell bigint, n bigint")
    found = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(languages) * width)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    counts = counts.reshape(-1, width)[:, :buckets] + SMOOTHING
    table = np.zeros((len(languages), width), np.float32)
    table[:, :buckets] = np.log(counts / counts.sum(axis=1, keepdims=True))
    texts = np.array([sizes[name] for name in languages], float)
    return LanguageModel(languages, np.log(texts / texts.sum()), table)


def language_report(documents: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document, by a model of those that are not held out.

    ``score`` is the probability of the predicted language.  A text that is
    NULL or has no letter gets ``und`` and 0, as do all texts if nothing was
    learned.  Further columns of ``documents`` have no influence.
    """
    documents = documents.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = fit_languages(documents.where(~F.col("held_out")))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            names, scores = model.predict(texts)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("held_out"), pa.array(names, pa.string()), pa.array(scores)],
                ["doc_id", "held_out", "lang_pred", "score"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", "held_out").mapInArrow(
        predict, f"doc_id {key}, held_out boolean, lang_pred string, score double")
