"""Find benchmark passages in documents by Wu-Manber search over words.

The patterns are the windows of ten consecutive words of every benchmark
item.  A table of two-word blocks says how far the search may jump: most
blocks of a document occur in no pattern, so nine words are skipped at once.
Where a block ends some pattern, the patterns with that suffix and the same
first words are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geosight.llm.batches import text_slices
from geosight.sources.storage import written_once

WINDOW = 10
#: Benchmark text searched for in one pass; a larger benchmark takes several passes.  A worker needs some 100 bytes
#: of memory for each byte.
PASS_BYTES = 4 << 20

#: Lower-cases A-Z; turns every other ASCII character but digits and a-z into a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters and digits; every non-ASCII character counts as a letter."""
    return text.translate(WORD_BYTES).split()


class PatternSearch:
    """Shift and suffix tables of patterns that all have the same number of words."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]], length: int):
        self.length, self.block = length, min(2, length)
        self.jump = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], list] = defaultdict(list)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.jump), length - end)
            # Many patterns end alike in a large benchmark, so their first block narrows the bucket.
            self.ending[pattern[length - self.block:] + pattern[:self.block]].append((pattern, items))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(first word, items) of every place where a pattern stands."""
        shift, jump, length, block = self.shift, self.jump, self.length, self.block
        end, n = length, len(words)
        while end <= n:
            last = tuple(words[end - block:end])
            step = shift.get(last, jump)
            if step:
                end += step
                continue
            here = tuple(words[end - length:end])
            for pattern, items in self.ending.get(last + here[:block], ()):
                if pattern == here:
                    yield end - length, items
            end += 1


def pattern_tables(items: list[tuple[str, bytes]], window: int = WINDOW) -> list[PatternSearch]:
    """One search per pattern length: an item of fewer than ``window`` words is one shorter pattern."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length[length][tuple(words[start:start + length])].add(item)
    return [PatternSearch(patterns, length) for length, patterns in sorted(by_length.items())]


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The documents with ``n_words``, ``n_hit`` (words inside benchmark windows) and ``hit_items`` (sorted ids).

    Columns of these three names in ``documents`` are replaced.  A NULL text
    has no words; NULL item ids count as the item named ''.  The benchmark is
    split by a hash into passes of about ``pass_bytes`` of text; each pass
    broadcasts only its own tables and adds to what earlier ones found.  The
    rows are written between passes, so a worker holds the tables of one.
    """
    found = ("n_words", "n_hit", "hit_items", "_hit")
    documents = documents.drop(*found)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.coalesce("text", F.lit("")).alias("text"))
    passes = 1 + int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // pass_bytes
    out = documents.withColumns(dict(zip(found, (
        F.lit(None).cast("long"), F.lit(None).cast("long"), F.array().cast("array<string>"), F.lit(None).cast("binary"),
    ), strict=True)))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()
        tables = documents.sparkSession.sparkContext.broadcast(
            pattern_tables([(r.item, r.text.encode()) for r in part]))

        def search(batches: Iterator[pa.RecordBatch], tables=tables) -> Iterator[pa.RecordBatch]:
            for part, texts in text_slices(batches):
                n_words, n_hit, ids, masks = [], [], [], []
                before = zip(part.column("hit_items").to_pylist(), part.column("_hit").to_pylist(), strict=True)
                for text, (earlier, mask) in zip(texts, before, strict=True):
                    words, items = words_of(text), set(earlier)
                    hit = np.frombuffer(mask, bool).copy() if mask else np.zeros(len(words), bool)
                    for table in tables.value:
                        for start, names in table.occurrences(words):
                            hit[start:start + table.length] = True
                            items |= names
                    n_words.append(len(words))
                    n_hit.append(int(hit.sum()))
                    ids.append(sorted(items))
                    masks.append(hit.tobytes() if n_hit[-1] else None)
                new = [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(ids, pa.list_(pa.string())),
                       pa.array(masks, pa.binary())]
                yield pa.RecordBatch.from_arrays([*part.columns[:-len(found)], *new], part.schema.names)

        out = out.mapInArrow(search, T.StructType([T.StructField(f.name, f.dataType) for f in out.schema]))
        if k < passes - 1:
            out = written_once(out, "benchmark-pass")
    return out.drop("_hit")


def decontamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark passages, and which items occur."""
    found = benchmark_hits(documents.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs."""
    # Own names for the other columns, as they may be called like those that the search adds.
    names = [c if c == "text" else f"column_{i}" for i, c in enumerate(documents.columns)]
    found = benchmark_hits(documents.toDF(*names), benchmark)
    return found.where("n_hit = 0").select(*names).toDF(*documents.columns)
