"""Token ids of documents as Arrow files with fixed-size lists.

Every file holds record batches of equal-length sequences: ``ids``, ``mask``
(true for ids, false for the padding of the last sequence) and ``ends`` (true
for the last id of a document).  Equal lengths make the values one flat
buffer, so sequence i of a memory-mapped file starts at i times its length
and is read without copying.  ``doc_ids`` lists the documents that end in a
sequence.  Documents lie in ascending order of their id, over all files.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geosight.llm.batches import text_slices

SEQUENCE = 2048
BATCH_SEQUENCES = 256
END_ID = 2
#: Words whose ids a worker remembers, and the longest word it remembers.
CACHED_WORDS, CACHED_BYTES = 1_000_000, 48
#: Stands between words that are encoded together, and how many those are.
MARK, MARKED_WORDS = "\0", 128


class WordEncoder:
    """Encodes texts word by word, remembering the words seen.

    Only for tokenizers that split at white space and drop it: there, the ids
    of a text are those of its words in order.  The name of a special token in
    a text gets that token's id, as the tokenizer does by default.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.cut = self._closing_marks()
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _closing_marks(self) -> str | None:
        """Pattern of the punctuation after a word that this tokenizer always splits from it."""
        def split(text: str) -> list[str]:
            return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

        special = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        marks = "" if self.tokenizer.pre_tokenizer is None else "".join(
            m for m in string.punctuation if m not in special
            and all(split(c + m) == [*split(c), *split(m)] for c in string.ascii_letters + string.digits))
        return rf"([0-9A-Za-z])([{re.escape(marks)}]+)(\s|$)" if marks else None

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian ids of every text."""
        whole = pa.array(texts, pa.large_binary())
        if self.cut:  # "word," and "word" then share what is remembered
            whole = pc.replace_substring_regex(whole, self.cut, r"\1 \2\3")
        split = pc.ascii_split_whitespace(whole.view(pa.large_string()))
        places = split.flatten().dictionary_encode()
        used = places.dictionary.view(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        new = [w for w in used if w not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS // 2:
            # Words still in use come back from the older half.
            self.older, self.known, new = self.known, {}, used
        self.known.update((w, self.older[w]) for w in new if w in self.older)
        new = [w for w in new if w not in self.known]
        self.known.update(zip(new, self._encode_words(new), strict=True))
        ids = pa.array([self.known[w] for w in used], pa.large_binary()).take(places.indices)
        for w in new:
            if len(w) > CACHED_BYTES:
                del self.known[w]
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), pa.scalar(b"", ids.type)).to_pylist()

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of every word, from texts of many words with a mark between them."""
        groups = [words[i:i + MARKED_WORDS] for i in range(0, len(words), MARKED_WORDS)]
        out = []
        for group, ids in zip(groups, self._ids([f" {MARK} ".encode().join(g) for g in groups]), strict=True):
            at = np.flatnonzero(ids == self.mark[0]) if len(self.mark) == 1 else []
            if len(at) == len(group) - 1:
                size, flat = ids.itemsize, ids.tobytes()
                ends = [*(np.asarray(at, np.int64) * size).tolist(), len(flat)]
                out += [flat[i:j] for i, j in zip([0, *(e + size for e in ends[:-1])], ends, strict=True)]
            else:  # a word holds the mark itself
                out += [i.tobytes() for i in self._ids(group)]
        return out

    def _ids(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        found = self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)
        return (np.array(e.ids, self.dtype) for e in found)


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder, loaded once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def file_schema(dtype: np.dtype, key: pa.DataType, length: int = SEQUENCE) -> pa.Schema:
    return pa.schema([
        ("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length)),
        ("ends", pa.list_(pa.bool_(), length)), ("doc_ids", pa.list_(key)),
    ])


class SequenceWriter:
    """Packs documents into sequences and writes full batches of them."""

    def __init__(self, sink: pa.NativeFile, dtype: np.dtype, key: pa.DataType, length: int = SEQUENCE):
        self.schema, self.dtype, self.length = file_schema(dtype, key, length), dtype, length
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.parts: list[bytes] = []
        self.doc_ids: list = []
        self.ends: list[int] = []  # places of the last ids, from the start of what is still to be written
        self.pending = self.n_ids = 0

    def add(self, doc_id, ids: bytes) -> None:
        self.parts.append(ids)
        self.pending += len(ids) // self.dtype.itemsize
        self.n_ids += len(ids) // self.dtype.itemsize
        self.ends.append(self.pending - 1)
        self.doc_ids.append(doc_id)
        if self.pending >= BATCH_SEQUENCES * self.length:
            self._write(self.pending // self.length)

    def _write(self, sequences: int) -> None:
        flat = np.frombuffer(b"".join(self.parts), self.dtype)
        size = sequences * self.length
        ids, mask, ends = np.zeros(size, self.dtype), np.zeros(size, bool), np.zeros(size, bool)
        n = min(size, len(flat))
        ids[:n], mask[:n] = flat[:n], True
        done = int(np.searchsorted(self.ends, n))
        at = np.array(self.ends[:done], np.int64)
        ends[at] = True
        offsets = np.searchsorted(at // self.length, np.arange(sequences + 1)).astype(np.int32)
        key = self.schema.field("doc_ids").type.value_type
        doc_ids = pa.ListArray.from_arrays(offsets, pa.array(self.doc_ids[:done], key))
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(a), self.length) for a in (ids, mask, ends)]
        batch = pa.RecordBatch.from_arrays([*columns, doc_ids], schema=self.schema)
        for start in range(0, sequences, BATCH_SEQUENCES):
            self.writer.write_batch(batch.slice(start, BATCH_SEQUENCES))
        self.parts, self.pending = [flat[n:].tobytes()], len(flat) - n
        self.ends, self.doc_ids = [e - n for e in self.ends[done:]], self.doc_ids[done:]

    def close(self) -> None:
        if self.pending:
            self._write(-(-self.pending // self.length))
        self.writer.close()


def write_token_files(documents: DataFrame, tokenizer: str, path: str, length: int = SEQUENCE,
                      end_id: int = END_ID) -> DataFrame:
    """Encode ``documents`` (doc_id, text) into files below ``path``; returns (file, n_docs, n_ids, start) per file.

    ``path`` is a folder that all executors reach through Arrow's file
    systems.  A file is written under a name of its own and renamed when it
    is complete, so a repeated task replaces it with the same content.  A
    NULL text is only its end id; equal ids are ordered by text.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, words, writer, n_docs = TaskContext.get(), encoder(tokenizer), None, 0
        store, folder = fs.FileSystem.from_uri(path)
        name = f"{folder}/part-{task.partitionId():05d}.arrow"
        draft = f"{folder}/_draft-{task.partitionId():05d}-{task.taskAttemptId()}"
        end = np.array([end_id], words.dtype).tobytes()
        for part, texts in text_slices(batches):
            if writer is None:
                store.create_dir(folder, recursive=True)
                sink = store.open_output_stream(draft)
                writer = SequenceWriter(sink, words.dtype, part.schema.field("doc_id").type, length)
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), words.encode(texts), strict=True):
                writer.add(doc_id, ids + end)
            n_docs += len(texts)
        if writer is not None:
            writer.close()
            sink.close()
            store.move(draft, name)
            yield pa.RecordBatch.from_pydict({"file": [os.path.basename(name)], "n_docs": [n_docs],
                                              "n_ids": [writer.n_ids]})

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, "file string, n_docs bigint, n_ids bigint").collect()
    rows, start = [], 0
    for f in sorted(files):
        rows.append((f"{path}/{f.file}", f.n_docs, f.n_ids, start))
        start += f.n_ids
    return documents.sparkSession.createDataFrame(rows, "file string, n_docs long, n_ids long, start long")


def read_documents(source: pa.NativeFile) -> Iterator[tuple[object, np.ndarray]]:
    """(doc_id, ids) of every document of one file, in order."""
    reader, rest = pa.ipc.open_file(source), []
    for i in range(reader.num_record_batches):
        batch = reader.get_batch(i)
        ids = batch.column("ids").flatten().to_numpy()
        ends = np.flatnonzero(batch.column("ends").flatten().to_numpy(zero_copy_only=False))
        at = 0
        for doc_id, end in zip(batch.column("doc_ids").flatten().to_pylist(), ends, strict=True):
            yield doc_id, np.concatenate([*rest, ids[at:end + 1]])
            rest, at = [], end + 1
        valid = int(np.count_nonzero(batch.column("mask").flatten().to_numpy(zero_copy_only=False)))
        if at < valid:
            rest.append(ids[at:valid])


def token_file_report(files: DataFrame, key: str = "bigint") -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read back from the files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, name = fs.FileSystem.from_uri(row["file"])
                out, start = [], row["start"]
                with store.open_input_file(name) as source:
                    for doc_id, ids in read_documents(source):
                        out.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in zip(*out, strict=True)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    n_files = max(1, files.count())
    return files.repartition(n_files, "file").mapInArrow(
        read, f"doc_id {key}, start bigint, n_tokens bigint, ids_crc32 bigint")
