"""SentencePiece encoding with merge-dropout, and its exact inverse.

Each run of spaces and the word after it is segmented on its own, as no piece
reaches further.  An agenda holds the possible merges of neighbouring symbols,
best score first; each merge taken from it is skipped with the same
probability, decided anew for every occurrence of a word by a hash of the text
and the place in it.  So the same seed always gives the same result.

What is drawn is the number of merges up to the next skipped one.  All words of
a slice of text are merged at once, one merge of each at a time.  Occurrences
of a word share its symbols until one of them skips a merge, which then goes on
with a copy.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from geosight.llm.batches import text_slices
from geosight.llm.language_model import mixed

DROPOUT, SEED = 0.1, 1
#: Longest word that is merged together with others; more merges than any word has.
SHORT_WORD, NO_SKIP = 64, 1 << 30
#: Agenda entry of neighbours that don't merge; like all entries it fits 32 bits.
NO_MERGE = (1 << 31) - 1
#: Text encoded at once; a worker needs some 35 bytes of memory for each byte.
SLICE_BYTES = 2 << 20
#: Marks a place whose character belongs to the symbol before it, or that lies outside the word.
GONE = -1

SPACE = "▁"
_WORDS = re.compile(r" *[^ \n]+| +|\n")


class PieceCodec:
    """Encodes and decodes with the pieces of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, path: str, dropout: float = DROPOUT, seed: int = SEED):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        usable = {model.id_to_piece(i): i for i in ids
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        # A written U+2581 has no piece here, or decoding would turn it into a space.
        self.single = {" " if piece == SPACE else piece: i for piece, i in usable.items() if len(piece) == 1}
        self.byte = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.raw = [b""] * len(ids)
        for piece, i in usable.items():
            self.raw[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.byte.items():
            self.raw[i] = bytes([value])
        # Merges by (left piece, right piece); the rank of a merge is that of the piece it makes.
        order = sorted(usable.values(), key=lambda i: (-model.get_score(i), i))
        rank = {i: at for at, i in enumerate(order)}
        self.made = order
        self.merges = {
            usable[piece[:cut]] << 32 | usable[piece[cut:]]: rank[i]
            for piece, i in usable.items() for cut in range(1, len(piece)) if piece[:cut] in usable and piece[cut:] in usable
        }
        self.seed_key = mixed(np.array([seed], np.int64))
        with np.errstate(divide="ignore"):
            self.scale = 1 / np.log1p(-np.float64(dropout))
        # Symbols by code point; a character without a piece of its own is kept as a number below GONE.
        self.symbol = -2 - np.arange(0x110000, dtype=np.int32)
        self.symbol[[ord(c) for c in self.single]] = list(self.single.values())
        self.byte_ids = np.array([self.byte.get(i, 0) for i in range(256)], np.int32)
        self.made_ids = np.array(order, np.int32)
        self.pairs = np.array(sorted(self.merges), np.int64)
        self.pair_ranks = np.array([self.merges[k] for k in self.pairs.tolist()], np.int64)

    def merges_before_skip(self, keys: np.ndarray, turn: int | np.ndarray) -> np.ndarray:
        """How many merges are carried out between skip number ``turn`` of each occurrence and the one before."""
        bits = mixed(keys + self.seed_key + np.asarray(turn, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        share = ((bits >> np.uint64(12)) + 0.5) * 2.0**-52
        return np.minimum(np.log(share) * self.scale, NO_SKIP).astype(np.int64)

    def skips(self, word: str, key: int) -> set[int]:
        """Numbers of all merges that one occurrence of a word skips."""
        # A word of n characters has n - 1 pairs at first, and each of at most n - 1 merges makes two new ones.
        turns = np.arange(3 * len(word))
        return set((np.cumsum(self.merges_before_skip(np.uint64(key), turns) + 1) - 1).tolist())

    def segment(self, word: str, key: int = 0) -> list[int]:
        """Ids of one word with the spaces before it; ``key`` stands for its occurrence."""
        if len(word) > SHORT_WORD:
            return self.segment_long(word, key)
        ids, ends, (at,) = self.segment_all([word], np.zeros(1, np.int64), np.array([key], np.uint64))
        return ids[ends[at]:ends[at + 1]].tolist()

    def _entries(self, left: np.ndarray, right: np.ndarray, place: np.ndarray | int) -> np.ndarray:
        """Agenda entries of neighbouring symbols: rank of their merge, then place."""
        wanted = np.where((left >= 0) & (right >= 0), left.astype(np.int64) << 32 | right, -1)
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.pair_ranks[at] * SHORT_WORD + place, NO_MERGE).astype(np.int32)

    def segment_all(self, words: list[str], word: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, start of each segmentation in them and the end, segmentation of each occurrence).

        ``words`` are distinct and at most SHORT_WORD long; ``word`` holds the number of each occurrence's word.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        codes = self.symbol[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        width = int(sizes.max())
        # One column for each way to merge a word; the last row stands for what lies outside.
        ids = np.full((width + 1, len(words)), GONE, np.int32)
        row = np.arange(width + 1, dtype=np.int8)[:, None]
        ids.T[row.T < sizes[:, None]] = codes
        after = np.where(row + 1 < sizes, row + 1, np.int8(width))
        before = np.repeat(np.where(row > 0, row - 1, np.int8(width)), len(words), axis=1)
        agenda = np.full_like(ids, NO_MERGE)
        for i in range(width):
            agenda[i] = self._entries(ids[i], ids[i + 1], i)

        way, n_ways, column = word.copy(), len(words), np.arange(len(words))
        ways, turn = column.copy(), np.zeros(len(word), np.int64)
        due, taken, done = self.merges_before_skip(keys, turn), 0, []
        while len(ways):
            top = agenda.min(axis=0)
            open_ = top < NO_MERGE
            if not open_.all():
                last = ids[:, ~open_].T
                done.append((ways[~open_], (last != GONE).sum(axis=1), last[last != GONE]))
                column[ways] = -1
                ids, after, before, agenda = (x[:, open_] for x in (ids, after, before, agenda))
                ways, top = ways[open_], top[open_]
                column[ways] = np.arange(len(ways))
            place, own = top % SHORT_WORD, np.arange(len(ways))
            # Occurrences that skip this merge leave with a copy.
            skip = np.flatnonzero(due == taken)
            skip = skip[column[way[skip]] >= 0]
            left, new = np.unique(column[way[skip]], return_inverse=True)
            copies = [x[:, left] for x in (ids, after, before, agenda)]
            copies[3][place[left], np.arange(len(left))] = NO_MERGE
            way[skip] = n_ways + new
            turn[skip] += 1
            due[skip] += 1 + self.merges_before_skip(keys[skip], turn[skip])

            merged, right, ahead = self.made_ids[top // SHORT_WORD], after[place, own], before[place, own]
            follow = after[right, own]
            ids[place, own], ids[right, own], agenda[right, own] = merged, GONE, NO_MERGE
            after[place, own], before[follow, own] = follow, place
            agenda[place, own] = self._entries(merged, ids[follow, own], place)
            agenda[ahead, own] = self._entries(ids[ahead, own], merged, ahead)

            if len(left):
                ids, after, before, agenda = (
                    np.concatenate(x, axis=1) for x in zip((ids, after, before, agenda), copies, strict=True))
                column = np.append(column, len(ways) + np.arange(len(left)))
                ways = np.append(ways, n_ways + np.arange(len(left)))
                n_ways += len(left)
            taken += 1

        number, lengths, flat = (np.concatenate(x) for x in zip(*done, strict=True))
        at = np.empty(n_ways, np.int64)
        at[number] = np.arange(n_ways)
        ends = np.append(0, np.cumsum(lengths))
        if (flat < GONE).any():
            chars = [chr(-2 - c) for c in flat[flat < GONE].tolist()]
            n_bytes = np.ones(len(flat), np.int64)
            n_bytes[flat < GONE] = [len(c.encode()) for c in chars]
            flat, ends = np.repeat(flat, n_bytes), np.append(0, np.cumsum(n_bytes))[ends]
            flat[flat < GONE] = self.byte_ids[np.frombuffer("".join(chars).encode(), np.uint8)]
        return flat.astype(np.int32), ends, at[way]

    def segment_long(self, word: str, key: int = 0) -> list[int]:
        """The same with a heap and linked symbols, so that time hardly grows faster than the word."""
        merges, made, skips, taken = self.merges, self.made, self.skips(word, key), 0
        ids = [self.single.get(c, -1) for c in word]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # The rank of the open merge that starts at each symbol, or -1; the agenda orders them by (rank, place).
        open_ = [merges.get(a << 32 | b, -1) if a >= 0 <= b else -1 for a, b in zip(ids, ids[1:])]
        open_.append(-1)
        agenda = [r << 32 | i for i, r in enumerate(open_) if r >= 0]
        heapify(agenda)
        while agenda:
            top = heappop(agenda)
            rank, left = top >> 32, top & 0xFFFFFFFF
            if open_[left] != rank:
                continue
            taken += 1
            if taken - 1 in skips:
                open_[left] = -1
                continue
            right = after[left]
            ids[left] = merged = made[rank]
            ids[right], open_[right] = -2, -1
            after[left] = follow = after[right]
            open_[left] = -1
            if follow < n:
                before[follow] = left
                if ids[follow] >= 0 and (r := merges.get(merged << 32 | ids[follow], -1)) >= 0:
                    open_[left] = r
                    heappush(agenda, r << 32 | left)
            ahead = before[left]
            if ahead >= 0:
                open_[ahead] = r = merges.get(ids[ahead] << 32 | merged, -1) if ids[ahead] >= 0 else -1
                if r >= 0:
                    heappush(agenda, r << 32 | ahead)
        if -1 in ids:
            return [j for i, c in zip(ids, word) if i != -2 for j in ((i,) if i >= 0 else map(self.byte.get, c.encode()))]
        return [i for i in ids if i != -2]

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in turn, how many each text has); one space is put before a text, as the model expects."""
        # Each distinct word is kept once, and its number for each occurrence.
        numbers, found, lengths = defaultdict(count().__next__), [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if text:
                own = _WORDS.findall(" " + text)
                found.append(np.fromiter(map(numbers.__getitem__, own), np.int32, len(own)))
                lengths[i] = len(own)
        word, words = np.concatenate(found), np.array(list(numbers), object)
        starts = np.cumsum(lengths) - lengths
        hashes = np.array([xxhash.xxh3_64_intdigest(t.encode()) for t in texts], np.uint64)
        place = np.arange(len(word)) - np.repeat(starts, lengths)
        keys = mixed(np.repeat(hashes, lengths) + place.astype(np.uint64))

        # Segmentations of the occurrences: where each starts in ``parts``, and its length.
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begin, length, parts, n = np.zeros(len(word), np.int64), np.zeros(len(word), np.int64), [np.zeros(0, np.int32)], 0
        for width in (8, 16, 32, SHORT_WORD):
            fits = (sizes <= width) & (sizes > (width // 2 if width > 8 else 0))
            if fits.any():
                rows = np.flatnonzero(fits[word])
                ids, ends, chosen = self.segment_all(words[fits].tolist(), (np.cumsum(fits) - 1)[word[rows]], keys[rows])
                begin[rows], length[rows] = n + ends[chosen], ends[chosen + 1] - ends[chosen]
                parts.append(ids)
                n += len(ids)
        for i in np.flatnonzero((sizes > SHORT_WORD)[word]).tolist():
            ids = np.array(self.segment_long(words[word[i]], int(keys[i])), np.int32)
            begin[i], length[i] = n, len(ids)
            parts.append(ids)
            n += len(ids)
        ends = np.append(0, np.cumsum(length))
        ids = np.concatenate(parts)[np.repeat(begin - ends[:-1], length) + np.arange(ends[-1])]
        return ids, ends[starts + lengths] - ends[starts]

    def encode(self, text: str) -> np.ndarray:
        """Ids of one text."""
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.raw.__getitem__, ids.tolist()))[1:].decode()


_codecs: dict[tuple, PieceCodec] = {}


def codec(*settings) -> PieceCodec:
    """The worker's codec, loaded once."""
    if settings not in _codecs:
        _codecs[settings] = PieceCodec(*settings)
    return _codecs[settings]


def with_pieces(documents: DataFrame, model: str, dropout: float = DROPOUT, seed: int = SEED) -> DataFrame:
    """The documents with ``piece_ids``, and ``lossless``: whether decoding these gives the text again.

    Columns of these names are replaced.  A NULL or empty text has no pieces.
    """
    documents = documents.drop("piece_ids", "lossless")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model, dropout, seed)
        for part, texts in text_slices(batches, slice_bytes=SLICE_BYTES):
            texts = [t.decode() for t in texts]
            ids, lengths = pieces.encode_all(texts)
            offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
            same = [pieces.decode(ids[a:b]) == t for a, b, t in zip(offsets[:-1], offsets[1:], texts, strict=True)]
            column = pa.ListArray.from_arrays(offsets, pa.array(ids))
            yield pa.RecordBatch.from_arrays([*part.columns, column, pa.array(same)],
                                             [*part.schema.names, "piece_ids", "lossless"])

    fields = [T.StructField("piece_ids", T.ArrayType(T.IntegerType())), T.StructField("lossless", T.BooleanType())]
    return documents.mapInArrow(encode, T.StructType([*documents.schema.fields, *fields]))
