"""Packing of tokenised documents into training sequences of a fixed length.

Best-two-fit: a sequence is filled greedily with the longest document that still
fits; then its smallest document gives way to two unpacked ones if those fill
the gap more tightly. Only documents longer than a sequence are cut.

Documents are dealt at random to groups of a bounded size that are packed side
by side, so a group wastes at most its last, partly filled sequence.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.text_hash import Texts, batches, runs

_GROUP = 50_000
_KNOWN_WORDS = 2_000_000
_ENCODED = 5_000
#: ASCII punctuation without the apostrophe, which begins contractions.
_MARKS = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"))
_ALNUM = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"))


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Words, with punctuation at the end of a letter or digit set apart.

    The tokenizer cuts there in any case, and far fewer distinct words remain.
    """
    starts, ends = texts.words
    plain = np.maximum.accumulate(np.where(_MARKS[texts.data], -1, np.arange(len(texts.data))))
    cut = np.maximum(plain[ends - 1] + 1, starts) if len(ends) else ends
    split = np.flatnonzero((cut < ends) & (cut > starts))
    split = split[_ALNUM[texts.data[cut[split] - 1]]]
    return np.insert(starts, split + 1, cut[split]), np.insert(ends, split, cut[split])


@dataclass
class WordTokens:
    """Token ids of words seen so far, for tokenizers that never join words
    across white space and read A-Z as a-z.

    Added tokens such as ``<|endoftext|>`` are found in the text as it stands,
    before it is cut into words, so texts that hold one are encoded whole.
    """

    path: str
    hashes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    starts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))

    def __post_init__(self) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.whole, self.tokenizer = Tokenizer.from_file(self.path), Tokenizer.from_file(self.path)
        self.tokenizer.encode_special_tokens = True  # a word's ids hold for all its spellings in A-Z and a-z
        self.added = re.compile(b"|".join(re.escape(t.content.encode()) for t in self.whole.get_added_tokens_decoder().values()) or rb"(?!)")

    def learn(self, texts: Texts, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = texts.data.tobytes()
        words = [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        # an encoding takes far more memory than its ids, so few exist at a time
        found = [e.ids for i in range(0, len(words), _ENCODED) for e in self.tokenizer.encode_batch_fast(words[i : i + _ENCODED], add_special_tokens=False)]
        sizes = np.array([len(x) for x in found], np.int64)
        if len(self.hashes) + len(hashes) > _KNOWN_WORDS:
            self.hashes, self.starts, self.sizes, self.ids = self.hashes[:0], self.starts[:0], self.sizes[:0], self.ids[:0]
        place = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, place, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, place, sizes)
        self.ids = np.concatenate([self.ids, *(np.array(x, np.uint32) for x in found)])
        self.hashes = np.insert(self.hashes, place, hashes)

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text closed by ``end_id``, and their bounds."""
        starts, ends = _words(texts)
        distinct, first, word = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.hashes)
        new[inside] = self.hashes[place[inside]] != distinct[inside]
        if new.any():
            if len(self.hashes) + new.sum() > _KNOWN_WORDS:
                new[:] = True
            self.learn(texts, distinct[new], starts[first[new]], ends[first[new]])
        place = np.searchsorted(self.hashes, distinct)[word]
        at, sizes = self.starts[place], self.sizes[place]
        bounds = np.searchsorted(starts, texts.bounds)
        at, sizes = np.insert(at, bounds[1:], len(self.ids)), np.insert(sizes, bounds[1:], 1)
        ids = np.append(self.ids, np.uint32(end_id))[np.repeat(at, sizes) + runs(sizes)]
        return self._with_added(texts, ids, np.append(0, np.cumsum(sizes))[bounds + np.arange(len(bounds))], end_id)

    def _with_added(self, texts: Texts, ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and bounds with those texts encoded anew that hold an added token."""
        raw = texts.data.tobytes()
        places = np.array([m.start() for m in self.added.finditer(raw)], np.int64)
        if not len(places):
            return ids, bounds
        parts = np.split(ids, bounds[1:-1])
        for i in np.unique(np.searchsorted(texts.bounds, places, "right") - 1).tolist():
            text = raw[texts.bounds[i] : texts.bounds[i + 1]].decode()
            parts[i] = np.array([*self.whole.encode(text, add_special_tokens=False).ids, end_id], np.uint32)
        return np.concatenate(parts), np.append(0, np.cumsum([len(x) for x in parts]))


_known: dict[str, WordTokens] = {}


def _pieces(tokenizer: str, capacity: int, end_id: int):
    def cut(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _known.setdefault(tokenizer, None) or WordTokens(tokenizer)
        _known[tokenizer] = tokens
        for table in tables:
            for texts in batches(table["text"], lower=True):
                ids, bounds = tokens.encode(texts, end_id)
                raw, sizes = ids.astype("<u4", copy=False).tobytes(), np.diff(bounds)
                count = -(-sizes // capacity)
                text = np.repeat(np.arange(len(texts)), count)
                piece = runs(count)
                start = piece * capacity
                length = np.minimum(sizes[text] - start, capacity)
                begin = 4 * (bounds[text] + start)
                sums = [zlib.crc32(raw[a:b]) for a, b in zip(begin.tolist(), (begin + 4 * length).tolist(), strict=True)]
                own = table["doc_id"].slice(texts.first, len(texts)).take(pa.array(text))
                yield pa.RecordBatch.from_arrays([own, pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The sequence and offset of each piece, and the number of sequences."""
    order = np.argsort(lengths, kind="stable")
    ends = np.cumsum(np.bincount(lengths, minlength=capacity + 1)).tolist()
    waiting = [order[a:b].tolist() for a, b in zip([0, *ends[:-1]], ends, strict=True)]
    present = sum(1 << size for size in range(1, capacity + 1) if waiting[size])
    upto = [(1 << (size + 1)) - 1 for size in range(capacity + 1)]
    sequence, offset, count = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0

    def longest(most: int) -> int:
        return (present & upto[most]).bit_length() - 1

    def take(size: int) -> int:
        nonlocal present
        piece = waiting[size].pop()
        if not waiting[size]:
            present ^= 1 << size
        return piece

    while present:
        chosen, gap = [], capacity
        while gap and (size := longest(gap)) > 0:
            chosen.append((size, take(size)))
            gap -= size
        if gap and present:
            smallest, piece = chosen[-1]
            room, best, pair = gap + smallest, smallest, None
            one = longest(room // 2)
            while one > 0 and best < room:
                other = longest(room - one)
                if one + other > best and (one != other or len(waiting[one]) > 1):
                    best, pair = one + other, (one, other)
                one = longest(one - 1)
            if pair:
                chosen[-1:] = [(size, take(size)) for size in pair]
                waiting[smallest].append(piece)
                present |= 1 << smallest
        at = 0
        for size, piece in chosen:
            sequence[piece], offset[piece] = count, at
            at += size
        count += 1
    return sequence, offset, count


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Where each document lies in the training sequences, one row per piece.

    ``tokenizer`` is a file of the tokenizers library whose words don't reach
    across white space. Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens
    of the document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset``. A NULL or
    empty text is its end token alone. Repeated rows are packed each; other
    columns play no part.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    groups = docs.count() // _GROUP + 1
    columns = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    pieces = rows.mapInArrow(_pieces(tokenizer, capacity, end_id), columns)
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset, _ = best_two_fit(table["length"].to_numpy(), capacity)
        numbers = sequence * groups + table["deal"][0].as_py()
        return table.drop_columns("deal").append_column("sequence_id", pa.array(numbers)).append_column("offset", pa.array(offset))

    return dealt.groupBy("deal").applyInArrow(pack, f"{columns}, sequence_id long, offset long")
