"""Sampled SentencePiece segmentations, distinct for each text.

A text can be cut into the pieces of a vocabulary in very many ways, which form
a lattice whose paths have probabilities. Gumbel top-k draws several of them
without replacement: every path gets its log-probability plus Gumbel noise, and
the highest win. They are found by a best-first (A*) search: the noisy maximum
of a whole subtree of paths follows from the subtree's mass, so only the subtrees
that win are opened, each time at the piece where they leave a path already
drawn.

A text falls into words wherever it has two bytes in a row that no piece holds
in a row. Pieces never reach from one word into the next, so the lattice is
worked out once for each distinct word of a batch.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.text_hash import Texts, mix, runs

_TINY = 1e-300
_BATCH = 4 << 20
#: Branches less likely than exp(-_LEAST) are never drawn.
_LEAST = 60.0


class Vocabulary:
    """The pieces of a SentencePiece model as a trie over bytes.

    Models by byte-pair encoding give ranks, not probabilities; theirs follow
    Zipf's law of the rank. Characters without a piece become bytes.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == np.round(scores)).all():
            scores = -np.log(np.argsort(np.argsort(-scores, kind="stable")) + 2.7)
        children: list[dict[int, int]] = [{}]
        ends = {}
        #: Whether some piece has the second byte right after the first.
        self.joined = np.zeros((256, 256), bool)
        for i in ids:
            node, raw = 0, model.id_to_piece(i).replace("▁", " ").encode()
            self.joined[list(raw[:-1]), list(raw[1:])] = True
            for byte in raw:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = i
        inner = [n for n, c in enumerate(children) if c]
        order = np.full(len(children), -1)
        order[inner] = np.arange(len(inner))
        order[[n for n, c in enumerate(children) if not c]] = np.arange(len(inner), len(children))
        self.inner = len(inner)
        self.next = np.full((len(inner), 256), -1, np.int32)
        for n in inner:
            for byte, child in children[n].items():
                self.next[order[n], byte] = order[child]
        self.piece = np.full(len(children), -1, np.int32)
        self.piece[order[list(ends)]] = list(ends.values())
        self.score = np.full(model.get_piece_size(), scores.min() - 3)
        self.score[ids] = scores
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)

    def texts(self, texts: list[str]) -> Texts:
        """Normalised texts with spaces as in the trie, one before each text."""
        raw = [x.replace("▁", " ").encode() for x in self.model.normalize(texts)] if texts else []
        return Texts(np.frombuffer(b"".join(raw), np.uint8), np.append(0, np.cumsum([len(x) for x in raw], dtype=np.int64)))


@lru_cache(2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class Lattice:
    """The pieces that fit at each byte of some words, with the probability of
    each piece given that a path reaches its first byte."""

    def __init__(self, vocab: Vocabulary, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        size = ends - starts
        self.starts = np.cumsum(size) - size
        data = data[np.repeat(starts, size) + runs(size)]
        stop = np.repeat(self.starts + size, size)
        begin = np.flatnonzero(data & 0xC0 != 0x80)
        at, node, length, found = begin, np.zeros(len(begin), np.int32), 0, []
        while len(at):
            node = vocab.next[node, data[at + length]]
            length += 1
            some = node >= 0
            at, node = at[some], node[some]
            piece = vocab.piece[node]
            fits = piece >= 0
            found.append((at[fits], np.full(fits.sum(), length), piece[fits]))
            some = (node < vocab.inner) & (at + length < stop[at])
            at, node = at[some], node[some]
        at, length, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        width = np.diff(np.append(begin, len(data)))
        whole = np.zeros(len(data), bool)
        char = np.zeros(len(data), np.int64)
        char[begin] = width
        whole[at[length == char[at]]] = True
        bare = np.repeat(~whole[begin], width)
        extra = np.flatnonzero(bare)
        at, length, piece = np.append(at, extra), np.append(length, np.ones(len(extra), np.int64)), np.append(piece, vocab.bytes[data[extra]])

        left = stop - np.arange(len(data))
        order = np.argsort(left[at] * len(data) + at)
        at, length, piece = at[order], length[order], piece[order]
        mass = np.zeros(len(data) + 1)
        ending = at + length == stop[at]
        score = vocab.score[piece]
        cuts = np.searchsorted(left[at], np.arange(1, left.max(initial=0) + 2))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b:
                continue
            total = score[a:b] + np.where(ending[a:b], 0, mass[at[a:b] + length[a:b]])
            first = np.flatnonzero(np.append(True, at[a + 1 : b] != at[a : b - 1]))
            high = np.maximum.reduceat(total, first)
            each = np.diff(np.append(first, b - a))
            mass[at[a:b][first]] = high + np.log(np.add.reduceat(np.exp(total - np.repeat(high, each)), first))
            score[a:b] = total - np.repeat(mass[at[a:b][first]], each)
        order = np.argsort(at - 0.5 * np.exp(score))
        self.place = at[order]
        self.piece, self.log = piece[order], score[order]
        self.next = np.where(ending, -1, at + length)[order]
        self.first = np.searchsorted(at[order], np.arange(len(data) + 1))
        shares = np.exp(self.log)
        self.upto = np.cumsum(shares)
        self.before = np.append(0, self.upto)[self.first]

    def draw(self, words: np.ndarray, random: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A path through each word, and where the paths begin in the result."""
        at, who, steps = self.starts[words], np.arange(len(words)), []
        while len(who):
            chance = (mix(random[who] + np.uint64(len(steps))) >> np.uint64(11)).astype(np.float64) / 2**53
            low, high = self.first[at], self.first[at + 1]
            edge, goal = low.copy(), self.before[at] + chance * (self.before[at + 1] - self.before[at])
            more = np.flatnonzero((self.upto[edge] <= goal) & (edge < high - 1))
            while len(more):  # the likeliest pieces come first
                edge[more] += 1
                more = more[(self.upto[edge[more]] <= goal[more]) & (edge[more] < high[more] - 1)]
            steps.append((who, edge))
            at = self.next[edge]
            who, at = who[at >= 0], at[at >= 0]
        counts = np.zeros(len(words) + 1, np.int64)
        for who, _ in steps:
            counts[who + 1] += 1
        bounds = np.cumsum(counts)
        path = np.zeros(bounds[-1], np.int64)
        for i, (who, edge) in enumerate(steps):
            path[bounds[who] + i] = edge
        return path, bounds

    def other(self, place: int, without: frozenset[int], rng: np.random.Generator) -> list[int]:
        """A path from a byte to its word's end that begins with none of ``without``."""
        path = []
        while place >= 0:
            edges = [e for e in range(self.first[place], self.first[place + 1]) if e not in without]
            weights = np.exp(self.log[edges] - self.log[edges].max())
            path.append(edges[int(np.searchsorted(np.cumsum(weights), rng.random() * weights.sum(), "right").clip(0, len(edges) - 1))])
            place, without = self.next[path[-1]], frozenset()
        return path


def _below(mass: np.ndarray, limit: float, rng: np.random.Generator) -> np.ndarray:
    """Gumbel noise on log-masses, given that it stays below ``limit``."""
    return mass - np.log(np.exp(mass - limit) - np.log(np.maximum(rng.random(len(mass)), _TINY)))


@dataclass
class _Draw:
    """One path through all words of a batch."""

    edges: np.ndarray
    bounds: np.ndarray
    pieces: np.ndarray
    logs: np.ndarray  # running sum of log-probabilities, from 0


@dataclass
class _Path:
    """A drawn path: some edges of its own, then those of a draw from a word on."""

    head: np.ndarray
    words: np.ndarray  # of the edges in head
    draw: _Draw
    word: int

    def opening(self, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """The edges at which another path may branch off with a probability
        that double precision can tell from 0, and their words."""
        begin, end = self.draw.bounds[self.word], self.draw.bounds[stop]
        upto = begin + int(np.searchsorted(-self.draw.logs[begin:end], -self.draw.logs[begin] + _LEAST)) + 1
        rest = self.draw.edges[begin : min(upto, end)]
        words = np.searchsorted(self.draw.bounds, np.arange(begin, begin + len(rest)), "right") - 1
        return np.append(self.head, rest), np.append(self.words, words)


def _search(lattice: Lattice, draws: list[_Draw], start: int, stop: int, rng: np.random.Generator) -> tuple[list[np.ndarray], list[float], float]:
    """The pieces of distinct paths through the words of a text, their
    log-probabilities, and the noisy value of the best path left out (-inf if
    there is none). Each path follows a draw of its own after the word where it
    leaves its parent."""
    none = np.zeros(0, np.int64)
    opened: list[tuple[np.ndarray, np.ndarray]] = []
    pieces: list[np.ndarray] = []
    logs: list[float] = []
    heap: list[tuple] = [(-float(rng.gumbel()), 0, -1, 0, frozenset())]
    ticket = 0
    while heap and len(pieces) < len(draws):
        value, _, parent, step, without = heapq.heappop(heap)
        draw = draws[len(pieces)]
        if parent < 0:
            path = _Path(none, none, draw, start)
        else:
            edges, words = opened[parent]
            turn = lattice.other(int(lattice.place[edges[step]]), without, rng)
            head = np.append(edges[:step], turn)
            path = _Path(head, np.append(words[:step], np.full(len(turn), words[step])), draw, int(words[step]) + 1)
        begin, end = draw.bounds[path.word], draw.bounds[stop]
        pieces.append(np.append(lattice.piece[path.head], draw.pieces[begin:end]))
        logs.append(float(lattice.log[path.head].sum() + draw.logs[end] - draw.logs[begin]))
        edges, words = path.opening(stop)
        opened.append((edges, words))
        log = lattice.log[edges]
        share = np.exp(log[step:])
        if without:
            share[0] += np.exp(lattice.log[list(without)]).sum()
        rest = 1 - share
        some = np.flatnonzero(rest > 1e-12)
        noisy = _below((np.cumsum(log) - log)[step + some] + np.log(rest[some]), -value, rng)
        for i in np.argsort(-noisy)[: len(draws) + 1 - len(pieces)]:
            ticket += 1
            at = step + int(some[i])
            gone = frozenset([int(edges[at])]) | (without if at == step else frozenset())
            heapq.heappush(heap, (-float(noisy[i]), ticket, len(pieces) - 1, at, gone))
    return pieces, logs, -heap[0][0] if heap else -np.inf


def sample_segmentations(docs: DataFrame, model: str, samples: int = 2, seed: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Up to ``samples`` distinct segmentations of each text, likelier ones first drawn.

    Returns ``doc_id``, ``sample`` (from 0), ``ids``, ``log_prob`` and
    ``log_inclusion``, the logarithm of the probability that the segmentation is
    among those drawn, given the best one left out. Draws depend on the id and
    the seed alone. NULL and empty texts have one segmentation, without pieces;
    texts with fewer segmentations than asked for return them all. Repeated rows
    return the same; other columns play no part.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), F.xxhash64(F.lit(seed), doc_id).alias("key"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def sample(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model)
        for table in tables:
            sizes = np.cumsum(table["text"].to_pandas().str.len().to_numpy(np.int64)) // _BATCH
            cuts = np.flatnonzero(np.append(True, sizes[1:] != sizes[:-1])) if table.num_rows else []
            for begin, end in zip(cuts, [*cuts[1:], table.num_rows], strict=True):
                yield _sample_batch(vocab, table.slice(begin, end - begin), samples)

    return rows.mapInArrow(sample, f"doc_id {kind}, sample int, ids array<int>, log_prob double, log_inclusion double")


def _sample_batch(vocab: Vocabulary, table: pa.RecordBatch, samples: int) -> pa.RecordBatch:
    texts = vocab.texts(table["text"].to_pylist())
    keys = table["key"].to_numpy().view(np.uint64)
    cut = np.zeros(len(texts.data), bool)
    cut[1:] = ~vocab.joined[texts.data[:-1], texts.data[1:]] & (texts.data[1:] & 0xC0 != 0x80)
    cut[texts.bounds[:-1][np.diff(texts.bounds) > 0]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(texts.data))[: len(starts)]
    _, first, word = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
    lattice = Lattice(vocab, texts.data, starts[first], ends[first]) if len(first) else None
    bounds = np.searchsorted(starts, texts.bounds)
    counts = np.diff(bounds)
    random = mix(np.repeat(keys, counts) + mix(runs(counts).astype(np.uint64)))
    draws = []
    for i in range(samples if lattice else 0):
        edges, at = lattice.draw(word, mix(random + np.uint64(i)))
        draws.append(_Draw(edges, at, lattice.piece[edges], np.append(0, np.cumsum(lattice.log[edges]))))
    row, number, ids, logs, chances = [], [], [], [], []
    for i in range(len(texts)):
        if counts[i]:
            paths, log, left = _search(lattice, draws, bounds[i], bounds[i + 1], np.random.default_rng(keys[i]))
        else:
            paths, log, left = [np.zeros(0, np.int32)], [0.0], -np.inf
        row += [i] * len(paths)
        number += range(len(paths))
        ids += paths
        logs += log
        chances += [0.0 if left == -np.inf else _log_inclusion(x - left) for x in log]
    offsets = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
    return pa.RecordBatch.from_arrays([table["doc_id"].take(pa.array(row, pa.int64())), pa.array(number, pa.int32()), lists, pa.array(logs, pa.float64()), pa.array(chances, pa.float64())], ["doc_id", "sample", "ids", "log_prob", "log_inclusion"])


def _log_inclusion(gap: float) -> float:
    """log(1 - exp(-exp(gap))), which is gap itself where it is very negative."""
    return gap if gap < -30 else float(np.log(-np.expm1(-np.exp(min(gap, 700.0)))))


def decode_pieces(rows: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """The rows with the text of their piece ids in a column ``text`` added last.

    NULL ids give a NULL text.
    """

    def decode(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = vocabulary(model).model
        for table in tables:
            texts = [x if x is None else processor.decode(x) for x in table[ids].to_pylist()]
            yield pa.RecordBatch.from_arrays([*table.columns, pa.array(texts, pa.string())], [*table.schema.names, "text"])

    kept = rows.drop("text")
    return kept.mapInArrow(decode, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "text string"]))
