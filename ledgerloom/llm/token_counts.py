"""Count tokens with a finite-state transducer compiled from a BPE vocabulary.

The tokenizer first splits a text into pieces by a regular expression, then merges
bytes within each piece. Both steps are one deterministic transducer over bytes here.
Within a piece, the last token of every prefix's encoding is unique: it is the token
that ends there and forms a valid pair with the last token before it. So the state
after a byte needs only the last tokens at the recent positions where a longer token
may still begin, and each transition carries the change in the number of tokens.

States are compiled when a text first reaches them, up to ``MOST_STATES``; then the
tables start anew. Texts are cut into chunks that are run side by side, one byte of
each at a step. Where the transducer forgets its past (a space after a letter), a
chunk's map of entry to exit states is constant, so each chunk is run from its first
such place to the next chunk's. The counts of those parts add up to the text's.

Special strings count as one token and end the pieces around them. NULL and empty
texts have none. Invalid input cannot occur: Spark's strings are UTF-8.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ledgerloom.llm import textscan as ts
from ledgerloom.llm import tokens

MOST_STATES = 200_000
CHUNK_BYTES = 256
LETTERS = ts.byte_set((0x41, 0x5A), (0x61, 0x7A))
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

#: The merging part of a state: for each recent position where a token may still begin,
#: the bytes since then, the last token before it, and its count relative to now.
Merging = tuple[tuple[bytes, bytes | None, int], ...]
PIECE_START: Merging = ((b"", None, 0),)


@lru_cache(maxsize=100_000)
def character_class(character: str) -> str:
    """Letter, number, white space or other, as the split pattern sees it."""
    return next(k for k, p in (("L", r"\p{L}"), ("N", r"\p{N}"), ("S", r"\s"), ("O", r"(?s).")) if regex.match(p, character))


class Transducer:
    """States, their transitions by byte, and the tokens that each transition adds."""

    def __init__(self, vocabulary: str):
        self.ranks, special = tokens.vocabulary(vocabulary)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.longer: dict[bytes, list[bytes]] = {}
        for token in self.ranks:
            for i in range(1, len(token) + 1):
                self.longer.setdefault(token[:i], []).append(token)
        self.halves = tokens.halves(vocabulary)
        self.whole = {t for t in self.ranks if self.encode(t) == [t]}
        self.clear()

    def clear(self) -> None:
        self.hopeful: dict[tuple[bytes | None, bytes], bool] = {}
        self.next = np.zeros(MOST_STATES * 256, np.int32)  # one more than the state's number; 0: not compiled
        self.added = np.zeros(MOST_STATES * 256, np.int16)
        self.ending = np.zeros(MOST_STATES, np.int16)
        self.states: list[tuple] = []
        self.numbers: dict[tuple, int] = {}
        self.number(("", "", PIECE_START, b""))

    def number(self, state: tuple) -> int:
        """The number of a state: (class of its piece, characters held back, merging part, partial character)."""
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.ending[len(self.states)] = self.finish(state)
            self.states.append(state)
        return self.numbers[state]

    def encode(self, piece: bytes) -> list[bytes]:
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, before: bytes | None, token: bytes) -> bool:
        """Whether ``token`` can follow ``before`` in an encoding.

        Their merges are undone, latest first. At each stage the two tokens at the
        border must not have a merge that comes before the one just undone; of equal
        merges the left one goes first.
        """
        if token not in self.whole:
            return False
        if before is None:
            return True
        ranks, limit = self.ranks, 1 << 60
        while True:
            if ranks.get(before + token, limit) < limit and self.halves.get(before + token) == (before, token):
                return False
            left, right = (ranks[x] if len(x) > 1 else -1 for x in (before, token))
            if left < 0 and right < 0:
                return True
            if left > right:
                limit, before = left, self.halves[before][1]
            else:
                limit, token = right + 1, self.halves[token][0]

    def may_grow(self, before: bytes | None, since: bytes) -> bool:
        """Whether a longer token that begins with ``since`` can still follow ``before``."""
        key = (before, since)
        if key not in self.hopeful:
            self.hopeful[key] = any(t != since and self.fits(before, t) for t in self.longer[since])
        return self.hopeful[key]

    def merge(self, merging: Merging, data: bytes) -> tuple[Merging, int]:
        """The merging part after more bytes of a piece, and the tokens added."""
        total = 0
        for i in range(len(data)):
            open_ones = [(since + data[i : i + 1], before, count) for since, before, count in merging]
            open_ones = [x for x in open_ones if x[0] in self.longer]
            token, count = next((s, c) for s, before, c in open_ones if s in self.ranks and self.fits(before, s))
            merging = (*((s, before, c - count - 1) for s, before, c in open_ones if self.may_grow(before, s)), (b"", token, 0))
            total += count + 1
        return merging, total

    def pieces(self, merging: Merging, *parts: str) -> tuple[Merging, int]:
        """Add the first part to the current piece and make each other part a new one."""
        merging, total = self.merge(merging, parts[0].encode())
        for part in parts[1:]:
            merging, more = self.merge(PIECE_START, part.encode())
            total += more
        return merging, total

    def finish(self, state: tuple) -> int:
        """Tokens added when the text ends in this state."""
        kind, held, merging, _ = state
        if kind == "S":
            return self.pieces(merging, held)[1]
        return self.pieces(PIECE_START, *held)[1] if held else 0

    def step(self, kind: str, held: str, merging: Merging, character: str) -> tuple[str, str, Merging, int]:
        """The state after one more character, and the tokens added."""
        own = character_class(character)
        total = 0
        if held and kind == "'":  # a quote that began a piece, perhaps with a letter
            rest = held[1:] + character
            if rest in CONTRACTIONS:
                return "", "", PIECE_START, self.pieces(PIECE_START, held + character)[1]
            if len(held) == 1 and any(c.startswith(rest) for c in CONTRACTIONS):
                return "'", held + character, PIECE_START, 0
            merging, total = self.pieces(PIECE_START, *held)
            kind, held = ("L" if len(held) > 1 else "O"), ""
        if kind == "S":
            if own == "S":  # only the last white space of a run may belong to what follows
                merging, more = self.pieces(merging, held)
                return "S", character, merging, total + more
            if held == " ":
                merging, more = self.pieces(PIECE_START, held + character)
                return own, "", merging, total + more
            total += self.pieces(PIECE_START, held)[1]
            kind = ""
        if own == "S":
            return "S", character, PIECE_START, total
        if own == kind:
            merging, more = self.pieces(merging, character)
            return own, "", merging, total + more
        if character == "'":
            return "'", character, PIECE_START, total
        merging, more = self.pieces(PIECE_START, character)
        return own, "", merging, total + more

    def compile(self, state: int, byte: int) -> None:
        """Add the transition of a state for a byte."""
        kind, held, merging, partial = self.states[state]
        partial += bytes([byte])
        size = 1 if partial[0] < 0xC0 else 2 if partial[0] < 0xE0 else 3 if partial[0] < 0xF0 else 4
        total = 0
        if len(partial) == size:
            kind, held, merging, total = self.step(kind, held, merging, partial.decode())
            partial = b""
        self.next[state * 256 + byte] = self.number((kind, held, merging, partial)) + 1
        self.added[state * 256 + byte] = total

    def run(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each chunk, all run side by side."""
        order = np.argsort(starts - ends, kind="stable")
        at, lengths = starts[order], (ends - starts)[order]
        state, total = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        active = len(at)
        for place in range(int(lengths[0]) if len(at) else 0):
            active = int(np.searchsorted(-lengths, -place, "left"))
            keys = state[:active] * 256 + data[at[:active] + place]
            following = self.next[keys]
            if following.min() == 0:
                missing = np.unique(keys[following == 0])
                if len(self.states) + len(missing) > MOST_STATES:
                    used, state = np.unique(state, return_inverse=True)
                    kept = [self.states[s] for s in used]
                    self.clear()
                    state = np.array([self.number(s) for s in kept])[state]
                    keys = state[:active] * 256 + data[at[:active] + place]
                    missing = np.unique(keys)
                for key in missing.tolist():
                    self.compile(*divmod(key, 256))
                following = self.next[keys]
            state[:active] = following - 1
            total[:active] += self.added[keys]
        out = np.empty_like(total)
        out[order] = total + self.ending[state]
        return out


@lru_cache(maxsize=1)
def transducer(vocabulary: str) -> Transducer:
    """The transducer of a vocabulary, kept for the life of the worker."""
    return Transducer(vocabulary)


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The start of every text, and about every CHUNK_BYTES a space after a letter."""
    forgets = np.flatnonzero(LETTERS[data[:-1]] & (data[1:] == 0x20)) + 1
    wanted = np.searchsorted(forgets, np.arange(0, len(data), CHUNK_BYTES))
    return np.union1d(offsets[:-1][np.diff(offsets) > 0], forgets[np.unique(wanted[wanted < len(forgets)])])


def count_texts(texts: pa.Array, machine: Transducer) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and tokens of each text."""
    sizes = np.diff(ts.utf8_bytes(texts)[1])
    owners = np.arange(len(texts))
    extra = np.zeros(len(texts), np.int64)
    if machine.special and pa.compute.any(pa.compute.match_substring_regex(texts, machine.special.pattern)).as_py():
        split = [machine.special.split(t or "") for t in texts.to_pylist()]
        owners = np.repeat(owners, [len(parts) for parts in split])
        extra = np.array([len(parts) - 1 for parts in split])
        texts = pa.array([part for parts in split for part in parts], pa.string())
    data, offsets = ts.utf8_bytes(texts)
    starts = chunk_starts(data, offsets)
    counts = machine.run(data, starts, np.r_[starts[1:], len(data)].astype(np.int64))
    # Prefix sums over the chunks give every text's tokens at once.
    before = np.r_[0, np.cumsum(counts)][np.searchsorted(starts, offsets)]
    return sizes, np.bincount(owners, np.diff(before), minlength=len(sizes)).astype(np.int64) + extra


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every text; ``vocabulary`` is the path of a byte-level BPE file."""
    sent = docs.sparkSession.sparkContext.broadcast(tokens.read_vocabulary(vocabulary))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes, counts = count_texts(batch.column(1), transducer(sent.value))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(counts)], names=["doc_id", "n_bytes", "n_tokens"])

    return ts.map_batches(docs, ["doc_id", "text"], scan, f"doc_id {kind}, n_bytes long, n_tokens long")
