"""Byte-level BPE encoding and decoding by replaying the merges over many texts at once.

Texts are split into words by the tokenizer's pattern.  All distinct words of a block of
texts lie behind one another in one array of tokens, and an index leads from every token
that a pair can merge into to the places of such pairs.  Merges are taken from the index
in rank order; each one touches only the two neighbours of the merged pair.  What a merge
makes possible at a lower rank comes first within its word, so that the result is that of
encoding every word alone.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: How texts are split before any merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text whose distinct words are merged together.
BLOCK_CHARS = 3_000_000
_SHIFT, _NONE = 32, np.iinfo(np.int64).max


def _ascending(places: list[np.ndarray]) -> np.ndarray:
    """All places in order, each once."""
    at = np.sort(np.concatenate(places))
    return at[np.concatenate([[True], at[1:] != at[:-1]])]


@dataclass
class Vocabulary:
    """Token ids, which are also merge ranks, by the tokens' bytes."""

    ranks: dict[bytes, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a local file of lines with a token in base64 and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())})

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of tokens that merge, both ids in one number, ascending, and what they merge into."""
        found = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left << _SHIFT | right] = rank
        pairs = np.array(sorted(found), dtype=np.int64)
        return np.append(pairs, np.iinfo(np.int64).max), np.array([*map(found.get, pairs.tolist()), _NONE], dtype=np.int64)

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, or ``_NONE``; ids of -1 stand for no token."""
        pairs, tokens = self._pairs
        pair = left << _SHIFT | right
        at = np.searchsorted(pairs, pair)
        return np.where(pairs[at] == pair, tokens[at], _NONE)

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    def merge(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words behind one another, and the place at which each word's ids begin.

        ``data`` holds the bytes of all words; ``starts`` says where each begins and, last, where
        all end.  The places have the same form.
        """
        ids = np.append(self._single[data], -1)
        self._replay(ids, starts)
        left = ids[:-1] >= 0
        at = np.concatenate([[0], np.cumsum(left)])[starts]
        return self._whole_words(data.tobytes(), starts, ids[:-1][left].astype(np.uint32), at)

    def _replay(self, ids: np.ndarray, starts: np.ndarray) -> None:
        """Merges in place; a token stands where it begins, and -1 at the places it has swallowed.

        The last place holds -1 and lies beyond the edges of every word, so no pair reaches over one.
        """
        size = len(ids) - 1
        before, after = np.arange(-1, size), np.arange(1, size + 2)
        before[starts[:-1]] = size
        after[starts[1:] - 1] = size
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def expect(places: np.ndarray) -> None:
            """Enters the pairs that begin at the places, those that merge."""
            token = self._merged(ids[places], ids[after[places]])
            order = np.argsort(token, kind="stable")[:np.count_nonzero(token != _NONE)]
            token, places = token[order], places[order]
            edges = np.flatnonzero(np.diff(token, prepend=-1)).tolist()
            for t, first, end in zip(token[edges].tolist(), edges, [*edges[1:], len(token)]):
                if t not in index:
                    index[t] = []
                    heapq.heappush(queue, t)
                index[t].append(places[first:end])

        expect(np.arange(size))
        while queue:
            token = heapq.heappop(queue)
            at = _ascending(index.pop(token))
            at = at[self._merged(ids[at], ids[after[at]]) == token]
            if not len(at):
                continue
            # Of pairs that share a token with the next one, as in a run of one letter, every second merges.
            run = np.flatnonzero(np.concatenate([[True], after[at[:-1]] != at[1:]]))
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            right = after[at]
            left, beyond = before[at], after[right]
            joined = np.concatenate([[False], beyond[:-1] == at[1:]])  # the token before merges just now, too
            lower = np.minimum(self._merged(np.full(len(at), token), ids[beyond]),
                               self._merged(np.where(joined, token, ids[left]), np.full(len(at), token))) < token
            if lower.any():
                # What has become possible at a lower rank comes before the word's further pairs.
                word = np.searchsorted(starts, at, side="right")
                first = np.searchsorted(word, word)
                earlier = np.cumsum(lower) - lower
                now = earlier == earlier[first]
                if not now.all():
                    index[token] = [at[~now]]
                    heapq.heappush(queue, token)
                    at, right, beyond = at[now], right[now], beyond[now]
            ids[at], ids[right] = token, -1
            after[at], before[beyond] = beyond, at
            left = before[at]
            expect(_ascending([at, left[left < size]]))

    @cached_property
    def _single(self) -> np.ndarray:
        """The id of every single byte."""
        return np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)

    def _whole_words(self, data: bytes, starts: np.ndarray, merged: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A word that is a token itself gets its id, even where no merges lead there."""
        length, keep = np.diff(at), np.ones(len(merged), dtype=bool)
        several = np.flatnonzero(length > 1)
        for i, start, end in zip(several.tolist(), starts[several].tolist(), starts[several + 1].tolist()):
            own = self.ranks.get(data[start:end])
            if own is not None:
                merged[at[i]] = own
                keep[at[i] + 1:at[i + 1]] = False
                length[i] = 1
        return merged[keep], np.concatenate([[0], np.cumsum(length)])

    def encode(self, texts: list[str], pattern: regex.Pattern) -> list[np.ndarray]:
        """The ids of every text."""
        found = [pattern.findall(text) for text in texts]
        ends = np.cumsum([len(words) for words in found])
        coded = pa.array(chain.from_iterable(found), pa.large_string()).dictionary_encode()
        del found  # much larger than its coded form
        if not len(coded):
            return [np.empty(0, dtype=np.uint32) for _ in texts]
        words = coded.dictionary
        starts = np.frombuffer(words.buffers()[1], dtype=np.int64)[:len(words) + 1]
        merged, at = self.merge(np.frombuffer(words.buffers()[2], dtype=np.uint8)[:starts[-1]], starts)
        out = []
        for used in np.split(coded.indices.to_numpy(), ends[:-1]):
            length = at[used + 1] - at[used]
            first = np.cumsum(length) - length
            out.append(merged[np.repeat(at[used] - first, length) + np.arange(length.sum())])
        return out


def _blocks(texts: pa.Array, limit: int) -> Iterator[list[str]]:
    held, room = [], limit
    for text in texts:
        held.append(text.as_py() or "")
        room -= len(held[-1])
        if room <= 0:
            yield held
            held, room = [], limit
    yield held


def _replaced(rows: DataFrame, old: str, name: str, convert: Callable[[pa.Array], list[bytes]]) -> DataFrame:
    """``rows`` with the binary column ``name`` in place of ``old``."""
    kept = rows.drop(old, name)
    others = kept.columns

    def replaced(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            made = pa.array(convert(part.column(len(others))), pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns[:len(others)], made], names=[*others, name])

    return rows.select(*others, old).mapInArrow(replaced, T.StructType([*kept.schema.fields, T.StructField(name, T.BinaryType(), False)]))


def encode_texts(rows: DataFrame, vocabulary: Vocabulary, text: str = "text", name: str = "ids", split: str = SPLIT,
                 block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``rows`` with the text's token ids in place of the text.

    Ids are little-endian unsigned 32-bit numbers, the form of token files.  Every text is
    encoded whole; strings that name special tokens are ordinary text.  A null or empty text has
    no ids.  An existing column called ``name`` is replaced.
    """
    def encoded(texts: pa.Array) -> list[bytes]:
        pattern = regex.compile(split)
        return [ids.astype("<u4").tobytes() for block in _blocks(texts, block_chars) for ids in vocabulary.encode(block, pattern)]

    return _replaced(rows, text, name, encoded)


def decode_ids(rows: DataFrame, vocabulary: Vocabulary, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """``rows`` with the bytes that the token ids stand for in place of the ids; null ids give none.

    The bytes of a whole text are valid UTF-8; those of a cut sequence may not be.  An existing
    column called ``name`` is replaced.
    """
    def decoded(column: pa.Array) -> list[bytes]:
        token = vocabulary.tokens.__getitem__
        return [b"".join(map(token, np.frombuffer(x.as_py() or b"", dtype="<u4").tolist())) for x in column]

    return _replaced(rows, ids, name, decoded)
