"""Packing documents into training sequences of a fixed number of words.

Documents are dealt to groups of bounded size by hash, and each group is packed in one
task by best fit: longest first, each into the fullest sequence that still has room.
Sequences are kept by the room left in them and carry two bitmaps, of the sources and of
the duplicate clusters inside.  The search moves on from the tightest sequence to the next
until it finds one without a copy of the document, at first only among sequences that lack
its source, too.  No two members of a cluster ever share a sequence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import words

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Bytes of text to a group, and the bytes that a document counts for besides its text.
GROUP_BYTES, ROW_BYTES = 24_000_000, 1500
_TYPES = {"sequence_id": pa.string(), "n_words": pa.int64(), "doc_ids": pa.list_(pa.int64()),
          "first_words": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()), "text": pa.string()}
SEQUENCES = "sequence_id string, n_words long, doc_ids array<long>, first_words array<long>, lengths array<long>, text string"


class Sequences:
    """Open sequences by the room left in them."""

    def __init__(self, capacity: int) -> None:
        self.items: list[list[int]] = []
        self.sources: list[int] = []
        self.clusters: list[int] = []
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._rooms = 0  # bit r is set while a sequence has room r
        self._shared = [(0, 0)] * (capacity + 1)  # sources and clusters that all sequences with this room hold
        self._capacity = capacity

    def _tightest(self, size: int, source: int, cluster: int) -> tuple[int, int] | None:
        rooms = self._rooms >> size
        while rooms:
            room = size + (rooms & -rooms).bit_length() - 1
            sources, clusters = self._shared[room]
            for place, s in enumerate(() if sources & source or clusters & cluster else self._by_room[room]):
                if not (self.clusters[s] & cluster or self.sources[s] & source):
                    return room, place
            rooms &= rooms - 1
        return None

    def put(self, item: int, size: int, source: int, cluster: int) -> None:
        """Places an item; ``source`` and ``cluster`` are single bits, or 0 for none."""
        found = self._tightest(size, source, cluster) or (source and self._tightest(size, 0, cluster)) or None
        if found:
            room, place = found
            row = self._by_room[room]
            s = row[place]
            row[place] = row[-1]
            row.pop()
            if not row:
                self._rooms ^= 1 << room
        else:
            room, s = self._capacity, len(self.items)
            self.items.append([])
            self.sources.append(0)
            self.clusters.append(0)
        self.items[s].append(item)
        self.sources[s] |= source
        self.clusters[s] |= cluster
        if room > size:
            sources, clusters = self._shared[room - size] if self._by_room[room - size] else (-1, -1)
            self._shared[room - size] = sources & self.sources[s], clusters & self.clusters[s]
            self._by_room[room - size].append(s)
            self._rooms |= 1 << (room - size)


def pack(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[list[int]]:
    """Positions of the given items, by sequence.  Sizes lie between 1 and ``capacity``."""
    bit = {s: 1 << i for i, s in enumerate(dict.fromkeys(sources))}
    often = Counter(clusters)
    mark = {c: 1 << i for i, c in enumerate(c for c, n in often.items() if n > 1)}
    out = Sequences(capacity)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        out.put(i, sizes[i], bit[sources[i]], mark.get(clusters[i], 0))
    return out.items


def _packed(capacity: int, with_text: bool) -> Callable[[tuple, pa.Table], pa.Table]:
    def packed(key: tuple, docs: pa.Table) -> pa.Table:
        docs = docs.sort_by([(c, "ascending") for c in ("doc_id", "n_words", "cluster")])
        doc_ids, n_words, source, cluster = (docs.column(c).to_pylist() for c in ("doc_id", "n_words", "source", "cluster"))
        pieces = [(i, at, min(capacity, n - at)) for i, n in enumerate(n_words) for at in range(0, n, capacity)]
        # The pieces of one document may not meet its copies, but each may stand anywhere else.
        texts = [t for text, n in zip(docs.column("text"), n_words) for t in _cut(text.as_py(), n, capacity)] if with_text else []
        rows = []
        for number, items in enumerate(pack([p[2] for p in pieces], [source[p[0]] for p in pieces],
                                            [cluster[p[0]] for p in pieces], capacity)):
            chosen = [pieces[i] for i in items]
            text = "\n\n".join(texts[i] for i in items) if with_text else None
            rows.append((f"{key[0].as_py()}-{number}", sum(p[2] for p in chosen), [doc_ids[i] for i, _, _ in chosen],
                         [p[1] for p in chosen], [p[2] for p in chosen], text))
        return pa.table([pa.array(values, kind) for values, kind in zip(zip(*rows), _TYPES.values())], names=list(_TYPES))

    return packed


def _cut(text: str, words: int, capacity: int) -> list[str]:
    """A text of so many words in pieces of ``capacity`` words, with the blanks between them as they are."""
    if words <= capacity:
        return [text.strip(" \t\n\r\x0b\x0c")]
    starts, ends = [], []
    for i, word in enumerate(_WORD.finditer(text)):
        if i % capacity == 0:
            starts.append(word.start())
        if i % capacity == capacity - 1 or i == words - 1:
            ends.append(word.end())
    return [text[start:end] for start, end in zip(starts, ends)]


def pack_documents(docs: DataFrame, capacity: int = 2048, cluster: str | None = None, with_text: bool = False) -> DataFrame:
    """One row per sequence: its documents, the words taken of each and, if asked, the joined texts.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  ``cluster`` names the column that copies
    share; by default it is the text itself.  A document longer than ``capacity`` is cut into
    full sequences and a rest.  Texts without words take no room and appear nowhere; null ids
    and sources are kept as null.
    """
    key = F.col(cluster).cast("string") if cluster else F.sha2(F.coalesce("text", F.lit("")), 256)
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", key.alias("cluster"),
                        F.size(words(F.col("text"))).cast("long").alias("n_words"),
                        *(["text"] if with_text else [])).where("n_words > 0")
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)).first()[0] or 0
    groups = max(1, -(-total // GROUP_BYTES))
    group = F.pmod(F.xxhash64("doc_id", "cluster"), F.lit(groups)).alias("group")
    return sized.select(group, "*").groupBy("group").applyInArrow(_packed(capacity, with_text), SEQUENCES)
