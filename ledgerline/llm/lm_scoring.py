"""Probability of whole texts under a hidden Markov language model.

Words fall into a fixed number of classes: each of the most frequent words has its own, the
others go by their last letters.  Latent states emit classes, and a class emits its words by
their counts in the training texts.  Baum-Welch counts are gathered in every partition and
added up, round after round over all training texts until the likelihood settles; scaled forward recursion then gives the exact likelihood of each text.

The vocabulary grows with the corpus, so no task ever holds it all.  Each text is hashed once,
in blocks that list their own distinct words and hold texts as places in that list.  The blocks'
lists are joined with the word counts, and what the model needs of a text - its classes - is
stored for the rounds of training and the final score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerline.llm.hidden_markov import Counts, Model, batches, expected_counts, log10_likelihoods, random_model
from ledgerline.llm.ranking import hashed_share
from ledgerline.llm.shingles import mixed, word_bounds, word_hashes
from ledgerline.session import stored

STATES, FREQUENT, ENDINGS = 8, 2048, 2048
CLASSES = FREQUENT + ENDINGS + 1
_END_CLASS = CLASSES - 1
#: Tokens of the texts that give the states their first shape; all texts then train them further.
START_TOKENS = 2_000_000
#: Stands for the end of a text among the word hashes.
END = np.int64(-1)
_CLASSED = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                      ("base_score", pa.float64()), ("inside", pa.float64()), ("classes", pa.binary())])


def _words(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's words and of their last three bytes; the end of the text comes last."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    start, end = word_bounds(data)
    small = np.where((data >= 0x41) & (data <= 0x5A), data + 32, data).astype(np.uint64)
    ending = np.zeros(len(start), dtype=np.uint64)
    for back in (1, 2, 3):
        ending = ending * np.uint64(257) + np.where(end - back >= start, small[np.maximum(end - back, 0)] + np.uint64(1), np.uint64(0)) \
            if len(start) else ending
    group = FREQUENT + (mixed(ending) % np.uint64(ENDINGS)).astype(np.int32)
    return np.append(word_hashes(data).view(np.int64), END), np.append(group, _END_CLASS).astype(np.int32)


def _planes(places: np.ndarray) -> bytes:
    """Whole numbers byte by byte: first all lowest bytes.  The higher ones are mostly 0 and compress well."""
    return places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _places(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _code(block_tokens: int):
    """Texts as places in their block's list of words, and one further row for the list.

    The list names each word's hash, its class by ending and its count in the training texts.
    Common words come first.
    """
    def block(number: int, held: list) -> pa.RecordBatch:
        ids, outside, words, groups = zip(*held)
        word, first, which = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
        length = [len(w) for w in words]
        order = np.argsort(-np.bincount(which), kind="stable")
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        training = np.bincount(which[np.repeat(~np.array(outside, dtype=bool), length)], minlength=len(word))
        texts = [_planes(p) for p in np.split(place[which], np.cumsum(length)[:-1])]
        none = [None] * len(texts)
        return pa.RecordBatch.from_arrays(
            [pa.array([number] * (len(texts) + 1), pa.int64()), pa.array([*ids, None], pa.int64()), pa.array([*outside, None], pa.bool_()),
             pa.array([*texts, None], pa.binary()), pa.array([*none, word[order]], pa.list_(pa.int64())),
             pa.array([*none, np.concatenate(groups)[first][order]], pa.list_(pa.int32())), pa.array([*none, training[order]], pa.list_(pa.int64()))],
            names=["block", "doc_id", "held_out", "places", "word", "class", "n"])

    def code(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, room = TaskContext.get().partitionId() << 32, [], block_tokens
        for part in parts:
            for i, text, outside in zip(*(part.column(c) for c in ("doc_id", "text", "held_out"))):
                held.append((i.as_py(), outside.as_py(), *_words(text.as_py())))
                room -= len(held[-1][2])
                if room <= 0:
                    yield block(number, held)
                    number, held, room = number + 1, [], block_tokens
        if held:
            yield block(number, held)
    return code


@dataclass
class Vocabulary:
    """The frequent words, sorted, and for every class its words' total count and their number."""

    frequent: np.ndarray
    total: np.ndarray
    types: np.ndarray

    def classes(self, word: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Classes of words given by hash and class by ending."""
        if not len(self.frequent):
            return group
        at = np.minimum(np.searchsorted(self.frequent, word), len(self.frequent) - 1)
        return np.where(self.frequent[at] == word, at, group)

    def within_class(self, group: np.ndarray, count: np.ndarray) -> np.ndarray:
        """A word's probability in its class, which leaves room for one unseen word."""
        return np.where((group < FREQUENT) | (group == _END_CLASS), 1.0,
                        (count + 1) / (self.total[group] + self.types[group] + 1))


def build_vocabulary(counts: DataFrame, tokens: int) -> Vocabulary:
    """Class totals from stored word counts; what reaches the driver is bounded by the number of classes.

    A frequent word makes up at least one in 20 * ``FREQUENT`` tokens, which not many words can.
    """
    often = (F.col("word") != int(END)) & (F.col("n") * (20 * FREQUENT) >= tokens)
    top = counts.where(often).orderBy(F.desc("n"), "word").limit(FREQUENT).select("word", "n", "class").collect()
    total, types = np.zeros(CLASSES), np.zeros(CLASSES)
    for group, n, v in counts.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        total[group], types[group] = n, v
    for _, n, group in top:
        total[group] -= n
        types[group] -= 1
    return Vocabulary(np.array(sorted(w for w, _, _ in top), dtype=np.int64), total, types)


def _classify(vocabulary: Vocabulary, tokens: int, types: int):
    """A block's texts as classes, two bytes each, with all that depends on word counts alone."""
    def classify(texts: pa.Table, counts: pa.Table) -> pa.Table:
        listed = texts.filter(pc.is_null(texts.column("places")))
        texts = texts.filter(pc.is_valid(texts.column("places")))
        word, group = (listed.column(c).combine_chunks().flatten().to_numpy() for c in ("word", "class"))
        count = np.zeros(len(word), dtype=np.int64)
        count[counts.column("place").to_numpy()] = counts.column("total").to_numpy()
        group = vocabulary.classes(word, group)
        base, inside = np.log10((count + 1) / (tokens + types + 1)), np.log10(vocabulary.within_class(group, count))
        rows = [(len(p), int((count[p] > 0).sum()), base[p].sum(), inside[p].sum(), group[p].astype("<u2").tobytes())
                for p in (_places(x.as_py()) for x in texts.column("places"))]
        columns = zip(*rows) if rows else [[]] * 5
        return pa.table([texts.column("doc_id"), texts.column("held_out"), *map(pa.array, columns)], schema=_CLASSED)
    return classify


def classify_texts(docs: DataFrame, block_tokens: int = 4_000_000) -> tuple[DataFrame, int]:
    """Every text's classes, counts and ``base_score``, stored, and the number of training tokens.

    ``inside`` is the log10 probability of the text's words given their classes.
    """
    coded = stored(docs.select(F.col("doc_id").cast("long"), "text", "held_out").mapInArrow(
        _code(block_tokens), "block long, doc_id long, held_out boolean, places binary, word array<long>, class array<int>, n array<long>"), "coded")
    lists = coded.where("places is null")
    listed = lists.select("block", F.posexplode(F.arrays_zip("word", "class", "n")).alias("place", "of")).select("block", "place", "of.*")
    counts = listed.where("n > 0").groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n")).checkpoint()
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = build_vocabulary(counts, tokens)
    blocks = max(1, lists.count())
    known = (listed.select("block", "place", "word").join(counts.select("word", F.col("n").alias("total")), "word")
             .select(F.col("block").alias("in_block"), "place", "total"))
    classed = (coded.drop("n").repartition(blocks, "block").groupBy("block").cogroup(known.groupBy("in_block"))
               .applyInArrow(_classify(vocabulary, tokens, types), from_arrow_schema(_CLASSED)))
    return stored(classed, "classed"), tokens


def _expect(model: Model):
    """Baum-Welch counts of one partition as (place, value) rows; the log likelihood comes last."""
    def expect(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(STATES + STATES * STATES + CLASSES * STATES + 1)
        for part in parts:
            sequences = [np.frombuffer(c.as_py(), dtype="<u2") for c in part.column("classes")]
            for batch in batches(sequences):
                c = expected_counts(model, [sequences[i] for i in batch])
                total += np.concatenate([c.start, c.move.ravel(), c.emit.ravel(), [c.likelihood]])
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], names=["place", "value"])
    return expect


def train(sequences: DataFrame, tokens: int, settled: float = 1e-4, start: Model | None = None) -> Model:
    """Baum-Welch over the ``classes`` of all training texts, which have ``tokens`` tokens.

    Rounds go on until one raises the log likelihood by less than ``settled`` a token.
    """
    model, before = start or random_model(STATES, CLASSES), -np.inf
    while True:
        total = np.zeros(STATES + STATES * STATES + CLASSES * STATES + 1)
        gathered = sequences.mapInArrow(_expect(model), "place long, value double")
        for place, value in gathered.groupBy("place").agg(F.sum("value")).collect():
            total[place] = value
        start, move, emit, (likelihood,) = np.split(total, [STATES, STATES + STATES * STATES, len(total) - 1])
        model = Counts(start, move.reshape(STATES, STATES), emit.reshape(CLASSES, STATES), likelihood).model()
        if likelihood - before <= settled * tokens:
            return model
        before = likelihood


def starting_model(sequences: DataFrame, tokens: int, wanted: int = START_TOKENS) -> Model:
    """A model trained on about ``wanted`` tokens of whole texts chosen by hash.

    From there, training on all texts settles in fewer rounds than from random states.
    """
    chosen = sequences.where(hashed_share(F.xxhash64("classes"), wanted // 2, tokens)).repartition(8).checkpoint()
    size = chosen.agg(F.coalesce(F.sum(F.octet_length("classes")), F.lit(0))).first()[0] // 2
    return train(chosen, size)


def _score(model: Model, tokens: int):
    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sequences = [np.frombuffer(c.as_py(), dtype="<u2") for c in part.column("classes")]
            states = np.zeros(len(sequences))
            for batch in batches(sequences):
                states[batch] = log10_likelihoods(model, [sequences[i] for i in batch])
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("doc_id", "held_out", "n_tokens", "n_known")), pa.array([tokens] * len(states), pa.int64()),
                 part.column("base_score"), pa.array(states + part.column("inside").to_numpy())],
                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return score


def score_texts(docs: DataFrame, block_tokens: int = 4_000_000) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``, boolean ``held_out``): token counts and log10 probabilities.

    The model learns from rows that aren't held out.  ``base_score`` is the text's probability
    under add-one smoothed word counts, ``score`` that under the model.  A null text is an empty
    one, which still has its end as a token.  Without training rows every word is unseen.
    """
    classed, tokens = classify_texts(docs, block_tokens)
    training = classed.where("not held_out").select("classes")
    model = train(training, tokens, start=starting_model(training, tokens))
    return classed.mapInArrow(_score(model, tokens), "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                                     "train_tokens long, base_score double, score double")
