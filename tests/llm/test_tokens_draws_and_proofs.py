"""Encoding, resampling and the manifest against plain versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import regex
import tiktoken

from ledgerline.llm import byte_pairs, jobs, merkle, resampling

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = [None, "", " \n\t ", "x", "a" * 5000, "the" * 900, "Same TEXT " * 30, "Same TEXT " * 30, "<|endoftext|> 12½ 中文 Ünï çödé\x1c"]
    texts += ["".join(rng.choice("athe iou\n'sdRW19éñ中.,\U0001F600") for _ in range(rng.randint(0, 400))) for _ in range(120)]
    langs = [None, "en", "en", "en", "de", "é", "~"]
    return [(i, t, "solo" if i == 7 else langs[i % 7], None if i % 5 == 0 else "s", len(t) if t else None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    """The rows and a small benchmark as tables; a column that clashes with the operators' names comes on top."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(3)
    rng.shuffle(rows)
    spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as ids", "'y' as digest").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, "the tea at THE house 19"), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_texts_are_encoded_as_by_the_tokenizer_library(spark, folder, rows, vocabulary):
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})
    found = {r["doc_id"]: r for r in jobs.encode_documents(spark, folder).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        ids = plain.encode_ordinary(text or "")
        assert (found[i]["n_tokens"], found[i]["ids_sha256"], found[i]["decoded_sha256"]) == (
            len(ids), hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())


def test_blocks_do_not_change_the_encoding(rows, vocabulary):
    pattern, texts = regex.compile(byte_pairs.SPLIT), [t or "" for _, t, *_ in rows]
    together = vocabulary.encode(texts, pattern)
    assert all((vocabulary.encode([t], pattern)[0] == ids).all() for t, ids in zip(texts, together))


def test_lower_ranks_come_first_within_a_word():
    # A made-up vocabulary in which "abc" ranks before "ab", so that it is complete before the next "ab" merges.
    tokens = [bytes([b]) for b in range(256)] + [b"abc", b"ba", b"ab", b"cab", b"bcb", b"aa", b"aaa"]
    ranks = {t: i for i, t in enumerate(tokens)}
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    texts = ["".join(rng.choice("abc") for _ in range(rng.randint(1, 40))) for _ in range(2000)]
    found = byte_pairs.Vocabulary(ranks).encode(texts, regex.compile(byte_pairs.SPLIT))
    assert [f.tolist() for f in found] == [plain.encode_ordinary(t) for t in texts]


def _runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def test_weights_scores_and_draw_match_a_plain_count(spark, folder, rows, monkeypatch):
    monkeypatch.setattr(resampling, "BATCH_BYTES", 3000)
    found = {r["doc_id"]: r for r in jobs.resample_documents(spark, folder).collect()}
    features = {i: _runs(text) for i, text, *_ in rows}

    def bucket(run):
        return crc32(run.encode()) % 10000
    s = Counter(bucket(run) for _, runs in features.values() for run in runs)
    t = Counter(map(bucket, _runs("the tea at THE house 19")[1]))
    ratio = (sum(s.values()) + 10000) / (sum(t.values()) + 10000)
    scores = {}
    for i, (_, runs) in features.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * ratio / (s[b] + 1))) for b in map(bucket, runs))
        share = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        scores[i] = weight + math.floor(-1000 * math.log(-math.log(share)))
        assert (found[i]["n_features"], found[i]["weight"], found[i]["score"]) == (len(runs), weight, scores[i])
    long = sorted((i for i, (words, _) in features.items() if len(words) >= 20), key=lambda i: (-scores[i], i))
    drawn = long[:5 * len(long) // 100]
    assert drawn and {i: r["rank"] for i, r in found.items() if r["rank"]} == {i: at + 1 for at, i in enumerate(drawn)}


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    i, text, lang, source, n = row
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text)])


def _tree(nodes):
    """The top of a list of digests, and for each of them the siblings on its way up as (left, right)."""
    members, steps = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        for at, mine in enumerate(members):
            first = at - at % 8
            for i in mine:
                steps[i].append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 8])))
        members = [sum(members[at:at + 8], []) for at in range(0, len(nodes), 8)]
        nodes = [_hash(*nodes[at:at + 8]) for at in range(0, len(nodes), 8)]
    return nodes[0], steps


def _manifest(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = [_tree([_leaf(r) for r in sorted(rows) if r[2] == lang]) for lang in langs]
    root, upper = _tree([top for top, _ in trees])
    return root, {r[0]: (top, below + above) for lang, (top, steps), above in zip(langs, trees, upper)
                  for r, below in zip(sorted(r for r in rows if r[2] == lang), steps)}


def test_manifest_matches_a_plain_tree_and_shows_changes(spark, folder, rows):
    root, proofs = _manifest(rows)
    found = jobs.prove_documents(spark, folder).collect()
    assert len(found) == len(rows)
    by_id = {r[0]: r for r in rows}
    for r in found:
        row = by_id[r["doc_id"]]
        subroot, steps = proofs[row[0]]
        assert (r["leaf"], r["subroot"], r["root"]) == (_leaf(row), subroot, root)
        assert r["proof_sha256"] == _hash(*[left + right for left, right in steps])
        text = row[1]
        if text and crc32(str(row[0]).encode()) % 3 == 0:
            text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        digest = _leaf((row[0], text, *row[2:]))
        for left, right in steps:
            digest = _hash(left, digest, right)
        assert (r["folded_root"], r["verified"]) == (digest, text == row[1])
    assert 0 < sum(not r["verified"] for r in found) < len(found) / 2


@pytest.mark.parametrize("n", [1, 8, 9, 600])
def test_a_single_partition_of_any_size_has_its_top_as_root(spark, n):
    rows = [(i, f"text {i}", "en", None, i) for i in range(n)]
    root, proofs = _manifest(rows)
    found = merkle.build_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["root"], r["subroot"], [(s["left"].hex(), s["right"].hex()) for s in r["steps"]]) for r in found} == {
        i: (root, root, steps) for i, (_, steps) in proofs.items()}


def test_repeated_and_missing_ids_keep_their_rows(spark):
    rows = [(None, "a", "en", "s", 1), (None, "a", "en", "s", 1), (5, "b", "en", "s", 1), (5, "c", "en", "s", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest = merkle.build_manifest(docs)
    assert manifest.count() == 4 and manifest.where(merkle.fold(manifest.leaf, manifest.steps) != manifest.root).isEmpty()
    assert resampling.resample(docs, docs).count() == 4


def test_empty_tables(spark, vocabulary):
    none = spark.createDataFrame([], SCHEMA)
    assert merkle.build_manifest(none).count() == 0
    assert resampling.resample(none, none).count() == 0
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(none, vocabulary), vocabulary).count() == 0
