"""Operators on documents against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import product

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import hidden_markov, jobs, lm_scoring, mixing, near_dedup, packing, quality_rules, secret_scan, sharding
from ledgerline.session import shared_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(n, seed=1):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeinorst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    return [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(20, 120))) for _ in range(n)]


def _odd(texts):
    """Texts with null, empty, blank, very long and repeated ones; null and hot sources."""
    rows = [None, "", " \n\t ", "one", "word " * 5000, texts[0], texts[0], texts[0], "Ünï çödé " * 9, *texts]
    return [(i, t, None if i % 11 == 0 else "hot" if i % 3 else f"s{i % 5}") for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def corpus(spark, docs):
    shared_dir(spark)
    texts = _texts(60)
    near = [" ".join([*t.split()[:-2], "changed", "ending"]) for t in texts[10:30]]
    rows = _odd(texts + near)
    return rows, docs(rows).checkpoint()


def test_rule_measures_match_a_plain_count(corpus):
    rows, table = corpus
    judged = {r["doc_id"]: r for r in quality_rules.judge_documents(quality_rules.measure_rules(table).checkpoint()).collect()}
    assert len(judged) == len(rows)
    for i, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        seen, inside = {}, set()
        for at in range(len(words) - 7):
            seen.setdefault(tuple(words[at:at + 8]), []).append(at)
        for places in seen.values():
            if len(places) > 1:
                inside.update(p + k for p in places for k in range(8))
        lines = [x for x in text.split("\n") if WORD.search(x)]
        r = judged[i]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == \
            (len(words), sum(map(len, words)), len(inside), len(lines) - len(set(lines)))
        assert not (r["kept"] and r["base_failed"])


def test_small_hosts_are_judged_by_all_and_large_ones_by_themselves(spark):
    # Ten large hosts with 0 or 20 % of faulty documents, and 200 hosts with one document, every tenth of them faulty.
    rows = [(f"large{h}", i % 5 == 0 and h % 2 == 0) for h in range(10) for i in range(200)]
    rows += [(f"small{h}", h % 10 == 0) for h in range(200)]
    fault = next(iter(quality_rules.FAULTS))
    measured = spark.createDataFrame(rows, "source string, fault boolean").select(
        "source", *[F.col("fault").alias(f"fault_{f}") for f in quality_rules.FAULTS])
    rate = {r["source"]: r[f"rate_{fault}"] for r in quality_rules.host_records(measured).collect()}
    assert rate["small0"] < 0.2 and abs(rate["small1"] - 0.1) < 0.05
    assert rate["large0"] >= 0.1 >= rate["large1"]


def _components(rows, percent=75):
    sets = {}
    for i, text, _ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_near_duplicates_match_all_pairs(corpus):
    rows, table = corpus
    found = near_dedup.near_duplicates(table).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _components(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_no_task_confirms_a_whole_group_of_copies(spark, monkeypatch):
    def sizes(percent):
        return lambda pairs, texts: pa.table({"a": [pairs.num_rows], "b": [texts.num_rows]})

    monkeypatch.setattr(near_dedup, "_confirm", sizes)
    # One document is the nearest of 9,000 others; 50 more are long and share another one.
    pairs = spark.range(2, 9052).selectExpr("if(id < 9002, 0L, 1L) as a", "id as b", "if(id < 9002, 10L, 400000L) as n_b")
    texts = spark.range(9052).selectExpr("id", "'text' as text")
    met = near_dedup._confirmed(pairs, texts, 75).collect()
    assert sum(r["a"] for r in met) == 9050 and max(r["a"] for r in met) < 3000
    assert sum(r["b"] for r in met) <= 9050 + 2 * len(met)


def test_shards_have_equal_sizes_and_mixtures(corpus):
    rows, table = corpus
    dealt = sharding.interleaved_shards(table.withColumnRenamed("n_chars", "slot"), 4).collect()
    for shard in range(4):
        mine = [r for r in dealt if r["shard"] == shard]
        assert sorted(r["slot"] for r in mine) == list(range(len(mine)))
        assert abs(len(mine) - len(rows) / 4) < 1
        hot = sum(r["source"] == "hot" for r in mine)
        assert abs(hot - sum(s == "hot" for _, _, s in rows) / 4) <= 2


def test_mixture_meets_every_target_and_reruns_agree(corpus):
    _, table = corpus
    sized = table.selectExpr("doc_id", "source", "n_chars as size")
    mixed = mixing.mix_sources(sized).collect()
    assert {tuple(r) for r in mixed} == {tuple(r) for r in mixing.mix_sources(sized.repartition(5)).collect()}
    total = sum(r["size"] for r in mixed)
    targets = {r["source"]: r["target"] for r in mixed}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        assert sum(r["taken"] for r in mixed if r["source"] == source) == pytest.approx(target, abs=0.5)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in mixed)


def test_sequences_hold_every_word_once_and_no_copies_together(corpus):
    rows, table = corpus
    packed = packing.pack_documents(table, capacity=200, with_text=True).collect()
    text = {i: t or "" for i, t, _ in rows}
    words = {i: WORD.findall(t) for i, t in text.items()}
    taken = {i: [] for i in words}
    for r in packed:
        assert r["n_words"] <= 200 and len(WORD.findall(r["text"])) == r["n_words"]
        assert len({text[i] for i in r["doc_ids"]}) == len(r["doc_ids"])
        for i, first, n in zip(r["doc_ids"], r["first_words"], r["lengths"]):
            taken[i] += range(first, first + n)
    assert all(sorted(taken[i]) == list(range(len(w))) for i, w in words.items())


def test_training_sequences_come_with_their_texts(spark, docs, tmp_path):
    texts = _texts(20)
    docs([(i, t, "s") for i, t in enumerate(texts)]).write.parquet(f"{tmp_path}/documents.parquet")
    packed = jobs.pack_training_sequences(spark, str(tmp_path)).collect()
    assert sorted(t for r in packed for t in r["text"].split("\n\n")) == sorted(texts)


def test_long_tokens_are_candidates_whatever_their_digits():
    # Keys made up for the test.
    tokens = ["kQzWvTbNcXrLpMdFgHjKsYtR", "kQzWvTb4cXrLpMdFg7jKsYtR", "90817263544536271809"]
    assert [t for _, t in secret_scan.candidates(" ".join(tokens), [])] == tokens


def test_secrets_are_found_and_redacted(spark, docs):
    # Credentials made up for the test.
    rng = random.Random(5)

    def key(alphabet, n):
        return "".join(rng.choice(alphabet) for _ in range(n))

    rows = [(i, f"log in with Token = \"{key('0123456789abcdef', 40)}\" today", "s") for i in range(60)]
    rows += [(100, f"the old one was {key('0123456789ABCDEF', 12)}{key('0123456789abcdef', 23)} here", "s"),
             (101, f"id AKIA{key('ABCDEFGH23456789', 16)} password: abc", "s"), (102, None, "s"), (103, "plain words only", "s"),
             (104, f"the new one is {key('0123456789ABCDEF', 35)} here", "s")]
    found = secret_scan.find_secrets(secret_scan.scan_texts(docs(rows)).checkpoint())
    clean = {r["doc_id"]: r for r in found.withColumn("clean", secret_scan.redact("text", "secrets")).collect()}
    assert [s.split(":")[0] for s in clean[0]["secrets"]] == ["assign", "hex"]
    assert clean[0]["clean"] == 'log in with <assign>" today'
    assert [s.split(":")[0] for s in clean[100]["secrets"]] == ["hex"]
    assert clean[104]["clean"] == "the new one is <format> here"
    assert clean[101]["clean"] == "id <access> password: abc"
    assert clean[102]["clean"] is None and clean[103]["clean"] == "plain words only"


def test_documents_are_cleaned_in_one_pass(spark, docs, capsys):
    # Credentials made up for the test.
    rng = random.Random(7)
    rows = [(i, f"{t} token = {rng.getrandbits(160):040x} {t}", "s") for i, t in enumerate(_texts(40))] + [(90, None, "s"), (91, "", None)]
    scanned = secret_scan.scan_texts(docs(rows)).checkpoint()
    expected = secret_scan.find_secrets(scanned).select("doc_id", secret_scan.redact("text", "secrets").alias("text")).collect()
    clean = corpus_pipeline.secrets(spark, docs(rows), "")
    assert {(r["doc_id"], r["text"]) for r in clean.collect()} == {(r["doc_id"], r["text"]) for r in expected}
    clean.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_bare_keys_are_found_where_they_outnumber_other_long_tokens(spark, docs):
    # Credentials made up for the test; many of the bare ones have fewer than four digits.
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz"

    def key():
        return "".join(rng.choice(letters + letters.upper() + "0123456789") for _ in range(24))

    texts = _texts(40)
    rows = [(i, f"{texts[i % 40]} api_key = {key()}", "s") for i in range(100)]
    rows += [(i, f"{texts[i % 40]} {key()} {texts[i % 7]}", "s") for i in range(100, 400)]
    usual = ["internationalisations", "docs/getting-started/install.html", "-" * 40, "reports/2021/march/summary_of_sales.csv"]
    rows += [(400 + i, f"see {u} there", "s") for i, u in enumerate(usual)]
    found = {r["doc_id"]: r["secrets"] for r in secret_scan.find_secrets(secret_scan.scan_texts(docs(rows)).checkpoint()).collect()}
    assert sum(len(found[i]) == 1 for i in range(100, 400)) >= 290
    assert not any(found[400 + i] for i in range(len(usual)))


def test_model_beats_word_counts_on_held_out_texts(spark, docs):
    rng = random.Random(2)
    # Two made-up languages whose texts never mix words.
    words = [[key + "".join(rng.choice("aeiou") for _ in range(3)) + ending for key in "bcdfgklmn"] for ending in ("ka", "to")]
    rows = [(i, " ".join(rng.choice(words[i % 2]) for _ in range(60)), "s") for i in range(200)] + [(200, None, "s"), (201, "", "s")]
    scored = lm_scoring.score_texts(docs(rows).selectExpr("doc_id", "text", "doc_id % 5 = 0 as held_out")).collect()
    assert len(scored) == len(rows)
    held = [r for r in scored if r["held_out"] and r["n_tokens"] > 1]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert {r["n_tokens"] for r in scored if r["doc_id"] >= 200} == {1}


def test_word_counts_and_base_scores_match_a_plain_count(spark, corpus):
    rows, table = corpus
    # Few tokens to a block, so that most words lie in several blocks.
    scored = lm_scoring.score_texts(table.selectExpr("doc_id", "text", "doc_id % 4 = 1 as held_out"), block_tokens=500).collect()
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t, _ in rows}
    count = Counter(w for i, words in tokens.items() if i % 4 != 1 for w in words)
    n, v = sum(count.values()), len(count)
    assert len(scored) == len(rows)
    for r in scored:
        words = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in count for w in words), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((count[w] + 1) / (n + v + 1)) for w in words))


def test_expected_counts_match_all_paths():
    model = hidden_markov.random_model(3, 5, seed=1)
    sequences = [np.array(s) for s in ([0, 4, 2, 2], [3], [1, 1, 0])]
    start, move, emit, likelihood = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3)), 0.0
    for s in sequences:
        paths = list(product(range(3), repeat=len(s)))
        chance = [model.start[p[0]] * math.prod(model.emit[x, k] for x, k in zip(s, p))
                  * math.prod(model.move[a, b] for a, b in zip(p, p[1:])) for p in paths]
        likelihood += math.log(sum(chance))
        for p, share in zip(paths, np.array(chance) / sum(chance)):
            start[p[0]] += share
            for a, b in zip(p, p[1:]):
                move[a, b] += share
            for x, k in zip(s, p):
                emit[x, k] += share
    found = hidden_markov.expected_counts(model, sequences)
    for mine, plain in ((found.start, start), (found.move, move), (found.emit, emit), (found.likelihood, likelihood)):
        assert np.allclose(mine, plain, rtol=1e-4, atol=1e-5)
    assert np.allclose(hidden_markov.log10_likelihoods(model, sequences).sum() * math.log(10), likelihood)


def test_training_goes_on_until_all_texts_have_settled(spark, docs):
    rng = random.Random(3)
    # A made-up corpus in which one text in 100 has a language of its own.
    words = [[key + "".join(rng.choice("aeiou") for _ in range(3)) + ending for key in "bcdfgklmn"] for ending in ("ka", "to")]
    texts = [" ".join(rng.choice(words[i % 100 == 0]) for _ in range(20)) for i in range(3000)]
    classed, tokens = lm_scoring.classify_texts(docs([(i, t, "s") for i, t in enumerate(texts)]).selectExpr("*", "false as held_out"))
    assert tokens == 21 * len(texts)
    model = lm_scoring.train(classed.select("classes"), tokens)
    sequences = [np.frombuffer(r["classes"], dtype="<u2") for r in classed.select("classes").collect()]
    further = hidden_markov.expected_counts(model, sequences)
    gain = hidden_markov.expected_counts(further.model(), sequences).likelihood - further.likelihood
    assert gain <= 2e-4 * tokens


def test_empty_table_gives_empty_results(spark, docs):
    none = docs([]).checkpoint()
    assert near_dedup.near_duplicates(none).count() == 0
    assert sharding.interleaved_shards(none, 4).count() == 0
    assert mixing.mix_sources(none.selectExpr("doc_id", "source", "n_chars as size")).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert quality_rules.judge_documents(quality_rules.measure_rules(none).checkpoint()).count() == 0
    assert secret_scan.find_secrets(secret_scan.scan_texts(none).checkpoint()).count() == 0
    assert lm_scoring.score_texts(none.selectExpr("doc_id", "text", "false as held_out")).count() == 0


def test_pipeline_stages_keep_the_columns(spark, corpus):
    import corpus_pipeline

    _, table = corpus
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table_after = stage(spark, table, "").checkpoint()
        assert table_after.columns == table.columns and 0 < table_after.count()
        table = table_after
    assert corpus_pipeline.STAGES[-1][1](spark, table, "").count() > 0


def test_mixture_uses_no_row_more_than_twice_without_ids(spark, docs):
    import corpus_pipeline

    rows = [(None if i % 2 else 7, t, f"s{i % 3}") for i, t in enumerate(_texts(30))]
    mixed = Counter((r["text"], r["source"]) for r in corpus_pipeline.mixture(spark, docs(rows).checkpoint(), "").collect())
    assert set(mixed) <= {(t, s) for _, t, s in rows} and max(mixed.values()) <= 2


def test_stages_keep_columns_that_share_a_name_with_measures(spark, corpus):
    import corpus_pipeline

    _, table = corpus
    extra = ["size", "scan", "kept", "n_words", "print", "taken", "secrets", "place"]
    marked = table.selectExpr("*", *[f"concat('{c} of ', doc_id) as {c}" for c in extra])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        marked = stage(spark, marked, "").checkpoint()
        assert marked.count() and marked.columns == [*table.columns, *extra]
        assert all(marked.where(f"not ({c} <=> concat('{c} of ', doc_id))").isEmpty() for c in extra)


def test_unlike_documents_with_one_id_stay(spark, docs):
    import corpus_pipeline

    texts = _texts(6)
    rows = [(1, texts[0], "s"), (1, texts[1], "s"), (2, texts[2], "s"), (None, texts[3], "s"), (None, texts[4], "s"),
            (1, texts[0], "s"), (3, texts[2] + " more", "s"), (4, "", "s"), (5, None, "s")]
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.near_duplicates(spark, docs(rows).checkpoint(), "").collect()]
    assert sorted(t or "" for _, t in kept if t not in (texts[2], texts[2] + " more")) == sorted(["", "", texts[0], texts[1], texts[3], texts[4]])
    assert len(kept) == 7


def test_long_texts_are_scanned_and_cut_in_proportion_to_their_length():
    # A made-up text of keys and words; each word is a token of its own.
    text = " ".join(f"token={i:020d} {'x' * 20}{i}" for i in range(60_000))
    found = secret_scan.pattern_spans(text)
    assert len(secret_scan.candidates(text, found)) == 60_000 == len(found)
    pieces = packing._cut(text, 120_000, 7)
    assert " ".join(pieces) == text and len(pieces) == -(-120_000 // 7)
