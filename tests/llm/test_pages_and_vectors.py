"""Page text, page language and vector search on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import html_extract, language_id, topk_search
from ledgerline.llm.hidden_markov import log10_likelihoods, random_model
from ledgerline.session import shared_dir

PAGE = """<html lang="en"><body><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy</div>
<article><h1>A title</h1><p>First &amp; <b>bold</b> part<br>of the story with enough words.<p>Second   part of it.</article>
<div id="comments"><p>Nice one</p></div><footer>Copyright</footer></body></html>"""


@pytest.fixture(scope="module")
def labeller():
    return html_extract.train_labeller()


def test_labeller_is_right_on_unseen_layouts(labeller):
    rng = np.random.default_rng(1234)
    made = [html_extract.composed_page(rng) for _ in range(100)]
    chances = html_extract.label(labeller, [np.stack([html_extract.block_vector(b) for b in blocks]) for blocks, _ in made])
    right = np.concatenate([(c >= 0.5) == y for c, (_, y) in zip(chances, made)])
    assert right.mean() > 0.97


def test_main_text_of_pages(spark, labeller):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p")], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_extract.extract_main_text(pages, labeller).collect()}
    assert found[1] == "A title First & bold part of the story with enough words. Second part of it."
    assert found[2] == found[3] == ""


def test_page_language_uses_all_evidence(spark):
    shared_dir(spark)
    # Sentences made up of common words of two languages.
    samples = {"en": "the house and the tree with that water is this one ", "de": "das haus und der baum mit dem wasser ist nicht ein "}
    labelled = spark.createDataFrame([(i, samples[lang] * 5, lang) for i, lang in enumerate(["en", "de"] * 20)] + [(99, None, None)],
                                     "doc_id long, text string, lang string")
    rows = [(i, f"http://a.example.org/{i}", f"<html lang=de><p>{samples['de']}</p>") for i in range(20)]
    rows += [(50, "http://a.example.org/x", "<html lang=de>"), (51, "http://b.example.com/", f"<html><p>{samples['en']}"), (52, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["language"] for r in language_id.identify_languages(pages, labelled).collect()}
    assert len(found) == len(rows) and found[0] == "de" and found[50] == "de" and found[51] == "en" and found[52]


def test_queries_stop_reading_once_outsiders_cannot_qualify():
    # Made-up topic vectors: each has a few large components and is close to those with the same ones.
    rng = np.random.default_rng(8)
    vectors = np.zeros((2000, 64))
    for row in range(2000):
        vectors[row, rng.choice(64, 2, replace=False)] = rng.integers(50, 250, 2)
    alive, read = topk_search.read_lists(vectors[:100], vectors, 5)
    assert (read < 1).mean() > 0.9 and alive.mean() < 0.05
    scores = vectors @ vectors[:100].T
    assert all(alive[np.argsort(-scores[:, q], kind="stable")[:6], q].sum() >= 5 for q in range(100))


@pytest.mark.parametrize("block", [37, 4096])
def test_search_matches_brute_force_with_ties(spark, monkeypatch, block):
    monkeypatch.setattr(topk_search, "BLOCK", block)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-40, 40, (300, 6)) / 16
    vectors[50:120] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    table = spark.createDataFrame(rows, "id long, embedding array<float>").select("id", topk_search.quantized().alias("vector"))
    found = topk_search.top_k(table, table.where(F.col("id") % 50 == 0)).collect()
    whole = np.floor(vectors * 256).astype(int)
    expected = set()
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in found} == expected


def test_forward_recursion_matches_the_sum_over_paths():
    model = random_model(2, 3)
    sequence = np.array([0, 2, 1, 1])
    total = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        chance = model.start[path[0]] * model.emit[sequence[0], path[0]]
        for t in range(1, 4):
            chance *= model.move[path[t - 1], path[t]] * model.emit[sequence[t], path[t]]
        total += chance
    assert log10_likelihoods(model, [sequence, sequence[:1]])[0] == pytest.approx(np.log10(total))


def test_tables_without_rows_give_no_results(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    labelled = spark.createDataFrame([], "doc_id long, text string, lang string")
    vectors = spark.createDataFrame([], "id long, vector array<double>")
    assert html_extract.extract_main_text(pages).count() == 0
    assert language_id.identify_languages(pages, labelled).count() == 0
    assert topk_search.top_k(vectors, vectors).count() == 0
