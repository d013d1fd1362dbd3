"""Main text of web pages, by a recurrent labeller that sees the whole page.

A page becomes its sequence of text blocks.  Each block is read as a vector of its tag path,
its hashed words and its amount of text and links; a bidirectional LSTM labels every block
in the light of those before and after it.  The labeller is trained on page layouts that this
module composes from the usual parts of web pages, whose labels are known.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.markup import Block, text_blocks
from ledgerline.llm.recurrent import Weights, fit, label
from ledgerline.llm.shingles import word_hashes

PATH, WORDS = 48, 8

#: Containers of the main text, and the block tags inside them.
MAIN = ["article", "main article", "main", "div content", "div post-content", "div entry-content", "div article-body",
        "section article", "article post", "div main-content", "div story"]
MAIN_BLOCKS = ["p", "p", "p", "p", "h1", "h2", "h3", "li", "blockquote", "pre", "td", "div", "figcaption"]
#: Containers of everything else, with words that such blocks often hold.
REST = {
    "nav": "home news about contact menu", "div menu": "home products login", "ul menu": "home blog search", "div navbar": "home login",
    "header": "welcome search subscribe", "div header": "logo tagline", "footer": "copyright rights reserved privacy terms",
    "div footer": "copyright contact imprint", "aside": "related popular latest", "div sidebar": "recent archives tags",
    "div notice": "cookies accept privacy", "div cookie-banner": "cookies accept settings", "div banner": "notice subscribe",
    "div ad": "sponsored offer buy now", "div advert": "advertisement sale", "div ads": "sponsored", "div promo": "offer deal",
    "form": "email submit name search", "div newsletter": "subscribe email", "div comments": "reply says commented",
    "section comments": "reply posted", "div comment": "reply says thanks", "ol comment-list": "reply", "div related": "read more",
    "div share": "share tweet", "div breadcrumb": "home", "div popup": "close subscribe", "div login": "password sign"}
#: Parts of the article's frame that are no text of its own even when they stand inside it.
REST_BLOCKS = ["p", "li", "div", "a", "h3", "h4", "span", "td", "label", "button"]


@lru_cache(maxsize=20_000)
def _name_vector(name: str) -> np.ndarray:
    seed = int(word_hashes(np.frombuffer(name.encode("utf-8", "replace"), dtype=np.uint8)).sum()) if name else 0
    return np.random.default_rng(seed).normal(0, 1, PATH)


@lru_cache(maxsize=20_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Sum of the vectors of the path's tags, class names and ids; inner ones count no more than outer ones."""
    names = {n for part in path for n in part.replace("-", " ").replace("_", " ").split()} - {"html", "body", "div", "ul", "ol"}
    return sum((_name_vector(n) for n in names), np.zeros(PATH))


def block_vector(block: Block) -> np.ndarray:
    words = word_hashes(np.frombuffer(block.text.encode("utf-8", "replace"), dtype=np.uint8))
    spread = np.bincount((words >> np.uint64(61)).astype(np.int64), minlength=WORDS) / max(1, len(words))
    return np.concatenate([_path_vector(block.path), spread, [np.log1p(len(block.text)) / 5, min(1.0, block.linked / len(block.text))]])


def composed_page(rng: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """A page layout with labels: some parts around and inside one main text."""
    def text(usual: str, longest: int) -> str:
        letters = rng.integers(97, 123, rng.integers(4, 8 * longest)).astype(np.uint8)
        letters[rng.random(len(letters)) < 0.15] = 32
        made = letters.tobytes().decode().split() or ["a"]
        return " ".join([*made, *(w for w in usual.split() if rng.random() < 0.5)])

    def part(outer: tuple[str, ...], container: str, usual: str) -> list[tuple[Block, int]]:
        out = []
        for _ in range(rng.integers(1, 7)):
            words = text(usual, int(rng.choice([4, 12, 40])))
            inner = (str(rng.choice(REST_BLOCKS)),) if rng.random() < 0.7 else ()
            out.append((Block(words, (*outer, container, *inner), len(words) if rng.random() < 0.5 else 0), 0))
        return out

    rest, frame = list(REST), ("html", "body")
    main = str(rng.choice(MAIN))
    rows = [r for c in rng.choice(rest, rng.integers(0, 4)) for r in part(frame, str(c), REST[str(c)])]
    for _ in range(rng.integers(1, 14)):
        inner = (str(rng.choice(MAIN_BLOCKS)),) if rng.random() < 0.9 else ()
        rows.append((Block(text("", int(rng.choice([4, 30, 120]))), (*frame, main, *inner), 0), 1))
        if rng.random() < 0.06:
            c = str(rng.choice(rest))
            rows += part((*frame, main), c, REST[c])
    rows += [r for c in rng.choice(rest, rng.integers(0, 4)) for r in part(frame, str(c), REST[str(c)])]
    return [b for b, _ in rows], np.array([y for _, y in rows], dtype=float)


def train_labeller(pages: int = 500, seed: int = 11) -> Weights:
    """Weights fitted on ``pages`` composed layouts; the same for the same arguments."""
    rng = np.random.default_rng(seed)
    made = [composed_page(rng) for _ in range(pages)]
    return fit([np.stack([block_vector(b) for b in blocks]) for blocks, _ in made], [y for _, y in made])


def main_texts(weights: Weights, pages: list[str | None]) -> list[str]:
    """The main text of each page, its blocks joined by a space; empty if there is none."""
    split = [text_blocks(page) for page in pages]
    out = [""] * len(pages)
    order = sorted((i for i, blocks in enumerate(split) if blocks), key=lambda i: len(split[i]))
    while order:
        # Pages of similar length go together, and long ones alone, so that padding stays small.
        size = max(1, min(256, 20_000 // len(split[order[-1]])))
        chosen, order = order[-size:], order[:-size]
        chances = label(weights, [np.stack([block_vector(b) for b in split[i]]) for i in chosen])
        for i, chance in zip(chosen, chances):
            out[i] = " ".join(b.text for b, p in zip(split[i], chance) if p >= 0.5)
    return out


def extract_main_text(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page; a null or empty page has an empty text."""
    trained = weights or train_labeller()

    def extract(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for at in range(0, part.num_rows, 1000):
                rows = part.slice(at, 1000)
                texts = main_texts(trained, rows.column("html").to_pylist())
                yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()),
                                                  pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
