"""Credentials in texts, by known patterns and by learned formats.

Three patterns find assigned passwords and tokens, access keys and long hexadecimal
strings.  The values they find are labelled credentials: from a bounded sample of them,
one probabilistic automaton per kind learns what such values look like.  Every other long
token in the corpus is then scored by its likelihood under those formats against that under
ordinary text: words, and paths made of words and numbers.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterable
from heapq import nsmallest
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ledgerline.llm.automata import Automaton, infer, log_likelihood
from ledgerline.llm.ranking import hashed_share

KINDS = ("assign", "access", "hex", "format")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{20,}")
_WORD = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{1,19}(?![A-Za-z0-9+/_.=-])")
_SIGNS = re.compile(r"[+/_.=-]+")
#: A word in usual case or a number, between signs.
_PLAIN = re.compile(r"[A-Za-z]?[a-z]{0,18}|[A-Z]{1,19}|[0-9]{1,19}")
#: Symbols of the automata: digits, hexadecimal letters, other small letters, capitals; signs stand for themselves.
_SYMBOLS = str.maketrans({**dict.fromkeys("0123456789", "0"), **dict.fromkeys("abcdef", "a"),
                          **dict.fromkeys("ghijklmnopqrstuvwxyz", "g"), **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A")})


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, value) of the three patterns' matches, in that order."""
    found = [(m.start(), 0, m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), k, m.end(), m[0]) for k, p in ((1, _ACCESS), (2, _HEX)) for m in p.finditer(text)]
    return sorted(found)


def candidates(text: str, found: list[tuple[int, int, int, str]]) -> list[tuple[int, str]]:
    """All long tokens outside the spans found already, which are in order of their starts."""
    starts, reach = [s for s, *_ in found], list(accumulate((e for _, _, e, _ in found), max, initial=0))
    return [(m.start(), m[0]) for m in _TOKEN.finditer(text) if reach[bisect_left(starts, m.end())] <= m.start()]


def ordinary_examples(text: str, found: list[tuple[int, int, int, str]], tokens: list[tuple[int, str]], number: int) -> list[str]:
    """Up to ``number`` words (``-word``) and long paths (``/path``) that no credential looks like, chosen by hash.

    Between signs they have only words in usual case and numbers, so a random key is not among them.
    """
    def chosen(values: Iterable[str]) -> list[str]:
        return nsmallest(number, set(values), key=lambda v: (zlib.crc32(v.encode()), v))

    at, outside = 0, []
    for start, _, end, _ in found:
        outside.append(text[at:start])
        at = max(at, end)
    words = _WORD.findall(" ".join([*outside, text[at:]]))
    return [kind + v for kind, values in (("-", words), ("/", (v for _, v in tokens if _SIGNS.search(v))))
            for v in chosen(values) if all(map(_PLAIN.fullmatch, _SIGNS.split(v)))]


_LIST = ArrayType(StringType())


def scan_texts(docs: DataFrame, examples: int = 8) -> DataFrame:
    """``docs`` with ``scan``: the patterns' spans, the remaining long tokens and examples of ordinary text.

    ``examples`` is the number of ordinary words, and of paths, that each text offers for learning
    what ordinary text looks like; it has no bearing on which tokens are judged.  A column called
    ``scan`` is replaced.
    """
    @F.pandas_udf(StructType([StructField(name, _LIST) for name in ("spans", "tokens", "ordinary")]))
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            text = text or ""
            found = pattern_spans(text)
            others = candidates(text, found)
            rows.append(([f"{k}:{s}:{e}:{value}" for s, k, e, value in found], [f"{s}:{value}" for s, value in others],
                         ordinary_examples(text, found, others, examples)))
        return pd.DataFrame(rows, columns=["spans", "tokens", "ordinary"])

    return docs.withColumn("scan", scan(F.col("text")))


def learn_formats(scanned: DataFrame, sample: int = 600) -> tuple[list[Automaton], list[Automaton]]:
    """Automata of the labelled values, by kind, and those of ordinary words and paths.

    ``sample`` bounds the distinct values that each automaton is fitted on; they are those
    with the smallest hashes, so reruns agree.
    """
    labelled = scanned.select(F.explode("scan.spans").alias("s")).select(
        F.substring_index("s", ":", 1).alias("kind"), F.regexp_extract("s", r"^\d:\d+:\d+:(.*)$", 1).alias("value"))
    other = scanned.select(F.explode("scan.ordinary").alias("s")).select(
        F.substring("s", 1, 1).alias("kind"), F.expr("substring(s, 2)").alias("value"))
    values = labelled.unionByName(other).distinct().withColumn("h", F.xxhash64("value")).checkpoint()
    number = dict(values.groupBy("kind").count().collect())
    learned = {}
    for kind in "012-/":
        rows = values.where((F.col("kind") == kind) & hashed_share(F.col("h"), sample, number.get(kind, 0))).orderBy("h", "value").limit(sample).select("value").collect()
        learned[kind] = infer([r[0].translate(_SYMBOLS) for r in rows]) if rows else None
    return [learned[k] for k in "012" if learned[k]], [learned[k] for k in "-/" if learned[k]]


def _judge(formats: list[Automaton], ordinary: list[Automaton], least: float) -> Callable[[Iterable[str], Iterable[str]], list[str]]:
    """A function that names all spans of a scanned text: those of patterns, and tokens that look like credentials."""
    def credible(value: str) -> bool:
        shape = value.translate(_SYMBOLS)
        # Without ordinary text, the four kinds of characters and the six signs count as equally likely.
        usual = max((log_likelihood(o, shape) for o in ordinary), default=-math.log(10) * len(shape))
        return max((log_likelihood(f, shape) for f in formats), default=float("-inf")) - usual >= least * len(shape)

    def judge(spans: Iterable[str], tokens: Iterable[str]) -> list[str]:
        found = [tuple(map(int, s.split(":", 3)[:3])) for s in spans]
        found = [(s, k, e) for k, s, e in found]
        for start, value in (t.split(":", 1) for t in tokens):
            if credible(value):
                found.append((int(start), 3, int(start) + len(value)))
        return [f"{KINDS[k]}:{s}:{e}" for s, k, e in sorted(found)]

    return judge


def find_secrets(scanned: DataFrame, least: float = 0.7) -> DataFrame:
    """``scanned`` (from ``scan_texts``, stored) with ``secrets``: ``kind:start:end`` of every span, in order.

    Positions are in code points, the end exclusive.  ``least`` is the log likelihood ratio per
    character from which an unlabelled token counts as a credential.  Null and empty texts
    have no spans.
    """
    judge = _judge(*learn_formats(scanned), least)

    @F.pandas_udf(_LIST)
    def label(scan: pd.DataFrame) -> pd.Series:
        return pd.Series([judge(*found) for found in zip(scan["spans"], scan["tokens"])], dtype=object)

    return scanned.withColumn("secrets", label(F.col("scan"))).drop("scan")


def redact_secrets(scanned: DataFrame, least: float = 0.7) -> DataFrame:
    """``scanned`` (from ``scan_texts``, stored) with every secret in ``text`` replaced by its kind, as ``redact`` does.

    Secrets are judged and replaced in one pass, so a task needs one Python process, not two.
    """
    judge = _judge(*learn_formats(scanned), least)

    @F.pandas_udf(StringType())
    def clean(texts: pd.Series, scan: pd.DataFrame) -> pd.Series:
        found = zip(texts, scan["spans"], scan["tokens"])
        return pd.Series([_redacted(text, judge(spans, tokens)) for text, spans, tokens in found], dtype=object)

    return scanned.withColumn("text", clean(F.col("text"), F.col("scan"))).drop("scan")


def _redacted(text: str | None, spans: Iterable[str]) -> str | None:
    if text is None:
        return None
    parts, at = [], 0
    for kind, start, end in (s.split(":") for s in spans):
        if int(start) >= at:
            parts += [text[at:int(start)], f"<{kind}>"]
        at = max(at, int(end))
    return "".join([*parts, text[at:]]) if parts else text


@F.pandas_udf(StringType())
def redact(texts: pd.Series, secrets: pd.Series) -> pd.Series:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    return pd.Series([_redacted(text, spans) for text, spans in zip(texts, secrets)], dtype=object)
