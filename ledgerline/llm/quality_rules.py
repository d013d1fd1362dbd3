"""Quality rules that weigh a document's faults by its host's record.

Every document is measured against simple rules.  Failures are counted per host
and rule, and the rates are shrunk towards the rate of all hosts with a beta prior
fitted to the hosts themselves, so that a host with three documents is not judged
by chance.  A document with a fault goes if its host is known for that fault; a
document without faults always stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import words

WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Faults that count against a host; each is a condition on the measures.
FAULTS = {
    "symbols": "100 * n_symbols > 25 * n_words",
    "dup_lines": "n_dup_lines >= 3 and 100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 3 * n_words or word_chars > 12 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
}


def measure_rules(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures, ``base_failed`` and one ``fault_`` column for each host-level rule.

    ``n_repeat_words`` counts the words inside runs of eight words that occur twice or
    more in the text.  A null or empty text has no words and fails.  Existing
    columns with these names are replaced.
    """
    docs = docs.drop(*MEASURES, "n_lines", "n_capitals", "base_failed", *[f"fault_{f}" for f in FAULTS])
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = (
        docs.withColumn("__words", words(F.col("text"))).withColumn("__lines", lines)
        .withColumn("n_words", F.size("__words").cast("long"))
        .withColumn("word_chars", F.length(F.concat_ws("", "__words")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"))
        .withColumn("n_capitals", F.regexp_count(text, F.lit(r"[A-Z]")).cast("long"))
        .withColumn("n_lines", F.size("__lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
        .withColumn("__words", F.transform("__words", lambda w: F.xxhash64(w))))
    measured = (
        measured.withColumn("__runs", _runs(F.col("__words"), F.col("n_words")))
        .withColumn("__runs", F.when(F.size(F.array_distinct("__runs")) < F.size("__runs"), F.sort_array(
            F.transform("__runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
        .withColumn("__at", F.sort_array(F.transform(
            F.filter("__runs", lambda r, j: _same(r, j - 1) | _same(r, j + 1)), lambda r: r["i"])))
        .withColumn("n_repeat_words", F.coalesce(_covered(), F.lit(0)).cast("long")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measured.drop("__words", "__lines", "__runs", "__at").withColumn("base_failed", failed)
            .withColumns({f"fault_{name}": F.expr(rule) for name, rule in FAULTS.items()}))


def _runs(hashes: Column, n: Column) -> Column:
    """A hash of each run of eight words; none where a text is too short to repeat one."""
    starts = F.sequence(F.lit(0), (n - WINDOW).cast("int"))
    run = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
    return F.when(n > WINDOW, run).otherwise(F.array().cast("array<bigint>"))


def _same(run: Column, at: Column) -> Column:
    """Whether the sorted runs hold the same hash at the neighbouring place."""
    return F.coalesce(F.get(F.col("__runs"), at)["h"] == run["h"], F.lit(False))


def _covered() -> Column:
    """Words inside the repeated runs, each counted once."""
    steps = F.transform("__at", lambda p, j: F.least(
        F.lit(WINDOW), F.coalesce(F.get(F.col("__at"), j + 1) - p, F.lit(WINDOW))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def host_records(measured: DataFrame) -> DataFrame:
    """Per ``source`` and fault, the host's failure rate under an empirical beta prior (``rate_`` columns).

    The prior's mean is the hosts' mean rate.  Its weight in documents follows from how much
    the hosts differ beyond what chance does to hosts of their sizes: the less they do, the more a
    host is judged by all.  Hosts that differ by chance alone share one rate.
    """
    rates = {f: F.avg(F.col(f"fault_{f}").cast("double")) for f in FAULTS}
    hosts = measured.groupBy("source").agg(F.count("*").alias("n_docs"), *[r.alias(f"rate_{f}") for f, r in rates.items()])
    spread = hosts.agg(F.avg(1 / F.col("n_docs")).alias("chance"), *[F.avg(f"rate_{f}").alias(f"m_{f}") for f in FAULTS],
                       *[F.var_pop(f"rate_{f}").alias(f"v_{f}") for f in FAULTS]).first()

    def shrunk(fault: str) -> Column:
        mean = spread[f"m_{fault}"] or 0.0
        variance = (spread[f"v_{fault}"] or 0.0) - mean * (1 - mean) * (spread["chance"] or 0.0)
        if variance <= 0:
            return F.lit(mean)
        weight = max(1.0, mean * (1 - mean) / variance - 1)
        return (F.col(f"rate_{fault}") * F.col("n_docs") + mean * weight) / (F.col("n_docs") + weight)

    return hosts.select("source", *[shrunk(f).alias(f"rate_{f}") for f in FAULTS])


def judge_documents(measured: DataFrame, host_limit: float = 0.02) -> DataFrame:
    """``measured`` with ``host_faults`` and ``kept``.

    ``host_faults`` counts the document's faults for which its host's rate is at
    least ``host_limit``.  A document is kept if it passes the base rules and has no
    such fault.  Null sources count as one host.  ``measured`` is read twice, so pass a
    stored table.
    """
    hosts = host_records(measured).withColumnRenamed("source", "__host")
    counted = sum((F.when(F.col(f"fault_{f}") & (F.col(f"rate_{f}") >= host_limit), 1).otherwise(0) for f in FAULTS),
                  F.lit(0))
    return (measured.drop("host_faults", "kept")
            .join(hosts, F.col("source").eqNullSafe(F.col("__host")))
            .withColumn("host_faults", counted)
            .withColumn("kept", ~F.col("base_failed") & (F.col("host_faults") == 0))
            .drop("__host", *[f"rate_{f}" for f in FAULTS]))
