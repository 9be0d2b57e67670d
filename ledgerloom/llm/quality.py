"""Quality rules: fixed limits plus robust multivariate outliers per language and source.

Every text gets a vector of transformed statistics. For each (language, source)
group a minimum-covariance-determinant estimate gives the centre and spread of
its ordinary documents: starting from medians, concentration steps refit mean
and covariance to the closest part of the group until it settles, so junk in a
group cannot widen the spread that judges it. A document whose Mahalanobis
distance from its group is beyond the cut is rejected.

A covariance needs more than a few documents. Groups with fewer than
``MIN_GROUP`` usable ones are judged by the estimate of their whole language,
and those of small languages by that of all documents.

All rows take part in every estimate. Only sums and quantile sketches are
shuffled, so a group holding a third of all documents costs no more than others.

Odd input: a NULL or blank text has no words and fails the fixed limits. NULL
languages and sources form groups of their own. Repeated rows are judged one by
one. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import textscan as ts
from ledgerloom.llm.tables import small_or_shuffled
from ledgerloom.session import cut_lineage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Share of a group that the estimate is fitted to, and number of refits.
CORE = 0.75
REFITS = 3
#: Groups below this many usable documents are judged by a wider one.
MIN_GROUP = 60
#: The group of all documents, which gets an estimate whatever its size.
ALL = "all"
#: Least standard deviation of a (logarithmic) statistic.
FLOOR = 0.25
#: Squared distance of rejection. A chi-square variable with one degree for each
#: statistic exceeds it about once in two million cases.
CUT = 40.0

SYMBOLS = ts.byte_set(*[(ord(c), ord(c)) for c in "#*$%&|<>"])
DIGITS = ts.byte_set((0x30, 0x39))
CAPITALS = ts.byte_set((0x41, 0x5A))
NOT_CONTINUATION = ~ts.byte_set((0x80, 0xBF))
NOT_NEWLINE = ~ts.byte_set((0x0A, 0x0A))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_digits", "n_capitals"]
STATISTICS = ["word_length", "symbols", "digits", "capitals", "repeats", "duplicate_lines"]
CHI2_MEDIAN = len(STATISTICS) * (1 - 2 / (9 * len(STATISTICS))) ** 3


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts in COUNTS for each text."""
    data, offsets = ts.utf8_bytes(texts)
    rows = len(offsets) - 1
    words = ts.find_spans(data, offsets, ts.SPACED_WORD)
    lines = ts.find_spans(data, offsets, NOT_NEWLINE)
    sums = ts.prefix_hashes(data)
    in_word = ts.SPACED_WORD[data]

    # Lines that hold a word, minus the distinct ones among them, are the repeats.
    wordy = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_rows = lines.rows[wordy]
    hashes = ts.range_hashes(sums, lines.starts[wordy], lines.ends[wordy])
    distinct = np.unique(np.stack([line_rows.astype(np.uint64), hashes]), axis=1)[0].astype(np.int64)
    n_lines = np.bincount(line_rows, minlength=rows)

    # A word repeats if any run of three words that holds it occurs twice in its text.
    word_hashes = ts.range_hashes(sums, words.starts, words.ends)
    first, row = ts.window_rows(words, 3)
    keys = ts.scramble(ts.window_hashes(word_hashes, 3)[first] + row.astype(np.uint64) * ts.STEP)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = first[order[np.r_[False, same] | np.r_[same, False]]] if len(first) else first
    repeated = np.zeros(len(word_hashes) + 2, np.int64)
    for i in range(3):
        repeated[twice + i] = 1

    return {
        "n_words": words.counts,
        "word_chars": ts.row_sums(in_word & NOT_CONTINUATION[data], offsets),
        "n_symbols": ts.row_sums(SYMBOLS[data], offsets),
        "n_dup_lines": n_lines - np.bincount(distinct, minlength=rows),
        "n_repeat_words": ts.row_sums(repeated[: len(word_hashes)], words.row_first),
        "n_lines": n_lines,
        "n_digits": ts.row_sums(DIGITS[data], offsets),
        "n_capitals": ts.row_sums(CAPITALS[data], offsets),
    }


def measure(docs: DataFrame, carry: list[str], text: str = "text") -> DataFrame:
    """The ``carry`` columns of every row with the counts of its whole text."""
    plain = docs.select(*[F.col(f"`{c}`").alias(f"carry{i}") for i, c in enumerate(carry)], F.col(text).alias("scanned"))
    kinds = ", ".join(f"carry{i} {plain.schema[i].dataType.simpleString()}" for i in range(len(carry)))

    def scan(batch: pa.RecordBatch):
        counts = text_counts(batch.column("scanned"))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)],
            names=[*batch.schema.names[:-1], *COUNTS],
        )

    return ts.map_batches(plain, plain.columns, scan, ", ".join([*[kinds] * bool(carry), *(f"{c} long" for c in COUNTS)]))


def base_failed() -> Column:
    """The fixed limits: too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def statistics() -> Column:
    """The transformed statistics of a measured row, as an array."""
    share = lambda part, whole, start: F.ln(F.lit(start) + F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return F.array(
        F.ln(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
        share("n_symbols", "n_words", 0.1),
        share("n_digits", "word_chars", 0.1),
        share("n_capitals", "word_chars", 0.1),
        share("n_repeat_words", "n_words", 0.5),
        share("n_dup_lines", "n_lines", 0.5),
    )


def squared_distance() -> Column:
    """Mahalanobis distance of ``x`` from ``centre``, by the whitening matrix ``whiten``."""
    size = len(STATISTICS)
    away = [F.col("x")[i] - F.col("centre")[i] for i in range(size)]
    parts = []
    for i in range(size):
        turned = sum((F.col("whiten")[i * size + j] * away[j] for j in range(1, i + 1)), F.col("whiten")[i * size] * away[0])
        parts.append(turned * turned)
    return sum(parts[1:], parts[0])


def whitened(models: DataFrame) -> DataFrame:
    """Turn each group's moments into its centre and the inverse root of its covariance."""
    size = len(STATISTICS)

    def solve(batches):
        for pdf in batches:
            centre = np.array(pdf["centre"].tolist(), float).reshape(-1, size)
            product = np.array(pdf["product"].tolist(), float).reshape(-1, size, size)
            spread = product - centre[:, :, None] * centre[:, None, :] + np.eye(size) * FLOOR**2
            factor = np.linalg.inv(np.linalg.cholesky(spread))
            yield pd.DataFrame({"g": pdf["g"], "centre": list(centre), "whiten": list(factor.reshape(-1, size * size))})

    return models.mapInPandas(solve, "g string, centre array<double>, whiten array<double>")


def fit_groups(points: DataFrame) -> DataFrame:
    """Centre, whitening matrix and scale of each group ``g`` of the vectors ``x``."""
    size = len(STATISTICS)
    x = [F.col("x")[i] for i in range(size)]
    medians = F.array(*[F.percentile_approx(v, 0.5, 1000) for v in x])
    models = points.groupBy("g").agg(medians.alias("centre"), F.count("*").alias("n")).where((F.col("n") >= MIN_GROUP) | (F.col("g") == ALL))
    unit = F.array(*[F.lit(float(i == j)) for i in range(size) for j in range(size)])
    models = small_or_shuffled(cut_lineage(models.select("g", "centre", unit.alias("whiten"))))
    for _ in range(REFITS):
        placed = points.join(models, "g").withColumn("d", squared_distance())
        core = placed.groupBy("g").agg(F.percentile_approx("d", CORE, 1000).alias("limit"))
        moments = placed.join(small_or_shuffled(cut_lineage(core)), "g").where("d <= limit").groupBy("g").agg(
            F.array(*[F.avg(v) for v in x]).alias("centre"), F.array(*[F.avg(a * b) for a in x for b in x]).alias("product")
        )
        models = small_or_shuffled(cut_lineage(whitened(moments)))
    scale = points.join(models, "g").groupBy("g").agg(F.percentile_approx(squared_distance(), 0.5, 1000).alias("median"))
    return small_or_shuffled(cut_lineage(models.join(scale, "g")))


def judge(measured: DataFrame, lang: str, source: str) -> DataFrame:
    """Add ``base_failed``, ``distance`` (NULL if no document is usable) and ``kept`` to measured rows."""
    group = F.to_json(F.struct(F.col(lang).alias("l"), F.col(source).alias("s")))
    language = F.to_json(F.struct(F.col(lang).alias("l")))
    rows = measured.withColumns({"base_failed": base_failed(), "x": statistics(), "g": group, "language": language})
    points = cut_lineage(rows.where(~F.col("base_failed")).select("g", "language", "x"))
    model = F.struct("centre", "whiten", "median")
    own = fit_groups(points.select("g", "x")).select("g", model.alias("own"))
    wider = fit_groups(points.select(F.explode(F.array("language", F.lit(ALL))).alias("g"), "x"))
    distance = squared_distance() * CHI2_MEDIAN / F.greatest(F.col("median"), F.lit(CHI2_MEDIAN))
    return (
        rows.join(own, "g", "left")
        .join(wider.select(F.col("g").alias("language"), model.alias("pooled")), "language", "left")
        .join(wider.where(F.col("g") == ALL).select(model.alias("overall")), F.lit(True), "left")
        .withColumn("model", F.coalesce("own", "pooled", "overall"))
        .withColumns({c: F.col("model")[c] for c in ("centre", "whiten", "median")})
        .withColumn("distance", distance)
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUT))
        .drop("g", "language", "x", "own", "pooled", "overall", "model", "centre", "whiten", "median")
    )


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id, its counts, its distance and whether it is kept."""
    measured = cut_lineage(measure(docs, ["doc_id", "lang", "source"]))
    return judge(measured, "carry1", "carry2").withColumnRenamed("carry0", "doc_id").drop("carry1", "carry2")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    columns = docs.columns
    measured = measure(docs, columns)
    at = {c.lower(): f"carry{i}" for i, c in enumerate(columns)}
    kept = judge(measured, at["lang"], at["source"]).where("kept")
    return kept.select(*[F.col(f"carry{i}").alias(c) for i, c in enumerate(columns)])
