"""Find passages of benchmark items in training documents.

The word windows of all items form a hash set that every task receives; each
document is scanned once, and each window found is compared word by word with
the item before it counts. Words are runs of ASCII letters, digits and any
non-ASCII characters, with A-Z lower-cased. A window is 13 consecutive words of an
item; an item of fewer words is one window.

A benchmark is small by nature. ``MAX_BENCHMARK_BYTES`` is checked before its
windows are sent out; split a larger one and scan once for each part.

Odd input: NULL and wordless texts have no words and no hits, and such items no
windows. Repeated items count once. An item without an id marks words but is
never listed. An empty benchmark leaves all documents clean.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import textscan as ts

WINDOW = 13
#: A document is contaminated if at least one word in this many is hit.
CLEAN_WORDS_PER_HIT = 20
MAX_BENCHMARK_BYTES = 200_000_000
#: Slots of the table that rules out most windows at once.
SIEVE = 1 << 22


class ItemWindows:
    """Windows of benchmark items by length and hash."""

    def __init__(self, items: list[tuple[str | None, str]]):
        self.found: dict[int, dict[int, dict[bytes, set]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
        for item, text in items:
            data, words, hashes = scanned_words(pa.array([text], pa.string()))[:3]
            length = min(WINDOW, len(hashes))
            if length:
                for at, key in enumerate(ts.window_hashes(hashes, length).tolist()):
                    self.found[length][key][window_text(data, words, at, length)].add(item)
        self.found = {n: {k: dict(v) for k, v in keys.items()} for n, keys in self.found.items()}
        self.sieves: dict[int, np.ndarray] = {}

    def sieve(self, length: int) -> np.ndarray:
        if length not in self.sieves:
            self.sieves[length] = np.zeros(SIEVE, bool)
            self.sieves[length][np.fromiter(self.found[length], np.uint64) % np.uint64(SIEVE)] = True
        return self.sieves[length]


def scanned_words(texts: pa.Array) -> tuple[np.ndarray, ts.Spans, np.ndarray, np.ndarray]:
    data, offsets = ts.utf8_bytes(texts)
    data = ts.LOWER[data]
    words = ts.find_spans(data, offsets, ts.PLAIN_WORD)
    return data, words, ts.range_hashes(ts.prefix_hashes(data), words.starts, words.ends), offsets


def window_text(data: np.ndarray, words: ts.Spans, first: int, length: int) -> bytes:
    return b" ".join(data[words.starts[i] : words.ends[i]].tobytes() for i in range(first, first + length))


def find_items(docs: DataFrame, benchmark: DataFrame, carry: list[str]) -> DataFrame:
    """The ``carry`` columns with ``n_words``, ``n_hit``, ``items`` and ``spans``.

    ``items`` are the ids (as text, sorted) with a window in the document;
    ``spans`` are the maximal runs of hit words, as start and end bytes.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes; scan it in parts of at most {MAX_BENCHMARK_BYTES}")
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string"), "text").distinct().collect()
    sent = docs.sparkSession.sparkContext.broadcast(ItemWindows([tuple(r) for r in items]))
    plain = docs.select(*[F.col(f"`{c}`").alias(f"carry{i}") for i, c in enumerate(carry)], F.col("text").alias("scanned"))

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        known = sent.value
        data, words, hashes, offsets = scanned_words(batch.column("scanned"))
        hit = np.zeros(len(hashes) + 1, bool)
        items: list[set] = [set() for _ in range(batch.num_rows)]
        for length, keys in known.found.items():
            first, rows = ts.window_rows(words, length)
            values = ts.window_hashes(hashes, length)[first]
            for at in np.flatnonzero(known.sieve(length)[values % np.uint64(SIEVE)]):
                same = keys.get(int(values[at]))
                if same and (owners := same.get(window_text(data, words, first[at], length))):
                    hit[first[at] : first[at] + length] = True
                    items[rows[at]] |= owners
        starts = hit[:-1].copy()
        starts[1:] &= ~hit[:-2] | np.isin(np.arange(1, len(hashes)), words.row_first)
        ends = hit[:-1] & (~hit[1:] | np.isin(np.arange(1, len(hashes) + 1), words.row_first))
        base = offsets[words.rows]
        spans = pa.StructArray.from_arrays(
            [pa.array((words.starts - base)[starts]), pa.array((words.ends - base)[ends])], names=["start", "end"]
        )
        span_first = np.r_[0, np.cumsum(starts)][words.row_first].astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                *batch.columns[:-1],
                pa.array(words.counts),
                pa.array(ts.row_sums(hit[:-1], words.row_first)),
                pa.array([sorted(i for i in own if i is not None) for own in items], pa.list_(pa.string())),
                pa.ListArray.from_arrays(pa.array(span_first), spans),
            ],
            names=[*batch.schema.names[:-1], "n_words", "n_hit", "items", "spans"],
        )

    kinds = [f"carry{i} {plain.schema[i].dataType.simpleString()}" for i in range(len(carry))]
    found = "n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>"
    return ts.map_batches(plain, plain.columns, scan, ", ".join([*kinds, found]))


def contaminated() -> Column:
    return (F.col("n_hit") > 0) & (CLEAN_WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document: its words, hits, items, spans and verdict."""
    return find_items(docs, benchmark, ["doc_id"]).withColumnRenamed("carry0", "doc_id").withColumn("contaminated", contaminated())


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, cut_spans: bool = False) -> DataFrame:
    """Documents that are not contaminated, with their own columns.

    With ``cut_spans``, passages hit in the documents that stay are cut out of their text.
    """
    columns = docs.columns
    kept = find_items(docs, benchmark, columns).where(~contaminated())
    text = next(f"carry{i}" for i, c in enumerate(columns) if c.lower() == "text")
    if cut_spans:
        start = F.struct(F.lit("").cast("binary").alias("out"), F.lit(0).cast("long").alias("at"))
        raw = F.col(text).cast("binary")
        upto = lambda done, end: F.concat(done["out"], F.substring(raw, (done["at"] + 1).cast("int"), (end - done["at"]).cast("int")))
        step = lambda done, span: F.struct(upto(done, span["start"]).alias("out"), span["end"].alias("at"))
        cut = F.aggregate("spans", start, step, lambda done: upto(done, F.octet_length(raw).cast("long")).cast("string"))
        kept = kept.withColumn(text, F.when(F.size("spans") > 0, cut).otherwise(F.col(text)))
    return kept.select(*[F.col(f"carry{i}").alias(c) for i, c in enumerate(columns)])
