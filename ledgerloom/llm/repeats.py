"""Remove every byte that lies in a long string found elsewhere in the corpus.

Suffixes are ordered by most-significant-digit passes, only through ``DEPTH`` bytes:
once two suffixes agree that far, their order does not matter, and groups that are
still equal are exactly the repeated strings. Suffixes alone in a group drop out.

To keep the first pass small, suffixes are handled in blocks. Each string of DEPTH
bytes owns an anchor: the piece of ``ANCHOR`` bytes in it with the least hash. Equal
strings own equal anchors, and neighbouring strings mostly share one, so a block is a
run of strings with one anchor. The passes are:

1. Blocks are grouped by their anchors; those alone in their group hold no repeats.
2. Groups of blocks with one and the same text repeat as a whole.
3. Blocks that differ are cut into pieces of ``STEP`` strings, which are grouped by
   the bytes that all of a piece's strings share; again, those alone drop out and
   equal ones repeat as a whole. One block stands for all equal ones.
4. Only where pieces of a group differ are their strings compared to the last byte.
   Each piece brings the few bytes around the shared ones for this.

Texts are the bulk of the data, so only those that are cut into pieces or lose bytes
are shuffled.

Odd input: NULL texts are empty, and shorter texts than DEPTH have no repeats. Equal
texts, repeated rows included, repeat each other from end to end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ledgerloom.llm import textscan as ts
from ledgerloom.llm.tables import key_marks, marked, small_or_shuffled
from ledgerloom.session import cut_lineage

DEPTH = 200
ANCHOR = 40
#: Strings in a piece of a block.
STEP = 20
#: Pieces whose strings are listed at once, to bound memory.
SOME_PIECES = 10_000
#: Bytes on each side of a piece's shared ones that its strings reach.
EDGE = STEP - 1
#: Blocks to look up (about 60 bytes each) that are sent to all tasks, at most.
MAX_BROADCAST_BLOCKS = 400_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values, by doubling."""
    done = 1
    least = values
    while 2 * done <= width:
        least = np.minimum(least[:-done], least[done:])
        done *= 2
    rest = width - done
    return np.minimum(least[:-rest], least[rest:]) if rest else least


def anchored_blocks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, first string start, shape, anchor hash and text hash of every block.

    The shape holds two distances from the first start: DEPTH times that of the last one plus that of the anchor.
    """
    rows = np.flatnonzero(np.diff(offsets) >= DEPTH)
    if not len(rows):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    sums = ts.prefix_hashes(data)
    places = np.arange(len(data) - ANCHOR + 1)
    ranked = ts.range_hashes(sums, places, places + ANCHOR)
    ranked = (ranked & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    owner = (sliding_minimum(ranked, DEPTH - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # String starts of all rows, without those whose strings would cross into the next row.
    valid = np.zeros(len(owner) + 1, np.int64)
    np.add.at(valid, offsets[rows], 1)
    np.add.at(valid, offsets[rows + 1] - DEPTH + 1, -1)
    starts = np.flatnonzero(np.cumsum(valid)[:-1])
    own = owner[starts]
    row = np.searchsorted(offsets, starts, "right") - 1
    new = np.r_[True, (own[1:] != own[:-1]) | (row[1:] != row[:-1])]
    first, last = starts[new], starts[np.r_[new[1:], True]]
    anchor, row = own[new], row[new]
    text = ts.range_hashes(sums, first, last + DEPTH) ^ ts.scramble((anchor - first).astype(np.uint64))
    return row, first - offsets[row], (last - first) * DEPTH + anchor - first, ts.range_hashes(sums, anchor, anchor + ANCHOR), text


def blocks(texts: DataFrame) -> DataFrame:
    """All blocks of all texts (text_key, text)."""

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        row, first, shape, anchor, content = anchored_blocks(*ts.utf8_bytes(batch.column(1)))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(pa.array(row)), pa.array(first.astype(np.int32)), pa.array(shape.astype(np.int32)),
                pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
            ],
            names=["text_key", "first", "shape", "anchor", "content"],
        )

    return ts.map_batches(texts, ["text_key", "text"], scan, "text_key long, first int, shape int, anchor long, content long")


def listed(texts: DataFrame, chosen: DataFrame, fields: list[str]) -> DataFrame:
    """``fields`` of the rows chosen from each text as a list, ``parts``, beside the text."""
    lists = cut_lineage(chosen.groupBy("text_key").agg(F.collect_list(F.struct(*fields)).alias("parts")))
    return marked(texts, key_marks(lists, "text_key"), "text_key").join(small_or_shuffled(lists, MAX_BROADCAST_BLOCKS, "parts"), "text_key")


def opened(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The bytes of a batch with ``parts`` and ``text``, each part's row offset, and the parts' fields."""
    data, offsets = ts.utf8_bytes(batch.column("text"))
    parts = batch.column("parts")
    fields = parts.flatten()
    base = np.repeat(offsets[:-1], parts.value_lengths().to_numpy())
    return data, base, [fields.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(fields.type.num_fields)]


def expanded(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``counts`` items: the entry it belongs to and its number there."""
    entry = np.repeat(np.arange(len(counts)), counts)
    return entry, np.arange(len(entry)) - np.repeat(np.cumsum(counts) - counts, counts)


def pieces(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """The ``chosen`` blocks (text_key, first, shape, anchor, content, copies) in pieces.

    Cuts lie at multiples of STEP from the anchor, so equal strings fall into like
    pieces. ``window`` is a hash of the bytes that all strings of a piece share,
    ``span`` one of all its bytes; ``low`` and ``high`` number its strings in the block.
    ``edges`` holds the EDGE bytes before and after the shared ones, and ``lead`` is
    how many of those before them the first string takes.
    """

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, base, (first, shape, anchor, content, copies) = opened(batch)
        sums = ts.prefix_hashes(data)
        last, lead = shape // DEPTH, shape % DEPTH
        furthest = lead // STEP
        block, number = expanded(furthest - (lead - last) // STEP + 1)
        at = (furthest[block] - number) * STEP
        lead, last, start = lead[block], last[block], base[block] + first[block]
        low, high = np.maximum(lead - at - EDGE, 0), np.minimum(lead - at, last)
        window = start + lead - at
        key = ts.range_hashes(sums, window, window + DEPTH - EDGE) ^ ts.scramble(at.astype(np.uint64) + np.uint64(1))
        span = ts.range_hashes(sums, start + low, start + high + DEPTH) ^ ts.scramble((lead - low).astype(np.uint64))
        # Edge bytes that no string of the piece takes may lie outside the text; they are never looked at.
        around = np.r_[-EDGE:0, DEPTH - EDGE : DEPTH]
        edges = data[np.clip(window[:, None] + around, 0, len(data) - 1)]
        ends = np.arange(len(window) + 1, dtype=np.int32) * (2 * EDGE)
        columns = [key.view(np.int64), span.view(np.int64), anchor[block], content[block], copies[block]]
        small = [c.astype(np.int32) for c in (low, high, lead - at - low)]
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, columns + small), pa.Array.from_buffers(pa.binary(), len(window), [None, pa.py_buffer(ends), pa.py_buffer(edges)])],
            names=["window", "span", "anchor", "content", "copies", "low", "high", "lead", "edges"],
        )

    rows = listed(texts, chosen, ["first", "shape", "anchor", "content", "copies"])
    schema = "window long, span long, anchor long, content long, copies long, low int, high int, lead int, edges binary"
    return ts.map_batches(rows, ["parts", "text"], scan, schema)


def strings(chosen: DataFrame) -> DataFrame:
    """Hashes of all strings in the ``chosen`` pieces, numbered by ``shift`` within their block."""

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        window, anchor, content, copies, low, high, lead = (c.to_numpy().astype(np.int64) for c in batch.columns[:-1])
        data, base = ts.utf8_bytes(batch.column("edges"))
        sums = ts.prefix_hashes(data)
        for start in range(0, len(low), SOME_PIECES):
            piece, number = expanded((high - low + 1)[start : start + SOME_PIECES])
            piece += start
            # A string is the shared bytes with ``before`` of those to their left and the rest to their right.
            before = lead[piece] - number
            at = base[piece] + EDGE - before
            shared = ts.scramble(window[piece].view(np.uint64) + before.astype(np.uint64))
            hashes = ts.scramble(ts.range_hashes(sums, at, at + EDGE) + shared).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (hashes, anchor[piece], content[piece], low[piece] + number, copies[piece])],
                names=["string", "anchor", "content", "shift", "copies"],
            )

    columns = ["window", "anchor", "content", "copies", "low", "high", "lead", "edges"]
    return ts.map_batches(chosen, columns, scan, "string long, anchor long, content long, shift long, copies long")


def met_again(rows: DataFrame, key: str, content: str, copies: Column) -> DataFrame:
    """Rows whose ``key`` occurs more than once, and whether their contents are ``mixed``.

    The counts are stored first: joined to a stored table, rows of a very common key
    can be split over several tasks.
    """
    groups = rows.groupBy(key).agg(F.sum(copies).alias("n"), F.min(content).alias("least"), F.max(content).alias("most")).where("n > 1")
    return rows.join(cut_lineage(groups.select(key, (F.col("least") < F.col("most")).alias("mixed"))), key)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """For each text with repeats: text_key and ``spans``, the (start, end) of repeated strings' runs."""
    met = cut_lineage(met_again(blocks(texts), "anchor", "content", F.lit(1)))
    # A text that occurs in several rows has met itself; which row it is no longer matters.
    mixed = met.where("mixed").groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("text_key", "first", "shape")).alias("one")
    )
    mixed = cut_lineage(mixed.select("anchor", "content", "copies", "one.text_key", "one.first", "one.shape"))
    cut = cut_lineage(met_again(cut_lineage(pieces(texts, mixed)), "window", "span", F.col("copies")))
    same = W.partitionBy("string")
    found = (
        strings(cut.where("mixed"))
        .withColumn("again", (F.min("content").over(same) < F.max("content").over(same)) | (F.col("copies") > 1))
        .where("again")
        .groupBy("anchor", "content").agg(F.array_sort(F.collect_set("shift")).alias("shifts"))
    )
    # Strings that start side by side cover one run of bytes.
    runs = found.select("anchor", "content", F.inline(F.arrays_zip(
        F.array_except("shifts", F.transform("shifts", lambda s: s + 1)).alias("low"),
        F.array_except("shifts", F.transform("shifts", lambda s: s - 1)).alias("high"),
    )).alias("low", "high"))
    runs = runs.union(cut.where("NOT mixed").select("anchor", "content", "low", "high"))
    runs = cut_lineage(runs.groupBy("anchor", "content").agg(F.collect_list(F.struct("low", "high")).alias("runs")))
    partly = met.where("mixed").join(runs, ["anchor", "content"]).select(
        "text_key", F.explode(F.transform("runs", lambda r: F.struct((F.col("first") + r["low"]).alias("start"), (F.col("first") + r["high"] + DEPTH).alias("end")))).alias("span")
    )
    last = F.col("first") + F.floor(F.col("shape") / DEPTH)
    wholly = met.where("NOT mixed").select(
        "text_key", F.struct(F.col("first").cast("long").alias("start"), (last + DEPTH).cast("long").alias("end")).alias("span")
    )
    return wholly.union(partly).groupBy("text_key").agg(F.array_sort(F.collect_set("span")).alias("spans"))


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that sorted spans cover."""
    reach = np.maximum.accumulate(ends)
    new = np.r_[True, starts[1:] > reach[:-1]]
    return starts[new], reach[np.r_[new[1:], True]]


def remove_repeats(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """One row for each document: doc_id, n_bytes, n_removed, n_spans and kept_sha256.

    With ``keep_text`` also ``kept``, the remaining bytes: cuts may split characters.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))
    spans = cut_lineage(repeated_spans(rows.where(F.octet_length("text") >= DEPTH)))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        out = []
        for found, value in zip(batch.column(1), batch.column(2).cast(pa.large_binary())):
            data, removed, count = value.as_py(), 0, 0
            if found.is_valid:
                starts, ends = merged(*(found.values.field(i).to_numpy() for i in range(2)))
                edges = [0, *np.stack([starts, ends], 1).ravel().tolist(), len(data)]
                removed, count = int((ends - starts).sum()), len(starts)
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            else:
                kept = data
            out.append((len(data), removed, count, hashlib.sha256(kept).hexdigest(), kept))
        columns = [pa.array(c) for c in zip(*out)][: 5 if keep_text else 4]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names[: len(columns) + 1])

    schema = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_text
    marks = key_marks(spans, "text_key")
    cut = marked(rows, marks, "text_key").join(spans, "text_key", "left")
    whole = marked(rows, marks, "text_key", wanted=False)
    return ts.map_batches(cut.unionByName(whole, allowMissingColumns=True), ["doc_id", "spans", "text"], scan, schema)
