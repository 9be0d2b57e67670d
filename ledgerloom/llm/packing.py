"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut into whole sequences and one shorter first
piece. Only lengths matter for packing, so the driver gets a histogram: one count
for each length up to the capacity, whatever the size of the corpus.

Bin completion works on that histogram. It takes the longest piece left, enumerates
fillings of the room beside it that no other filling dominates, and repeats the chosen
one as often as the counts allow. Best-fit decreasing gives the first incumbent;
branches whose sequences so far plus the least number for the rest cannot beat the
incumbent are cut, and the search ends at the lower bound or after ``MOST_NODES`` steps.

The plan is a table of a few thousand ranges: which pieces of a length, by rank, go to
which sequences. Each task numbers its own pieces of each length, so no shuffle of
pieces is needed and a hot length is no burden.

Odd input: a NULL or empty text is a document of the end token alone. Repeated rows
are packed as documents of their own. An empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ledgerloom.llm import textscan as ts
from ledgerloom.llm import tokens
from ledgerloom.llm.tables import small_or_shuffled
from ledgerloom.session import cut_lineage

MOST_NODES = 6_000
#: Fillings tried at a node, and first companions examined to find them.
BRANCHES, COMPANIONS = 3, 48

#: How many pieces of each length one sequence takes, and how many such sequences.
Pattern = tuple[tuple[tuple[int, int], ...], int]


def fillings(counts: np.ndarray, room: int) -> list[dict[int, int]]:
    """Undominated ways to fill ``room``, least waste first, then longest pieces first."""
    upto = np.maximum.accumulate(np.where(counts[: room + 1] > 0, np.arange(room + 1), 0))
    if not upto[room]:
        return [{}]
    if upto[room] == room:
        return [{room: 1}]  # one piece that fits exactly dominates all other fillings
    firsts = np.flatnonzero(counts[: room + 1])[::-1]
    tried = []
    seconds = upto[room - firsts]
    seconds = np.where((seconds == firsts) & (counts[firsts] < 2), upto[np.maximum(seconds - 1, 0)], seconds)
    waste = room - firsts - seconds
    for i in np.argsort(waste, kind="stable")[:BRANCHES]:
        tried.append([int(firsts[i]), int(seconds[i])])
    if waste.min() > 0:
        for first in firsts[:COMPANIONS]:
            left = room - first
            middle = firsts[firsts <= min(first, left)]
            if len(middle):
                thirds = upto[left - middle]
                i = int(np.argmin(left - middle - thirds))
                tried.append([int(first), int(middle[i]), int(thirds[i])])
    out: dict[tuple, int] = {}
    for pieces in tried:
        own: dict[int, int] = defaultdict(int)
        left = room
        for piece in pieces:
            if piece and piece <= left and own[piece] < counts[piece]:
                own[piece] += 1
                left -= piece
        at = left
        while left and (piece := int(upto[min(at, left)])):  # what still fits, longest first
            more = min(left // piece, int(counts[piece]) - own[piece])
            own[piece] += more
            left -= more * piece
            at = piece - 1
        out.setdefault(tuple(sorted((-n, m) for n, m in own.items() if m)), left)
    ranked = sorted(out.items(), key=lambda x: (x[1], x[0]))
    return [{-n: m for n, m in filling} for filling, _ in ranked[:BRANCHES]]


def best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Best-fit decreasing over a histogram: the room beside the longest piece takes the longest that fit."""
    counts, plan = counts.copy(), []
    while len(left := np.flatnonzero(counts)):
        own, room, at = {}, capacity, int(left[-1])
        while at:
            if more := min(room // at, int(counts[at])):
                own[at], room = more, room - more * at
            fits = left[left <= min(room, at - 1)]
            at = int(fits[-1]) if len(fits) else 0
        times = min(int(counts[n]) // m for n, m in own.items())
        for n, m in own.items():
            counts[n] -= m * times
        plan.append((tuple(own.items()), times))
    return plan


def complete_bins(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Patterns that use up ``counts`` (of each length from 0) in as few sequences as found."""
    total = int((counts * np.arange(len(counts))).sum())
    best = best_fit(counts, capacity)
    fewest = sum(times for _, times in best)
    lower = -(-total // capacity)
    stack = [(counts, total, 0, None)]
    for _ in range(MOST_NODES):
        if not stack or fewest == lower:
            break
        counts, rest, used, path = stack.pop()
        if used + -(-rest // capacity) >= fewest:
            continue
        if not rest:
            fewest, best = used, []
            while path:
                best.append(path[0])
                path = path[1]
            continue
        longest = int(np.flatnonzero(counts)[-1])
        beside = counts.copy()
        beside[longest] -= 1
        for filling in reversed(fillings(beside, capacity - longest)):
            own = {**filling, longest: filling.get(longest, 0) + 1}
            times = min(int(counts[n]) // m for n, m in own.items())
            after = counts.copy()
            for n, m in own.items():
                after[n] -= m * times
            size = sum(n * m for n, m in own.items())
            stack.append((after, rest - size * times, used + times, ((tuple(own.items()), times), path)))
    return best


def ranges(plan: list[Pattern]) -> pd.DataFrame:
    """For each length, from which rank on its pieces go where."""
    rows, given, sequence = [], defaultdict(int), 0
    for pattern, times in plan:
        offset = 0
        for length, copies in pattern:
            rows.append((length, given[length], sequence, copies, offset))
            given[length] += copies * times
            offset += length * copies
        sequence += times
    table = pd.DataFrame(rows, columns=["length", "rank", "sequence", "copies", "offset"], dtype="int64")
    return table.sort_values(["length", "rank"], ignore_index=True)


def tokenised(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """Pieces of all documents, numbered by length within each task (``part``, ``nth``)."""
    sent = docs.sparkSession.sparkContext.broadcast(tokens.read_vocabulary(vocabulary))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.encoder(sent.value)
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in (small for whole in batches for small in ts.text_slices(whole)):
            rows, columns, pieces = [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = np.append(encode(text or ""), np.uint32(end_id)).astype("<u4")
                bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                    rows.append(row)
                    columns.append((piece, start, end - start, zlib.crc32(ids[start:end]), part, seen[end - start]))
                    seen[end - start] += 1
                    if keep_ids:
                        pieces.append(ids[start:end].astype(np.int32))
            names = ["piece", "start", "length", "ids_crc32", "part", "nth"]
            values = [pa.array(np.array(c, np.int64)) for c in zip(*columns)]
            out = dict(zip(["doc_id", *names], [batch.column(0).take(pa.array(rows)), *values]))
            if keep_ids:
                out["ids"] = pa.array(pieces, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(out)

    schema = f"doc_id {kind}, piece long, start long, length long, ids_crc32 long, part long, nth long"
    return docs.select("doc_id", "text").mapInArrow(run, schema + ", ids array<int>" * keep_ids)


def pack(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """One row for each piece: its document, place in it, length, checksum, ``sequence_id`` and ``offset``.

    ``vocabulary`` is the path of a byte-level BPE file. With ``keep_ids`` the
    rows also hold the token ids.
    """
    pieces = cut_lineage(tokenised(docs, vocabulary, capacity, end_id, keep_ids))
    counts = cut_lineage(pieces.groupBy("part", "length").count())
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("count")).collect():  # at most ``capacity`` rows
        histogram[length] = n
    plan = ranges(complete_bins(histogram, capacity))
    keys = plan["length"].to_numpy() * (1 << 50) + plan["rank"].to_numpy()
    where = plan[["rank", "sequence", "copies", "offset"]].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        first, sequence, copies, offset = where[np.searchsorted(keys, length * (1 << 50) + rank, "right") - 1].T
        ahead = rank.to_numpy() - first
        return pd.DataFrame({"sequence_id": sequence + ahead // copies, "offset": offset + ahead % copies * length.to_numpy()})

    earlier = F.sum("count").over(W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    before = cut_lineage(counts.select("part", "length", F.coalesce(earlier, F.lit(0)).alias("before")))
    ranked = pieces.join(small_or_shuffled(before, 2_000_000), ["part", "length"])
    placed = ranked.withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select(
        "doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32",
        "place.sequence_id", "place.offset", *["ids"] * keep_ids,
    )
