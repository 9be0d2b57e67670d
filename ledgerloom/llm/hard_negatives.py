"""Hard negatives for contrastive training: rows of other labels that score almost like a positive.

Candidates are stored as Parquet blocks of ``BLOCK_ROWS`` vectors with one label.
They are cut along a Hilbert curve through the vector space, so a block's vectors
lie close together, and each block carries a zone map: the least and greatest value
of every dimension. Interval arithmetic on a zone map bounds the scores that an
anchor can reach in the block. Only blocks whose bounds meet one of the anchor's
score windows have their vectors unpacked and scored for it.

Anchors are searched in bundles of ``BUNDLE_ROWS``, each against all blocks: first
for their positives, then for the negatives in the windows that these open. One
bundle is in memory at a time, and each task returns a few rows for each window.
Hot labels and common vectors make more blocks, never larger ones.

Odd input: rows take no part if their label or vector is NULL, if an entry is
NULL, NaN, infinite or as a whole number at least 2^28, or if the vector is empty
or shorter or longer than most. Rows with one id are searched and found one by one,
but never for each other. Ties go to the smaller id. Without anchors or positives
the result is empty.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ledgerloom.session import checkpoint_root

BLOCK_ROWS = 256
BUNDLE_ROWS = 8192
#: Anchors scored at once within a task.
SLICE = 1024
#: Steps into which the curve divides each dimension, as a power of two.
CURVE_BITS = 2
MAX_ENTRY = 2**28
ANY = 2**62
BLOCK = "label long, low array<int>, high array<int>, ids array<long>, entries array<int>"


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * entry)`` of each entry; NULL if the vector can't be used."""
    scaled = F.transform(vector, lambda v: F.floor(F.when(F.abs(v) < float("inf"), v.cast("double") * scale)))
    usable = (F.size(vector) > 0) & F.forall(scaled, lambda v: F.coalesce(F.abs(v) < MAX_ENTRY, F.lit(False)))
    return F.when(usable, F.transform(scaled, lambda v: v.cast("int")))


def curve_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Where cells (rows, dimensions) of a grid lie on a Hilbert curve, as bytes that sort in its order."""
    x = cells.T.astype(np.uint32)
    for level in range(bits - 1, 0, -1):
        half, below = np.uint32(1 << level), np.uint32((1 << level) - 1)
        for axis in range(len(x)):
            upper = (x[axis] & half) != 0
            change = np.where(upper, below, (x[0] ^ x[axis]) & below)
            x[0] ^= change
            x[axis] ^= np.where(upper, 0, change).astype(np.uint32)
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.uint32)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & np.uint32(1 << level), np.uint32((1 << level) - 1), np.uint32(0))
    x ^= turn
    levels = np.arange(bits - 1, -1, -1, dtype=np.uint32)
    order = (x.T[:, None, :] >> levels[None, :, None]) & 1
    return np.packbits(order.reshape(len(cells), -1).astype(np.uint8), axis=1)


def matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def with_place(rows: DataFrame, step: float) -> DataFrame:
    """Add each vector's ``place`` on the curve; a cell is ``step`` wide, the outer ones are open."""

    def add(batches):
        for batch in batches:
            if batch.num_rows:
                cells = np.floor(matrix(batch.column("x")) / step) + (1 << CURVE_BITS >> 1)
                places = curve_places(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([p.tobytes() for p in places], pa.binary())], [*batch.schema.names, "place"])

    return rows.mapInArrow(add, "id long, label long, x array<int>, place binary")


def block(label: int, ids: np.ndarray, entries: np.ndarray) -> dict:
    return {"label": label, "low": entries.min(axis=0), "high": entries.max(axis=0), "ids": ids, "entries": entries.ravel()}


def stored_blocks(rows: DataFrame, folder: str) -> DataFrame:
    """Write (id, label, x) as blocks along the curve."""
    step = rows.select(F.explode("x").alias("v")).agg(F.avg(F.abs("v"))).first()[0] or 1.0

    def cut(batches):
        for batch in batches:
            labels, ids, entries = batch.column("label").to_numpy(), batch.column("id").to_numpy(), matrix(batch.column("x"))
            ends = [0, *(np.flatnonzero(np.diff(labels)) + 1), len(labels)]
            out = [
                block(int(labels[at]), ids[at : min(at + BLOCK_ROWS, end)], entries[at : min(at + BLOCK_ROWS, end)])
                for start, end in zip(ends, ends[1:]) for at in range(start, end, BLOCK_ROWS)
            ]
            types = [pa.int64(), *[pa.list_(t) for t in (pa.int32(), pa.int32(), pa.int64(), pa.int32())]]
            names = ["label", "low", "high", "ids", "entries"]
            yield pa.RecordBatch.from_arrays([pa.array([b[n] for b in out], t) for n, t in zip(names, types)], names)

    placed = with_place(rows, step).repartitionByRange("label", "place", "id").sortWithinPartitions("label", "place", "id")
    placed.select("id", "label", "x").mapInArrow(cut, BLOCK).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of integer matrices, exactly, in the smallest type that holds all partial sums."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


@dataclass
class Windows:
    """For each anchor, the score ranges in which its ``most`` best rows are wanted."""

    ids: np.ndarray
    labels: np.ndarray
    entries: np.ndarray
    #: Lowest and highest score: (anchors, windows).
    low: np.ndarray
    high: np.ndarray
    #: Whether rows of the anchor's own label are wanted, or those of all others.
    own_label: bool
    most: int


def bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with vectors between ``low`` and ``high``."""
    rising, falling = np.maximum(anchors, 0), np.minimum(anchors, 0)
    ends = np.stack([low, high])
    up, down = product(rising, ends), product(falling, ends)
    return up[:, 0] + down[:, 1], up[:, 1] + down[:, 0]


class Search:
    """The best rows of each window among the blocks seen so far."""

    def __init__(self, windows: Windows):
        self.w, self.low, self.scored = windows, windows.low.copy(), 0
        self.found = [np.empty((3, 0), np.int64)]
        self.held = 0

    def add(self, label: int, low: np.ndarray, high: np.ndarray, ids: pa.Scalar, entries: pa.Scalar) -> None:
        """Search a block for the anchors that its zone map can't rule out."""
        w = self.w
        asked = np.flatnonzero((w.labels == label) == w.own_label)
        least, greatest = bounds(w.entries[asked], low, high)
        wanted = ((greatest[:, None] >= self.low[asked]) & (least[:, None] <= w.high[asked])).any(axis=1)
        asked = asked[wanted]
        if not len(asked):
            return
        self.scored += len(asked)
        ids = ids.values.to_numpy()
        vectors = entries.values.to_numpy().reshape(len(ids), -1)
        for start in range(0, len(asked), SLICE):
            part = asked[start : start + SLICE]
            scores = product(w.entries[part], vectors)
            fits = (scores >= self.low[part].min(axis=1)[:, None]) & (scores <= w.high[part].max(axis=1)[:, None])
            fits &= w.ids[part][:, None] != ids
            a, row = np.nonzero(fits)
            score, anchor = scores[a, row], part[a]
            for k in range(w.low.shape[1]):
                inside = np.flatnonzero((score >= self.low[anchor, k]) & (score <= w.high[anchor, k]))
                self.found.append(np.stack([anchor[inside] * w.low.shape[1] + k, score[inside], ids[row[inside]]]))
                self.held += len(inside)
            if self.held > 4 * w.low.size * w.most + 100_000:
                self.best()

    def best(self) -> np.ndarray:
        """Keep the best of each window: (window, score, id). Later rows must score as well as the last of them."""
        found = np.concatenate(self.found, axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        start = np.searchsorted(found[0], found[0])
        rank = np.arange(found.shape[1]) - start
        last = found[:, rank == self.w.most - 1]
        self.low.reshape(-1)[last[0]] = last[1]
        self.found, self.held = [found[:, rank < self.w.most]], 0
        return self.found[0]


def search(blocks: DataFrame, windows: Windows) -> DataFrame:
    """The best rows of each window: (window, rank, id, score)."""

    def scan(batches):
        found = Search(windows)
        for batch in batches:
            low, high = matrix(batch.column("low")), matrix(batch.column("high"))
            for i, label in enumerate(batch.column("label").to_pylist()):
                found.add(label, low[i], high[i], batch.column("ids")[i], batch.column("entries")[i])
        window, score, own = found.best()
        yield pa.RecordBatch.from_arrays([pa.array(window), pa.array(own), pa.array(score)], ["window", "id", "score"])

    rank = F.row_number().over(W.partitionBy("window").orderBy(F.desc("score"), "id"))
    best = blocks.mapInArrow(scan, "window long, id long, score long")
    return best.withColumn("rank", rank).where(F.col("rank") <= windows.most)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and positive, the best rows of other labels with ``percent`` to 100% of the positive's score.

    ``rows`` has (id, label, x), with integer vectors as ``whole_numbers`` makes
    them. Gives anchor_id, positive_id, rank, negative_id and both scores.
    """
    spark = rows.sparkSession
    folder = f"{checkpoint_root(spark)}/negatives-{uuid.uuid4().hex}"
    usable = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), "x").where("id IS NOT NULL AND label IS NOT NULL AND x IS NOT NULL")
    lengths = usable.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    usable = usable.where(F.size("x") == (lengths["size"] if lengths else 0))
    blocks = stored_blocks(usable, f"{folder}/blocks")
    anchors = usable.where(is_anchor)
    bundles = -(-anchors.count() // BUNDLE_ROWS)
    anchors.repartition(max(1, bundles)).withColumn("bundle", F.spark_partition_id()).write.partitionBy("bundle").parquet(f"{folder}/anchors")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for number in range(bundles):
        own = spark.read.schema("id long, label long, x array<int>, bundle int").parquet(f"{folder}/anchors").where(F.col("bundle") == number)
        table = own.drop("bundle").toArrow().combine_chunks()
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        if not len(ids):
            continue
        entries = matrix(table["x"].combine_chunks())
        everything = np.full((len(ids), 1), ANY)
        near = search(blocks, Windows(ids, labels, entries, -everything, everything, True, positives)).toArrow()
        anchor, slot = near["window"].to_numpy(), near["rank"].to_numpy() - 1
        score = near["score"].to_numpy()
        low, high = np.full((len(ids), positives), ANY), np.full((len(ids), positives), -ANY)
        low[anchor, slot], high[anchor, slot] = -(-percent * score // 100), score
        pairs = pa.table({"window": anchor * positives + slot, "anchor_id": ids[anchor], "positive_id": near["id"], "positive_score": score})
        found = search(blocks, Windows(ids, labels, entries, low, high, False, negatives))
        found = found.join(F.broadcast(spark.createDataFrame(pairs)), "window")
        found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.parquet(f"{folder}/found/{number}")
    parts = [f"{folder}/found/{number}" for number in range(bundles)]
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)
