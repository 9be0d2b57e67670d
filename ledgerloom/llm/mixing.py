"""Mix sources to target weights, where a document may belong to several sources.

Documents are summed up by membership pattern, the set of sources they belong to.
A min-cost flow then routes each pattern's words to the quotas of its sources.
Reading a pattern again costs more each time, so repetition is spread as evenly
as the quotas allow. As only these costs differ, the flow is found by one maximum
flow for each reading: the first uses every word once, the next add repeats.

Each pattern's words are then taken as whole readings of all its documents plus
some documents once more, in the order of a seeded hash. Which these are follows
from sums by hash range, so no task holds or sorts a whole pattern: only the range
in which the words run out is gone through document by document.

Sources and patterns pass the driver, documents don't.

Odd input: a NULL source is a source like others. A document without sources or
words is never taken. Repeated rows count and are drawn one by one. An empty table
gives empty results.
"""

from __future__ import annotations

from collections import deque

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from pyspark.sql.types import StructType

from ledgerloom.llm.tables import small_or_shuffled
from ledgerloom.session import cut_lineage

#: A document is read this many times at most.
READINGS = 3
#: Documents of a pattern in one hash range, on average.
RANGE_ROWS = 2_000


def word_count(text: Column) -> Column:
    """Words of a text, divided by white space; 0 if it is NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], total: int, weights: tuple[int, ...]) -> dict[str | None, float]:
    """Share ``total`` words among sources by weight, none above ``READINGS`` times its size.

    ``weights`` repeat over the sources in the order of their code points, NULL last.
    """
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    open_weights = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    while open_weights:
        unit = (total - sum(targets.values())) / sum(open_weights.values())
        full = [s for s, weight in open_weights.items() if weight * unit >= READINGS * sizes[s]]
        if not full:
            return targets | {s: weight * unit for s, weight in open_weights.items()}
        for s in full:
            targets[s] = float(READINGS * sizes[s])
            del open_weights[s]
    return targets


class Flow:
    """A network whose edges lie in pairs, so edge ``e ^ 1`` leads back."""

    def __init__(self, nodes: int):
        self.edges: list[list[int]] = [[] for _ in range(nodes)]
        self.ends: list[int] = []
        self.room: list[int] = []

    def add(self, start: int, end: int, room: int) -> int:
        for node, other, free in ((start, end, room), (end, start, 0)):
            self.edges[node].append(len(self.ends))
            self.ends.append(other)
            self.room.append(free)
        return len(self.ends) - 2

    def fill(self, source: int, sink: int) -> None:
        """Send as much as fits, along shortest paths first."""
        while True:
            depth = {source: 0}
            queue = deque([source])
            while queue:
                node = queue.popleft()
                for e in self.edges[node]:
                    if self.room[e] and self.ends[e] not in depth:
                        depth[self.ends[e]] = depth[node] + 1
                        queue.append(self.ends[e])
            if sink not in depth:
                return
            tried = [0] * len(self.edges)
            path: list[int] = []
            node = source
            while True:
                if node == sink:
                    amount = min(self.room[e] for e in path)
                    for e in path:
                        self.room[e] -= amount
                        self.room[e ^ 1] += amount
                    path, node = [], source
                while tried[node] < len(self.edges[node]):
                    e = self.edges[node][tried[node]]
                    if self.room[e] and depth.get(self.ends[e]) == depth[node] + 1:
                        path.append(e)
                        node = self.ends[e]
                        break
                    tried[node] += 1
                else:
                    if node == source:
                        break
                    node = self.ends[path.pop() ^ 1]
                    tried[node] += 1


def route(patterns: list[tuple[list[str | None], int]], quotas: dict[str | None, float]) -> list[int]:
    """Words to take from each pattern of (sources, words), so that quotas are met with least repetition."""
    place = {s: 2 + len(patterns) + i for i, s in enumerate(quotas)}
    flow = Flow(2 + len(patterns) + len(quotas))
    for s, quota in quotas.items():
        flow.add(place[s], 1, round(quota))
    for i, (members, words) in enumerate(patterns):
        for s in members:
            flow.add(2 + i, place[s], READINGS * words)
    taken = [0] * len(patterns)
    readings = []
    for _ in range(READINGS):
        readings.append([flow.add(0, 2 + i, words) for i, (_, words) in enumerate(patterns)])
        flow.fill(0, 1)
    for edges in readings:
        taken = [t + flow.room[e ^ 1] for t, e in zip(taken, edges)]
    return taken


def run_out(rows: DataFrame) -> DataFrame:
    """Go through the documents where a pattern's words run out and take each that fits in ``left`` words.

    One that doesn't fit is taken too if the ``words`` from here on can't fill the
    gap and it comes closer.
    """

    def draw(batches):
        pattern, left, words = None, 0, 0
        for batch in batches:
            more = []
            for own, size, start, total in zip(*(batch.column(c).to_pylist() for c in ("pattern", "size", "left", "words"))):
                if own != pattern:
                    pattern, left, words = own, start, total
                words -= size
                taken = size <= left or size - left < left - words
                left -= size * taken
                more.append(int(taken))
            copies = pc.add(batch.column("readings"), pa.array(more, pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("kept"), batch.column("size"), copies], ["kept", "size", "copies"])

    schema = StructType([rows.schema["kept"], *StructType.fromDDL("size long, copies long")])
    dealt = rows.repartition("pattern").sortWithinPartitions("pattern", "range", "place", "size")
    return dealt.mapInArrow(draw, schema)


def mix(docs: DataFrame, members: Column, size: str, key: str, weights: tuple[int, ...] = (5, 2, 1), seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """How many ``copies`` of each document the mix takes; and the ``target`` of each ``source`` with its ``source_size``.

    ``docs`` is read several times, so it should be stored and narrow: ``size``
    (long) and ``key``, from which the seeded order follows, are enough. It comes
    back with all its columns.
    """
    spark = docs.sparkSession
    sources = F.array_distinct(F.coalesce(members, F.array().cast("array<string>")))
    place = F.xxhash64(F.lit(seed), F.col(key))
    rows = docs.select(F.struct(*docs.columns).alias("kept"), F.coalesce(size, F.lit(0)).alias("size"), F.array_sort(sources).alias("members"), place.alias("place"))
    rows = rows.withColumn("pattern", F.to_json(F.struct("members")))
    ranges = rows.groupBy("pattern").agg(F.ceil(F.count("*") / RANGE_ROWS).alias("ranges"))
    rows = rows.join(small_or_shuffled(cut_lineage(ranges)), "pattern").withColumn("range", F.pmod("place", "ranges"))
    sums = cut_lineage(rows.groupBy("pattern", "range").agg(F.sum("size").alias("words"), F.first("members").alias("members")))
    patterns = sums.groupBy("pattern").agg(F.sum("words"), F.first("members")).collect()
    sizes: dict[str | None, int] = {}
    for _, words, own in patterns:
        for s in own:
            sizes[s] = sizes.get(s, 0) + words
    targets = source_targets(sizes, sum(words for _, words, own in patterns if own), weights)
    taken = route([(own, words) for _, words, own in patterns], targets)
    plan = [(name, t // max(1, words), t % max(1, words)) for (name, words, _), t in zip(patterns, taken)]
    plan = spark.createDataFrame(plan, "pattern string, readings long, rest long")

    along = W.partitionBy("pattern").orderBy("range")
    words = {"before": F.sum("words").over(along) - F.col("words"), "words": F.sum("words").over(along.rowsBetween(0, 1))}
    last = F.max(F.struct("range", (F.col("rest") - F.col("before")).alias("left"), "words")).alias("last")
    ends = sums.withColumns(words).join(plan, "pattern").where("before <= rest").groupBy("pattern", "readings").agg(last)
    ends = cut_lineage(ends.select("pattern", "readings", F.col("last.range").alias("end"), "last.left", "last.words"))
    # The range in which the words run out and the next one, should its documents not fit.
    placed = rows.join(small_or_shuffled(ends), "pattern").withColumn("open", F.col("range").between(F.col("end"), F.col("end") + 1))
    whole = placed.where(~F.col("open")).select("kept", "size", (F.col("readings") + (F.col("range") < F.col("end")).cast("long")).alias("copies"))
    chosen = whole.union(run_out(placed.where("open"))).select("kept.*", F.when(F.col("size") > 0, F.col("copies")).otherwise(0).alias("copies"))
    return chosen, spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "source string, source_size long, target double")
