"""Exact Jaccard join on word shingles, searched through count-vector R-trees.

Two documents are linked when the sets of their five-word shingles have a
Jaccard similarity of at least 0.75. The result is exact; the steps only save work:

1. Documents with equal sets form one class, named by a hash of its set.
2. Two sets that similar share one of their first shingles in any common order,
   so each class is posted under that prefix of its set and met only there. For the
   smaller of two sets even fewer shingles will do. The most frequent shingles come
   last in the order, which keeps shared passages out of the prefixes; the order
   cannot change the result.
3. Shingles are hashed into groups; the counts of each group make a class a
   point. Summed coordinate minima of two points bound the overlap of their
   sets, and those of two boxes bound all pairs in them, so an R-tree over the
   classes that meet under a shingle skips most pairs. Shingles under which the same
   classes meet, such as those of a shared passage, make one meeting.
4. A bitmap of each set, with bits in proportion to its size, rules out most of the other
   pairs: two sets differ in at least as many shingles as their bitmaps do in bits.
   Surviving pairs are verified on the full sets. Each class first tries only the
   class that it meets most often; after that, only classes that are not connected
   yet are searched. A meeting that left no partner out is finished; the others are
   searched again for more. A large group of near copies thus costs about as many
   checks as it has members, and large meetings are dealt in blocks to many tasks.

Odd input: texts without words are linked with nothing; shorter texts than five
words count as one shingle. Repeated rows and repeated ids fall into one class.
A NULL id can be in a component but never names one, unless no other is there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ledgerloom.llm import textscan as ts
from ledgerloom.llm.tables import key_marks, marked, small_or_shuffled, whole_groups
from ledgerloom.operators.identity import connected_components
from ledgerloom.session import cut_lineage

SHINGLE = 5
#: Similarity of a link, as a fraction.
NUMERATOR, DENOMINATOR = 3, 4
#: Groups that shingles are hashed into, the dimensions of the R-tree.
GROUPS = 128
#: Bits for each shingle of a set in its bitmap, at least, and the fewest bits of one.
SHINGLE_BITS, LEAST_BITS = 2, 512
#: Bits of a shingle's hash by which classes meet. The others would not compress; a chance meeting only costs a comparison.
MEETING_BITS = np.uint64(0xFFFFFFFFFF000000)
#: Frequent shingles that are moved to the end of the order, at most.
MAX_FREQUENT = 20_000
FANOUT = 16
#: Classes of a meeting that are compared with each other, or with another block of it, at once.
BLOCK = 1024
#: Closest partners that a class tries in a block in the first round; later rounds take more until none is left out.
FIRST_PARTNERS = 4
#: Names and ids of classes to look up (16 bytes each) that are sent to all tasks, at most.
MAX_BROADCAST_MEMBERS = 1_000_000


def shingle_sets(texts: pa.Array, frequent: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct shingle hashes, in one array, and the offsets of each text's.

    Hashes stand in ascending order, those in the sorted array ``frequent`` last.
    """
    data, offsets = ts.utf8_bytes(texts)
    data = ts.LOWER[data]
    words = ts.find_spans(data, offsets, ts.SPACED_WORD)
    hashes = ts.range_hashes(ts.prefix_hashes(data), words.starts, words.ends)
    sizes = np.maximum(words.counts - SHINGLE + 1, np.minimum(words.counts, 1))
    offsets = np.r_[0, np.cumsum(sizes)]
    values = np.zeros(offsets[-1], np.uint64)
    first, rows = ts.window_rows(words, SHINGLE)
    values[np.repeat(words.counts >= SHINGLE, sizes)] = ts.window_hashes(hashes, SHINGLE)[first]
    for length in range(1, SHINGLE):
        short = np.flatnonzero(words.counts == length)
        values[offsets[short]] = ts.window_hashes(hashes, length)[words.row_first[short]] ^ np.uint64(length)
    for start, end in zip(offsets[:-1], offsets[1:]):
        values[start:end].sort()
    if frequent is not None and len(frequent):
        late = frequent[np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)] == values
        for row in np.unique(np.searchsorted(offsets, np.flatnonzero(late), "right") - 1):
            own, last = values[offsets[row] : offsets[row + 1]], late[offsets[row] : offsets[row + 1]]
            own[:] = np.r_[own[~last], own[last]]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[offsets[:-1][sizes > 0]] = True
    return values[new], np.r_[0, np.cumsum(new)][offsets]


def set_names(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each set that does not depend on its order."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(ts.scramble(values), out=sums[1:])
    return ts.scramble(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def count_vectors(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many shingles of each set fall into each group."""
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    cells = rows * GROUPS + (values % GROUPS).astype(np.int64)
    return np.bincount(cells, minlength=(len(offsets) - 1) * GROUPS).reshape(-1, GROUPS)


def pack(point: np.ndarray) -> bytes:
    """A count vector in as few bytes for each group as its largest count needs."""
    return point.astype(np.min_scalar_type(int(point.max()))).tobytes()


def unpack(points: pd.Series) -> np.ndarray:
    if len({len(p) for p in points}) == 1:
        return np.frombuffer(b"".join(points), f"u{len(points.iloc[0]) // GROUPS}").reshape(-1, GROUPS).astype(np.int32)
    return np.array([np.frombuffer(p, f"u{len(p) // GROUPS}") for p in points], np.int64).reshape(-1, GROUPS)


def bitmaps(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """A bitmap of each set; the number of its bits is a power of two."""
    sizes = np.diff(offsets)
    bits = np.array([max(LEAST_BITS, 1 << (SHINGLE_BITS * int(n) - 1).bit_length()) for n in sizes], np.int64)
    ends = np.cumsum(bits)
    filled = np.zeros(int(bits.sum()), bool)
    filled[np.repeat(ends - bits, sizes) + (values & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)] = True
    data = np.packbits(filled, bitorder="little").tobytes()
    return [data[(end - n) // 8 : end // 8] for end, n in zip(ends.tolist(), bits.tolist())]


def differing_bits(one: bytes, two: bytes) -> int:
    """In how many bits two bitmaps differ, once the larger one is folded to the size of the other."""
    a, b = sorted((np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)), key=len)
    return int(np.bitwise_count(a ^ np.bitwise_or.reduce(b.reshape(-1, len(a)))).sum())


def classes_of(docs: DataFrame) -> DataFrame:
    """Each document's id, the name of its set (NULL when empty), the set's size, its point and its bitmap."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        values, offsets = shingle_sets(batch.column(1))
        sizes = np.diff(offsets)
        names = pa.array(set_names(values, offsets), mask=sizes == 0)
        points = pa.array([pack(point) for point in count_vectors(values, offsets)], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), names, pa.array(sizes), points, pa.array(bitmaps(values, offsets), pa.binary())],
            names=["doc_id", "set", "n_shingles", "point", "bits"],
        )

    return ts.map_batches(docs, ["doc_id", "text"], scan, f"doc_id {kind}, set long, n_shingles long, point binary, bits binary")


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """The shingles found most often, sorted; at most MAX_FREQUENT, so safe to send to all tasks.

    Every slice of the corpus reports what several of its sets share.
    """

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        values, offsets = shingle_sets(batch.column(0))
        kept = np.unique(set_names(values, offsets), return_index=True)[1]
        once = np.zeros(len(offsets) - 1, bool)
        once[kept] = True
        found, counts = np.unique(values[np.repeat(once, np.diff(offsets))], return_counts=True)
        common = counts >= 4
        yield pa.RecordBatch.from_arrays([pa.array(found[common].view(np.int64)), pa.array(counts[common])], names=["shingle", "n"])

    counts = ts.map_batches(docs, ["text"], scan, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(MAX_FREQUENT).select("shingle").toPandas()
    return np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64))


def postings(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Each class under every shingle of the prefix that a similar set must touch.

    ``early`` marks the part of it that a set as large or larger must touch.
    """

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        values, offsets = shingle_sets(batch.column(0), frequent)
        sizes, names = np.diff(offsets), set_names(values, offsets)
        left_over = lambda top, bottom: sizes - (top * sizes + bottom - 1) // bottom + 1
        prefix, early = left_over(NUMERATOR, DENOMINATOR), left_over(2 * NUMERATOR, NUMERATOR + DENOMINATOR)
        prefix[sizes == 0] = 0
        again = np.ones(len(names), bool)
        again[np.unique(names, return_index=True)[1]] = False
        prefix[again] = 0
        rank = np.arange(len(values)) - np.repeat(offsets[:-1], sizes)
        chosen = rank < np.repeat(prefix, sizes)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array((values[chosen] & MEETING_BITS).view(np.int64)), pa.array(np.repeat(names, prefix)),
                pa.array(np.repeat(sizes, prefix).astype(np.int32)), pa.array((rank < np.repeat(early, sizes))[chosen]),
            ],
            names=["shingle", "set", "size", "early"],
        )

    return ts.map_batches(docs, ["text"], scan, "shingle long, set long, size int, early boolean")


def meetings(posted: DataFrame) -> DataFrame:
    """Postings of classes that meet another of similar size under a shingle, each once.

    In order of size, one of a class's neighbours is similar enough if any is.
    ``pivot`` is the least class of a meeting; meetings of the same classes have one name, ``meeting``.
    """
    near = W.partitionBy("shingle").orderBy("size", "set", F.desc("early"))
    fits = lambda small, large: DENOMINATOR * F.col(small) >= NUMERATOR * F.col(large)
    smaller = F.max(F.when(F.col("early"), F.col("size"))).over(near.rowsBetween(W.unboundedPreceding, -1))
    met = (
        posted.withColumns({"before": F.lag("set").over(near), "smaller": smaller, "larger": F.lead("size").over(near)})
        .where("before IS NULL OR before <> set")
        .where(fits("smaller", "size") | (F.col("early") & fits("size", "larger")))
    )
    whole = W.partitionBy("shingle")
    # Should different meetings get one name, they are held as one; no pair is lost.
    return met.select("set", "size", F.min("set").over(whole).alias("pivot"), F.bit_xor(F.xxhash64("set")).over(whole).alias("meeting"))


def full_sets(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The shingle set of each class in ``members`` (set, doc_id), stored."""

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        values, offsets = shingle_sets(batch.column(1))
        same = set_names(values, offsets) == batch.column(0).to_numpy(zero_copy_only=False)
        sets = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column(0), sets], names=["set", "shingles"]).filter(pa.array(same))

    members = cut_lineage(members)
    wanted = small_or_shuffled(members, MAX_BROADCAST_MEMBERS)
    texts = wanted.join(docs.select("doc_id", "text"), wanted["doc_id"].eqNullSafe(docs["doc_id"])).select("set", "text")
    found = cut_lineage(ts.map_batches(texts, ["set", "text"], scan, "set long, shingles array<long>"))
    # Only repeated rows give a set twice; without them the sets need no shuffle.
    return found if found.count() == members.count() else cut_lineage(found.dropDuplicates(["set"]))


def may_be_similar(overlap: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether two sets of these total sizes can be similar with at most this overlap."""
    return (NUMERATOR + DENOMINATOR) * overlap >= NUMERATOR * sizes


def tree(points: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """A packed R-tree: the order of its leaves and, for each level, boxes, least sizes and common labels (or -1)."""
    sizes = points.sum(1)
    order = np.lexsort((points[:, 0], labels, sizes))
    levels = [(points[order], sizes[order], labels[order])]
    while len(levels[-1][0]) > 1:
        boxes, least, label = levels[-1]
        at = np.arange(0, len(boxes), FANOUT)
        low, high = np.minimum.reduceat(label, at), np.maximum.reduceat(label, at)
        levels.append((np.maximum.reduceat(boxes, at), np.minimum.reduceat(least, at), np.where(low == high, low, -1)))
    return order, levels


def unconnected_pairs(
    points: np.ndarray, labels: np.ndarray, most: int, split: int = 0
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Pairs of points with different labels whose sets may be similar, by packed R-trees.

    With ``split``, only points before that row are paired with those from it on.
    Each point keeps its ``most`` closest partners; the last value tells whether any was left out.
    """
    one, first = tree(points[:split] if split else points, labels[:split] if split else labels)
    two, second = tree(points[split:], labels[split:]) if split else (one, first)
    height = max(len(first), len(second))
    level_of = lambda levels, at: levels[min(at, len(levels) - 1)]
    left, right = np.zeros(1, int), np.zeros(1, int)
    for level in range(height - 1, -1, -1):
        (boxes, least, label), (others, other_least, other_label) = level_of(first, level), level_of(second, level)
        overlap = np.concatenate(
            [np.minimum(boxes[left[i : i + 4096]], others[right[i : i + 4096]]).sum(1) for i in range(0, len(left), 4096)]
            or [np.zeros(0, int)]
        )
        near = may_be_similar(overlap, least[left] + other_least[right])
        near &= (label[left] != other_label[right]) | (label[left] < 0)
        left, right, overlap = left[near], right[near], overlap[near]
        if level:
            # A tree that is lower than the other one waits at its root.
            steps = [np.arange(FANOUT) if level < len(levels) else np.zeros(1, int) for levels in (first, second)]
            left = np.repeat(left[:, None] * len(steps[0]) + steps[0], len(steps[1]), axis=1).ravel()
            right = np.tile(right[:, None] * len(steps[1]) + steps[1], (1, len(steps[0]))).ravel()
            inside = (left < len(level_of(first, level - 1)[0])) & (right < len(level_of(second, level - 1)[0]))
            inside &= bool(split) | (left <= right)
            left, right = left[inside], right[inside]
    ranked = np.lexsort((-overlap, left))
    left, right = left[ranked], right[ranked]
    place = np.arange(len(left)) - np.searchsorted(left, left)
    kept = place < most
    return one[left[kept]], two[right[kept]] + split, not kept.all()


def search(met: DataFrame, most: int) -> DataFrame:
    """Candidate pairs (a, b) of classes that meet but are not connected yet.

    A meeting at which partners were left out comes as ``a`` without ``b``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in whole_groups(batches, ["meeting", "part"]):
            yield from blocks(pdf)

    def blocks(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        names, meetings, parts, sides, labels = (rows[c].to_numpy() for c in ("set", "meeting", "part", "side", "label"))
        points = unpack(rows["point"])
        sizes = points.sum(1)
        bounds = np.flatnonzero(np.r_[True, (meetings[1:] != meetings[:-1]) | (parts[1:] != parts[:-1]), True])
        length = np.repeat(np.diff(bounds), np.diff(bounds))
        # Meetings that fill no more than one leaf are compared side by side, all at once.
        small = (length <= FANOUT) & (parts == 0)
        for step in range(1, FANOUT):
            first = np.flatnonzero((meetings[step:] == meetings[:-step]) & (labels[step:] != labels[:-step]) & small[step:] & small[:-step])
            near = may_be_similar(np.minimum(points[first], points[first + step]).sum(1), sizes[first] + sizes[first + step])
            yield pd.DataFrame({"a": names[first[near]], "b": names[first[near] + step]})
        for start, end in zip(bounds[:-1], bounds[1:]):
            if not small[start]:
                own = np.unique(labels[start:end], return_inverse=True)[1]
                split = int(np.searchsorted(sides[start:end], 1)) % (end - start)
                a, b, cut = unconnected_pairs(points[start:end], own, most, split)
                yield pd.DataFrame({"a": names[start + a], "b": names[start + b]})
                if cut:
                    yield pd.DataFrame({"a": meetings[start : start + 1], "b": pd.array([None], "Int64")})

    dealt = met.repartition("meeting", "part").sortWithinPartitions("meeting", "part", "side")
    found = dealt.select("meeting", "part", "side", "set", "label", "point").mapInPandas(run, "a long, b long")
    return found.select(F.when(F.col("b").isNull(), F.col("a")).otherwise(F.least("a", "b")).alias("a"), F.when(F.col("b").isNotNull(), F.greatest("a", "b")).alias("b")).where("b IS NULL OR a < b").distinct()


def closer(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Those of the stored pairs that may be similar by their bitmaps.

    Unless there are too many pairs, the bitmaps of ``a`` meet them where they are stored.
    """

    def bounded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            apart = np.array([differing_bits(one, two) for one, two in zip(pdf["bits"], pdf["other"])], np.int64)
            sizes = pdf["sizes"].to_numpy()
            yield pdf.loc[may_be_similar((sizes - apart) // 2, sizes), ["a", "b"]]

    one = points.select(F.col("set").alias("a"), "bits", "n_shingles")
    two = points.select(F.col("set").alias("b"), F.col("bits").alias("other"), F.col("n_shingles").alias("more"))
    # Sets of too different sizes need no look at their bitmaps.
    least, sizes = F.least("n_shingles", "more"), F.col("n_shingles") + F.col("more")
    both = one.join(small_or_shuffled(pairs, MAX_BROADCAST_MEMBERS), "a").join(two, "b").where((NUMERATOR + DENOMINATOR) * least >= NUMERATOR * sizes)
    return both.select("a", "b", "bits", "other", sizes.alias("sizes")).mapInPandas(bounded, "a long, b long")


def first_tries(met: DataFrame) -> DataFrame:
    """Each class with the least class that it meets most often."""
    often = met.where("set > pivot").groupBy("set", "pivot").count().groupBy("set")
    return often.agg(F.max_by("pivot", F.struct("count", "pivot")).alias("pivot")).select(F.col("pivot").alias("a"), F.col("set").alias("b"))


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the stored pairs whose full sets are similar enough.

    Sets are far larger than pairs, so only those that a pair names are shuffled, and
    those of ``b`` meet their pairs where they are stored unless there are too many pairs.
    """
    one = marked(sets.select(F.col("set").alias("a"), F.col("shingles").alias("sa")), key_marks(pairs, "a"), "a")
    two = sets.select(F.col("set").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb"))
    return (
        two.join(small_or_shuffled(pairs, MAX_BROADCAST_MEMBERS), "b").join(one, "a")
        .where((NUMERATOR + DENOMINATOR) * shared >= NUMERATOR * (F.size("sa") + F.size("sb")))
        .select(F.col("a").alias("src"), F.col("b").alias("dst"))
    )


def open_meetings(met: DataFrame, labels: DataFrame, points: DataFrame) -> DataFrame:
    """The meetings at which not all classes carry one label yet.

    A meeting of more than BLOCK classes is dealt in parts: each block of it by
    itself, and each two blocks, with ``side`` telling them apart.
    """
    named = met.join(labels, met["set"] == labels["node"], "left").select(
        "meeting", "set", "size", F.coalesce("component", "set").alias("label")
    )
    whole, sized = W.partitionBy("meeting"), W.partitionBy("meeting").orderBy("size", "set")
    block = F.floor((F.row_number().over(sized) - 1) / BLOCK)
    placed = named.withColumns({
        "low": F.min("label").over(whole), "high": F.max("label").over(whole), "block": block, "last": F.floor((F.count("*").over(whole) - 1) / BLOCK),
    }).where("low < high")
    # Two blocks i <= j make part i * (last + 1) + j.
    other = F.sequence(F.lit(0).cast("long"), F.col("last"))
    part = lambda j: F.struct((F.least("block", j) * (F.col("last") + 1) + F.greatest("block", j)).alias("part"), (F.col("block") > j).cast("int").alias("side"))
    dealt = placed.select("meeting", "set", "label", F.inline(F.transform(other, part)))
    return dealt.join(points.select("set", "point"), "set")


def grouped(docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id, set, n_shingles and the name of its component, ``group``."""
    classes = cut_lineage(classes_of(docs))
    met = cut_lineage(meetings(postings(docs, frequent_shingles(docs))))
    found = classes.where("set IS NOT NULL").groupBy("set").agg(F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", "point", "bits")])
    found = found.join(met.select("set").distinct(), "set", "left_semi")
    points = cut_lineage(found)
    firsts = points.select("set", "doc_id")

    fresh = cut_lineage(closer(cut_lineage(first_tries(met)), points))
    met = cut_lineage(met.select("meeting", "set", "size").distinct())
    tested, sets, links, most = fresh.limit(0), None, None, FIRST_PARTNERS
    while True:
        needed = firsts.join(fresh.select(F.explode(F.array("a", "b")).alias("set")).distinct(), "set", "left_semi")
        more = full_sets(docs, needed.join(sets.select("set"), "set", "left_anti") if sets else needed)
        sets = sets.union(more) if sets else more
        similar = cut_lineage(verified(fresh, sets))
        links = links.union(similar) if links else similar
        labels = cut_lineage(connected_components(links))
        tested = tested.union(fresh)
        if met is None:
            break
        pairs = cut_lineage(search(open_meetings(met, labels, points), most))
        fresh = cut_lineage(closer(pairs.where("b IS NOT NULL"), points).join(tested, ["a", "b"], "left_anti"))
        # All pairs of the other meetings are connected or in ``fresh``.
        unfinished = pairs.where("b IS NULL").select(F.col("a").alias("meeting"))
        met = None if unfinished.isEmpty() else cut_lineage(met.join(unfinished, "meeting", "left_semi"))
        most *= 16

    labelled = classes.join(labels, classes["set"] == labels["node"], "left")
    return labelled.select("doc_id", "set", "n_shingles", F.coalesce("component", "set").alias("group"))


def components(docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id, n_shingles and component_id, its component's smallest id."""
    own = grouped(docs)
    least = own.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("least"))
    return own.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each component, that with the smallest id; unlinked documents all stay."""
    columns = docs.columns
    own = cut_lineage(grouped(docs.select("doc_id", "text"))).where("group IS NOT NULL")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "set"))
    chosen = own.groupBy("group").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1")
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("set") == F.col("first.set"))
    members = own.join(chosen, "group").groupBy("doc_id", "set").agg(F.bool_and(is_first).alias("stays"), F.count("*").alias("rows"))
    members = cut_lineage(members.where("NOT stays OR rows > 1").withColumnsRenamed({"doc_id": "member", "set": "member_set"}))

    plain = docs.select(*[F.col(f"`{c}`").alias(f"carry{i}") for i, c in enumerate(columns)], F.col("text").alias("scanned"))
    names = {c.lower(): f"carry{i}" for i, c in enumerate(columns)}

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        values, offsets = shingle_sets(batch.column("scanned"))
        own_sets = pa.array(set_names(values, offsets), mask=np.diff(offsets) == 0)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], own_sets], names=[*batch.schema.names[:-1], "own_set"])

    kinds = [f"carry{i} {plain.schema[i].dataType.simpleString()}" for i in range(len(columns))]
    rows = ts.map_batches(plain, plain.columns, scan, ", ".join([*kinds, "own_set long"]))

    def same(marks: DataFrame):
        return (rows["own_set"] == marks["member_set"]) & rows[names["doc_id"]].eqNullSafe(marks["member"])

    found = small_or_shuffled(members, MAX_BROADCAST_MEMBERS)
    kept = rows.join(found, same(found), "left_anti")
    # Of rows that repeat both id and text, any one may stay.
    repeated = cut_lineage(members.where("stays"))
    if not repeated.isEmpty():
        found = small_or_shuffled(repeated, MAX_BROADCAST_MEMBERS)
        kept = kept.union(rows.join(found, same(found), "left_semi").dropDuplicates([names["doc_id"], "own_set"]))
    return kept.select(*[F.col(f"carry{i}").alias(c) for i, c in enumerate(columns)])
