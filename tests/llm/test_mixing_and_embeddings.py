"""Source mixing, hard negatives and whitening against plain versions, on made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import hard_negatives, mixing, whitening

INFINITY = float("inf")


def test_targets_share_by_weight_up_to_three_readings():
    assert mixing.source_targets({"b": 100, "a": 10, None: 90}, 200, (5, 2, 1)) == {"a": 30.0, "b": 340 / 3, None: 170 / 3}
    assert mixing.source_targets({"a": 0}, 0, (5, 2, 1)) == {"a": 0.0}
    assert mixing.source_targets({}, 0, (5, 2, 1)) == {}


def cheapest(patterns, quotas):
    """Least cost of meeting as much of the quotas as possible, by trying all splits of each pattern."""
    best = (0, 0)
    states = {tuple([0] * len(quotas)): 0}
    names = list(quotas)
    for members, words in patterns:
        after = {}
        for state, cost in states.items():
            for first in range(3 * words + 1):
                for second in range(3 * words + 1 - first if len(members) > 1 else 1):
                    new = list(state)
                    for s, w in zip(members, (first, second)):
                        new[names.index(s)] += w
                    if all(n <= quotas[s] for n, s in zip(new, names)):
                        total = cost + sum(t // words for t in range(first + second))
                        after[tuple(new)] = min(total, after.get(tuple(new), total))
        states = after
    best = max((sum(state), -cost) for state, cost in states.items())
    return best


def test_flow_repeats_as_little_as_possible():
    pick = random.Random(3)
    for _ in range(60):
        quotas = {s: pick.randint(0, 6) for s in "abc"}
        patterns = [(sorted(pick.sample("abc", pick.randint(1, 2))), pick.randint(1, 3)) for _ in range(3)]
        taken = mixing.route(patterns, quotas)
        assert all(0 <= t <= 3 * words for t, (_, words) in zip(taken, patterns))
        cost = sum(n // words for t, (_, words) in zip(taken, patterns) for n in range(t))
        assert (sum(taken), -cost) == cheapest(patterns, quotas)


def test_mix_meets_targets_and_repeats_itself(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 200)
    pick = random.Random(1)
    rows = [(i, ["a", "b", "c", None][min(3, pick.randint(0, 7))], pick.randint(0, 60)) for i in range(3000)]
    rows += [(None, "a", None), (None, "a", 5), (5000, "d", 0), (5001, "b", 2000), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(3).cache()
    chosen, sources = mixing.mix(docs, F.array("source"), "size", "doc_id")
    got = chosen.collect()
    assert len(got) == len(rows) and chosen.columns == ["doc_id", "source", "size", "copies"]
    targets = {r.source: r.target for r in sources.collect()}
    assert sum(targets.values()) == pytest.approx(sum(s or 0 for *_, s in rows))
    taken = defaultdict(int)
    for r in got:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * (r.size or 0)
    assert all(abs(taken[s] - t) <= 60 for s, t in targets.items())
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(docs.repartition(5), F.array("source"), "size", "doc_id")[0].collect()))


def test_documents_of_several_sources_fill_the_quota_that_lacks_words(spark):
    rows = [(i, ["a"] if i < 50 else ["a", "b"], 10) for i in range(100)] + [(200, None, 10), (201, [], 10)]
    docs = spark.createDataFrame(rows, "doc_id long, lists array<string>, size long").cache()
    chosen, sources = mixing.mix(docs, F.col("lists"), "size", "doc_id", weights=(1, 1))
    assert {r.source: r.target for r in sources.collect()} == {"a": 500.0, "b": 500.0}
    assert {r.doc_id: r.copies for r in chosen.collect()} == {i: int(i < 100) for i in [*range(100), 200, 201]}


def test_mixing_an_empty_table(spark):
    chosen, sources = mixing.mix(spark.createDataFrame([], "doc_id long, source string, size long"), F.array("source"), "size", "doc_id")
    assert chosen.count() == sources.count() == 0


def test_neighbours_on_the_curve_touch():
    for dimensions, bits in ((2, 3), (3, 2), (5, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
        places = [p.tobytes() for p in hard_negatives.curve_places(cells, bits)]
        walk = cells[np.argsort(np.array(places, object))]
        assert len(set(places)) == len(cells) and (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def vectors(rows: int, size: int, seed: int) -> list[tuple]:
    """Made-up vectors around ten centres, with ties, common vectors and unusable rows."""
    dice = np.random.default_rng(seed)
    centres = dice.normal(0, 0.4, (10, size))
    out = [(i, int(k), [float(v) for v in np.round(centres[k] + dice.normal(0, 0.2, size), 1)]) for i, k in enumerate(dice.integers(0, 10, rows))]
    out += [(rows + i, i % 3, out[0][2]) for i in range(40)]
    bad = [None, [], [0.1] * (size - 1), [None] + [0.1] * (size - 1), [float("nan")] + [0.1] * (size - 1), [-INFINITY] + [0.1] * (size - 1), [1e30] * size]
    return out + [(100 * (i + 90), 1, v) for i, v in enumerate(bad)] + [(9900, None, out[0][2])]


def test_negatives_match_a_search_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "BUNDLE_ROWS", 20)
    rows = vectors(900, 6, 2)
    table = spark.createDataFrame(rows, "id long, label int, v array<float>")
    x = hard_negatives.whole_numbers(F.col("v"), 256)
    got = hard_negatives.mine(table.select("id", "label", x.alias("x")), F.col("id") % 20 == 0).collect()
    good = [(i, k, np.floor(256 * np.array(v, np.float32).astype(float))) for i, k, v in rows[:940]]
    want = set()
    for anchor, label, a in good:
        if anchor % 20 == 0:
            scores = sorted((-int(a @ b), i, k) for i, k, b in good if i != anchor)
            for positive, i, _ in [s for s in scores if s[2] == label][:5]:
                near = [s for s in scores if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive]
                want |= {(anchor, i, rank, n[1], -positive, -n[0]) for rank, n in enumerate(near[:5], 1)}
    assert len(want) > 500 and len(got) == len(want) and {tuple(r) for r in got} == want


def test_zone_maps_rule_out_distant_blocks():
    a = np.array([[10, 0], [0, 10]])
    w = hard_negatives.Windows(np.array([1, 2]), np.array([0, 0]), a, np.full((2, 1), 50), np.full((2, 1), 900), True, 2)
    search = hard_negatives.Search(w)
    for label, x in ((0, [[5, 1], [9, 2]]), (0, [[-5, 1], [-1, 4]]), (1, [[9, 9]])):
        x = np.array(x)
        ids, entries = (hard_negatives.pa.array([v]) for v in (list(range(7, 7 + len(x))), x.ravel().tolist()))
        search.add(label, x.min(axis=0), x.max(axis=0), ids[0], entries[0])
    assert search.scored == 1 and search.best().tolist() == [[0, 0], [90, 50], [8, 7]]


def test_without_anchors_there_are_no_negatives(spark):
    rows = spark.createDataFrame(vectors(30, 3, 1), "id long, label int, v array<float>")
    table = rows.select("id", "label", hard_negatives.whole_numbers(F.col("v"), 256).alias("x"))
    assert hard_negatives.mine(table, F.lit(False)).count() == 0
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("spread", [3, 300, 2**30])
def test_cross_products_are_exact(spread):
    x = np.random.default_rng(4).integers(-spread, spread, (131, 5)) + 10**9
    full = np.concatenate([np.ones((131, 1), int), x], axis=1).astype(object)
    assert (whitening.cross_products(x) == full.T @ full).all()


def test_whitened_vectors_have_unit_covariance(spark):
    rows = vectors(500, 6, 3)
    table = spark.createDataFrame(rows, "vec_id long, whitened int, v array<float>")
    result, fit = whitening.whiten(table, ["vec_id", "whitened"], "v", scale=64, shift=1_000_000, components=4)
    got = {r[0]: r for r in result.collect()}
    good = {i: [int(np.floor(64 * float(np.float32(e)))) + 1_000_000 for e in v] for i, _, v in [*rows[:540], rows[-1]]}
    assert got.keys() == good.keys() and fit.rows == len(good) and result.columns == ["vec_id", "whitened", "whitened", "deviation"]
    n, sums = len(good), [sum(x[d] for x in good.values()) for d in range(6)]
    assert all(got[i].deviation == sum((n * a - s) ** 2 for a, s in zip(x, sums)) for i, x in good.items())
    z = np.array([got[i][2] for i in good])
    assert np.abs(z.T @ z / n - np.eye(4)).max() < 1e-9 and abs(z.mean(axis=0)).max() < 1e-9 and fit.identity_error < 1e-9
    centred = np.array([[float(Fraction(n * a - s, n)) for a, s in zip(x, sums)] for x in good.values()])
    values = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    assert np.allclose(fit.explained, values[:4] / values.sum(), rtol=1e-9)


def test_whitening_leaves_out_flat_directions(spark):
    table = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(9)], "vec_id long, v array<double>")
    result, fit = whitening.whiten(table, ["vec_id"], "v", scale=1)
    assert {len(r.whitened) for r in result.collect()} == {1} and fit.explained == pytest.approx([1.0])
    result, fit = whitening.whiten(table.limit(0), ["vec_id"], "v", scale=1)
    assert fit is None and result.count() == 0
