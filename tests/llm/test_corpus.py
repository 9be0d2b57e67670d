"""The corpus operators against brute-force versions, on small made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm import credentials, decontamination, packing, quality, repeats, sharding, shingle_join, tables, token_counts, tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["an", "to", "ri", "el", "so", "é"]) for _ in range(pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Distinct texts, exact and near copies, repeated rows, NULLs, empty texts and made-up secrets."""
    base = [prose(i, 60 + 5 * i) for i in range(12)]
    near = base[3].split()
    near[10] = "changed"
    made_up = 'api_key = "abcdef123456" and token: ab and ' + "0123456789abcdef" * 2
    odd = [None, "", "  \n", "one", "one", "a b c d e", made_up, base[5] + "\n" + base[5], "x" * 700]
    rows = [*enumerate([*base, base[0], base[0], " ".join(near), base[1] + " " + base[2], *odd])]
    return [*rows, rows[0], (None, base[7]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i and i % 2 else None, "s", "kept") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string").cache()


def values(df, *columns) -> Counter:
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_similar_documents_match_all_pairs(docs, texts):
    sets = []
    for _, text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((i for (i, _), h in zip(texts, group) if h == g and i is not None), default=None) for g in group}
    want = Counter((i, len(s), least[g]) for (i, _), s, g in zip(texts, sets, group))
    assert values(shingle_join.components(docs), "doc_id", "n_shingles", "component_id") == want
    kept = shingle_join.one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({g for g, s in zip(group, sets) if s}) + sum(not s for s in sets)


def without_repeats(text: bytes, seen: Counter) -> tuple[int, int, bytes]:
    """Removed bytes, removed runs and what is left, by marking each repeated string."""
    covered = {p for s in range(len(text) - 199) if seen[text[s : s + 200]] > 1 for p in range(s, s + 200)}
    return len(covered), sum(p - 1 not in covered for p in covered), bytes(b for p, b in enumerate(text) if p not in covered)


def test_repeated_strings_match_a_count_of_all(spark, texts):
    # Passages of all lengths around the limit, in changing surroundings.
    pick, source = random.Random(8), prose(77, 400)
    cuts = [(start, start + pick.choice([190, 199, 200, 201, 215, 240, 330])) for start in (pick.randint(0, 900) for _ in range(40))]
    shared = [(200 + i, prose(300 + i, pick.randint(0, 30)) + source[a:b] + prose(400 + i, pick.randint(0, 30))) for i, (a, b) in enumerate(cuts)]
    rows = [*texts, *shared]
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[i : i + 200] for _, t in data for i in range(len(t) - 199))
    want = Counter((i, len(t), *without_repeats(t, seen)) for i, t in data)
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), keep_text=True).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == want


def test_only_texts_with_chosen_blocks_are_shuffled(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_BROADCAST_BLOCKS", 0)
    rows = spark.range(-2000, 2000).selectExpr("id * 7919 AS text_key", "repeat('text ', 50) AS text")
    chosen = spark.range(-5, 5).selectExpr("id * 7919 AS text_key", "0 AS first")
    marks = tables.key_marks(chosen, "text_key")
    kept, dropped = (tables.marked(rows, marks, "text_key", wanted) for wanted in (True, False))
    assert kept.count() + dropped.count() == 4000 and kept.count() < 20
    assert kept.join(chosen, "text_key").count() == 10
    joined = repeats.listed(rows, chosen, ["first"])
    assert joined.count() == 10
    assert "LeftSemi" in joined._jdf.queryExecution().optimizedPlan().toString()


def test_token_counts_match_the_library():
    library = Tokenizer.from_file(VOCABULARY)
    pick = random.Random(5)
    parts = ["a", "'", "s", "'ll", " ", "  ", "\n", "12", "é", "the", "T", "!", "漢", "<|endoftext|>"]
    rows = [None, "", *("".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(1500)), prose(1, 900)]
    want = [library.encode(t or "", add_special_tokens=False).ids for t in rows]
    text = tokens.read_vocabulary(VOCABULARY)
    assert token_counts.count_texts(pa.array(rows), token_counts.transducer(text))[1].tolist() == [len(ids) for ids in want]
    encode = tokens.encoder(text)
    assert [encode(t or "").tolist() for t in rows] == want


def test_packing_fills_sequences_without_gaps(docs, texts):
    rows = packing.pack(docs, VOCABULARY, capacity=128, keep_ids=True).toPandas()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert own["length"].sum() <= 128
    library = Tokenizer.from_file(VOCABULARY)
    assert rows["length"].sum() == sum(len(library.encode(t or "").ids) + 1 for _, t in texts)


def test_bin_completion_finds_a_full_packing():
    counts = np.bincount([60, 40, 50, 30, 20, 70, 30], minlength=101)
    assert sum(times for _, times in packing.complete_bins(counts, 100)) == 3


def test_permutation_is_one_to_one():
    for total in (1, 2, 7, 100, 1001):
        assert sorted(sharding.permuted(np.arange(total), total, 3)) == list(range(total))


def test_secrets_are_found_and_masked(docs):
    found = [r["found"] for r in credentials.find_secrets(docs).where("size(found) > 0").collect()]
    assert [[(s["kind"], s["end"] - s["start"]) for s in own] for own in found] == [[("assign", 23), ("hex", 32)]]
    masked = credentials.masked(docs)
    assert masked.columns == docs.columns and masked.where("text LIKE '%[secret]%'").count() == 1


def test_contamination_and_quality_keep_clean_documents(spark, docs, texts):
    items = spark.createDataFrame([(1, texts[4][1][:200]), (2, None), (3, "")], "item_id long, text string")
    found = decontamination.contamination(docs, items)
    assert [r.doc_id for r in found.where("contaminated").collect()] == [4]
    assert quality.keep_good(docs).columns == docs.columns
    measured = {(r.doc_id, r.n_words) for r in quality.quality_verdicts(docs).collect()}
    assert measured == {(i, len(WORD.findall(t or ""))) for i, t in texts}


def test_outliers_are_rejected_in_groups_of_any_size(spark):
    groups = [("en", "large")] * 70 + [("en", "small")] * 8 + [("fr", "small")] * 3
    rows = [(i, prose(i, 80), *g) for i, g in enumerate(groups)]
    # Made-up junk: table cells between bars.
    cells = [" ".join(f"| {n * k} $" for n in range(60, 120)) for k in (3, 5, 7)]
    junk = [(1000 + i, text, *g) for i, (text, g) in enumerate(zip(cells, sorted(set(groups))))]
    docs = spark.createDataFrame(rows + junk, "doc_id long, text string, lang string, source string")
    verdicts = quality.quality_verdicts(docs).collect()
    assert len(verdicts) == len(rows + junk) and not any(r.base_failed or r.distance is None for r in verdicts)
    assert {r.doc_id for r in verdicts if not r.kept} == {1000, 1001, 1002}


def test_only_few_full_sets_are_shuffled_to_compare_pairs(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    members = session.createDataFrame([(1, list(range(20))), (2, list(range(18))), (3, list(range(5, 40)))], "set long, shingles array<long>")
    pairs = session.createDataFrame([(1, 2), (1, 3)], "a long, b long")
    similar = shingle_join.verified(pairs, members)
    assert [tuple(r) for r in similar.collect()] == [(1, 2)]
    assert "hashpartitioning(b#" not in similar._jdf.queryExecution().executedPlan().toString()


def test_rows_that_repeat_give_their_full_set_once(spark):
    docs = spark.createDataFrame([(1, "one two three four five six")] * 3 + [(2, "other words")], "doc_id long, text string")
    members = shingle_join.classes_of(docs).select("set", "doc_id").distinct()
    assert sorted(len(r["shingles"]) for r in shingle_join.full_sets(docs, members).collect()) == [1, 2]


def test_long_texts_that_share_a_part_need_no_full_sets(spark):
    words = prose(1, 3000).split()
    texts = [" ".join(words), " ".join(["changed", *words[1:]]), " ".join(words[:2000]) + " " + prose(2, 1000)]
    points = shingle_join.classes_of(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).cache()
    names = {r["doc_id"]: r["set"] for r in points.collect()}
    pairs = spark.createDataFrame([(names[0], names[1]), (names[0], names[2]), (names[1], names[2])], "a long, b long")
    assert [tuple(r) for r in shingle_join.closer(pairs, points).collect()] == [(names[0], names[1])]


def test_meetings_of_the_same_texts_are_searched_once(spark):
    docs = spark.createDataFrame([(i, f"{prose(3, 60)} own{i} words{i}") for i in range(3)], "doc_id long, text string")
    met = shingle_join.meetings(shingle_join.postings(docs, np.zeros(0, np.uint64)))
    assert met.count() > 3
    assert met.select("meeting", "set").distinct().groupBy("meeting").count().where("count = 3").count() == 1


def test_bitmaps_never_differ_in_more_bits_than_the_sets_do():
    pick = np.random.default_rng(4)
    for shared, one, two in ((0, 1, 1), (5, 0, 1), (100, 30, 20), (120, 1, 30), (5000, 900, 40)):
        values = pick.integers(0, 2**64, shared + one + two, np.uint64)
        a, b = values[: shared + one], np.r_[values[:shared], values[shared + one :]]
        maps = shingle_join.bitmaps(np.r_[a, b], np.array([0, len(a), len(a) + len(b)]))
        assert (one + two) / 2 <= shingle_join.differing_bits(*maps) <= one + two
