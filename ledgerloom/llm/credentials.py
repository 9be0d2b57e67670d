"""Find credentials in texts through a trigram inverted index.

Each rule is a regular expression. The strings that any match must contain give
a Boolean query over trigrams: alternatives of sets that must all occur. The
index posts texts (by hash) under the trigrams that the queries name; its
postings are intersected for each rule, and only texts that remain are searched
with the expression itself. Rules whose matches need no trigram search all texts.
Everything runs in SQL expressions.

Positions count characters from 0, ends are exclusive. Matches of one rule are the
leftmost ones that do not overlap; those of different rules may.

Odd input: NULL texts are empty. Equal texts share their postings. A hash shared
by different texts only costs a search in vain.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import small_or_shuffled
from ledgerloom.session import cut_lineage


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the group whose length must reach ``least``."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Public formats of private key headers and service tokens.
FORMAT_RULES = (
    Rule("pem", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("forge", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + FORMAT_RULES
MASK = "[secret]"
MOST_STRINGS = 64

#: Alternatives, of each of which all trigrams must occur; None matches any text.
Query = frozenset[frozenset[str]] | None


def trigram_query(pattern: str) -> Query:
    """The Boolean trigram query that every lower-cased text with a match satisfies."""
    return min(_needed(re._parser.parse(pattern)), key=len, default=None)


def _needed(sequence) -> list[Query]:
    """Queries from the runs of a parsed sequence whose text is one of few strings."""
    found, run = [], {""}
    for part in [*sequence, None]:
        strings = part and _strings([part])
        if strings and len(run) * len(strings) <= MOST_STRINGS:
            run = {a + b for a, b in product(run, strings)}
            continue
        if all(len(text) >= 3 for text in run):
            found.append(frozenset(frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in run))
        run = strings or {""}
    return found


def _strings(sequence) -> set[str] | None:
    """All strings that a parsed sequence can match, lower-cased, or None if they are many."""
    out = {""}
    for kind, value in sequence:
        name = str(kind)
        if name == "LITERAL":
            own = {chr(value).lower()}
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            own = {chr(v).lower() for _, v in value}
        elif name == "BRANCH":
            options = [_strings(option) for option in value[1]]
            own = None if None in options else set().union(*options)
        elif name == "SUBPATTERN":
            own = _strings(value[3])
        elif name == "MAX_REPEAT" and value[1] == 1:
            own = _strings(value[2])
            own = own and own | {""} if value[0] == 0 else own
        else:
            own = None
        if not own or len(out) * len(own) > MOST_STRINGS:
            return None
        out = {a + b for a, b in product(out, own)}
    return out


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: each of ``trigrams`` with the hashes of the texts that contain it."""
    folded = docs.select(F.xxhash64("text").alias("text_key"), F.lower("text").alias("folded"))
    present = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams]))
    return folded.select("text_key", F.explode(present).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Hashes of texts whose postings satisfy a rule's query, with the kinds of those rules."""
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for all_of in query for t in all_of})
    bit = {t: i for i, t in enumerate(trigrams)}
    words = range(-(-len(trigrams) // 60))
    masks = []
    for word in words:
        bits = [x for t in trigrams if bit[t] // 60 == word for x in (F.lit(t), F.lit(1 << bit[t] % 60).cast("long"))]
        masks.append(F.coalesce(F.bit_or(F.try_element_at(F.create_map(*bits), F.col("trigram"))), F.lit(0)).alias(f"mask{word}"))
    found = postings(docs, trigrams).groupBy("text_key").agg(*masks)

    def holds(all_of: frozenset[str]) -> Column:
        parts = []
        for word in words:
            if need := sum(1 << bit[t] % 60 for t in all_of if bit[t] // 60 == word):
                parts.append(F.col(f"mask{word}").bitwiseAND(F.lit(need)) == need)
        return reduce(lambda a, b: a & b, parts)

    kinds = [F.when(reduce(lambda a, b: a | b, map(holds, query)), F.lit(kind)) for kind, query in queries.items()]
    return found.select("text_key", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def matches(text: Column, rule: Rule, order: int) -> Column:
    """All matches of a rule in a text as an array of (start, rank of the rule, end, kind)."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("own"),
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
    )
    entry = "array<struct<start:int,rank:int,end:int,kind:string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(entry).alias("spans"))

    def step(done: Column, part: Column) -> Column:
        first = done["at"] + part["gap"]
        span = F.struct(first.alias("start"), F.lit(order).alias("rank"), (first + part["size"]).alias("end"), F.lit(rule.kind).alias("kind"))
        more = F.when(part["own"] >= rule.least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct((first + F.coalesce(part["size"], F.lit(0))).alias("at"), more.alias("spans"))

    spans = F.aggregate(found, start, step, lambda done: done["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(entry))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with ``found``: their secrets as (start, rank, end, kind), in that order.

    The other columns are named carry0, carry1 and so on in the order of ``docs``.
    """
    columns = docs.columns
    at = next(i for i, c in enumerate(columns) if c.lower() == "text")
    rows = docs.select(*[F.col(f"`{c}`").alias(f"carry{i}") for i, c in enumerate(columns)])
    named = small_or_shuffled(cut_lineage(candidates(docs, rules)), 500_000)
    text = F.coalesce(F.col(f"carry{at}"), F.lit(""))
    spans = []
    for order, rule in enumerate(rules):
        own = matches(text, rule, order)
        indexed = trigram_query(rule.pattern) is not None
        spans.append(F.when(F.array_contains("kinds", rule.kind), own) if indexed else own)
    joined = rows.withColumn("text_key", F.xxhash64(f"carry{at}")).join(named, "text_key", "left")
    present = F.flatten(F.array_compact(F.array(*spans)))
    return joined.select(*rows.columns, F.array_sort(present).alias("found"))


def masked(docs: DataFrame) -> DataFrame:
    """The documents with every secret in their text replaced by ``MASK``; ``n_chars`` follows."""
    columns = docs.columns
    names = {c.lower(): f"carry{i}" for i, c in enumerate(columns)}
    text = F.col(names["text"])
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        more = F.when(span["start"] >= done["at"], F.concat(done["out"], before, F.lit(MASK))).otherwise(done["out"])
        return F.struct(more.alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    whole = F.aggregate("found", start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    rows = find_secrets(docs).withColumn("masked", F.when(F.size("found") > 0, whole).otherwise(text))
    new = {names["text"]: F.col("masked")}
    if "n_chars" in names:
        kind = rows.schema[names["n_chars"]].dataType
        new[names["n_chars"]] = F.when(F.size("found") > 0, F.length("masked").cast(kind)).otherwise(F.col(names["n_chars"]))
    return rows.select(*[new.get(f"carry{i}", F.col(f"carry{i}")).alias(c) for i, c in enumerate(columns)])
