"""Orders that an unknown order ID may stand for, if one character was mistyped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import cut_lineage


def spellings(text: Column) -> Column:
    """The text itself and each text that lacks one of its characters.

    Two texts are one inserted, removed or replaced character apart only if they
    have a spelling in common.
    """
    without = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), F.when(F.length(text) > 0, without).otherwise(F.array().cast("array<string>"))))


def order_id_candidates(children: dict[str, DataFrame], orders: DataFrame) -> DataFrame:
    """For each ID in ``children`` that matches no order, the order IDs a single typing error away.

    ``children`` maps a source's name to rows with ``order_id_clean``. IDs meet under
    a common spelling and are then compared, so no pair of unlike IDs is formed.

    An ID has about a dozen spellings, which the planner's size estimates leave out. Both
    sides are therefore dealt to tasks by spelling, whatever size they seem to have.
    """
    known = orders.where("order_id_clean IS NOT NULL").select(F.col("order_id_clean").alias("candidate_id")).distinct()
    counted = [
        rows.where("order_id_clean IS NOT NULL").groupBy(F.lit(name).alias("source"), F.col("order_id_clean").alias("orphan_id")).agg(F.count("*").alias("child_rows"))
        for name, rows in children.items()
    ]
    used = counted[0]
    for more in counted[1:]:
        used = used.union(more)
    known = cut_lineage(known)
    orphans = cut_lineage(used.join(known.hint("merge"), F.col("orphan_id") == F.col("candidate_id"), "left_anti"))
    # Hashes are shorter than the spellings; IDs that only share a hash fail the comparison.
    spelt = lambda ids, column: ids.select(column, F.explode(F.transform(spellings(F.col(column)), lambda s: F.xxhash64(s))).alias("spelling"))
    near = cut_lineage(
        spelt(orphans.select("orphan_id").distinct(), "orphan_id").join(spelt(known, "candidate_id").hint("merge"), "spelling")
        .where(F.levenshtein("orphan_id", "candidate_id") == 1).select("orphan_id", "candidate_id").distinct()
    )
    number = near.groupBy("orphan_id").agg(F.count("*").alias("candidates"))
    return orphans.hint("merge").join(near.join(number, "orphan_id"), "orphan_id").select("source", "orphan_id", "candidate_id", "child_rows", "candidates")
