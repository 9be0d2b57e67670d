"""Identity stitching: link sessions, customers and orders into identities.

Sessions, customers and orders are nodes; a web event links its session to
its customer and to its order, and an order row links its order to its
customer. Identities are the connected components of that graph.

Components are found with the alternating large-star / small-star
algorithm (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014): each round is two group-bys and two joins over the
edge list, and the number of rounds grows with the logarithm of the
component size, not with the graph's diameter. Each round's edge list is
checkpointed to the shared checkpoint folder: every round reads the previous
one several times, so without the cut the query plan itself would grow
exponentially, and a lost executor would recompute from the start.
Convergence (no edge changed) is tested with one small aggregate per round:
the edge count and two independent 64-bit hash sums of the edge set.

A node may have a large share of all edges, such as a shared guest account or the
smallest node of a large component. Its edges are dealt to many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.spread import COMMON_ROWS, join_common
from ledgerloom.session import cut_lineage

# Node kinds are kept apart by a one-character tag, chosen so that sessions
# sort first: the smallest node of a component holding a session is then
# its smallest session ID (binary string order).
SESSION_TAG, CUSTOMER_TAG, ORDER_TAG = "0", "1", "2"


def _canonical(edges: DataFrame, x: str, y: str) -> DataFrame:
    """Undirected edges as distinct (a, b) with a < b; self loops dropped."""
    return (
        edges.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(edges: DataFrame, many: bool) -> DataFrame:
    up = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))  # v > u
    both = up.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count("*").alias("n"))
    out = join_common(up, cut_lineage(low), "u") if many else up.join(low, "u")
    return _canonical(out, "v", "m")


def _small_star(edges: DataFrame, many: bool) -> DataFrame:
    down = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))  # v < u
    low = down.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
    low = cut_lineage(low) if many else low
    linked = (join_common(down, low, "u") if many else down.join(low, "u")).select("v", "m")
    own = low.select(F.col("u").alias("v"), "m")
    return _canonical(linked.unionByName(own), "v", "m")


def _fingerprint(edges: DataFrame) -> tuple:
    """Edge count and two independent hash sums: equal sets give equal values."""
    row = edges.agg(
        F.count(F.lit(1)),
        F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
        F.sum(F.hash("b", "a").cast("decimal(38,0)")),
    ).first()
    return tuple(row)


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(node, component)`` for every node on an edge; component = min node.

    ``edges`` has string columns ``src`` and ``dst``. Nodes without edges are
    not returned; callers add them as their own components.
    """
    current = cut_lineage(_canonical(edges, "src", "dst"))
    seen = _fingerprint(current)
    for _ in range(max_rounds):
        # In a small graph no node can have many edges.
        many = seen[0] > COMMON_ROWS
        wide = _large_star(current, many)
        current = cut_lineage(_small_star(cut_lineage(wide) if many else wide, many))
        fingerprint = _fingerprint(current)
        if fingerprint == seen:
            break
        seen = fingerprint
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # The converged graph is a set of stars around each component's minimum.
    both = current.select(F.col("a").alias("node"), F.col("a").alias("peer")).unionByName(
        current.select(F.col("b").alias("node"), F.col("a").alias("peer"))
    )
    return both.groupBy("node").agg(F.min("peer").alias("component"))


def identity_stitching(web_events: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per session: its identity and the customers and orders in it.

    ``web_events`` and ``orders`` are the silver tables. ``identity_id`` is
    the smallest session ID of the identity; ``customers`` and ``orders``
    count the distinct ones it holds. The result does not depend on row
    order or repeats.
    """
    session = F.concat(F.lit(SESSION_TAG), F.col("session_id_clean"))
    customer = F.concat(F.lit(CUSTOMER_TAG), F.col("customer_id_clean"))
    order = F.concat(F.lit(ORDER_TAG), F.col("order_id_clean"))
    # One pass over the events emits both of a row's edges.
    event_edges = web_events.select(
        session.alias("src"), F.explode(F.array(customer, order)).alias("dst")
    )
    order_edges = orders.select(order.alias("src"), customer.alias("dst"))
    edges = event_edges.unionByName(order_edges).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    )
    components = cut_lineage(connected_components(edges))
    sizes = components.groupBy("component").agg(
        F.count_if(F.startswith("node", F.lit(CUSTOMER_TAG))).alias("customers"),
        F.count_if(F.startswith("node", F.lit(ORDER_TAG))).alias("orders"),
        F.count("*").alias("n"),
    )
    linked = join_common(components.where(F.startswith("node", F.lit(SESSION_TAG))), sizes, "component")
    sessions = (
        web_events.select(session.alias("node")).where(F.col("node").isNotNull()).distinct()
    )
    return sessions.join(linked, "node", "left").select(
        F.substring(F.col("node"), 2, 1 << 30).alias("session_id_clean"),
        F.substring(F.coalesce("component", "node"), 2, 1 << 30).alias("identity_id"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
    )
