"""Graph jobs on activity data: page importance and device-user components.

Both are iterative. Each iteration is ordinary DataFrame work (joins and aggregations
shuffled on node keys); lineage is cut by writing the state to the shared checkpoint
folder, and only one number per check (a convergence measure) returns to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.session import materialize

DAMPING = 0.85


def page_rank(
    edges: DataFrame,
    pages: DataFrame | None = None,
    damping: float = DAMPING,
    tolerance: float = 1e-10,
    max_iterations: int = 500,
    steps_per_pass: int = 5,
) -> DataFrame:
    """PageRank over a weighted directed graph ``(pgid, npgid, transitions)``.

    The ranks solve ``r(q) = (1 - d) / N + d * (sum_p r(p) w(p, q) / W(p) + D / N)`` with
    ``D`` the rank held by pages without out-links. Because dangling rank is spread
    uniformly, like the teleport term, ``r`` is the solution ``x`` of
    ``x = (1 - d) / N + d * S^T x`` (dangling pages simply leak rank) scaled to sum to 1
    (Del Corso, Gulli and Romani, 2005). That iteration needs no global sum per step, so
    ``steps_per_pass`` steps are chained in one plan (one join and one aggregation on the
    edges each) before the state is written to the checkpoint folder and the L1 change is
    measured. ``pages(page)`` adds pages without complete moves. Returns ``(page, rank)``, and
    raises ``RuntimeError`` when ``max_iterations`` steps do not suffice.
    """
    w = materialize(
        edges.select(
            F.col("pgid").alias("src"), F.col("npgid").alias("dst"), F.col("transitions").cast("double").alias("w")
        )
        .groupBy("src", "dst")
        .agg(F.sum("w").alias("w"))
    )
    out_weight = w.groupBy("src").agg(F.sum("w").alias("out_w"))
    nodes = w.select(F.col("src").alias("page")).union(w.select(F.col("dst").alias("page")))
    nodes = materialize((nodes if pages is None else nodes.union(pages.select("page"))).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select("page", F.lit(0.0).alias("rank"))
    # A zero-weight self link per node makes every node a destination, so one
    # aggregation yields the whole next vector without joining back to the node list.
    links = materialize(
        w.join(out_weight, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("frac"))
        .union(nodes.select(F.col("page").alias("src"), F.col("page").alias("dst"), F.lit(0.0).alias("frac")))
    )
    base = (1.0 - damping) / n
    x = nodes.select("page", F.lit(1.0 / n).alias("x"))
    done = 0
    while done < max_iterations:
        previous = x
        for _ in range(steps_per_pass):
            ranks = x.select(F.col("page").alias("src"), "x")
            joined = links.join(ranks, "src")
            x = joined.groupBy(F.col("dst").alias("page")).agg(
                (F.lit(base) + F.lit(damping) * F.sum(F.col("x") * F.col("frac"))).alias("x")
            )
        done += steps_per_pass
        x = materialize(x)
        change = (
            x.alias("a").join(previous.alias("b"), "page").agg(F.sum(F.abs(F.col("a.x") - F.col("b.x")))).first()[0]
        )
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"page rank did not converge in {max_iterations} steps")
    total = x.agg(F.sum("x")).scalar()
    return x.select("page", (F.col("x") / total).alias("rank"))


_DEVICE = "0"  # node-id prefixes: every device id sorts before every user id
_USER = "1"


def _join_node(rows: DataFrame, facts: DataFrame, node: str, spread: int = 8) -> DataFrame:
    """Join ``rows`` to one row of ``facts`` per node, with hub nodes split over tasks.

    As components merge, their root gathers an edge to every member. The rows of a node are
    therefore dealt to ``spread`` sub-keys, and its single fact row is repeated for each.
    """
    share = F.pmod(F.xxhash64(*rows.columns), F.lit(spread)).cast("int")
    copies = F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))
    return (
        rows.withColumn("_share", share).join(facts.withColumn("_share", copies), [node, "_share"]).drop("_share")
    )


def _large_star(e: DataFrame) -> DataFrame:
    both = e.union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m"))
    return (
        _join_node(both, low, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.least(F.col("m"), F.col("u")).alias("v"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    oriented = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v"))
    low = oriented.groupBy("u").agg(F.min("v").alias("m"))
    members = oriented.union(oriented.select("u", F.col("u").alias("v")).distinct())
    return (
        _join_node(members, low, "u")
        .select(F.col("v").alias("u"), F.least(F.col("m"), F.col("u")).alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _edge_digest(e: DataFrame) -> tuple:
    """Number of edges and an order-free hash of them: equal for equal edge sets."""
    return tuple(e.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node of an undirected graph ``(u, v)`` with the smallest node of its component.

    Alternates the large-star and small-star rounds of Kiveris et al. (2014), which
    converge in O(log^2 n) rounds without sending any component to a single task. Each
    round is checkpointed; two counts per round return to the driver. Edges with a null end
    and self links are ignored. Returns ``(node, component)`` for nodes that have an edge,
    and raises ``RuntimeError`` when ``max_rounds`` do not suffice.
    """
    e = materialize(edges.select("u", "v").where(F.col("u") != F.col("v")).distinct())
    digest = _edge_digest(e)
    rounds = 0
    while digest[0]:
        if rounds == max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        e = materialize(_small_star(_large_star(e)))
        before, digest = digest, _edge_digest(e)
        rounds += 1
        if digest == before:
            break
    # In the converged star every non-root node has exactly one edge, to its root.
    labels = e.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    return labels.union(e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def device_user_components(launch_rows: DataFrame) -> DataFrame:
    """``(mid, component, devices, users)`` for every device with a launch.

    Nodes are devices and users (non-null uid); a launch with a uid links its device and
    user. ``component`` is the smallest mid in the component (binary order).
    """
    # Distinct (device, user) pairs are written once; devices and links both come from them.
    pairs = materialize(launch_rows.select("mid", "uid").distinct())
    devices = pairs.select("mid").distinct()
    links = pairs.where(F.col("uid").isNotNull()).select(
        F.concat(F.lit(_DEVICE), "mid").alias("u"), F.concat(F.lit(_USER), "uid").alias("v")
    )
    labels = connected_components(links)
    sizes = labels.groupBy("component").agg(
        F.count_if(F.startswith("node", F.lit(_DEVICE))).alias("devices"),
        F.count_if(F.startswith("node", F.lit(_USER))).alias("users"),
    )
    linked = labels.where(F.startswith("node", F.lit(_DEVICE))).join(sizes, "component")
    linked = linked.select(
        F.substring("node", 2, 1 << 30).alias("mid"),
        F.substring("component", 2, 1 << 30).alias("component"),
        "devices",
        "users",
    )
    alone = devices.join(linked.select("mid"), "mid", "left_anti").select(
        "mid", F.col("mid").alias("component"), F.lit(1).cast("bigint").alias("devices"), F.lit(0).cast("bigint").alias("users")
    )
    return linked.union(alone)
