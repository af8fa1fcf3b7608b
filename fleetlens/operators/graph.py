"""Graph analytics over stations and users, as iterative DataFrame jobs.

Each iteration is a join plus an aggregation over an edge table; lineage
is cut with ``checkpoint()`` in the shared checkpoint folder every few
iterations, so a lost executor recomputes at most a few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import normalise_email
from fleetlens.session import checkpoint_root

DAMPING = 0.85
CHECK_EVERY = 3


def flow_rank(
    raw: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-8,
    max_iterations: int = 1000,
) -> DataFrame:
    """Weighted PageRank of stations over pickup -> dropoff trip counts.

    Rank mass of a station without outgoing trips spreads evenly over all
    stations, as does the teleport share ``1 - damping``. Both are uniform,
    so the rank is proportional to the solution x of ``x = 1 + d P^T x``
    (P the row-normalised trip matrix of stations with trips), scaled to
    sum to one; no iteration needs a global sum.

    Round trips make P's diagonal heavy, which slows plain power iteration
    to the damping rate. The Jacobi form ``x_j = (1 + d sum_{i != j} p_ij
    x_i) / (1 - d p_jj)`` has the same solution and converges much faster;
    each iteration is one join and one group-by over the edges.
    """
    checkpoint_root(raw.sparkSession)
    trips = raw.where(F.col("pickup_location").isNotNull() & F.col("dropoff_location").isNotNull())
    weights = trips.groupBy(
        F.col("pickup_location").alias("src"), F.col("dropoff_location").alias("dst")
    ).agg(F.count(F.lit(1)).alias("w"))
    out_weight = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    probability = weights.join(out_weight, "src").select(
        "src", "dst", (F.col("w") / F.col("out_w")).alias("p")
    )
    self_loops = probability.where(F.col("src") == F.col("dst")).select(
        F.col("dst").alias("node"), F.col("p").alias("_self")
    )
    nodes = (
        weights.select(F.col("src").alias("node"))
        .union(weights.select(F.col("dst").alias("node")))
        .distinct()
        .join(self_loops, "node", "left")
        .select(
            "node",
            (F.lit(1.0) / (F.lit(1.0) - F.lit(damping) * F.coalesce("_self", F.lit(0.0)))).alias("_base"),
        )
        .checkpoint()
    )
    # Every node's constant term is an edge without a source whose weight is
    # the term itself, so an iteration is one join and one group-by.
    weighted = (
        probability.where(F.col("src") != F.col("dst"))
        .join(nodes.withColumnRenamed("node", "dst"), "dst")
        .select("src", "dst", (F.lit(damping) * F.col("p") * F.col("_base")).alias("q"))
    )
    constant = nodes.select(F.lit(None).cast("bigint").alias("src"), F.col("node").alias("dst"), F.col("_base").alias("q"))
    edges = weighted.unionByName(constant).checkpoint().persist()
    x = nodes.select("node", F.col("_base").alias("x"))
    for iteration in range(1, max_iterations + 1):
        current = x.withColumnRenamed("node", "src")
        pushed = edges.join(current, "src", "left").select(
            "dst", (F.col("q") * F.coalesce(F.col("x"), F.lit(1.0))).alias("_c")
        )
        new_x = pushed.groupBy(F.col("dst").alias("node")).agg(F.sum("_c").alias("x"))
        if iteration % CHECK_EVERY == 0:
            new_x = new_x.checkpoint()
            change = (
                new_x.join(x.withColumnRenamed("x", "_old"), "node")
                .agg(F.max(F.abs(F.col("x") - F.col("_old")) / F.col("x")).alias("d"))
                .first()["d"]
            )
            x = new_x
            if change is None or change < tolerance:
                break
        else:
            x = new_x
    else:
        raise RuntimeError(f"ranks did not settle within {max_iterations} iterations")
    edges.unpersist()
    total = x.agg(F.sum("x").alias("s")).first()["s"]
    return x.select(F.col("node").alias("location_id"), (F.col("x") / F.lit(total)).alias("flow_rank"))


def _licence_key(column: str) -> F.Column:
    value = F.trim(F.col(column))
    return F.when(value != "", value)


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's neighbourhood."""
    nbr = _both_ways(edges)
    low = nbr.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (
        nbr.where(F.col("v") > F.col("u"))
        .join(low, "u")
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    nbr = _both_ways(edges).where(F.col("v") < F.col("u"))
    low = nbr.groupBy("u").agg(F.min("v").alias("m"))
    moved = nbr.join(low, "u").where(F.col("v") != F.col("m")).select(
        F.col("v").alias("a"), F.col("m").alias("b")
    )
    return moved.union(low.select(F.col("u").alias("a"), F.col("m").alias("b"))).distinct()


def identity_groups(users: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Connected components of user ids linked by shared email or licence.

    Links are built as stars, each id pointing at the smallest id sharing
    its email or licence, so no group emits all its pairs. Components come
    from alternating large-star and small-star rounds (Kiveris et al.,
    2014), each one group-by and one join over the edges, until the edges
    stop changing; every id then links straight to its group's smallest
    id. The number of rounds grows with the logarithm of the group size,
    not with the length of a chain of links.
    """
    checkpoint_root(users.sparkSession)
    ids = users.where(F.col("user_id").isNotNull())
    keys = ids.select(
        "user_id",
        normalise_email(F.col("email")).alias("_email"),
        _licence_key("driver_license_number").alias("_licence"),
    )
    stars = []
    for kind in ("_email", "_licence"):
        members = keys.where(F.col(kind).isNotNull()).select(
            F.lit(kind).alias("_kind"), F.col(kind).alias("_value"), "user_id"
        )
        hubs = members.groupBy("_kind", "_value").agg(F.min("user_id").alias("hub"))
        stars.append(members.join(hubs, ["_kind", "_value"]).select("user_id", "hub"))
    links = stars[0].union(stars[1]).where(F.col("user_id") != F.col("hub"))
    edges = (
        links.select(F.greatest("user_id", "hub").alias("a"), F.least("user_id", "hub").alias("b"))
        .distinct()
        .checkpoint()
    )
    for _ in range(max_rounds):
        updated = _small_star(_large_star(edges)).checkpoint()
        changed = (
            updated.join(edges, ["a", "b"], "left_anti").limit(1).count()
            + edges.join(updated, ["a", "b"], "left_anti").limit(1).count()
        )
        edges = updated
        if changed == 0:
            break
    else:
        raise RuntimeError(f"groups did not settle within {max_rounds} rounds")
    nodes = ids.select("user_id").distinct()
    labels = edges.groupBy(F.col("a").alias("user_id")).agg(F.min("b").alias("group_id"))
    labelled = nodes.join(labels, "user_id", "left").select(
        "user_id", F.coalesce("group_id", "user_id").alias("group_id")
    )
    sizes = labelled.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labelled.join(sizes, "group_id").select("user_id", "group_id", "group_size")
