"""Basic operators on an edge bag ``(src, dst)``: filters, transposition,
vertex sets, degrees, follower counts and adjacency lists.

Edge lists are bags: repeated rows and self-loops are kept unless an operator
says otherwise.  Every aggregation here is algebraic (count/sum/min/max), so
Spark combines map-side before the shuffle and a hub account with a large share
of all rows costs one pre-aggregated row per map task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.operators.iteration import cut, cut_observed, small_tasks
from graphloom.operators.skew import two_sided_salted_join


def filter_max_id(edges: DataFrame, max_id: int) -> DataFrame:
    """Induced subgraph on ids strictly below ``max_id`` (both endpoints).

    A plain column predicate, so it is pushed into the Parquet scan.
    """
    return edges.where((F.col("src") < F.lit(max_id)) & (F.col("dst") < F.lit(max_id)))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Transpose: every edge u->v becomes v->u; repeats and self-loops stay."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def adjacency_to_edges(adjacency: DataFrame) -> DataFrame:
    """One edge per listed neighbour of ``(id, neighbors)``; empty lists give none."""
    return adjacency.select(F.col("id").alias("src"), F.explode("neighbors").alias("dst"))


def endpoint_rows(edges: DataFrame) -> DataFrame:
    """Each edge twice, once per endpoint: ``(id, is_in, is_out)`` as 0/1 longs."""
    return edges.select(F.inline(F.array(
        F.struct(F.col("dst").alias("id"), F.lit(1).cast("long").alias("is_in"),
                 F.lit(0).cast("long").alias("is_out")),
        F.struct(F.col("src").alias("id"), F.lit(0).cast("long").alias("is_in"),
                 F.lit(1).cast("long").alias("is_out")))))


def vertices(edges: DataFrame) -> DataFrame:
    """The implicit vertex set: distinct ids appearing as either endpoint."""
    return endpoint_rows(edges).select("id").distinct()


def degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_degree, out_degree)`` for every endpoint, in one shuffle.

    Repeated rows count each time and a self-loop adds one to both sides.
    """
    return (endpoint_rows(edges).groupBy("id")
            .agg(F.sum("is_in").alias("in_degree"), F.sum("is_out").alias("out_degree")))


def follower_counts(edges: DataFrame) -> DataFrame:
    """``(id, followers)``: rows per followee; never-followed accounts have no row."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("followers"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(id, out_degree)`` for accounts that follow someone."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def weighted_edges(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` with ``weight`` = number of repeated rows."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def adjacency_list(edges: DataFrame) -> DataFrame:
    """``(id, neighbors)``: sorted out-neighbours per follower, repeats kept.

    The list of one account is necessarily built in one task; it is the output
    format.  Callers that only need counts should use :func:`degrees`.
    """
    return (edges.groupBy(F.col("src").alias("id"))
            .agg(F.sort_array(F.collect_list("dst")).alias("neighbors")))


def two_hop_cardinality(edges: DataFrame) -> DataFrame:
    """``(paths)``: the exact number of two-hop paths, sum of in x out degree.

    Counts the self-join on the middle vertex without running it.
    """
    return (degrees(edges)
            .agg(F.coalesce(F.sum(F.col("in_degree") * F.col("out_degree")),
                            F.lit(0)).cast("bigint").alias("paths")))


def follow_suggestions(edges: DataFrame, n: int = 10) -> DataFrame:
    """``(account_id, position, suggested_id, friends)``: the ``n`` accounts that most
    friends of an account follow and it doesn't, ties to the smaller id.

    Friends follow each other.  What an account's widest friend (the one that follows most)
    follows is not listed in full, as a hub with many friends would give each of them all
    that it follows.  A candidate that several friends follow also comes from another
    friend, so the widest is only looked up for it.  Of those that the widest alone follows,
    the smallest ids suffice: ``n``, and as many as may be ruled out before them.

    What the other friends follow is joined in a grid of tasks where they are hubs; the
    ranking keeps ``n`` rows an account in each task before it shuffles.
    """
    with small_tasks(edges.sparkSession, edges.count()):
        follows = cut(edges.where("src != dst").select("src", "dst").distinct(), "follows")
        back = follows.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        sizes = cut(follows.groupBy("src").agg(F.count(F.lit(1)).alias("size")), "follow-sizes")
        friends = cut(follows.join(back, ["src", "dst"]).select(F.col("src").alias("account_id"), F.col("dst").alias("mid"))
                      .join(sizes.withColumnRenamed("src", "mid"), "mid"), "friends")
        widest, seen = cut_observed(
            friends.groupBy("account_id").agg(F.max(F.struct("size", "mid")).alias("w"))
            .join(sizes.select(F.col("src").alias("account_id"), F.col("size").alias("own")), "account_id")
            .select("account_id", F.col("w.mid").alias("widest"), F.least("w.size", F.col("own") + 2 * n).alias("first")),
            "widest-friends", rows=F.sum("first"))
        others, more = cut_observed(friends.join(widest, "account_id").where("mid != widest"), "other-friends",
                                    keep=["account_id", "widest", "mid"], rows=F.sum("size"))
    with small_tasks(edges.sparkSession, (seen["rows"] or 0) + (more["rows"] or 0)):
        numbered = follows.select(F.col("src").alias("widest"), F.col("dst").alias("suggested_id"), F.row_number().over(
            Window.partitionBy("src").orderBy("dst")).cast("bigint").alias("place"))
        of_widest = cut(widest.select("account_id", "widest", F.explode(F.sequence(F.lit(1).cast("bigint"), "first")).alias("place"))
                        .join(numbered, ["widest", "place"]).select("account_id", "widest", "suggested_id", F.lit(0).alias("others")),
                        "candidates")
        of_others = two_sided_salted_join(others, follows.select(F.col("src").alias("mid"), F.col("dst").alias("suggested_id")),
                                          "mid", min_rows=10_000)
        candidates = (of_others.select("account_id", "widest", "suggested_id", F.lit(1).alias("others")).unionByName(of_widest)
                      .where("account_id != suggested_id")
                      .groupBy("account_id", "widest", "suggested_id").agg(F.sum("others").alias("others"))
                      .join(follows.toDF("account_id", "suggested_id"), ["account_id", "suggested_id"], "left_anti")
                      .join(follows.select(F.col("src").alias("widest"), F.col("dst").alias("suggested_id"), F.lit(1).alias("too")),
                            ["widest", "suggested_id"], "left")
                      .withColumn("friends", F.col("others") + F.coalesce("too", F.lit(0))))
        best = Window.partitionBy("account_id").orderBy(F.desc("friends"), "suggested_id")
        return cut(candidates.withColumn("position", F.row_number().over(best)).where(F.col("position") <= n)
                   .select("account_id", "position", "suggested_id", "friends"), "suggestions")


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Unordered pairs of distinct accounts following each other: ``(user_a, user_b)``.

    Each distinct edge is keyed by its unordered pair with a direction bit;
    a pair is mutual when both bits appear.  One shuffle on the pair, no self-join.
    """
    lo, hi = F.least("src", "dst"), F.greatest("src", "dst")
    return (edges.where(F.col("src") != F.col("dst"))
            .select(lo.alias("user_a"), hi.alias("user_b"),
                    (F.col("src") < F.col("dst")).alias("forward"))
            .groupBy("user_a", "user_b")
            .agg(F.min(F.col("forward").cast("int")).alias("has_back_bit"),
                 F.max(F.col("forward").cast("int")).alias("has_fwd_bit"))
            .where((F.col("has_back_bit") == 0) & (F.col("has_fwd_bit") == 1))
            .select("user_a", "user_b"))


def sink_accounts(edges: DataFrame) -> DataFrame:
    """Followed accounts that follow nobody: ``(id, followers)``."""
    return (degrees(edges).where((F.col("out_degree") == 0) & (F.col("in_degree") > 0))
            .select("id", F.col("in_degree").alias("followers")))


def graph_summary(edges: DataFrame) -> DataFrame:
    """One-row profile: edges, distinct edges, self-loops, vertices, sinks,
    unfollowed vertices and the largest follower count.

    Pair-level and vertex-level rows are tagged and unioned, so the two
    groupings feed a single global aggregate.
    """
    pairs = (edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))
             .select(F.lit(True).alias("is_pair"), "w",
                     (F.col("src") == F.col("dst")).alias("is_loop")))
    verts = degrees(edges).select(F.lit(False).alias("is_pair"), "in_degree", "out_degree")
    rows = pairs.unionByName(verts, allowMissingColumns=True)
    p, v = F.col("is_pair"), ~F.col("is_pair")

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return rows.agg(
        total(F.when(p, F.col("w"))).alias("edges"),
        total(F.when(p, F.lit(1))).alias("distinct_edges"),
        total(F.when(p & F.col("is_loop"), F.col("w"))).alias("self_loops"),
        total(F.when(v, F.lit(1))).alias("vertices"),
        total(F.when(v & (F.col("out_degree") == 0), F.lit(1))).alias("sinks"),
        total(F.when(v & (F.col("in_degree") == 0), F.lit(1))).alias("unfollowed"),
        F.coalesce(F.max(F.when(v, F.col("in_degree"))), F.lit(0)).cast("bigint")
        .alias("max_followers"))


def follower_count_histogram(edges: DataFrame) -> DataFrame:
    """``(followers, accounts)``: how many accounts have each follower count."""
    return (follower_counts(edges).groupBy("followers")
            .agg(F.count(F.lit(1)).alias("accounts")))


def top_followed(edges: DataFrame, users: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most-followed accounts, ties by id, with their screen names.

    The top-n is taken before the lookup, so only n rows meet the users table
    (a broadcast of n rows, bounded by the parameter).
    """
    top = (follower_counts(edges)
           .orderBy(F.col("followers").desc(), F.col("id").asc()).limit(n)
           .withColumn("position", F.row_number().over(
               Window.orderBy(F.col("followers").desc(), F.col("id").asc())).cast("int")))
    names = users.select(F.col("user_id").alias("id"), "screen_name")
    return (top.join(names, "id", "left")
            .select("position", "id", "followers", "screen_name"))


def edges_to_unknown_accounts(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Edge rows with an endpoint absent from ``users``; ``missing`` says which.

    Two left joins against the user ids; repeated rows stay repeated.
    """
    known = users.select(F.col("user_id").alias("kid")).distinct()
    k1 = known.select(F.col("kid").alias("src_known"))
    k2 = known.select(F.col("kid").alias("dst_known"))
    joined = (edges.join(k1, F.col("src") == F.col("src_known"), "left")
              .join(k2, F.col("dst") == F.col("dst_known"), "left"))
    src_missing, dst_missing = F.col("src_known").isNull(), F.col("dst_known").isNull()
    return (joined.where(src_missing | dst_missing)
            .select(F.col("src").alias("follower_id"), F.col("dst").alias("followee_id"),
                    F.when(src_missing & dst_missing, F.lit("both"))
                    .when(src_missing, F.lit("follower")).otherwise(F.lit("followee"))
                    .alias("missing")))


def isolated_users(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Users that appear in no edge, as follower or followee: ``(user_id, joined_at)``."""
    seen = vertices(edges).select(F.col("id").alias("user_id"))
    return users.select("user_id", "joined_at").join(seen, "user_id", "left_anti")


def approx_distinct_followers(edges: DataFrame, method: str = "exact", rsd: float = 0.01) -> DataFrame:
    """``(id, distinct_followers)`` per followee, with memory per account bounded.

    ``method="exact"`` counts in two aggregations: distinct (followee,
    follower) pairs, hashed on the pair so a hub's rows spread over all
    tasks, then a map-side-combined count per followee.  No task ever holds a
    set of followers.  ``method="sketch"`` uses HyperLogLog++ (relative
    standard deviation ``rsd``), which shuffles one sketch per account and
    task instead of the pairs, but can be off by one on small counts.
    """
    if method == "sketch":
        return (edges.groupBy(F.col("dst").alias("id"))
                .agg(F.approx_count_distinct("src", rsd).cast("bigint").alias("distinct_followers")))
    if method != "exact":
        raise ValueError(f"unknown method {method!r}")
    return (edges.select("dst", "src").distinct()
            .groupBy(F.col("dst").alias("id"))
            .agg(F.count(F.lit(1)).alias("distinct_followers")))


def approx_follower_quantiles(edges: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999),
                              accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the follower-count distribution.

    ``percentile_approx`` keeps a mergeable sketch; ``accuracy`` = 1/relative
    rank error (10000 gives 0.0001 * n).
    """
    qs = list(quantiles)
    values = (follower_counts(edges)
              .agg(F.percentile_approx("followers", qs, accuracy).alias("values")))
    return (values.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"),
        F.col("values").alias("followers"))))
        .select(F.col("quantile").cast("double"), F.col("followers").cast("bigint")))
