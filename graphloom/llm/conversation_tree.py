"""Arrange conversations in a tree of shared beginnings.

Conversations that start with the same turns share what a language model computes for
them.  The tree has a node for each distinct sequence of first turns and tells how many
conversations pass through it and how many words they save by sharing.

A conversation is laid out in rows of four turn-id columns.  One ROLLUP over these columns
aggregates all beginnings together.  Longer conversations go on in further rows, which are
grouped by the node that the row before ended at.  A node's key combines the hashes of the
turns up to it, so all rows are rolled up in one pass, however long a conversation is.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.llm.source_mix import word_count
from graphloom.operators.iteration import cut, settled
from graphloom.operators.skew import hot_keys, salted_join

#: Turn-id columns of a row, rows whose keys are summed up in one group, and ids that
#: are joined into one piece of text before they are hashed.
WIDTH, STRETCH, PIECE = 4, 1000, 256
#: Nodes with so many children have them joined in several tasks.
MANY = 10_000


def number_turns(turns: DataFrame, **keep: Column) -> DataFrame:
    """``(conv_id, position, *keep)``: the turns of each conversation, counted from 0.

    They stand in the order of ``turn``, null first.  Equal ones follow the first 64
    characters of their role, then of their text, then a hash of both.  ``keep`` names
    columns to carry along, made of ``role`` and ``text``, which are empty where they were
    null.  A conversation may span several tasks.
    """
    turns = turns.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("by_role"), F.col("by_text"), F.col("by_hash")]
    # As written, a row keeps its place: the high bits number its partition.
    placed = cut(turns.where("conv_id is not null")
                 .select("conv_id", "turn", F.left("role", F.lit(64)).alias("by_role"), F.left("text", F.lit(64)).alias("by_text"),
                         F.xxhash64("role", "text").alias("by_hash"), *[c.alias(name) for name, c in keep.items()])
                 .repartitionByRange(*order).sortWithinPartitions(*order)
                 .select("conv_id", *keep, F.monotonically_increasing_id().alias("place")), "turns-in-order")
    part = F.shiftright("place", 33)
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("conv_id", part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .withColumn("first", F.col("first") - F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    return placed.withColumn("part", part).join(starts, ["conv_id", "part"]).select(
        "conv_id", (F.col("place") - F.col("first")).alias("position"), *keep)


def _rows_of_turns(turns: DataFrame) -> DataFrame:
    """Lay ``(conv_id, position, words, x, y)`` out in rows of ``WIDTH`` turns: columns
    ``x1``, ``y1``, ``words1`` and so on, and in ``x`` and ``y`` the key of the node before."""
    slot = F.col("position") % WIDTH
    columns = [F.max(F.when(slot == k, F.col(c))).alias(f"{c}{k + 1}") for k in range(WIDTH) for c in ("x", "y", "words")]
    rows = cut(turns.groupBy("conv_id", F.floor(F.col("position") / WIDTH).alias("row")).agg(
        *columns, F.bit_xor("x").alias("own_x"), F.bit_xor("y").alias("own_y"), F.count("*").alias("turns"))
        .withColumn("stretch", F.floor(F.col("row") / STRETCH)), "rows-of-turns")
    earlier = lambda *keys: Window.partitionBy("conv_id", *keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    passed = rows.groupBy("conv_id", "stretch").agg(F.bit_xor("own_x").alias("all_x"), F.bit_xor("own_y").alias("all_y"))
    passed = passed.select("conv_id", "stretch", *[
        F.coalesce(F.bit_xor(f"all_{c}").over(earlier("stretch")), F.lit(0)).alias(f"passed_{c}") for c in "xy"])
    return rows.join(passed, ["conv_id", "stretch"]).select("*", *[
        F.col(f"passed_{c}").bitwiseXOR(F.coalesce(F.bit_xor(f"own_{c}").over(earlier("stretch", "row")), F.lit(0))).alias(c)
        for c in "xy"])


def _roll_up(rows: DataFrame) -> DataFrame:
    """A row for each node below the root: its key and its parent's, its smallest member,
    the number of members and the words of its last turn."""
    ids = ", ".join(f"(x{k}, y{k})" for k in range(1, WIDTH + 1))
    rolled = rows.sparkSession.sql(
        f"SELECT row, x, y, {ids.replace('(', '').replace(')', '')}, {WIDTH} - bit_count(grouping_id()) div 2 AS level, "
        f"count(*) AS n_convs, min(conv_id) AS conv_id, {', '.join(f'max(words{k}) AS words{k}' for k in range(1, WIDTH + 1))} "
        f"FROM {{rows}} GROUP BY row, x, y, ROLLUP ({ids})", rows=rows)
    last = lambda c: F.get(F.array(*[F.col(f"{c}{k}") for k in range(1, WIDTH + 1)]), F.col("level").cast("int") - 1)
    key = {}
    for c in "xy":
        key[c] = F.col(c)
        for k in range(1, WIDTH + 1):
            key[c] = key[c].bitwiseXOR(F.coalesce(f"{c}{k}", F.lit(0)))
    depth = F.col("row") * WIDTH + F.col("level")
    # Rows that end early have no turn in their last columns.
    return rolled.where(last("x").isNotNull()).select(
        F.struct(depth.alias("depth"), key["x"].alias("x"), key["y"].alias("y")).alias("node"),
        F.struct((depth - 1).alias("depth"), key["x"].bitwiseXOR(last("x")).alias("x"),
                 key["y"].bitwiseXOR(last("y")).alias("y")).alias("parent"), "conv_id", "n_convs", last("words").alias("words"))


def _hash_members(ends: DataFrame) -> DataFrame:
    """``(node, sha256)`` of the ascending ``conv_id`` of ``(node, conv_id)``, joined by commas.

    Ids are sorted and joined in parallel.  A hash can only be taken in order, so one task
    reads a node's pieces, one after the other.
    """
    def join(frames):
        for ids in frames:
            run = ((ids["depth"] != ids["depth"].shift()) | (ids["x"] != ids["x"].shift()) | (ids["y"] != ids["y"].shift())).cumsum()
            pieces = ids["conv_id"].astype(str).groupby([run, ids.index // PIECE]).agg(",".join)
            first = ids.groupby([run, ids.index // PIECE]).first()
            yield first.assign(piece=pieces)

    def digest(frames):
        node, state = None, None
        for pieces in frames:
            done = []
            for depth, x, y, _, piece in pieces.itertuples(index=False, name=None):
                if (depth, x, y) != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (depth, x, y), hashlib.sha256(piece.encode())
                else:
                    state.update(b"," + piece.encode())
            yield pd.DataFrame(done, columns=["depth", "x", "y", "sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["depth", "x", "y", "sha256"])

    key = ["depth", "x", "y"]
    pieces = (ends.select("node.*", "conv_id").repartitionByRange(*key, "conv_id").sortWithinPartitions(*key, "conv_id")
              .mapInPandas(join, "depth bigint, x bigint, y bigint, conv_id bigint, piece string"))
    return (pieces.repartition(*key).sortWithinPartitions(*key, "conv_id")
            .mapInPandas(digest, "depth bigint, x bigint, y bigint, sha256 string").select(F.struct(*key).alias("node"), "sha256"))


def _subtree_sums(nodes: DataFrame, deepest: int) -> DataFrame:
    """``(node, n_leaves, saved_tokens)``, summed up over all nodes below each.

    Every round adds what lies as far below as the rounds before have covered, so their
    number grows with the logarithm of the depth.
    """
    state, reach = cut(nodes.withColumnRenamed("parent", "up"), "subtree-sums"), 1
    while reach <= deepest:
        below = state.where("up is not null").groupBy(F.col("up").alias("node")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        far = state.where(F.col("node.depth") >= 2 * reach).select("node", "up")
        ahead = salted_join(far, state.select(F.col("node").alias("up"), F.col("up").alias("next")), "up",
                            hot_keys(far, "up", MANY)).select("node", "next")
        state = cut(state.join(below, "node", "left").join(ahead, "node", "left").select(
            "node", F.col("next").alias("up"), (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens")), "subtree-sums")
        reach *= 2
    return state.drop("up")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of shared beginnings of ``(conv_id, turn, role, text)``.

    ``conversations`` may list in ``conv_id`` further conversations, which have no turns.

    Returns a row for each distinct sequence of first turns, from the root, which has
    none: ``conv_id`` (the smallest conversation that starts so; with ``depth`` it names
    the node), ``depth``, ``parent_conv_id``, ``n_convs`` (conversations that start so),
    ``n_children``, ``n_leaves`` (childless nodes from here down, itself included),
    ``saved_tokens`` (words that need no second computation from here down) and
    ``ends_sha256`` (of the comma-joined ids of conversations that end here).

    A null role or text is empty.  Turns with equal numbers, repeated rows included, follow
    each other as told in :func:`number_turns`.  Turns without a ``conv_id`` belong to no
    conversation.  Without conversations there are no rows.  Other columns are ignored.
    """
    return settled(lambda: _tree(turns, conversations), "conversation-tree")


def _tree(turns, conversations) -> DataFrame:
    numbered = number_turns(turns, one=F.xxhash64("role", "text"), two=F.xxhash64(F.lit(1), "text", "role"),
                            words=word_count(F.col("text")))
    rows = cut(_rows_of_turns(numbered.select("conv_id", "position", "words", F.xxhash64("position", "one", "two").alias("x"),
                                              F.xxhash64(F.lit(1), "position", "two", "one").alias("y"))), "turn-columns")
    ends = rows.select("conv_id", "turns", "own_x", "own_y")
    if conversations is not None:
        ends = ends.unionByName(conversations.select(F.col("conv_id").cast(rows.schema["conv_id"].dataType)).where("conv_id is not null"),
                                allowMissingColumns=True).na.fill(0)
    ends = cut(ends.groupBy("conv_id").agg(F.struct(F.sum("turns").alias("depth"), F.bit_xor("own_x").alias("x"),
                                                    F.bit_xor("own_y").alias("y")).alias("node")), "conversation-ends")
    no_turns = F.struct(*[F.lit(0).cast("bigint").alias(c) for c in ("depth", "x", "y")])
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        no_turns.alias("node"), F.lit(None).cast("struct<depth: bigint, x: bigint, y: bigint>").alias("parent"),
        "conv_id", "n_convs", F.lit(0).cast("bigint").alias("words"))
    nodes = cut(_roll_up(rows).unionByName(root), "tree-nodes")

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("n_single"))
    nodes = cut(nodes.join(children, "node", "left").na.fill(0), "tree-nodes")
    # What a single conversation passes through has one leaf and shares nothing.
    shared = nodes.where("n_convs > 1").select(
        "node", "parent", (F.col("n_single") + (F.col("n_children") == 0).cast("bigint")).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    deepest = shared.agg(F.max("node.depth")).first()[0] or 0
    below = nodes.where("parent is not null").select("node", "parent")
    parents = salted_join(below, nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent",
                          hot_keys(below, "parent", MANY)).select("node", "parent_conv_id")
    nothing = hashlib.sha256(b"").hexdigest()
    return (nodes.join(parents, "node", "left").join(_subtree_sums(shared, deepest), "node", "left")
            .join(_hash_members(ends), "node", "left")
            .select("conv_id", F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    F.coalesce("n_leaves", F.lit(1)).cast("bigint").alias("n_leaves"),
                    F.coalesce("saved_tokens", F.lit(0)).cast("bigint").alias("saved_tokens"),
                    F.coalesce("sha256", F.lit(nothing)).alias("ends_sha256")))
