"""Trie of conversation prefixes, with totals over every subtree.

Conversations that begin with the same turns share the nodes of those turns. Totals run up the tree
by centroid decomposition: a component is split at the node under which more than half of it lies,
but no child of which has as much. What lies below the centroid is summed once and added to every
node from there to the component's top; then the parts are split in turn. Splitting halves the
largest part, so even a very deep tree needs few steps. Large components are split by joins over
the whole table, small ones inside tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrules.llm.words import settled, word_count

#: Turns, counted once per conversation, in a component that one task may split.
COMPONENT_TURNS = 10_000
_NODE = ["conv_id", "depth"]


def _spread(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` dealt out by ranges of conversation and ``order``, so that a long conversation takes several tasks."""
    tied = rows.withColumn("_tie", F.monotonically_increasing_id())
    return settled(tied.repartitionByRange("conv_id", *order, "_tie").withColumn("_part", F.spark_partition_id()))


def _running(spread: DataFrame, order: list[str], sums: dict[str, Column]) -> DataFrame:
    """Running sums over each conversation: inside a range, plus those of the ranges before."""
    rows = spread.withColumns({f"_{name}": value for name, value in sums.items()})
    inside = Window.partitionBy("_part", "conv_id").orderBy(*order, "_tie").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("_part", "conv_id").agg(*[F.sum(f"_{n}").alias(n) for n in sums])
    before = totals.select("_part", "conv_id", *[F.sum(n).over(earlier).alias(f"_before_{n}") for n in sums]) \
        .where(f"_before_{next(iter(sums))} is not null")
    found = rows.withColumns({n: F.sum(f"_{n}").over(inside) for n in sums}).join(before, ["_part", "conv_id"], "left")
    return found.withColumns({n: F.col(n) + F.coalesce(f"_before_{n}", F.lit(0)) for n in sums}) \
        .drop(*[f"_{n}" for n in sums], *[f"_before_{n}" for n in sums])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 1), ``role`` and ``text`` of every turn.

    Turns are in order of ``turn``, null first, then of role and text. Null roles and texts become
    empty; turns without a conversation are left out.
    """
    clean = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["turn", "role", "text"]
    return _running(_spread(clean, order), order, {"position": F.lit(1).cast("long")}) \
        .select("conv_id", "position", "role", "text")


def roll_up(parents: list[int], values: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sums of ``values`` over the subtree of every node of one tree.

    Nodes are numbered so that a parent (-1 for the top) comes before its children.
    """
    sums = [tuple(0 for _ in v) for v in values]
    part, parts, number = [0] * len(parents), [list(range(len(parents)))], 0
    while parts:
        nodes = parts.pop()
        if not nodes:
            continue
        own, size = part[nodes[0]], dict.fromkeys(nodes, 1)
        for v in reversed(nodes):
            if (up := parents[v]) >= 0 and part[up] == own:
                size[up] += size[v]
        centroid = max(v for v in nodes if 2 * size[v] > len(nodes))
        below, above, branches = {centroid: None}, [], {}
        for v in nodes:
            if v == centroid:
                continue
            up = parents[v]
            if up in below:
                below[v] = branch = v if up == centroid else below[up]
                branches.setdefault(branch, []).append(v)
            else:
                above.append(v)
        total = tuple(map(sum, zip(*(values[v] for v in below))))
        v = centroid
        while v >= 0 and part[v] == own:
            sums[v] = tuple(a + b for a, b in zip(sums[v], total))
            v = parents[v]
        part[centroid] = -1
        for branch in branches.values():
            number += 1
            for v in branch:
                part[v] = number
        parts += [above, *branches.values()]
    return sums


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums inside each small component, one per row."""
    for batch in batches:
        out = []
        for component in batch.column(0):
            nodes = sorted(component.as_py(), key=lambda n: n["depth"])
            place = {(n["conv_id"], n["depth"]): i for i, n in enumerate(nodes)}
            parents = [place.get((n["parent_conv_id"], n["depth"] - 1), -1) for n in nodes]
            sums = roll_up(parents, [(n["saved"], n["leaves"]) for n in nodes])
            out += [(n["conv_id"], n["depth"], *s) for n, s in zip(nodes, sums)]
        columns = list(zip(*out)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [*_NODE, "saved", "leaves"])


def _split(nodes: DataFrame, steps: DataFrame) -> DataFrame:
    """Split every component of more than ``COMPONENT_TURNS`` at its centroid.

    ``steps`` names the node that each conversation passes at each depth, so a node's ancestors are
    the steps of its own conversation.
    """
    tops = nodes.groupBy("top").agg(F.max("weight").alias("all")).where(F.col("all") > COMPONENT_TURNS)
    large = nodes.join(tops, "top")
    centroids = large.where("2 * weight > all").groupBy("top").agg(
        F.max(F.struct("depth", "conv_id", "weight")).alias("c")).select("top", "c.*") \
        .withColumnsRenamed({"depth": "c_depth", "conv_id": "c_conv", "weight": "c_weight"})
    placed = nodes.join(centroids, "top", "left")
    at = steps.select("conv_id", F.col("depth").alias("c_depth"), F.col("node").alias("passes"), "next")
    placed = placed.join(at, ["conv_id", "c_depth"], "left").withColumn(
        "below", F.coalesce((F.col("depth") >= F.col("c_depth")) & (F.col("passes") == F.col("c_conv")), F.lit(False)))
    placed = settled(placed)
    totals = placed.where("below").groupBy("top", "c_conv", "c_depth", "c_weight").agg(
        F.sum("saved").alias("t_saved"), F.sum("leaves").alias("t_leaves"))
    # From the centroid to the top of its component.
    path = totals.withColumnRenamed("c_conv", "conv_id").join(steps.select("conv_id", "depth", "node"), "conv_id") \
        .where((F.col("depth") <= F.col("c_depth")) & (F.col("depth") >= F.col("top.depth"))) \
        .select(F.col("node").alias("conv_id"), "depth", "t_saved", "t_leaves", F.col("c_weight").alias("t_weight"))
    found = placed.join(path, _NODE, "left")
    added = lambda name: F.col(f"sum_{name}") + F.coalesce(f"t_{name}", F.lit(0))
    done = F.col("below") & (F.col("depth") == F.col("c_depth"))
    return settled(found.select(
        *_NODE, "parent_conv_id", "saved", "leaves", added("saved").alias("sum_saved"), added("leaves").alias("sum_leaves"),
        F.when(~F.col("below"), F.col("top")).when(~done, F.struct(F.col("next").alias("conv_id"), (F.col("c_depth") + 1).alias("depth"))).alias("top"),
        F.when(F.col("below"), F.col("weight")).otherwise(F.col("weight") - F.coalesce("t_weight", F.lit(0))).alias("weight")))


def subtree_sums(nodes: DataFrame, steps: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` and the sums of ``saved`` and ``leaves`` over each node's subtree.

    ``nodes`` is one tree with ``parent_conv_id``, both values and ``weight``, the number of steps in
    the subtree.
    """
    top = nodes.agg(F.min(F.struct("depth", "conv_id"))).first()[0]
    if top is None:
        return nodes.select(*_NODE, "saved", "leaves")
    open_ = nodes.select("*", F.lit(0).cast("long").alias("sum_saved"), F.lit(0).cast("long").alias("sum_leaves"), F.struct(
        F.lit(top.conv_id).cast("long").alias("conv_id"), F.lit(top.depth).cast("long").alias("depth")).alias("top"))
    while (open_.where("top is not null").agg(F.max("weight")).first()[0] or 0) > COMPONENT_TURNS:
        open_ = _split(open_, steps)
    inside = open_.where("top is not null").groupBy("top").agg(F.collect_list(
        F.struct(*_NODE, "parent_conv_id", "saved", "leaves")).alias("component")).select("component") \
        .mapInArrow(_solve, "conv_id long, depth long, saved long, leaves long")
    return open_.select(*_NODE, F.col("sum_saved").alias("saved"), F.col("sum_leaves").alias("leaves")) \
        .unionAll(inside).groupBy(*_NODE).agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Comma-joined ids of each node, a string per node and batch."""
    for batch in batches:
        rows = zip(*(c.to_pylist() for c in batch.columns))
        out = [(*node, ids[0], ",".join(map(str, ids))) for node, ids in (
            (node, [r[2] for r in group]) for node, group in groupby(rows, key=lambda r: r[:2]))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in list(zip(*out)) or [()] * 4], [*_NODE, "first", "ids"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's strings, which arrive in order."""
    node, state = None, None
    for batch in batches:
        out = []
        for conv_id, depth, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if node == (conv_id, depth):
                state.update(b"," + ids.encode())
            else:
                if node:
                    out.append((*node, state.hexdigest()))
                node, state = (conv_id, depth), hashlib.sha256(ids.encode())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], [*_NODE, "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, state.hexdigest())], [*_NODE, "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids (``member``) that end at each node, ascending and comma-joined.

    Ids are joined where they lie, so the task that hashes a node with very many reads few rows.
    """
    lists = ends.select(*_NODE, "member").repartitionByRange(*_NODE, "member").sortWithinPartitions(*_NODE, "member") \
        .mapInArrow(_listed, "conv_id long, depth long, first long, ids string")
    return lists.repartition(*_NODE).sortWithinPartitions(*_NODE, "first").select(*_NODE, "ids") \
        .mapInArrow(_digest, "conv_id long, depth long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from the root with none.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, ordered as in :func:`numbered_turns`;
    ``conversations`` has every ``conv_id`` once, also those without turns. A node is named by
    ``conv_id``, the smallest conversation that begins with it, and ``depth``. ``n_convs`` counts
    these conversations, ``n_children`` the next nodes and ``n_leaves`` the childless nodes of the
    subtree. ``saved_tokens`` are the words that need no second encoding when each node of the
    subtree is encoded once. ``ends_sha256`` covers the conversations that end at the node. Without
    conversations there is no node.
    """
    conversations = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
    count, root = conversations.agg(F.count(F.lit(1)), F.min("conv_id")).first()
    said = numbered_turns(turns).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("position").alias("depth"), word_count(F.col("text")).alias("words"),
        F.xxhash64("position", "role", "text").cast("decimal(20,0)").alias("a"),
        F.xxhash64("text", "role", "position").cast("decimal(20,0)").alias("b"))
    # A sum of hashes of (place, turn) names a prefix, and can be added up range by range.
    mark = lambda a, b: F.concat_ws(" ", a.cast("string"), b.cast("string"))
    own = _running(_spread(said, ["depth"]), ["depth"], {"sum_a": F.col("a"), "sum_b": F.col("b")})
    said = settled(own.select("conv_id", "depth", "words", mark(F.col("sum_a"), F.col("sum_b")).alias("mark"),
                              mark(F.col("sum_a") - F.col("a"), F.col("sum_b") - F.col("b")).alias("before")))
    start = conversations.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"),
                                 F.lit("0 0").alias("mark"), F.lit(None).cast("string").alias("before"))
    said = said.unionAll(start)
    nodes = said.groupBy("depth", "mark").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                                              F.min("words").alias("words"), F.min("before").alias("before"))
    nodes = settled(nodes)
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("mark").alias("before"),
                           F.col("conv_id").alias("parent_conv_id"))
    edges = settled(nodes.join(parents, ["depth", "before"], "left").drop("before"))
    children = edges.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")) \
        .agg(F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    named = settled(edges.join(children, _NODE, "left").fillna(0, ["n_children", "single"]))

    # Below a node of one conversation lies one leaf and nothing is saved: only shared nodes are summed.
    passed = said.join(named.where("n_convs > 1").select("depth", "mark", F.col("conv_id").alias("node")), ["depth", "mark"]) \
        .select("conv_id", "depth", "node")
    ends = passed.groupBy("conv_id").agg(F.max("depth").alias("last"))
    weights = passed.join(ends, "conv_id").groupBy(F.col("node").alias("conv_id"), "depth").agg(
        F.sum(F.col("last") - F.col("depth") + 1).alias("weight"))
    shared = settled(named.join(weights, _NODE).select(
        *_NODE, "parent_conv_id", "weight", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
        (F.col("single") + (F.col("n_children") == 0).cast("long")).alias("leaves")))
    following = passed.select("conv_id", (F.col("depth") - 1).alias("depth"), F.col("node").alias("next"))
    sums = subtree_sums(shared, passed.join(following, ["conv_id", "depth"], "left"))

    last = said.groupBy("conv_id").agg(F.max(F.struct("depth", "mark")).alias("end")).select(F.col("conv_id").alias("member"), "end.*")
    digests = end_digests(last.join(named.select("depth", "mark", "conv_id"), ["depth", "mark"]))
    return named.join(sums, _NODE, "left").join(digests, _NODE, "left").select(
        *_NODE, "parent_conv_id", "n_convs", "n_children", F.coalesce("leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
