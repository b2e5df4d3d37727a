"""Trie of the prefixes that conversations share, with totals for every subtree.

Sequences are cut at half their depth, the halves again at theirs, and so on (the
van Emde Boas layout).  At each cut the steps before it form an upper trie and those
behind it a lower one, which belongs to the cut prefix's name.  So a step's place in
the trie follows from the few halves that lie before it, one for each set bit of its
position, and a total finds its way up from a lower trie to the upper one in as few
steps.  No conversation has to fit into one task, however many steps it has, and no
node meets all nodes above or below it.

All cuts are worked on side by side: rows carry the level of the cut they take part in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.llm.common import saved

TOTALS = ["n_leaves", "saved_weight"]


def _levels(at: Column, deepest: int, lower: bool) -> Column:
    """The levels at which position ``at`` lies behind the cut (``lower``) or before it."""
    every = F.sequence(F.lit(0), F.lit(max(deepest, 1).bit_length() - 1))
    return F.filter(every, lambda k: F.getbit(at, k) == int(lower))


def _half(at: str) -> Column:
    """Number of the half of size 2**k in which position ``at`` lies; the upper half of a cut is even."""
    return F.expr(f"shiftright({at}, k)")


def _joined_names(halves: Column) -> Column:
    """For halves ``(k, x, y)`` in reading order: the names of the prefixes that end with each of them."""
    empty = F.expr("cast(array() as array<struct<k:int,x:bigint,y:bigint>>)")

    def add(names: Column, half: Column) -> Column:
        last = F.when(F.size(names) > 0, F.element_at(names, -1))
        return F.concat(names, F.array(F.struct(
            half["k"].alias("k"), half["x"].bitwiseXOR(F.coalesce(last["x"], F.lit(0))).alias("x"),
            half["y"].bitwiseXOR(F.coalesce(last["y"], F.lit(0))).alias("y"))))

    return F.aggregate(halves, empty, add)


def name_prefixes(steps: DataFrame, deepest: int) -> DataFrame:
    """Name the prefix that ends with each step ``(conv_id, at, x, y, ...)``, its parent and its cuts.

    A prefix's name is 128 bits: the exclusive or of its steps' hashes, which cover their
    positions.  ``cuts`` lists the cut prefixes before the step as ``(k, x, y)``.
    """
    upper = (steps.select("conv_id", "at", "x", "y", F.explode(_levels(F.col("at"), deepest, lower=False)).alias("k"))
             .groupBy("conv_id", "k", _half("at").alias("half")).agg(F.bit_xor("x").alias("half_x"), F.bit_xor("y").alias("half_y")))
    behind = (steps.select("*", F.explode_outer(_levels(F.col("at"), deepest, lower=True)).alias("k"))
              .withColumn("half", _half("at") - 1).join(upper, ["conv_id", "k", "half"], "left"))
    # At most one half per level comes together here.
    halves = F.reverse(F.array_sort(F.collect_list(F.when(F.col("k").isNotNull(), F.struct("k", F.col("half_x").alias("x"), F.col("half_y").alias("y"))))))
    grouped = behind.groupBy("conv_id", "at", "x", "y", "weight").agg(_joined_names(halves).alias("cuts"))
    parent = F.when(F.size("cuts") > 0, F.element_at("cuts", -1))
    above = [F.coalesce(parent[c], F.lit(0).cast("long")) for c in "xy"]
    return grouped.select("conv_id", "at", "weight", "cuts", above[0].alias("parent_x"), above[1].alias("parent_y"),
                          F.col("x").bitwiseXOR(above[0]).alias("x"), F.col("y").bitwiseXOR(above[1]).alias("y"))


def _carried_up(nodes: DataFrame, named: DataFrame, deepest: int) -> DataFrame:
    """``(x, y, totals...)``: what each node receives from the lower tries that hang below it."""
    # The totals of everything behind a cut, per cut prefix; any conversation there passes through it.
    lower = (nodes.select("conv_id", "at", *TOTALS, F.inline("cuts").alias("k", "cut_x", "cut_y"))
             .groupBy("k", (_half("at") - 1).alias("half"), "cut_x", "cut_y")
             .agg(F.min("conv_id").alias("conv_id"), *[F.sum(t).alias(t) for t in TOTALS]))
    upper = (named.select("conv_id", "at", "x", "y", F.explode(_levels(F.col("at"), deepest, lower=False)).alias("k"))
             .withColumn("half", _half("at")))
    return upper.join(lower.drop("cut_x", "cut_y"), ["conv_id", "k", "half"]).groupBy("x", "y").agg(*[F.sum(t).alias(f"{t}_below") for t in TOTALS])


def prefix_trie(turns: DataFrame, conversations: DataFrame, symbol: Sequence[str], weight: str) -> tuple[DataFrame, DataFrame]:
    """Every distinct prefix of the conversations as a node, from the empty one down.

    ``turns`` has ``conv_id``, ``depth`` (1, 2, ... without gaps), the ``symbol`` columns that
    make two turns equal, and a ``weight``; ``conversations`` lists all ``conv_id``, also those
    without turns.  Other columns may have any names.  A null symbol equals a null symbol, a null
    weight is 0, repeated ids of ``conversations`` count once, and rows without ``conv_id`` or
    ``depth`` are left out.

    Returns two tables.  Nodes: ``conv_id`` and ``depth``, the smallest conversation that starts
    with the prefix and its length, which together locate its last turn; ``parent_conv_id``;
    ``n_convs``; ``n_children``; and over the subtree ``n_leaves`` and ``saved_weight``, the weight
    of turns that need not be stored again.  Ends: for each conversation the node at which it ends,
    as ``(node_conv_id, depth, conv_id)``.  Without conversations both are empty.
    """
    at = (F.col("depth") - 1).cast("long")
    hashed = [F.xxhash64(F.lit(salt), at, *[F.struct(F.col(f"`{c}`").isNull(), f"`{c}`") for c in symbol]).alias(name)
              for salt, name in ((1, "x"), (2, "y"))]
    steps = saved(turns.where("conv_id IS NOT NULL AND depth IS NOT NULL").select(
        "conv_id", at.alias("at"), *hashed, F.coalesce(F.col(f"`{weight}`"), F.lit(0)).cast("long").alias("weight")), "steps")
    ids = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
    deepest = steps.agg(F.max("at")).first()[0] or 0
    named = saved(name_prefixes(steps, deepest), "prefixes")

    one = (named.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n_convs"),
                                       F.min(F.struct("conv_id", "at", "weight", "parent_x", "parent_y", "cuts")).alias("first"))
           .select("x", "y", "n_convs", "first.*"))
    children = one.groupBy(F.col("parent_x").alias("x"), F.col("parent_y").alias("y")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = saved(one.join(children, ["x", "y"], "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0).cast("long")), "n_leaves": F.col("n_children").isNull().cast("long"),
        "saved_weight": (F.col("n_convs") - 1) * F.col("weight")}), "nodes")

    below = _carried_up(nodes, named, deepest)
    parents = nodes.select(F.col("x").alias("parent_x"), F.col("y").alias("parent_y"), F.col("conv_id").alias("parent_conv_id"))
    top = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).first()
    total = nodes.agg(F.count_if(F.col("at") == 0), F.sum("n_leaves"), F.sum("saved_weight")).first()
    id_type = ids.schema["conv_id"].dataType.simpleString()
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *TOTALS]
    lower = (nodes.join(below, ["x", "y"], "left").join(parents, ["parent_x", "parent_y"], "left").select(
        "conv_id", (F.col("at") + 1).alias("depth"),
        F.when(F.col("at") == 0, F.lit(top["conv_id"])).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
        *[(F.col(t) + F.coalesce(f"{t}_below", F.lit(0))).alias(t) for t in TOTALS]))
    root = [(top["conv_id"], 0, None, top["n_convs"], total[0], total[1] or 1, total[2] or 0)] if top["n_convs"] else []
    types = [id_type, "long", id_type, "long", "long", "long", "long"]
    roots = turns.sparkSession.createDataFrame(root, ", ".join(f"{c} {t}" for c, t in zip(columns, types)))

    last = named.groupBy("conv_id").agg(F.max(F.struct("at", "x", "y")).alias("last")).select("conv_id", "last.*")
    ends = (ids.join(last, "conv_id", "left").join(nodes.select("x", "y", F.col("conv_id").alias("node_conv_id")), ["x", "y"], "left")
            .select(F.coalesce("node_conv_id", F.lit(top["conv_id"])).alias("node_conv_id"),
                    F.coalesce(F.col("at") + 1, F.lit(0).cast("long")).alias("depth"), "conv_id"))
    return roots.unionByName(lower), ends
