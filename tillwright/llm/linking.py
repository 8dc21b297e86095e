"""Group alike items from the keys they share, without listing all pairs of a large group."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.components import connected_components
from tillwright.session import materialize

#: Tables of up to so many short rows (some 50 MB) are sent to every executor; larger ones
#: are joined by shuffling both sides.
BROADCAST_ROWS = 1_000_000


def sent_if_small(table: DataFrame) -> DataFrame:
    """Mark a stored table of short rows for broadcast if its count allows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _shared_keys(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each key of several nodes with its count, least and greatest node; and all nodes of keys with more than two."""
    ends = materialize(
        members.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("a"), F.max("node").alias("b")).where("a < b"), "shared_keys"
    )
    # Stored apart, these few keys are small enough to find their nodes without a shuffle of all.
    crowded = materialize(ends.where("n > 2").select("key", "n"), "crowded_keys")
    return ends, materialize(members.join(crowded, "key").select("key", "node", "n"), "crowded_nodes")


def link_groups(
    members: DataFrame | list[DataFrame],
    sketches: DataFrame,
    may_link: Callable[[Column, Column], Column],
    verify: Callable[[DataFrame], DataFrame],
    narrow: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """``(node, component)`` of all nodes that a chain of verified links joins to others.

    ``members(key, node)`` says which nodes share a key; only such nodes can be linked.
    Where keys are many, it may be a list of tables without common keys, which are shuffled one by one.
    ``sketches(node, sketch)`` has something small for each node, by which ``may_link`` rules
    pairs out, and ``verify`` keeps the pairs ``(a, b)`` that truly are links.

    Most keys are shared by two nodes, which are a pair already. Where there are more, every node
    is compared with the key's centre first: the node that shares its keys with most others, such
    as the original of a family of edited copies. That joins most of a large group by one link
    per node. What is left are keys whose nodes lie in several components; there, every node
    outside the most frequent component is compared with all nodes of other components, so no
    link between components is lost, and pairs within a component are never listed. Where given,
    ``narrow`` finds the pairs to compare there in another way, from all ``(node, component)`` in question.
    """
    found = [_shared_keys(part) for part in (members if isinstance(members, list) else [members])]
    ends, shared = (reduce(DataFrame.unionByName, tables) for tables in zip(*found))
    scores = shared.groupBy("node").agg(F.sum("n").alias("score"))
    centres = shared.join(scores, "node").groupBy("key").agg(F.max(F.struct("score", "node")).alias("centre"))
    beside = shared.join(centres, "key").where("node <> centre.node")
    beside = beside.select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b"))
    beside = beside.unionByName(ends.where("n = 2").select("a", "b")).distinct()
    # Sketches are wide next to keys, so they travel only with pairs and with keys still in question.
    beside = beside.join(sketches.select(F.col("node").alias("a"), F.col("sketch").alias("one")), "a").join(
        sketches.select(F.col("node").alias("b"), F.col("sketch").alias("other")), "b"
    )

    compared = materialize(beside.where(may_link(F.col("one"), F.col("other"))).select("a", "b").distinct(), "pairs")
    links = materialize(verify(compared), "verified")
    groups = connected_components(links)
    state = materialize(
        shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "grouped_keys"
    )
    mixed = materialize(
        state.groupBy("key")
        .agg(F.mode("component", deterministic=True).alias("main"), F.min("component").alias("_low"), F.max("component").alias("_high"))
        .where("_low < _high")
        .select("key", "main"),
        "mixed_keys",
    )
    everyone = state.join(mixed, "key")
    if narrow:
        pairs = narrow(materialize(everyone.select("node", "component").distinct(), "mixed_nodes"))
    else:
        everyone = everyone.join(sketches, "node")
        one, other = everyone.where("component <> main").alias("x"), everyone.alias("y")
        across = one.join(other, F.col("x.key") == F.col("y.key")).where(
            (F.col("x.component") != F.col("y.component")) & may_link(F.col("x.sketch"), F.col("y.sketch"))
        )
        pairs = across.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
    # Pairs that were found unlike above would be so again.
    further = materialize(verify(materialize(pairs.distinct().join(compared, ["a", "b"], "left_anti"), "further_pairs")), "verified")
    if further.isEmpty():
        return groups
    return connected_components(groups.select(F.col("component").alias("a"), F.col("node").alias("b")).unionByName(further))


def repeats(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """``(doc_id, gone)``: the numbers of the lines that repeat an earlier one.

    ``lines(doc_id, line_no, node)`` says what each line is and ``groups(node, component)``
    which of these count as one. The first line of each group by ``doc_id`` and place stays.
    """
    placed = materialize(
        lines.join(groups, "node", "left").select("doc_id", "line_no", F.coalesce("component", "node").alias("group")),
        "placed_lines",
    )
    first = (
        placed.groupBy("group", "doc_id")
        .agg(F.min("line_no").alias("line_no"), F.count("*").alias("n"))
        .groupBy("group")
        .agg(F.min("doc_id").alias("first_doc"), F.min_by("line_no", "doc_id").alias("first_line"), F.sum("n").alias("n"))
        .where("n > 1")
    )
    return (
        placed.join(first, "group")
        .where("doc_id <> first_doc or line_no <> first_line")
        .groupBy("doc_id")
        .agg(F.collect_list(F.col("line_no").cast("int")).alias("gone"))
    )


def without_lines(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` with ``n_removed`` and without the lines that ``gone(doc_id, gone)`` numbers."""
    gone = gone.withColumnRenamed("gone", "_gone")
    # The row travels as one column, so its own column names cannot clash with others.
    rows = docs.select(F.col("doc_id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    parts = F.split("row.text", "\n", -1)
    places = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "_gone")
    kept = F.array_join(F.transform(places, lambda i: F.get("parts", i)), "\n")
    text = F.when(F.col("_gone").isNull(), F.col("row.text")).otherwise(kept)
    return (
        rows.join(gone, "doc_id", "left")
        .withColumn("parts", parts)
        .select(
            *[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "n_removed"],
            F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_removed"),
        )
    )
