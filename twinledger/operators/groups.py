"""Linked person groups: connected components of the id map, and totals per group.

Components are found by iterative minimum-label propagation with pointer
jumping: every node takes the smallest label among itself and its
neighbours, then the label of its label.  Each round is one join and one
map-side combined aggregate; the labels are checkpointed every round so the
lineage stays short and a lost executor costs one round at most.  Rounds
repeat until no label changes (at most the component diameter, fewer with
the jumps).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.functions.amounts import AMOUNT_TYPE, amount_value
from twinledger.functions.text import not_blank, trim_edges
from twinledger.operators.totals import UNCATEGORIZED, category_of, status_column

LEGACY_SIDE = "legacy"
NEW_SIDE = "new"


def node_label(side, pers_no) -> Column:
    """``side:pers_no``; ``side`` is a literal side name or a column holding one."""
    side_col = F.lit(side) if isinstance(side, str) else side
    return F.concat(side_col, F.lit(":"), pers_no)


def map_graph(pers_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)`` of all map rows, superseded ones included; nodes are ``side:pers_no`` labels."""
    rows = pers_map.select(
        trim_edges("legacy_pers_no").alias("legacy"), trim_edges("new_pers_no").alias("new")
    )
    legacy_nodes = rows.where(not_blank("legacy")).select(
        F.lit(LEGACY_SIDE).alias("side"), F.col("legacy").alias("pers_no")
    )
    new_nodes = rows.where(not_blank("new")).select(F.lit(NEW_SIDE).alias("side"), F.col("new").alias("pers_no"))
    nodes = legacy_nodes.unionByName(new_nodes).distinct()
    nodes = nodes.withColumn("node", node_label(F.col("side"), F.col("pers_no")))
    linked = rows.where(not_blank("legacy") & not_blank("new")).select(
        node_label(LEGACY_SIDE, F.col("legacy")).alias("a"), node_label(NEW_SIDE, F.col("new")).alias("b")
    )
    edges = linked.unionByName(linked.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    return nodes, edges


CHECKPOINT_EVERY = 2


def connected_labels(nodes: DataFrame, edges: DataFrame, checkpoint_every: int = CHECKPOINT_EVERY) -> DataFrame:
    """``node, label``: label = the smallest node (binary order) of the node's component.

    Each round carries every node's previous label next to the new one, so
    detecting convergence is a filter on the round's own output, not another
    join.  Rounds are persisted, and checkpointed every ``checkpoint_every``
    rounds so the lineage a lost executor replays stays short.
    """
    # Every round joins the edges: write them once instead of re-deriving them from the map.
    edges = edges.checkpoint(eager=True)
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint(eager=True)
    previous = None
    rounds = 0
    while True:
        rounds += 1
        mine = labels.select("node", "label", F.lit(True).alias("own"))
        incoming = edges.join(labels, edges["b"] == labels["node"]).select(
            edges["a"].alias("node"), labels["label"], F.lit(False).alias("own")
        )
        spread = mine.unionByName(incoming).groupBy("node").agg(
            F.min("label").alias("label"), F.min(F.when(F.col("own"), F.col("label"))).alias("before")
        )
        hop = spread.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
        jumped = spread.join(hop, spread["label"] == hop["_n"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_l"), F.col("label"))).alias("label"), "before"
        )
        jumped = jumped.checkpoint(eager=True) if rounds % checkpoint_every == 0 else jumped.persist()
        changed = jumped.where(F.col("label") != F.col("before")).limit(1).count()
        if previous is not None:
            previous.unpersist()
        previous = jumped
        labels = jumped.select("node", "label")
        if changed == 0:
            return labels


def merged_person_groups(pers_map: DataFrame) -> DataFrame:
    """``side, pers_no, group_id, group_size`` for every number of the map."""
    nodes, edges = map_graph(pers_map)
    labels = connected_labels(nodes.select("node"), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    out = nodes.join(labels, "node").join(sizes, "label")
    return out.select("side", "pers_no", F.col("label").alias("group_id"), "group_size")


def group_totals(
    legacy_lines: DataFrame, new_lines: DataFrame, groups: DataFrame, catalog: DataFrame, status_rule: str = "sign"
) -> DataFrame:
    """Totals per (group_id, wage_type) of both systems; lines outside every group are left out.

    Each side is summed per (number, wage type) before joining its groups, so
    a hot person is one row per wage type by the time it meets the join.
    """
    def side_sums(lines: DataFrame, side: str, col: str) -> DataFrame:
        sums = (
            lines.select(
                trim_edges("pers_no").alias("pers_no"),
                trim_edges("wage_type").alias("wage_type"),
                amount_value("amount").alias("v"),
            )
            .groupBy("pers_no", "wage_type")
            .agg(F.sum("v").alias("v"))
        )
        members = groups.where(F.col("side") == side).select("pers_no", "group_id")
        joined = sums.join(members, "pers_no")
        other = "ecp_v" if col == "ecc_v" else "ecc_v"
        return joined.select("group_id", "wage_type", F.col("v").alias(col), F.lit(None).cast("decimal(38,2)").alias(other))

    both = side_sums(legacy_lines, LEGACY_SIDE, "ecc_v").unionByName(side_sums(new_lines, NEW_SIDE, "ecp_v"))
    sums = both.groupBy("group_id", "wage_type").agg(
        F.coalesce(F.sum("ecc_v"), F.lit(0)).cast(AMOUNT_TYPE).alias("ecc_amount"),
        F.coalesce(F.sum("ecp_v"), F.lit(0)).cast(AMOUNT_TYPE).alias("ecp_amount"),
        (F.count("ecc_v") > 0).alias("has_ecc"),
        (F.count("ecp_v") > 0).alias("has_ecp"),
    )
    status = status_column(F.col("ecc_amount"), F.col("ecp_amount"), F.col("has_ecc"), F.col("has_ecp"), status_rule)
    categorized = sums.join(category_of(catalog), "wage_type", "left")
    return categorized.select(
        "group_id",
        "wage_type",
        F.coalesce("wage_category", F.lit(UNCATEGORIZED)).alias("wage_category"),
        "ecc_amount",
        "ecp_amount",
        (F.col("ecp_amount") - F.col("ecc_amount")).cast(AMOUNT_TYPE).alias("difference"),
        status.alias("status"),
    )
