"""Properties that must hold whatever the data: self-comparison, symmetry, conservation, plans."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from twinledger.functions.amounts import amount_value
from twinledger.operators import totals as T
from twinledger.plans import extraction, reconcile
from twinledger.sources import lookups
from twinledger.sources.tables import read_table


def test_status_counts_add_up_and_totals_are_conserved(spark, odd_dir):
    summary = reconcile.reconcile_summary(spark, odd_dir).first()
    assert summary.matched_count + summary.ecc_only_count + summary.ecp_only_count == summary.total_rows
    assert summary.total_difference == summary.total_ecp_amount - summary.total_ecc_amount
    new_total = read_table(spark, odd_dir, "new_lines").select(F.sum(amount_value("amount"))).first()[0]
    assert summary.total_ecp_amount == new_total
    legacy = read_table(spark, odd_dir, "legacy_lines")
    id_map = lookups.clean_id_map(read_table(spark, odd_dir, "pers_map"))
    mapped_total = T.map_ids(legacy, id_map).select(F.sum(amount_value("amount"))).first()[0]
    assert summary.total_ecc_amount == mapped_total


def test_repartitioning_changes_nothing(spark, odd_dir):
    legacy = read_table(spark, odd_dir, "legacy_lines")
    new = read_table(spark, odd_dir, "new_lines")
    id_map = lookups.clean_id_map(read_table(spark, odd_dir, "pers_map"))
    catalog = lookups.clean_code_catalog(read_table(spark, odd_dir, "wage_types"))
    base = T.reconcile_totals(legacy, new, id_map, catalog)
    shuffled = T.reconcile_totals(legacy.repartition(7, "amount"), new.repartition(3), id_map.repartition(5), catalog)
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    reconcile.compute_totals,
    extraction.stack_systems,
])
def test_plans_stay_in_the_jvm_and_partitioned(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "SinglePartition"):
        assert banned not in plan, banned


def test_projection_reaches_the_scan(spark, tiny):
    plan = _plan(reconcile.compute_totals(spark, tiny))
    assert "ReadSchema: struct<pers_no:string,wage_type:string,amount:string>" in plan


def test_stored_status_filter_prunes_partitions(spark, tiny, tmp_path):
    reconcile.reconcile_totals(spark, tiny, out_dir=str(tmp_path), run_id="r")
    stored = reconcile.read_stored_totals(spark, str(tmp_path / "r")).where(F.col("status") == "Matched")
    assert "PartitionFilters: [isnotnull(status" in _plan(stored)


def test_approximate_profile_is_within_its_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    from twinledger.plans import explore

    approx = {r.wage_type: r for r in explore.approx_amount_profile(spark, tables).collect()}
    new = read_table(spark, tables, "new_lines")
    from twinledger.functions.text import trim_edges

    valued = new.select(
        trim_edges("wage_type").alias("w"), trim_edges("pers_no").alias("p"), amount_value("amount").alias("v")
    )
    exact = valued.groupBy("w").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("p").alias("persons"), F.sort_array(F.collect_list("v")).alias("vs")
    ).collect()
    for row in exact:
        a = approx[row.w]
        assert a.n_lines == row.n
        assert abs(a.approx_persons - row.persons) <= max(1, 0.05 * row.persons)
        assert (a.min, a.max) == (row.vs[0], row.vs[-1])
        for q, got in ((0.25, a.q25), (0.5, a.q50), (0.75, a.q75)):
            target = q * row.n
            lo = sum(1 for v in row.vs if v < got)
            hi = sum(1 for v in row.vs if v <= got)
            slack = 0.01 * row.n + 1
            assert lo - slack <= target <= hi + slack, (row.w, q)
