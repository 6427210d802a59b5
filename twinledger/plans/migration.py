"""Jobs that check a migration: what ingest kept, what differs by period, line and delivery, and where the id map errs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.functions.text import clean_text
from twinledger.operators import gaps
from twinledger.operators import keyed_diff as K
from twinledger.operators import mapping as M
from twinledger.operators import migration as checks
from twinledger.plans.ingest import RAW_LABELS, run_manifest
from twinledger.plans.keyed_diff import DEFAULT_JOB_ID, DEFAULT_REPORT_TIMESTAMP, store_differences
from twinledger.plans.reconcile import inputs
from twinledger.sources import exports as X
from twinledger.sources import lookups
from twinledger.sources.ingest import file_headers
from twinledger.sources.tables import EXPORT_FILES, MAPPING_SHEET, PERS_MAP, fresh_output_dir, read_table


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered text file, how many lines were kept, dropped by each rule, or repaired."""
    return X.load_audit(read_table(spark, tables_dir, EXPORT_FILES))


def reconcile_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both systems' totals per new number, wage type and pay period."""
    return checks.reconcile_by_period(*inputs(spark, tables_dir))


def open_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines behind every gap: those that no line of the other system clears."""
    return checks.open_lines(*inputs(spark, tables_dir)[:3])


def recoded_wage_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wage types that the new system books under another code."""
    return checks.recoded_wage_types(*inputs(spark, tables_dir)[:3])


def mapping_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The id map's contradictions, each row with the one that wins."""
    return checks.mapping_conflicts(read_table(spark, tables_dir, PERS_MAP))


def suggest_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates for the legacy persons that the id map misses."""
    return checks.suggest_mappings(*inputs(spark, tables_dir)[:3])


def doubtful_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of the id map that seem to point at the wrong person."""
    return checks.doubtful_mappings(*inputs(spark, tables_dir)[:3])


def gap_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which known faults explain each gap, and which gaps stay unexplained."""
    return gaps.gap_causes(*inputs(spark, tables_dir)[:3])


def missing_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of months in which only one system paid a person."""
    return gaps.missing_months(*inputs(spark, tables_dir)[:3])


def gap_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many totals agree and how much money is open after each delivered file."""
    files = X.first_deliveries(_deliveries(spark, tables_dir))
    lines = X.scan_by_labels(files, RAW_LABELS, extra=["source_system"])
    return gaps.gap_history(files, lines, lookups.clean_id_map(read_table(spark, tables_dir, PERS_MAP)))


def _deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.text_files(read_table(spark, tables_dir, EXPORT_FILES)).where(F.col("source_system").isin("legacy", "new"))


def delivery_changes(spark: SparkSession, tables_dir: str, since: datetime | None = None) -> DataFrame:
    """Gaps that the files received at ``since`` or later resolved or opened; by default the latest delivery."""
    files = _deliveries(spark, tables_dir)
    since = since or files.agg(F.max("received_at")).first()[0]
    lines = X.scan_by_labels(X.first_deliveries(files), RAW_LABELS, extra=["source_system", "received_at"])
    return checks.delivery_changes(lines, lookups.clean_id_map(read_table(spark, tables_dir, PERS_MAP)), since)


MAPPED_KEYS = ["entity_id", "period", "code"]


def mapped_side(files: DataFrame, sheet: DataFrame, side: str, keys: list[str], delimiter: str) -> tuple[DataFrame, dict[str, str]]:
    """One side's rows under their canonical names, trimmed, null as '', and the columns' types by the sheet."""
    rules = M.side_rules(sheet, side)
    targets = {rule.source: rule.target for rule in rules}
    labels = {rule.target: rule.source for rule in rules}
    headers = file_headers(files, delimiter)
    found = headers.agg(*[F.coalesce(F.bool_or(F.array_contains("columns", labels.get(k, ""))), F.lit(False)).alias(k) for k in keys]).first()
    missing = [k for k in keys if k not in labels or not found[k]]
    if missing and not headers.isEmpty():
        raise ValueError(f"key columns {missing} are missing on side {side}")
    rows = X.scan_by_labels(files, targets, delimiter=delimiter)
    return rows.select("file_name", "line_no", *[clean_text(c).alias(c) for c in labels]), {rule.target: rule.dtype for rule in rules}


def mapping_sheet_diff(
    spark: SparkSession,
    tables_dir: str,
    keys: list[str] | None = None,
    delimiter: str = X.TAB,
    job_id: str = DEFAULT_JOB_ID,
    report_timestamp: datetime = DEFAULT_REPORT_TIMESTAMP,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare both systems' raw exports by a mapping sheet that names, renames and types their columns.

    Differences are stored under the job id in the nine-column schema, with a
    manifest of the files, keys and mapping beside them.  Repeated deliveries
    count once.
    """
    keys = list(MAPPED_KEYS if keys is None else keys)
    sheet = read_table(spark, tables_dir, MAPPING_SHEET)
    files = X.first_deliveries(_deliveries(spark, tables_dir))
    a, a_types = mapped_side(files.where("source_system = 'legacy'"), sheet, "A", keys, delimiter)
    b, b_types = mapped_side(files.where("source_system = 'new'"), sheet, "B", keys, delimiter)
    compared = K.default_compared(a, b, keys)
    types = {c: a_types[c] if a_types[c] in ("int64", "float64") else b_types[c] for c in compared}
    place = ["file_name", "line_no"]
    cmp = K.compare(a.select(*place, *keys, *compared), b.select(*place, *keys, *compared), keys, compared)
    out_dir = out_dir or fresh_output_dir(spark, "mapping_sheet_diff")
    rows = K.long_diff(cmp, job_id, report_timestamp, compared, equal=M.equal_as(types))
    stored = store_differences(rows, job_id, f"{out_dir}/differences")
    run_manifest(spark, tables_dir, f"{out_dir}/runs/{job_id}", job_id=job_id, primary_keys=keys, value_columns=compared, delimiter=delimiter)
    return stored
