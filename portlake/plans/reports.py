"""Monthly berthing reports over the stored berthing facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portlake.operators import report
from portlake.plans.facts import fact_root
from portlake.plans.ingest import facts_from_archives, lake_root, landing_files, refresh_run, staging_root
from portlake.session import read_table, run_dir
from portlake.sources.export import export_csv, read_exported
from portlake.sources.lake import read_current


def monthly_berthing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly berthing count, mean waiting and berthed hours and the
    year-over-year count change for Brazil, the Northeast and Ceará, 2021-2023,
    sorted by locality, year and month."""
    return report.monthly_report(read_table(spark, tables_dir, "atracacao_fato"))


def published_berthing_report(spark: SparkSession, source: str) -> DataFrame:
    """The monthly berthing report over the newest facts published for ``source``."""
    return report.monthly_report(read_current(spark, fact_root(spark, source, "atracacao_fato")))


def refreshed_berthing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the facts up to date from the landed archives, then report on them."""
    refresh_run(spark, tables_dir)
    return published_berthing_report(spark, tables_dir)


def archives_to_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From landed archives through the lake and the facts to the monthly report, in one run.

    A call that several archives hold is taken from the newest.  Without a usable archive the
    report is empty.
    """
    _, facts = facts_from_archives(spark, landing_files(spark, tables_dir), lake_root(spark, tables_dir),
                                   run_dir(spark, "archives"), tables_dir, staging_root(spark, tables_dir))
    return report.monthly_report(facts.berthings)


def monthly_berthing_report_by_sguf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly berthing report with states matched on ``SGUF``."""
    return report.monthly_report(read_table(spark, tables_dir, "atracacao_fato"),
                                 state_col="SGUF")


def berthing_report_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly berthing report with every stored ``UF`` value as a scope."""
    return report.monthly_report_by_column(
        read_table(spark, tables_dir, "atracacao_fato"), "UF")


def berthing_report_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly berthing report with every geographic region as a scope."""
    return report.monthly_report_by_column(
        read_table(spark, tables_dir, "atracacao_fato"), "RegiaoGeografica")


def facility_monthly_berthings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly berthing report with every port facility (``CDTUP``) as a scope."""
    return report.monthly_report_by_column(
        read_table(spark, tables_dir, "atracacao_fato"), "CDTUP")


def monthly_berthing_report_from_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly berthing report computed straight from raw berthing rows."""
    raw = read_table(spark, tables_dir, "atracacao")
    return report.monthly_report(report.berthings_from_raw(raw), sort=False)


def report_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the monthly berthing report as one CSV file; return it read back."""
    out = run_dir(spark, "report_csv_export")
    report_df = monthly_berthing_report(spark, tables_dir)
    export_csv(report_df, out)
    return read_exported(spark, out, report_df.schema)
