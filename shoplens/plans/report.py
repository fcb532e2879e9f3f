"""The batch report jobs: the report, its JSON document, submission payloads,
order intake with curated and quarantine outputs, and the run log.

Jobs that write take their output folder as an argument. The ``(spark, folder)``
forms write a new run below the lasting folder of the job and its input.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplens import schemas
from shoplens.operators import report, sales, telemetry
from shoplens.operators.backfill import daily_reports
from shoplens.session import output_folder, work_folder
from shoplens.sources import sinks
from shoplens.sources.entities import ARRAY, EntitySource, read_entity
from shoplens.sources.versions import new_run, newest_run
from shoplens.sources.tables import Feeds, table_path

REPORT_SCHEMA = ("top_5_customers_by_total_spend array<struct<customer_id:string,"
                 "customer_name:string,total_spent:double>>, "
                 "top_5_products_by_revenue array<struct<product_id:string,"
                 "product_name:string,total_revenue:double>>, "
                 "shipping_performance_by_carrier array<struct<total_shipments:bigint,"
                 "on_time_deliveries:bigint,delayed_shipments:bigint,carrier:string,"
                 "undelivered_shipments:bigint>>, "
                 "return_reason_analysis array<struct<reason:string,total_returns:bigint,"
                 "total_refund_amount:double>>")


def parquet_sources(folder: str) -> dict[str, EntitySource]:
    return {name: EntitySource(table_path(folder, name)) for name in schemas.ENTITIES}


def json_sources(folder: str, own_schemas: dict[str, T.StructType] | None = None) -> dict[str, EntitySource]:
    """Every entity as JSON array files in a folder of its name, with the caller's schema where it has one."""
    return {name: EntitySource(posixpath.join(folder, name), ARRAY, (own_schemas or {}).get(name))
            for name in schemas.ENTITIES}


def run_business_report(spark: SparkSession, sources: dict[str, EntitySource],
                        out_dir: str, on_missing: str = "drop") -> DataFrame:
    """Read the five entities, write the left-out order lines to
    ``out_dir/quarantine`` and the report to ``out_dir/report`` as one JSON
    document, both replacing earlier output, and return the report as read
    back from the document. A rerun gives the same document. With ``on_missing``
    'error', an order line for an unknown product or customer stops the job."""
    e = {name: read_entity(spark, name, src) for name, src in sources.items()}
    orphans = sales.orphan_lines(e["purchases"], e["product_catalog"], e["shoppers"])
    sinks.replace_parquet(orphans, posixpath.join(out_dir, "quarantine"))
    rep = report.business_report(e["purchases"], e["product_catalog"], e["shoppers"],
                                 e["fulfilments"], e["refunds"], on_missing)
    doc_dir = posixpath.join(out_dir, "report")
    sinks.write_document(report.report_document(rep), doc_dir)
    return spark.read.schema(REPORT_SCHEMA).json(doc_dir)


def business_report(spark: SparkSession, folder: str) -> DataFrame:
    """The batch report over the Parquet feeds in ``folder``."""
    return run_business_report(spark, parquet_sources(folder), new_run(output_folder(spark, "business_report", folder)))


def stored_report(spark: SparkSession, folder: str) -> DataFrame:
    """The newest report on ``folder``, whichever application wrote it."""
    run = newest_run(spark, output_folder(spark, "business_report", folder), "report")
    return spark.read.schema(REPORT_SCHEMA).json(posixpath.join(run, "report"))


def stored_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The order lines that the newest report on ``folder`` left out, each with what was ``missing``."""
    run = newest_run(spark, output_folder(spark, "business_report", folder), "report")
    return spark.read.schema(T.StructType([*schemas.PURCHASES, T.StructField("missing", T.StringType())])).parquet(posixpath.join(run, "quarantine"))


def business_report_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the report and reads its quarantine back."""
    business_report(spark, folder)
    return stored_quarantine(spark, folder)


def daily_report_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """A strict report for every order date; a faulty date stops alone."""
    f = Feeds(spark, folder)
    return daily_reports(f.purchases, f.product_catalog, f.shoppers, f.fulfilments, f.refunds)


def report_json(spark: SparkSession, folder: str) -> DataFrame:
    """The report's JSON document, written as one text file and read back."""
    run = new_run(output_folder(spark, "report_json", folder))
    run_business_report(spark, parquet_sources(folder), run)
    return sinks.read_documents(spark, posixpath.join(run, "report"))


def submission_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Per successful logged run: run_id, the report's four lists
    (business_metrics) and five fields of its run record (performance_metrics)."""
    f = Feeds(spark, folder)
    rep = report.business_report(f.purchases, f.product_catalog, f.shoppers,
                                 f.fulfilments, f.refunds)
    records = telemetry.run_records(f.job_runs, telemetry.resource_summary(f.resource_samples))
    return report.submission_payload(rep, records)


def payload_json(spark: SparkSession, folder: str) -> DataFrame:
    """Per successful logged run, the submission payload as JSON text."""
    return report.payload_documents(submission_payload(spark, folder))


def append_run_records(spark: SparkSession, job_runs: DataFrame, samples: DataFrame,
                       log_dir: str) -> None:
    """Append the run records of ``job_runs`` to the JSON Lines log."""
    records = telemetry.run_records(job_runs, telemetry.resource_summary(samples))
    sinks.append_run_log(records, log_dir)


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the work folder, for one run of ``job``."""
    return work_folder(spark, job, uuid.uuid4().hex)
