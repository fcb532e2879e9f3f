"""The batch report, its JSON document and the submission payload.

The report is one row of four ordered lists: top customers, top products,
shipping performance per carrier and return reasons. Each section is built by
its own operator; the four are unioned as tagged structs and folded by one
global aggregate, so no cross join is needed and the result is one row even
when every input is empty. Lists are ordered inside the array by position,
since ``collect_list`` keeps no order of its own. The sections are bounded
(5, 5, one entry per carrier label, one per reason label), so the single row
stays small whatever the data volume.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators import fulfilment, sales
from shoplens.sources.sinks import to_json_text

SECTIONS = {
    "top_5_customers_by_total_spend": ["customer_id", "customer_name", "total_spent"],
    "top_5_products_by_revenue": ["product_id", "product_name", "total_revenue"],
    "shipping_performance_by_carrier": ["total_shipments", "on_time_deliveries",
                                        "delayed_shipments", "carrier", "undelivered_shipments"],
    "return_reason_analysis": ["reason", "total_returns", "total_refund_amount"],
}

# The run-record fields a submission carries, in order.
PERFORMANCE_FIELDS = ["duration_sec", "cpu_avg", "memory_avg", "sample_count", "status"]


def assemble(sections: dict[str, DataFrame]) -> DataFrame:
    """Fold positioned section rows into one row of ordered arrays."""
    entries = {name: sections[name].select(
        F.struct("position", F.struct(*fields).alias("row")).alias(name))
        for name, fields in SECTIONS.items()}
    types = {name: e.schema[name].dataType for name, e in entries.items()}
    parts = [e.select(*[F.col(n) if n == name else F.lit(None).cast(types[n]).alias(n)
                        for n in SECTIONS])
             for name, e in entries.items()]
    tagged = reduce(DataFrame.unionByName, parts)
    return tagged.agg(*[F.transform(F.array_sort(F.collect_list(n)), lambda x: x["row"]).alias(n)
                        for n in SECTIONS])


def business_report(purchases: DataFrame, catalog: DataFrame, shoppers: DataFrame,
                    fulfilments: DataFrame, refunds: DataFrame, on_missing: str = "drop") -> DataFrame:
    """The shop's batch report as one row of four ordered lists.

    Order lines for unknown products or customers are left out, or fail the job
    where ``on_missing`` is ``error``.
    """
    if on_missing not in ("drop", "error"):
        raise ValueError(f"on_missing is 'drop' or 'error', not {on_missing!r}")
    if on_missing == "error":
        purchases = sales.strict_orders(purchases, catalog, shoppers)
    return assemble({
        "top_5_customers_by_total_spend": sales.top_customers(purchases, catalog, shoppers),
        "top_5_products_by_revenue": sales.top_products(purchases, catalog, shoppers),
        "shipping_performance_by_carrier": fulfilment.carrier_performance(fulfilments),
        "return_reason_analysis": fulfilment.return_reasons(refunds),
    })


def report_document(report: DataFrame) -> DataFrame:
    """The report as one JSON object (``json``), keys in section order, nulls kept."""
    return report.select(to_json_text(F.struct(*SECTIONS)).alias("json"))


def submission_payload(report: DataFrame, run_records: DataFrame) -> DataFrame:
    """One payload per successful run: the report's four lists under
    ``business_metrics`` and five run-record fields under
    ``performance_metrics``. A failed run is never submitted.

    The report is a single row of bounded size, broadcast to the run records
    through a constant key.
    """
    one = report.select(F.lit(1).alias("_one"),
                        F.struct(*SECTIONS).alias("business_metrics"))
    runs = run_records.where(F.col("status") == "success").withColumn("_one", F.lit(1))
    return (runs.join(F.broadcast(one), "_one")
            .select("run_id", "business_metrics",
                    F.struct(*PERFORMANCE_FIELDS).alias("performance_metrics")))


def payload_documents(payload: DataFrame) -> DataFrame:
    """(run_id, json) with the payload as the JSON text that would be posted."""
    return payload.select(
        "run_id", to_json_text(F.struct("business_metrics", "performance_metrics")).alias("json"))
