"""Queries that run the checker over the orders, order lines and events of a sales warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gapwatch.jobs import checker, warehouse_alert
from gapwatch.operators.reconciliation import Link
from gapwatch.operators.results import TABLE_LISTS
from gapwatch.operators.warehouse_checks import TableSpec
from gapwatch.plans.defaults import ENVELOPE
from gapwatch.sources.datasets import WATCH_LIST
from gapwatch.workspace import create_scratch_dir

SALES_TABLES = (
    TableSpec(
        "orders",
        date_column="o_orderdate",
        key=["o_orderkey"],
        required=["o_custkey", "o_orderstatus", "o_totalprice"],
        rules={
            "price not positive": "o_totalprice > 0",
            "unknown order status": "o_orderstatus IN ('F', 'O', 'P')",
        },
    ),
    TableSpec(
        "lineitem",
        date_column="l_shipdate",
        key=["l_orderkey", "l_linenumber"],
        required=["l_linenumber", "l_partkey", "l_quantity", "l_extendedprice"],
        rules={
            "quantity not positive": "l_quantity > 0",
            "price not positive": "l_extendedprice > 0",
            "discount out of range": "l_discount BETWEEN 0 AND 1",
            "unknown return flag": "l_returnflag IN ('A', 'N', 'R')",
        },
        references={"l_orderkey": "orders.o_orderkey"},
    ),
    TableSpec(
        "events",
        date_column="ts",
        key=["event_id"],
        required=["user_id", "event_type"],
        rules={"negative value": "value >= 0"},
    ),
)

SALES_LINKS = (
    Link("orders", "o_orderdate", "o_custkey", "customer", "c_custkey"),
    Link("orders", "o_orderdate", "o_orderkey", "lineitem", "l_orderkey"),
    Link("lineitem", "l_shipdate", "l_orderkey", "orders", "o_orderkey"),
    Link("lineitem", "l_shipdate", "l_partkey", "part", "p_partkey"),
    Link("lineitem", "l_shipdate", "l_suppkey", "supplier", "s_suppkey"),
)


def _build_amount_rules(*columns: str) -> dict[str, str]:
    return {
        f"unsound {name}": f"{name} > 0 AND {name} < double('infinity')"
        for name in columns
    }


ALERTED_TABLES = (
    TableSpec(
        "orders",
        "o_orderdate",
        ["o_orderkey"],
        ["*"],
        _build_amount_rules("o_totalprice"),
    ),
    TableSpec(
        "lineitem",
        date_column="l_shipdate",
        key=["l_orderkey", "l_linenumber"],
        required=["*"],
        rules=_build_amount_rules("l_quantity", "l_extendedprice"),
    ),
)
# No orders are expected at weekends.
ALERTED_SCHEDULES = {"orders": "* * * * 0,1"}


def data_presence_check_job(
    spark: SparkSession, data_dir: str, *, tables: Sequence[TableSpec] = SALES_TABLES
) -> DataFrame:
    """Check whether each table has rows for each day."""
    output_dir = create_scratch_dir(spark, "presence")
    return checker.check_presence(spark, data_dir, tables, output_dir).drop("note")


def data_content_check_job(
    spark: SparkSession, data_dir: str, *, tables: Sequence[TableSpec] = SALES_TABLES
) -> DataFrame:
    """Validate rows per table and non-empty day, summarizing any violations in a note."""
    return checker.check_content(
        spark, data_dir, tables, create_scratch_dir(spark, "content")
    )


def data_volume_check_job(
    spark: SparkSession, data_dir: str, *, tables: Sequence[TableSpec] = SALES_TABLES
) -> DataFrame:
    """Check row counts per table and non-empty day, warning on unusually low or high volume."""
    return checker.check_volume(
        spark, data_dir, tables, create_scratch_dir(spark, "volume")
    )


def data_reconciliation_check_job(
    spark: SparkSession, data_dir: str, *, links: Sequence[Link] = SALES_LINKS
) -> DataFrame:
    """Count unmatched rows for each foreign key and non-empty day."""
    return checker.check_links(
        spark, data_dir, links, create_scratch_dir(spark, "links")
    ).drop("note")


def warehouse_check_alert_job(
    spark: SparkSession, data_dir: str, *, tables: Sequence[TableSpec] = ALERTED_TABLES
) -> DataFrame:
    """Return each day's raised and suppressed missing- or invalid-data alerts and email subject."""
    entries = [(spec.name, ALERTED_SCHEDULES.get(spec.name)) for spec in tables]
    watch_list = spark.createDataFrame(entries, WATCH_LIST.schema)
    output_dir = create_scratch_dir(spark, "warehouse-alert")
    results = warehouse_alert.run_warehouse_alert(
        spark, data_dir, tables, watch_list, output_dir, ENVELOPE
    )
    return results.select(
        "check_day", "status", *TABLE_LISTS, "excused_tables", "subject"
    )
