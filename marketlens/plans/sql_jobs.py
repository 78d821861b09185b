"""SQL over the loaded tables and the published order summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.mart import order_summary_of
from marketlens.plans.quality import loaded_tables
from marketlens.sources.store import sql_source
from marketlens.sources.tables import Marketplace

# Delivered revenue, orders and mean review score per customer state and month,
# read from the order summary the way the dashboard's SQL reads it.
STATE_MONTH_SQL = """
SELECT customer_state,
       CAST(date_trunc('MONTH', order_purchase_timestamp) AS TIMESTAMP_NTZ) AS order_month,
       SUM(order_total_value) AS revenue,
       COUNT(DISTINCT order_id) AS num_orders,
       AVG(review_score) AS avg_review_score
FROM order_summary
WHERE order_status = 'delivered'
GROUP BY customer_state, CAST(date_trunc('MONTH', order_purchase_timestamp) AS TIMESTAMP_NTZ)
"""


def run_sql(spark: SparkSession, base_dir: str, sql_text: str = STATE_MONTH_SQL) -> DataFrame:
    """Run ``sql_text`` with the de-duplicated tables and ``order_summary`` registered as views."""
    m = Marketplace(spark, base_dir)
    views = dict(loaded_tables(m))
    views["order_summary"] = order_summary_of(m)
    return sql_source(spark, sql_text, views)


def sql_source_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_sql(spark, base_dir)
