"""What the centre can book from the sales that reached it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.sources import read_table

#: Journal names of the tables whose rows share the id of their sale.
SALE_TABLES = ("APP.RECEIPTS", "APP.TICKETS", "APP.TICKETLINES")


def daily_takings(spark: SparkSession, folder: str) -> DataFrame:
    """Takings per store and day from sales whose every change was applied at the centre, and
    from those that have changes still on their way or none in the journal."""
    entries = read_table(spark, folder, "outbox").select("source_id", "table_name", "key1_val", F.coalesce(F.col("status") > 0, F.lit(False)).alias("applied"))
    payments = read_table(spark, folder, "payments").select("source_id", F.col("id").alias("key1_val"), F.col("receipt").alias("sale"), "total")
    own = entries.filter(F.col("table_name").isin(*SALE_TABLES)).select("source_id", F.col("key1_val").alias("sale"), "applied")
    paid = entries.filter("table_name = 'APP.PAYMENTS'").join(payments, ["source_id", "key1_val"]).select("source_id", "sale", "applied")
    sale = ["source_id", "sale"]
    arrived = own.unionByName(paid).groupBy(*sale).agg(F.bool_and("applied").alias("arrived"))
    totals = payments.groupBy(*sale).agg(F.sum("total").alias("total"))
    receipts = read_table(spark, folder, "receipts").select("source_id", F.col("id").alias("sale"), F.to_date("datenew").alias("day"))
    sales = receipts.join(arrived, sale, "left").join(totals, sale, "left").fillna({"arrived": False, "total": 0.0})
    here = F.col("arrived")
    return sales.groupBy("source_id", "day").agg(
        F.count_if(here).alias("sales"), F.sum(F.when(here, F.col("total")).otherwise(0.0)).alias("takings"),
        F.count_if(~here).alias("open_sales"), F.sum(F.when(~here, F.col("total")).otherwise(0.0)).alias("open_takings"),
    )


# Sales and takings per store and day, arrived at the centre or not.
DAILY_TAKINGS_SQL = """
WITH e AS (SELECT source_id, key1_val AS sale, status FROM outbox WHERE table_name IN ('APP.RECEIPTS', 'APP.TICKETS', 'APP.TICKETLINES')
  UNION ALL SELECT o.source_id, p.receipt, o.status FROM outbox o JOIN payments p ON p.source_id = o.source_id AND p.id = o.key1_val
  WHERE o.table_name = 'APP.PAYMENTS'),
s AS (SELECT source_id, id, CAST(datenew AS DATE) AS day,
  (SELECT count(*) > 0 AND count(*) = count(*) FILTER (WHERE e.status > 0) FROM e WHERE e.source_id = r.source_id AND e.sale = r.id) AS arrived,
  (SELECT coalesce(sum(total), 0) FROM payments p WHERE p.source_id = r.source_id AND p.receipt = r.id) AS total FROM receipts r)
SELECT source_id, day, count(*) FILTER (WHERE arrived) AS sales, coalesce(sum(total) FILTER (WHERE arrived), 0) AS takings,
  count(*) FILTER (WHERE NOT arrived) AS open_sales, coalesce(sum(total) FILTER (WHERE NOT arrived), 0) AS open_takings
FROM s GROUP BY ALL
"""
