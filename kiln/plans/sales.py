"""Star-schema sales reports over the order tables (lineitem, orders, customer, nation, region, part).

Totals by time, region and product, a cube of every combination for slice
lookups, and year-over-year change.  Revenue is extended price times one
minus discount, in exact decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import analytics as an
from kiln.operators.customers import yearly_reviews
from kiln.operators.forecast import forecast_and_check
from kiln.runtime import cut_lineage, run_dir
from kiln.sources.tables import read_table


def _lines(spark: SparkSession, data_folder: str) -> DataFrame:
    t = {n: read_table(spark, data_folder, n) for n in ("lineitem", "orders", "customer", "nation", "region")}
    return an.sales_by_order_dims(t["lineitem"], t["orders"], t["customer"], t["nation"], t["region"])


def sales_star_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Revenue, quantity and order lines per order year, customer region and part type."""
    return an.sales_star(_lines(spark, data_folder), read_table(spark, data_folder, "part"))


def sales_cube(spark: SparkSession, data_folder: str) -> DataFrame:
    """Every grouping of (order year, region, part type) with revenue and lines, saved for slice lookups."""
    star = sales_star_report(spark, data_folder)
    cube = an.cube_report(
        star, ["order_year", "region", "part_type"],
        {"revenue": F.sum("revenue").cast("decimal(38,4)"), "lines": F.sum("lines").cast("long")},
    )
    path = f"{run_dir(spark, 'sales_cube')}/cube"
    cube.write.partitionBy("grouping_id").parquet(path)
    return spark.read.parquet(path).select("order_year", "region", "part_type", "grouping_id", "revenue", "lines")


def sales_yearly_change(spark: SparkSession, data_folder: str) -> DataFrame:
    """Revenue per region and order year with the change from the previous year."""
    per_year = _lines(spark, data_folder).groupBy("region", "order_year").agg(
        F.sum("revenue").cast("double").alias("revenue")
    )
    out = an.period_over_period(per_year, "region", F.col("order_year"), "revenue", {"prev_year": 1})
    return out.select("region", "order_year", "revenue", "prev_year_revenue", "change_vs_prev_year")


_SALES_LINES_SQL = """
WITH lines AS (
  SELECT year(o.o_orderdate) AS order_year, r.r_name AS region, l.l_partkey,
         CAST(l.l_extendedprice AS DECIMAL(20,4)) * (1 - CAST(l.l_discount AS DECIMAL(6,4))) AS revenue, l.l_quantity
  FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN customer c ON o.o_custkey = c.c_custkey
  JOIN nation n ON c.c_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
), star AS (
  SELECT order_year, region, p.p_type AS part_type, CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue,
         sum(l_quantity) AS quantity, count(*) AS lines
  FROM lines JOIN part p ON lines.l_partkey = p.p_partkey GROUP BY order_year, region, p.p_type
)
"""

def monthly_revenue(spark: SparkSession, data_folder: str) -> DataFrame:
    """(region, month, value): revenue by the first day of the order's month."""
    sold = _lines(spark, data_folder).where("revenue IS NOT NULL AND o_orderdate IS NOT NULL")
    return sold.groupBy("region", F.trunc("o_orderdate", "month").alias("month")).agg(F.sum("revenue").alias("value"))


def sales_forecast_job(spark: SparkSession, data_folder: str) -> DataFrame:
    """Revenue per region: forecasts of the unfinished month and of the six before it, beside what was sold."""
    return forecast_and_check(cut_lineage(monthly_revenue(spark, data_folder)), "region")


def customer_year_review_job(spark: SparkSession, data_folder: str) -> DataFrame:
    """Each customer's year: orders, spending, habits, and the share of that year's customers who spent less."""
    t = {n: read_table(spark, data_folder, n) for n in ("orders", "lineitem", "part")}
    return yearly_reviews(t["orders"], t["lineitem"], t["part"])


SALES_STAR_REPORT_SQL = _SALES_LINES_SQL + "SELECT * FROM star"

SALES_CUBE_SQL = _SALES_LINES_SQL + """
SELECT order_year, region, part_type, CAST(grouping(order_year, region, part_type) AS INTEGER) AS grouping_id,
       CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue, CAST(sum(lines) AS BIGINT) AS lines
FROM star GROUP BY CUBE (order_year, region, part_type)
"""

SALES_YEARLY_CHANGE_SQL = _SALES_LINES_SQL + """
, per_year AS (SELECT region, order_year, CAST(sum(revenue) AS DOUBLE) AS revenue FROM lines GROUP BY region, order_year)
SELECT a.region, a.order_year, a.revenue, b.revenue AS prev_year_revenue,
       CASE WHEN b.revenue <> 0 THEN a.revenue / b.revenue - 1 END AS change_vs_prev_year
FROM per_year a LEFT JOIN per_year b ON a.region = b.region AND b.order_year = a.order_year - 1
"""

CUSTOMER_YEAR_REVIEW_SQL = """
WITH o AS (
  SELECT o_orderkey, o_custkey AS customer, CAST(year(o_orderdate) AS INTEGER) AS year, CAST(month(o_orderdate) AS INTEGER) AS month, o_totalprice
  FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND o_totalprice IS NOT NULL
), totals AS (
  SELECT customer, year, count(*) AS orders, CAST(round(sum(o_totalprice), 2) AS DOUBLE) AS spent, CAST(max(o_totalprice) AS DOUBLE) AS biggest_order FROM o GROUP BY ALL
), months AS (
  SELECT customer, year, month AS busiest_month FROM (SELECT customer, year, month, count(*) AS n FROM o GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY customer, year ORDER BY n DESC, month) = 1
), types AS (
  SELECT customer, year, p_type AS favourite_type FROM (
    SELECT customer, year, p_type, sum(l_quantity) AS n FROM o JOIN lineitem ON l_orderkey = o_orderkey JOIN part ON p_partkey = l_partkey
    WHERE l_quantity IS NOT NULL AND p_type IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY customer, year ORDER BY n DESC, p_type) = 1
)
SELECT customer, year, orders, spent, biggest_order, busiest_month, favourite_type,
       (rank() OVER (PARTITION BY year ORDER BY spent) - 1) / count(*) OVER (PARTITION BY year) AS spent_more_than
FROM totals JOIN months USING (customer, year) LEFT JOIN types USING (customer, year)
"""
