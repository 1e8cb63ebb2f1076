"""Order jobs over ``order_headers``, ``order_lines`` and ``part_catalog``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import orders as ops
from strata.session import checkpointed, read_table, scratch_path
from strata.sources.tables import read_keyed_table, write_keyed_table

# Order keys looked up by the lookup jobs unless the caller lists others: a spread of
# small and large keys plus one that no order has.
LOOKUP_KEYS = [1, 2, 3, 5, 8, 13, 100, 1000, 10000, 123456789]

PARTS_CTE = """
WITH named AS (
  SELECT l.orderkey, p.name FROM order_lines l JOIN part_catalog p ON l.partkey = p.partkey
), names AS (
  SELECT orderkey, list_sort(list_distinct(list(name))) AS part_names FROM named
  GROUP BY orderkey
), denorm AS (
  SELECT o.*, n.part_names FROM order_headers o JOIN names n USING (orderkey)
)
"""


def _line_sql(src: str) -> str:
    return (f"SELECT orderkey, totalprice, part_names, 'Order #' || orderkey || ' $' || "
            f"CAST(totalprice AS VARCHAR) || ': ' || array_to_string(part_names, ', ') AS line "
            f"FROM {src}")


SALES_REPORT_SQL = """
WITH items AS (
  SELECT DISTINCT orderkey, linenumber, partkey, quantity, extendedprice, discount FROM order_lines
)
SELECT CAST(date_trunc('month', o.orderdate) AS DATE) AS month, p.brand, count(DISTINCT i.orderkey) AS orders,
       CAST(sum(i.quantity) AS DECIMAL(38,2)) AS quantity,
       CAST(sum(i.extendedprice * (1 - i.discount)) AS DECIMAL(38,4)) AS revenue
FROM items i JOIN order_headers o USING (orderkey) JOIN part_catalog p USING (partkey)
GROUP BY CUBE (date_trunc('month', o.orderdate), p.brand)
"""

DENORMALIZE_ORDERS_SQL = PARTS_CTE + (
    "SELECT orderkey, custkey, orderstatus, totalprice, orderdate, order_priority, clerk, "
    "ship_priority, comment, part_names FROM denorm")

ORDER_PARTS_LOOKUP_SQL = PARTS_CTE + _line_sql("denorm") + (
    f" WHERE orderkey IN ({', '.join(str(k) for k in LOOKUP_KEYS)})")

ORDER_PARTS_LOOKUP_DENORM_SQL = ORDER_PARTS_LOOKUP_SQL

ORDER_REPORT_LINES_SQL = PARTS_CTE + (
    "SELECT orderkey, line FROM (" + _line_sql("denorm") + ")")

DISTINCT_ORDER_PARTS_SQL = """
SELECT DISTINCT o.orderkey, o.custkey, o.orderstatus, o.totalprice, o.orderdate,
       o.order_priority, o.clerk, o.ship_priority, o.comment, p.name AS part_name
FROM order_lines l JOIN order_headers o ON l.orderkey = o.orderkey
JOIN part_catalog p ON l.partkey = p.partkey
"""

ORDERS_WITHOUT_PARTS_SQL = """
SELECT orderkey, orderstatus, orderdate FROM order_headers o
WHERE NOT EXISTS (SELECT 1 FROM order_lines l JOIN part_catalog p ON l.partkey = p.partkey
                  WHERE l.orderkey = o.orderkey)
"""

ORDER_LINE_ORPHANS_SQL = """
SELECT l.orderkey, l.linenumber, l.partkey,
       o.orderkey IS NULL AS missing_order, p.partkey IS NULL AS missing_part
FROM order_lines l LEFT JOIN order_headers o ON l.orderkey = o.orderkey
LEFT JOIN part_catalog p ON l.partkey = p.partkey
WHERE o.orderkey IS NULL OR p.partkey IS NULL
"""

PARTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT orderkey, partkey FROM order_lines),
sold AS (SELECT partkey, count(*) AS n FROM baskets GROUP BY partkey),
pairs AS (
  SELECT a.partkey AS part_a, b.partkey AS part_b, count(*) AS orders
  FROM baskets a JOIN baskets b ON a.orderkey = b.orderkey AND a.partkey < b.partkey
  GROUP BY ALL
)
SELECT part_a, part_b, orders,
       orders * (SELECT count(DISTINCT orderkey) FROM baskets) / (a.n * b.n) AS lift
FROM pairs JOIN sold a ON a.partkey = part_a JOIN sold b ON b.partkey = part_b
"""


def tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(orders, line items, parts) of ``data_dir``."""
    return (read_table(spark, data_dir, "order_headers"),
            read_table(spark, data_dir, "order_lines"),
            read_table(spark, data_dir, "part_catalog"))


def store_denormalized(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the denormalized orders to ``path``, keyed and sorted by ``orderkey``.

    The write replaces the table; rows are one per order, so a rewrite replaces every
    row with the same key.
    """
    write_keyed_table(ops.denormalize_orders(*tables(spark, data_dir)), path, ["orderkey"])


def denormalize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalized table in the shared folder and return a scan of it."""
    path = scratch_path(spark, "orders-denormalized")
    store_denormalized(spark, data_dir, path)
    return read_keyed_table(spark, path)


def order_parts_lookup(spark: SparkSession, data_dir: str,
                       keys: list[int] | None = None) -> DataFrame:
    return ops.order_parts(*tables(spark, data_dir), keys=LOOKUP_KEYS if keys is None else keys)


def order_parts_lookup_denorm(spark: SparkSession, data_dir: str,
                              keys: list[int] | None = None) -> DataFrame:
    """Build the denormalized table, then answer the lookup from it alone."""
    path = scratch_path(spark, "orders-denormalized")
    store_denormalized(spark, data_dir, path)
    return ops.lookup_denormalized(read_keyed_table(spark, path),
                                   LOOKUP_KEYS if keys is None else keys)


def order_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.order_report(ops.order_parts(*tables(spark, data_dir)))


def distinct_order_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_order_parts(*tables(spark, data_dir))


def orders_without_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.orders_without_parts(*tables(spark, data_dir))


def order_line_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.order_line_orphans(*tables(spark, data_dir))


def parts_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of parts that share orders, with how much more often than by chance."""
    return ops.parts_bought_together(read_table(spark, data_dir, "order_lines"))


def refresh_stored_orders(spark: SparkSession, stored: str | None, out: str | None,
                          before: tuple[DataFrame, DataFrame, DataFrame],
                          today: tuple[DataFrame, DataFrame, DataFrame],
                          format: str = "parquet", **options: str) -> DataFrame:
    """Bring the denormalized table at ``stored``, made from the tables ``before``, up to date
    with ``today``'s; the result is written to ``out``, a new place, and scanned again."""
    touched = checkpointed(ops.touched_orders(before, today))
    fresh = ops.refresh_denormalized(read_keyed_table(spark, stored, format, **options), touched, *today)
    write_keyed_table(fresh, out, ["orderkey"], format=format, **options)
    return read_keyed_table(spark, out, format, **options)


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by month and brand with subtotals and the grand total."""
    return ops.sales_report(*(read_table(spark, data_dir, t) for t in ("order_headers", "order_lines", "part_catalog")))
