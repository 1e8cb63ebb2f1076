"""Orders with their part names: lookups, denormalization and data-quality reports.

Terms: an order's *part names* are the distinct non-null names of the catalog parts its
line items reference, sorted by code point. An order *qualifies* when it exists and at
least one of its line items references an existing part (its names may still be empty
if every such part has a null name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.reports import order_line
from strata.session import checkpointed

ORDER_COLUMNS = ["orderkey", "custkey", "orderstatus", "totalprice", "orderdate",
                 "order_priority", "clerk", "ship_priority", "comment"]


def _keys_filter(df: DataFrame, keys: list[int] | None) -> DataFrame:
    if keys is None:
        return df
    return df.where(F.col("orderkey").isin(list(dict.fromkeys(int(k) for k in keys))))


def part_names_by_order(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """``(orderkey, part_names)`` for every order with a line naming an existing part.

    Lines are joined to the catalog on ``partkey`` (Spark broadcasts the catalog when its
    size estimate allows; otherwise a shuffle join whose hot parts are split at run time),
    then grouped by order. ``collect_set`` is partially aggregated in each task and its
    size is bounded by the parts of one order.
    """
    named = lines.select("orderkey", "partkey").join(
        parts.select("partkey", "name"), "partkey")
    return named.groupBy("orderkey").agg(
        F.array_sort(F.collect_set("name")).alias("part_names"))


def denormalize_orders(orders: DataFrame, lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Every qualifying order: all order columns plus ``part_names``.

    The line items are aggregated to one row per order before the join, so the orders
    table is joined once and never multiplied.
    """
    return orders.join(part_names_by_order(lines, parts), "orderkey").select(
        *ORDER_COLUMNS, "part_names")


def order_parts(orders: DataFrame, lines: DataFrame, parts: DataFrame,
                keys: list[int] | None = None) -> DataFrame:
    """``(orderkey, totalprice, part_names, line)`` for the listed qualifying orders.

    The key list is applied to the orders scan and, through the join condition, to the
    line-items scan as well, so both read only the requested orders' row groups.
    """
    o = _keys_filter(orders.select("orderkey", "totalprice"), keys)
    li = _keys_filter(lines.select("orderkey", "partkey"), keys)
    return (o.join(part_names_by_order(li, parts), "orderkey")
            .select("orderkey", "totalprice", "part_names", order_line().alias("line")))


def lookup_denormalized(denormalized: DataFrame, keys: list[int]) -> DataFrame:
    """``order_parts`` answered from the denormalized table alone: a key filter, no join."""
    return (_keys_filter(denormalized, keys)
            .select("orderkey", "totalprice", "part_names", order_line().alias("line")))


def order_report(order_parts_df: DataFrame) -> DataFrame:
    """``(orderkey, line)`` report lines."""
    return order_parts_df.select("orderkey", order_line().alias("line"))


def distinct_order_parts(orders: DataFrame, lines: DataFrame, parts: DataFrame) -> DataFrame:
    """One row per distinct (order columns, part name) among joined line items.

    Order keys are unique, so the distinct pairs ``(orderkey, name)`` are found first on
    narrow rows and the wide order columns are attached afterwards.
    """
    pairs = (lines.select("orderkey", "partkey")
             .join(parts.select("partkey", F.col("name").alias("part_name")), "partkey")
             .select("orderkey", "part_name").distinct())
    return orders.join(pairs, "orderkey").select(*ORDER_COLUMNS, "part_name")


def orders_without_parts(orders: DataFrame, lines: DataFrame, parts: DataFrame) -> DataFrame:
    """``(orderkey, orderstatus, orderdate)`` of orders that do not qualify."""
    named = lines.select("orderkey", "partkey").join(parts.select("partkey"), "partkey", "left_semi")
    return (orders.select("orderkey", "orderstatus", "orderdate")
            .join(named.select("orderkey"), "orderkey", "left_anti"))


def order_line_orphans(orders: DataFrame, lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Line items whose order or part does not exist, with a flag for each.

    Existence is tested by left joins against the key columns only (keys are unique in
    both tables, so no line is multiplied).
    """
    o = orders.select("orderkey", F.lit(True).alias("_has_order"))
    p = parts.select("partkey", F.lit(True).alias("_has_part"))
    flagged = (lines.select("orderkey", "linenumber", "partkey")
               .join(o, "orderkey", "left").join(p, "partkey", "left")
               .select("orderkey", "linenumber", "partkey",
                       F.col("_has_order").isNull().alias("missing_order"),
                       F.col("_has_part").isNull().alias("missing_part")))
    return flagged.where(F.col("missing_order") | F.col("missing_part"))


def parts_bought_together(lines: DataFrame) -> DataFrame:
    """``(part_a, part_b, orders, lift)`` for every two parts that share an order.

    ``lift`` is how much more often they do than independent choices would have it. Each
    order's distinct parts are stored first, so that Spark can split an order of very many
    parts where they are paired; pairs are summed up in each task before they are shuffled.
    """
    baskets = checkpointed(lines.select("orderkey", "partkey").distinct())
    total = baskets.select("orderkey").distinct().count()
    sold = checkpointed(baskets.groupBy("partkey").agg(F.count(F.lit(1)).alias("n")))
    pairs = (baskets.withColumnRenamed("partkey", "part_a")
             .join(baskets.withColumnRenamed("partkey", "part_b"), "orderkey")
             .where(F.col("part_a") < F.col("part_b"))
             .groupBy("part_a", "part_b").agg(F.count(F.lit(1)).alias("orders")))
    return (pairs.join(sold.select(F.col("partkey").alias("part_a"), F.col("n").alias("a")), "part_a")
            .join(sold.select(F.col("partkey").alias("part_b"), F.col("n").alias("b")), "part_b")
            .select("part_a", "part_b", "orders",
                    (F.col("orders").cast("double") * total / F.col("a") / F.col("b")).alias("lift")))


def _changed(before: DataFrame, today: DataFrame) -> DataFrame:
    """The distinct rows that only one of the two tables has."""
    both = before.withColumn("_side", F.lit(0)).unionByName(today.withColumn("_side", F.lit(1)))
    return (both.groupBy(*before.columns).agg(F.min("_side").alias("_a"), F.max("_side").alias("_b"))
            .where(F.col("_a") == F.col("_b")).drop("_a", "_b"))


def touched_orders(before: tuple[DataFrame, DataFrame, DataFrame],
                   today: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """``orderkey`` of the orders whose part names may differ between two states of
    (orders, lines, parts): orders that came or went, gained or lost a part, or hold a part
    that was added, renamed or removed."""
    orders, lines, parts = (
        _changed(a.select(*columns), b.select(*columns))
        for a, b, columns in zip(before, today, (["orderkey"], ["orderkey", "partkey"], ["partkey", "name"])))
    holding = today[1].join(parts.select("partkey"), "partkey", "left_semi")
    return (orders.union(lines.select("orderkey")).union(holding.select("orderkey"))).distinct()


def refresh_denormalized(stored: DataFrame, touched: DataFrame, orders: DataFrame,
                         lines: DataFrame, parts: DataFrame) -> DataFrame:
    """``denormalize_orders`` of today's tables, taking the part names of all orders but the
    ``touched`` ones (``orderkey``) from the ``stored`` result of an earlier state.

    Order columns are today's. Orders that were deleted or lost their parts are absent.
    """
    kept = stored.select("orderkey", "part_names").join(touched, "orderkey", "left_anti")
    renewed = part_names_by_order(lines.join(touched, "orderkey", "left_semi"), parts)
    return orders.join(kept.unionByName(renewed), "orderkey").select(*ORDER_COLUMNS, "part_names")


def sales_report(headers: DataFrame, lines: DataFrame, parts: DataFrame) -> DataFrame:
    """``(month, brand, orders, quantity, revenue)`` for every month and brand, with subtotals
    (the other column null) and a grand total (both null).

    Repeats of a line item count once; items without an order or a part are left out. Items are
    summed up by order first. An order has its brands in each of its months, so it is counted at
    its first brand for a month and at its first month for a brand, and only sums are shuffled.
    """
    item = ["orderkey", "linenumber", "partkey", "quantity", "extendedprice", "discount"]
    revenue = F.col("extendedprice") * (F.lit(1).cast("decimal(4,2)") - F.col("discount"))
    sold = lines.select(item).distinct() \
        .join(parts.select("partkey", "brand"), "partkey") \
        .join(headers.select("orderkey", F.trunc("orderdate", "month").alias("month")), "orderkey") \
        .groupBy("month", "brand", "orderkey") \
        .agg(F.sum("quantity").alias("quantity"), F.sum(revenue).alias("revenue"))
    first_month, first_brand = (F.col(c).eqNullSafe(F.min(c).over(Window.partitionBy("orderkey")))
                                for c in ("month", "brand"))
    marked = sold.select("month", "brand", "quantity", "revenue",
                         first_month.alias("first_month"), first_brand.alias("first_brand"))
    all_months, all_brands = F.grouping("month") == 1, F.grouping("brand") == 1
    return marked.cube("month", "brand").agg(
        F.when(all_months & all_brands, F.count_if(F.col("first_month") & F.col("first_brand")))
        .when(all_months, F.count_if("first_month")).when(all_brands, F.count_if("first_brand"))
        .otherwise(F.count(F.lit(1))).alias("orders"),
        F.sum("quantity").cast("decimal(38,2)").alias("quantity"),
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
