"""Business reports over the sales star and over the raw extracts.

Star reports count fact rows as built, fan-out included, so they join the unnumbered
fact rows (:func:`sales_lines`) with the dimension attributes they group by; they
skip lookups that never change the row set, and need no row numbering at all.

Raw reports count each exact repeated row once ("distinct" first), and read times
only when they are valid ``yyyy-MM-dd HH:mm:ss`` text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.money import money
from starforge.functions.text import clean_state
from starforge.functions.timestamps import parse_time
from starforge.operators.topk import top_k_per_group
from starforge.plans import duckdb_sql as _q
from starforge.plans.star import read_star_inputs, report_lookups, sales_lines, translate_categories
from starforge.sources.raw import read_raw_tables

SUM_TYPE = "decimal(20,2)"
# Amounts are summed exactly in this type before they are rounded to cents.
EXACT_TYPE = "decimal(38,6)"


def _money_sum(c: str | Column) -> Column:
    """Sum of cents-rounded amounts as decimal(20,2); null when every value is null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(money(c)).cast(SUM_TYPE)


def _exact_sum_cents(c: Column) -> Column:
    """Exact decimal sum of double amounts, rounded half up to cents once at the end."""
    return F.round(F.sum(c.cast(EXACT_TYPE)), 2).cast(SUM_TYPE)


# ---------------------------------------------------------------- star reports

def _star_lines(raw, lookups, keep=()):
    """Unnumbered fact rows carrying the lookup attributes a report groups by."""
    return sales_lines(raw, report_lookups(raw), lookups=lookups, keep=keep)


_COUNTED = ("customer", "product", "payment")


def sales_by_state(raw: dict[str, DataFrame]) -> DataFrame:
    lines = _star_lines(raw, _COUNTED, ("cliente_estado",))
    return (lines.groupBy(F.col("cliente_estado").alias("estado"))
            .agg(_money_sum("total_venta").alias("total_sales"),
                 F.count(F.lit(1)).alias("sale_rows")))


def sales_by_category(raw: dict[str, DataFrame]) -> DataFrame:
    lines = _star_lines(raw, _COUNTED, ("categoria",))
    return (lines.groupBy("categoria")
            .agg(_money_sum("total_venta").alias("total_sales"),
                 _money_sum("costo_envio").alias("total_freight"),
                 F.count(F.lit(1)).alias("sale_rows")))


def sales_by_payment_type(raw: dict[str, DataFrame]) -> DataFrame:
    lines = _star_lines(raw, _COUNTED, ("tipo_pago",))
    return (lines.groupBy("tipo_pago")
            .agg(_money_sum("total_venta").alias("total_sales"),
                 F.count(F.lit(1)).alias("sale_rows")))


def installment_profile(raw: dict[str, DataFrame]) -> DataFrame:
    payments = (report_lookups(raw)["dim_pago"].groupBy("cuotas")
                .agg(F.count(F.lit(1)).alias("payments")))
    lines = _star_lines(raw, _COUNTED, ("cuotas",)).where(F.col("id_pago").isNotNull())
    sales = (lines.groupBy("cuotas")
             .agg(F.count(F.lit(1)).alias("sale_rows"), _money_sum("total_venta").alias("total_sales")))
    joined = payments.join(sales, payments["cuotas"].eqNullSafe(sales["cuotas"]), "left")
    return joined.select(payments["cuotas"], "payments",
                         F.coalesce(F.col("sale_rows"), F.lit(0)).alias("sale_rows"), "total_sales")


def top_categories(raw: dict[str, DataFrame], k: int = 10) -> DataFrame:
    lines = _star_lines(raw, _COUNTED, ("categoria",)).where(F.col("id_producto").isNotNull())
    totals = lines.groupBy("categoria").agg(_money_sum("total_venta").alias("total_sales"))
    ranked = top_k_per_group(totals.withColumn("_all", F.lit(0)), ["_all"],
                             [F.desc_nulls_last("total_sales"), F.asc_nulls_last("categoria")], k,
                             tiebreak=["categoria"])
    return ranked.select("rank", "categoria", "total_sales")


def top_cities(raw: dict[str, DataFrame], k: int = 10) -> DataFrame:
    lines = (_star_lines(raw, _COUNTED + ("location",), ("ubicacion_ciudad", "ubicacion_estado"))
             .where(F.col("id_ubicacion").isNotNull() & F.col("ubicacion_ciudad").isNotNull()))
    totals = (lines.groupBy(F.col("ubicacion_ciudad").alias("ciudad"), F.col("ubicacion_estado").alias("estado"))
              .agg(_money_sum("total_venta").alias("total_sales")))
    ranked = top_k_per_group(totals.withColumn("_all", F.lit(0)), ["_all"],
                             [F.desc_nulls_last("total_sales"), F.asc_nulls_last("estado"),
                              F.asc_nulls_last("ciudad")], k, tiebreak=["ciudad", "estado"])
    return ranked.select("rank", "ciudad", "estado", "total_sales")


def freight_share_by_state(raw: dict[str, DataFrame]) -> DataFrame:
    lines = _star_lines(raw, _COUNTED, ("cliente_estado",))
    both = F.col("total_venta").isNotNull() & F.col("costo_envio").isNotNull()
    sums = (lines.groupBy(F.col("cliente_estado").alias("estado"))
            .agg(_money_sum(F.when(both, F.col("total_venta"))).alias("total_sales"),
                 _money_sum(F.when(both, F.col("costo_envio"))).alias("total_freight")))
    share = F.when(F.col("total_sales") != 0,
                   F.col("total_freight").cast("double") / F.col("total_sales").cast("double"))
    return sums.select("estado", "total_sales", "total_freight", share.alias("freight_share"))


# ---------------------------------------------------------------- raw reports

def _orders(raw) -> DataFrame:
    """Order rows with the parsed purchase time.

    Reports built on it count distinct order ids or deduplicate the few columns they
    keep, so exact repeated order rows count once without shuffling whole rows.
    """
    return raw["shop_orders"].withColumn("_purchase", parse_time("order_purchase_timestamp"))


def _people(raw) -> DataFrame:
    """Distinct (customer_id, customer_unique_id) links."""
    return raw["customers"].select("customer_id", "customer_unique_id").distinct()


def _person_orders(raw, valid_only: bool = False) -> DataFrame:
    orders = _orders(raw)
    if valid_only:
        orders = orders.where(F.col("_purchase").isNotNull())
    return orders.select("order_id", "customer_id", "_purchase").join(_people(raw), "customer_id")


def repeat_customers(raw) -> DataFrame:
    return (_person_orders(raw).groupBy("customer_unique_id")
            .agg(F.count_distinct("order_id").alias("orders"))
            .where(F.col("orders") >= 2))


def customer_value(raw) -> DataFrame:
    """Per person: orders, items, money spent, first and last purchase.

    Orders are matched to people once. Items are summed up per order before they are joined, so
    an order with very many items is one row there.
    """
    links = (_person_orders(raw).groupBy("customer_unique_id", "order_id")
             .agg(F.min("_purchase").alias("_first"), F.max("_purchase").alias("_last")))
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    amount = F.when(both, F.col("price") + F.col("freight_value"))
    per_order = (raw["order_items"].distinct().groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("_items"), F.sum(amount.cast(EXACT_TYPE)).alias("_spend")))
    # Customers without a person's id share one row, which counts their orders but no items.
    named = F.col("customer_unique_id").isNotNull()
    return (links.join(per_order, "order_id", "left").groupBy("customer_unique_id")
            .agg(F.count("order_id").alias("orders"),
                 F.coalesce(F.sum(F.when(named, F.col("_items"))), F.lit(0)).alias("items"),
                 F.coalesce(_exact_sum_cents(F.when(named, F.col("_spend"))), F.lit(0).cast(SUM_TYPE)).alias("spend"),
                 F.min("_first").alias("first_purchase"),
                 F.max("_last").alias("last_purchase")))


def average_ticket_by_quarter(raw) -> DataFrame:
    orders = (_orders(raw).where(F.col("_purchase").isNotNull())
              .select("order_id", "_purchase").distinct())
    items = raw["order_items"].distinct()
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    per_order = (items.groupBy("order_id")
                 .agg(F.sum(F.when(both, F.col("price") + F.col("freight_value"))).alias("_rev")))
    joined = orders.join(per_order, "order_id")
    grouped = (joined.groupBy(F.year("_purchase").alias("year"), F.quarter("_purchase").alias("quarter"))
               .agg(F.count_distinct("order_id").alias("orders"), F.sum("_rev").alias("revenue")))
    return grouped.select("year", "quarter", "orders", "revenue",
                          (F.col("revenue") / F.col("orders")).alias("avg_ticket"))


def _days_between(start: str, end: str) -> Column:
    return F.timestamp_diff("SECOND", F.col(start), F.col(end)) / F.lit(86400.0)


def delivery_lead_time_by_state(raw) -> DataFrame:
    orders = (_orders(raw).withColumn("_delivered", parse_time("order_delivered_customer_date"))
              .where((F.col("order_status") == "delivered") & F.col("_purchase").isNotNull()
                     & F.col("_delivered").isNotNull() & (F.col("_delivered") >= F.col("_purchase")))
              .select("order_id", "customer_id", "_purchase", "_delivered").distinct())
    states = raw["customers"].select("customer_id", clean_state("customer_state").alias("state")).distinct()
    per_state = (orders.join(states, "customer_id", "left")
                 .select("order_id", "state", _days_between("_purchase", "_delivered").alias("_days"))
                 .distinct())
    return per_state.groupBy("state").agg(
        F.count_distinct("order_id").alias("delivered_orders"),
        F.avg("_days").alias("avg_days"), F.max("_days").alias("max_days"))


def late_delivery_rate(raw) -> DataFrame:
    orders = (_orders(raw)
              .withColumn("_delivered", parse_time("order_delivered_customer_date"))
              .withColumn("_estimated", parse_time("order_estimated_delivery_date"))
              .where((F.col("order_status") == "delivered") & F.col("_delivered").isNotNull()
                     & F.col("_estimated").isNotNull())
              .select("order_id", "_delivered", "_estimated").distinct())
    late = F.to_date("_delivered") > F.to_date("_estimated")
    grouped = (orders.groupBy(F.year("_estimated").alias("year"), F.month("_estimated").alias("month"))
               .agg(F.count_distinct("order_id").alias("delivered_orders"),
                    F.count_distinct(F.when(late, F.col("order_id"))).alias("late_orders")))
    return grouped.select("year", "month", "delivered_orders", "late_orders",
                          (F.col("late_orders") / F.col("delivered_orders")).alias("late_share"))


def daily_orders(raw) -> DataFrame:
    orders = (_orders(raw).where(F.col("_purchase").isNotNull())
              .select("order_id", "customer_id", F.to_date("_purchase").alias("order_date")))
    with_people = orders.join(_people(raw), "customer_id", "left")
    return with_people.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_unique_id").alias("buyers"))


def seller_revenue(raw) -> DataFrame:
    items = raw["order_items"].distinct()
    per_seller = items.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        _exact_sum_cents(F.col("price")).alias("revenue"),
        _exact_sum_cents(F.col("freight_value")).alias("freight"))
    st = clean_state("seller_state")
    states = raw["sellers"].groupBy("seller_id").agg(
        F.when((F.min(st) == F.max(st)) & (F.count_if(st.isNull()) == 0), F.min(st)).alias("seller_state"))
    return per_seller.join(states, "seller_id", "left").select(
        "seller_id", "seller_state", "orders", "items", "revenue", "freight")


def seller_to_customer_flows(raw) -> DataFrame:
    items = raw["order_items"].select("order_id", "order_item_id", "seller_id", "price").distinct()
    seller_states = raw["sellers"].select("seller_id", clean_state("seller_state").alias("seller_state")).distinct()
    order_customers = raw["shop_orders"].select("order_id", "customer_id").distinct()
    customer_states = raw["customers"].select(
        "customer_id", clean_state("customer_state").alias("customer_state")).distinct()
    order_states = (order_customers.join(customer_states, "customer_id", "left")
                    .select("order_id", "customer_state"))
    flows = (items.join(seller_states, "seller_id", "left")
             .join(order_states, "order_id", "left"))
    return flows.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"))


def _product_categories(raw) -> DataFrame:
    products = raw["products"].select("product_id", "product_category_name").distinct()
    return translate_categories(products, raw["product_category_name_translation"]).select(
        "product_id", F.col("category_english").alias("categoria")).distinct()


def review_score_by_category(raw) -> DataFrame:
    reviews = raw["order_reviews"].distinct()
    review_cols = reviews.columns
    order_products = raw["order_items"].select("order_id", "product_id").distinct()
    order_cats = (order_products.join(_product_categories(raw), "product_id")
                  .select("order_id", "categoria").distinct())
    linked = reviews.join(order_cats, "order_id").select(*review_cols, "categoria")
    return linked.groupBy("categoria").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score"))


def review_response_time(raw) -> DataFrame:
    reviews = (raw["order_reviews"].distinct()
               .withColumn("_created", parse_time("review_creation_date"))
               .withColumn("_answered", parse_time("review_answer_timestamp")))
    answered = F.col("_created").isNotNull() & F.col("_answered").isNotNull()
    hours = F.timestamp_diff("SECOND", F.col("_created"), F.col("_answered")) / F.lit(3600.0)
    return reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(answered).alias("answered"),
        F.avg(F.when(answered, hours)).alias("avg_answer_hours"))


def review_score_by_lateness(raw) -> DataFrame:
    """Reviews and their mean score, for orders delivered after the promised day and for others."""
    delivered, promised = parse_time("order_delivered_customer_date"), parse_time("order_estimated_delivery_date")
    orders = (raw["shop_orders"].where((F.col("order_status") == "delivered") & delivered.isNotNull() & promised.isNotNull())
              .select("order_id", F.when(F.to_date(delivered) > F.to_date(promised), "late").otherwise("on_time").alias("delivery"))
              .distinct())
    return (raw["order_reviews"].distinct().join(orders, "order_id")
            .groupBy("delivery").agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score")))


def order_status_summary(raw) -> DataFrame:
    orders = raw["shop_orders"].select("order_id", "order_status").distinct()
    with_items = raw["order_items"].select("order_id").distinct().withColumn("_items", F.lit(True))
    with_pay = (raw["order_payments"].where(F.col("payment_sequential") == 1)
                .select("order_id").distinct().withColumn("_pay", F.lit(True)))
    flagged = orders.join(with_items, "order_id", "left").join(with_pay, "order_id", "left")
    return flagged.groupBy("order_status").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.when(F.col("_items"), F.col("order_id"))).alias("with_items"),
        F.count_distinct(F.when(F.col("_pay"), F.col("order_id"))).alias("with_main_payment"))


def payment_reconciliation(raw, tolerance: float = 0.01) -> DataFrame:
    orders = raw["shop_orders"].select("order_id").distinct()
    paid = (raw["order_payments"].distinct().groupBy("order_id")
            .agg(F.sum(F.col("payment_value").cast("decimal(38,6)")).alias("paid")))
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    billed = (raw["order_items"].distinct().groupBy("order_id")
              .agg(F.sum(F.when(both, F.col("price").cast("decimal(38,6)")
                                + F.col("freight_value").cast("decimal(38,6)"))).alias("billed")))
    joined = orders.join(paid, "order_id", "left").join(billed, "order_id", "left")
    diff = F.col("paid") - F.col("billed")
    off = F.col("paid").isNull() | F.col("billed").isNull() | (F.abs(diff) > F.lit(tolerance))
    return joined.where(off).select(
        "order_id", F.col("paid").cast("double").alias("paid"),
        F.col("billed").cast("double").alias("billed"), diff.cast("double").alias("difference"))


def cohort_retention(raw) -> DataFrame:
    months = (_person_orders(raw, valid_only=True)
              .select("customer_unique_id", F.trunc(F.col("_purchase").cast("date"), "month").alias("_month"))
              .distinct())
    cohorts = months.groupBy("customer_unique_id").agg(F.min("_month").alias("cohort_month"))
    offset = F.months_between(F.col("_month"), F.col("cohort_month")).cast("int")
    return (months.join(cohorts, "customer_unique_id")
            .groupBy("cohort_month", offset.alias("month_offset"))
            .agg(F.count_distinct("customer_unique_id").alias("people")))


def category_translation_gaps(raw) -> DataFrame:
    products = raw["products"].select("product_id", "product_category_name")
    names = raw["product_category_name_translation"].select("product_category_name").distinct()
    return (products.join(names, "product_category_name", "left_anti")
            .groupBy("product_category_name").agg(F.count_distinct("product_id").alias("products")))


def seller_review_scores(raw) -> DataFrame:
    reviews = raw["order_reviews"].distinct()
    review_cols = reviews.columns
    order_sellers = raw["order_items"].select("order_id", "seller_id").distinct()
    linked = reviews.join(order_sellers, "order_id").select(*review_cols, "seller_id")
    return linked.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score"),
        F.count_if(F.col("review_score").isin(1, 2)).alias("low_scores"))


def basket_size_distribution(raw) -> DataFrame:
    orders = raw["shop_orders"].select("order_id").distinct()
    per_order = (raw["order_items"].distinct().groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("_items"), F.count_distinct("product_id").alias("_products")))
    joined = orders.join(per_order, "order_id", "left").select(
        F.coalesce(F.col("_items"), F.lit(0)).cast("long").alias("items"),
        F.coalesce(F.col("_products"), F.lit(0)).alias("_products"))
    return joined.groupBy("items").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("_products").alias("distinct_products_avg"))


def top_products_by_quarter(raw, k: int = 5) -> DataFrame:
    orders = (_orders(raw).where(F.col("_purchase").isNotNull())
              .select("order_id", F.year("_purchase").alias("year"),
                      F.quarter("_purchase").alias("quarter")).distinct())
    items = raw["order_items"].distinct()
    counts = (items.join(orders, "order_id").groupBy("year", "quarter", "product_id")
              .agg(F.count(F.lit(1)).alias("items")))
    ranked = top_k_per_group(counts, ["year", "quarter"],
                             [F.desc("items"), F.asc("product_id")], k, tiebreak=["product_id"])
    return ranked.select("year", "quarter", "rank", "product_id", "items")


def approx_price_quantiles(raw, accuracy: int = 10_000) -> DataFrame:
    items = raw["order_items"].where(F.col("price").isNotNull()).select("product_id", "price")
    priced = items.join(_product_categories(raw), "product_id")
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (priced.groupBy("categoria").agg(F.count(F.lit(1)).alias("item_rows"), q.alias("_q"))
            .select("categoria", "item_rows", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


# ---------------------------------------------------------------- jobs on a raw folder

def _star_raw(spark, folder):
    return read_star_inputs(spark, folder)


def _raw(spark, folder, *names):
    return read_raw_tables(spark, folder, names)


def sales_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_state(_star_raw(spark, folder))


def sales_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_category(_star_raw(spark, folder))


def sales_by_payment_type_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_payment_type(_star_raw(spark, folder))


def installment_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return installment_profile(_star_raw(spark, folder))


def top_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_categories(_star_raw(spark, folder))


def top_cities_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_cities(_star_raw(spark, folder))


def freight_share_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return freight_share_by_state(_star_raw(spark, folder))


def repeat_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_customers(_raw(spark, folder, "shop_orders", "customers"))


def customer_value_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_value(_raw(spark, folder, "shop_orders", "customers", "order_items"))


def average_ticket_by_quarter_job(spark: SparkSession, folder: str) -> DataFrame:
    return average_ticket_by_quarter(_raw(spark, folder, "shop_orders", "order_items"))


def delivery_lead_time_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_lead_time_by_state(_raw(spark, folder, "shop_orders", "customers"))


def late_delivery_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_delivery_rate(_raw(spark, folder, "shop_orders"))


def daily_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_orders(_raw(spark, folder, "shop_orders", "customers"))


def seller_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return seller_revenue(_raw(spark, folder, "order_items", "sellers"))


def seller_to_customer_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    return seller_to_customer_flows(_raw(spark, folder, "order_items", "sellers", "shop_orders", "customers"))


def review_score_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return review_score_by_category(_raw(spark, folder, "order_reviews", "order_items", "products",
                                         "product_category_name_translation"))


def review_response_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return review_response_time(_raw(spark, folder, "order_reviews"))


def review_score_by_lateness_job(spark: SparkSession, folder: str) -> DataFrame:
    return review_score_by_lateness(_raw(spark, folder, "order_reviews", "shop_orders"))


def order_status_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_status_summary(_raw(spark, folder, "shop_orders", "order_items", "order_payments"))


def payment_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return payment_reconciliation(_raw(spark, folder, "shop_orders", "order_items", "order_payments"))


def cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_retention(_raw(spark, folder, "shop_orders", "customers"))


def category_translation_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_translation_gaps(_raw(spark, folder, "products", "product_category_name_translation"))


def seller_review_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return seller_review_scores(_raw(spark, folder, "order_reviews", "order_items"))


def basket_size_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return basket_size_distribution(_raw(spark, folder, "shop_orders", "order_items"))


def top_products_by_quarter_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_products_by_quarter(_raw(spark, folder, "shop_orders", "order_items"))


def approx_price_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_price_quantiles(_raw(spark, folder, "order_items", "products",
                                       "product_category_name_translation"))


# ---------------------------------------------------------------- DuckDB restatements


_CATEGORY = ("CASE WHEN pr_id IS NULL THEN NULL ELSE coalesce((SELECT t.product_category_name_english "
             "FROM product_category_name_translation t WHERE t.product_category_name = pr_cat), "
             "'uncategorized') END")

SALES_BY_STATE_SQL = f"""WITH {_q.sales_lines()}
SELECT {_q.state('c1_state')} AS estado, CAST(sum({_q.money('total')}) AS DECIMAL(20,2)) AS total_sales,
       count(*) AS sale_rows
FROM lines GROUP BY 1"""

SALES_BY_CATEGORY_SQL = f"""WITH {_q.sales_lines()}
SELECT {_CATEGORY} AS categoria, CAST(sum({_q.money('total')}) AS DECIMAL(20,2)) AS total_sales,
       CAST(sum({_q.money('freight')}) AS DECIMAL(20,2)) AS total_freight, count(*) AS sale_rows
FROM lines GROUP BY 1"""

SALES_BY_PAYMENT_TYPE_SQL = f"""WITH {_q.sales_lines()}
SELECT payment_type AS tipo_pago, CAST(sum({_q.money('total')}) AS DECIMAL(20,2)) AS total_sales,
       count(*) AS sale_rows
FROM lines GROUP BY 1"""

INSTALLMENT_PROFILE_SQL = f"""WITH {_q.sales_lines()},
pays AS (SELECT payment_installments AS cuotas, count(*) AS payments FROM main_pay GROUP BY 1),
sales AS (SELECT payment_installments AS cuotas, count(*) AS sale_rows,
                 CAST(sum({_q.money('total')}) AS DECIMAL(20,2)) AS total_sales
          FROM lines WHERE pay_id IS NOT NULL GROUP BY 1)
SELECT CAST(p.cuotas AS INTEGER) AS cuotas, p.payments, coalesce(s.sale_rows, 0) AS sale_rows, s.total_sales
FROM pays p LEFT JOIN sales s ON p.cuotas IS NOT DISTINCT FROM s.cuotas"""

TOP_CATEGORIES_SQL = f"""WITH {_q.sales_lines()},
totals AS (SELECT {_CATEGORY} AS categoria, CAST(sum({_q.money('total')}) AS DECIMAL(20,2)) AS total_sales
           FROM lines WHERE pr_id IS NOT NULL GROUP BY 1),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, categoria ASC NULLS LAST) AS INTEGER) AS rank,
                  categoria, total_sales FROM totals)
SELECT * FROM ranked WHERE rank <= 10"""

FREIGHT_SHARE_BY_STATE_SQL = f"""WITH {_q.sales_lines()},
sums AS (SELECT {_q.state('c1_state')} AS estado,
                CAST(sum(CASE WHEN total IS NOT NULL AND freight IS NOT NULL THEN {_q.money('total')} END) AS DECIMAL(20,2)) AS total_sales,
                CAST(sum(CASE WHEN total IS NOT NULL AND freight IS NOT NULL THEN {_q.money('freight')} END) AS DECIMAL(20,2)) AS total_freight
         FROM lines GROUP BY 1)
SELECT estado, total_sales, total_freight,
       CASE WHEN total_sales <> 0 THEN CAST(total_freight AS DOUBLE) / CAST(total_sales AS DOUBLE) END AS freight_share
FROM sums"""

_PEOPLE = """o AS (SELECT DISTINCT * FROM shop_orders),
c AS (SELECT DISTINCT customer_id, customer_unique_id FROM customers)"""

REPEAT_CUSTOMERS_SQL = f"""WITH {_PEOPLE}
SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS orders
FROM o JOIN c USING (customer_id) GROUP BY 1 HAVING count(DISTINCT o.order_id) >= 2"""

CUSTOMER_VALUE_SQL = f"""WITH {_PEOPLE},
po AS (SELECT c.customer_unique_id, o.order_id, {_q.time('o.order_purchase_timestamp')} AS t
       FROM o JOIN c USING (customer_id)),
pp AS (SELECT customer_unique_id, count(DISTINCT order_id) AS orders, min(t) AS first_purchase,
              max(t) AS last_purchase FROM po GROUP BY 1),
links AS (SELECT DISTINCT customer_unique_id, order_id FROM po),
it AS (SELECT DISTINCT * FROM order_items),
sp AS (SELECT l.customer_unique_id, count(*) AS items,
              round(sum(CASE WHEN price IS NOT NULL AND freight_value IS NOT NULL
                             THEN {_q.exact('price')} + {_q.exact('freight_value')} END), 2) AS spend
       FROM links l JOIN it USING (order_id) GROUP BY 1)
SELECT pp.customer_unique_id, pp.orders, coalesce(sp.items, 0) AS items,
       CAST(coalesce(sp.spend, 0) AS DECIMAL(20,2)) AS spend, first_purchase, last_purchase
FROM pp LEFT JOIN sp USING (customer_unique_id)"""

AVERAGE_TICKET_BY_QUARTER_SQL = f"""WITH
o AS (SELECT DISTINCT order_id, {_q.time('order_purchase_timestamp')} AS t FROM shop_orders),
it AS (SELECT DISTINCT * FROM order_items),
per_order AS (SELECT order_id, sum(CASE WHEN price IS NOT NULL AND freight_value IS NOT NULL
                                        THEN price + freight_value END) AS rev FROM it GROUP BY 1),
j AS (SELECT o.order_id, o.t, p.rev FROM o JOIN per_order p USING (order_id) WHERE o.t IS NOT NULL)
SELECT CAST(year(t) AS INTEGER) AS year, CAST(quarter(t) AS INTEGER) AS quarter,
       count(DISTINCT order_id) AS orders, sum(rev) AS revenue, sum(rev) / count(DISTINCT order_id) AS avg_ticket
FROM j GROUP BY 1, 2"""

DELIVERY_LEAD_TIME_BY_STATE_SQL = f"""WITH
o AS (SELECT DISTINCT order_id, customer_id, {_q.time('order_purchase_timestamp')} AS p,
             {_q.time('order_delivered_customer_date')} AS d, order_status FROM shop_orders),
ok AS (SELECT * FROM o WHERE order_status = 'delivered' AND p IS NOT NULL AND d IS NOT NULL AND d >= p),
st AS (SELECT DISTINCT customer_id, {_q.state('customer_state')} AS state FROM customers),
per AS (SELECT DISTINCT ok.order_id, st.state, epoch(ok.d - ok.p) / 86400.0 AS days
        FROM ok LEFT JOIN st USING (customer_id))
SELECT state, count(DISTINCT order_id) AS delivered_orders, avg(days) AS avg_days, max(days) AS max_days
FROM per GROUP BY 1"""

LATE_DELIVERY_RATE_SQL = f"""WITH
o AS (SELECT DISTINCT order_id, order_status, {_q.time('order_delivered_customer_date')} AS d,
             {_q.time('order_estimated_delivery_date')} AS e FROM shop_orders),
ok AS (SELECT * FROM o WHERE order_status = 'delivered' AND d IS NOT NULL AND e IS NOT NULL)
SELECT CAST(year(e) AS INTEGER) AS year, CAST(month(e) AS INTEGER) AS month,
       count(DISTINCT order_id) AS delivered_orders,
       count(DISTINCT CASE WHEN CAST(d AS DATE) > CAST(e AS DATE) THEN order_id END) AS late_orders,
       count(DISTINCT CASE WHEN CAST(d AS DATE) > CAST(e AS DATE) THEN order_id END) / count(DISTINCT order_id) AS late_share
FROM ok GROUP BY 1, 2"""

DAILY_ORDERS_SQL = f"""WITH {_PEOPLE},
d AS (SELECT order_id, customer_id, CAST({_q.time('order_purchase_timestamp')} AS DATE) AS order_date FROM o)
SELECT d.order_date, count(DISTINCT d.order_id) AS orders, count(DISTINCT c.customer_unique_id) AS buyers
FROM d LEFT JOIN c USING (customer_id) WHERE d.order_date IS NOT NULL GROUP BY 1"""

SELLER_REVENUE_SQL = f"""WITH
it AS (SELECT DISTINCT * FROM order_items),
per AS (SELECT seller_id, count(DISTINCT order_id) AS orders, count(*) AS items,
               CAST(round(sum({_q.exact('price')}), 2) AS DECIMAL(20,2)) AS revenue,
               CAST(round(sum({_q.exact('freight_value')}), 2) AS DECIMAL(20,2)) AS freight
        FROM it GROUP BY 1),
st AS (SELECT seller_id, CASE WHEN min({_q.state('seller_state')}) = max({_q.state('seller_state')})
                                AND count(*) FILTER (WHERE {_q.state('seller_state')} IS NULL) = 0
                              THEN min({_q.state('seller_state')}) END AS seller_state
       FROM sellers GROUP BY 1)
SELECT per.seller_id, st.seller_state, orders, items, revenue, freight FROM per LEFT JOIN st USING (seller_id)"""

SELLER_TO_CUSTOMER_FLOWS_SQL = f"""WITH
it AS (SELECT DISTINCT * FROM order_items),
ss AS (SELECT DISTINCT seller_id, {_q.state('seller_state')} AS seller_state FROM sellers),
oc AS (SELECT DISTINCT order_id, customer_id FROM shop_orders),
cs AS (SELECT DISTINCT customer_id, {_q.state('customer_state')} AS customer_state FROM customers),
os AS (SELECT DISTINCT oc.order_id, cs.customer_state FROM oc LEFT JOIN cs USING (customer_id)),
f AS (SELECT DISTINCT it.*, ss.seller_state, os.customer_state
      FROM it LEFT JOIN ss USING (seller_id) LEFT JOIN os USING (order_id))
SELECT seller_state, customer_state, count(*) AS items, sum(price) AS revenue FROM f GROUP BY 1, 2"""

_PRODUCT_CATEGORY = """pc AS (SELECT DISTINCT p.product_id,
        coalesce(t.product_category_name_english, 'uncategorized') AS categoria
      FROM (SELECT DISTINCT product_id, product_category_name FROM products) p
      LEFT JOIN product_category_name_translation t ON t.product_category_name = p.product_category_name)"""

REVIEW_SCORE_BY_CATEGORY_SQL = f"""WITH {_PRODUCT_CATEGORY},
r AS (SELECT DISTINCT * FROM order_reviews),
oc AS (SELECT DISTINCT i.order_id, pc.categoria FROM (SELECT DISTINCT order_id, product_id FROM order_items) i
       JOIN pc USING (product_id)),
l AS (SELECT DISTINCT r.*, oc.categoria FROM r JOIN oc USING (order_id))
SELECT categoria, count(*) AS reviews, avg(review_score) AS avg_score FROM l GROUP BY 1"""

REVIEW_RESPONSE_TIME_SQL = f"""WITH
r AS (SELECT DISTINCT * FROM order_reviews),
t AS (SELECT review_score, {_q.time('review_creation_date')} AS c, {_q.time('review_answer_timestamp')} AS a FROM r)
SELECT review_score, count(*) AS reviews,
       count(*) FILTER (WHERE c IS NOT NULL AND a IS NOT NULL) AS answered,
       avg(CASE WHEN c IS NOT NULL AND a IS NOT NULL THEN epoch(a - c) / 3600.0 END) AS avg_answer_hours
FROM t GROUP BY 1"""

ORDER_STATUS_SUMMARY_SQL = """WITH
o AS (SELECT DISTINCT order_id, order_status FROM shop_orders),
i AS (SELECT DISTINCT order_id FROM order_items),
p AS (SELECT DISTINCT order_id FROM order_payments WHERE payment_sequential = 1)
SELECT order_status, count(DISTINCT o.order_id) AS orders,
       count(DISTINCT CASE WHEN i.order_id IS NOT NULL THEN o.order_id END) AS with_items,
       count(DISTINCT CASE WHEN p.order_id IS NOT NULL THEN o.order_id END) AS with_main_payment
FROM o LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id) GROUP BY 1"""

PAYMENT_RECONCILIATION_SQL = f"""WITH
o AS (SELECT DISTINCT order_id FROM shop_orders),
pd AS (SELECT order_id, sum({_q.exact('payment_value')}) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
bl AS (SELECT order_id, sum(CASE WHEN price IS NOT NULL AND freight_value IS NOT NULL
                                 THEN {_q.exact('price')} + {_q.exact('freight_value')} END) AS billed
       FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
j AS (SELECT o.order_id, pd.paid, bl.billed FROM o LEFT JOIN pd USING (order_id) LEFT JOIN bl USING (order_id))
SELECT order_id, CAST(paid AS DOUBLE) AS paid, CAST(billed AS DOUBLE) AS billed,
       CAST(paid - billed AS DOUBLE) AS difference
FROM j WHERE paid IS NULL OR billed IS NULL OR abs(paid - billed) > 0.01"""

COHORT_RETENTION_SQL = f"""WITH {_PEOPLE},
m AS (SELECT DISTINCT c.customer_unique_id,
             date_trunc('month', CAST({_q.time('o.order_purchase_timestamp')} AS DATE)) AS month
      FROM o JOIN c USING (customer_id) WHERE {_q.time('o.order_purchase_timestamp')} IS NOT NULL),
co AS (SELECT customer_unique_id, min(month) AS cohort_month FROM m GROUP BY 1)
SELECT CAST(co.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', co.cohort_month, m.month) AS INTEGER) AS month_offset,
       count(DISTINCT m.customer_unique_id) AS people
FROM m JOIN co USING (customer_unique_id) GROUP BY 1, 2"""

CATEGORY_TRANSLATION_GAPS_SQL = """SELECT p.product_category_name, count(DISTINCT p.product_id) AS products
FROM products p
WHERE NOT EXISTS (SELECT 1 FROM product_category_name_translation t
                  WHERE t.product_category_name = p.product_category_name)
GROUP BY 1"""

SELLER_REVIEW_SCORES_SQL = """WITH
r AS (SELECT DISTINCT * FROM order_reviews),
os AS (SELECT DISTINCT order_id, seller_id FROM order_items),
l AS (SELECT r.*, os.seller_id FROM r JOIN os USING (order_id))
SELECT seller_id, count(*) AS reviews, avg(review_score) AS avg_score,
       count(*) FILTER (WHERE review_score IN (1, 2)) AS low_scores
FROM l GROUP BY 1"""

BASKET_SIZE_DISTRIBUTION_SQL = """WITH
o AS (SELECT DISTINCT order_id FROM shop_orders),
per AS (SELECT order_id, count(*) AS n, count(DISTINCT product_id) AS np
        FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
j AS (SELECT coalesce(per.n, 0) AS items, coalesce(per.np, 0) AS np FROM o LEFT JOIN per USING (order_id))
SELECT items, count(*) AS orders, avg(np) AS distinct_products_avg FROM j GROUP BY 1"""

TOP_PRODUCTS_BY_QUARTER_SQL = f"""WITH
o AS (SELECT DISTINCT order_id, CAST(year({_q.time('order_purchase_timestamp')}) AS INTEGER) AS year,
             CAST(quarter({_q.time('order_purchase_timestamp')}) AS INTEGER) AS quarter
      FROM shop_orders WHERE {_q.time('order_purchase_timestamp')} IS NOT NULL),
c AS (SELECT o.year, o.quarter, i.product_id, count(*) AS items
      FROM (SELECT DISTINCT * FROM order_items) i JOIN o USING (order_id) GROUP BY 1, 2, 3),
r AS (SELECT year, quarter, CAST(row_number() OVER (PARTITION BY year, quarter ORDER BY items DESC, product_id) AS INTEGER) AS rank,
             product_id, items FROM c)
SELECT * FROM r WHERE rank <= 5"""
