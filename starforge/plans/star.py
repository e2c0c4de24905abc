"""The sales star: five dimensions and one fact, built from the raw extracts.

Builders take raw DataFrames carrying ``_pos`` (file position) and return *keyed*
tables: the output columns plus the lookup key each dimension is joined on, and, for
amounts, the unrounded double. :func:`publish` turns them into the warehouse shapes:
lookup keys dropped, amounts and weights as decimal(10,2), ids as bigint.

Ids follow row order: a dimension built from one source row per id uses the file
position directly; the others number their rows with :func:`number_rows`, which is
deterministic and never gathers a table into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.money import money
from starforge.functions.text import clean_city, clean_state
from starforge.functions.timestamps import EXPORT_FORMAT, parse_time, parse_time_strict, to_export_format
from starforge.operators.first_seen import first_non_null
from starforge.operators.ids import number_rows
from starforge.operators.impute import median_fill
from starforge.plans import duckdb_sql as _q
from starforge.sources.raw import POSITION, read_table

# Fill values for product categories with no source or English name.
NO_SOURCE_CATEGORY = "sin_categoria"
NO_ENGLISH_CATEGORY = "uncategorized"
# Country of every location.
COUNTRY = "Brasil"

# Warehouse table names, in load order (dimensions before the fact).
STAR_TABLES = ("dim_cliente", "dim_ubicacion", "dim_producto", "dim_pago", "dim_tiempo", "fact_sales")

# Primary key of each star table.
PRIMARY_KEYS = {
    "dim_cliente": "id_cliente",
    "dim_ubicacion": "id_ubicacion",
    "dim_producto": "id_producto",
    "dim_pago": "id_pago",
    "dim_tiempo": "id_tiempo",
    "fact_sales": "id_venta",
}

# Fact foreign key -> referenced dimension.
FOREIGN_KEYS = {
    "id_cliente": "dim_cliente",
    "id_producto": "dim_producto",
    "id_tiempo": "dim_tiempo",
    "id_ubicacion": "dim_ubicacion",
    "id_pago": "dim_pago",
}

# Warehouse schema of each star table: (column, Spark type), in column order.
STAR_SCHEMAS = {
    "dim_cliente": [("id_cliente", "bigint"), ("nombre", "string"), ("ciudad", "string"),
                    ("estado", "string")],
    "dim_ubicacion": [("id_ubicacion", "bigint"), ("ciudad", "string"), ("estado", "string"),
                      ("pais", "string")],
    "dim_producto": [("id_producto", "bigint"), ("categoria", "string"), ("peso", "decimal(10,2)")],
    "dim_pago": [("id_pago", "bigint"), ("tipo_pago", "string"), ("cuotas", "int")],
    "dim_tiempo": [("id_tiempo", "bigint"), ("fecha", "timestamp_ntz"), ("año", "int"),
                   ("mes", "int"), ("dia", "int"), ("trimestre", "int")],
    "fact_sales": [("id_venta", "bigint"), ("total_venta", "decimal(10,2)"),
                   ("cantidad_productos", "int"), ("costo_envio", "decimal(10,2)"),
                   ("tiempo_entrega", "timestamp_ntz"), ("id_cliente", "bigint"),
                   ("id_producto", "bigint"), ("id_tiempo", "bigint"), ("id_ubicacion", "bigint"),
                   ("id_pago", "bigint")],
}

# Declared text lengths of the warehouse columns.
TEXT_LENGTHS = {
    ("dim_cliente", "nombre"): 100,
    ("dim_cliente", "ciudad"): 50,
    ("dim_cliente", "estado"): 50,
    ("dim_ubicacion", "ciudad"): 50,
    ("dim_ubicacion", "estado"): 50,
    ("dim_ubicacion", "pais"): 50,
    ("dim_producto", "categoria"): 100,
    ("dim_pago", "tipo_pago"): 30,
}


ORDER_TIMES = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
               "order_delivered_customer_date", "order_estimated_delivery_date")


# ---------------------------------------------------------------- raw inputs

def with_export_times(orders: DataFrame, time_format: str) -> DataFrame:
    """Orders whose times are written in ``time_format``, in the export's usual one.

    A purchase time in any other format fails the job; other times become null.
    """
    def rewritten(name: str) -> Column:
        text, given = to_export_format(name, time_format), F.col(name)
        if name != "order_purchase_timestamp":
            return text
        wrong = F.raise_error(F.concat(F.lit(f"malformed purchase time, not {time_format}: '"), given, F.lit("'")))
        return F.when(given.isNull() | text.isNotNull(), text).otherwise(wrong)

    return orders.withColumns({name: rewritten(name) for name in ORDER_TIMES if name in orders.columns})


def read_star_inputs(spark, folder: str, fmt: str = "parquet", files: dict[str, str] | None = None,
                     time_format: str = EXPORT_FORMAT) -> dict[str, DataFrame]:
    """The seven raw tables the star needs, with file positions, pruned to used columns.

    ``fmt`` is 'parquet' (``<table>.parquet``) or 'csv' (``<table>.csv``); ``files`` gives
    other file names, ``time_format`` how the order times are written.
    """
    cols = {
        "customers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
                      "customer_city", "customer_state"],
        "geolocation": ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                        "geolocation_city", "geolocation_state"],
        "shop_orders": ["order_id", "customer_id", "order_purchase_timestamp",
                        "order_approved_at", "order_delivered_customer_date"],
        "order_items": ["order_id", "product_id", "price", "freight_value"],
        "order_payments": ["order_id", "payment_sequential", "payment_type", "payment_installments"],
        "products": ["product_id", "product_category_name", "product_weight_g",
                     "product_length_cm", "product_height_cm", "product_width_cm"],
        "product_category_name_translation": ["product_category_name",
                                              "product_category_name_english"],
    }
    if fmt == "csv":
        from starforge.sources.csv import read_raw_csv_table as read
    else:
        read = read_table
    raw = {name: read(spark, folder, name, position=True, columns=c, files=files) for name, c in cols.items()}
    if time_format != EXPORT_FORMAT:
        raw["shop_orders"] = with_export_times(raw["shop_orders"], time_format)
    return raw


# ---------------------------------------------------------------- dimensions

def dim_customer(customers: DataFrame) -> DataFrame:
    """One row per customers row; id = file position; lookup key customer_id."""
    return customers.select(
        F.col(POSITION).alias("id_cliente"),
        F.col("customer_unique_id").alias("nombre"),
        clean_city("customer_city").alias("ciudad"),
        clean_state("customer_state").alias("estado"),
        "customer_id",
    )


def zip_summary(geolocation: DataFrame) -> DataFrame:
    """Per non-null zip prefix: mean coordinates and first non-null raw city and state.

    One partial aggregation: the busiest prefix is combined map-side before the shuffle.
    """
    return (geolocation.where(F.col("geolocation_zip_code_prefix").isNotNull())
            .groupBy("geolocation_zip_code_prefix")
            .agg(F.avg("geolocation_lat").alias("lat"),
                 F.avg("geolocation_lng").alias("lng"),
                 first_non_null("geolocation_city", POSITION).alias("first_city"),
                 first_non_null("geolocation_state", POSITION).alias("first_state")))


def dim_location(geolocation: DataFrame) -> DataFrame:
    """One row per non-null zip prefix, ids in ascending prefix order; key the prefix."""
    return number_locations(zip_summary(geolocation))


def number_locations(zips: DataFrame) -> DataFrame:
    """The location dimension of the zip prefixes that :func:`zip_summary` found."""
    numbered = number_rows(zips, ["geolocation_zip_code_prefix"], "id_ubicacion")
    return numbered.select(
        "id_ubicacion",
        clean_city("first_city").alias("ciudad"),
        clean_state("first_state").alias("estado"),
        F.lit(COUNTRY).alias("pais"),
        "geolocation_zip_code_prefix",
    )


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with ``category_source`` and ``category_english`` filled.

    The translation is looked up with the raw category before any filling, so a
    translation row keyed by the placeholder never matches. The translation table is a
    fixed, small code list; Spark broadcasts it on its file size.
    """
    names = translation.select(
        F.col("product_category_name").alias("_tr_name"),
        F.col("product_category_name_english").alias("_tr_english"))
    joined = products.join(names, products["product_category_name"] == names["_tr_name"], "left")
    return (joined
            .withColumn("category_source",
                        F.coalesce(F.col("product_category_name"), F.lit(NO_SOURCE_CATEGORY)))
            .withColumn("category_english",
                        F.coalesce(F.col("_tr_english"), F.lit(NO_ENGLISH_CATEGORY)))
            .drop("_tr_name", "_tr_english"))


SIZE_COLUMNS = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


def dim_product(products: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per products row; English category; missing weight = exact median."""
    filled = median_fill(products, ["product_weight_g"])
    return translate_categories(products, translation).select(
        F.col(POSITION).alias("id_producto"),
        F.col("category_english").alias("categoria"),
        filled["product_weight_g"].alias("peso"),
        "product_id",
    )


def dim_payment(payments: DataFrame) -> DataFrame:
    """One row per sequence-1 payment, ids by file position among them; key order_id."""
    main = payments.where(F.col("payment_sequential") == 1)
    numbered = number_rows(main, [POSITION], "id_pago")
    return numbered.select(
        "id_pago",
        F.col("payment_type").alias("tipo_pago"),
        F.col("payment_installments").alias("cuotas"),
        "order_id",
    )


def dim_time(orders: DataFrame) -> DataFrame:
    """One row per distinct raw purchase text (null included), ids by first appearance.

    The calendar parts come from the strictly parsed time; a malformed non-null
    purchase text fails the job. Keys: the raw text and the parsed ``fecha``.
    """
    firsts = (orders.groupBy("order_purchase_timestamp")
              .agg(F.min(POSITION).alias("_first")))
    numbered = number_rows(firsts, ["_first"], "id_tiempo")
    fecha = parse_time_strict("order_purchase_timestamp", "purchase time")
    return numbered.select(
        "id_tiempo",
        fecha.alias("fecha"),
        F.year(fecha).alias("año"),
        F.month(fecha).alias("mes"),
        F.dayofmonth(fecha).alias("dia"),
        F.quarter(fecha).alias("trimestre"),
        "order_purchase_timestamp",
    )


# ---------------------------------------------------------------- fact

# Lookups of the fact, in the order their matches order the fact rows.
ALL_LOOKUPS = ("customer", "product", "time", "location", "payment")


# Lookup attributes a report can carry on the fact rows, by the lookup that supplies them.
LINE_ATTRIBUTES = {
    "cliente_estado": "customer",
    "ubicacion_ciudad": "location",
    "ubicacion_estado": "location",
    "categoria": "product",
    "tipo_pago": "payment",
    "cuotas": "payment",
    "año": "time",
    "trimestre": "time",
}


def report_lookups(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Unnumbered lookups for reports: each row keyed by its file position or zip.

    Reports need the attributes of the matched rows and whether a row matched, not the
    gap-free ids, so these skip every numbering pass.
    """
    payments = raw["order_payments"].where(F.col("payment_sequential") == 1).select(
        "order_id", F.col(POSITION).alias("id_pago"),
        F.col("payment_type").alias("tipo_pago"), F.col("payment_installments").alias("cuotas"))
    zips = zip_summary(raw["geolocation"]).select(
        "geolocation_zip_code_prefix",
        F.col("geolocation_zip_code_prefix").cast("long").alias("id_ubicacion"),
        clean_city("first_city").alias("ubicacion_ciudad"),
        clean_state("first_state").alias("ubicacion_estado"))
    return {"dim_pago": payments, "dim_ubicacion": zips}


def sales_lines(raw: dict[str, DataFrame], dims: dict[str, DataFrame] | None = None,
                lookups: tuple[str, ...] = ALL_LOOKUPS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows before numbering, with the ordering columns that fix ``id_venta``.

    Rows: every (order row, item row) pair with equal order_id, multiplied by every
    match of each lookup (customer row, product row, time row, the customer row that
    gives the zip, main payment row); a lookup with no match gives one row with null.

    ``lookups`` may leave out lookups a report does not need. The time and location
    lookups match at most one row (one dimension row per parsed time and per zip), so
    leaving them out never changes the rows; the customer, product and payment lookups
    can multiply rows and are needed whenever rows are counted or summed. ``keep``
    names attributes of the matched lookup rows to carry along (see
    :data:`LINE_ATTRIBUTES`); with :func:`report_lookups` as ``dims`` no numbering runs.

    Plan: the order-item join and the payment lookup share the order_id partitioning.
    The two customer lookups (id, and zip joined to the small location dimension
    first) both join on customer_id, so the large side is shuffled by customer_id once. Times
    are parsed before the rows move on, since a time is much shorter than its text. The location
    dimension has one row per postal prefix, a fixed code list whatever the number of sales, so it is
    broadcast. Skewed keys (a busy product) are left to adaptive skew-join splitting; other small
    sides are broadcast by adaptive execution when their measured size allows.
    """
    dims = dict(dims or {})

    def dim(name: str) -> DataFrame:
        if name not in dims:
            dims[name] = build_dimension(raw, name)
        return dims[name]

    orders = raw["shop_orders"].select(
        F.col(POSITION).alias("_o"), "order_id", "customer_id",
        "order_purchase_timestamp", parse_time("order_delivered_customer_date").alias("tiempo_entrega"))
    items = raw["order_items"].select(
        F.col(POSITION).alias("_i"), "order_id", "product_id", "price", "freight_value")
    lines = (orders.join(items, "order_id")
             .withColumn("_purchase", parse_time_strict("order_purchase_timestamp", "purchase time"))
             .drop("order_purchase_timestamp"))
    null_id = F.lit(None).cast("long")

    def carried(df: DataFrame) -> list[str]:
        return [c for c in keep if c in df.columns]

    if "payment" in lookups:
        pay = dim("dim_pago")
        lines = lines.join(pay.select("order_id", "id_pago", *carried(pay)), "order_id", "left")
    else:
        lines = lines.withColumn("id_pago", null_id)
    if "customer" in lookups or "location" in lookups:
        customers = raw["customers"]
        by_id = customers.select(F.col(POSITION).alias("id_cliente"), "customer_id",
                                 *([clean_state("customer_state").alias("cliente_estado")]
                                   if "cliente_estado" in keep else []))
        by_zip = customers.select(F.col(POSITION).alias("_cz"), "customer_id",
                                  F.col("customer_zip_code_prefix").alias("_zip"))
        if "location" in lookups:
            loc = dim("dim_ubicacion")
            location = loc.select(F.col("geolocation_zip_code_prefix").alias("_zip"), "id_ubicacion",
                                  *carried(loc))
            by_zip = by_zip.join(F.broadcast(location), "_zip", "left")
        else:
            by_zip = by_zip.withColumn("id_ubicacion", null_id)
        # Two joins on the same key: the fact side stays partitioned by customer_id, and
        # a repeated customer id multiplies fact rows without pairing customers rows
        # with each other on their own.
        lines = (lines.join(by_id, "customer_id", "left")
                 .join(by_zip.drop("_zip"), "customer_id", "left"))
    else:
        lines = (lines.withColumn("id_cliente", null_id).withColumn("_cz", null_id)
                 .withColumn("id_ubicacion", null_id))
    if "product" in lookups:
        # dim_producto has one row per products row with id = file position, so the
        # lookup reads the products table itself and skips the category and weight work.
        products = raw["products"].select(F.col(POSITION).alias("id_producto"), "product_id",
                                          "product_category_name")
        if "categoria" in keep:
            products = (translate_categories(products, raw["product_category_name_translation"])
                        .withColumnRenamed("category_english", "categoria"))
        lines = lines.join(products.select("id_producto", "product_id", *carried(products)),
                           "product_id", "left")
    else:
        lines = lines.withColumn("id_producto", null_id)
    if "time" in lookups:
        time = dim("dim_tiempo").select(F.col("fecha").alias("_fecha"), "id_tiempo")
        lines = lines.join(time, lines["_purchase"].eqNullSafe(time["_fecha"]), "left")
    else:
        lines = lines.withColumn("id_tiempo", null_id)
    if "año" in keep or "trimestre" in keep:
        # The time lookup matches exactly one row, whose calendar parts are those of the
        # strictly parsed purchase time itself.
        lines = lines.withColumn("año", F.year("_purchase")).withColumn("trimestre", F.quarter("_purchase"))
    return lines.select(
        "_o", "_i", "_cz", "order_id",
        (F.col("price") + F.col("freight_value")).alias("total_venta"),
        F.lit(1).alias("cantidad_productos"),
        F.col("freight_value").alias("costo_envio"),
        "tiempo_entrega",
        "id_cliente", "id_producto", "id_tiempo", "id_ubicacion", "id_pago",
        *[c for c in keep if c in lines.columns],
    )


# Order of fact rows: order position, item position, then each lookup's match position.
FACT_ORDER = ("_o", "_i", "id_cliente", "id_producto", "id_tiempo", "_cz", "id_pago")


def fact_sales(raw: dict[str, DataFrame], dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """The numbered fact, keyed: amounts still double, plus ``order_id``."""
    lines = sales_lines(raw, dims)
    return number_rows(lines, list(FACT_ORDER), "id_venta").drop("_o", "_i", "_cz")


# ---------------------------------------------------------------- whole star

def build_dimension(raw: dict[str, DataFrame], name: str) -> DataFrame:
    if name == "dim_cliente":
        return dim_customer(raw["customers"])
    if name == "dim_ubicacion":
        return dim_location(raw["geolocation"])
    if name == "dim_producto":
        return dim_product(raw["products"], raw["product_category_name_translation"])
    if name == "dim_pago":
        return dim_payment(raw["order_payments"])
    if name == "dim_tiempo":
        return dim_time(raw["shop_orders"])
    raise KeyError(name)


def build_dimensions(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: build_dimension(raw, name) for name in STAR_TABLES[:-1]}


@dataclass
class Star:
    """The keyed star: dimension and fact DataFrames before publishing."""

    tables: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def build_star(raw: dict[str, DataFrame]) -> Star:
    dims = build_dimensions(raw)
    tables = dict(dims)
    tables["fact_sales"] = fact_sales(raw, dims)
    return Star(tables)


def publish(name: str, keyed: DataFrame) -> DataFrame:
    """The warehouse shape of one star table: its columns, in order, with their types."""
    return keyed.select(*[money(c).alias(c) if t == "decimal(10,2)" else F.col(c).cast(t).alias(c)
                          for c, t in STAR_SCHEMAS[name]])


def publish_star(star: Star) -> dict[str, DataFrame]:
    return {name: publish(name, star[name]) for name in STAR_TABLES}


def star_from_folder(spark, folder: str) -> Star:
    return build_star(read_star_inputs(spark, folder))


# ---------------------------------------------------------------- jobs on a raw folder

def dim_seller(sellers: DataFrame) -> DataFrame:
    """One row per seller, numbered by first appearance; lookup key seller_id."""
    first = sellers.groupBy("seller_id").agg(F.min(F.struct(POSITION, "seller_city", "seller_state")).alias("_row"))
    return (number_rows(first.select("seller_id", "_row.*"), [POSITION], "id_vendedor")
            .select("id_vendedor", "seller_id", clean_city("seller_city").alias("ciudad"), clean_state("seller_state").alias("estado")))


def dim_seller_job(spark, folder: str) -> DataFrame:
    return dim_seller(read_table(spark, folder, "sellers", position=True))


def dim_customer_job(spark, folder: str) -> DataFrame:
    return publish("dim_cliente", dim_customer(read_table(spark, folder, "customers", position=True)))


def dim_location_job(spark, folder: str) -> DataFrame:
    return publish("dim_ubicacion", dim_location(read_table(spark, folder, "geolocation", position=True)))


def dim_product_job(spark, folder: str) -> DataFrame:
    return publish("dim_producto", dim_product(
        read_table(spark, folder, "products", position=True),
        read_table(spark, folder, "product_category_name_translation")))


def dim_payment_job(spark, folder: str) -> DataFrame:
    return publish("dim_pago", dim_payment(read_table(spark, folder, "order_payments", position=True)))


def dim_time_job(spark, folder: str) -> DataFrame:
    return publish("dim_tiempo", dim_time(read_table(spark, folder, "shop_orders", position=True)))


def sales_by_quarter(raw: dict[str, DataFrame]) -> DataFrame:
    """Total sales and sale rows per purchase year and quarter over the star.

    The time lookup matches exactly one row, so the calendar parts come from the
    purchase time on the fact rows themselves; neither the fact nor the time dimension
    is numbered.
    """
    lines = sales_lines(raw, report_lookups(raw), lookups=("customer", "product", "payment"),
                        keep=("año", "trimestre"))
    return (lines.groupBy(F.col("año").alias("year"), F.col("trimestre").alias("quarter"))
            .agg(F.sum(money("total_venta")).cast("decimal(20,2)").alias("total_sales"),
                 F.count(F.lit(1)).alias("sale_rows")))


def sales_by_quarter_job(spark, folder: str) -> DataFrame:
    return sales_by_quarter(read_star_inputs(spark, folder))


SALES_BY_QUARTER_SQL = f"""WITH {_q.sales_lines()}
SELECT CAST(year({_q.time('purchase')}) AS INTEGER) AS year,
       CAST(quarter({_q.time('purchase')}) AS INTEGER) AS quarter,
       CAST(sum({_q.money('total')}) AS DECIMAL(20,2)) AS total_sales, count(*) AS sale_rows
FROM lines GROUP BY 1, 2"""
