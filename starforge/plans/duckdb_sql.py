"""SQL snippets for DuckDB restatements of the jobs, used to test them.

The restatements read the raw tables as views under their own names. These helpers
spell the library's row rules in DuckDB SQL: Unicode white-space stripping, letter-run
title case, strict time parsing and half-up rounding to cents.
"""

# Unicode white space (Python's str.isspace set) as an RE2 character class.
WHITE = (r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
         r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITE}+|{WHITE}+$', '', 'g')"


def state(x: str) -> str:
    return f"upper({strip(x)})"


def city(x: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({strip(x)}, '\\pL+|\\PL+'), "
            f"lambda w: upper(w[1]) || lower(w[2:])), '')")


def time(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END")


def money(x: str) -> str:
    """A double rounded half up to cents, through its shortest text as Spark does."""
    return f"CAST(CAST({x} AS VARCHAR) AS DECIMAL(10,2))"


def exact(x: str) -> str:
    return f"CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,6))"


def sales_lines() -> str:
    """Unnumbered fact rows (fan-out kept) with the customer, product and payment rows."""
    return f"""
pairs AS (
  SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, i.product_id, i.price, i.freight_value
  FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id),
main_pay AS (SELECT order_id, payment_type, payment_installments FROM order_payments WHERE payment_sequential = 1),
lines AS (
  SELECT p.order_id AS oid, p.order_purchase_timestamp AS purchase,
         p.price + p.freight_value AS total, p.freight_value AS freight,
         c1.customer_id AS c1_id, c1.customer_state AS c1_state, c2.customer_zip_code_prefix AS zip,
         pr.product_id AS pr_id, pr.product_category_name AS pr_cat,
         mp.order_id AS pay_id, mp.payment_type, mp.payment_installments
  FROM pairs p
  LEFT JOIN customers c1 ON c1.customer_id = p.customer_id
  LEFT JOIN customers c2 ON c2.customer_id = p.customer_id
  LEFT JOIN products pr ON pr.product_id = p.product_id
  LEFT JOIN main_pay mp ON mp.order_id = p.order_id)"""
