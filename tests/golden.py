"""A hand-worked miniature extract and the star it must produce.

The rows are invented for the test; their order matters. They exercise a repeated
person, padding and punctuation in names, a zip with no location, a null first city,
an untranslated and a null category, an interpolated median, a shared purchase time,
bad delivery texts, an order without items, an unknown customer, a null purchase time,
orphan items and payments, two main payments for one order and none for another.
"""

CUSTOMERS = ("customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
             "customer_city string, customer_state string", [
                 ("c2", "u1", 13450, "santa bárbara d'oeste", "sp"),
                 ("c1", "u1", 1037, "  sao paulo ", " sp"),
                 ("c3", "u3", 99999, "mogi-guaçu", "SP"),
             ])

GEOLOCATION = ("geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, "
               "geolocation_city string, geolocation_state string", [
                   (13450, -22.0, -47.0, None, "sp"),
                   (13450, -23.0, -48.0, "santa bárbara d'oeste", "rj"),
                   (1037, -23.5, -46.5, "são paulo", "sp"),
                   (1037, -23.75, -46.75, "sao paulo", "sp"),
                   (None, -1.0, -1.0, "nowhere", "xx"),
               ])

PRODUCTS = ("product_id string, product_category_name string, product_weight_g double, "
            "product_length_cm double, product_height_cm double, product_width_cm double", [
                ("p1", "livros", 100.0, 10.0, 1.0, 5.0),
                ("p2", None, 200.0, None, 2.0, 5.0),
                ("p3", "jogos", None, 20.0, None, 5.0),
                ("p4", "livros", 301.0, 30.0, 3.0, None),
                ("p5", "livros", 1000.0, 40.0, 4.0, 5.0),
            ])

TRANSLATION = ("product_category_name string, product_category_name_english string", [
    ("livros", "books"),
    ("sin_categoria", "never_matched"),
])

ORDERS = ("order_id string, customer_id string, order_purchase_timestamp string, "
          "order_approved_at string, order_delivered_customer_date string", [
              ("o2", "c1", "2017-10-15 00:30:00", "2017-10-15 02:00:00", "2017-10-20 12:00:00"),
              ("o1", "c2", "2017-03-31 23:59:59", None, "not a date"),
              ("o3", "c3", "2017-10-15 00:30:00", "bad", None),
              ("o4", "c1", "2018-04-01 00:00:00", None, None),
              ("o5", "c9", None, None, None),
          ])

ITEMS = ("order_id string, product_id string, price double, freight_value double", [
    ("o1", "p2", 0.10, 0.20),
    ("o2", "p3", 58.90, 13.29),
    ("o2", "p1", 10.00, 2.50),
    ("o3", "p9", 5.00, None),
    ("o5", "p1", 7.00, 1.00),
    ("o8", "p1", 1.00, 1.00),
    ("o8", "p9", 1.00, 1.00),
])

PAYMENTS = ("order_id string, payment_sequential int, payment_type string, payment_installments int", [
    ("o2", 2, "voucher", 1),
    ("o2", 1, "credit_card", 3),
    ("o1", 1, "boleto", 1),
    ("o1", 1, "voucher", 1),
    ("o3", 2, "voucher", 1),
    ("o7", 1, "debit_card", 1),
])

TABLES = {
    "customers": CUSTOMERS,
    "geolocation": GEOLOCATION,
    "products": PRODUCTS,
    "product_category_name_translation": TRANSLATION,
    "shop_orders": ORDERS,
    "order_items": ITEMS,
    "order_payments": PAYMENTS,
}
