"""The seller dimension and the review report on hand-worked rows, repeats and nulls included."""

from starforge.plans.reports import review_score_by_lateness
from starforge.plans.star import dim_seller


def test_sellers_are_numbered_by_first_appearance(spark):
    rows = [(1, "b", " sao paulo", "sp"), (2, "a", None, ""), (3, "b", " sao paulo", "sp"), (4, "c", "RIO", None)]
    found = dim_seller(spark.createDataFrame(rows, "_pos long, seller_id string, seller_city string, seller_state string"))
    assert sorted(map(tuple, found.collect())) == [(1, "b", "Sao Paulo", "SP"), (2, "a", None, ""), (3, "c", "Rio", None)]


def test_reviews_by_lateness(spark):
    day = "2018-01-10 00:00:00"
    orders = [("in time", "delivered", "2018-01-10 23:59:59", day), ("late", "delivered", "2018-01-11 00:00:00", day),
              ("late", "delivered", "2018-01-11 00:00:00", day), ("unread", "delivered", "bad", day), ("sent", "shipped", day, day)]
    reviews = [("r1", "in time", 5), ("r1", "late", 2), ("r1", "late", 2), ("r2", "late", 1), ("r3", "unread", 1), ("r4", "sent", 1), ("r5", "none", 1)]
    raw = {"shop_orders": spark.createDataFrame(orders, "order_id string, order_status string, order_delivered_customer_date string, "
                                                        "order_estimated_delivery_date string"),
           "order_reviews": spark.createDataFrame(reviews, "review_id string, order_id string, review_score int")}
    assert sorted(map(tuple, review_score_by_lateness(raw).collect())) == [("late", 2, 1.5), ("on_time", 1, 5.0)]
