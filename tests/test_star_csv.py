"""The star built from CSV exports of the miniature extract equals the hand-derived tables."""

import pytest
from tests import golden

# The miniature extract as CSV exports (invented rows; see tests/golden.py). The zip
# 01037 is written with its leading zero, as exports do, and reads back as 1037.
CSV = {
    "customers": """customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state
c2,u1,13450,santa bárbara d'oeste,sp
c1,u1,01037,"  sao paulo "," sp"
c3,u3,99999,mogi-guaçu,SP
""",
    "geolocation": """geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,geolocation_city,geolocation_state
13450,-22.0,-47.0,,sp
13450,-23.0,-48.0,santa bárbara d'oeste,rj
01037,-23.5,-46.5,são paulo,sp
01037,-23.75,-46.75,sao paulo,sp
,-1.0,-1.0,nowhere,xx
""",
    "products": """product_id,product_category_name,product_weight_g,product_length_cm,product_height_cm,product_width_cm
p1,livros,100,10,1,5
p2,,200,,2,5
p3,jogos,,20,,5
p4,livros,301,30,3,
p5,livros,1000,40,4,5
""",
    "product_category_name_translation": """product_category_name,product_category_name_english
livros,books
sin_categoria,never_matched
""",
    "shop_orders": """order_id,customer_id,order_purchase_timestamp,order_approved_at,order_delivered_customer_date
o2,c1,2017-10-15 00:30:00,2017-10-15 02:00:00,2017-10-20 12:00:00
o1,c2,2017-03-31 23:59:59,,not a date
o3,c3,2017-10-15 00:30:00,bad,
o4,c1,2018-04-01 00:00:00,,
o5,c9,,,
""",
    "order_items": """order_id,product_id,price,freight_value
o1,p2,0.10,0.20
o2,p3,58.90,13.29
o2,p1,10.00,2.50
o3,p9,5.00,
o5,p1,7.00,1.00
o8,p1,1.00,1.00
o8,p9,1.00,1.00
""",
    "order_payments": """order_id,payment_sequential,payment_type,payment_installments
o2,2,voucher,1
o2,1,credit_card,3
o1,1,boleto,1
o1,1,voucher,1
o3,2,voucher,1
o7,1,debit_card,1
""",
}


@pytest.fixture(scope="module")
def csv_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden-csv")
    for name, text in CSV.items():
        (folder / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(folder)


def test_csv_positions_follow_file_order_across_files(spark, tmp_path):
    from starforge.sources.csv import read_csv_text, with_csv_position

    folder = tmp_path / "orders.csv"
    folder.mkdir()
    expected = []
    for k in range(3):
        lines = ["order_id,note"] + [f'o{k}_{i},"line one\nline two"' for i in range(50 + k)]
        (folder / f"part-{k:05d}.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
        expected += [f"o{k}_{i}" for i in range(50 + k)]
    df = with_csv_position(read_csv_text(spark, str(folder)))
    got = [r["order_id"] for r in df.orderBy("_pos").collect()]
    assert got == expected
    assert [r["_pos"] for r in df.orderBy("_pos").collect()] == list(range(1, len(expected) + 1))


def test_csv_positions_when_files_split_into_blocks(spark, tmp_path):
    from starforge.sources.csv import read_csv_text, with_csv_position

    folder = tmp_path / "items.csv"
    folder.mkdir()
    expected = []
    for k in range(2):
        lines = ["order_id,price"] + [f"o{k}_{i:05d},{i}.50" for i in range(3000)]
        (folder / f"part-{k}.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
        expected += [f"o{k}_{i:05d}" for i in range(3000)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
        text = read_csv_text(spark, str(folder), multiline=False)
        assert text.rdd.getNumPartitions() > 4
        rows = with_csv_position(text).select("_pos", "order_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = [r["order_id"] for r in sorted(rows, key=lambda r: r["_pos"])]
    assert got == expected
    assert sorted(r["_pos"] for r in rows) == list(range(1, len(expected) + 1))
