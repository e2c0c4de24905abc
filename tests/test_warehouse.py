"""Staging, JDBC loads, reruns and load verification."""

import pytest
from starforge.sources.csv import read_raw_csv


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r))


def test_csv_reader_edge_cases(spark, tmp_path):
    # Made-up export: a quoted line break with a doubled quote, null tokens, padding,
    # extra and reordered columns, and an integer written as a decimal.
    text = ('extra,customer_state,customer_city,customer_zip_code_prefix,customer_unique_id,customer_id\n'
            'x,NA," São ""Paulo""\nnorte ",12.0,u1,c1\n'
            'y,null,,01037,u2,c2\n'
            'z,"",#N/A,,u3,c3\n')
    path = tmp_path / "customers.csv"
    path.write_text(text, encoding="utf-8")
    got = read_raw_csv(spark, str(path), "customers").collect()
    assert [tuple(r) for r in got] == [
        ("c1", "u1", 12, ' São "Paulo"\nnorte ', None),
        ("c2", "u2", 1037, None, None),
        ("c3", "u3", None, None, None),
    ]
