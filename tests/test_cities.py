"""Agreed city spellings: ties, accents in both Unicode forms, and names that are left out."""

import unicodedata

from starforge.plans.cities import city_spellings, matching_key


def test_matching_key():
    assert matching_key("Mogi-Guaçu") == matching_key(unicodedata.normalize("NFD", "MOGI  guaçu'")) == "mogi guacu"
    assert matching_key("D'Oeste 2_b") == "d oeste 2 b"
    assert matching_key("--") == ""


def test_votes_and_ties(spark):
    decomposed = unicodedata.normalize("NFD", "são paulo")
    rows = [("sao paulo", "sp")] * 3 + [("São Paulo", " SP ")] * 2 + [("SÃO PAULO", "SP")] * 2 + [(decomposed, "SP")]
    rows += [("b-c", "RJ"), ("b c", "RJ"), ("sao paulo", "RJ"), (None, "SP"), ("x", None), ("x", " "), ("-", "SP"), ("", "SP")]
    got = {(r.estado, r.ciudad): (r.agreed_city, r.spelling_rows) for r in city_spellings(spark.createDataFrame(rows, "city string, state string")).collect()}
    # A combining accent ends a run of letters, so cleaning gives this spelling a capital O.
    odd = [city for state, city in got if state == "SP" and city not in ("Sao Paulo", "São Paulo")]
    assert [unicodedata.normalize("NFC", city) for city in odd] == ["SãO Paulo"]
    assert got == {("SP", "São Paulo"): ("São Paulo", 4), ("SP", "Sao Paulo"): ("São Paulo", 3), ("SP", odd[0]): ("São Paulo", 1),
                   ("RJ", "B C"): ("B C", 1), ("RJ", "B-C"): ("B C", 1), ("RJ", "Sao Paulo"): ("Sao Paulo", 1)}
