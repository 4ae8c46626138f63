"""Parsing, hashing and text helpers on small rows built here, odd values included."""

import math

from pyspark.sql import functions as F

from lodgekit.functions.hashing import md5_hash_number
from lodgekit.functions.parsing import leading_number, parse_decimal_or_nan, parse_price
from lodgekit.functions.text import amenity_list, letter_tokens


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_price(spark):
    values = ["$1,250.00", "$0.00", "-$5", " $85.00 ", "$85", "", "€9", None, "USD 85", "1.234,50", "5d"]
    got = one_column(spark, values, parse_price)
    assert got == [1250.0, 0.0, -5.0, 85.0, 85.0, None, None, None, None, 1.2345, None]


def test_leading_number(spark):
    values = ["1.5 shared baths", "0 baths", "Half-bath", "Shared half-bath", " 1 bath", "", None, "2 baths"]
    got = one_column(spark, values, leading_number)
    assert got == [1.5, 0.0, None, None, None, None, None, 2.0]


def test_decimal_or_nan(spark):
    values = [" 4.90", "4,90", "N/A", "", None, "NaN", "1e2", "+.5", "Infinity", "5d"]
    got = one_column(spark, values, parse_decimal_or_nan)
    assert got[0] == 4.9 and got[1:5] == [None, None, None, None]
    assert math.isnan(got[5]) and got[6:8] == [100.0, 0.5] and got[8:] == [None, None]


def test_hash_number_is_unsigned_prefix_of_md5(spark):
    import hashlib

    ids = [0, 1, 42, 700000000233000699, -5]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = [r[0] for r in df.select(md5_hash_number("id")).collect()]
    want = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) for i in ids]
    assert got == want


def test_letter_tokens(spark):
    # made-up review text for the test
    values = ["Great place!! Très BIEN, 10/10", None, "   ", "日本語 ok"]
    got = one_column(spark, values, letter_tokens)
    assert got == [["great", "place", "très", "bien"], [], [], ["日本語", "ok"]]


def test_amenity_list(spark):
    values = [
        '["Wifi", "Kitchen", "Wifi", "Chef\\u2019s knife"]',
        '{Wifi,"Hot water, tank",TV}',
        "[]",
        "{}",
    ]
    got = one_column(spark, values, amenity_list)
    assert got[0] == ["Wifi", "Kitchen", "Chef’s knife"]
    assert got[1] == ["Wifi", "Hot water, tank", "TV"]
    assert got[2] == [] and got[3] == []


def test_parsers_against_direct_grammar_on_random_text(spark):
    import random
    import re

    plain = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
    number = re.compile(plain.pattern + r"([eE][+-]?[0-9]+)?")
    nan = re.compile(r"[+-]?[nN][aA][nN]")
    space = " \t\n\x0b\x0c\r"

    def trim(s):
        return re.sub(f"^[{space}]+|[{space}]+$", "", s)

    def price(s):
        if s is None:
            return None
        t = trim(s.replace("$", "").replace(",", ""))
        return float(t) if plain.fullmatch(t) else None

    def decimal_or_nan(s):
        if s is None:
            return None
        t = trim(s)
        if number.fullmatch(t):
            return float(t)
        return "nan" if nan.fullmatch(t) else None

    rng = random.Random(11)
    pieces = list("0123456789") * 3 + ["+", "-", ".", "e", "E", "$", ",", " ", "\t", "NaN", "d", "x"]
    values = [None, "", " "] + ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 8))) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(parse_price(F.col("v")), parse_decimal_or_nan(F.col("v"))).collect()
    for v, (p, d) in zip(values, got):
        assert p == price(v), v
        expected = decimal_or_nan(v)
        if expected == "nan":
            assert d is not None and math.isnan(d), v
        else:
            assert d == expected, v


def test_prices_and_bathrooms_are_plain_decimals(spark):
    from lodgekit.functions.parsing import leading_number, parse_decimal_or_nan, parse_price

    texts = [("1e3",), ("1\n",), ("$1.5\n",), ("2 baths\n",), ("3",)]
    df = spark.createDataFrame(texts, "v string")
    rows = df.select(parse_price("v"), leading_number("v"), parse_decimal_or_nan("v")).collect()
    assert [tuple(r) for r in rows] == [
        (None, None, 1000.0),
        (1.0, None, 1.0),  # white space around a price is trimmed, before a space it is not
        (1.5, None, None),
        (None, 2.0, None),
        (3.0, 3.0, 3.0),
    ]
