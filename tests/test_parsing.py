"""Raw rating lines and business attributes: the dirty cases."""

import pytest

from starlit.functions.columns import attribute_flag, attribute_int
from starlit.sources.rating_lines import parse_rating_lines

LINES = [
    # (line_no, file, raw line); made-up ids.
    (1, "a.csv", "user_id,business_id,stars\r"),
    (2, "a.csv", "u1,b1,4\r"),
    (3, "a.csv", "user_id,business_id,stars"),
    (4, "a.csv", ""),
    (5, "a.csv", "  u2,b2, 4.0 "),
    (6, "a.csv", "u3,b3,five"),
    (7, "a.csv", "u4,b4,NaN"),
    (8, "a.csv", 'u5,b5,""'),
    (9, "a.csv", "u6,b6,4,5"),
    (10, "a.csv", "u7"),
    (11, "a.csv", '"u8",b8,3'),
    (12, "a.csv", "u9,b9,"),
    (13, "a.csv", "u10,b10,n/a\r\r"),
    (20, "b.csv", "user_id,business_id"),
    (21, "b.csv", "x1,y1"),
    (22, "b.csv", "user_id,business_id,stars"),
]


def test_rating_lines(spark):
    lines = spark.createDataFrame(LINES, "line_no bigint, file_name string, value string")
    got = {r.line_no: (r.user_id, r.business_id, r.stars) for r in parse_rating_lines(lines).collect()}
    assert got == {
        2: ("u1", "b1", 4.0),
        5: ("u2", "b2", 4.0),
        6: ("u3", "b3", None),
        7: ("u4", "b4", None),
        8: ("u5", "b5", None),
        9: ("u6", "b6", 4.0),
        11: ('"u8"', "b8", 3.0),
        12: ("u9", "b9", None),
        13: ("u10", "b10", None),
        21: ("x1", "y1", None),
        22: ("user_id", "business_id", None),
    }


ATTRIBUTE_CASES = [
    ({"RestaurantsPriceRange2": "2", "HasTV": "True"}, 2, 1),
    ({"RestaurantsPriceRange2": "2 ", "HasTV": " True"}, 2, 0),
    ({"RestaurantsPriceRange2": "None", "HasTV": "true"}, 0, 0),
    ({"RestaurantsPriceRange2": "u'2'", "HasTV": "'True'"}, 0, 0),
    ({"RestaurantsPriceRange2": "", "HasTV": "False "}, 0, 0),
    ({"HasTV": "None"}, 0, 0),
    ({}, 0, 0),
    (None, 0, 0),
]


@pytest.mark.parametrize("attrs,price,flag", ATTRIBUTE_CASES)
def test_attributes(spark, attrs, price, flag):
    df = spark.createDataFrame([(attrs,)], "attributes map<string,string>")
    row = df.select(
        attribute_int("attributes", "RestaurantsPriceRange2").alias("p"),
        attribute_flag("attributes", "HasTV").alias("f"),
    ).first()
    assert (row.p, row.f) == (price, flag)
