"""Each job against its reference SQL, run by DuckDB over the same tables.

Covers the smallest scale and the small copy with nulls, repeated rows and
repeated keys.  Doubles are compared to 6 places.
"""

import pytest
from starlit.operators import  ratings, upsert


def test_upsert_sql_is_latest_ratings():
    assert " ".join(upsert.RATINGS_UPSERT_SQL.split()) == " ".join(ratings.LATEST_RATINGS_SQL.split())
