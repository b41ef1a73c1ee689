from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from adflow.functions.ratings import rating

counts = st.one_of(st.none(), st.integers(min_value=0, max_value=10_000))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(counts, counts, counts, counts), min_size=1, max_size=40))
def test_rating_is_the_rounded_exact_decimal(spark, rows):
    df = spark.createDataFrame(rows, "pv long, fav long, cart long, buy long")
    got = [r.rating for r in df.select(rating()).collect()]
    weights = [Decimal("0.2"), Decimal("0.4"), Decimal("0.6"), Decimal("1")]
    want = [float(sum(w * min(c or 0, 20) for w, c in zip(weights, row))) for row in rows]
    assert got == want
