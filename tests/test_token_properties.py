"""Generated user ids: Spark token parsing equals a plain Python reading."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from apmeter.operators import identity

ALPHABET = "_ab1 0é"


def python_tokens(user_id):
    if user_id is None:
        return (None, None, None, None)
    toks = user_id.rstrip("_").split("_")
    padded = toks + [None] * 3
    group = f"{toks[0]}_{toks[2]}" if len(toks) >= 3 else None
    return (padded[0], padded[1], padded[2], group)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=9)), min_size=1, max_size=60))
def test_tokens_match_python(spark, ids):
    df = spark.createDataFrame([(i, u) for i, u in enumerate(ids)], "record_id long, user_id string")
    tokens = identity.user_id_token_columns(df)
    got = {
        r.record_id: (r.prefix_token, r.name_token, r.number_token, r.group_id)
        for r in identity.with_group_id(tokens).collect()
    }
    assert got == {i: python_tokens(u) for i, u in enumerate(ids)}
