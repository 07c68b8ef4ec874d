"""User numbers, spellings and group keys on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import AnalysisException

from apmeter.operators import identity
from tests.rows import record, traffic


def _ids(spark, ids):
    return traffic(spark, [record(user_id=u) for u in ids])


def test_the_commonest_spelling_names_a_user(spark):
    ids = ["ap-1_zoe_40", "hs-9_zoe_40", "ap-1_Zoe_40", "ap-1_max_041", "ap-1_mac_041", "ap-1_max_41", "ap-1_max"]
    df = _ids(spark, ids)
    numbers = [r.user_num_id for r in identity.with_user_num_id(df).collect()]
    assert sorted(numbers, key=str) == ["041", "041", "40", "40", "40", "41", None]
    names = {r.user_num_id: r.user_name for r in identity.canonical_user_names(df).collect()}
    assert names == {"40": "zoe", "041": "mac", "41": "max"}


def test_empty_inputs(spark):
    df = _ids(spark, [])
    assert identity.with_user_num_id(df).count() == 0
    assert identity.canonical_user_names(df).count() == 0


@pytest.mark.parametrize(
    "user_id, number, name, group",
    [
        ("a_b_007", "007", "b", "a_007"),
        ("a_b_c_1", "c", "b", "a_c"),
        ("a__1", "1", "", "a_1"),
        ("_b_1", "1", "b", "_1"),
        ("a_b__1", "", "b", "a_"),
        ("a_b_1 ", "1 ", "b", "a_1 "),
        ("a_b_1__", "1", "b", "a_1"),
        ("a_b", None, None, None),
        ("a_b_", None, None, None),
        ("", None, None, None),
        (None, None, None, None),
    ],
)
def test_token_rules(spark, user_id, number, name, group):
    df = _ids(spark, [user_id])
    row = identity.with_group_id(identity.with_user_num_id(df)).first()
    assert row.user_num_id == number
    assert row.group_id == group
    counts = identity.user_name_counts(df).collect()
    if number is None:
        assert counts == []
    else:
        assert [(r.user_num_id, r.user_name, r.n_records) for r in counts] == [(number, name, 1)]


def test_strict_form_fails_on_unresolvable_id(spark):
    df = _ids(spark, ["a_b"])
    with pytest.raises((PySparkException, AnalysisException, Exception)):
        identity.with_user_num_id(df, strict=True).collect()


def test_regex_delimiter(spark):
    df = spark.createDataFrame([("a-b:c",)], "k string")
    out = identity.extract_tokens(df, "k", {"third": 2}, delimiter="[-:]").first()
    assert out.third == "c"


def test_ties_go_to_smallest_code_point(spark):
    df = _ids(spark, ["x_ann_1", "x_Ann_1"])
    assert identity.canonical_user_names(df).first().user_name == "Ann"
    tied = identity.tied_user_names(df).first()
    assert (tied.top_count, tied.spellings) == (1, ["Ann", "ann"])


def test_variants_share_and_rank(spark):
    df = _ids(spark, ["p_al_1", "p_al_1", "p_al_1", "p_Al_1"])
    got = {(r.user_name, r.n_records, round(r.share, 4), r.rank) for r in identity.user_name_variants(df).collect()}
    assert got == {("al", 3, 0.75, 1), ("Al", 1, 0.25, 2)}


def test_normalized_names_fold_case_accents_and_space(spark):
    # Composed and decomposed forms of the same accented name, made up for the test.
    composed, decomposed = "josé", "josé"
    df = _ids(spark, [f"p_{composed}_7", f"p_{decomposed}_7", "p_JOSÉ _7 ", "p_ann_7"])
    row = identity.canonical_user_names_normalized(df).first()
    assert (row.user_num_id, row.user_name, row.n_records, row.n_spellings) == ("7", composed, 3, 2)


def test_suspect_shared_numbers(spark):
    ids = ["p_maria_5"] * 2 + ["p_MARIA_5"] + ["p_bob_5"] * 2 + ["p_mario_6"] * 2 + ["p_maria_6"] * 2
    df = _ids(spark, ids)
    got = [(r.user_num_id, r.n_spellings, r.max_distance) for r in identity.suspect_shared_user_numbers(df).collect()]
    assert got == [("5", 2, 5)]


def test_malformed_reasons(spark):
    df = _ids(spark, [None, "a_b", "a_b_c_1", "a_b_1x", "a_b__", "a_b_12"])
    got = sorted((r.user_id or "", r.reason) for r in identity.malformed_user_ids(df).collect())
    assert got == sorted([("", "null"), ("a_b", "too_few_tokens"), ("a_b_c_1", "extra_tokens"),
                          ("a_b_1x", "bad_number"), ("a_b__", "too_few_tokens")])
