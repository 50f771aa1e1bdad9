"""Title case and masks agree with plain Python versions on generated text."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions import title_case

ALPHABET = "abcdefghijklmnopqrstuvwxyzõäöüšžABCÕÄÖÜŠŽ0123456789 -'."


def brute_force(text: str) -> str:
    out, prev = [], None
    for ch in text.lower():
        out.append(ch.upper() if prev is None or not prev.isalnum() else ch)
        prev = ch
    return "".join(out)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=30, max_size=60))
def test_title_case_matches_brute_force(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.t for r in df.select(title_case("name").alias("t")).collect()]
    assert got == [brute_force(n) for n in names]


def test_title_case_keeps_null(spark):
    assert spark.createDataFrame([(None,)], "name string").select(title_case(F.col("name"))).first()[0] is None


def mask_text_py(x):
    return None if x is None else (x[:1] + "*" * max(len(x) - 1, 0))


def mask_email_py(x):
    if x is None or "@" not in x or x.index("@") == 0:
        return "***"
    return x[0] + "***@" + x[x.index("@") + 1:]


def mask_phone_py(x):
    return None if x is None else x[:4] + " *** " + x[-2:] if len(x) >= 2 else x[:4] + " *** " + x


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="abcõü@.-+ 019", max_size=16)), min_size=30, max_size=60))
def test_masks_match_python(spark, values):
    from quarry.functions import mask_email, mask_phone, mask_text
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [tuple(r) for r in df.select(mask_text("v"), mask_email("v"), mask_phone("v")).collect()]
    assert got == [(mask_text_py(v), mask_email_py(v), mask_phone_py(v)) for v in values]
