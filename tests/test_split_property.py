"""The field split agrees with a plain statement of the rule on random text."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.functions.text import split_fields


def _rule(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab ,\t\"é:")), max_size=12), min_size=1, max_size=40),
       st.sampled_from([" ", ",", "\t", '"', "::"]))
def test_split_agrees_with_rule(spark, texts, sep):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(split_fields(F.col("v"), sep)).collect()]
    assert got == [_rule(t, sep) for t in texts]
