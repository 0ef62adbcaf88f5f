"""Field splitting, tokenising and the scalar rules, on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kestrel.functions.pollution import pollution_label, pollution_level
from kestrel.functions.salary import annual_salary
from kestrel.functions.text import last_field, lower_ascii_whitespace_tokens, remove_words, split_fields


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_split_drops_trailing_empty_fields(spark):
    got = _one(spark, split_fields(F.col("v"), ","), ["a,b,,", ",a", "a,,b", ",,", "", None])
    assert got == [["a", "b"], ["", "a"], ["a", "", "b"], [], [""], None]


@pytest.mark.parametrize("sep", [" ", "\t", '"', "::", "|", "."])
def test_split_matches_a_plain_python_rule(spark, sep):
    samples = ["", sep, sep * 3, f"a{sep}b", f"{sep}a{sep}{sep}b{sep}{sep}", f"x{sep}", "no separator",
               f"a{sep}b\n{sep}"]

    def rule(s):
        parts = s.split(sep)
        while parts and parts[-1] == "" and s != "":
            parts.pop()
        return parts if s != "" else [""]

    got = _one(spark, split_fields(F.col("v"), sep), samples)
    assert got == [rule(s) for s in samples]


def test_last_field(spark):
    got = _one(spark, last_field(split_fields(F.col("v"), "\t")), ["a\tb", "a\tb\t\t", "\t\t", "", "x"])
    assert got == ["b", "b", None, "", "x"]


def test_tokens_lower_case_and_ascii_white_space(spark):
    got = _one(spark, lower_ascii_whitespace_tokens(F.col("v")),
               ["Hello  World\tFOO\nbar", "  lead", "全角　空格 <p>Tag", "", None, "ÉCOLE Straße"])
    assert got == [["hello", "world", "foo", "bar"], ["lead"], ["全角　空格", "<p>tag"], [], [],
                   ["école", "straße"]]


def test_stop_words_ignore_case_keep_order(spark):
    expr = remove_words(lower_ascii_whitespace_tokens(F.col("v")), ["the", "负责"])
    assert _one(spark, expr, ["The cat and THE 负责 dog the"]) == [["cat", "and", "dog"]]


def test_annual_salary(spark):
    values = ["1-1.5万/月", "6-8千/月", "20-30万/年", "面议", " 1.5-2.1万/月 ", "8千-1万/月", "20-23K/月",
              "140-190元/天", None, "1-2万/周"]
    got = _one(spark, annual_salary(F.col("v")), values)
    expected = [15.0, 8.4, 25.0, None, 21.6, None, None, None, None, None]
    assert [None if g is None else round(g, 9) for g in got] == expected


def test_pollution_levels_at_the_bounds(spark):
    values = [49.9, 50.0, 100.0, 100.1, 149.9, 150.0, 200.0, 200.1, 299.9, 300.0, float("nan"), None]
    got = _one(spark, pollution_level(F.col("v")), values, "v double")
    assert got == [0, 1, 1, 2, 2, 3, 3, 4, 4, 5, None, None]
    labels = _one(spark, pollution_label(F.col("v")), [0, 5, 6, None], "v int")
    assert labels == ["优", "严重污染", None, None]
