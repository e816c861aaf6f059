"""Type inference: the narrowest of bigint, double and string per column."""

import pytest

from routeflow.operators.records import cast_to_inferred, field_type_ranks, infer_column_types


@pytest.mark.parametrize(
    "values, expected",
    [
        (["12", " 12 ", "+7", "007", "-3", None], "bigint"),
        (["1", "1.0"], "double"),
        (["1e3", ".5", "5.", "nan", "inf", "-Infinity"], "double"),
        (["9223372036854775808"], "double"),
        (["1", "abc"], "string"),
        (["1", ""], "string"),
        (["1d", "1f", "0x1p3"], "string"),
        (["1_000"], "string"),
        ([None], "string"),
    ],
)
def test_infer_column_type(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    assert infer_column_types(df, ["c"]) == {"c": expected}


def test_cast_to_inferred(spark):
    df = spark.createDataFrame([(" 12 ", "1.5", "x"), ("7", "2", "y")], "a string, b string, c string")
    out = cast_to_inferred(df, ["a", "b", "c"])
    assert dict(out.dtypes) == {"a": "bigint", "b": "double", "c": "string"}
    assert sorted(tuple(r) for r in out.collect()) == [(7, 2.0, "y"), (12, 1.5, "x")]


def test_field_types_per_file(spark):
    rows = [
        ("a.csv", 1, "o,d,uc,route,abs_demand,pct_demand,n_node"),
        ("a.csv", 2, "1,2,4,1,1,100,2,5,6,"),
        ("b.csv", 1, "1,2,4,1,1,100,2,5,6,"),
        ("b.csv", 2, "1,2,4,1,1.5,100,2,5,6,"),
        ("b.csv", 3, "   "),
        ("c.csv", 1, "1,2,4"),
    ]
    df = spark.createDataFrame(rows, "file string, line_no bigint, value string")
    got = {(r.file, r.field): r.type for r in field_type_ranks(df, ["file"]).collect()}
    assert {got[("a.csv", f)] for f in ("o", "d", "uc", "route", "abs_demand", "pct_demand", "n_node")} == {"string"}
    assert got[("b.csv", "abs_demand")] == "double"
    assert got[("b.csv", "o")] == "bigint"
    assert got[("c.csv", "uc")] == "bigint"
    assert got[("c.csv", "route")] == "string"
    assert len(got) == 21
