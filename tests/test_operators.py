import os

from tidewater.operators.checks import run_checks, scalar_sql_check, not_null, positive, accepted_values
from tidewater.operators.normalize import conform, describe
from tidewater.operators.rollup import count_rows
from tidewater.plans.tripschema import LOOKUP_COLUMNS
from tidewater.session import new_location
from tidewater.sources.tables import read_seed


def test_seed_csv_with_types(spark):
    folder = new_location(spark, "seed")
    os.makedirs(folder)
    # Made-up seed rows for the test.
    with open(f"{folder}/payment_lookup.csv", "w") as f:
        f.write("payment_type_id,payment_type_name\n0,flex\n1,card\n2,cash\n")
    seed = read_seed(spark, f"{folder}/payment_lookup.csv", ", ".join(" ".join(c) for c in LOOKUP_COLUMNS))
    assert [tuple(r) for r in seed.orderBy("payment_type_id").collect()] == [(0, "flex"), (1, "card"), (2, "cash")]
    assert dict(seed.dtypes)["payment_type_id"] == "bigint"


def test_conform_keeps_descriptions(spark):
    df = spark.createDataFrame([(1.0, "x")], "a double, b string")
    out = describe(conform(df, [("a", "bigint", "a count"), ("b", "string", "a label")]))
    assert [tuple(r) for r in out.collect()] == [("a", "bigint", "a count"), ("b", "string", "a label")]


def test_checks_count_failing_rows(spark):
    # Made-up rows: one NULL, one zero, one value outside the accepted set.
    df = spark.createDataFrame([(1, "a"), (None, "b"), (0, "z")], "n bigint, s string")
    got = {(r.check_name, r.column_name): r.violations
           for r in run_checks(df, "t", [not_null("n"), positive("n"), accepted_values("s", ["a", "b"])]).collect()}
    assert got == {("not_null", "n"): 1, ("positive", "n"): 1, ("accepted_values", "s"): 1}
    df.createOrReplaceTempView("scalar_check_input")
    r = scalar_sql_check(spark, "t", "no_zero", "SELECT count(*) FROM scalar_check_input WHERE n = 0", 0).first()
    assert (r.violations, r.passed) == (1, False)
    assert count_rows(df, df.n.isNull()).first().rows == 1
