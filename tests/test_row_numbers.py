"""Global row numbers: total, gap-free and independent of the partitioning."""

from pyspark.sql import functions as F

from stratasnap.operators import data
from stratasnap.plans.data_jobs import insert_lines

ROWS = [(3, "b", 1.0), (1, "a", None), (3, "b", 1.0), (None, "z", -0.0), (2, None, 0.0),
        (2, "c", 0.0), (1, "a", 2.5), (None, None, None), (5, "e", 1e300)]
SCHEMA = "k long, s string, x double"


def test_numbers_follow_a_brute_force_sort(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(4)
    order = [F.col("k").asc_nulls_first(), F.col("s").asc_nulls_first(),
             F.col("x").asc_nulls_first()]
    got = [(r.k, r.s, r.x) for r in data.number_rows(df, order).orderBy("row_no").collect()]

    def key(r):
        return tuple((v is not None, v if v is not None else 0) for v in r)
    assert got == sorted(ROWS, key=key)


def test_same_lines_under_any_partitioning(spark):
    base = spark.createDataFrame(ROWS * 50, SCHEMA)
    layout = data.layout_from_schema(base, "dbo", "t", order=["k", "s", "x"])
    results = []
    for n in (1, 3, 7):
        lines = insert_lines(base.repartition(n), layout)
        results.append(sorted((r.row_no, r.line) for r in lines.collect()))
    assert results[0] == results[1] == results[2]
    assert [r[0] for r in results[0]] == list(range(1, len(ROWS) * 50 + 1))


def test_keyless_export_is_nondecreasing(spark, sf001):
    from stratasnap.plans.data_jobs import export_keyless_table
    out = export_keyless_table(spark, sf001)
    li = spark.read.parquet(f"{sf001}/lineitem.parquet")
    assert out.count() == li.count()
    lines = [r.line for r in out.orderBy("row_no").limit(5000).collect()]
    keys = [int(line.split("VALUES (")[1].split(",")[0]) for line in lines]
    assert keys == sorted(keys)
