"""Property: parallel numbering equals the single-task window it replaces,
for any mix of group sizes, NULL groups and partition counts."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from aislerec.operators.numbering import running_total

rows = st.lists(st.tuples(st.sampled_from(["a", "b", "hot", None]), st.integers(0, 5)),
                min_size=1, max_size=60)


@settings(max_examples=8, deadline=None)
@given(rows=rows, parts=st.integers(1, 5))
def test_running_total_matches_window(spark, rows, parts):
    df = spark.createDataFrame([(g, i, v) for i, (g, v) in enumerate(rows)],
                               "g string, o bigint, v bigint")
    got = running_total(df, ["g"], ["o"], "s", value="v", num_partitions=parts)
    want = df.withColumn("s", F.sum("v").over(
        Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted(map(tuple, got.select("g", "o", "s").collect()), key=str) == sorted(
        map(tuple, want.select("g", "o", "s").collect()), key=str)
