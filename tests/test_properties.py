"""Properties: waves partition the messages; draws and rankings ignore partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from twinseek.operators.publish import messages, wave_counts
from twinseek.operators.ranking import top_k
from twinseek.sources.textlogs import parse_audience_lines

# Made-up audience lines for the test, including the malformed shapes staged
# files contain (empty IDs, missing tags, commas inside tags, trailing commas).
LINE = st.one_of(
    st.tuples(st.text("S0123456789", max_size=4), st.text("{}XT:,!é", max_size=6)).map(lambda t: f"{t[0]},{t[1]}"),
    st.sampled_from(["", ",", "a,", "a", "a,b,", ",b", "a,b,c", "a,,", ",,"]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(LINE, max_size=40), st.integers(1, 7))
def test_waves_are_disjoint_and_complete(spark, lines, waves):
    df = spark.createDataFrame([("c", "d", x) for x in lines], "cid string, day string, line string")
    kept, dropped = parse_audience_lines(df)
    msgs = messages(kept, "-1", "2025-06-07 00:00:00", 42, waves)
    rows = msgs.collect()
    assert all(0 <= r.wave < waves for r in rows)
    assert len(rows) + dropped.count() == len(lines)
    counts = {r.wave: r.rows for r in wave_counts(msgs, waves).collect()}
    assert sorted(counts) == list(range(waves)) and sum(counts.values()) == len(rows)
    expected_kept = [x for x in lines if len(x.rstrip(",").split(",")) == 2]
    assert len(rows) == len(expected_kept)


def test_waves_and_top_k_ignore_partitioning(spark):
    base = spark.range(4000).select(F.concat(F.lit("S"), F.col("id").cast("string")).alias("agsid"),
                                    (F.col("id") % 13 / 13.0).alias("p0"),
                                    F.lit("{t}").alias("tag"))
    a = messages(base, "-1", "x", 42, 5).collect()
    b = messages(base.repartition(9), "-1", "x", 42, 5).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    ka = top_k(base.select("agsid", "p0"), 777).collect()
    kb = top_k(base.select("agsid", "p0").repartition(5, "p0"), 777).collect()
    assert sorted(map(tuple, ka)) == sorted(map(tuple, kb))
