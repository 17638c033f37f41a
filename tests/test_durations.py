import pytest
from pyspark.sql import functions as F

from switchboard.functions.durations import rounded_seconds, time_in_state, time_on_call

# Elapsed seconds -> (on a call, paused or available).
CASES = [
    (0.5, "00:00:00", "00:00:00"),
    (1.5, "00:00:02", "00:00:02"),
    (2.5, "00:00:02", "00:00:02"),
    (3661, "01:01:01", "01:01:01"),
    (86399.6, "00:00:00", "00:00:00"),
    (91800, "01:30:00", "01:30:00"),
    (-0.4, "00:00:00", "00:00:00"),
    (-5, "00:00:00", "+23:59:55"),
    (None, None, "NaT"),
]


@pytest.mark.parametrize("elapsed,on_call,in_state", CASES)
def test_board_time_text(spark, elapsed, on_call, in_state):
    micros = None if elapsed is None else int(round(elapsed * 1_000_000))
    df = spark.createDataFrame([(micros,)], "m long")
    s = rounded_seconds(F.col("m"))
    row = df.select(time_on_call(s).alias("a"), time_in_state(s).alias("b")).first()
    assert row.b == in_state
    if elapsed is not None:
        assert row.a == on_call
