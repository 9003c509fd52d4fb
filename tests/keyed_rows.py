"""Small record tables built by the tests (made up for the tests), in the stored record shape."""

from __future__ import annotations

import datetime as dt

from keyflux.sources.tables import RECORD_LOG

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def record(seq, key, second, int_value, dec_text, instant_s=None, part=0, arrived=None):
    at = arrived if arrived is not None else T0 + dt.timedelta(seconds=second)
    inst = int((instant_s if instant_s is not None else second) * 1000)
    return (seq, at, part, key, int_value, dec_text, inst, {"entry": 1}, "o", ["x"], [{"key": "a", "entry": 1}])


def frame_of(spark, rows):
    return spark.createDataFrame(rows, RECORD_LOG)


# The hand-worked difference table: seq, key, time, int, decimal; late row seq 5;
# 32-bit wrap on key c.
WORKED = [
    record(1, "a", 10, 10, "1.50"),
    record(2, "b", 11, 7, "0.10"),
    record(3, "a", 12, 25, "1.25"),
    record(4, "a", 13, 25, "1.25"),
    record(5, "a", 14, 5, "2.00", instant_s=5),
    record(6, "a", 15, 6, "2.00"),
    record(7, "c", 16, 1, "0.00"),
    record(8, "c", 17, -2147483648, "0.00"),
]

WORKED_DIFFS = {3: (15, "-0.25"), 4: (0, "0"), 5: (-20, "0.75"), 6: (1, "0"), 8: (2147483647, "0")}
