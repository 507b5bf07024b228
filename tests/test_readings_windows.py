import math
import random

from pyspark.sql import functions as F

from obsroll.functions.readings import double_text, parse_reading, reading_text
from obsroll.functions.windows import window_start_ms
from helpers import T0


def test_parse_reading_accepts_numbers_only(spark):
    texts = ["1.5", " 2 ", "-3e2", "1.055E+02", "NaN", "Infinity", "-Infinity", "+4", ".5", "5.",
             "", "1,5", "0x1F", "abc", "12d", "inf", "nan", "ERR 42", None]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    got = dict(df.select("value", parse_reading(F.col("value")).alias("v")).collect())
    assert got["1.5"] == 1.5 and got[" 2 "] == 2.0 and got["-3e2"] == -300.0 and got["1.055E+02"] == 105.5
    assert math.isnan(got["NaN"]) and got["Infinity"] == math.inf and got["-Infinity"] == -math.inf
    assert got["+4"] == 4.0 and got[".5"] == 0.5 and got["5."] == 5.0
    for bad in ["", "1,5", "0x1F", "abc", "12d", "inf", "nan", "ERR 42", None]:
        assert got[bad] is None, bad


def test_reading_text_uses_java_forms(spark):
    rows = [(3.0, "COUNT"), (2.0, "AVG"), (1.0e7, "MAX"), (-0.5, "MIN"), (1.0e-4, "SUM"), (float("nan"), "MIN"),
            (float("inf"), "MAX"), (123456.789, "AVG")]
    df = spark.createDataFrame(rows, "v double, stat string")
    got = [r[0] for r in df.select(reading_text(F.col("v"), "stat")).collect()]
    assert got == ["3", "2.0", "1.0E7", "-0.5", "1.0E-4", "NaN", "Infinity", "123456.789"]


def test_window_bounds_floor_in_utc(spark):
    # 2020-01-01 19:45:00.123 UTC
    t = 1577907900123
    df = spark.createDataFrame([(t,), (-1,), (60000,), (T0 + 59999,)], "on long")
    got = df.select(
        window_start_ms(F.col("on"), 60000).alias("m"),
        window_start_ms(F.col("on"), 3600000).alias("h"),
        window_start_ms(F.col("on"), 3600000, 1800000).alias("h_offset"),
    ).collect()
    assert (got[0].m, got[0].h) == (1577907900000, 1577905200000)
    assert (got[1].m, got[1].h) == (-60000, -3600000)
    assert got[2].m == 60000  # a boundary time opens the next window
    assert got[3].m == T0


def test_offset_hours(spark):
    df = spark.createDataFrame([(1595892070568,)], "on long")
    row = df.select(
        window_start_ms(F.col("on"), 3600000).alias("h"), window_start_ms(F.col("on"), 3600000, 1800000).alias("o")
    ).first()
    assert row.h == 1595890800000
    assert row.o == 1595889000000


def test_extreme_times_do_not_fail(spark):
    df = spark.createDataFrame([(-9223372036854775808,), (9223372036854775807,)], "on long")
    got = df.select(window_start_ms(F.col("on"), 60000).alias("m")).collect()
    assert got[0].m is None
    assert got[1].m == 9223372036854775807 - 9223372036854775807 % 60000


def test_watermark_clock_never_runs_before_1970(spark):
    from obsroll.functions.windows import watermark_clock
    from obsroll.schema import MAX_EPOCH_MS

    times = [-MAX_EPOCH_MS, -60_001, -60_000, -1, 0, 59_999, 60_000, MAX_EPOCH_MS]
    rows = spark.createDataFrame([(t,) for t in times], "t long").select("t", F.unix_millis(watermark_clock(F.col("t"))).alias("c")).collect()
    clock = {r.t: r.c for r in rows}
    assert min(clock.values()) > 0
    assert [clock[t] - clock[0] for t in times[1:-1]] == [-2, -1, -1, 0, 0, 1]


def test_number_texts_are_the_shortest_that_read_back(spark):
    draw = random.Random(3)
    known = {2e23: "2.0E23", -2e23: "-2.0E23", 8.41e21: "8.41E21", 1e23: "1.0E23", 0.1: "0.1", 1e7: "1.0E7", 1 / 3: "0.3333333333333333", -0.0: "-0.0"}
    doubles = [*known, *(float(f"{draw.choice([1, -1]) * draw.randrange(1, 10 ** draw.randrange(1, 18))}e{draw.randrange(-300, 290)}") for _ in range(20_000))]
    doubles += [draw.uniform(-1e4, 1e4) for _ in range(5_000)]
    got = {r.v: r.text for r in spark.createDataFrame([(d,) for d in doubles], "v double").select("v", double_text(F.col("v")).alias("text")).collect()}
    assert {v: got[v] for v in known} == known
    digits = lambda text: len(text.lower().split("e")[0].replace("-", "").replace(".", "").strip("0"))
    wrong = [(v, t) for v, t in got.items() if float(t) != v or digits(t) > digits(repr(v))]
    assert wrong == []
