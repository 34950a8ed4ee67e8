from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, explode

from tilltune.functions import dates

TIMESTAMPS = [
    datetime(2017, 1, 1),
    datetime(2017, 10, 15, 0, 30),
    datetime(2017, 12, 31, 23, 59, 59, 999_999),
    datetime(1969, 12, 31, 23, 59, 59, 1),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Pacific/Kiritimati"])
def test_date_buckets_and_epoch_micros_ignore_session_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    timestamps_df = spark.range(1).select(
        explode(array(*map(dates.local_time, TIMESTAMPS))).alias("at")
    )
    buckets = [dates.date_bucket("at", grain) for grain in dates.GRAINS]
    result_df = timestamps_df.select(
        *buckets, dates.epoch_micros(col("at")), dates.in_month("at", date(2017, 12, 9))
    )
    for timestamp, row in zip(TIMESTAMPS, result_df.collect(), strict=True):
        day = timestamp.date()
        assert row[:4] == (
            day,
            day - timedelta(day.weekday()),
            day.replace(day=1),
            date(day.year, 1, 1),
        )
        assert row[4] == (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        assert row[5] == ((day.year, day.month) == (2017, 12))


def test_period_starts_cover_the_year(spark):
    calendars = [(2017, "week"), (2012, "week"), (2016, "day"), (2017, "month")]
    weeks_2017, weeks_2012, days, months = (
        spark.range(1).select([dates.period_starts(*c) for c in calendars]).first()
    )
    assert weeks_2017 == [
        date(2016, 12, 26) + timedelta(weeks=offset) for offset in range(53)
    ]
    assert days == [date(2016, 1, 1) + timedelta(offset) for offset in range(366)]
    assert months == [date(2017, month, 1) for month in range(1, 13)]
    assert len(weeks_2012) == 54


def test_date_bucket_rejects_unknown_grain():
    with pytest.raises(ValueError, match="grain"):
        dates.date_bucket("at", "fortnight")
