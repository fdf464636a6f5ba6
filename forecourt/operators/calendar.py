"""Build a contiguous date dimension with the calendar attributes that reports group by."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import calendar_date, date_id_from_date
from forecourt.operators.joins import lookup_join
from forecourt.schemas import SALE_DATE


def calendar(sales: DataFrame, stored_dates: DataFrame, key_offset: int) -> DataFrame:
    """Return one row per day from the earliest to the latest valid date id across both inputs.

    Stored dates keep their keys. New dates get keys greater than ``key_offset``, in date order.
    """
    date_ids = sales.select("date_id").union(stored_dates.select("date_id")).distinct()
    epoch_day = F.unix_date(calendar_date())
    min_day, max_day = date_ids.agg(F.min(epoch_day), F.max(epoch_day)).first()
    num_days = 0 if min_day is None else max_day - min_day + 1

    day = F.date_from_unix_date((F.col("id") + (min_day or 0)).cast("int"))
    days = sales.sparkSession.range(num_days).withColumn(
        "date_id", date_id_from_date(day)
    )
    return lookup_join(
        days, stored_dates.select("date_id", SALE_DATE.key), "date_id"
    ).select(
        F.coalesce(SALE_DATE.key, F.col("id") + 1 + key_offset).alias(SALE_DATE.key),
        "date_id",
        day.alias("calendar_date"),
        F.year(day).alias("calendar_year"),
        F.quarter(day).alias("calendar_quarter"),
        F.month(day).alias("calendar_month"),
        F.dayofmonth(day).alias("day_of_month"),
        (F.weekday(day) + 1).alias("iso_weekday"),
    )
