"""Joins on time: the latest reading before an event, within a window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def latest_before(events: DataFrame, readings: DataFrame, place: str, series: list[str], time: str,
                  within: int) -> DataFrame:
    """Each event with the latest reading of each series at its place, at most ``within`` earlier.

    ``time`` is a whole number in both tables, and a reading at the event's own time
    counts. ``readings`` has one row per place, series and time. Returns the events'
    columns, the series and ``reading``, a struct of the readings' other columns; an
    event without a reading of a series in the window has no row for it.

    Time is cut into buckets as long as the window. The reading looked for lies in
    the event's bucket or is the last one of the bucket before, so readings and events
    of one bucket are put in order once and never paired with each other. The readings
    are used three times, so they are computed once and kept in the checkpoint folder.
    """
    checkpoint_dir(readings.sparkSession)
    readings = readings.checkpoint()
    bucket = F.floor(F.col(time) / F.lit(within)).cast("long")
    others = [c for c in readings.columns if c not in (place, *series)]
    found = F.struct(F.col(time), *[F.col(c) for c in others if c != time])
    read = readings.select(place, *series, bucket.alias("__bucket"), found.alias("reading"))
    ends = read.groupBy(place, *series, "__bucket").agg(F.max("reading").alias("__before"))
    nothing = F.lit(None).cast(ends.schema["__before"].dataType)
    open_buckets = (ends.withColumn("__bucket", F.col("__bucket") + 1)
                    .unionByName(ends.withColumn("__before", nothing))
                    .groupBy(place, *series, "__bucket").agg(F.max("__before").alias("__before")))
    asked = events.select(F.struct(*events.columns).alias("__event"), F.col(place), bucket.alias("__bucket"))
    asked = asked.join(open_buckets, [place, "__bucket"])
    # At the same time, a reading comes before an event.
    in_order = read.withColumns({"__at": F.col(f"reading.{time}"), "__kind": F.lit(0)}).unionByName(
        asked.withColumns({"__at": F.col(f"__event.{time}"), "__kind": F.lit(1)}), allowMissingColumns=True)
    so_far = (Window.partitionBy(place, *series, "__bucket").orderBy("__at", "__kind")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    latest = F.coalesce(F.last("reading", ignorenulls=True).over(so_far), F.col("__before"))
    matched = in_order.select("__event", *series, latest.alias("reading")).where(
        F.col("__event").isNotNull() & (F.col(f"reading.{time}") >= F.col(f"__event.{time}") - within))
    return matched.select("__event.*", *series, "reading")
