"""Ships that wait for a berth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portlake.functions import parse_milestone


def waits(raw: DataFrame) -> DataFrame:
    """Distinct waits of raw berthings: call, facility, and from when until before when.

    Repeated rows and revisions of other columns add nothing.
    """
    return raw.select("IDAtracacao", "CDTUP", parse_milestone(F.col("DataChegada")).alias("arrived"),
                      parse_milestone(F.col("DataAtracacao")).alias("berthed")) \
        .where("CDTUP is not null and arrived < berthed").distinct()


def waiting_by_day(waits: DataFrame) -> DataFrame:
    """Ships, hours waited, and most ships at one moment, per facility and day.

    Waits are split at midnight.  Arrivals and departures are then added up per second, so
    the running count that finds a day's peak passes over 86,400 rows at most, however busy the
    facility is.
    """
    second = F.expr("INTERVAL 1 SECOND")
    days = F.sequence(F.to_date("arrived"), F.to_date(F.col("berthed") - second))
    parts = waits.select("CDTUP", "arrived", "berthed", F.explode(days).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    since = lambda t: F.timestamp_diff("SECOND", midnight, t)
    start, end = F.greatest(since(F.col("arrived")), F.lit(0)), F.least(since(F.col("berthed")), F.lit(86_400))
    events = parts.select("CDTUP", "day", F.explode(F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change"), (end - start).alias("seconds")),
        F.struct(end.alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("seconds")))).alias("e")).select("CDTUP", "day", "e.*")
    moments = events.groupBy("CDTUP", "day", "at").agg(
        F.sum("change").alias("change"), F.sum("seconds").alias("seconds"), F.count_if(F.col("change") > 0).alias("ships"))
    running = F.sum("change").over(Window.partitionBy("CDTUP", "day").orderBy("at"))
    return moments.withColumn("waiting", running).groupBy("CDTUP", "day").agg(
        F.sum("ships").alias("ships"), (F.sum("seconds") / 3600.0).alias("ship_hours"), F.max("waiting").alias("peak"))
