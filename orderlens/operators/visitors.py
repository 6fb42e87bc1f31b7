"""How many visitors get from viewing to buying.

For every event the next event of the following step is looked up, with what
follows that one in turn. The earliest next event always leads on soonest, so no
other chain has to be tried. Lookups go hour by hour: inside an hour by a window,
beyond it through the first event of each later hour. So no task holds all events
of a busy visitor.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEPS = ("view", "click", "purchase")
HOUR = 3_600_000_000


def _with_next(events: DataFrame, step: str) -> DataFrame:
    """Add to each event ``later``: the time of the visitor's first later event of a step, then what that one's ``later`` held."""
    found = F.when(F.col("event_type") == step, F.concat(F.array("at"), "later"))
    inside = Window.partitionBy("user_id", "hour").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    beyond = Window.partitionBy("user_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("user_id", "hour").agg(F.min(found).alias("first")).select("user_id", "hour", F.min("first").over(beyond).alias("beyond"))
    near = events.withColumn("near", F.min(found).over(inside))
    return near.join(hours, ["user_id", "hour"]).select("user_id", "hour", "at", "event_type", F.coalesce("near", "beyond", F.array().cast("array<long>")).alias("later"))


def visitor_funnel(events: DataFrame, steps: tuple[str, ...] = STEPS, window: timedelta = timedelta(days=7)) -> DataFrame:
    """Visitors who reach each step, by the day on which they enter with an event of the first.

    A step is reached by one event of every step so far, each later than the one
    before, the last within ``window`` of the first. Other events in between
    don't matter. A visitor can enter on several days. Returns ``day``, ``step``
    from 1, ``event_type``, ``visitors`` and ``pct_of_entered``. Events without a
    time, visitor or type are ignored.
    """
    since = F.col("ts").cast("timestamp_ntz") - F.lit("1970-01-01").cast("timestamp_ntz")
    micros = (since.cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("long")
    known = events.filter(F.col("event_type").isin(*steps)).select("user_id", F.col("ts").cast("date").alias("day"), micros.alias("at"), "event_type").dropna().distinct()
    days = known.filter(F.col("event_type") == steps[0]).select("user_id", "at", "day").distinct()
    chained = known.select("user_id", F.floor(F.col("at") / HOUR).alias("hour"), "at", "event_type", F.array().cast("array<long>").alias("later"))
    for step in reversed(steps[1:]):
        chained = _with_next(chained, step)
    limit = F.col("at") + int(window.total_seconds() * 1_000_000)
    reached = 1 + F.size(F.filter("later", lambda at: at <= limit))
    entered = chained.filter(F.col("event_type") == steps[0]).join(days, ["user_id", "at"]).groupBy("day", "user_id").agg(F.max(reached).alias("reached"))
    counts = entered.groupBy("day").agg(*(F.count_if(F.col("reached") >= n).alias(f"step{n}") for n in range(1, len(steps) + 1)))
    rows = F.explode(F.array(*(F.struct(F.lit(n).alias("step"), F.lit(step).alias("event_type"), F.col(f"step{n}").alias("visitors")) for n, step in enumerate(steps, 1))))
    return counts.select("day", "step1", rows.alias("row")).select("day", "row.*", (100.0 * F.col("row.visitors") / F.col("step1")).alias("pct_of_entered"))


# The same funnel in DuckDB's dialect, for tests: every chain of events tried.
VISITOR_FUNNEL_SQL = """
WITH known AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
entered AS (
  SELECT CAST(v.ts AS DATE) AS day, v.user_id, max(c.ts IS NOT NULL) AS clicked, max(p.ts IS NOT NULL) AS bought
  FROM known v
  LEFT JOIN known c ON c.user_id = v.user_id AND c.event_type = 'click' AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 7 DAY
  LEFT JOIN known p ON p.user_id = v.user_id AND p.event_type = 'purchase' AND p.ts > c.ts AND p.ts <= v.ts + INTERVAL 7 DAY
  WHERE v.event_type = 'view' GROUP BY ALL
), counts AS (
  SELECT day, count(*) AS entered, unnest([1, 2, 3]) AS step, unnest(['view', 'click', 'purchase']) AS event_type,
         unnest([count(*), count(*) FILTER (clicked), count(*) FILTER (bought)]) AS visitors
  FROM entered GROUP BY day
)
SELECT day, step, event_type, visitors, 100.0 * visitors / entered AS pct_of_entered FROM counts
"""
