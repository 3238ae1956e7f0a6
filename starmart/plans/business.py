"""What subscriptions bring in, whom they pay, and how much streams at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.timeparts import epoch_ms_to_date, iso_week_monday
from starmart.plans.star import plays

UPGRADE_FUNNEL_SQL = """
WITH e AS (
    SELECT userId, min(ts) AS entered FROM listen_events
    WHERE userId IS NOT NULL AND page = 'Upgrade' AND level = 'free' GROUP BY userId),
s AS (
    SELECT e.userId, entered, min(l.ts) AS submitted FROM e LEFT JOIN listen_events l
    ON l.userId = e.userId AND l.page = 'Submit Upgrade' AND l.ts > entered GROUP BY e.userId, entered)
SELECT CAST(date_trunc('week', make_timestamp(entered * 1000)) AS DATE) AS week_start, count(*) AS viewed,
       count(submitted) AS submitted,
       count(*) FILTER (EXISTS (SELECT 1 FROM listen_events p WHERE p.userId = s.userId AND p.artist IS NOT NULL
                                AND p.level = 'paid' AND p.ts > s.submitted)) AS subscribed
FROM s GROUP BY 1
"""


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Free listeners who open the upgrade page, submit it, and then listen as subscribers.

    Each listener counts in the week of their first view. Whether one played
    as a subscriber after submitting follows from their last such play, so
    one aggregation finds first views and last plays.
    """
    page, level = F.col("page"), F.col("level")
    known = events.where(F.col("userId").isNotNull())
    viewers = known.groupBy("userId").agg(
        F.min(F.when((page == "Upgrade") & (level == "free"), F.col("ts"))).alias("entered"),
        F.max(F.when(F.col("artist").isNotNull() & (level == "paid"), F.col("ts"))).alias("last_paid_play")
    ).where("entered is not null")
    submits = known.where(page == "Submit Upgrade").select("userId", F.col("ts").alias("submit")).distinct()
    first = (viewers.join(submits, "userId").where("submit > entered")
             .groupBy("userId").agg(F.min("submit").alias("submit")))
    return (viewers.join(first, "userId", "left")
            .groupBy(iso_week_monday(epoch_ms_to_date("entered")).alias("week_start"))
            .agg(F.count("*").alias("viewed"), F.count("submit").alias("submitted"),
                 F.count_if(F.col("last_paid_play") > F.col("submit")).alias("subscribed")))


ARTIST_PAYOUT_SHARES_SQL = """
WITH c AS (
    SELECT CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month, userId, artist, count(*) AS n
    FROM listen_events WHERE artist IS NOT NULL AND userId IS NOT NULL AND level = 'paid' GROUP BY ALL),
u AS (SELECT month, userId, sum(n) AS total FROM c GROUP BY ALL),
m AS (SELECT month, sum(total) AS plays, count(*) AS users FROM u GROUP BY ALL)
SELECT month, artist, CAST(sum(n) AS BIGINT) AS plays, count(*) AS listeners, sum(n) / any_value(m.plays) AS pooled_share,
       sum(n / total) / any_value(m.users) AS listener_share
FROM c JOIN u USING (month, userId) JOIN m USING (month) GROUP BY month, artist
"""


def artist_payout_shares(events: DataFrame) -> DataFrame:
    """Each artist's share of a month's subscription money, split in two ways.

    ``pooled_share`` divides it by all paid plays together; ``listener_share``
    gives each listener an equal part, split by that listener's own plays.
    """
    month = F.trunc(epoch_ms_to_date("ts"), "month").alias("month")
    counts = (plays(events).where(F.col("userId").isNotNull() & (F.col("level") == "paid"))
              .groupBy(month, "userId", "artist").agg(F.count("*").alias("n")))
    users = counts.groupBy("month", "userId").agg(F.sum("n").alias("total"))
    months = users.groupBy("month").agg(F.sum("total").alias("month_plays"), F.count("*").alias("month_users"))
    artists = (counts.join(users, ["month", "userId"]).groupBy("month", "artist")
               .agg(F.sum("n").alias("plays"), F.count("*").alias("listeners"),
                    F.sum(F.col("n") / F.col("total")).alias("parts")))
    return artists.join(months, "month").select(
        "month", "artist", "plays", "listeners", (F.col("plays") / F.col("month_plays")).alias("pooled_share"),
        (F.col("parts") / F.col("month_users")).alias("listener_share"))


PEAK_CONCURRENT_STREAMS_SQL = """
WITH s AS (
    SELECT ts * 1000 AS a, ts * 1000 + CAST(round(length * 1000000) AS BIGINT) AS b
    FROM (SELECT DISTINCT * FROM listen_events) WHERE artist IS NOT NULL AND length > 0 AND isfinite(length)),
d AS (SELECT a, b, unnest(range(a // 86400000000, (b - 1) // 86400000000 + 1)) AS day FROM s WHERE b > a),
m AS (
    SELECT day, greatest(a, day * 86400000000) AS moment, 1 AS n FROM d
    UNION ALL SELECT day, b, -1 FROM d WHERE b < (day + 1) * 86400000000),
r AS (SELECT day, moment, sum(sum(n)) OVER (PARTITION BY day ORDER BY moment) AS running FROM m GROUP BY day, moment)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS day, CAST(running AS BIGINT) AS peak_streams,
       make_timestamp(moment) AS peak_at
FROM r QUALIFY row_number() OVER (PARTITION BY r.day ORDER BY running DESC, moment) = 1
"""


def peak_concurrent_streams(events: DataFrame, cell_s: int = 600) -> DataFrame:
    """The most songs that streamed at once on each day, and the first moment they did.

    Time is cut into cells of ``cell_s`` seconds, which must divide a day.
    A stream counts in each cell it touches, so every cell is counted on its
    own and no task gets a whole day.
    """
    width = cell_s * 1_000_000
    begin = F.col("ts") * 1000
    streams = (plays(events).where("length > 0 and length < double('infinity')").distinct()
               .select(begin.alias("begin"), (begin + F.round(F.col("length") * 1e6).cast("long")).alias("end"))
               .where("end > begin"))
    cell = F.explode(F.sequence(F.floor(F.col("begin") / width), F.floor((F.col("end") - 1) / width)))
    clipped = streams.select("begin", "end", cell.alias("cell"))
    ends_here = F.col("end") < (F.col("cell") + 1) * width
    steps = clipped.select("cell", F.inline(F.array(
        F.struct(F.greatest("begin", F.col("cell") * width).alias("at"), F.lit(1).alias("step")),
        F.struct(F.when(ends_here, F.col("end")).alias("at"), F.lit(-1).alias("step"))))).where("at is not null")
    running = F.sum("step").over(Window.partitionBy("cell").orderBy("at"))
    peaks = (steps.groupBy("cell", "at").agg(F.sum("step").alias("step"))
             .select("at", running.alias("streams")).where("streams > 0"))
    at = F.timestamp_add("MICROSECOND", F.col("at"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return (peaks.select(at.alias("at"), "streams").groupBy(F.to_date("at").alias("day"))
            .agg(F.max(F.col("streams")).alias("peak_streams"),
                 F.min_by("at", F.struct(-F.col("streams"), F.col("at"))).alias("peak_at")))
