"""Counting staged rows that would break the star schema's constraints.

One pass over the staged events computes every rule's count as a
conditional count; the result has one row per rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECK_STAGING_CONSTRAINTS_SQL = """
SELECT 'gender_too_long' AS rule,
       COUNT(*) FILTER (WHERE length(gender) > 1) AS violations FROM listen_events
UNION ALL
SELECT 'play_without_user', COUNT(*) FILTER (WHERE artist IS NOT NULL AND userId IS NULL)
FROM listen_events
UNION ALL
SELECT 'play_without_ts', COUNT(*) FILTER (WHERE artist IS NOT NULL AND ts IS NULL)
FROM listen_events
"""


def check_staging_constraints(events: DataFrame) -> DataFrame:
    """Rows per rule: gender longer than one character, plays without user or ts."""
    play = F.col("artist").isNotNull()
    counts = events.agg(
        F.count_if(F.char_length("gender") > 1).alias("gender_too_long"),
        F.count_if(play & F.col("userId").isNull()).alias("play_without_user"),
        F.count_if(play & F.col("ts").isNull()).alias("play_without_ts"))
    return counts.unpivot([], ["gender_too_long", "play_without_user", "play_without_ts"],
                          "rule", "violations")
