"""Table definitions of the staging tables and the star schema.

Each :class:`TableSpec` carries the Spark schema, the columns that must not be
NULL, per-column character limits, and the physical layout used when the
table is written (the column the files are range-partitioned and sorted by).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    not_null: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    sort_key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(ddl: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in ddl])


S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
NTZ = T.TimestampNTZType()

STAGING_SONGS = TableSpec(
    "staging_songs",
    _schema([
        ("num_songs", I), ("artist_id", S), ("artist_latitude", D),
        ("artist_longitude", D), ("artist_location", S), ("artist_name", S),
        ("song_id", S), ("title", S), ("duration", D), ("year", I),
    ]),
)

STAGING_LOGS = TableSpec(
    "staging_logs",
    _schema([
        ("artist", S), ("auth", S), ("firstName", S), ("gender", S),
        ("itemInSession", I), ("lastName", S), ("length", D), ("level", S),
        ("location", S), ("method", S), ("page", S), ("registration", L),
        ("sessionId", I), ("song", S), ("status", I), ("ts", L),
        ("userAgent", S), ("userId", I),
    ]),
    max_lengths={"gender": 1},
)

SONGPLAYS = TableSpec(
    "songplays",
    _schema([
        ("songplay_id", L), ("start_time", NTZ), ("user_id", I), ("level", S),
        ("song_id", S), ("artist_id", S), ("session_id", I), ("location", S),
        ("user_agent", S),
    ]),
    not_null=("songplay_id", "start_time", "user_id"),
    sort_key=("start_time",),
)

USERS = TableSpec(
    "users",
    _schema([("user_id", I), ("first_name", S), ("last_name", S),
             ("gender", S), ("level", S)]),
    not_null=("user_id",),
    max_lengths={"gender": 1},
    sort_key=("user_id",),
)

SONGS = TableSpec(
    "songs",
    _schema([("song_id", S), ("title", S), ("artist_id", S), ("year", I),
             ("duration", D)]),
    not_null=("song_id",),
    sort_key=("song_id",),
)

ARTISTS = TableSpec(
    "artists",
    _schema([("artist_id", S), ("name", S), ("location", S),
             ("latitude", D), ("longitude", D)]),
    not_null=("artist_id",),
    sort_key=("artist_id",),
)

TIME = TableSpec(
    "time",
    _schema([("start_time", NTZ), ("hour", I), ("day", I), ("week", I),
             ("month", I), ("year", I), ("weekday", I)]),
    not_null=("start_time",),
    sort_key=("start_time",),
)

STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = (STAGING_SONGS, STAGING_LOGS) + STAR_TABLES

# Names of the staged tables as they are delivered in a data folder.
CATALOG_TABLE = "song_catalog"
EVENTS_TABLE = "listen_events"
