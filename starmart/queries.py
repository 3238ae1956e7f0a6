"""Named queries over a data folder: each takes ``(spark, folder)``.

The folder holds the delivered tables as ``<name>.parquet``: the staged
``listen_events`` and ``song_catalog``, the raw ``song_files``,
``log_lines`` and ``log_paths``, and ``play_history`` (fact rows of an
earlier load). Each function reads what it needs and returns a DataFrame;
nothing is collected here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.plans import activity, approximate, artists, audience, business, catalog_carry, catalog_changes, models
from starmart.plans import catalog_quality as cq
from starmart.plans import constraints, daily_loads, log_audit, session_graph, star, star_reports, stored_star, warehouse
from starmart.plans import listening as ls
from starmart.session import fresh_location
from starmart.sources.tables import listen_events, read_table, song_catalog


def _ev(spark: SparkSession, folder: str) -> DataFrame:
    return listen_events(spark, folder)


def _cat(spark: SparkSession, folder: str) -> DataFrame:
    return song_catalog(spark, folder)


# star schema ---------------------------------------------------------------

def dim_users(spark, folder):
    return star.users(_ev(spark, folder))


def dim_songs(spark, folder):
    return star.songs(_cat(spark, folder))


def dim_artists(spark, folder):
    return star.artists(_cat(spark, folder))


def dim_time(spark, folder):
    return star.time(_ev(spark, folder))


def fact_songplays(spark, folder):
    return star.songplays(_ev(spark, folder), _cat(spark, folder))


def top_played_songs(spark, folder):
    return star_reports.top_played_songs(_ev(spark, folder), _cat(spark, folder))


def user_level_distribution(spark, folder):
    return star_reports.user_level_distribution(_ev(spark, folder))


def plays_by_release_year(spark, folder):
    return star_reports.plays_by_release_year(_ev(spark, folder), _cat(spark, folder))


def plays_by_artist_location(spark, folder):
    return star_reports.plays_by_artist_location(_ev(spark, folder), _cat(spark, folder))


# event-log reports ----------------------------------------------------------

def plays_by_hour(spark, folder):
    return ls.plays_by_hour(_ev(spark, folder))


def plays_by_weekday(spark, folder):
    return ls.plays_by_weekday(_ev(spark, folder))


def hourly_plays_by_level(spark, folder):
    return ls.hourly_plays_by_level(_ev(spark, folder))


def daily_plays(spark, folder):
    return ls.daily_plays(_ev(spark, folder))


def daily_active_users(spark, folder):
    return ls.daily_active_users(_ev(spark, folder))


def new_listeners_per_day(spark, folder):
    return ls.new_listeners_per_day(_ev(spark, folder))


def top_songs_per_day(spark, folder):
    return ls.top_songs_per_day(_ev(spark, folder))


def top_artists(spark, folder):
    return ls.top_artists(_ev(spark, folder))


def top_songs_per_level(spark, folder):
    return ls.top_songs_per_level(_ev(spark, folder))


def plays_per_level(spark, folder):
    return ls.plays_per_level(_ev(spark, folder))


def plays_by_listener_location(spark, folder):
    return ls.plays_by_listener_location(_ev(spark, folder))


def user_agent_share(spark, folder):
    return ls.user_agent_share(_ev(spark, folder))


def page_event_counts(spark, folder):
    return ls.page_event_counts(_ev(spark, folder))


def top_listeners(spark, folder):
    return ls.top_listeners(_ev(spark, folder))


def user_play_counts(spark, folder):
    return ls.user_play_counts(_ev(spark, folder))


def listening_time_per_user(spark, folder):
    return ls.listening_time_per_user(_ev(spark, folder))


def repeat_listens(spark, folder):
    return ls.repeat_listens(_ev(spark, folder))


def session_summary(spark, folder):
    return ls.session_summary(_ev(spark, folder))


def churned_users(spark, folder):
    return ls.churned_users(_ev(spark, folder))


def weekly_retention_cohorts(spark, folder):
    return ls.weekly_retention_cohorts(_ev(spark, folder))


def dedupe_events(spark, folder):
    return ls.dedupe_events(_ev(spark, folder))


# catalog and lookup quality --------------------------------------------------

def catalog_match_fanout(spark, folder):
    return cq.catalog_match_fanout(_ev(spark, folder), _cat(spark, folder))


def unmatched_play_share_daily(spark, folder):
    return cq.unmatched_play_share_daily(_ev(spark, folder), _cat(spark, folder))


def top_unmatched_songs(spark, folder):
    return cq.top_unmatched_songs(_ev(spark, folder), _cat(spark, folder))


def songs_never_played(spark, folder):
    return cq.songs_never_played(_ev(spark, folder), _cat(spark, folder))


def catalog_songs_by_decade(spark, folder):
    return cq.catalog_songs_by_decade(_cat(spark, folder))


def catalog_duplicate_songs(spark, folder):
    return cq.catalog_duplicate_songs(_cat(spark, folder))


def artist_identity_conflicts(spark, folder):
    return cq.artist_identity_conflicts(_cat(spark, folder))


def near_miss_matches(spark, folder):
    return cq.near_miss_matches(_ev(spark, folder), _cat(spark, folder))


def double_loaded_plays(spark, folder):
    return cq.double_loaded_plays(read_table(spark, folder, "play_history"))


# ordered activity, session graph and estimates --------------------------------

def user_level_changes(spark, folder):
    return activity.user_level_changes(_ev(spark, folder))


def inferred_sessions(spark, folder):
    return activity.gap_sessions(_ev(spark, folder))


def song_skip_rates(spark, folder):
    return activity.song_skip_rates(_ev(spark, folder))


def co_played_song_pairs(spark, folder):
    return session_graph.co_played_song_pairs(_ev(spark, folder))


def song_transition_rank(spark, folder):
    return session_graph.song_transition_rank(_ev(spark, folder))


def approx_daily_active_users(spark, folder):
    return approximate.approx_daily_active_users(_ev(spark, folder))


def approx_distinct_listeners_per_song(spark, folder):
    return approximate.approx_distinct_listeners_per_song(_ev(spark, folder))


def approx_plays_per_user_quantiles(spark, folder):
    return approximate.approx_plays_per_user_quantiles(_ev(spark, folder))


def approx_top_songs(spark, folder):
    return approximate.approx_top_songs(_ev(spark, folder))


# profiles, charts and session lengths --------------------------------------------

def user_profile_history(spark, folder):
    return audience.user_profile_history(_ev(spark, folder))


def upgrade_funnel(spark, folder):
    return business.upgrade_funnel(_ev(spark, folder))


def artist_payout_shares(spark, folder):
    return business.artist_payout_shares(_ev(spark, folder))


def peak_concurrent_streams(spark, folder):
    return business.peak_concurrent_streams(_ev(spark, folder))


def unified_artists(spark, folder):
    return artists.unified_artists(_cat(spark, folder))


def similar_artists(spark, folder):
    return artists.similar_artists(_ev(spark, folder))


def weekly_song_chart(spark, folder):
    return audience.weekly_song_chart(_ev(spark, folder))


def session_length_distribution(spark, folder):
    return audience.session_length_distribution(_ev(spark, folder))


def artist_plays_per_level(spark, folder):
    return audience.artist_plays_per_level(_ev(spark, folder))


# stored star tables and catalog changes -------------------------------------------

def _stored_star(spark, folder):
    return [read_table(spark, folder, t) for t in ("play_history", "star_songs", "star_artists", "star_users")]


def stored_star_reports(spark, folder):
    return stored_star.stored_star_reports(*_stored_star(spark, folder))


def validate_star_tables(spark, folder):
    return stored_star.validate_star_tables(*_stored_star(spark, folder))


def apply_catalog_changes(spark, folder):
    """The staged catalog with all changes applied, written to a new database."""
    db = warehouse.new_database(spark, "apply_catalog_changes")
    return catalog_changes.apply_catalog_changes(
        _cat(spark, folder), read_table(spark, folder, "catalog_changes"), db)


def catalog_location_cleanup(spark, folder):
    return catalog_changes.catalog_location_cleanup(
        _cat(spark, folder), read_table(spark, folder, "catalog_changes"))


def song_files_closing_gaps(spark, folder):
    return cq.song_files_closing_gaps(_ev(spark, folder), _cat(spark, folder), _song_files(spark, folder))


# models -----------------------------------------------------------------------

def predict_churn(spark, folder):
    return models.predict_churn(_ev(spark, folder))


def predict_paid_upgrade(spark, folder):
    return models.predict_paid_upgrade(_ev(spark, folder))


def recommend_songs(spark, folder):
    return models.recommend_songs(_ev(spark, folder), _cat(spark, folder))


# streaming --------------------------------------------------------------------
# Each stream reads the delivered table as arriving Parquet files, runs until
# everything available is processed, and returns what its sink holds.

def _stream_places(spark, label):
    base = fresh_location(spark, label)
    return f"{base}/out", f"{base}/checkpoint"


def _table_glob(folder, name):
    """A pattern that only matches the table: streams read folders and patterns, not a file."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def _finish(query):
    query.awaitTermination()


STREAM_SONG_PLAY_COUNTS_SQL = """
SELECT song, artist, COUNT(*) AS play_count FROM listen_events
WHERE artist IS NOT NULL GROUP BY song, artist
"""

STREAM_HOURLY_PLAYS_SQL = """
SELECT date_trunc('hour', make_timestamp((ts // 1000) * 1000000)) AS hour_start,
       COUNT(*) AS play_count
FROM listen_events WHERE artist IS NOT NULL GROUP BY 1
"""


# reference SQL (DuckDB, tables registered as views under their names) -------

REFERENCE_SQL = {
    "upgrade_funnel": business.UPGRADE_FUNNEL_SQL,
    "artist_payout_shares": business.ARTIST_PAYOUT_SHARES_SQL,
    "peak_concurrent_streams": business.PEAK_CONCURRENT_STREAMS_SQL,
    "unified_artists": artists.UNIFIED_ARTISTS_SQL,
    "similar_artists": artists.SIMILAR_ARTISTS_SQL,
    "dim_users": star.DIM_USERS_SQL,
    "dim_songs": star.DIM_SONGS_SQL,
    "dim_artists": star.DIM_ARTISTS_SQL,
    "dim_time": star.DIM_TIME_SQL,
    "top_played_songs": star_reports.TOP_PLAYED_SONGS_SQL,
    "user_level_distribution": star_reports.USER_LEVEL_DISTRIBUTION_SQL,
    "plays_by_release_year": star_reports.PLAYS_BY_RELEASE_YEAR_SQL,
    "plays_by_artist_location": star_reports.PLAYS_BY_ARTIST_LOCATION_SQL,
    "plays_by_hour": ls.PLAYS_BY_HOUR_SQL,
    "plays_by_weekday": ls.PLAYS_BY_WEEKDAY_SQL,
    "hourly_plays_by_level": ls.HOURLY_PLAYS_BY_LEVEL_SQL,
    "daily_plays": ls.DAILY_PLAYS_SQL,
    "daily_active_users": ls.DAILY_ACTIVE_USERS_SQL,
    "new_listeners_per_day": ls.NEW_LISTENERS_PER_DAY_SQL,
    "top_songs_per_day": ls.TOP_SONGS_PER_DAY_SQL,
    "top_artists": ls.TOP_ARTISTS_SQL,
    "top_songs_per_level": ls.TOP_SONGS_PER_LEVEL_SQL,
    "plays_per_level": ls.PLAYS_PER_LEVEL_SQL,
    "plays_by_listener_location": ls.PLAYS_BY_LISTENER_LOCATION_SQL,
    "user_agent_share": ls.USER_AGENT_SHARE_SQL,
    "page_event_counts": ls.PAGE_EVENT_COUNTS_SQL,
    "top_listeners": ls.TOP_LISTENERS_SQL,
    "user_play_counts": ls.USER_PLAY_COUNTS_SQL,
    "listening_time_per_user": ls.LISTENING_TIME_PER_USER_SQL,
    "repeat_listens": ls.REPEAT_LISTENS_SQL,
    "session_summary": ls.SESSION_SUMMARY_SQL,
    "churned_users": ls.CHURNED_USERS_SQL,
    "weekly_retention_cohorts": ls.WEEKLY_RETENTION_COHORTS_SQL,
    "dedupe_events": ls.DEDUPE_EVENTS_SQL,
    "catalog_match_fanout": cq.CATALOG_MATCH_FANOUT_SQL,
    "unmatched_play_share_daily": cq.UNMATCHED_PLAY_SHARE_DAILY_SQL,
    "top_unmatched_songs": cq.TOP_UNMATCHED_SONGS_SQL,
    "songs_never_played": cq.SONGS_NEVER_PLAYED_SQL,
    "catalog_songs_by_decade": cq.CATALOG_SONGS_BY_DECADE_SQL,
    "catalog_duplicate_songs": cq.CATALOG_DUPLICATE_SONGS_SQL,
    "artist_identity_conflicts": cq.ARTIST_IDENTITY_CONFLICTS_SQL,
    "near_miss_matches": cq.NEAR_MISS_MATCHES_SQL,
    "double_loaded_plays": cq.DOUBLE_LOADED_PLAYS_SQL,
    "user_level_changes": activity.USER_LEVEL_CHANGES_SQL,
    "inferred_sessions": activity.GAP_SESSIONS_SQL,
    "song_skip_rates": activity.SONG_SKIP_RATES_SQL,
    "co_played_song_pairs": session_graph.CO_PLAYED_SONG_PAIRS_SQL,
    "approx_top_songs": approximate.APPROX_TOP_SONGS_SQL,
    "user_profile_history": audience.USER_PROFILE_HISTORY_SQL,
    "weekly_song_chart": audience.WEEKLY_SONG_CHART_SQL,
    "session_length_distribution": audience.SESSION_LENGTH_DISTRIBUTION_SQL,
    "artist_plays_per_level": audience.ARTIST_PLAYS_PER_LEVEL_SQL,
    "stored_star_reports": stored_star.STORED_STAR_REPORTS_SQL,
    "validate_star_tables": stored_star.VALIDATE_STAR_TABLES_SQL,
    "apply_catalog_changes": catalog_changes.APPLY_CATALOG_CHANGES_SQL,
    "catalog_location_cleanup": catalog_changes.CATALOG_LOCATION_CLEANUP_SQL,
}


# loading, validation and refresh ----------------------------------------------

def _song_files(spark, folder):
    return read_table(spark, folder, "song_files")


def _log_lines(spark, folder):
    return read_table(spark, folder, "log_lines")


def check_staging_constraints(spark, folder):
    return constraints.check_staging_constraints(_ev(spark, folder))


REFERENCE_SQL["check_staging_constraints"] = constraints.CHECK_STAGING_CONSTRAINTS_SQL
