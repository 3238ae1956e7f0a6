"""Models trained on the event log with Spark ML.

* churn: which signed-in users will cancel (label: a 'Cancellation
  Confirmation' event);
* paid upgrade: which free listeners will move to paid (label: a change
  from free to paid in the log);
* recommendations: ten unplayed catalog songs per listener from implicit
  play counts, by alternating least squares.

Features are per-user aggregates of the log (one map-side combined
aggregation); for users with a label only their events before it count, and
pages that give the label away are left out. Training and scoring run on
executors; only model coefficients reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.timeparts import epoch_ms_to_date
from starmart.operators.joins import lookup_join
from starmart.operators.keys import with_dense_key
from starmart.operators.products import largest_products
from starmart.operators.topk import top_k_per_group
from starmart.plans import activity, star
from starmart.session import work_dir

CANCELLED = "Cancellation Confirmation"
COUNTED_PAGES = ["Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert",
                 "Error", "Help", "Settings", "Home", "Logout", "About", "Downgrade",
                 "Submit Downgrade", "Upgrade", "Submit Upgrade"]


def _page_count(page: str) -> Column:
    return F.count_if(F.col("page") == page).alias("n_" + page.lower().replace(" ", "_"))


def user_features(events: DataFrame, pages: list[str]) -> DataFrame:
    """Per-user activity features (``userId`` plus numeric columns)."""
    e = events.withColumn("_day", epoch_ms_to_date("ts"))
    agg = e.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count("artist").alias("n_plays"),
        F.count_distinct("sessionId").alias("n_sessions"),
        F.count_distinct("_day").alias("active_days"),
        ((F.max("ts") - F.min("ts")) / 86_400_000.0).alias("span_days"),
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("listen_seconds"),
        F.avg((F.col("level") == "paid").cast("double")).alias("paid_share"),
        *[_page_count(p) for p in pages])
    return agg.withColumn("plays_per_session", F.col("n_plays") / F.col("n_sessions"))


def _feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("userId", "label")]


def _events_before(events: DataFrame, cut: DataFrame) -> DataFrame:
    """Each user's events before their ``cut_ts`` (all events without one)."""
    joined = lookup_join(events, cut.withColumnRenamed("userId", "_cut_user"),
                         ["userId"], ["_cut_user"], "left")
    return (joined.where(F.col("cut_ts").isNull() | (F.col("ts") < F.col("cut_ts")))
            .drop("_cut_user", "cut_ts"))


def train_classifier(data: DataFrame) -> PipelineModel:
    """Fit a class-balanced logistic regression on ``label`` and the features."""
    features = _feature_columns(data)
    filled = data.fillna(0.0, subset=features)
    pos = filled.agg(F.avg("label")).first()[0] or 0.0
    weighted = filled.withColumn(
        "_w", F.when(F.col("label") == 1, F.lit(0.5 / max(pos, 1e-9)))
        .otherwise(F.lit(0.5 / max(1.0 - pos, 1e-9))))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="label", weightCol="_w",
                           regParam=0.05, maxIter=50),
    ])
    return pipeline.fit(weighted)


def score(model: PipelineModel, data: DataFrame, score_name: str) -> DataFrame:
    """``user_id``, ``label`` and the model's probability of label 1."""
    filled = data.fillna(0.0, subset=_feature_columns(data))
    return model.transform(filled).select(
        F.col("userId").alias("user_id"), F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias(score_name))


def _fit_and_score(data: DataFrame, score_name: str) -> DataFrame:
    return score(train_classifier(data), data, score_name)


def churn_training_set(events: DataFrame) -> DataFrame:
    signed_in = events.where(F.col("userId").isNotNull())
    cut = (signed_in.where(F.col("page") == CANCELLED)
           .groupBy("userId").agg(F.min("ts").alias("cut_ts")))
    before = _events_before(signed_in.where(~F.col("page").isin("Cancel", CANCELLED)), cut)
    feats = user_features(before, COUNTED_PAGES)
    labels = cut.select("userId", F.lit(1.0).alias("label"))
    return (feats.join(labels, "userId", "left")
            .withColumn("label", F.coalesce("label", F.lit(0.0))))


def predict_churn(events: DataFrame) -> DataFrame:
    """Churn score (probability of cancelling) of every signed-in user.

    Columns: user_id, churned (1 if the user cancelled), churn_score.
    """
    scored = _fit_and_score(churn_training_set(events), "churn_score")
    return scored.withColumnRenamed("label", "churned")


def upgrade_training_set(events: DataFrame) -> DataFrame:
    signed_in = events.where(F.col("userId").isNotNull())
    upgrades = (activity.user_level_changes(signed_in)
                .where((F.col("from_level") == "free") & (F.col("to_level") == "paid")))
    cut = upgrades.groupBy(F.col("user_id").alias("userId")).agg(
        F.min(F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00")
                              .cast("timestamp_ntz"), F.col("changed_at"))).alias("cut_ts"))
    free = signed_in.where((F.col("level") == "free")
                           & ~F.col("page").isin("Upgrade", "Submit Upgrade"))
    before = _events_before(free, cut)
    pages = [p for p in COUNTED_PAGES if p not in ("Upgrade", "Submit Upgrade")]
    feats = user_features(before, pages)
    labels = cut.select("userId", F.lit(1.0).alias("label"))
    return (feats.join(labels, "userId", "left")
            .withColumn("label", F.coalesce("label", F.lit(0.0))))


def predict_paid_upgrade(events: DataFrame) -> DataFrame:
    """Upgrade score of every listener seen on the free level.

    Columns: user_id, upgraded (1 if the log shows a move to paid),
    upgrade_score. Features come from the user's free-level events before
    the first upgrade.
    """
    scored = _fit_and_score(upgrade_training_set(events), "upgrade_score")
    return scored.withColumnRenamed("label", "upgraded")


def play_counts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """(userId, song_id, plays): implicit feedback from plays matched to the catalog."""
    p = (star.plays(events).where(F.col("userId").isNotNull())
         .groupBy("userId", "song", "artist").agg(F.count(F.lit(1)).alias("plays")))
    keys = star.catalog_keys(catalog).where(F.col("song_id").isNotNull())
    matched = lookup_join(p, keys, ["song", "artist"], ["_title", "_artist_name"], "inner")
    return matched.groupBy("userId", "song_id").agg(F.sum("plays").alias("plays"))


def recommend_songs(events: DataFrame, catalog: DataFrame, k: int = 10, rank: int = 8,
                    reg_param: float = 0.1, alpha: float = 10.0, max_iter: int = 15,
                    seed: int = 42) -> DataFrame:
    """Top ``k`` catalog songs each listener has not played, by implicit ALS.

    Exact per user: the result is that of scoring every listener against every
    song, but songs that can't reach a listener's best ten are not tried.
    Listeners without any play matching the catalog get the most played
    songs. Columns: user_id, rank, song_id, score.
    """
    work_dir(events.sparkSession)  # ALS checkpoints its factors there
    counts = play_counts(events, catalog).checkpoint()
    items = with_dense_key(counts.select("song_id").distinct(), "item", ["song_id"])
    ratings = counts.join(items, "song_id").select(
        F.col("userId").alias("user"), "item", F.col("plays").cast("float").alias("plays"))
    model = ALS(userCol="user", itemCol="item", ratingCol="plays", implicitPrefs=True,
                rank=rank, maxIter=max_iter, regParam=reg_param, alpha=alpha, seed=seed,
                coldStartStrategy="drop", checkpointInterval=5).fit(ratings)
    unplayed = largest_products(model.userFactors, model.itemFactors, ratings.select("user", "item"), k)
    top = top_k_per_group(unplayed, ["user"], k, [F.desc("score"), F.asc("item")])
    known = (top.join(items, "item")
             .select(F.col("user").alias("user_id"), "rank", "song_id",
                     F.col("score").cast("double").alias("score")))
    newcomers = _popular_for_newcomers(events, counts, k)
    return known if newcomers is None else known.unionByName(newcomers)


def _popular_for_newcomers(events: DataFrame, counts: DataFrame, k: int) -> DataFrame | None:
    """Listeners none of whose plays match the catalog get the k most played songs.

    They have played no catalog song, so every popular song is unplayed for
    them; the score is the song's share of matched plays.
    """
    total = counts.agg(F.sum("plays")).first()[0] or 0
    popular = (counts.groupBy("song_id").agg(F.sum("plays").alias("n"))
               .orderBy(F.desc("n"), F.asc("song_id")).limit(k).collect())
    listeners = (star.plays(events).where(F.col("userId").isNotNull())
                 .select(F.col("userId").alias("user_id")).distinct())
    newcomers = listeners.join(counts.select(F.col("userId").alias("user_id")).distinct(),
                               "user_id", "left_anti")
    if not popular:
        return None
    picks = F.array(*[F.struct(F.lit(i + 1).alias("rank"), F.lit(r["song_id"]).alias("song_id"),
                               F.lit(r["n"] / total).cast("double").alias("score"))
                      for i, r in enumerate(popular)])
    return (newcomers.select("user_id", F.inline(picks))
            .select("user_id", F.col("rank").cast("int").alias("rank"), "song_id", "score"))


