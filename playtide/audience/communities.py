"""Community detection for forum users and games, and community-based game recommendations."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.operators.communities import bipartite_communities, seeded_communities
from playtide.operators.joins import lookup_join, force_shuffle_join
from playtide.operators.ranking import number_rows, top_k
from playtide.plans.catalog import Catalog
from playtide.plans.feeds import REPORT
from playtide.session import materialize

# Number of user segments for recommendations: slightly more than the number of genres in the catalog.
SEGMENTS = 32

_GLOBAL_RANKING = "everyone"

# Approximate number of top-ranked rows to broadcast across all rankings, regardless of user and game counts.
_TOP_ROWS = 10_000


def distinct_interactions(forum_events: DataFrame) -> DataFrame:
    """Return distinct user-game pairs, so that a bot's repeated posts on a game count only once."""
    return materialize(forum_events.select("usuario_id", "appid").dropna().distinct())


def detect_game_communities(forum_events: DataFrame, catalog: Catalog) -> DataFrame:
    """Assign each game a `community` and add the community's size, `main_genre` and `main_genre_share`.

    A community is identified by an appid. A game that shares no users with another forms a singleton community.
    Genres are weighted by their games' user counts, and games without a genre are excluded from the share.
    """
    assignments = bipartite_communities(
        distinct_interactions(forum_events), "usuario_id", "appid"
    ).items
    games = materialize(
        forum_events.select("appid")
        .dropna()
        .distinct()
        .join(force_shuffle_join(assignments), "appid", "left")
        .select(
            "appid",
            F.zeroifnull("degree").alias("n_users"),
            F.coalesce("community", "appid").alias("community"),
        )
        .join(force_shuffle_join(catalog.current("genero")), "appid", "left")
    )
    weight = F.when(F.isnotnull("genero"), F.col("n_users"))
    top_genre = F.min(
        F.when(F.isnotnull("genero"), F.struct(-F.col("n_users"), "genero"))
    )
    summary = (
        games.groupBy("community", "genero")
        .agg(F.count("*").alias("n_games"), F.sum("n_users").alias("n_users"))
        .groupBy("community")
        .agg(
            F.sum("n_games").alias("community_games"),
            top_genre["genero"].alias("main_genre"),
            F.try_divide(F.max(weight), F.sum(weight)).alias("main_genre_share"),
        )
    )
    return lookup_join(games, force_shuffle_join(summary), ["community"])


def recommend_games(
    forum_events: DataFrame, cutoff: datetime, n: int = 10, k: int = SEGMENTS
) -> DataFrame:
    """Recommend the `n` highest-scoring unseen games to each user active before `cutoff`.

    Report events do not signal interest and are excluded. A game's score is its user count in the user's community,
    smoothed with its average over all `k` communities. The top `n` is exact without scoring every pair: a user who
    has interacted with `d` games only needs the first `n + d` positions of the community and global rankings.
    """
    is_not_report = ~F.col("tipo_interaccion").eqNullSafe(REPORT)
    interactions = distinct_interactions(
        forum_events.filter(is_not_report & (F.col("event_ts") < cutoff))
    )
    users, games = seeded_communities(interactions, "usuario_id", "appid", k)
    users = users.withColumn("ranking", F.col("community").cast("string"))
    global_scores = games.select("appid", (F.col("degree") / k).alias("score"))
    community_scores = (
        lookup_join(
            interactions,
            force_shuffle_join(users.filter(F.isnotnull("ranking"))),
            ["usuario_id"],
            "inner",
        )
        .groupBy("ranking", "appid")
        .count()
        .join(force_shuffle_join(global_scores), "appid")
        .select("ranking", "appid", (F.col("count") + F.col("score")).alias("score"))
    )
    sort_order = [F.desc("score"), "appid"]
    scores = community_scores.unionByName(
        global_scores.withColumn("ranking", F.lit(_GLOBAL_RANKING))
    )
    rankings = number_rows(scores, sort_order, "position", groups=["ranking"])
    depth = (F.col("degree") + n).alias("depth")
    lookups = users.select(
        "usuario_id",
        depth,
        F.explode(F.array("ranking", F.lit(_GLOBAL_RANKING))).alias("ranking"),
    )
    candidates = (
        _join_top_ranked(lookups, rankings, top=_TOP_ROWS // (k + 1) + 1)
        .groupBy("usuario_id", "appid")
        .agg(F.max("score").alias("score"))
        .join(force_shuffle_join(interactions), ["usuario_id", "appid"], "left_anti")
    )
    return top_k(candidates, ["usuario_id"], sort_order, n).select(
        "usuario_id", "place", "appid", "score"
    )


def _join_top_ranked(lookups: DataFrame, rankings: DataFrame, top: int) -> DataFrame:
    """Join each row of `lookups` to the first `depth` positions of its `ranking`.

    Every user needs the leading positions, making them hot keys, so positions up to `top` are broadcast to avoid
    skew. The remaining positions use a shuffle join.
    """
    join_keys = ["ranking", "position"]
    in_top = F.col("position") <= top
    head = lookups.withColumn(
        "position", F.explode(F.sequence(F.lit(1), F.least("depth", F.lit(top))))
    )
    tail = lookups.filter(F.col("depth") > top).withColumn(
        "position", F.explode(F.sequence(F.lit(top + 1), "depth"))
    )
    return head.join(F.broadcast(rankings.filter(in_top)), join_keys).unionByName(
        lookup_join(
            tail, force_shuffle_join(rankings.filter(~in_top)), join_keys, "inner"
        )
    )
