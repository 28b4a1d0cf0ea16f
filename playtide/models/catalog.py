"""Catalog models: critic score estimation and game segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.models.linear import fit_linear
from playtide.plans.catalog import get_latest_facts
from playtide.session import materialize

SCORE_RANGE = (1, 100)


def game_features() -> dict[str, Column]:
    """Return positive review percentage and log-scaled price, playtime and review count. Negative values become null."""

    def null_if_negative(name: str) -> Column:
        return F.when(F.col(name) >= 0, F.col(name).cast("double"))

    skewed_cols = ("price", "average_playtime_forever", "num_reviews_total")
    return {"pct_pos_total": null_if_negative("pct_pos_total")} | {
        name: F.log1p(null_if_negative(name)) for name in skewed_cols
    }


def estimate_critic_scores(facts: DataFrame, holdout_every: int = 5) -> DataFrame:
    """Predict an `estimated_score` for every game with a model trained on rated games.

    Rated games whose key is divisible by `holdout_every` are held out for evaluation.
    """
    min_score, max_score = SCORE_RANGE
    known_score = F.when(
        F.col("metacritic_score").between(min_score, max_score),
        F.col("metacritic_score"),
    )
    is_holdout = F.col("juego_key") % holdout_every == 0
    role = (
        F.when(known_score.isNull(), "unrated")
        .when(is_holdout, "holdout")
        .otherwise("train")
    )
    games = get_latest_facts(facts).withColumns(
        {"role": role, "known_score": known_score}
    )
    train_df = games.filter(F.col("role") == "train")
    model = fit_linear(
        train_df,
        game_features(),
        F.col("known_score"),
        default=(min_score + max_score) / 2,
    )
    estimate = F.least(
        F.greatest(model.predict(game_features()), F.lit(min_score)), F.lit(max_score)
    )
    return games.select(
        "juego_key", "role", "known_score", estimate.alias("estimated_score")
    )


def segment_games(facts: DataFrame, k: int = 8, seed: int = 0) -> DataFrame:
    """Assign each game a `segment` using k-means on standardized features. Games with missing features are dropped."""
    features = game_features()
    games = materialize(
        get_latest_facts(facts)
        .withColumns(features)
        .select("juego_key", "fact_id", *features)
        .dropna()
    )
    stats = games.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in features]
    ).first()
    scaled = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(features, stats, strict=True)
        if stddev
    ]
    if not scaled:
        return games.select("juego_key", "fact_id", F.lit(0).alias("segment"))
    features_df = games.withColumn("features", array_to_vector(F.array(*scaled)))
    # The block solver fails when there are fewer than k distinct points.
    model = KMeans(
        k=k, seed=seed, tol=0.02, maxIter=50, solver="row", predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).select("juego_key", "fact_id", "segment")
