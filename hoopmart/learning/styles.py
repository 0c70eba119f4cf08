"""Compare playing styles across player seasons using points, rebounds and assists per minute."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.models.star import PLAYER_SEASON_KEY
from hoopmart.operators.neighbours import nearest_neighbours
from hoopmart.storage.scratch import checkpoint

RATES = ("pts", "reb", "ast")
FEATURE_COLUMNS = [f"z_{name}" for name in RATES]


def build_profiles(clean_games: DataFrame, min_games: int = 5) -> DataFrame:
    """Compute z-scores of per-minute rates for player seasons with enough complete stat lines."""
    rates = checkpoint(
        clean_games.filter(F.col("min") > 0)
        .dropna(subset=RATES)
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            F.count("*").alias("games"),
            *[(F.sum(name) / F.sum("min")).alias(name) for name in RATES],
        )
        .filter(F.col("games") >= min_games)
    )
    rate_stats = rates.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in RATES]
    ).first()
    z_scores = [
        (
            (F.col(name) - mean) / stddev
            if stddev and stddev > 1e-12 * mean
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(RATES, rate_stats, strict=True)
    ]
    return rates.select(*PLAYER_SEASON_KEY, *z_scores).toDF(
        *PLAYER_SEASON_KEY, *FEATURE_COLUMNS
    )


def find_similar_seasons(player_profiles: DataFrame, k: int = 5) -> DataFrame:
    """Find each profile's ``k`` nearest neighbours among other players, across all seasons."""
    return nearest_neighbours(
        player_profiles, PLAYER_SEASON_KEY, FEATURE_COLUMNS, k, "player_id"
    )


def assign_archetypes(
    player_profiles: DataFrame, k: int = 6, seed: int = 0
) -> DataFrame:
    """Add each profile's ``archetype``, its k-means cluster id from 0 to ``k - 1``.

    Every cluster is non-empty, provided there are at least ``k`` distinct profiles.
    """
    centroids: list[list[float]] = []
    if not player_profiles.isEmpty():
        assembled_df = VectorAssembler(
            inputCols=FEATURE_COLUMNS, outputCol="features"
        ).transform(player_profiles)
        model = KMeans(k=k, seed=seed, maxIter=100, tol=0.01).fit(assembled_df)
        clusters = zip(model.clusterCenters(), model.summary.clusterSizes, strict=False)
        centroids = [centroid.tolist() for centroid, size in clusters if size]

    # Duplicate profiles can leave fewer than k clusters; add the farthest profile as a centroid.
    while 0 < len(centroids) < k:
        distances = player_profiles.select(
            _nearest_centroid(centroids)["gap"].alias("gap"), *FEATURE_COLUMNS
        )
        squared_distance, *farthest = distances.orderBy(
            F.desc("gap"), *FEATURE_COLUMNS
        ).first()
        if squared_distance < 1e-18:
            break
        centroids.append(farthest)
    archetype = (
        _nearest_centroid(sorted(centroids))["number"] if centroids else F.lit(None)
    )
    return player_profiles.withColumn("archetype", archetype.cast("bigint"))


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the nearest centroid's squared distance (``gap``) and index (``number``)."""
    candidates = []
    for index, centroid in enumerate(centroids):
        squared_distance = sum(
            (F.col(name) - coord) ** 2
            for name, coord in zip(FEATURE_COLUMNS, centroid, strict=True)
        )
        candidates.append(
            F.struct(squared_distance.alias("gap"), F.lit(index).alias("number"))
        )
    return F.array_min(F.array(*candidates))
