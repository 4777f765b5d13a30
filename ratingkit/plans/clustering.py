"""Movie clustering jobs: the popular core, its centring, distances, trees, k-means and the heat map.

The core is the 25 most-rated movies (more on ties) and the users who rated at
least 25 of them, taken from the current rating of each user-movie pair.  Its
centred values feed a complete-linkage tree cut into five groups, a five-way
k-means, and a heat map of the 25 users whose centred values vary most.
Shared tables (core, centred values, tree) are stored once per application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit import workspace
from ratingkit.operators import clustering, genres, similarity
from ratingkit.plans import data
from ratingkit.sources import tables

N_MOVIES = 25
MIN_MOVIES = 25
GROUPS = 5
KMEANS_K = 5
KMEANS_SEED = 10
KMEANS_MAX_ITER = 10
HEATMAP_USERS = 25
SIMILAR_MOVIES = 10
LEAST_COMMON_USERS = 25


def popular_core(spark: SparkSession, folder: str) -> DataFrame:
    cells = data.current_ratings(spark, folder)
    return workspace.materialize(
        spark,
        "popular_core",
        {"folder": folder, "n": N_MOVIES, "min": MIN_MOVIES},
        lambda: clustering.popular_core(cells, N_MOVIES, MIN_MOVIES),
    )


def movie_labels(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.movie_labels(popular_core(spark, folder), tables.movies(spark, folder))


def double_center(spark: SparkSession, folder: str) -> DataFrame:
    core = popular_core(spark, folder)
    return workspace.materialize(spark, "double_center", {"folder": folder}, lambda: clustering.double_center(core))


def movie_distances(spark: SparkSession, folder: str) -> DataFrame:
    centered = double_center(spark, folder)
    return workspace.materialize(
        spark, "movie_distances", {"folder": folder}, lambda: clustering.movie_distances(centered)
    )


def _movie_tree(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    def build():
        items = double_center(spark, folder).select(F.col("movie_id").alias("id")).distinct()
        merges, leaves = clustering.complete_linkage(movie_distances(spark, folder), "movie_a", "movie_b", items)
        return (
            workspace.store(merges, "movie_tree_merges"),
            workspace.store(leaves, "movie_tree_leaves"),
        )

    return workspace.memo(spark, "movie_tree", {"folder": folder}, build)


def hierarchical_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return _movie_tree(spark, folder)[0]


def cut_tree(spark: SparkSession, folder: str) -> DataFrame:
    merges = hierarchical_clusters(spark, folder)
    items = double_center(spark, folder).select(F.col("movie_id").alias("id")).distinct()
    return workspace.memo(
        spark, "cut_tree", {"folder": folder, "groups": GROUPS}, lambda: clustering.cut_tree(merges, items, GROUPS)
    )


def kmeans_movies(spark: SparkSession, folder: str) -> DataFrame:
    centered = double_center(spark, folder)
    return workspace.memo(
        spark,
        "kmeans_movies",
        {"folder": folder, "k": KMEANS_K, "seed": KMEANS_SEED},
        lambda: clustering.kmeans(centered, KMEANS_K, KMEANS_SEED, KMEANS_MAX_ITER),
    )


def _members(groups: DataFrame, labels: DataFrame) -> DataFrame:
    named = groups.join(labels, "movie_id", "left")
    return named.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("label")).alias("members"))


def cluster_members(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of the movies in each group of the cut tree."""
    return _members(cut_tree(spark, folder), movie_labels(spark, folder))


def kmeans_members(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of the movies in each k-means cluster."""
    return _members(kmeans_movies(spark, folder), movie_labels(spark, folder))


def high_variance_users(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.high_variance_users(double_center(spark, folder), HEATMAP_USERS)


def heatmap_cells(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.heatmap_cells(double_center(spark, folder), high_variance_users(spark, folder))


def heatmap_order(spark: SparkSession, folder: str) -> DataFrame:
    """Dendrogram leaf order of the heat map's movies (rows) and users (columns).

    Like R's ``heatmap``, rows and columns are each clustered by complete
    linkage over Euclidean distances of the centred values restricted to the
    high-variance users; the order is the plain leaf order of each tree
    (no reordering of branches by their means).
    """
    centered = double_center(spark, folder)
    users = high_variance_users(spark, folder).select("user_id")
    x = workspace.store(centered.join(users, "user_id"), "heatmap_values")
    parts = []
    for axis, item, over in (("movie", "movie_id", "user_id"), ("user", "user_id", "movie_id")):
        dist = workspace.store(clustering.pairwise_distances(x, item, over), f"heatmap_{axis}_distances")
        items = x.select(F.col(item).alias("id")).distinct()
        _, leaves = clustering.complete_linkage(dist, "item_a", "item_b", items)
        parts.append(clustering.leaf_order(leaves, axis))
    return parts[0].unionByName(parts[1])


def core_rating_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The core as a movie-by-user matrix, in tiles of 1000 consecutive user ids."""
    return clustering.tiled_matrix(popular_core(spark, folder))


def item_clustering_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per core movie: label, number of core cells, tree group, k-means group and leaf position."""
    core = popular_core(spark, folder)
    n_cells = core.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_cells"))
    leaves = _movie_tree(spark, folder)[1]
    order = clustering.leaf_order(leaves, "movie").select(F.col("id").alias("movie_id"), F.col("position").alias("leaf_position"))
    return (
        movie_labels(spark, folder)
        .join(n_cells, "movie_id")
        .join(cut_tree(spark, folder).withColumnRenamed("cluster", "tree_cluster"), "movie_id")
        .join(kmeans_movies(spark, folder).withColumnRenamed("cluster", "kmeans_cluster"), "movie_id")
        .join(order, "movie_id")
        .select("movie_id", "label", "n_cells", "tree_cluster", "kmeans_cluster", "leaf_position")
    )


def cluster_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Genre make-up of each tree cluster: whether the movies grouped by ratings also share genres."""
    return genres.cluster_genres(cut_tree(spark, folder), tables.movies(spark, folder))


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten movies most similar to each movie, by the current ratings of users who rated both."""

    def build() -> DataFrame:
        ratings = data.current_ratings(spark, folder).where("rating between 0.5 and 5")
        cells = workspace.store(similarity.deviations(ratings), "rating_deviations")
        return similarity.movie_pairs(cells, LEAST_COMMON_USERS)

    pairs = workspace.materialize(spark, "movie_similarity", {"folder": folder, "common": LEAST_COMMON_USERS}, build)
    titles = tables.movies(spark, folder).select(F.col("movie_id").alias("similar_id"), F.col("title").alias("similar_title"))
    return (
        similarity.most_similar(pairs, SIMILAR_MOVIES)
        .join(titles, "similar_id", "left")
        .select("movie_id", "position", "similar_id", "similar_title", "n_common", "similarity")
    )
