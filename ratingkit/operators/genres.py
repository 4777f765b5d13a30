"""Reports by single genre.

A movie's ``genres`` string lists its genres joined by ``|``.  Genres are
compared without regard to case and surrounding blanks; a null string or
``(none)`` means the movie has no genre.  Ratings are first reduced to one
count and sum per movie, so the catalog join and the explode of genre lists
touch one row per movie, however many ratings a movie has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.operators.explore import per_movie_totals

NO_GENRE = "(none)"


def genre_list(genres: Column) -> Column:
    """Distinct lower-case genre names of a genres string; empty for null or '(none)'."""
    names = F.transform(F.split(F.coalesce(genres, F.lit("")), r"\|"), lambda g: F.lower(F.trim(g)))
    return F.array_distinct(F.filter(names, lambda g: (g != "") & (g != NO_GENRE)))


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per (movie_id, genre)."""
    return movies.select("movie_id", F.explode(genre_list(F.col("genres"))).alias("genre"))


def genre_stats(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: movies rated, ratings, and mean rating over the ratings of its movies."""
    totals = per_movie_totals(rows).join(movie_genres(movies), "movie_id")
    return totals.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.sum("n").alias("n_ratings"),
        (F.sum("rating_sum") / F.sum("n")).alias("avg_rating"),
    )


def cluster_genres(assignments: DataFrame, movies: DataFrame) -> DataFrame:
    """Per cluster and genre: how many of the cluster's movies have the genre, and their share."""
    sizes = assignments.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_cluster"))
    counts = assignments.join(movie_genres(movies), "movie_id").groupBy("cluster", "genre").agg(
        F.count(F.lit(1)).alias("n_movies")
    )
    return counts.join(sizes, "cluster").select(
        "cluster", "genre", "n_movies", (F.col("n_movies") / F.col("n_cluster")).alias("share")
    )
