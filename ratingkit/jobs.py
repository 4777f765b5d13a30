"""Named jobs and a command line to run them.

    python -m ratingkit.jobs yearly_spread /data/ratings --output /data/reports/yearly_spread

runs one job over the dataset folder and writes its result as Parquet (or
prints the first rows when no output is given).
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratingkit.plans import clustering, data, explore, factors, models, splits
from ratingkit.streaming import jobs as streams

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "profile_columns": explore.profile_columns,
    "cardinality": explore.cardinality,
    "yearly_spread": explore.yearly_spread,
    "rating_distribution_by_year": explore.rating_distribution_by_year,
    "yearly_average": explore.yearly_average,
    "release_year_counts": explore.release_year_counts,
    "cohort_summary": explore.cohort_summary,
    "cohort_top_movies": explore.cohort_top_movies,
    "movie_stats": explore.movie_stats,
    "user_stats": explore.user_stats,
    "hourly_average": explore.hourly_average,
    "hourly_counts": explore.hourly_counts,
    "weekly_average": explore.weekly_average,
    "movie_activity_histogram": explore.movie_activity_histogram,
    "user_activity_histogram": explore.user_activity_histogram,
    "smooth_trend": explore.smooth_trend,
    "enrich_ratings": explore.enrich_ratings,
    "genre_stats": explore.genre_stats,
    "stratified_split": splits.stratified_split,
    "holdout_split": splits.holdout_split,
    "holdout_yearly_report": splits.holdout_yearly_report,
    "train_test_split": splits.train_test_split,
    "stratified_folds": splits.stratified_folds,
    "repair_folds": splits.repair_folds,
    "global_mean_model": models.global_mean_model,
    "movie_effect_model": models.movie_effect_model,
    "user_effect_model": models.user_effect_model,
    "genre_effect_model": models.genre_effect_model,
    "hour_effect_model": models.hour_effect_model,
    "week_effect_model": models.week_effect_model,
    "year_effect_model": models.year_effect_model,
    "regularized_model": models.regularized_model,
    "predict_ratings": models.predict_ratings,
    "score_bias_models": models.score_bias_models,
    "cross_validate_penalty": models.cross_validate_penalty,
    "select_penalty": models.select_penalty,
    "evaluate_holdout": models.evaluate_holdout,
    "model_leaderboard": models.model_leaderboard,
    "ingest_rating_lines": data.ingest_rating_lines,
    "ingest_movie_lines": data.ingest_movie_lines,
    "upsert_movie_catalog": data.upsert_movie_catalog,
    "current_ratings": data.current_ratings,
    "merge_rating_drop": data.merge_rating_drop,
    "rating_quality_report": data.rating_quality_report,
    "approx_cardinality": data.approx_cardinality,
    "approx_rating_quantiles": data.approx_rating_quantiles,
    "approx_movie_activity_quantiles": data.approx_movie_activity_quantiles,
    "popular_core": clustering.popular_core,
    "movie_labels": clustering.movie_labels,
    "double_center": clustering.double_center,
    "movie_distances": clustering.movie_distances,
    "hierarchical_clusters": clustering.hierarchical_clusters,
    "cut_tree": clustering.cut_tree,
    "kmeans_movies": clustering.kmeans_movies,
    "cluster_members": clustering.cluster_members,
    "high_variance_users": clustering.high_variance_users,
    "heatmap_cells": clustering.heatmap_cells,
    "heatmap_order": clustering.heatmap_order,
    "core_rating_matrix": clustering.core_rating_matrix,
    "item_clustering_report": clustering.item_clustering_report,
    "cluster_genres": clustering.cluster_genres,
    "residual_triples": factors.residual_triples,
    "read_triples": factors.read_triples,
    "export_holdout_triples": factors.export_holdout_triples,
    "tune_factors": factors.tune_factors,
    "fit_factors": factors.fit_factors,
    "predict_residuals": factors.predict_residuals,
    "predict_hybrid": factors.predict_hybrid,
    "evaluate_hybrid": factors.evaluate_hybrid,
    "fit_factors_raw": factors.fit_factors_raw,
    "prediction_file_roundtrip": factors.prediction_file_roundtrip,
    "hybrid_factorization_report": factors.hybrid_factorization_report,
    "stream_rating_ingest": streams.stream_rating_ingest,
    "stream_current_ratings": streams.stream_current_ratings,
    "stream_hourly_counts": streams.stream_hourly_counts,
    "stream_daily_counts": streams.stream_daily_counts,
    "stream_movie_running_stats": streams.stream_movie_running_stats,
    "stream_late_arrivals": streams.stream_late_arrivals,
    "stream_rating_file_counts": streams.stream_rating_file_counts,
    "kmeans_members": clustering.kmeans_members,
    "chart_trends": explore.chart_trends,
    "final_assessment": factors.final_assessment,
    "factorization_gain": factors.factorization_gain,
    "recommend_movies": factors.recommend_movies,
    "refresh_bias_model": models.refresh_bias_model,
    "yearly_backtest": models.yearly_backtest,
    "similar_movies": clustering.similar_movies,
    "prior_rating_features": data.prior_rating_features,
    "gain_significance": models.gain_significance,
    "neighbour_predictions": factors.neighbour_predictions,
    "evaluate_recommendations": factors.evaluate_recommendations,
    "stream_score_ratings": streams.stream_score_ratings,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="dataset folder holding the Parquet tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ratingkit-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
