"""Jobs with exactly specified results, each mapped to its reference SQL query."""

from habitlens.plans import (
    baskets,
    baskets_sql,
    churn,
    churn_sql,
    evaluation,
    evaluation_sql,
    ingest,
    ingest_sql,
    itemsets,
    itemsets_sql,
    ratings,
    ratings_sql,
    recommendations,
    recommendations_sql,
    segments,
    segments_sql,
)
from habitlens.streaming import baskets as basket_streams
from habitlens.streaming import ratings as rating_streams
from habitlens.streaming import pairs, results_sql, scoring

EXACT_JOBS = {
    ingest.ingest_rating_files: ingest_sql.RATING_LINE_VALIDATION,
    ingest.ingest_catalog_file: ingest_sql.DECODED_CATALOG_LINES,
    ingest.ingest_subscriber_files: ingest_sql.SUBSCRIBER_LINE_VALIDATION,
    ingest.ingest_log_files: ingest_sql.PARSED_LOG_LINES,
    ingest.ingest_basket_files: ingest_sql.CLEAN_BASKETS,
    ingest.preview_input_files: ingest_sql.FILE_PREVIEWS,
    ingest.audit_rating_files: ingest_sql.RATING_FILE_AUDIT,
    ingest.merge_rating_updates: ingest_sql.MERGED_RATINGS,
    ingest.merge_catalog_updates: ingest_sql.MERGED_CATALOG,
    ratings.rating_matrix_summary: ratings_sql.MATRIX_SUMMARY,
    ratings.user_history_lookup: ratings_sql.USER_HISTORY,
    ratings.rated_movies_by_user: ratings_sql.MOVIES_BY_USER,
    ratings.top_rated_per_user: ratings_sql.TOP_RATED,
    ratings.most_rated_movies: ratings_sql.MOST_RATED,
    ratings.decode_movie_genres: ratings_sql.DECODED_GENRES,
    ratings.genre_rating_profile: ratings_sql.GENRE_PROFILES,
    ratings.split_ratings: ratings_sql.RATING_FOLDS,
    recommendations.factor_coverage_gaps: recommendations_sql.COVERAGE_GAPS,
    recommendations.predict_one_rating: recommendations_sql.ONE_PREDICTION,
    recommendations.predict_rated_pairs: recommendations_sql.PREDICTED_RATINGS,
    recommendations.rated_pair_similarity: recommendations_sql.PAIR_SIMILARITY,
    recommendations.recommend_for_one_user: recommendations_sql.RECOMMENDATIONS_FOR_ONE_USER,
    recommendations.recommend_all_users: recommendations_sql.RECOMMENDATIONS,
    recommendations.recommend_unseen_movies: recommendations_sql.UNSEEN_RECOMMENDATIONS,
    recommendations.rank_catalog_per_user: recommendations_sql.CATALOG_RANKINGS,
    recommendations.history_vs_recommendations: recommendations_sql.HISTORY_AND_RECOMMENDATIONS,
    recommendations.top_users_per_movie: recommendations_sql.TOP_USERS_PER_MOVIE,
    recommendations.similar_to_one_movie: recommendations_sql.NEIGHBOURS_OF_ONE_MOVIE,
    recommendations.similar_movies_all: recommendations_sql.NEIGHBOURS_OF_ALL_MOVIES,
    evaluation.rating_error_metrics: evaluation_sql.RATING_ERROR,
    evaluation.rating_error_by_genre: evaluation_sql.RATING_ERROR_BY_GENRE,
    evaluation.running_precision: evaluation_sql.RUNNING_PRECISION,
    evaluation.average_precision_per_user: evaluation_sql.AVERAGE_PRECISION_AT_TEN,
    evaluation.map_at_k: evaluation_sql.MEAN_AVERAGE_PRECISION_AT_K,
    evaluation.mean_average_precision_full: evaluation_sql.FULL_MEAN_AVERAGE_PRECISION,
    evaluation.recommendation_exposure: evaluation_sql.EXPOSURE,
    segments.iterate_user_centres: segments_sql.USER_CENTRES,
    segments.assign_users_to_centres: segments_sql.NEAREST_USER_CENTRES,
    segments.cluster_cost_by_split: segments_sql.COST_BY_FOLD,
    segments.movie_centre_distances: segments_sql.MOVIE_DISTANCES,
    segments.movie_cluster_exemplars: segments_sql.MOVIE_EXEMPLARS,
    segments.movie_cluster_members: segments_sql.MOVIE_MEMBERS,
    segments.segment_favourite_movies: segments_sql.SEGMENT_FAVOURITES,
    churn.churn_feature_vectors: churn_sql.FEATURE_VECTORS,
    churn.split_subscribers: churn_sql.SUBSCRIBER_FOLDS,
    churn.churn_score_metrics: churn_sql.BASELINE_METRICS,
    churn.churn_district_report: churn_sql.DISTRICT_REPORT,
    churn.churn_best_splits: churn_sql.BEST_SPLITS,
    baskets.assign_events_to_baskets: baskets_sql.EVENT_BASKETS,
    baskets.collect_time_baskets: baskets_sql.ACCOUNT_BASKETS,
    baskets.single_sequence_baskets: baskets_sql.SINGLE_SEQUENCE_BASKETS,
    baskets.basket_window_sweep: baskets_sql.BASKET_SIZES_BY_LIMIT,
    baskets.log_files_to_basket_files: baskets_sql.LOG_FILE_BASKETS,
    itemsets.mine_basket_files: itemsets_sql.FREQUENT_ITEMSETS,
    itemsets.log_files_to_itemsets: itemsets_sql.FREQUENT_ITEMSETS_IN_LOGS,
    itemsets.frequent_itemsets_long_tail: itemsets_sql.LONG_TAIL_ITEMSETS,
    itemsets.frequent_itemsets_per_file: itemsets_sql.FREQUENT_ITEMSETS_PER_FILE,
    itemsets.suggest_basket_items: itemsets_sql.SUGGESTED_ITEMS,
    itemsets.association_rules: itemsets_sql.ASSOCIATION_RULES,
    itemsets.co_liked_movie_sets: itemsets_sql.CO_LIKED_ITEMSETS,
    itemsets.order_brand_itemsets: itemsets_sql.BRAND_ITEMSETS,
    rating_streams.stream_rating_files: results_sql.MOVIE_TOTALS,
    rating_streams.stream_current_ratings: results_sql.CURRENT_RATINGS,
    rating_streams.stream_rating_error_daily: results_sql.DAILY_ERRORS,
    scoring.stream_segment_totals: results_sql.SEGMENT_TOTALS,
    basket_streams.stream_time_baskets: results_sql.CURRENT_BASKETS,
    pairs.stream_frequent_pairs: results_sql.FREQUENT_PAIRS,
}
