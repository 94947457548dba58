"""Every job's DuckDB reference SQL, by job name."""

from affectflow.plans import (analytics_jobs, evaluation_jobs, ingest_jobs, label_jobs,
                              lexicon_jobs, text_jobs)

ALL: dict[str, str] = {
    "dominant_emotion_distribution": lexicon_jobs.DOMINANT_EMOTION_DISTRIBUTION_SQL,
    "emotion_counts": lexicon_jobs.EMOTION_COUNTS_SQL,
    "emotion_scores": lexicon_jobs.EMOTION_SCORES_SQL,
    "dominant_emotion": lexicon_jobs.DOMINANT_EMOTION_SQL,
    "emotion_vector": lexicon_jobs.EMOTION_VECTOR_SQL,
    "emotion_profile": lexicon_jobs.EMOTION_PROFILE_SQL,
    "prepare_post_text": text_jobs.PREPARE_POST_TEXT_SQL,
    "preview_posts": text_jobs.PREVIEW_POSTS_SQL,
    "map_labels_plutchik9": label_jobs.MAP_LABELS_PLUTCHIK9_SQL,
    "filter_single_label": label_jobs.FILTER_SINGLE_LABEL_SQL,
    "map_names_ekman7": label_jobs.MAP_NAMES_EKMAN7_SQL,
    "map_ids_ekman7": label_jobs.MAP_IDS_EKMAN7_SQL,
    "sentiment_label_distribution": label_jobs.SENTIMENT_LABEL_DISTRIBUTION_SQL,
    "split_summary": label_jobs.SPLIT_SUMMARY_SQL,
    "comment_label_distribution": label_jobs.COMMENT_LABEL_DISTRIBUTION_SQL,
    "ingest_rated_comments": label_jobs.INGEST_RATED_COMMENTS_SQL,
    "ingest_coded_text_splits": label_jobs.INGEST_CODED_TEXT_SPLITS_SQL,
    "encode_labels": label_jobs.ENCODE_LABELS_SQL,
    "accuracy": evaluation_jobs.ACCURACY_SQL,
    "per_class_metrics": evaluation_jobs.PER_CLASS_METRICS_SQL,
    "averaged_metrics": evaluation_jobs.AVERAGED_METRICS_SQL,
    "per_class_accuracy": evaluation_jobs.PER_CLASS_ACCURACY_SQL,
    "confusion_matrix": evaluation_jobs.CONFUSION_MATRIX_SQL,
    "confusion_normalized": evaluation_jobs.CONFUSION_NORMALIZED_SQL,
    "fold_score_summary": evaluation_jobs.FOLD_SCORE_SUMMARY_SQL,
    "compare_models": evaluation_jobs.COMPARE_MODELS_SQL,
    "best_checkpoint": evaluation_jobs.BEST_CHECKPOINT_SQL,
    "logits_to_label": evaluation_jobs.LOGITS_TO_LABEL_SQL,
    "quarantine_invalid_posts": ingest_jobs.QUARANTINE_INVALID_POSTS_SQL,
    "late_post_report": ingest_jobs.LATE_POST_REPORT_SQL,
    "load_lexical_resources": ingest_jobs.LOAD_LEXICAL_RESOURCES_SQL,
    "author_emotion_profile": analytics_jobs.AUTHOR_EMOTION_PROFILE_SQL,
    "platform_emotion_daily": analytics_jobs.PLATFORM_EMOTION_DAILY_SQL,
    "author_emotion_transitions": analytics_jobs.AUTHOR_EMOTION_TRANSITIONS_SQL,
    "emotion_spikes": analytics_jobs.EMOTION_SPIKES_SQL,
    "evaluate_by_segment": evaluation_jobs.EVALUATE_BY_SEGMENT_SQL,
    "weak_vs_human_labels": analytics_jobs.WEAK_VS_HUMAN_LABELS_SQL,
}
