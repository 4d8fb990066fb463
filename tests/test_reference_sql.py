"""Every job with reference SQL equals it on the smallest tables and on the odd tables."""

import pytest

from parley.plans import analytics, core
from parley.plans import reference_sql as R
from tests.compare import diff, duck
from tests.conftest import data_dir

PAIRS = {
    "text_length": (core.text_length_job, R.TEXT_LENGTHS_SQL),
    "media_counts": (core.media_counts, R.MEDIA_COUNTS_SQL),
    "call_flags": (core.call_flags, R.CALL_FLAGS_SQL),
    "hour_of_day": (core.hour_of_day, R.LOCAL_HOURS_SQL),
    "discover_threads": (core.discover_threads, R.THREADS_SQL),
    "scan_thread_meta": (core.scan_thread_meta, R.THREAD_META_SQL),
    "thread_name_key": (core.thread_name_key_job, R.THREAD_NAME_KEYS_SQL),
    "match_threads": (core.match_threads, R.MATCHED_THREADS_SQL),
    "linked_threads": (core.linked_threads, R.LINK_CANDIDATES_SQL),
    "resolve_links": (core.resolve_links, R.RESOLVED_LINKS_SQL),
    "unlinked_threads": (core.unlinked_threads, R.UNLINKED_THREADS_SQL),
    "link_threads": (core.link_threads, R.THREAD_LINKS_SQL),
    "thread_members": (core.thread_members, R.THREAD_MEMBERS_SQL),
    "merge_platforms": (core.merge_platforms, R.MERGED_PLATFORMS_SQL),
    "label_unknown_senders": (core.label_unknown_senders, R.UNKNOWN_SENDER_LABELS_SQL),
    "conversation_table": (core.conversation_table, R.CONVERSATION_TABLE_SQL),
    "fallback_title": (core.fallback_title, R.FALLBACK_TITLES_SQL),
    "display_label": (core.display_label, R.DISPLAY_LABELS_SQL),
    "name_gender": (core.name_gender, R.NAME_GENDERS_SQL),
    "ordered_messages": (core.ordered_messages, R.MESSAGE_ORDER_SQL),
    "speaker_summary": (analytics.speaker_summary, R.SPEAKER_SUMMARY_SQL),
    "hourly_profile": (analytics.hourly_profile, R.HOURLY_PROFILE_SQL),
    "char_ratio": (analytics.char_ratio, R.CHAR_RATIOS_SQL),
    "top_by_message_count": (analytics.top_by_message_count, R.TOP_BY_MESSAGE_COUNT_SQL),
    "busiest_conversations_report": (analytics.busiest_conversations_report, R.BUSIEST_CONVERSATIONS_SQL),
    "weekly_timeline": (analytics.weekly_timeline, R.WEEKLY_TIMELINE_SQL),
    "period_volume": (analytics.period_volume, R.PERIOD_VOLUME_SQL),
    "period_matrix": (analytics.period_matrix, R.PERIOD_MATRIX_SQL),
    "period_leaderboard": (analytics.period_leaderboard, R.PERIOD_LEADERBOARD_SQL),
    "period_concentration": (analytics.period_concentration, R.PERIOD_CONCENTRATION_SQL),
    "filter_conversations": (analytics.filter_conversations, R.FILTERED_CONVERSATIONS_SQL),
    "validate_exports": (core.validate_exports, R.EXPORT_DEFECTS_SQL),
    "repair_encoding": (core.repair_encoding_job, R.REPAIRED_TEXT_SQL),
    "localise_time": (core.localise_time, R.LOCAL_TIMES_SQL),
    "scan_link_overrides": (core.scan_link_overrides, R.LINK_SHEET_SQL),
    "normalise_fields": (core.normalise_fields, R.NORMALISED_FIELDS_SQL),
    "explode_reactions": (analytics.explode_reactions, R.EXPLODED_REACTIONS_SQL),
    "reaction_summary": (analytics.reaction_summary, R.REACTION_COUNTS_SQL),
    "period_documents": (analytics.period_documents, R.PERIOD_DOCUMENTS_SQL),
    "sentiment_eligibility": (analytics.sentiment_eligibility, R.SENTIMENT_ELIGIBILITY_SQL),
    "split_owner_others": (analytics.split_owner_others, R.SPLIT_OWNER_OTHERS_SQL),
    "rank_by_char_ratio": (analytics.rank_by_char_ratio, R.RANK_BY_CHAR_RATIO_SQL),
    "char_ratio_extremes": (analytics.char_ratio_extremes, R.CHAR_RATIO_EXTREMES_SQL),
    "interpolate_periods": (analytics.interpolate_periods, R.INTERPOLATED_FRAMES_SQL),
    "reply_behaviour": (analytics.reply_behaviour, R.REPLY_BEHAVIOUR_SQL),
    "characteristic_words": (analytics.characteristic_words, R.CHARACTERISTIC_WORDS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, folder, name):
    root = data_dir(folder)
    job, sql = PAIRS[name]
    assert diff(job(spark, root), duck(root), sql) == ""
