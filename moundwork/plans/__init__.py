"""Read-only queries for the season job: reports, extracts and individual pipeline steps."""

from moundwork.plans.extracts import (
    classify_feed_responses,
    distinct_starts,
    opening_pitches,
    plate_appearance_sequences,
    scan_csv_tolerant,
    semi_join_starts,
)
from moundwork.plans.season import (
    custom_bucket_summary,
    first_pitch_detail,
    first_pitch_summary,
    summary_by_code_only,
)
from moundwork.plans.steps import (
    bucket_share,
    classify_bucket,
    count_by_bucket_pitch,
    decode_pitch_type,
    drop_unbucketed,
    filter_fresh_count,
    filter_identified_pitch,
    filter_regular_season,
    first_pitch_flag,
    first_pitch_top1,
    join_roster,
    pa_order,
    project_detail,
    round_pct,
    slot_seq,
    sort_detail,
    sort_summary,
    strip_pitch_name,
)

__all__ = [
    "bucket_share",
    "classify_bucket",
    "classify_feed_responses",
    "count_by_bucket_pitch",
    "custom_bucket_summary",
    "decode_pitch_type",
    "distinct_starts",
    "drop_unbucketed",
    "filter_fresh_count",
    "filter_identified_pitch",
    "filter_regular_season",
    "first_pitch_detail",
    "first_pitch_flag",
    "first_pitch_summary",
    "first_pitch_top1",
    "join_roster",
    "opening_pitches",
    "pa_order",
    "plate_appearance_sequences",
    "project_detail",
    "round_pct",
    "scan_csv_tolerant",
    "semi_join_starts",
    "slot_seq",
    "sort_detail",
    "sort_summary",
    "strip_pitch_name",
    "summary_by_code_only",
]
