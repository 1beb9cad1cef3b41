"""Batch jobs that publish files or maintain tables."""

from moundwork.jobs.corrections import (
    merge_pitch_corrections,
    summary_changes_after_corrections,
)
from moundwork.jobs.detail_history import detail_version_history
from moundwork.jobs.history import (
    backfill_season_summaries,
    migrate_archived_files,
    summary_from_detail_files,
)
from moundwork.jobs.incremental import incremental_season_update
from moundwork.jobs.pitch_tables import latest_pitches, scan_pitches
from moundwork.jobs.publish import (
    resume_season_update,
    sink_detail_csv,
    sink_summary_csv,
)
from moundwork.jobs.refetch import merge_refetched_seasons
from moundwork.jobs.roster import merge_roster_edits
from moundwork.jobs.roster_runs import follow_roster_changes
from moundwork.jobs.update import refresh_outputs, season_update_run

__all__ = [
    "backfill_season_summaries",
    "detail_version_history",
    "follow_roster_changes",
    "incremental_season_update",
    "latest_pitches",
    "merge_pitch_corrections",
    "merge_refetched_seasons",
    "merge_roster_edits",
    "migrate_archived_files",
    "refresh_outputs",
    "resume_season_update",
    "scan_pitches",
    "season_update_run",
    "sink_detail_csv",
    "sink_summary_csv",
    "summary_changes_after_corrections",
    "summary_from_detail_files",
]
