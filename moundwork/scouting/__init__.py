"""Scouting reports on how pitchers open plate appearances."""

from moundwork.scouting.league import league_bucket_mix, pitcher_vs_league
from moundwork.scouting.opponents import (
    batter_first_pitch_profile,
    catcher_influence,
    matchup_history,
    opening_pitch_outcomes,
)
from moundwork.scouting.overview import (
    approx_distinct_matchups,
    approx_speed_quantiles,
    frequent_pitch_sequences,
)
from moundwork.scouting.predictability import (
    bucket_dependence_test,
    favourite_pitch_backtest,
    opening_pitch_predictability,
)
from moundwork.scouting.situations import (
    leadoff_batter_second_pa,
    mix_by_count,
    opener_transitions,
    opening_mix_splits,
    times_through_order_mix,
)
from moundwork.scouting.starts import (
    game_opener_streaks,
    pregame_mix,
    recent_starts_mix,
    start_cards,
)
from moundwork.scouting.trends import (
    career_opening_mix,
    opening_mix_change_points,
    opening_speed_trend,
    season_mix_shift,
)

__all__ = [
    "approx_distinct_matchups",
    "approx_speed_quantiles",
    "batter_first_pitch_profile",
    "bucket_dependence_test",
    "career_opening_mix",
    "catcher_influence",
    "favourite_pitch_backtest",
    "frequent_pitch_sequences",
    "game_opener_streaks",
    "leadoff_batter_second_pa",
    "league_bucket_mix",
    "matchup_history",
    "mix_by_count",
    "opener_transitions",
    "opening_mix_change_points",
    "opening_mix_splits",
    "opening_pitch_outcomes",
    "opening_pitch_predictability",
    "opening_speed_trend",
    "pitcher_vs_league",
    "pregame_mix",
    "recent_starts_mix",
    "season_mix_shift",
    "start_cards",
    "times_through_order_mix",
]
