"""Jobs over the landing table: curated events, daily metrics and retention.

Every job takes a session and the folder holding the source tables and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from session_analytics.operators import accounts as ACC
from session_analytics.operators import activity as AC
from session_analytics.operators import curate as C
from session_analytics.operators import duplicates as D
from session_analytics.operators import metrics as M
from session_analytics.operators import peaks as PK
from session_analytics.operators import quality as Q
from session_analytics.operators import retention as R
from session_analytics.operators import sessions as S
from session_analytics.operators import sketches as SK
from session_analytics.session import prepare
from session_analytics.sources.tables import landed_events


def curate_session_events(spark: SparkSession, folder: str) -> DataFrame:
    """The typed curated table: eleven columns in landing order, rows with a time."""
    prepare(spark)
    return C.curate(landed_events(spark, folder))


def daily_player_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, minutes played, mean stake and deposit total per player and UTC day."""
    prepare(spark)
    return M.daily_metrics(C.curate(landed_events(spark, folder)))


def next_day_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Daily player metrics flagged by whether the player is back the next day."""
    prepare(spark)
    return M.retention_table(C.curate(landed_events(spark, folder)))


def _events(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return landed_events(spark, folder)


def daily_retention_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: active players, those back the next day, and the share."""
    return R.daily_retention_rate(_events(spark, folder))


def cohort_retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Players by first active day and how many are active N days later."""
    return R.cohort_retention_matrix(_events(spark, folder))


def rolling_7day_active_players(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar day: players active that day and in the seven days ending that day."""
    return R.rolling_7day_active_players(_events(spark, folder))


def days_since_previous_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Per player and active day: the previous active day and the gap."""
    return R.days_since_previous_visit(_events(spark, folder))


def return_within_7_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per player and active day: back within seven days, and after how many."""
    return R.return_within_days(_events(spark, folder), 7)


def active_day_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's runs of consecutive active days."""
    return R.active_day_streaks(_events(spark, folder))


def longest_streak_per_player(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's longest run of active days and the number of runs."""
    return R.longest_streak_per_player(_events(spark, folder))


def dense_player_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """A gap-free calendar per player, idle days as zero."""
    return R.dense_player_calendar(_events(spark, folder))


def daily_active_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Platform-wide daily totals."""
    return AC.daily_active_summary(_events(spark, folder))


def game_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per game and day."""
    return AC.game_daily_summary(_events(spark, folder))


def platform_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per platform and day."""
    return AC.platform_daily_summary(_events(spark, folder))


def currency_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per currency and day, never converted."""
    return AC.currency_daily_totals(_events(spark, folder))


def deposit_conversion_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: the share of active players who made a deposit."""
    return AC.deposit_conversion_daily(_events(spark, folder))


def weekly_player_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per player and ISO week."""
    return AC.weekly_player_metrics(_events(spark, folder))


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Activity by UTC hour of day."""
    return AC.hour_of_day_profile(_events(spark, folder))


def hourly_game_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per game and clock hour."""
    return AC.hourly_game_activity(_events(spark, folder))


def sliding_hour_stake_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per game, hour-long windows sliding every fifteen minutes."""
    return AC.sliding_hour_stake_totals(_events(spark, folder))


def player_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per player over their whole history."""
    return AC.player_lifetime_summary(_events(spark, folder))


def first_deposit_per_player(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's first deposit event."""
    return AC.first_deposit_per_player(_events(spark, folder))


def top_players_by_daily_stake(spark: SparkSession, folder: str) -> DataFrame:
    """The ten players with the highest stake total per day."""
    return AC.top_players_by_daily_stake(_events(spark, folder), 10)


def mixed_currency_players(spark: SparkSession, folder: str) -> DataFrame:
    """Players whose totals mix currencies."""
    return AC.mixed_currency_players(_events(spark, folder))


def player_game_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per player: games played and the favourite."""
    return AC.player_game_mix(_events(spark, folder))


def out_of_range_events(spark: SparkSession, folder: str) -> DataFrame:
    """Landed events outside the event source's value ranges."""
    return AC.out_of_range_events(_events(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per labelled session."""
    return S.session_summary(_events(spark, folder))


def cross_midnight_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions spanning two or more UTC days."""
    return S.cross_midnight_sessions(_events(spark, folder))


def shared_session_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Session ids seen under more than one player id."""
    return S.shared_session_ids(_events(spark, folder))


def inactivity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions rebuilt from thirty-minute idle gaps."""
    return S.inactivity_sessions(_events(spark, folder), 30)


def duplicate_landed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Landed events repeated under other event ids."""
    return D.duplicate_landed_events(_events(spark, folder))


def dedup_landed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Landed events with repeats collapsed to the smallest id."""
    return D.dedup_landed_events(_events(spark, folder))


def column_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls, NaN values and distinct values per landing column."""
    return Q.column_profile(_events(spark, folder))


def approx_daily_active_players(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct players per day."""
    return SK.approx_daily_active_players(_events(spark, folder))


def approx_sessions_per_player_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sessions per player and day."""
    return SK.approx_sessions_per_player_day(_events(spark, folder))


def approx_stake_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated stake quantiles per game and day."""
    return SK.approx_stake_percentiles(_events(spark, folder))


def daily_player_currency_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Daily player metrics per currency code, never added across currencies."""
    return AC.daily_player_currency_metrics(_events(spark, folder))


def inconsistent_session_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions whose events carry different session lengths."""
    return AC.inconsistent_session_durations(_events(spark, folder))


def weekly_retention_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per ISO week: active players and the share active again the next week."""
    return R.weekly_retention_rate(_events(spark, folder))


def weekly_player_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Per week: new, kept, returned and lost players."""
    return R.weekly_player_lifecycle(_events(spark, folder))


def peak_concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per date: the most sessions open at one moment, and when that was."""
    return PK.peak_concurrent_sessions(_events(spark, folder))


def peak_24h_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's heaviest 24 hours of deposits."""
    return PK.peak_24h_deposits(_events(spark, folder))


def linked_player_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of accounts linked by shared session ids."""
    return ACC.linked_player_accounts(_events(spark, folder))
