"""Registry of reports that need only an event table or a topic, keyed by CLI name."""

from datetime import timedelta

from playtally.analytics import (
    engagement,
    matches,
    metrics,
    postmatch,
    quality,
    ratings,
    revenue,
    sessions,
    sketches,
)
from playtally.analytics.ranges import (
    CumulativeReport,
    DatedReport,
    EventReport,
    LocatedReport,
)
from playtally.operators import attribution

_DAY = timedelta(days=1)
_MAX_ROLLING_WINDOW = max(engagement.ROLLING_DAYS) * _DAY

# Reports over decoded events, each declaring the event history it requires.
EVENT_REPORTS = {
    "totals": EventReport(metrics.totals),
    "minute-totals": EventReport(metrics.minute_totals),
    "daily-users": EventReport(metrics.daily_users),
    "daily-users-cube": EventReport(metrics.daily_users_cube),
    "revenue-by-country": LocatedReport(metrics.revenue_by_country_asof),
    "matches-by-country": LocatedReport(metrics.matches_by_country_asof),
    "latest-countries": CumulativeReport(attribution.latest_countries),
    "country-history": DatedReport(attribution.country_history, "valid_from"),
    "daily-kpis": DatedReport(engagement.daily_kpis, "event_date", after=_DAY),
    "rolling-users": DatedReport(
        engagement.rolling_active_users, "event_date", _MAX_ROLLING_WINDOW, _DAY
    ),
    "retention": DatedReport(engagement.retention_cohorts, "cohort_date"),
    "funnel": CumulativeReport(engagement.conversion_funnel),
    "profiles": CumulativeReport(engagement.player_profiles),
    "sessions": DatedReport(
        sessions.play_sessions, "session_start", before=sessions.SESSION_GAP
    ),
    "cohort-revenue": DatedReport(revenue.cohort_revenue, "cohort_week"),
    "top-spenders": LocatedReport(revenue.top_spenders),
    "products": EventReport(revenue.product_revenue),
    "tiers": EventReport(matches.tier_stats),
    "streaks": CumulativeReport(matches.win_streaks),
    "head-to-head": EventReport(matches.head_to_head),
    "country-matchups": LocatedReport(matches.country_matchups),
    "peak-matches": DatedReport(
        matches.peak_concurrency, "start_hour", timedelta(0), 2 * _DAY
    ),
    "rival-groups": EventReport(matches.rival_groups),
    "pagerank": EventReport(ratings.player_pagerank),
    "elo": CumulativeReport(ratings.weekly_elo),
    "approx-daily-users": EventReport(sketches.approx_daily_users),
    "quantiles": EventReport(sketches.daily_quantiles),
    "heavy-hitters": EventReport(sketches.heavy_hitters),
    "duplicates": EventReport(quality.duplicate_deliveries),
    "columns": EventReport(quality.column_profile),
}

# Reports over topic messages.
TOPIC_REPORTS = {
    "integrity": quality.integrity_audit,
    "fields": quality.field_census,
    "lag": quality.arrival_lag,
    "volume": quality.arrival_volume,
}

# Reports over match sides (one row per player and match).
POSTMATCH_REPORTS = {
    "coins": postmatch.coin_flow,
    "levels": postmatch.level_progression,
    "devices": postmatch.device_usage,
}
