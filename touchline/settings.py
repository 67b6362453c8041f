"""Business rule defaults. Each can be overridden by an argument to the jobs that use it."""

from datetime import timedelta

# The season in progress: the default for load requests, and exempt from the row-count check.
CURRENT_SEASON = "2627"

# Days before the fact table's watermark that a merge rereads to pick up late-arriving loads.
LOOKBACK_DAYS = 3

# Raw table freshness thresholds: the age of the latest load at which to warn, and to fail builds.
FRESHNESS_WARN_AFTER = timedelta(days=8)
FRESHNESS_ERROR_AFTER = timedelta(days=15)

# Number of matches in the rolling window for team form.
FORM_WINDOW_MATCHES = 5

# Inclusive bounds of plausible values, and the minimum match count for a completed season.
GOALS_RANGE = (0, 15)
ODDS_RANGE = (1, 100)
MIN_SEASON_MATCHES = 1500
