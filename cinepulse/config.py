"""Default parameters of the jobs.

Every job takes these as keyword arguments; the values below are only the
defaults used when a caller gives none.
"""

from __future__ import annotations

import datetime as dt

# Default reporting window of the viewer metrics (inclusive UTC dates).
DEFAULT_START = dt.date(2025, 2, 3)
DEFAULT_END = dt.date(2025, 3, 31)

# Default evaluation grid of the service telemetry (UTC, inclusive ends).
TELEMETRY_START = dt.datetime(2025, 3, 30, 10, 0, 0)
TELEMETRY_END = dt.datetime(2025, 3, 30, 12, 0, 0)
TELEMETRY_STEP_SECONDS = 5

# A sample older than this is stale for instant lookups (seconds).
LOOKBACK_SECONDS = 300

# A fixed recompute time for jobs that stamp their output, so that reruns
# with default arguments are reproducible.
DEFAULT_COMPUTED_AT = dt.datetime(2025, 4, 1, 0, 0, 0)

# Services whose HTTP metrics feed the service-level reports.
SERVICE_JOBS = ["producer", "aggregation-service", "export-service"]

# Consumer group that loads the event topic into the fact table.
EVENT_CONSUMER_GROUP = "clickhouse-movie-events"
