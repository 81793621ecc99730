"""Shared job defaults. Each job accepts the ones it uses as keyword arguments.

Datetimes are naive UTC. Job logic never depends on the system clock, so results are deterministic
for the same input and arguments; a scheduler passes its own time as ``as_of``.
"""

from datetime import datetime, timedelta

# Start of the daily refresh cycle, as an offset from midnight.
CYCLE_START_OFFSET = timedelta(hours=22)

# Snapshot time of the control tables, and the start of the next cycle.
AS_OF = datetime(2026, 3, 30, 12)
NEXT_CYCLE = datetime(2026, 3, 30, 22)

# Models are trained on data before this cutoff and evaluated on the rest.
TRAINING_END = datetime(2026, 3, 23)

# Maximum number of jobs that may read from SharePoint concurrently.
THROTTLE_LIMIT = 2

# Display time zones for the run timeline and the configuration screens.
TIMELINE_ZONE = "Asia/Tokyo"
SCREEN_ZONE = "Europe/Warsaw"
