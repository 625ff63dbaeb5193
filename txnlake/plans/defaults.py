"""Default instants for jobs run without an explicit clock.

The sample tables cover 8 and 9 March 2025 (UTC); dashboards read them as of
midnight after the second day, and loads of the landing snapshot happen at
02:05 that night.
"""

# Reporting instant (UTC) for dashboard and health jobs.
DEFAULT_AS_OF = "2025-03-10 00:00:00"

# Load instant (UTC) stamped on rows loaded from the landing snapshot.
DEFAULT_LOAD_AT = "2025-03-10 02:05:00"

# Load instant (UTC) of files that were rewritten after the landing snapshot was loaded.
DEFAULT_RELOAD_AT = "2025-03-10 02:15:00"

# Past instant (UTC) at which the KPI card is reproduced from rows known then.
DEFAULT_KNOWN_AT = "2025-03-09 12:00:00"

# Instant (UTC) at which days are settled with merchants.
DEFAULT_CLOSE = "2025-03-09 00:00:00"
