"""Default job parameters."""

# Default region: search terms for board columns, and the name markers that identify those columns.
REGION_TERMS = ("staffordshire", "qnc")
BOARD_COLUMN_MARKERS = ("ICB", "COMMISSIONER")

# Default local authority.
AUTHORITIES = ("E06000021",)

# Number of most recent monthly resources to load per ingest.
MONTHS_PER_INGEST = 3

# Drug categories for the main analysis and for the air pollution comparison.
FOCUS_CATEGORY = "antidepressants"
POLLUTION_CATEGORY = "respiratory"

# Options available in the dashboard.
DASHBOARD_CATEGORIES = ("antidepressants", "respiratory", "cardiovascular", "diabetes")
MAP_METRICS = ("items_per_1000", "imd19", "mean_no2")
