"""Fixed time parameters that the named queries pass to the jobs as arguments."""

from datetime import datetime

SLICE_START = datetime(2025, 8, 12, 21)
SLICE_MINUTES = 15
AS_OF = datetime(2025, 8, 12, 23)
RESTART_AT = datetime(2025, 8, 12, 23)
SEND_TIME = datetime(2025, 8, 13, 2)
