"""What a job uses when it is called with only a session and a data folder."""

from datetime import date, time

REPORT_DAY = date(2024, 1, 15)
DAY_AFTER_REPORT = date(2024, 1, 16)
RUN_TIME = time(23, 59, 30)
VENDOR = "ACME"

# Models learn from the days before this one and are applied from it on.
FIRST_SCORED_DAY = date(2024, 1, 22)
