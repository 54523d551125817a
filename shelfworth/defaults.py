"""Default branch and reporting calendar for the built-in queries.

Only the ``queries`` modules read these values; plans receive theirs as arguments.
"""

from datetime import date, datetime

from shelfworth.period import Period

MAIN_BRANCH = "01"

# The quarter being closed and the timestamp of its initial close.
QUARTER = Period(date(2024, 1, 1), date(2024, 3, 31))
QUARTER_CLOSED_AT = datetime(2024, 4, 1, 6)

# All trading days since the opening stock count, and the subset through quarter end.
SEASON = Period(date(2023, 10, 1), date(2024, 4, 30))
SEASON_TO_CLOSE = Period(SEASON.first, QUARTER.last)
