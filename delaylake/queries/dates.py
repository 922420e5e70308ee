"""Default dates for the predefined queries, chosen for data through May 2025."""

from datetime import datetime

# As-of dates for the raw tables, before and after loading the ten days of data in the landing folder.
AS_OF = datetime(2025, 6, 1)
AS_OF_AFTER_LANDING = datetime(2025, 6, 11)

# The last month is both the model test period and the second batch of each merge.
LAST_MONTH = datetime(2025, 5, 1)
LAST_DAY = datetime(2025, 5, 31)
VALIDATION_MONTHS = ("2025-03", "2025-04", "2025-05")

PREVIOUS_REFRESH = datetime(2025, 5, 15)
SCORING_FROM = datetime(2025, 5, 25)
SECOND_LANDING_CUTOFF = datetime(2025, 6, 6)
LANDING_BATCH_CUTOFFS = (datetime(2025, 6, 5), datetime(2025, 6, 8))
CYCLE_CUTOFFS = (datetime(2025, 4, 1), LAST_MONTH)
