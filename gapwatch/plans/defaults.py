"""Default dates, periods and email addresses for the queries."""

from datetime import date, datetime

from gapwatch.jobs.outputs import Envelope
from gapwatch.period import Period

RUN_DAY = date(2024, 3, 25)
END_OF_RUN_DAY = datetime(2024, 3, 26)
HISTORY = Period(date(2023, 12, 1), RUN_DAY)
HISTORY_AFTER_FIRST_DAY = Period(date(2023, 12, 2), RUN_DAY)
DELIVERY_DAYS = Period(date(2024, 3, 26), date(2024, 4, 7))
COMING_DAYS = Period(date(2024, 3, 26), date(2024, 4, 30))
EXPORT_OVERLAP = Period(date(2023, 12, 1), date(2023, 12, 7))

MODEL_TRAINING_DAYS = Period(date(2023, 12, 1), date(2024, 2, 29))
MODEL_TEST_DAYS = Period(date(2024, 3, 1), RUN_DAY)
FORECAST_TRAINING_DAYS = Period(date(2023, 12, 1), date(2024, 3, 11))
FORECAST_DAYS = Period(date(2024, 3, 12), RUN_DAY)

ENVELOPE = Envelope(
    sender="gapwatch@example.com", recipient="warehouse-on-call@example.com"
)
