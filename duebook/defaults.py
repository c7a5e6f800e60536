"""Default parameters. Jobs take an explicit as-of date, so results never depend on the system clock."""

from datetime import date

# Snapshot date of the company and receivable exports.
EXPORT_DATE = date(2025, 12, 31)

# The last day covered by the change feed and the inbox.
UPDATE_DATE = date(2026, 1, 31)

SEED = 42
