"""Default arguments for the predefined queries. The underlying jobs take every value as a parameter."""

from datetime import date

AS_OF = date(2025, 1, 31)

# The last day of the first batch, for the queries that build a table and then merge into it.
FIRST_BATCH_THROUGH = date(2025, 1, 24)

CHARTED_CHANNELS = (
    "Orvanti Daily",
    "Quelbrin News",
    "Tazmiro Markets",
    "Hulvessa Live",
    "Drenkalo Report",
)
