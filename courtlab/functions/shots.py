"""Column expressions for shot scoring and location validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event and shot type labels as recorded by the scorers. They must match exactly.
MADE_SHOT = "Made Shot"
MISSED_SHOT = "Missed Shot"
TWO_POINTER = "2PT Field Goal"
THREE_POINTER = "3PT Field Goal"

# Court dimensions in feet. loc_x is the lateral offset from centre; loc_y starts at the baseline.
COURT_HALF_WIDTH = 25
COURT_LENGTH = 94


def is_made() -> Column:
    """Return true for a made shot. A null or unknown event counts as a miss."""
    return F.col("event_type").eqNullSafe(MADE_SHOT)


def is_three() -> Column:
    """Return true for a three-point attempt. A null or unknown type counts as a two-pointer."""
    return F.col("shot_type").eqNullSafe(THREE_POINTER)


def shot_outcome() -> Column:
    """Return 1 for a made shot and 0 otherwise."""
    return is_made().cast("int")


def shot_value() -> Column:
    """Return the points scored: 3 for a made three-pointer, 2 for other made shots, else 0."""
    return F.when(~is_made(), 0).when(is_three(), 3).otherwise(2)


def has_valid_location() -> Column:
    """Check that both coordinates are in bounds; false for null, NaN and sentinel values."""
    x_in_bounds = F.col("loc_x").between(-COURT_HALF_WIDTH, COURT_HALF_WIDTH)
    y_in_bounds = F.col("loc_y").between(0, COURT_LENGTH)
    return F.isnotnull("loc_x") & F.isnotnull("loc_y") & x_in_bounds & y_in_bounds


def has_valid_distance() -> Column:
    """Check that the distance is within the court length; false for null and sentinel values."""
    return F.isnotnull("shot_distance") & F.col("shot_distance").between(
        0, COURT_LENGTH
    )
