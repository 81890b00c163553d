"""Column expressions for touches, i.e. individual impressions within a user journey."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchledger.schemas import TOUCH_ORDER


def touch_struct(*payload: Column | str) -> Column:
    """Build a struct that sorts in touch order: `min` gives the first touch, `max` the last."""
    return F.struct(*TOUCH_ORDER, *payload)


def conversion_time() -> Column:
    """Return a silver impression's conversion timestamp, or null unless `conversion` is true."""
    return F.when(F.col("conversion"), F.col("conversion_timestamp"))


def is_on_conversion_path() -> Column:
    """Check whether a silver impression belongs to a conversion path."""
    return F.col("conversion_id").isNotNull()


def has_user_and_campaign() -> Column:
    """Check whether an impression has both a non-null `uid` and a non-null `campaign`."""
    return F.col("uid").isNotNull() & F.col("campaign").isNotNull()
