"""Identify recently received records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderline.functions.clock import MICROS_PER_WEEK


def is_recent_arrival(
    observations: DataFrame, lookback_micros: int = MICROS_PER_WEEK
) -> Column:
    """Return a predicate for rows received less than `lookback_micros` before the latest row in `observations`."""
    received_micros = F.unix_micros("received_at")
    (latest_micros,) = observations.agg(F.max(received_micros)).first()
    return received_micros > (latest_micros or 0) - lookback_micros
