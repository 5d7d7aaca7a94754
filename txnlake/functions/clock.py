"""Day and hour expressions based on ``step``, which is elapsed hours rather than calendar time."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, col, lit, pmod

from txnlake.schema import Day

HOURS_PER_DAY = 24
MICROS_PER_HOUR = 3_600_000_000


def day_bucket(step: Column | None = None) -> Column:
    """Return the day of a step, truncated toward zero: steps -23 to 23 are day 0, 24 is day 1."""
    step = col("step") if step is None else step
    return call_function("div", step, lit(HOURS_PER_DAY)).cast("int")


def expand_days(days: Iterable[Day], before: int = 0, after: int = 0) -> set[Day]:
    """Expand each day to ``[day - before, day + after]``. ``None`` (null step) is left as is."""
    offsets = range(-before, after + 1)
    return {None if day is None else day + offset for day in days for offset in offsets}


def hour_of_day() -> Column:
    """Return the hour of day (0 to 23). Negative steps wrap around, so step -1 is hour 23."""
    return pmod("step", lit(HOURS_PER_DAY))


def step_as_long() -> Column:
    """Cast ``step`` to bigint so that adding a window length cannot overflow."""
    return col("step").cast("bigint")


def window_starts(length: int, slide: int) -> Column:
    """Return an array of the start steps of all sliding windows that contain the row.

    A window of ``length`` steps starts at every multiple of ``slide``, including negative ones.
    """
    if slide < 1 or length < slide or length % slide:
        raise ValueError(
            f"The window length {length} must be a multiple of the slide {slide}"
        )
    latest_start = step_as_long() - pmod("step", lit(slide))
    return array(*(latest_start - offset for offset in range(0, length, slide)))
