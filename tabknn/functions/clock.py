"""Calendar buckets for epoch timestamps, using integer arithmetic that is independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass

from tabknn.functions.sqltext import literal
from tabknn.functions.values import floor_div

WEEKDAYS = (
    "MONDAY",
    "TUESDAY",
    "WEDNESDAY",
    "THURSDAY",
    "FRIDAY",
    "SATURDAY",
    "SUNDAY",
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY

_TICKS_PER_SECOND = {"s": 1, "ms": 1000}
# The Unix epoch falls on a Thursday, three days after the start of the week.
_EPOCH_WEEK_OFFSET_SECONDS = 3 * SECONDS_PER_DAY


@dataclass(frozen=True)
class EpochTimeConfig:
    """Settings for interpreting an epoch column: its unit, a fixed UTC offset and the slot length within an hour."""

    unit: str = "s"
    utc_offset_hours: int = -5
    slot_minutes: int = 30

    def __post_init__(self) -> None:
        if self.unit not in _TICKS_PER_SECOND:
            raise ValueError(
                f"unit must be one of {sorted(_TICKS_PER_SECOND)}, not {self.unit!r}"
            )
        if self.slot_minutes < 1 or 60 % self.slot_minutes:
            raise ValueError(
                f"slot_minutes must divide an hour, and {self.slot_minutes} does not"
            )

    def seconds(self, timestamp: str) -> str:
        """Convert the timestamp to epoch seconds, rounding down."""
        return self.interval_no(timestamp, 1)

    def interval_no(self, timestamp: str, width_seconds: int) -> str:
        """Return the number of whole ``width_seconds`` intervals since the epoch."""
        return floor_div(timestamp, width_seconds * _TICKS_PER_SECOND[self.unit])

    def weekly_bucket(self, timestamp: str) -> list[str]:
        """Return aliased expressions for the time-of-week columns ``day``, ``hour`` and ``slot`` (1-based)."""
        second_of_week = self._since_monday(timestamp)
        day_names = ", ".join(map(literal, WEEKDAYS))
        return [
            f"elt(int({second_of_week} div {SECONDS_PER_DAY}) + 1, {day_names}) AS day",
            f"int({second_of_week} % {SECONDS_PER_DAY} div {SECONDS_PER_HOUR}) AS hour",
            f"int({second_of_week} % {SECONDS_PER_HOUR} div {60 * self.slot_minutes} + 1) AS slot",
        ]

    def date_no(self, timestamp: str) -> str:
        """Return the local date as days since 1970-01-01."""
        local_second = f"pmod({self.seconds(timestamp)}, {SECONDS_PER_DAY}) + {self.utc_offset_hours * SECONDS_PER_HOUR}"
        return f"({self.interval_no(timestamp, SECONDS_PER_DAY)} + {floor_div(local_second, SECONDS_PER_DAY)})"

    def day_start(self, timestamp: str) -> str:
        """Truncate the timestamp to local midnight, in epoch seconds."""
        return f"({self.seconds(timestamp)} - {self._since_monday(timestamp)} % {SECONDS_PER_DAY})"

    def week_start(self, timestamp: str) -> str:
        """Truncate the timestamp to local midnight on Monday, in epoch seconds."""
        return f"({self.seconds(timestamp)} - {self._since_monday(timestamp)})"

    def _since_monday(self, timestamp: str) -> str:
        offset = self.utc_offset_hours * SECONDS_PER_HOUR + _EPOCH_WEEK_OFFSET_SECONDS
        return f"pmod({self.seconds(timestamp)} % {SECONDS_PER_WEEK} + {offset}, {SECONDS_PER_WEEK})"
