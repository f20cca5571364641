"""The measures that stations report and the feeds that deliver them."""

import re
from enum import Enum
from typing import NamedTuple


class FaultSentinel(Enum):
    """The sentinel values that a faulty sensor sends instead of a measurement."""

    NEVER = "never"
    ZERO = "zero"
    ZERO_OR_LESS = "zero or less"


class Measure(NamedTuple):
    """A quantity that stations measure. Its code is also the name of its feed."""

    code: str
    alias: str | None
    display_name: str
    unit: str
    fault: FaultSentinel


# The standard measures in feed order, each with the alias that the source uses for it.
MEASURES = (
    Measure(
        "rainfall", "accumulated_rain_1h", "Hourly Rainfall", "mm", FaultSentinel.NEVER
    ),
    Measure("temperature", "currentTemp", "Temperature", "°C", FaultSentinel.ZERO),
    Measure("heat-index", "heat_index", "Heat Index", "°C", FaultSentinel.ZERO),
    Measure("humidity", None, "Humidity", "%", FaultSentinel.ZERO),
    Measure(
        "pressure", "currentPres", "Pressure (MSLP)", "hPa", FaultSentinel.ZERO_OR_LESS
    ),
    Measure("wind-speed", "wind_speed", "Wind Speed", "m/s", FaultSentinel.NEVER),
    Measure(
        "wind-direction", "wind_direction", "Wind Direction", "°", FaultSentinel.NEVER
    ),
)

DEFAULT_FEEDS = tuple(measure.code for measure in MEASURES)

# Measures that vary around a baseline. Rain and wind are bursty and have no stable baseline.
STEADY_MEASURES = ("temperature", "heat-index", "humidity", "pressure")

FEED_NAME_PATTERN = r"[A-Za-z0-9_-]+"


def parse_feed_list(setting: str) -> tuple[str, ...]:
    """Parse a comma-separated feed list, preserving order. Return the default feeds if empty."""
    feeds = tuple(dict.fromkeys(filter(None, map(str.strip, setting.split(",")))))
    invalid_feeds = [
        feed for feed in feeds if not re.fullmatch(FEED_NAME_PATTERN, feed)
    ]
    if invalid_feeds:
        raise ValueError(
            f"Feed names may hold only ASCII letters, digits, _ and -: {invalid_feeds}"
        )
    return feeds or DEFAULT_FEEDS
