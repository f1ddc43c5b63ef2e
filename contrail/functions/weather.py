"""Column rules that turn raw hourly weather text into numbers and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text patterns. ``\z`` anchors at the true end, so a trailing line break
# does not pass as a clean value.
WIND_PATTERN = r"^[0-9]{1,2}\z"
VISIBILITY_PATTERN = r"^([0-9]|10)(\.[0-9]+)?\z"
DEFAULT_VISIBILITY = 10.0

# Present-weather codes and the flag each one sets.
WEATHER_CODES = {"fog": "FG", "thunderstorm": "TS", "rain": "RA"}


def accepted_wind(text: Column) -> Column:
    """True when the whole text is one or two digits."""
    return F.coalesce(text.rlike(WIND_PATTERN), F.lit(False))


def clean_wind_speed(text: Column) -> Column:
    """Knots when the whole text is one or two digits ('07' is 7), else 0."""
    return F.when(accepted_wind(text), text.cast("int")).otherwise(F.lit(0))


def clean_gust_speed(text: Column, wind_speed: Column) -> Column:
    """Gust by the wind rule; an unusable gust takes the cleaned wind speed."""
    return F.when(accepted_wind(text), text.cast("int")).otherwise(wind_speed)


def accepted_visibility(text: Column) -> Column:
    return F.coalesce(text.rlike(VISIBILITY_PATTERN), F.lit(False))


def clean_visibility(text: Column) -> Column:
    """Miles when the text is 0-9 or 10 with an optional fraction, else 10.

    This is a pattern, not a clamp: '10.5' stays, '15.00' and '2.50V' become 10.
    """
    return F.when(accepted_visibility(text), text.cast("double")).otherwise(F.lit(DEFAULT_VISIBILITY))


def weather_flag(text: Column, code: str) -> Column:
    """1 when the present-weather text contains ``code`` (case-sensitive), else 0."""
    return F.when(text.contains(code), F.lit(1)).otherwise(F.lit(0))
