"""Clock arithmetic for HHMM integers, local dates and time-zone conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Airports whose departure and arrival slots are controlled.
SLOT_CONTROLLED_AIRPORTS = ("JFK", "DCA", "LGA", "EWR", "SFO", "LAX", "ORD")

# Origin for minute indexes; any fixed instant works.
_MINUTE_ORIGIN = "1900-01-01 00:00:00"


def normalize_midnight(hhmm: Column) -> Column:
    """Clock value 2400 becomes 0 (used for actual times)."""
    return F.when(hhmm == 2400, F.lit(0)).otherwise(hhmm)


def hhmm_minutes(hhmm: Column) -> Column:
    """Minutes after midnight of an HHMM integer; 2400 gives 1440."""
    return (F.floor(hhmm / 100) * 60 + F.pmod(hhmm, F.lit(100))).cast("int")


def at_clock(day: Column, hhmm: Column) -> Column:
    """Local timestamp of an HHMM clock on ``day``. 2400 rolls to 00:00 of the next day."""
    return F.timestamp_add("MINUTE", hhmm_minutes(hhmm), day.cast("timestamp_ntz"))


def scheduled_arrival_date(fl_date: Column, crs_dep: Column, crs_arr: Column) -> Column:
    """Same day when the scheduled arrival clock is later, or at most 799 (HHMM)
    behind the departure clock; otherwise the next day."""
    same_day = (crs_dep < crs_arr) | (crs_dep - crs_arr).between(0, 799)
    return F.when(same_day, fl_date).otherwise(F.date_add(fl_date, 1))


def actual_departure_date(fl_date: Column, crs_dep: Column, dep: Column) -> Column:
    """Same day when the plane left after its slot or under 100 (HHMM) before it;
    an hour or more early is read as a late departure on the next day."""
    same_day = (dep > crs_dep) | ((crs_dep - dep) < 100)
    return F.when(same_day, fl_date).otherwise(F.date_add(fl_date, 1))


def nearest_at_clock(ts: Column, hhmm: Column) -> Column:
    """The time with clock ``hhmm`` nearest ``ts``, the later of two equally near ones."""
    ahead = hhmm_minutes(hhmm) - F.hour(ts) * 60 - F.minute(ts)
    return F.timestamp_add("MINUTE", F.pmod(ahead + 719, F.lit(1440)) - 719, ts)


def hhmmss(ts: Column) -> Column:
    """Clock text ``HH:mm:ss`` of a timestamp."""
    return F.date_format(ts, "HH:mm:ss")


def local_to_utc(ts: Column, zone: Column) -> Column:
    """Wall-clock time in an IANA zone to UTC wall-clock time.

    In a daylight-saving overlap the earlier instant is taken; a time inside a
    gap is shifted forward by the gap.
    """
    return F.convert_timezone(zone, F.lit("UTC"), ts)


def minute_index(ts: Column) -> Column:
    """Whole minutes since a fixed origin, the timestamp first cut to the minute.

    The difference of two indexes counts minute boundaries, so 10:00:59 and
    10:01:00 are one minute apart.
    """
    return F.timestamp_diff("MINUTE", F.lit(_MINUTE_ORIGIN).cast("timestamp_ntz"), ts).cast("int")


def minutes_between(start: Column, end: Column) -> Column:
    """Signed whole minutes from ``start`` to ``end`` (times on whole minutes)."""
    return F.timestamp_diff("MINUTE", start, end).cast("int")


def slot_controlled(airport: Column) -> Column:
    return airport.isin(*SLOT_CONTROLLED_AIRPORTS).cast("int")
