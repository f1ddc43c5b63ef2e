"""Aircraft registry jobs: lookup list, page extraction, ages, failures, rejects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import registry as R
from contrail.plans.cleaning import distinct_tail_numbers

REGISTRATION_COLUMNS = ["tail_num", *R.REGISTRY_LABELS]


def lookup_list(seq: DataFrame, base_url: str = R.DEFAULT_REGISTRY_BASE_URL) -> DataFrame:
    """Distinct registrations flown, with the registry lookup key and page address."""
    tails = distinct_tail_numbers(seq)
    key = R.lookup_key(F.col("tail_num"))
    return tails.select("tail_num", key.alias("lookup_key"),
                        F.concat(F.lit(base_url), key).alias("url"))


def usable_pages(pages: DataFrame) -> DataFrame:
    """Per address, the latest successful fetch (ties: lowest html).

    A grouped minimum over (negated fetch time, html) keeps one page per address
    and is partly computed before the shuffle, so refetched addresses stay cheap.
    """
    ok = pages.filter((F.col("status") == 200) & F.col("html").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.lit("1900-01-01 00:00:00").cast("timestamp_ntz"), F.col("fetched_at"))
    pick = F.min(F.struct((-micros).alias("_t"), F.col("html")))
    return ok.groupBy("url").agg(pick.alias("_p")).select("url", F.col("_p.html").alias("html"))


def extract_registrations(pages: DataFrame) -> DataFrame:
    """Model, engine, build years and cancellation date, one row per fetched aircraft."""
    latest = usable_pages(pages)
    found = latest.select(R.tail_from_url(F.col("url")).alias("tail_num"), R.registry_fields(F.col("html")).alias("_f"))
    return found.select("tail_num", "_f.*")


def aircraft_ages(registrations: DataFrame, as_of: dt.date = R.DEFAULT_AS_OF) -> DataFrame:
    """Age in whole years at ``as_of`` from validated build years."""
    year = R.resolve_build_year(F.col("man_yr"), F.col("dreg_man_yr"), F.col("cncl_date"), as_of)
    return registrations.select("tail_num", R.aircraft_age(year, as_of).alias("aircraft_age"))


def page_failures(lookups: DataFrame, pages: DataFrame) -> DataFrame:
    """Lookup addresses that never produced a usable page: attempts and last failure."""
    listed = pages.join(lookups.select("url"), "url", "left_semi")
    per_url = listed.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(((F.col("status") == 200) & F.col("html").isNotNull()).cast("int")).alias("_ok"),
        F.max(F.struct("fetched_at", "status")).alias("_last"))
    out = lookups.join(per_url, "url", "left").filter(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
    attempts = F.coalesce(F.col("attempts"), F.lit(0)).cast("long")
    reason = F.when(attempts == 0, F.lit("not fetched")).otherwise(
        F.concat(F.lit("http "), F.col("_last.status").cast("string")))
    return out.select("url", "tail_num", reason.alias("reason"), attempts.alias("attempts"),
                      F.col("_last.fetched_at").alias("last_fetched_at"))


def value_rejects(registrations: DataFrame) -> DataFrame:
    """Non-empty year and date texts that fail validation, one row per aircraft and field."""
    checks = {
        "man_yr": R.valid_year(F.col("man_yr")).isNull(),
        "dreg_man_yr": R.valid_year(F.col("dreg_man_yr")).isNull(),
        "cncl_date": R.valid_cancel_date(F.col("cncl_date")).isNull(),
    }
    cells = F.array(*[F.struct(F.lit(field).alias("field"), F.col(field).alias("raw_value"), bad.alias("_bad"))
                      for field, bad in checks.items()])
    long = registrations.select("tail_num", F.explode(cells).alias("_c")).select("tail_num", "_c.*")
    keep = F.col("raw_value").isNotNull() & (F.col("raw_value") != "") & F.col("_bad")
    return long.filter(keep).select("tail_num", "field", "raw_value")
