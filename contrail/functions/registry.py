"""Aircraft registration rules: tail numbers, registry fields, years and ages."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2019, 8, 1)
DEFAULT_REGISTRY_BASE_URL = "https://registry.example.org/aircraft/inquiry/result?nNumberTxt="
DAYS_PER_YEAR = 365.2425

# Registry page cell labels and the field each one fills, in output order.
REGISTRY_LABELS = {
    "ac_model": "Model",
    "eng_model": "Engine Model",
    "man_yr": "Mfr Year",
    "dreg_man_yr": "Year Manufacturer",
    "cncl_date": "Cancel Date",
}

YEAR_PATTERN = r"^(19|20)[0-9]{2}\z"
CANCEL_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/(19|20)[0-9]{2}\z"


def with_n_prefix(tail: Column) -> Column:
    """Registration with a leading 'N' added when it is missing; case kept."""
    return F.when(tail.startswith("N"), tail).otherwise(F.concat(F.lit("N"), tail))


def lookup_key(tail: Column) -> Column:
    """Registry lookup key: the registration without its first character."""
    return F.substring(tail, 2, 1 << 30)


def tail_from_url(url: Column) -> Column:
    """'N' followed by the text after the last '=' of a registry address."""
    return F.concat(F.lit("N"), F.substring_index(url, "=", -1))


def valid_year(text: Column) -> Column:
    """The year when the text is exactly four digits starting 19 or 20, else null."""
    return F.when(text.rlike(YEAR_PATTERN), text.cast("int"))


def valid_cancel_date(text: Column) -> Column:
    """A zero-padded MM/DD/YYYY date that exists on the calendar, else null."""
    return F.when(text.rlike(CANCEL_DATE_PATTERN), F.try_to_date(text, "MM/dd/yyyy"))


def resolve_build_year(man_yr: Column, dreg_man_yr: Column, cncl_date: Column,
                       as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """Use the deregistered aircraft's year when the number was cancelled on or
    after the as-of date (the earlier holder flew then), else the current one's."""
    cancelled = valid_cancel_date(cncl_date)
    late = F.coalesce(cancelled >= F.lit(as_of), F.lit(False))
    return F.when(late, valid_year(dreg_man_yr)).otherwise(valid_year(man_yr))


def aircraft_age(year: Column, as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """Years from 30 June of the build year to ``as_of``, rounded half to even."""
    days = F.datediff(F.lit(as_of), F.make_date(year, F.lit(6), F.lit(30)))
    return F.bround(days / F.lit(DAYS_PER_YEAR), 0).cast("double")


class CellTexts(HTMLParser):
    """Text of the first element per ``data-label`` value. An open table cell, row or
    list item ends where the next one starts, as HTML lets it."""

    VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
    ENDED_BY = {"td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"},
                "tr": {"tr", "tbody", "tfoot"}, "li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}
    LISTS = {"table", "ul", "ol", "dl"}

    def __init__(self, labels: Collection[str]):
        super().__init__(convert_charrefs=True)
        self.labels, self.found, self.open = labels, {}, []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # An open element: its label, its tag, how deep its tag and lists are nested in it.
        self.open = [x for x in self.open if x[3] or tag not in self.ENDED_BY.get(x[1], ())]
        for x in self.open:
            x[2] += tag == x[1]
            x[3] += tag in self.LISTS
        label = next((value for name, value in attrs if name == "data-label"), None)
        if label in self.labels and label not in self.found:
            self.found[label] = []
            if tag not in self.VOID:
                self.open.append([label, tag, 1, 0])

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a closing slash means nothing outside void elements

    def handle_endtag(self, tag: str) -> None:
        row_ends = {"tr", "table", "tbody", "tfoot"}
        for x in self.open:
            if not x[3] and tag in row_ends and x[1] in ("td", "th", "tr"):
                x[2] = 0
            else:
                x[2] -= tag == x[1]
                x[3] -= tag in self.LISTS and x[3] > 0
        self.open = [x for x in self.open if x[2] > 0]

    def handle_data(self, data: str) -> None:
        for label, *_ in self.open:
            self.found[label].append(data)


def registry_fields(html: Column) -> Column:
    """A struct of the registry fields of a page: per field, the text of the first
    element with its label, without markup, entities decoded and outer white space
    trimmed. A missing label gives null, an empty cell ''."""
    @F.pandas_udf(", ".join(f"{name} string" for name in REGISTRY_LABELS))
    def read(pages: pd.Series) -> pd.DataFrame:
        rows = []
        for page in pages:
            cells = CellTexts(REGISTRY_LABELS.values())
            cells.feed(page or "")
            cells.close()
            rows.append([None if label not in cells.found else "".join(cells.found[label]).strip()
                         for label in REGISTRY_LABELS.values()])
        return pd.DataFrame(rows, columns=list(REGISTRY_LABELS), dtype=object)

    return read(html)
