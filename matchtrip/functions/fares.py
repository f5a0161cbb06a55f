"""Fare-specific expressions: airline names, layovers and country names."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 3166 alpha-2 code to country name, as used for airport countries.
COUNTRY_NAMES = {
    "US": "United States", "GB": "United Kingdom", "CA": "Canada", "DE": "Germany",
    "FR": "France", "JP": "Japan", "CN": "China", "IN": "India", "BR": "Brazil",
    "RU": "Russia", "AU": "Australia", "ZA": "South Africa", "NZ": "New Zealand",
    "ES": "Spain", "IT": "Italy", "MX": "Mexico", "KR": "South Korea", "SE": "Sweden",
    "NO": "Norway", "FI": "Finland", "DK": "Denmark", "PL": "Poland", "NG": "Nigeria",
    "EG": "Egypt", "SA": "Saudi Arabia", "AE": "United Arab Emirates", "SG": "Singapore",
    "TH": "Thailand", "MY": "Malaysia", "PH": "Philippines", "AT": "Austria",
    "BE": "Belgium", "CH": "Switzerland", "CZ": "Czech Republic", "GR": "Greece",
    "HU": "Hungary", "IE": "Ireland", "NL": "Netherlands", "PT": "Portugal",
    "RO": "Romania", "SK": "Slovakia", "SI": "Slovenia", "UA": "Ukraine",
    "HR": "Croatia", "LV": "Latvia", "LT": "Lithuania", "EE": "Estonia",
    "BG": "Bulgaria", "IS": "Iceland",
}

# Layover texts that carry no place: a bare duration unit left over from
# parsing, and the change-of-airport marker (both spellings).
NO_PLACE_LAYOVERS = ("min", "Change of airport", "Change of airports")

# Airline values that name no carrier.
NOT_AN_AIRLINE = "Separate tickets booked together"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def country_name(c: str | Column, names: dict = COUNTRY_NAMES) -> Column:
    """Full country name of an ISO code; 'Unknown' for other codes and null."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(names.items())])
    return F.coalesce(F.try_element_at(lookup, _col(c)), F.lit("Unknown"))


def primary_airline(c: str | Column) -> Column:
    """First airline of a printed list such as ``['Castair', 'Velora']``.

    Outer brackets and all apostrophes are removed, the text is cut at the
    first ``', '``, and the split name ``Jet`` becomes ``JetBlue``.
    """
    bare = F.regexp_replace(_col(c), r"^\[|\]$|'", "")
    return F.regexp_replace(F.substring_index(bare, ", ", 1), r"^Jet\z", "JetBlue")


def is_airline(c: str | Column) -> Column:
    """Usable airline name: not null, not empty, not the separate-tickets note.

    The name is read once, since a filter computes an expression anew at each mention.
    """
    return F.coalesce(~_col(c).isin("", NOT_AN_AIRLINE), F.lit(False))


def layover_array(c: str | Column) -> Column:
    """Layover place as an array: empty for null and place-less texts."""
    col = _col(c)
    return (
        F.when(col.isNull() | col.isin(*NO_PLACE_LAYOVERS), F.array().cast("array<string>"))
        .otherwise(F.array(col))
    )
