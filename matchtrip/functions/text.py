"""Text normalisation and price-text parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Trim and lower-case: the common key form of cities and other labels."""
    return F.lower(F.trim(_col(c)))


def ticket_price(c: str | Column) -> Column:
    """Ticket price text to a number: drop every '£', comma and space.

    Text that is not a number after that ('Sold out', empty, null) is null.
    """
    return F.regexp_replace(_col(c), "[£, ]", "").try_cast("double")


# Characters removed from ticket notes: * # $ % & ' ( ) + , - . : =
TICKET_INFO_PUNCTUATION = "[*#$%&'()+,\\-.:=]"


def ticket_info(c: str | Column) -> Column:
    """Strip the ticket-note punctuation, then trim and lower-case."""
    return F.lower(F.trim(F.regexp_replace(_col(c), TICKET_INFO_PUNCTUATION, "")))


# The last '$' amount of a rental price text: '$', optional whitespace, then
# digits with optional thousands commas.
DOLLAR_AMOUNT = r"\$\s*(\d+(?:,\d{3})*)"


def last_dollar_amount(c: str | Column) -> Column:
    """Whole dollars of the last ``$`` amount in the text; null if there is none."""
    amounts = F.regexp_extract_all(_col(c), F.lit(DOLLAR_AMOUNT), F.lit(1))
    last = F.try_element_at(amounts, F.lit(-1))
    return F.regexp_replace(last, ",", "").try_cast("double")


def strip_line_feeds(c: str | Column) -> Column:
    """Delete line feeds; no space is put in their place."""
    return F.regexp_replace(_col(c), "\n", "")
