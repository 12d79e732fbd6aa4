"""Date parsing and date feature extraction."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_add,
    date_from_unix_date,
    dayofmonth,
    floor,
    format_string,
    from_json,
    get,
    last_day,
    lit,
    quarter,
    regexp_replace,
    rint,
    rlike,
    substring,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

from cashcycle.functions.arrays import evaluate_once
from cashcycle.functions.text import first_match, trimmed

DOTTED_DATE = r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}"

# Dates outside this year range are misread values or sentinels for "never".
FIRST_YEAR, LAST_YEAR = 1900, 2100
_YEAR = "(19[0-9]{2}|20[0-9]{2}|2100)"

_TIME_OF_DAY = r"(?:[ T](?s:.*))?\z"
_DAY_AND_MONTH = "^([0-9]{1,2})[./-]([0-9]{1,2})[./-]"

# Date patterns in the CRM report, mapped to the replacements that convert them to ISO format.
_DATE_FORMATS = {
    _DAY_AND_MONTH + _YEAR + _TIME_OF_DAY: "$3-{month}-{day}",
    _DAY_AND_MONTH + "([0-9]{2})" + _TIME_OF_DAY: "20$3-{month}-{day}",
    "^" + _YEAR + "[-/]([0-9]{1,2})[-/]([0-9]{1,2})" + _TIME_OF_DAY: "$1-$2-$3",
}

# Epoch and accepted range of spreadsheet serial dates. Other numbers are not treated as dates.
_SERIAL_ORIGIN = date(1899, 12, 30)
_FIRST_SERIAL = 20_000
_LAST_SERIAL = (date(LAST_YEAR, 12, 31) - _SERIAL_ORIGIN).days

# Periods of the sine and cosine encodings. With 13, December and January are two steps apart.
_CYCLE_PERIODS = {"day": 31, "month": 13}


def repair_date(text: Column | str) -> Column:
    """Parse an OCR date from the first ``dd.mm.yyyy``, or else all digits as ddmmyyyy or ddmmyy.

    ``21.03.20251``, ``2103.2025`` and ``21.03.25`` all parse to 21 March 2025. Returns null for
    unparseable text, an invalid date or an out-of-range year.
    """
    digits = regexp_replace(
        coalesce(first_match(text, DOTTED_DATE), text), "[^0-9]+", ""
    )
    with_century = regexp_replace(
        digits, "^(?<dayAndMonth>....)(?=..$)", "${dayAndMonth}20"
    )
    pattern = f"^(..)(..){_YEAR}$"
    repaired = regexp_replace(first_match(with_century, pattern), pattern, "$3-$2-$1")
    # Fast path: nearly all dates are well formed and need one regex match instead of five.
    is_well_formed = rlike(text, lit(rf"^[0-9]{{2}}\.[0-9]{{2}}\.{_YEAR}\z"))
    year = substring(text, 7, 4)
    month = substring(text, 4, 2)
    day = substring(text, 1, 2)
    iso_text = when(is_well_formed, concat_ws("-", year, month, day)).otherwise(
        repaired
    )
    return iso_text.try_cast("date")


def parse_mixed_date(text: Column | str, month_first: bool = False) -> Column:
    """Parse a day-first, year-first or spreadsheet serial date; return null for anything else.

    Day and month are never swapped to make a date valid; set ``month_first`` for US-format exports.
    """
    day, month = ("$2", "$1") if month_first else ("$1", "$2")

    def parse(value: Column) -> Column:
        iso_candidates = [
            regexp_replace(
                first_match(value, pattern), pattern, iso.format(day=day, month=month)
            )
            for pattern, iso in _DATE_FORMATS.items()
        ]
        serial = first_match(value, r"^0*([0-9]{5})(?:\.[0-9]+)?\z", 1).cast("int")
        in_range = (serial >= _FIRST_SERIAL) & (serial <= _LAST_SERIAL)
        serial_date = when(in_range, date_add(lit(_SERIAL_ORIGIN), serial))
        return coalesce(coalesce(*iso_candidates).try_cast("date"), serial_date)

    return evaluate_once(trimmed(text), parse)


def cyclical_date_features(day: Column | str) -> dict[str, Column]:
    """Return a date's day, month and year, plus sine and cosine encodings of its day and month."""
    features = {"day": dayofmonth(day), "month": F.month(day), "year": F.year(day)}
    for unit, period in _CYCLE_PERIODS.items():
        for trig_func in (math.sin, math.cos):
            values = [
                round(trig_func(2 * math.pi * step / period), 9) + 0.0
                for step in range(32)
            ]
            lookup_table = from_json(lit(str(values)), "array<double>")
            features[f"{unit}_{trig_func.__name__}"] = get(lookup_table, features[unit])
    return features


def normalize_ocr_date(text: Column | str) -> Column:
    """Normalise an OCR date to a dot-separated string.

    Uses the first ``dd.mm.yyyy`` match, falling back to all digits if there are at least six.
    """
    digits = first_match(regexp_replace(text, "[^0-9]+", ""), "[0-9]{6,}")
    dotted = regexp_replace(digits, "^(..)(..)", "$1.$2.")
    return coalesce(first_match(text, DOTTED_DATE), dotted)


def extract_date_parts(text: Column | str) -> list[Column]:
    """Extract the day, month and year of the first day-first date, without validating them."""
    pattern = "([0-9]{1,2})[./]([0-9]{1,2})[./]([0-9]{2,4})"
    return [first_match(text, pattern, group).cast("int") for group in (1, 2, 3)]


def date_from_parts(day: Column, month: Column, year: Column) -> Column:
    """Build a date from its parts; return null if it is invalid or the year is out of range."""
    iso_text = format_string(
        "%s-%s-%s", year.cast("int"), month.cast("int"), day.cast("int")
    )
    return when(year.between(FIRST_YEAR, LAST_YEAR), iso_text.try_cast("date"))


def rebuild_date(day: Column, month: Column, year: Column, raw: Column) -> Column:
    """Invert :func:`cyclical_date_features`, parsing ``raw`` if the parts form no valid date."""
    return coalesce(
        date_from_parts(day, month, year), parse_mixed_date(raw.cast("string"))
    )


def _is_month_end(day: Column) -> Column:
    return day == last_day(day)


_CALENDAR_EXTRACTORS = {
    "epoch_day": unix_date,
    "day": dayofmonth,
    "month": F.month,
    "quarter": quarter,
    "weekday": weekday,
    "month_start": lambda day: dayofmonth(day) == 1,
    "month_end": _is_month_end,
    "quarter_end": lambda day: _is_month_end(day) & (F.month(day) % 3 == 0),
}


def calendar_features(
    column: str, prefix: str, parts: Sequence[str]
) -> dict[str, Column]:
    """Return calendar features of a date, named ``<prefix>_<part>``. Monday is weekday 0."""
    day = col(column)
    return {f"{prefix}_{part}": _CALENDAR_EXTRACTORS[part](day) for part in parts}


def add_rounded_days(day: Column | str, days: Column | str) -> Column:
    """Add a fractional number of days to a date, rounding half to even."""
    return date_add(day, rint(days).cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
