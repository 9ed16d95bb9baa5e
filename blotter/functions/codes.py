"""Code tables and classifying predicates for report columns."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Victim descent codes and their labels, as the source data dictionary lists them.
DESCENT_LABELS: dict[str, str] = {
    "A": "Other Asian",
    "B": "Black",
    "C": "Chinese",
    "D": "Cambodian",
    "F": "Filipino",
    "G": "Guamanian",
    "H": "Hispanic/Latin/Mexican",
    "I": "American Indian/Alaskan Native",
    "J": "Japanese",
    "K": "Korean",
    "L": "Laotian",
    "O": "Other",
    "P": "Pacific Islander",
    "S": "Samoan",
    "U": "Hawaiian",
    "V": "Vietnamese",
    "W": "White",
    "X": "Unknown",
    "Z": "Asian Indian",
}

KNOWN_DESCENT_CODES = list(DESCENT_LABELS)

# Parts of the day over the HHMM clock value, as half-open bands [low, high).
# Night wraps midnight, so it has two bands; anything else is NoPartOfDay.
PART_OF_DAY_BANDS: list[tuple[str, int, int]] = [
    ("Morning", 500, 1200),
    ("Noon", 1200, 1700),
    ("Afternoon", 1700, 2100),
    ("Night", 2100, 2400),
    ("Night", 0, 500),
]
NO_PART_OF_DAY = "NoPartOfDay"
PARTS_OF_DAY = ["Morning", "Noon", "Afternoon", "Night", NO_PART_OF_DAY]

# Weapon codes 100 to 199 are firearms.
FIREARM_CODES = (100, 199)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def part_of_day(hhmm: Column | str) -> Column:
    """Label an integer HHMM clock value; minutes are not validated, null is NoPartOfDay."""
    c = _col(hhmm)
    expr = None
    for label, low, high in PART_OF_DAY_BANDS:
        cond = (c >= low) & (c < high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(NO_PART_OF_DAY))


def is_firearm(code: Column | str) -> Column:
    """True for a non-null weapon code from 100 to 199; null codes give false."""
    c = _col(code)
    return F.coalesce(c.between(*FIREARM_CODES), F.lit(False))


def is_present(c: Column | str) -> Column:
    """Not null and not the empty string; no trimming."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def decode_descent(code: Column | str) -> Column:
    """The label of a descent code; unlisted text keeps itself, null stays null.

    Matching is exact and case-sensitive, with no trimming.
    """
    c = _col(code)
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(DESCENT_LABELS.items())])
    return F.coalesce(F.try_element_at(mapping, c), c)


def normal_location(c: Column | str) -> Column:
    """An address with runs of blanks collapsed to one and the ends trimmed; case kept."""
    return F.trim(F.regexp_replace(_col(c), " +", " "))
