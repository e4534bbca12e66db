"""Listener cohorts: a column expression together with the labels it can produce.

Keeping the labels next to the expression lets a report list every cohort, including one that
has no rows, without scanning the data for them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MALE, FEMALE = "male", "female"
GENDERS = (FEMALE, MALE)

# Age bands (lower bound exclusive, upper bound inclusive) and their labels.
AGE_EDGES = (0, 25, 50, 100)


def band_label(lo: int, hi: int) -> str:
    return f"{lo + 1}-{hi}"


AGE_BANDS = tuple(band_label(lo, hi) for lo, hi in zip(AGE_EDGES, AGE_EDGES[1:]))


@dataclass(frozen=True)
class Cohort:
    """A cohort column (null outside every cohort) and the ordered list of its labels."""

    expr: Column
    labels: tuple[str, ...]


def gender_prefix(gender: Column | str = "gender") -> Cohort:
    """'male' or 'female' when gender starts with those exact characters (case-sensitive, untrimmed).

    'male_x' is male, 'Female' and ' female' are neither, and 'female' is never male.
    """
    g = F.col(gender) if isinstance(gender, str) else gender
    expr = F.when(g.startswith(FEMALE), F.lit(FEMALE)).when(g.startswith(MALE), F.lit(MALE))
    return Cohort(expr, GENDERS)


def gender_exact(gender: Column | str = "gender") -> Cohort:
    """'male' or 'female' only when gender equals that exact text."""
    g = F.col(gender) if isinstance(gender, str) else gender
    return Cohort(F.when(g.isin(*GENDERS), g), GENDERS)


def age_band(bd: Column | str = "bd", edges: Sequence[int] = AGE_EDGES) -> Cohort:
    """Band label for lo < bd <= hi; zero, negative, null and ages above the last edge are in none."""
    b = F.col(bd) if isinstance(bd, str) else bd
    expr = None
    labels = []
    for lo, hi in zip(edges, edges[1:]):
        label = band_label(lo, hi)
        labels.append(label)
        cond = (b > lo) & (b <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return Cohort(expr, tuple(labels))


def known_age(bd: Column | str = "bd") -> Column:
    """A usable age: strictly positive, with no upper limit."""
    b = F.col(bd) if isinstance(bd, str) else bd
    return b > 0
