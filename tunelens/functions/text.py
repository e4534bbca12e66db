"""Column expressions for raw comma-separated lines and song titles.

All of them are native Spark expressions, so they stay inside whole-stage code generation.
Regular expressions use ``\\z`` (true end of input) rather than ``$``, which in Java also matches
before a final line break.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = r"\N"

# Characters U+0000 to U+0020, stripped from the ends of artist names and titles.
_CONTROL_CLASS = r"[\x00-\x20]"

# A plain title: only ASCII letters, digits, white space (space, tab, LF, VT, FF, CR), '_', '.', '?', '(', ')', '-'.
PLAIN_TITLE_PATTERN = r"^[A-Za-z0-9\s_.?()-]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """Splits at every comma with no quoting, then drops trailing empty fields.

    ``a,b,,`` gives ``[a, b]``, ``a,`` gives ``[a]``, and ``,,`` or the empty line give ``[]``.
    """
    trimmed = F.regexp_replace(_col(line), r",+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, ",", -1))


def split_all_fields(line: Column | str) -> Column:
    """Splits at every comma with no quoting, keeping every field, trailing empty ones included."""
    return F.split(_col(line), ",", -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, or null when the line is shorter."""
    return F.get(fields, index)


def null_text(value: Column) -> Column:
    """Delimited-text null marker: a field that is exactly ``\\N`` is null."""
    return F.when(value != F.lit(NULL_TEXT), value)


def unwrap(value: Column | str) -> Column:
    """Drops the first two and the last character, meant for a ``b'...'`` literal; needs 3 characters."""
    c = _col(value)
    return c.substr(F.lit(3), F.length(c) - F.lit(3))


def trim_control(value: Column | str) -> Column:
    """Strips characters U+0000 to U+0020 from both ends."""
    return F.regexp_replace(_col(value), rf"^{_CONTROL_CLASS}+|{_CONTROL_CLASS}+\z", "")


def join_fields(cols: Sequence[Column | str], sep: str = ",") -> Column:
    """Joins fields into one delimited line, writing null as ``\\N``."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit(NULL_TEXT)) for c in cols])


def parse_int(value: Column | str) -> Column:
    """32-bit integer written as an optional minus sign and decimal digits; anything else is null."""
    c = _col(value)
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("int"))


def parse_float(value: Column | str) -> Column:
    """Nearest 32-bit float to an optionally signed decimal number with an optional fraction; else null."""
    c = _col(value)
    return F.when(c.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), c.try_cast("float"))


def is_plain_title(name: Column | str) -> Column:
    """True for a non-empty title made only of the plain-title characters (see ``PLAIN_TITLE_PATTERN``)."""
    return _col(name).rlike(PLAIN_TITLE_PATTERN)


def require_nonempty(cols: Sequence[Column | str]) -> Column:
    """True when every one of ``cols`` is non-empty text (null counts as missing)."""
    cond = None
    for c in cols:
        test = _col(c) != ""
        cond = test if cond is None else cond & test
    return cond if cond is not None else F.lit(True)


def split_words(value: Column | str) -> Column:
    """Splits at every single space, keeping empty pieces (two spaces give an empty word)."""
    return F.split(_col(value), " ", -1)


def title_words(name: Column | str) -> Column:
    """Raw words of a title: ends stripped, each line break a space, split at every single space.

    Case is kept, nothing else is removed, and two spaces in a row give an empty word.
    """
    flat = F.translate(trim_control(name), "\n\r", "  ")
    return F.split(flat, " ", -1)


def lower_text(value: Column | str) -> Column:
    """Locale-free full Unicode lower-case mapping, used to match titles regardless of case."""
    return F.lower(_col(value))
