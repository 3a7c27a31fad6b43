"""Column expressions that read typed values out of text.

CSV fields are split with a JVM regular expression rather than a Python
function, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field preceded by its comma: a double-quoted field with doubled
# quotes as escapes, or an unquoted field without commas or quotes. A quoted
# field reads as quoted stretches side by side, and possessive repeats keep no
# state per character, so a long field cannot overflow the stack.
_FIELD = r',((?:"[^"]*")++|[^,"]*+)'
_INT = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c.contains("\r"), F.regexp_replace(c, r"\r$", "")).otherwise(c)


def csv_split(line: Column | str) -> Column:
    """Raw fields of one CSV line, still quoted as written.

    A comma is put in front of the line so that every field, the first one
    included, is found as a comma followed by its text; an empty line is one
    empty field. Use :func:`csv_well_formed` to check that the fields cover
    the whole line. A line without quotes is simply cut at its commas.
    """
    line = _col(line)
    return F.when(line.contains('"'), F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)).otherwise(
        F.split(line, ","))


def csv_well_formed(line: Column | str, raw_fields: Column) -> Column:
    """True when the fields and their commas account for every character.

    A line without quotes is cut at its commas, so nothing of it can be missing.
    """
    line = _col(line)
    return ~line.contains('"') | (F.length(F.array_join(raw_fields, ",")) == F.length(line))


def csv_value(raw: Column) -> Column:
    """A raw field's value: quotes removed, doubled quotes undone, empty as NULL."""
    unquoted = F.when(
        raw.startswith('"'),
        F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"'),
    ).otherwise(raw)
    return F.when(unquoted != "", unquoted)


def strict_int(c: Column | str) -> Column:
    """Base-10 integer text to INT; NULL for anything else or out of range."""
    c = _col(c)
    return F.when(c.rlike(_INT), c.try_cast("int"))


def is_bad_int(c: Column | str) -> Column:
    """A non-empty value that is not a base-10 integer."""
    c = _col(c)
    return c.isNotNull() & strict_int(c).isNull()


def loose_number(c: Column | str) -> Column:
    """Number text (as a JSON number or a quoted one) to DOUBLE; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))
