"""Column expressions that turn raw catalog and listing text into typed values.

All parsing is built from Spark SQL functions, so it stays inside whole-stage
code generation.  Unparsable text becomes NULL through ``try_cast`` instead of
failing the job, which keeps the parsers safe under ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.split() and str.strip() see it: the
# regex class \s, the separator categories, and the ASCII information
# separators and NEL that \s leaves out.
WHITE_SPACE_CLASS = r"[\s\x0B\p{Z}\x1c-\x1f\x85]"

_NUMBER_TYPE = "decimal(38,10)"


def strip_white_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(
        col, rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", ""
    )


def parse_number(col: Column) -> Column:
    """Trimmed numeric text as an exact decimal; anything else is NULL."""
    return F.trim(col).try_cast(_NUMBER_TYPE)


def parse_year(col: Column) -> Column:
    """Year text read as a decimal number and truncated: '1994.0' is 1994.

    Text such as 'I', '2019–', '(2005)' or '' gives NULL.
    """
    return parse_number(col).try_cast("int")


def parse_rating(col: Column) -> Column:
    """Numeric text rounded half-up to one decimal, as a double."""
    return F.round(parse_number(col), 1).cast("double")


def parse_double(col: Column) -> Column:
    """Numeric text as a double; 'NaN' and 'Infinity' are not numbers here."""
    return parse_number(col).cast("double")


def parse_whole_number(col: Column) -> Column:
    """Text of a whole number (optional sign, digits only) as a bigint.

    '12,345' and '12.0' are not whole-number text and give NULL.
    """
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))


def parse_list_literal(col: Column) -> Column:
    """A list literal such as ``['Drama', "Dara O'Venn"]`` as array<string>.

    Elements keep their order and lose only their enclosing single or double
    quotes; '[]' is an empty array; NULL and text that is not a bracketed
    list give NULL.
    """
    elements = F.regexp_extract_all(col, F.lit(r"""'[^']*'|"[^"]*\""""), 0)
    unquoted = F.transform(elements, lambda e: F.substring(e, 2, F.length(e) - 2))
    return F.when(F.trim(col).rlike(r"(?s)^\[.*\]$"), unquoted)


def parse_run_length(col: Column, *, require_both: bool = False) -> Column:
    """Run length such as '2h 32min' in minutes.

    With ``require_both=False`` a missing part counts 0 ('2h' is 120, '50min'
    is 50).  With ``require_both=True`` only text with both an hours and a
    minutes part gives a value.  Text with neither part, '' and NULL give
    NULL in both readings, as does a length too long for an integer.
    """
    hours = F.regexp_extract(col, r"(\d+)\s*h", 1).try_cast("int")
    minutes = F.regexp_extract(col, r"(\d+)\s*min", 1).try_cast("int")
    if require_both:
        return F.try_add(F.try_multiply(hours, F.lit(60)), minutes)
    return F.when(
        hours.isNotNull() | minutes.isNotNull(),
        F.try_add(F.try_multiply(F.coalesce(hours, F.lit(0)), F.lit(60)), F.coalesce(minutes, F.lit(0))),
    )


def parse_genre_list(col: Column) -> Column:
    """'Action; Crime; ' as ['Action', 'Crime']: split at ';', strip, drop empties."""
    pieces = F.transform(F.split(col, ";"), strip_white_space)
    return F.filter(pieces, lambda p: p != "")


def decade_of(year: Column) -> Column:
    """floor(year / 10) * 10, also for negative years."""
    return (year - F.pmod(year, F.lit(10))).cast("int")
