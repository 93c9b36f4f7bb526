"""Number parsing on text columns, kept inside Spark's generated code.

Every function takes and returns a ``Column``; none uses a Python UDF.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole number: optional sign and ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Decimal number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# White-space characters trimmed from both ends of a number cell.
_WHITE_SPACE = " \t\n\r\f\u000b"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.btrim(c, F.lit(_WHITE_SPACE))


def is_blank_cell(c: Column) -> Column:
    """True for a missing cell: null or empty text. A cell of spaces is not blank."""
    return c.isNull() | (c == "")


def strict_long(c: Column) -> Column:
    """BIGINT of a trimmed cell that is a sign and digits within 64 bits, else null."""
    t = strip_space(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def grouped_double(c: Column) -> Column:
    """DOUBLE of a cell that, with every comma removed and trimmed, is a decimal number.

    ``"1,500.0"`` gives 1500.0; anything that is not a decimal number gives null.
    """
    t = strip_space(F.replace(c, F.lit(","), F.lit("")))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def whole_number(c: Column) -> Column:
    """BIGINT of text whose trimmed value is a whole number within 64 bits.

    Accepts ``1987``, ``1987.0``, `` 12 `` and ``1.987e3``; ``19.5``, words and
    values beyond 64 bits give null.
    """
    t = strip_space(c)
    d = t.try_cast("decimal(38,18)")
    return (
        F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))
        .when(t.rlike(DECIMAL_TEXT) & (d == F.floor(d)), d.try_cast("bigint"))
    )


def truncated_long(c: Column) -> Column:
    """BIGINT of trimmed decimal text, truncated toward zero (``30.9`` gives 30)."""
    t = strip_space(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("decimal(38,18)").try_cast("bigint"))


def decimal_or_nan(c: Column) -> Column:
    """DOUBLE of trimmed decimal text; the text ``NaN`` gives NaN; anything else null."""
    t = strip_space(c)
    return (
        F.when(t == "NaN", F.lit(float("nan")))
        .when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    )


def is_number_text(c: Column) -> Column:
    """True when trimmed text is a decimal number or ``NaN``."""
    t = strip_space(c)
    return t.rlike(DECIMAL_TEXT) | (t == "NaN")
