"""Column expressions for star ratings typed as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number after trimming: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Characters removed from both ends before parsing (ASCII white space).
_EDGE_SPACE = r"^[ \t\n\r\f\u000B]+|[ \t\n\r\f\u000B]+$"


def parse_rating(stars: Column) -> Column:
    """Integer rating from typed star text, or NULL when it is not a number.

    White space at both ends is ignored, the text must be a plain decimal
    number, and the value is truncated toward zero: '4', '4.0', ' 4 ' and
    '4.5' all give 4. Values outside the 32-bit range give NULL. Everything
    stays inside Spark's expression engine (no Python UDF).
    """
    trimmed = F.regexp_replace(stars, _EDGE_SPACE, "")
    whole = F.regexp_extract(trimmed, r"^([+-]?[0-9]+)", 1)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), whole.try_cast("int")).cast("int")
