"""Text clean-up expressions: trimming, blank detection and case rules.

All helpers return native Spark Columns, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, in code point order: tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space,
# ogham space mark, the en quad to hair space range U+2000-U+200A, line
# separator, paragraph separator, narrow no-break space, medium mathematical
# space and ideographic space. A byte-order mark (U+FEFF) is not white space.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Strip Unicode white space from both ends; NULL stays NULL."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def clean_text(c: str | Column) -> Column:
    """Trim, and turn a value that is empty after trimming into NULL."""
    return F.nullif(trim_ws(c), F.lit(""))


def clean_upper(c: str | Column) -> Column:
    return F.upper(clean_text(c))


def clean_lower(c: str | Column) -> Column:
    return F.lower(clean_text(c))


def is_blank(c: str | Column) -> Column:
    """True for a non-NULL value that is empty after trimming."""
    return col(c).isNotNull() & (trim_ws(c) == F.lit(""))
