"""Text helpers that stay inside Spark's JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next line, no-break space,
# ogham space mark, en quad to hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
UNICODE_WHITESPACE = ("\t\n\u000b\u000c\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004"
                      "\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
# The same set as a Java regex character class, for patterns that run without Unicode mode.
WHITESPACE_CLASS = ("[\\t\\n\\x0B\\f\\r \\u0085\\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029"
                    "\\u202F\\u205F\\u3000]")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode included; NULL stays NULL.

    Spark's trim() only removes ASCII spaces; ``btrim`` with the full set needs no regex.
    """
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def is_sentinel(c: Column | str, sentinel: str = "Unknown") -> Column:
    """True where the whole cell equals the sentinel exactly (case and spaces count)."""
    return _col(c) == F.lit(sentinel)


def split_list(c: Column | str, separator: str = ",") -> Column:
    """Split a delimited list into an array of stripped tokens; empty tokens are kept."""
    pattern = "\\" + separator if separator in r".[]{}()\*+?^$|" else separator
    return F.transform(F.split(_col(c), pattern), strip_unicode)
