"""Column expressions for decoding and checking message text.

All are built-in Spark expressions, so they run inside whole-stage codegen.
The rules follow the JVM's own parsers, which producers and the original
consumers of these topics use: ``Integer.parseInt`` for keys and quantities
(restricted to ASCII digits) and ``Double.parseDouble`` for prices.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer literal: optional sign, ASCII digits, nothing else (no trimming).
INT_LITERAL_RE = r"\A[+-]?[0-9]+\z"

# A Java floating-point literal as Double.parseDouble accepts it: surrounding
# characters up to U+0020 are ignored; then an optional sign and NaN,
# Infinity, a decimal with optional exponent, or a hexadecimal with binary
# exponent, the last two with an optional f/F/d/D suffix.
JAVA_DOUBLE_RE = (
    r"\A[\x00-\x20]*[+-]?(?:NaN|Infinity"
    r"|(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX](?:[0-9a-fA-F]++(?:\.[0-9a-fA-F]*+)?|\.[0-9a-fA-F]++)[pP][+-]?[0-9]+[fFdD]?"
    r")[\x00-\x20]*\z"
)


def decode_utf8(col: Column) -> Column:
    """Bytes to text as UTF-8; each maximal invalid subsequence becomes U+FFFD.

    A null stays null and empty bytes give an empty string.
    """
    return F.make_valid_utf8(col.cast("string"))


def is_wellformed_utf8(col: Column) -> Column:
    """True when the bytes are well-formed UTF-8 (overlong forms, surrogates
    and truncated sequences are not); null for null."""
    return F.is_valid_utf8(col.cast("string"))


def int32_or_null(text: Column) -> Column:
    """The 32-bit integer a text spells, or null.

    Accepts an optional ``+``/``-`` and ASCII digits only, so ``07`` and
    ``+7`` give 7 while `` 7``, ``7\\r``, letters, non-ASCII digits and values
    outside the signed 32-bit range give null.
    """
    return F.when(text.rlike(INT_LITERAL_RE), text.try_cast("int"))


def is_java_double(text: Column) -> Column:
    """True when ``Double.parseDouble`` would accept the text."""
    return F.coalesce(text.rlike(JAVA_DOUBLE_RE), F.lit(False))


def java_double_or_null(text: Column) -> Column:
    """The double a Java floating literal spells, or null if it is not one.

    Spark's cast parses with the JVM's own parser, so the values agree
    exactly; the regex refuses the extra spellings the cast also takes
    (``nan``, ``inf``, ``infinity`` in any case).
    """
    return F.when(is_java_double(text), text.try_cast("double"))


def split_tokens(line: Column, separator: str) -> Column:
    """Split a line on a separator pattern, removing trailing empty tokens.

    The separator is a regular expression, as in ``String.split``.  A leading
    separator yields a leading empty token, doubled separators yield inner
    empty tokens, and a line made only of separators yields an empty array.
    """
    if separator == " ":
        stripped = F.rtrim(line)
    else:
        stripped = F.regexp_replace(line, "(?:" + separator + r")+\z", "")
    pattern = separator if separator != " " else " "
    empty = F.array().cast("array<string>")
    return F.when(stripped == "", empty).otherwise(F.split(stripped, pattern))
