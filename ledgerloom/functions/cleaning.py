"""Column expressions that clean raw text values.

Each helper maps Columns to a Column, so cleaning is evaluated on the
executors inside whole-stage code generation; there are no Python UDFs.
Conventions for derived columns: ``*_clean`` for a normalised identifier,
``*_dt`` for a parsed timestamp, ``*_num`` for a parsed number and
``is_*_bad`` for a 0/1 quality flag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a value: every Unicode White_Space
# character (tab, line feed, vertical tab, form feed, carriage return, space,
# next line, no-break space, ogham space mark, en quad .. hair space, line
# separator, paragraph separator, narrow no-break space, medium mathematical
# space, ideographic space) plus the separator controls U+001C..U+001F that
# Python's str.strip also removes.
WHITE_SPACE = (
    "\t\n\u000b\f\r \u001c\u001d\u001e\u001f\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Identifier values (compared after stripping and lower-casing) that mean
# "missing". Note that "n/a" is deliberately not among them.
ID_NULL_TOKENS = ("", "nan", "none", "null")
_LONGEST_TOKEN = max(len(t) for t in ID_NULL_TOKENS)

# Accepted date and date-time layouts, in the order they are tried:
#   yyyy-M-d, M/d/yyyy, d/M/yyyy (only when the first number exceeds 12),
#   yyyy/M/d, each optionally followed by a space or "T" and H:mm or H:mm:ss.
# Dash layouts are already in the form Spark's strict cast reads, so after
# one shape check they are cast directly (the common, fast case). Slash
# layouts are rewritten to "#yyyy-M-d H:mm:ss" by one regex replacement per
# layout; the "#" marks text that matched a layout.
_DASH_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2}(?:[ T]\d{1,2}:\d{2}(?::\d{2})?)?$"
_TIME = r"(?:[ T](\d{1,2}):(\d{2})(?::(\d{2}))?)?$"
_YEAR_FIRST = (r"^(\d{4})([-/])(\d{1,2})\2(\d{1,2})" + _TIME, "#$1-$3-$4 $5:$6:$7")
_DAY_FIRST = (r"^(1[3-9]|[2-9]\d)/(\d{1,2})/(\d{4})" + _TIME, "#$3-$2-$1 $4:$5:$6")
_MONTH_FIRST = (r"^(\d{1,2})/(\d{1,2})/(\d{4})" + _TIME, "#$3-$1-$2 $4:$5:$6")

# A plain decimal: optional sign, digits with an optional fraction (or a
# leading point), optional exponent. Rejects "1,200", "12d", "NaN",
# "Infinity", "0x1p3" and "15%", which a bare cast would partly accept.
PLAIN_DECIMAL = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _printable_ascii(code: Column) -> Column:
    return (code >= 33) & (code <= 126)


def strip_edges(c: Column | str) -> Column:
    """Remove surrounding white space of any kind; inner spaces stay.

    Every white-space character is either at most U+0020 or outside ASCII,
    so a value whose first and last characters are printable ASCII is
    returned as is; only the rest pay for the character-set trim.
    """
    col = _col(c)
    clean_edges = _printable_ascii(F.ascii(col)) & _printable_ascii(
        F.ascii(F.substring(col, -1, 1))
    )
    return F.when(clean_edges, col).otherwise(F.btrim(col, F.lit(WHITE_SPACE)))


def clean_id(c: Column | str) -> Column:
    """Normalise a text identifier, keeping its case.

    Surrounding white space is stripped; an empty result or one of
    ``nan``/``none``/``null`` in any case becomes NULL.
    """
    stripped = strip_edges(c)
    # Only short values can be a token, so longer ones skip the lower-casing.
    token = (F.length(stripped) <= _LONGEST_TOKEN) & F.lower(stripped).isin(*ID_NULL_TOKENS)
    return F.when(token, F.lit(None).cast("string")).otherwise(stripped)


def clean_device_id(c: Column | str) -> Column:
    """``clean_id`` followed by a full Unicode lower-casing."""
    return F.lower(clean_id(c))


def parse_timestamp(c: Column | str) -> Column:
    """Parse date or date-time text whose layout varies by row.

    Returns ``timestamp_ntz``; date-only values are midnight. Text that is
    not one of the accepted layouts, or that names a date or time that does
    not exist (``2024-02-30``, ``24:00``), gives NULL.

    Dash layouts pass one shape check and go straight to Spark's strict cast,
    which rejects impossible dates and times. Other text goes through a
    linear chain of regex replacements to the same canonical form; every
    step reads the previous one once, so no regex runs twice per value.
    """
    text = strip_edges(c)
    return F.when(text.rlike(_DASH_SHAPE), text.try_cast("timestamp_ntz")).otherwise(
        _parse_slash_layouts(text)
    )


def _parse_slash_layouts(text: Column) -> Column:
    # The rewrites mark what they recognise with "#"; text that brings its own is no date.
    text = F.regexp_replace(text, "(?s)^#.*", "")
    for pattern, canonical in (_YEAR_FIRST, _DAY_FIRST, _MONTH_FIRST):
        text = F.regexp_replace(text, pattern, canonical)
    # "#2024-3-7 ::" (no time) -> "#2024-3-7"; "#2024-3-7 5:06:" -> seconds 00.
    text = F.regexp_replace(F.regexp_replace(text, " ::$", ""), ":$", ":00")
    # Keep only text that matched a layout: drop the marker, blank the rest.
    text = F.regexp_replace(text, "^#|^[^#].*$", "")
    return text.try_cast("timestamp_ntz")


def parse_number(
    c: Column | str, strip_dollar: bool = False, strip_capital_c: bool = False
) -> Column:
    """Parse numeric text to a double; anything else becomes NULL.

    Surrounding white space is stripped first. ``strip_dollar`` removes every
    ``$`` and ``strip_capital_c`` every capital ``C`` (a lower-case ``c``
    stays, so ``31.5c`` fails). What is left must be a plain decimal.
    """
    text = strip_edges(c)
    if strip_dollar:
        text = F.replace(text, F.lit("$"), F.lit(""))
    if strip_capital_c:
        text = F.replace(text, F.lit("C"), F.lit(""))
    number = text.try_cast("double")
    return F.when(text.rlike(PLAIN_DECIMAL) & (F.abs(number) < float("inf")), number)


def parse_failed(raw: Column | str, parsed: Column | str) -> Column:
    """1 when the raw value is present but did not parse, else 0.

    A blank or token value that is not NULL counts as a failure.
    """
    return (_col(raw).isNotNull() & _col(parsed).isNull()).cast("int")


def missing_hyphen_flag(raw_order_id: Column | str) -> Column:
    """1 when the raw ID contains ``ORD`` (case-sensitive) but no ``-``."""
    raw = _col(raw_order_id)
    return F.when(raw.contains("ORD") & ~raw.contains("-"), 1).otherwise(0)


def prefix_flag(cleaned_id: Column | str, prefix: str) -> Column:
    """1 when the cleaned ID starts with ``prefix`` (case-sensitive), else 0."""
    return F.when(_col(cleaned_id).startswith(prefix), 1).otherwise(0)
