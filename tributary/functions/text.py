"""String rules as Spark column expressions.

The line formats handled here come from Java programs, so splitting, trimming
and pattern matching follow Java's rules rather than Spark's defaults:

* splitting drops trailing empty fields (a line of separators gives no field,
  an empty line gives one empty field);
* trimming removes every character up to U+0020, not only spaces;
* a pattern must match the whole value (``\\A`` .. ``\\z``), so a trailing
  newline does not slip through as it would with ``$``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Java's String.trim removes: U+0000 through U+0020.
_JAVA_TRIM_CHARS = "".join(chr(i) for i in range(0x21))


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c) -> Column:
    """Strip characters up to U+0020 from both ends (Java ``String.trim``)."""
    return F.trim(col_of(c), F.lit(_JAVA_TRIM_CHARS))


def split_keep_trailing(c, sep: str = ",") -> Column:
    """Split at every literal ``sep``, keeping trailing empty fields."""
    return F.split(col_of(c), re.escape(sep), -1)


def java_split(c, pattern: str) -> Column:
    """Split at every match of the regex ``pattern`` with Java's rules.

    Trailing empty strings are removed; an input made only of separators
    gives no field; an empty input gives one empty field; a separator at the
    start gives a leading empty field.
    """
    s = col_of(c)
    # In an array of its own, so that the text is split once however often the parts are used.
    parts = F.array(F.split(s, pattern, -1))
    last = lambda p: F.size(p) - F.array_position(F.transform(F.reverse(p), lambda x: x != ""), True).cast("int") + 1
    kept = F.transform(parts, lambda p: F.when(F.exists(p, lambda x: x != ""), F.slice(p, 1, last(p))).otherwise(F.slice(p, 1, 0)))
    return F.when(s == "", F.array(F.lit(""))).otherwise(F.get(kept, 0))


def split_drop_trailing(c, sep: str = ",") -> Column:
    """Split at every literal ``sep`` and drop trailing empty fields.

    Matches Java's ``String.split(sep)``: ``"a,b,,"`` gives ``[a, b]``,
    ``",,"`` gives ``[]`` and ``""`` gives ``[""]``.
    """
    return java_split(c, re.escape(sep))


def whole_match(c, pattern: str) -> Column:
    """True when the whole value matches ``pattern`` (null stays null)."""
    return col_of(c).rlike(f"\\A(?:{pattern})\\z")


# Valid e-mail: ASCII word characters, dots or hyphens on both sides of "@",
# then a dot and a 2 to 6 letter ASCII suffix.
STRICT_EMAIL = r"[A-Za-z0-9_.\-]+@[A-Za-z0-9_.\-]+\.[A-Za-z]{2,6}"

# Loose e-mail sample pattern: anything but "@" and white space around "@",
# and a final dot-separated part without dots.
LOOSE_EMAIL = r"[^@\s]+@[^@\s]+\.[^@.\s]+"


def letter_words(c) -> Column:
    """Maximal runs of Unicode letters, in order (cut at every non-letter)."""
    return F.regexp_extract_all(col_of(c), F.lit(r"\p{L}+"), 0)


def nonword_split(c) -> Column:
    """Tokens of ``\\W+`` splitting with Java's rules (ASCII word characters).

    A leading separator run gives one leading empty token, trailing empty
    tokens are dropped, an empty line gives one empty token and a line of
    separators only gives none.
    """
    return java_split(c, r"[^A-Za-z0-9_]+")


# ASCII white space as Java's \s: space, tab, LF, VT, FF, CR.
ASCII_SPACE = r"[ \t\n\x0B\f\r]"


def whitespace_tokens(c) -> Column:
    """Non-empty pieces between runs of ASCII white space."""
    return F.filter(F.split(col_of(c), ASCII_SPACE + "+", -1), lambda t: t != "")


def utf8_text(c) -> Column:
    """Bytes read as UTF-8 text; null when the bytes are not valid UTF-8.

    Spark's ``decode`` fails the whole job on malformed input, so message
    bytes are cast instead and checked.
    """
    s = col_of(c).cast("string")
    return F.when(F.is_valid_utf8(s), s)


def utf8_text_lenient(c) -> Column:
    """Bytes read as UTF-8 text, malformed sequences replaced by U+FFFD."""
    return F.make_valid_utf8(col_of(c).cast("string"))
