"""Text cleaning expressions.

Spark's ``trim`` removes only ASCII spaces, while the feed pads names with
no-break spaces and other Unicode blanks.  These helpers use one explicit
character class for Unicode white space so that Spark (Java regex) and any
RE2-based engine read the same pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, written as the body of a
# regex character class: tab to carriage return, space, U+0085, no-break space,
# Ogham space, the U+2000..U+200A spaces, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE_CHARS = (
    r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WHITESPACE = f"[{WHITESPACE_CHARS}]"

# Legal-form words removed from vendor names; CO and COMPANY are kept.
LEGAL_SUFFIXES = ("LLC", "INC", "CORPORATION", "CORP", "LTD", "INCORPORATED")

# Separators between joint vendor names, e.g. "A Corp / B Ltd".
VENDOR_SEPARATORS = "/;|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def clean_upper(c: Column | str) -> Column:
    """Strip Unicode white space at both ends, then upper-case."""
    return F.upper(strip_unicode(c))


def normalize_key(c: Column | str) -> Column:
    """Join key for alias lists: white-space runs become one space, trimmed, upper-cased."""
    collapsed = F.regexp_replace(_col(c), f"{WHITESPACE}+", " ")
    return F.upper(strip_unicode(collapsed))


def legal_suffix_pattern() -> str:
    """Regex matching a legal-form word with the commas, dots and blanks before it
    and at most one dot after it, in any case."""
    words = "|".join(LEGAL_SUFFIXES)
    return f"(?i)[,.{WHITESPACE_CHARS}]*\\b(?:{words})\\b\\.?"


def strip_legal_suffix(c: Column | str) -> Column:
    """Remove LLC, INC, CORPORATION, CORP, LTD and INCORPORATED as whole words,
    then trim and upper-case."""
    return clean_upper(F.regexp_replace(_col(c), legal_suffix_pattern(), ""))


def primary_vendor(c: Column | str) -> Column:
    """First firm of a joint vendor name, with its legal suffix removed."""
    escaped = "".join("\\" + ch for ch in VENDOR_SEPARATORS)
    first = F.regexp_replace(clean_upper(c), f"(?s)[{escaped}].*$", "")
    return strip_legal_suffix(first)


def is_blank(c: Column | str) -> Column:
    """True when the text is empty after stripping Unicode white space (NULL stays NULL)."""
    return strip_unicode(c) == F.lit("")
