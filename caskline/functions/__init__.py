"""Column expressions shared by the pipeline."""

from caskline.functions.casts import safe_divide, to_double, to_iso_day, to_long
from caskline.functions.text import (
    clean_upper,
    is_blank,
    normalize_key,
    primary_vendor,
    strip_legal_suffix,
    strip_unicode,
)

__all__ = [
    "clean_upper",
    "is_blank",
    "normalize_key",
    "primary_vendor",
    "safe_divide",
    "strip_legal_suffix",
    "strip_unicode",
    "to_double",
    "to_iso_day",
    "to_long",
]
