"""Column expressions used by the operators, nearly all made of Spark built-ins."""

from marketpanel.functions.dates import strict_date, strict_timestamp, utc_text
from marketpanel.functions.text import fold, unicode_fold, unicode_trim

__all__ = [
    "strict_date",
    "strict_timestamp",
    "utc_text",
    "fold",
    "unicode_fold",
    "unicode_trim",
]
