"""Word tokens: lower-case, then split at runs of separators.

Separators are the ASCII punctuation characters, every Unicode white-space character
(tab, no-break and ideographic spaces included) and the information separators
U+001C to U+001F. Non-ASCII punctuation such as guillemets stays inside tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: \p{Punct} is the ASCII punctuation class, \p{IsWhite_Space} the Unicode
# White_Space property, \x1c-\x1f the four information separators.
WORD_SEPARATORS = r"[\p{Punct}\p{IsWhite_Space}\x1c-\x1f]+"


def word_array(text: Column | str) -> Column:
    """Array of tokens of ``text``; may hold empty strings at the ends of the array."""
    return F.split(F.lower(F.col(text) if isinstance(text, str) else text), WORD_SEPARATORS)
