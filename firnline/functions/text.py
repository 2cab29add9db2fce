"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space, including tabs and CR.

    ``F.trim`` removes only spaces, which would leave the CR of a CRLF line.
    """
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def first_word(text: Column) -> Column:
    """The first white-space-separated word of a name; NULL for a blank name."""
    word = F.regexp_extract(text, r"^\s*(\S+)", 1)
    return F.when(word != "", word)
