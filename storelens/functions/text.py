"""Text compared without regard to blanks and case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Unicode white space: the ASCII controls, NEL and the separators.
WHITE_SPACE = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"


def single_blanks(text: Column | str) -> Column:
    """``text`` without white space at its ends and with one blank for every run of it inside."""
    return F.regexp_replace(F.regexp_replace(text, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", ""), f"{WHITE_SPACE}+", " ")


def comparable(text: Column | str) -> Column:
    """``text`` with single blanks and in lower case."""
    return F.lower(single_blanks(text))
