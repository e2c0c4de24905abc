"""Text cleaning for city and state names.

Raw city and state text arrives padded with any kind of Unicode white space and in any
case. Cleaning strips white space from both ends, title-cases cities word-run by
word-run and upper-cases states. Accents and the Unicode normalization form are kept,
so 'Sao' and 'São' stay different.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: the White_Space characters plus the information separators
# U+001C..U+001F, the set Python's str.isspace accepts.
WHITE_SPACE = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
# Leading or trailing white space.
EDGE_SPACE = f"^{WHITE_SPACE}+|{WHITE_SPACE}+$"

# Any character that is not a Unicode letter.
NON_LETTER = r"(\P{L})"
# Marker put, with a space, after every non-letter so ``initcap`` starts a word there.
_MARK = "\u0001 "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: str | Column) -> Column:
    """Remove Unicode white space from both ends; null stays null."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def title_runs(c: str | Column) -> Column:
    """Title-case each run of letters: first letter upper case, the rest lower case.

    Digits, hyphens, apostrophes, combining marks and every other non-letter end a run,
    so "mogi-guaçu" gives "Mogi-Guaçu" and "3rd ave" gives "3Rd Ave". ``initcap`` alone
    starts words only after a space, so a marker and a space are put after every
    non-letter, ``initcap`` runs, and the markers are taken out again. Each inserted
    pair directly follows an original non-letter, so removing the pairs left to right
    restores the text exactly, even when it already held the marker. All three steps
    are code-generated string functions.
    """
    marked = F.regexp_replace(_col(c), NON_LETTER, "$1" + _MARK)
    return F.regexp_replace(F.initcap(marked), _MARK, "")


def clean_city(c: str | Column) -> Column:
    return title_runs(strip_unicode(c))


def clean_state(c: str | Column) -> Column:
    return F.upper(strip_unicode(c))
