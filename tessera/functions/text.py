"""Text expressions: Unicode whitespace stripping, code-point lengths and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters that Python's str.strip() removes by default: U+0009..U+000D,
# U+001C..U+001F, U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.
WHITESPACE_CODE_POINTS = (
    list(range(0x09, 0x0E)) + list(range(0x1C, 0x20)) + [0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)


def strip_text(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; inner characters stay."""
    return F.btrim(text, F.lit(WHITESPACE))


def code_points(text: Column) -> Column:
    """Length in code points (a character beyond U+FFFF counts once)."""
    return F.length(text)


# Maximal runs of Unicode letters, and the runs of everything else between them.
_RUNS = r"(\p{L}+|\P{L}+)"


def display_label(name: Column, dashes_to_spaces: bool = False) -> Column:
    """Capitalise every maximal run of Unicode letters: first letter upper, rest lower.

    Other characters are kept, so ``ka-o`` gives ``Ka-O`` and ``mk2x`` gives ``Mk2X``.  With
    ``dashes_to_spaces`` each ``-`` first becomes a space.
    """
    source = F.replace(name, F.lit("-"), F.lit(" ")) if dashes_to_spaces else name
    runs = F.regexp_extract_all(source, F.lit(_RUNS), 1)
    cased = F.transform(
        runs,
        lambda run: F.when(run.rlike(r"^\p{L}"),
                           F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))))
        .otherwise(run))
    return F.when(name.isNotNull(), F.array_join(cased, ""))
