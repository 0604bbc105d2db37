"""Text-line expressions: first-tab splits, whitespace runs, token cleaning, strict integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens of corpus lines: space, tab, LF, CR and FF.
TOKEN_SEPARATORS = " \t\n\r\f"
# Characters that separate the fields of link lines: Java's \s set (space, tab, LF, VT, FF, CR).
FIELD_WHITESPACE = " \t\n\x0b\f\r"
# Characters that separate friends in a friend list: space and tab.
FRIEND_SEPARATORS = " \t"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _char_class(chars: str) -> str:
    escapes = {" ": " ", "\t": r"\t", "\n": r"\n", "\r": r"\r", "\f": r"\f", "\x0b": r"\x0B"}
    return "".join(escapes[c] for c in chars)


def runs_of(line: Column | str, separators: str) -> Column:
    """Array of the maximal runs of characters not in ``separators`` (no empty strings)."""
    pattern = f"[^{_char_class(separators)}]+"
    return F.regexp_extract_all(_col(line), F.lit(pattern), F.lit(0))


def has_tab(line: Column | str) -> Column:
    return F.instr(_col(line), "\t") > 0


def first_tab_key(line: Column | str) -> Column:
    """Text before the first tab, or the whole line when it has none."""
    return F.split_part(_col(line), F.lit("\t"), F.lit(1))


def first_tab_value(line: Column | str) -> Column:
    """Text after the first tab (further tabs kept), or ``''`` when the line has none."""
    parts = F.split(_col(line), "\t", 2)
    return F.coalesce(F.get(parts, 1), F.lit(""))


def clean_token(token: Column | str) -> Column:
    """The Bloom filter's cleaning rule: drop every ``'``, then blank each character outside a-z and A-Z.

    There is no trimming and no case folding: ``red1`` gives ``red `` and ``42`` two spaces.
    """
    return F.regexp_replace(F.translate(_col(token), "'", ""), r"[^a-zA-Z]", " ")


def is_int32_text(value: Column | str) -> Column:
    """True when the text is an optional sign then ASCII digits, within the 32-bit integer range."""
    v = _col(value)
    return F.coalesce(v.rlike(r"\A[+-]?[0-9]+\z") & v.try_cast("int").isNotNull(), F.lit(False))
