"""Address encodings and the lookup URL built from a house's two address parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LOOKUP_BASE = "https://lookup.example.test/find?v=1"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def form_encode(text: Column | str) -> Column:
    """HTML form encoding of the UTF-8 bytes: letters, digits and ``. - * _`` kept, space to ``+``,
    every other byte ``%XX`` in upper-case hex. Null stays null."""
    return F.url_encode(_col(text))


def legacy_encode(text: Column | str) -> Column:
    """The older link escaping, kept byte for byte for compatibility with existing links.

    In order: ``,`` plus one whitespace character becomes ``%2C+``; each run of one to four
    whitespace characters becomes ``+`` (so five spaces give ``++``); then a remaining ``,``
    becomes ``%2``. Nothing else is escaped. Null stays null.
    """
    t = F.regexp_replace(_col(text), r",\s", "%2C+")
    t = F.regexp_replace(t, r"\s{1,4}", "+")
    return F.replace(t, F.lit(","), F.lit("%2"))


def lookup_url(street: Column, where: Column, base: str = DEFAULT_LOOKUP_BASE) -> Column:
    """``base&street=<street>&where=<where>`` from already-encoded parts."""
    return F.concat(F.lit(base + "&street="), street, F.lit("&where="), where)
