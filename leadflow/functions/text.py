"""String helpers shared by all request processing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_like, regexp_replace

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_white_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def equals_ignore_ascii_case(text: Column, expected: str) -> Column:
    """Check whether ``text`` equals ``expected``, ignoring only ASCII case (the Kelvin sign does not match ``k``)."""
    return regexp_like(text, lit(rf"(?i)\A{re.escape(expected)}\z"))


def mask_digits(text: Column) -> Column:
    """Replace each run of ASCII digits with a single ``#``."""
    return regexp_replace(text, "[0-9]+", "#")
