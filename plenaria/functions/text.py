"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode whitespace, as Python's str.strip() removes it:
# spaces, tabs, line breaks, no-break and other Unicode space separators.
_EDGE_SPACE = r"^[\s\p{Z}\x{FEFF}\x{0085}]+|[\s\p{Z}\x{FEFF}\x{0085}]+$"


def ustrip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; inner text is kept.

    Spark's ``trim`` only removes ASCII spaces, so tabs and no-break spaces
    would survive it.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _EDGE_SPACE, "")
