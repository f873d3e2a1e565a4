"""Text in one canonical form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def composed(c: Column) -> Column:
    """The text in Unicode normal form C, so that equal-looking letters are equal bytes.

    Spark has no such function of its own; the Unicode library that it ships
    does the work inside the JVM.  Text of ASCII characters only is passed through.
    """
    form_c = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False))
    return F.when(F.octet_length(c) > F.char_length(c), form_c).otherwise(c)
