"""Free-text normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property. Spark's `trim` alone removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_label_sql(col_name: str) -> str:
    """Return `normalize_label` as a SQL string, for use where an expression is persisted, such as in a saved model."""
    escaped = "".join(f"\\u{ord(character):04x}" for character in WHITE_SPACE)
    # Trimming by a character set is slow, so skip it if the text starts and ends with visible ASCII.
    is_trimmed = f"ascii(`{col_name}`) BETWEEN 33 AND 126 AND ascii(substr(`{col_name}`, -1)) BETWEEN 33 AND 126"
    return f"lower(if({is_trimmed}, `{col_name}`, nullif(btrim(`{col_name}`, '{escaped}'), '')))"


def normalize_label(col_name: str) -> Column:
    """Trim and lowercase the text, returning null if the result is empty. Accents are preserved."""
    return F.expr(normalize_label_sql(col_name))
