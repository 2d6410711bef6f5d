"""The trip surrogate key.

The key is the lowercase hex MD5 of the key columns' text joined by ``-``, with a
marker for NULL so that a NULL never collapses into its neighbour. Text forms are
fixed so that the key does not depend on how an engine prints numbers:
timestamps as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, integers in decimal and amounts
with exactly two decimals, rounded half up.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.schemas import KEY_COLUMNS

NULL_MARKER = "_null_"


def key_text(c: Column, data_type: T.DataType) -> Column:
    """The text a value contributes to a surrogate key."""
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        # ``date_format`` would move a zoneless time that the session's zone skips.
        plain = c.cast("string")
        text = F.concat(F.substring(plain, 1, 19), F.lit("."), F.rpad(F.substring(plain, 21, 6), 6, "0"))
    elif isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        # NaN and infinities have no two-decimal form; they keep their plain text.
        text = F.coalesce(c.try_cast("decimal(38,2)").cast("string"), c.cast("string"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_MARKER))


def surrogate_key(df, columns) -> Column:
    """MD5 over the given columns of ``df`` in order, typed by ``df``'s schema."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.md5(F.concat_ws("-", *[key_text(F.col(c), types[c]) for c in columns]))


def trip_key(df) -> Column:
    """The trip key: vendor, pickup, dropoff, both zones and the total."""
    return surrogate_key(df, KEY_COLUMNS)
