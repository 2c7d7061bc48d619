"""Reading keys and value clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of a timestamp inside reading keys and dimension reports.
TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_text(c) -> Column:
    """Text of a value for keys: shortest decimal with ``.0`` on whole doubles, fixed time layout."""
    return _col(c).cast("string")


def time_text(c) -> Column:
    return F.date_format(_col(c), TIME_TEXT_FORMAT)


def surrogate_key(*cols) -> Column:
    """Lower-case hex MD5 of the fields as text joined by ``-``, NULL rendered empty."""
    parts = [F.coalesce(c, F.lit("")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def reading_key(lon="lon", lat="lat", time="time") -> Column:
    """``GEO_ID``: the surrogate key of a reading's (lon, lat, time)."""
    return surrogate_key(value_text(lon), value_text(lat), time_text(time))


def nan_to_null(c) -> Column:
    """NaN (an undecoded missing value) becomes NULL; everything else is unchanged."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c) -> Column:
    """True for NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def kelvin_to_celsius(c) -> Column:
    return _col(c) - F.lit(273.15)
