"""Text renderings of metrics for reports and alerts.

Every value is first rounded to 6 decimals, which removes the noise of binary floating
point (``0.1 * 3``), and then rounded half away from zero to the digits shown. Rounding
is done on decimals, so the result never depends on how a double prints, and a
negative value that rounds to zero prints as ``0.00``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsemetrics.functions.columns import col


def _settled(value: str | Column) -> Column:
    """The value rounded half away from zero to 6 decimals, as an exact decimal."""
    return F.round(col(value).cast("decimal(38,10)"), 6).cast("decimal(38,6)")


def fixed(value: str | Column, digits: int = 2) -> Column:
    """``value`` with exactly ``digits`` decimals, e.g. ``2.30``; NULL stays NULL."""
    rounded = F.round(_settled(value), digits).cast(f"decimal(38,{digits})")
    return rounded.cast("string")


def percent(value: str | Column, digits: int = 2) -> Column:
    """A share as a percent: ``0.2137`` becomes ``21.37%``."""
    return F.concat(fixed(col(value) * 100, digits), F.lit("%"))


def signed_percent(value: str | Column, digits: int = 2) -> Column:
    """A relative change as a signed percent: ``+2.00%``, ``-0.50%``, zero as ``+0.00%``."""
    text = fixed(col(value) * 100, digits)
    sign = F.when(F.startswith(text, F.lit("-")), F.lit("")).otherwise(F.lit("+"))
    return F.concat(sign, text, F.lit("%"))


def significant(value: str | Column, digits: int = 3) -> Column:
    """A non-negative count rounded half up to ``digits`` significant digits, as a plain integer.

    ``12345`` becomes ``12300``, ``87`` stays ``87`` and ``9995`` becomes ``10000``.
    """
    v = _settled(value)
    whole = F.round(v, 0).cast("decimal(38,0)")
    width = F.length(whole.cast("string"))
    drop = F.greatest(width - F.lit(digits), F.lit(0))
    scale = F.pow(F.lit(10), drop).cast("decimal(38,0)")
    rounded = (F.floor(v / scale + F.lit(0.5).cast("decimal(2,1)")) * scale).cast("decimal(38,0)")
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(rounded.cast("string"))
