"""Posted pay ranges as annual pay in units of 10,000 yuan."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A pay range: low-high, a unit (万 = 10,000, 千 = 1,000), '/', a period (月 month, 年 year).
PAY_RANGE = "^([0-9]+(?:\\.[0-9]+)?)-([0-9]+(?:\\.[0-9]+)?)([万千])/([月年])$"
# Unit multipliers in units of 10,000 yuan and periods per year.
UNIT_FACTORS = {"万": 1.0, "千": 0.1}
PERIODS_PER_YEAR = {"月": 12.0, "年": 1.0}


def annual_salary(col: Column | str) -> Column:
    """(low + high) / 2 * unit * periods, or NULL when the text is not a
    plain range such as ``1-1.5万/月`` (``面议``, mixed units, ``K``, ...)."""
    raw = F.col(col) if isinstance(col, str) else col
    c = F.regexp_replace(raw, "^\\s+|\\s+$", "")
    ok = c.rlike(PAY_RANGE)
    low = F.regexp_extract(c, PAY_RANGE, 1).try_cast("double")
    high = F.regexp_extract(c, PAY_RANGE, 2).try_cast("double")
    unit_txt = F.regexp_extract(c, PAY_RANGE, 3)
    period_txt = F.regexp_extract(c, PAY_RANGE, 4)
    unit = F.when(unit_txt == "万", F.lit(UNIT_FACTORS["万"])).when(unit_txt == "千", F.lit(UNIT_FACTORS["千"]))
    period = (F.when(period_txt == "月", F.lit(PERIODS_PER_YEAR["月"]))
              .when(period_txt == "年", F.lit(PERIODS_PER_YEAR["年"])))
    return F.when(ok, (low + high) / 2 * unit * period)
