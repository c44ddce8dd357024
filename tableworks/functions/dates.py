"""Date parsing of typed-in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date written year-month-day at the very start of the text: four-digit year,
# one- or two-digit month and day, hyphens. Anything after it is ignored.
LEADING_YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def leading_ymd_date(text: Column | str) -> Column:
    """DATE from a leading ``yyyy-m-d`` in ``text``; NULL if absent or not a real date.

    Leading spaces are not skipped, so ``' 2024-01-05'`` gives NULL. Impossible
    dates such as Feb 30 or month 13 give NULL instead of failing the job.
    """
    t = F.col(text) if isinstance(text, str) else text
    head = F.regexp_extract(t, LEADING_YMD, 0)
    return F.when(head != "", F.try_to_date(head, "yyyy-M-d"))
