"""Column expressions for parsing and truncating report dates."""

from pyspark.sql import Column
from pyspark.sql.functions import trunc, when

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(date_str: Column) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null for other formats and invalid dates."""
    return when(date_str.rlike(_ISO_DATE_PATTERN), date_str.try_cast("date"))


def week_start(date: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date, "week")


def month_start(date: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")
