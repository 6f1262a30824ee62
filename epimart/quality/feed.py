"""Health metrics for the case update feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, to_date

from epimart.datasets import CASES
from epimart.functions.dates import parse_iso_date
from epimart.plans.case_updates import has_key


def summarize_feed_activity(updates: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Summarize updates, resends, withdrawals and reporting delays by date received.

    An update's delay is the number of days from its report date to the date it was received.
    """
    received_on = to_date("received_at")
    delay = datediff(received_on, parse_iso_date(col(CASES.date_column)))
    # Resends are exact duplicates, so the extra grouping columns don't split an update ID.
    deduplicated_df = updates.groupBy(
        "update_id",
        "withdrawn",
        received_on.alias("received_on"),
        delay.alias("delay"),
        has_key().alias("has_key"),
    ).count()
    return deduplicated_df.groupBy("received_on").agg(
        count("*").alias("n_updates"),
        F.sum(col("count") - 1).alias("n_resends"),
        count_if("withdrawn").alias("n_withdrawals"),
        count_if(~col("has_key")).alias("n_keyless"),
        count_if(col("delay") > late_after_days).alias("n_late"),
        avg("delay").alias("mean_delay"),
        F.max("delay").alias("max_delay"),
    )
