"""How many participants stay active in the months after their first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.stats import percent
from ledgerline.functions.times import month_end


def participant_retention(adherence: DataFrame) -> DataFrame:
    """``(study_id, cohort_end, months_since, n_cohort, n_active, pct)`` from the activity log alone.

    Starting an assessment counts, whether or not its data arrived. Months without anyone active
    count 0, up to the last month in which any participant of any study is active.
    """
    def month_number(end: str):
        return F.year(end) * 12 + F.month(end)

    months = adherence.where("started_on is not null").select("study_id", "user_id", month_end("started_on").alias("month")).distinct()
    person = Window.partitionBy("study_id", "user_id")
    active = months.withColumn("cohort_end", F.min("month").over(person)).groupBy("study_id", "cohort_end", "month").agg(F.count("*").alias("n_active"))
    # From here on there is one row per study, cohort and month.
    cohorts = active.groupBy("study_id", "cohort_end").agg(
        F.max(F.when(F.col("month") == F.col("cohort_end"), F.col("n_active"))).alias("n_cohort"),
        F.map_from_entries(F.collect_list(F.struct(month_number("month") - month_number("cohort_end"), "n_active"))).alias("active"),
        F.max("month").alias("month"),
    )
    last = F.max("month").over(Window.partitionBy())
    since = F.explode(F.sequence(F.lit(0), month_number("last") - month_number("cohort_end")))
    dense = cohorts.withColumn("last", last).withColumn("months_since", since)
    n_active = F.coalesce(F.try_element_at("active", F.col("months_since")), F.lit(0)).cast("long")
    return dense.withColumn("n_active", n_active).select(
        "study_id", "cohort_end", "months_since", "n_cohort", "n_active", percent("n_active", "n_cohort").alias("pct")
    )
