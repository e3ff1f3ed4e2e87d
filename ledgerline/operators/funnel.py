"""Stage funnels and presence reports over a completion ledger.

All operators take ``L``: ledger rows with the unscored assessments removed (see
``plans.ledger.exclude_assessments``). *Tracked* rows have a known completion
(``was_completed`` not null); *completed* rows have ``was_completed = 1``.

Funnel percentages divide each stage's count by the count of completed records
among tracked rows, so they can exceed 100: declined or unfinished records still
count at later stages when their data arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.calendar import dense_weeks, latest_period
from ledgerline.functions.ordering import number_within_groups
from ledgerline.functions.stats import percent
from ledgerline.functions.times import week_end
from ledgerline.schema import FUNNEL_STAGES, STAGE_FLAGS

RATE_DIMENSIONS = ("assessment_id", "study_id", "os_name")
SINCE_2023 = "2023-01-01T00:00:00Z"


def tracked(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("was_completed").isNotNull())


def completed(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("was_completed") == 1)


def _stage_sums(prefix: str = "", cond: Column | None = None) -> list[Column]:
    out = []
    for s in FUNNEL_STAGES:
        flag = F.col(s) if cond is None else F.when(cond, F.col(s))
        out.append(F.coalesce(F.sum(flag), F.lit(0)).cast("long").alias(prefix + s))
    return out


def _stage_rows(prefix: str = "", with_position: bool = False) -> Column:
    """Generator turning per-stage count columns into one row per stage with its pct."""
    base = F.col(prefix + "was_completed")
    structs = []
    for i, s in enumerate(FUNNEL_STAGES, start=1):
        fields = [F.lit(s).alias("stage")]
        if with_position:
            fields.append(F.lit(i).alias("position"))
        fields += [F.col(prefix + s).alias("n"), percent(F.col(prefix + s), base).alias("pct")]
        structs.append(F.struct(*fields))
    return F.inline(F.array(*structs))


def funnel_all_time(ledger: DataFrame) -> DataFrame:
    """Per stage in funnel order: its count over tracked rows and its percentage."""
    return tracked(ledger).agg(*_stage_sums()).select(_stage_rows(with_position=True))


def weekly_funnel_counts(ledger: DataFrame) -> DataFrame:
    """Per-stage counts of tracked rows per week of start, empty weeks filled with 0."""
    rows = tracked(ledger).where(F.col("started_on").isNotNull())
    weekly = rows.groupBy(week_end("started_on").alias("week_end")).agg(*_stage_sums())
    dense = dense_weeks(weekly)
    return dense.select("week_end", *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s) for s in FUNNEL_STAGES])


def funnel_weekly(ledger: DataFrame) -> DataFrame:
    """``week_end, stage, n, pct`` for every week from the first to the last."""
    return weekly_funnel_counts(ledger).select("week_end", _stage_rows())


def _week_offset(weekly: DataFrame, weeks_back: int) -> DataFrame:
    return latest_period(weekly, "week_end", 7 * weeks_back).select("stage", "week_end", "n", "pct")


def funnel_current_week(weekly: DataFrame) -> DataFrame:
    """Funnel rows of the last week present in the data (not the clock's week)."""
    return _week_offset(weekly, 0)


def funnel_previous_week(weekly: DataFrame) -> DataFrame:
    """Funnel rows of the calendar week before the last one, even if it is empty."""
    return _week_offset(weekly, 1)


def funnel_label(pct: Column, n: Column) -> Column:
    """``'47%\\n\\nn=47,586'``: half-to-even percentage and a grouped count; null without pct."""
    rounded = F.bround(pct, 0).cast("long").cast("string")
    return F.when(
        pct.isNotNull(), F.concat(rounded, F.lit("%\n\nn="), F.format_number(n.cast("double"), 0))
    )


def week_title(week: Column) -> Column:
    return F.concat(F.lit("week ending "), F.date_format(week, "dd-MMM-yyyy"))


def funnel_labels(all_time: DataFrame, previous_week: DataFrame, current_week: DataFrame) -> DataFrame:
    """Display labels per stage of the all-time, previous-week and current-week funnels."""
    frames = [all_time.select(F.lit("All Time").alias("frame"), "stage", "n", "pct")]
    for weekly in (previous_week, current_week):
        frames.append(weekly.select(week_title(F.col("week_end")).alias("frame"), "stage", "n", "pct"))
    stacked = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return stacked.select("frame", "stage", funnel_label(F.col("pct"), F.col("n")).alias("label"))


def _completed_weekly(ledger: DataFrame) -> DataFrame:
    return completed(ledger).where(F.col("started_on").isNotNull()).withColumn("week_end", week_end("started_on"))


def weekly_completed_count(ledger: DataFrame) -> DataFrame:
    """Completed records per week of start, with empty weeks as 0."""
    weekly = _completed_weekly(ledger).groupBy("week_end").agg(F.count(F.lit(1)).alias("n"))
    return dense_weeks(weekly).select("week_end", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def weekly_stage_rates(ledger: DataFrame) -> DataFrame:
    """Among completed records, 100 x the mean of each flag per week; empty weeks are null."""
    weekly = _completed_weekly(ledger).groupBy("week_end").agg(
        *[(F.avg(s) * 100).alias(s) for s in FUNNEL_STAGES]
    )
    rows = F.inline(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).cast("double").alias("rate")) for s in FUNNEL_STAGES]))
    return dense_weeks(weekly).select("week_end", rows)


def stage_rates_by_dimension(ledger: DataFrame, dimensions: tuple[str, ...] = RATE_DIMENSIONS) -> DataFrame:
    """Among completed records, per dimension value: row count and 100 x the mean of each flag.

    All dimensions are computed in one aggregation over an unpivoted copy of the rows;
    rows with a null value drop out of that dimension only.
    """
    pairs = F.inline(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
    )
    long = completed(ledger).select(*STAGE_FLAGS, pairs).where(F.col("value").isNotNull())
    grouped = long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("n"), *[(F.avg(s) * 100).alias(s) for s in STAGE_FLAGS]
    )
    rows = F.inline(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).cast("double").alias("rate")) for s in STAGE_FLAGS]))
    return grouped.select("dimension", "value", rows, F.col("n").cast("long").alias("n")).select(
        "dimension", "value", "stage", "n", "rate"
    )


def last_scored_by_study(ledger: DataFrame, study_registry: DataFrame) -> DataFrame:
    """Latest finish time among each registry study's scored records."""
    scored = ledger.where((F.col("in_scores") == 1) & F.col("study_id").isNotNull())
    latest = scored.groupBy("study_id").agg(F.max("finished_on").alias("last_finished_on"))
    names = study_registry.select("study_id", "name")
    return latest.join(names, "study_id", "inner").select("study_id", "name", "last_finished_on")


def study_labels(study_registry: DataFrame) -> DataFrame:
    """``name(project_id)`` per study, with the name exactly as stored."""
    return study_registry.select("study_id", F.concat("name", F.lit("("), "project_id", F.lit(")")).alias("label"))


def presence_patterns(ledger: DataFrame, unknown_as_true: bool = False) -> DataFrame:
    """Row count per combination of the five flags (a null completion is its own value)."""
    was = F.coalesce(F.col("was_completed"), F.lit(1)) if unknown_as_true else F.col("was_completed")
    return (
        ledger.select(was.cast("int").alias("was_completed"), *STAGE_FLAGS)
        .groupBy("was_completed", *STAGE_FLAGS)
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    )


def presence_matrix(ledger: DataFrame, study: str | None = None) -> DataFrame:
    """Time-ordered rows by the five flags, numbered within each study by start time.

    Numbering uses ``number_within_groups``, which spreads a large study over many
    tasks instead of sorting it in one.
    """
    rows = ledger if study is None else ledger.where(F.col("study_id") == study)
    picked = rows.select("study_id", "started_on", *FUNNEL_STAGES)
    return number_within_groups(picked, ["study_id"], [F.asc_nulls_last("started_on")], name="position").select(
        "study_id", "started_on", *FUNNEL_STAGES, F.col("position").cast("long").alias("position")
    )


def participant_session_matrix(ledger: DataFrame, stage: str = "in_study", study: str | None = None) -> DataFrame:
    """Per study, the sum of ``stage`` per participant and session, 0 for unseen pairs.

    ``study`` limits the grid to one study.

    The dense grid pairs every participant of a study with every session of that
    study. Sessions per study come from the schedule and are few, so adaptive
    execution broadcasts the measured (study, session) list and each participant
    row fans out to its own study's sessions. If that list were large, the join on
    study falls back to a shuffle whose hot partitions the skew-join handling splits.
    """
    ledger = ledger if study is None else ledger.where(F.col("study_id") == study)
    rows = ledger.where(F.col("external_id").isNotNull() & F.col("session_guid").isNotNull())
    sums = rows.groupBy("study_id", "external_id", "session_guid").agg(F.sum(stage).alias("__n"))
    participants = sums.select("study_id", "external_id").distinct()
    sessions = sums.select(F.col("study_id").alias("__study"), "session_guid").distinct()
    grid = participants.join(sessions, F.col("study_id").eqNullSafe(F.col("__study")), "inner").select(
        "study_id", "external_id", "session_guid"
    )
    keys = ["study_id", "external_id", "session_guid"]
    counted = sums.select(*[F.col(k).alias("__" + k) for k in keys], "__n")
    cond = [F.col(k).eqNullSafe(F.col("__" + k)) for k in keys]
    return grid.join(counted, cond, "left").select(*keys, F.coalesce("__n", F.lit(0)).cast("long").alias("n"))


def snapshot_summary(ledger: DataFrame, since: str = SINCE_2023, by: tuple[str, ...] = ()) -> DataFrame:
    """Funnel counts and percentages for all time and since ``since``, per ``by`` group.

    ``latest_started_on`` labels each group with its latest tracked start time.
    """
    rows = tracked(ledger)
    recent = F.col("started_on") > F.try_to_timestamp(F.lit(since))
    agg = rows.groupBy(*by).agg(
        *_stage_sums("all_"),
        *_stage_sums("new_", recent),
        F.max("started_on").alias("latest_started_on"),
    )
    frames = []
    for frame, prefix in (("beginning", "all_"), ("2023", "new_")):
        frames.append(agg.select(*by, F.lit(frame).alias("time_frame"), _stage_rows(prefix), "latest_started_on"))
    out = frames[0].unionByName(frames[1])
    return out.select(*by, "time_frame", "stage", "n", "pct", "latest_started_on")
