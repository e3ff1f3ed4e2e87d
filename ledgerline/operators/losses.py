"""Why completed assessments lost their data, and when a study lost unusually many."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.times import utc_date
from ledgerline.operators.missingness import stage_entries
from ledgerline.schema import DOWNSTREAM_STAGES, STAGE_FLAGS

#: What can have happened to an upload that is missing from the archive, the first that applies.
UPLOAD_CAUSES = ("external_id_differs", "no_version", "untracked_study", "superseded")
#: The asset that holds a study's records at each stage.
STAGE_ASSETS = {"in_study": "view_id", "in_parquet": "parquet_folder_id", "in_scores": "score_file_id"}


def _evidence(archive: DataFrame, uploads: DataFrame, dropped: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """``(stage, id, cause)``: the first cause that each instance (in the archive) or record (later) gives."""
    same_file = [uploads[k].eqNullSafe(dropped[k]) for k in ("file_id", "record_id")]
    traces = [
        archive.select(F.lit("in_archive").alias("stage"), F.col("instance_guid").alias("id"), F.lit(UPLOAD_CAUSES[0]).alias("cause")),
        uploads.join(dropped, same_file).select(F.lit("in_archive"), "instance_guid", "reason"),
        *[ids.select(F.lit(stage), ids.columns[0], F.lit("elsewhere")) for stage, ids in stored.items()],
    ]
    every = traces[0]
    for trace in traces[1:]:
        every = every.union(trace)
    rank = F.array_position(F.array(*map(F.lit, UPLOAD_CAUSES)), F.col("cause"))
    return every.where("id is not null").groupBy("stage", "id").agg(F.min_by("cause", rank).alias("cause"))


def loss_causes(
    ledger: DataFrame, archive: DataFrame, uploads: DataFrame, dropped: DataFrame, resolved_assets: DataFrame, stored: dict[str, DataFrame]
) -> DataFrame:
    """The first stage that each completed row is missing at, and what explains it.

    ``stored`` gives for each later stage the record ids found anywhere in its stores (one column),
    also in places that do not count. Ids are looked up by stage and id in a single join.
    """
    first_missing = F.coalesce(*[F.when(F.col(flag) == 0, F.lit(flag)) for flag in STAGE_FLAGS])
    lost = ledger.where("was_completed = 1").withColumn("stage", first_missing).where("stage is not null")
    lost = lost.withColumn("id", F.when(F.col("stage") == "in_archive", F.col("instance_guid")).otherwise(F.col("record_id")))
    assets = resolved_assets.groupBy("study_id").agg(
        F.array_compact(F.array(*[F.when(F.count(asset) > 0, F.lit(stage)) for stage, asset in STAGE_ASSETS.items()])).alias("has")
    )
    explained = lost.join(assets, "study_id", "left").join(
        _evidence(archive, uploads, dropped, stored), ["stage", "id"], "left"
    )
    in_archive = F.col("stage") == "in_archive"
    has_asset = F.coalesce(F.array_contains("has", F.col("stage")), F.lit(False))
    cause = F.when(~in_archive & ~has_asset, F.lit("no_asset")).otherwise(
        F.coalesce("cause", F.when(in_archive, F.lit("never_uploaded")).otherwise(F.lit("not_delivered")))
    )
    return explained.select(
        "stage", cause.alias("cause"), "instance_guid", "record_id", "study_id", "external_id", "assessment_id", "started_on"
    )


def loss_periods(ledger: DataFrame) -> DataFrame:
    """Per study and stage the days on which the most records were lost beyond its usual share.

    A day scores its lost rows times all rows minus its rows times all lost ones, in whole numbers, so
    ties are exact. The best period is the largest difference between two running totals of the score.
    Rows are counted per day first; the windows then hold one row per day of a study.
    """
    rows = ledger.where("was_completed = 1 and started_on is not null").select(
        "study_id", utc_date("started_on").alias("day"), stage_entries(DOWNSTREAM_STAGES)
    )
    days = rows.where("at_risk").groupBy("study_id", "stage", "day").agg(
        F.count("*").alias("n"), F.count_if(F.col("flag") == 0).alias("n_lost")
    )
    series = Window.partitionBy("study_id", "stage")
    so_far = series.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def whole(name: str):
        return F.col(name).cast("decimal(19,0)")

    running = days.select(
        "*", F.sum("n").over(series).alias("all"), F.sum("n_lost").over(series).alias("all_lost"),
        F.sum("n").over(so_far).alias("sum_n"), F.sum("n_lost").over(so_far).alias("sum_lost"),
    ).withColumn("score", whole("sum_lost") * whole("all") - whole("sum_n") * whole("all_lost"))
    before = F.struct(
        (F.col("score") - (whole("n_lost") * whole("all") - whole("n") * whole("all_lost"))).alias("score"),
        "day", (F.col("sum_n") - F.col("n")).alias("n"), (F.col("sum_lost") - F.col("n_lost")).alias("n_lost"),
    )
    periods = running.withColumn("start", F.min(before).over(so_far)).select(
        "study_id", "stage",
        F.struct(
            (F.col("start.score") - F.col("score")).alias("negative_score"), F.col("start.day").alias("first_day"), F.col("day").alias("last_day"),
            (F.col("sum_n") - F.col("start.n")).alias("n"), (F.col("sum_lost") - F.col("start.n_lost")).alias("n_lost"), "all",
        ).alias("period"),
    )
    best = periods.groupBy("study_id", "stage").agg(F.min("period").alias("p")).where("p.negative_score < 0")
    excess = -F.col("p.negative_score").cast("double") / F.col("p.all")
    return best.select("study_id", "stage", "p.first_day", "p.last_day", "p.n", "p.n_lost", excess.alias("excess"))
