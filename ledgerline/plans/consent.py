"""Consent checks that carry their opt-out list and cutoff from run to run.

A run checks the participants created since the last one. What it finds is appended to one stored
table: a row per person who newly shares nothing, and a row with the new cutoff and the number of
people checked. Both appear in a single commit, so a run that stops halfway leaves no trace, and a
finished one that is started again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.times import iso_instant
from ledgerline.operators.cohort import new_opt_outs
from ledgerline.schema import CONSENT_CUTOFF
from ledgerline.session import shared_dir
from ledgerline.sources.snapshots import SnapshotStore

_STATE = "position int, run string, participant_id string, n_checked bigint, cutoff timestamp"


class ConsentChecks:
    """The stored state of the consent checks under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = SnapshotStore(spark, root)

    def _rows(self) -> DataFrame:
        return self.store.read_stored()

    def _append(self, run: str, people: DataFrame, n_checked: int, cutoff) -> None:
        position = F.lit((self.store.latest_version() or 0) + 1)
        done = self.spark.createDataFrame([(None, n_checked, cutoff)], "participant_id string, n_checked bigint, cutoff timestamp")
        rows = people.select("participant_id").unionByName(done, allowMissingColumns=True)
        self.store.append(rows.select(position.alias("position"), F.lit(run).alias("run"), *done.columns).to(self._schema()), run_id=run)

    def _schema(self):
        return self.spark.createDataFrame([], _STATE).schema

    def start(self, known_opt_outs: DataFrame, cutoff: str = CONSENT_CUTOFF) -> None:
        """Begin with the opt-outs known so far; does nothing once there is a state."""
        if self.store.latest_version() is None:
            at = self.spark.range(1).select(iso_instant(F.lit(cutoff))).first()[0]
            self._append("start", known_opt_outs.select("participant_id").where("participant_id is not null").distinct(), 0, at)

    def cutoff(self):
        """Creation time of the last participant checked."""
        return self._rows().agg(F.max("cutoff")).first()[0]

    def opt_outs(self) -> DataFrame:
        """Everybody known to share nothing, once."""
        return self._rows().select("participant_id").where("participant_id is not null")

    def run(self, run: str, cohort: DataFrame, participant_details: DataFrame, before=None) -> None:
        """Check the cohort members created after the stored cutoff, and before ``before`` if given."""
        if self.store.version_of_run(run) is not None:
            return
        shared_dir(self.spark)
        last = self.cutoff()
        fresh = cohort.where(F.col("created_on") > F.lit(last))
        fresh = (fresh if before is None else fresh.where(F.col("created_on") < F.lit(before))).select("participant_id", "created_on").checkpoint()
        n_checked, latest = fresh.agg(F.count("*"), F.max("created_on")).first()
        refusing = new_opt_outs(fresh, participant_details, cutoff=None).select("participant_id").distinct()
        self._append(run, refusing.join(self.opt_outs(), "participant_id", "left_anti"), n_checked, latest or last)

    def report(self) -> DataFrame:
        """``(run, n_checked, n_new, n_opted_out, cutoff)`` for every finished run."""
        runs = self._rows().groupBy("position", "run").agg(
            F.sum("n_checked").alias("n_checked"), F.count("participant_id").alias("n_new"), F.max("cutoff").alias("cutoff")
        )
        # One row per run by now, so a single ordered sum is small.
        listed = F.sum("n_new").over(Window.orderBy("position")).alias("n_opted_out")
        return runs.select("run", "n_checked", "n_new", listed, "cutoff").where("run <> 'start'")
