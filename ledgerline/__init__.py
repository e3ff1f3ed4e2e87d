"""Record reconciliation and funnel analytics on Spark.

A research study's assessment results travel through several storage stages: an
activity log, a central archive, a per-study data view, a Parquet dataset and a
score file. ``ledgerline`` reconciles those stages into one *completion ledger*
(one row per record, with a presence flag per stage) and reports where and when
records get lost: stage funnels, weekly trends, snapshot history, processing
delays, app-version usage and chi-square tests of the conditions that go with
missing data.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

from ledgerline.schema import FUNNEL_STAGES, LEDGER_COLUMNS, STAGE_FLAGS

__all__ = ["FUNNEL_STAGES", "LEDGER_COLUMNS", "STAGE_FLAGS"]
