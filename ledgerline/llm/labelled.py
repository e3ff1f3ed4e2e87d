"""A bounded sample of labelled texts to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """``(text, label)`` for at most ``size`` ids of ``labels(id, label)``, the same ones for the same labels.

    ``docs`` is ``(id, text)``. Null labels and ids are skipped, and a repeated id counts once, with
    its highest label. The chosen ids are few enough to reach every task, so texts stay in place.
    """
    usable = labels.where("id is not null and label is not null").groupBy("id").agg(F.max("label").cast("int").alias("label"))
    chosen = usable.orderBy(F.xxhash64("id"), "id").limit(size)
    return docs.join(F.broadcast(chosen), "id").select("text", "label")
