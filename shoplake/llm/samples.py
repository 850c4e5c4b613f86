"""Bounded samples of labelled rows, from which the classifiers learn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, doc_id: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all, if there are fewer), chosen by a hash of the id.

    Rows without a label are left out. The number of labels must be small.
    """
    rows = rows.where(F.col(label).isNotNull())
    share = F.lit(0.0)
    for value, count in rows.groupBy(label).count().collect():
        share = F.when(F.col(label) == value, F.lit(min(1.0, per_label / count))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(doc_id)), F.lit(1 << 30)) < share * float(1 << 30))
