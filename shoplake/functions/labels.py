"""Category labels used by the category, quarter and SKU views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw category code -> display label. Any other code is shown as stored.
CATEGORY_LABELS = {
    "cat_1": "Apparel",
    "cat_2": "Beauty",
    "cat_3": "Home",
    "cat_4": "Electronics",
    "cat_5": "Sports",
    "cat_6": "Other",
}


def category_label(code: Column | str, labels: dict[str, str] | None = None) -> Column:
    """Map a raw code to its label; codes without a label pass through unchanged.

    Matching is exact (case, spaces and Unicode form count), so ``CAT_2`` and
    `` cat_4`` keep their raw text.
    """
    labels = CATEGORY_LABELS if labels is None else labels
    if isinstance(code, str):
        return F.expr(category_label_sql(code, labels)) if labels else F.col(code)
    expr = None
    for raw, label in labels.items():
        expr = F.when(code == raw, F.lit(label)) if expr is None else expr.when(code == raw, F.lit(label))
    return code if expr is None else expr.otherwise(code)


def sql_string(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def category_label_sql(column: str, labels: dict[str, str] | None = None) -> str:
    """The same mapping as a SQL ``CASE`` expression over a column name."""
    labels = CATEGORY_LABELS if labels is None else labels
    arms = " ".join(f"WHEN `{column}` = {sql_string(raw)} THEN {sql_string(label)}" for raw, label in labels.items())
    return f"(CASE {arms} ELSE `{column}` END)"
