"""Code-to-label lookups."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment type codes and their labels; 0 and 5 both mean unknown.
PAYMENT_LABELS: dict[int, str] = {
    0: "Unknown",
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided",
}


def payment_label_sql(code: str, labels: dict[int, str] | None = None) -> str:
    """SQL for the label of a payment code; unmapped codes keep their digits, NULL stays NULL."""
    labels = PAYMENT_LABELS if labels is None else labels
    pairs = ", ".join(f"{k}, '{v}'" for k, v in labels.items())
    return f"coalesce(try_element_at(map({pairs}), CAST({code} AS INT)), CAST({code} AS STRING))"


def payment_label(code: Column, labels: dict[int, str] | None = None) -> Column:
    """Label of a payment code; an unmapped code keeps its digits, NULL stays NULL."""
    labels = PAYMENT_LABELS if labels is None else labels
    mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in labels.items()))
    return F.coalesce(F.try_element_at(mapping, code.cast("int")), code.cast("string"))
