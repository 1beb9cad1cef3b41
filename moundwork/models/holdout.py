"""Time-based holdout evaluation: train on earlier games and evaluate on later ones."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count

from moundwork.storage.results import write_result

# First date of the holdout period, which is used for evaluation rather than training.
HOLDOUT_START = date(2026, 8, 1)

_log = logging.getLogger(__name__)


def accuracy(prediction_col: str, label_col: str) -> Column:
    """Return the fraction of correct predictions among rows where both columns are non-null."""
    return avg((col(prediction_col) == col(label_col)).cast("int"))


def write_report(holdout_df: DataFrame, output_dir: str, **metrics: Column) -> None:
    """Compute metrics on the holdout set, write them to ``<output_dir>/report`` and log them."""
    metrics_df = holdout_df.agg(
        count("*").alias("held_out_rows"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    report_df = write_result(metrics_df, f"{output_dir}/report")
    if _log.isEnabledFor(logging.INFO):
        _log.info("held-out results in %s: %s", output_dir, report_df.first().asDict())
