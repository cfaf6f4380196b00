"""Per-class and macro-averaged precision, recall and F1 for a classifier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.literals import null_to_zero

CLASS_METRICS = ("precision", "recall", "f1")
MACRO_LABEL = "MACRO"
DECIMALS = 4


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return null_to_zero(F.try_divide(numerator, denominator))


def classification_report(
    predictions: DataFrame, classes: tuple[str, ...], class_column: str
) -> DataFrame:
    """Compute per-class metrics from `label` and `predicted`, plus a MACRO row with their means and accuracy."""
    label = F.col("label")
    predicted = F.col("predicted")

    def build_class_metrics(class_idx: int) -> Column:
        support = F.count_if(label == class_idx)
        predicted_count = F.count_if(predicted == class_idx)
        true_positives = F.count_if((label == class_idx) & (predicted == class_idx))
        return F.struct(
            F.lit(classes[class_idx]).alias(class_column),
            _safe_divide(true_positives, predicted_count).alias("precision"),
            _safe_divide(true_positives, support).alias("recall"),
            _safe_divide(2 * true_positives, support + predicted_count).alias("f1"),
            support.alias("support"),
        )

    def macro_average(metric: str) -> Column:
        total = F.aggregate(f"rows.{metric}", F.lit(0.0), lambda acc, x: acc + x)
        return (total / len(classes)).alias(metric)

    summary = predictions.agg(
        F.array(*map(build_class_metrics, range(len(classes)))).alias("rows"),
        F.count("*").alias("support"),
        _safe_divide(F.count_if(label == predicted), F.count("*")).alias("accuracy"),
    )
    macro_row = F.struct(
        F.lit(MACRO_LABEL).alias(class_column),
        *map(macro_average, CLASS_METRICS),
        "support",
    )
    return summary.select(
        F.inline(F.concat("rows", F.array(macro_row))), "accuracy"
    ).select(
        class_column,
        *(F.bround(metric, DECIMALS).alias(metric) for metric in CLASS_METRICS),
        "support",
        F.when(
            F.col(class_column) == MACRO_LABEL, F.bround("accuracy", DECIMALS)
        ).alias("accuracy"),
    )


def report_to_metrics(report: DataFrame) -> dict[str, float]:
    """Flatten a `classification_report` into a metrics dict for the run log."""
    metrics = {}
    for row in report.collect():
        if row[0] == MACRO_LABEL:
            metrics |= {"accuracy": row.accuracy} | {
                f"{name}_macro": row[name] for name in CLASS_METRICS
            }
        else:
            metrics |= {
                f"{name}_{row[0]}": row[name] for name in (*CLASS_METRICS, "support")
            }
    return metrics
