"""Classification metrics over scored rows, per any grouping (run, checkpoint, split, batch ...).

The scored rows are reduced once to *cells*: one row per group, true class and predicted class with the row
count and the summed log loss.  That reduction is a partially aggregated shuffle, so a hot group costs no more
than a cold one.  Every metric is then computed from the cells of a group, which number at most
(classes + 1)^2, with array functions on the JVM side.

Conventions: 0/0 = 0; macro averages run over the classes that occur as a label or a prediction in the group;
probabilities are clipped to [1e-15, 1 - 1e-15] before the logarithm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import LOG_EPS


def distinct_rows(df: DataFrame) -> DataFrame:
    """Keep each distinct row once (all columns compared, nulls equal, arrays element by element)."""
    return df.dropDuplicates()


def loss_term(label: str = "label", probability: str = "probability") -> Column:
    """-ln q with q the clipped probability of the true class; null when label or probability is null."""
    q = F.get(F.col(probability), F.col(label))
    q = F.coalesce(q, F.lit(0.0))
    q = F.least(F.greatest(q, F.lit(LOG_EPS)), F.lit(1.0 - LOG_EPS))
    return F.when(F.col(label).isNotNull() & F.col(probability).isNotNull(), -F.log(q))


def confusion_cells(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    """Counts and loss sums per group, label and prediction (nulls kept as their own cells)."""
    return (scored.withColumn("_loss", loss_term())
            .groupBy(*group_cols, "label", "prediction")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum("_loss").alias("loss_sum"),
                 F.count("_loss").alias("loss_n")))


def _sum_n(arr: Column, pred) -> Column:
    return F.aggregate(F.filter(arr, pred), F.lit(0).cast("bigint"), lambda acc, x: acc + x["n"])


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def group_metrics(cells: DataFrame, group_cols: list[str]) -> DataFrame:
    """Accuracy, log loss and macro/weighted precision, recall and F1 per group, from :func:`confusion_cells`.

    Columns: group columns, n, correct, loss_n, loss, precision_macro, precision_weighted, recall_macro,
    recall_weighted, f1_macro, f1_weighted.
    """
    per = cells.groupBy(*group_cols).agg(
        F.collect_list(F.struct("label", "prediction", "n")).alias("_cells"),
        F.sum("loss_sum").alias("_loss_sum"),
        F.sum("loss_n").alias("loss_n"))
    valid = F.filter("_cells", lambda x: x["label"].isNotNull() & x["prediction"].isNotNull())
    per = per.withColumn("_valid", valid)
    per = per.withColumn("n", _sum_n(F.col("_valid"), lambda x: F.lit(True)))
    per = per.withColumn("correct", _sum_n(F.col("_valid"), lambda x: x["label"] == x["prediction"]))
    classes = F.array_distinct(F.concat(F.transform("_valid", lambda x: x["label"]),
                                        F.transform("_valid", lambda x: x["prediction"])))
    per = per.withColumn("_classes", classes)

    def class_stats(c):
        tp = _sum_n(F.col("_valid"), lambda x: (x["label"] == c) & (x["prediction"] == c))
        support = _sum_n(F.col("_valid"), lambda x: x["label"] == c)
        predicted = _sum_n(F.col("_valid"), lambda x: x["prediction"] == c)
        return F.struct(tp.alias("tp"), support.alias("support"), predicted.alias("predicted"))

    per = per.withColumn("_stats", F.transform("_classes", class_stats))
    per = per.withColumn("_pc", F.transform("_stats", lambda s: F.struct(
        _ratio(s["tp"], s["predicted"]).alias("p"),
        _ratio(s["tp"], s["support"]).alias("r"),
        _ratio(2 * s["tp"], s["support"] + s["predicted"]).alias("f"),
        s["support"].alias("w"))))
    k = F.size("_classes")
    n = F.col("n")

    def macro(field):
        total = F.aggregate("_pc", F.lit(0.0), lambda acc, s: acc + s[field])
        return F.when(k > 0, total / k).otherwise(F.lit(0.0))

    def weighted(field):
        total = F.aggregate("_pc", F.lit(0.0), lambda acc, s: acc + s[field] * s["w"])
        return F.when(n > 0, total / n).otherwise(F.lit(0.0))

    return per.select(
        *group_cols, "n", "correct", "loss_n",
        F.when(F.col("loss_n") > 0, F.col("_loss_sum") / F.col("loss_n")).otherwise(F.lit(0.0)).alias("loss"),
        _ratio(F.col("correct"), n).alias("accuracy"),
        macro("p").alias("precision_macro"), weighted("p").alias("precision_weighted"),
        macro("r").alias("recall_macro"), weighted("r").alias("recall_weighted"),
        macro("f").alias("f1_macro"), weighted("f").alias("f1_weighted"))


def scored_metrics(scored: DataFrame, group_cols: list[str], dedupe: bool = True) -> DataFrame:
    """:func:`group_metrics` straight from scored rows (label, prediction, probability + group columns)."""
    rows = distinct_rows(scored) if dedupe else scored
    return group_metrics(confusion_cells(rows, group_cols), group_cols)


def summary(metrics: DataFrame, group_cols: list[str]) -> DataFrame:
    """The five reported metrics (macro averages) per group."""
    return metrics.select(*group_cols, "n", "accuracy", "loss",
                          F.col("precision_macro").alias("precision"),
                          F.col("recall_macro").alias("recall"),
                          F.col("f1_macro").alias("f1"))


def _with_labels(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``_labels``, all class ids in order, to every row; the added side is one row."""
    labels = classes.agg(F.array_sort(F.collect_set(F.col("label").cast("int"))).alias("_labels"))
    return df.crossJoin(labels)


def confusion_grid(cells: DataFrame, group_cols: list[str], classes: DataFrame) -> DataFrame:
    """Full K x K confusion matrix per group, zero cells included (rows with a null side are left out)."""
    per = (cells.where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
           .groupBy(*group_cols)
           .agg(F.map_from_entries(F.collect_list(F.struct(
               F.struct("label", "prediction"), F.col("n")))).alias("_m")))
    groups = cells.select(*group_cols).distinct()
    per = _with_labels(groups.join(per, group_cols, "left"), classes)
    grid = per.select(*group_cols, "_m", "_labels", F.explode("_labels").alias("label"))
    grid = grid.select(*group_cols, "_m", "label", F.explode("_labels").alias("prediction"))
    n = F.coalesce(F.element_at(F.col("_m"), F.struct(F.col("label"), F.col("prediction"))), F.lit(0))
    return grid.select(*group_cols, F.col("label").cast("int"), F.col("prediction").cast("int"),
                       n.cast("bigint").alias("n"))


def per_class(cells: DataFrame, group_cols: list[str], classes: DataFrame) -> DataFrame:
    """Support, predicted, tp, precision, recall and F1 for every class of ``classes`` in every group."""
    valid = cells.where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
    per = valid.groupBy(*group_cols).agg(F.collect_list(F.struct("label", "prediction", "n")).alias("_c"))
    groups = cells.select(*group_cols).distinct()
    per = groups.join(per, group_cols, "left").withColumn("_c", F.coalesce("_c", F.array()))
    per = _with_labels(per, classes).select(*group_cols, "_c", F.explode("_labels").alias("label"))
    c = F.col("label")
    out = per.select(
        *group_cols, c.cast("int").alias("label"),
        _sum_n(F.col("_c"), lambda x: x["label"] == c).alias("support"),
        _sum_n(F.col("_c"), lambda x: x["prediction"] == c).alias("predicted"),
        _sum_n(F.col("_c"), lambda x: (x["label"] == c) & (x["prediction"] == c)).alias("tp"))
    names = classes.select(F.col("label").cast("int").alias("label"), "class_name")
    out = out.join(names, "label", "left")
    return out.select(
        *group_cols, "label", "class_name", "support", "predicted", "tp",
        _ratio(F.col("tp"), F.col("predicted")).alias("precision"),
        _ratio(F.col("tp"), F.col("support")).alias("recall"),
        _ratio(2 * F.col("tp"), F.col("support") + F.col("predicted")).alias("f1"))


def batch_counts(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    """Distinct rows per group."""
    return distinct_rows(scored).groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
