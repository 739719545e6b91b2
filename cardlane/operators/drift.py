"""Drift of the fraud model's inputs: how far a week's values have moved from the training period's."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlane import settings
from cardlane.operators.scoring import MODEL_FEATURES, model_inputs
from cardlane.session import work_dir

BINS = 10
#: Shares below this count as this, so that an empty bin doesn't make the index infinite.
LEAST_SHARE = 0.0001


def bin_bounds(values: DataFrame) -> DataFrame:
    """Per feature, the values (``feature``, ``value``) that part its rows into ten equal shares, exactly.

    Equal values are counted first: flags have two of them, whatever the number of rows. The different
    values are then range-partitioned, and each partition's rows start from the sum of those before it.
    The partitioned values are written once, since a second run may draw its boundaries elsewhere.
    """
    work_dir(values.sparkSession)  # makes sure that there is a checkpoint folder
    counts = values.groupBy("feature", "value").agg(F.count("*").alias("n"))
    counts = counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    parts = counts.groupBy("feature", "part").agg(F.sum("n").alias("size"))
    feature = Window.partitionBy("feature")
    earlier = feature.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("feature", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"), F.sum("size").over(feature).alias("total"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("feature", "part").orderBy("value"))
    ranked = counts.join(parts, ["feature", "part"]).withColumn("upto", upto)
    held = F.expr(f"filter(sequence(1, {BINS - 1}), k -> (k * total) div {BINS} between upto - n and upto - 1)")
    bounds = ranked.select("feature", "value", F.explode(held))
    return bounds.groupBy("feature").agg(F.collect_list("value").alias("bounds"))


def feature_drift(scored: DataFrame, trained_until) -> DataFrame:
    """Population stability index per model feature and week after ``trained_until`` (a time column).

    The training rows part each feature into ten bins. The index compares the bins' shares in a week
    with those in training: 0 when they are equal, and null without training rows. ``scored`` is read
    several times, so it should be a stored table.
    """
    rows, names = model_inputs(scored)
    week = F.when(F.col("event_ts") >= trained_until, F.to_date(F.date_trunc("week", "event_ts")))
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(n).alias("value")) for f, n in zip(MODEL_FEATURES, names)])
    values = rows.select(week.alias("week_start"), F.inline(pairs))

    bounds = bin_bounds(values.where("week_start is null").drop("week_start"))
    # One row per feature.
    binned = values.join(F.broadcast(bounds), "feature", "left").withColumn("bin", F.expr("size(filter(bounds, b -> b < value))"))
    shares = F.array(*[F.greatest(F.count_if(F.col("bin") == b) / F.count("*"), F.lit(LEAST_SHARE)) for b in range(BINS)])
    weeks = binned.groupBy("feature", "week_start").agg(F.count("*").alias("transactions"), shares.alias("w"))
    trained = weeks.where("week_start is null").select("feature", F.col("w").alias("t"))
    psi = sum((F.col("w")[b] - F.col("t")[b]) * F.log(F.col("w")[b] / F.col("t")[b]) for b in range(BINS))
    checked = weeks.where("week_start is not null").join(F.broadcast(trained), "feature", "left").withColumn("psi", psi)
    drifted = F.coalesce(F.col("psi") >= settings.DRIFT_LIMIT, F.lit(False))
    return checked.select("feature", "week_start", "transactions", "psi", drifted.alias("has_drifted"))
