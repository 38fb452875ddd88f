"""From scores to decisions: confidences that can be trusted, and cut-offs for flagging forgeries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idsift.functions import scores as S
from idsift.plans.reports import LOG_SQL, judged_scorings
from idsift.session import scratch_path
from idsift.sources import tables as TB

# ---------------------------------------------------------------- cut-off for forgeries

FORGERY_CUTOFF_SQL = LOG_SQL + """
, s AS (
    SELECT model_id, a < 2 AS forged,
           round((exp(z[1] - list_max(z)) + exp(z[2] - list_max(z))) * conf, 6) AS score
    FROM ok JOIN truth USING (image_path)),
n AS (SELECT model_id, count(*) FILTER (WHERE forged) AS n_forged, count(*) FILTER (WHERE NOT forged) AS n_valid
      FROM s GROUP BY model_id),
v AS (SELECT model_id, score, count(*) FILTER (WHERE forged) AS f, count(*) FILTER (WHERE NOT forged) AS v
      FROM s GROUP BY ALL),
pairs AS (SELECT x.model_id, sum(x.f * y.v * CASE WHEN x.score > y.score THEN 1.0 WHEN x.score = y.score THEN 0.5 ELSE 0 END) AS won
          FROM v x JOIN v y ON x.model_id IS NOT DISTINCT FROM y.model_id GROUP BY x.model_id),
alarms AS (SELECT x.model_id, x.score, sum(y.v) AS valid_flagged, sum(y.f) AS forged_flagged
           FROM v x JOIN v y ON x.model_id IS NOT DISTINCT FROM y.model_id AND y.score >= x.score GROUP BY ALL),
best AS (SELECT a.model_id, min(a.score) AS cutoff, arg_min(forged_flagged, a.score) AS flagged
         FROM alarms a JOIN n ON a.model_id IS NOT DISTINCT FROM n.model_id
         WHERE 100 * valid_flagged <= n_valid GROUP BY a.model_id)
SELECT n.model_id, n_forged, n_valid,
       CASE WHEN n_forged > 0 AND n_valid > 0 THEN won / (n_forged::DOUBLE * n_valid) END AS auc,
       CASE WHEN n_forged > 0 AND n_valid > 0 THEN cutoff END AS cutoff,
       CASE WHEN n_forged > 0 AND n_valid > 0 THEN flagged::DOUBLE / n_forged END AS caught
FROM n LEFT JOIN pairs ON n.model_id IS NOT DISTINCT FROM pairs.model_id
LEFT JOIN best ON n.model_id IS NOT DISTINCT FROM best.model_id
"""

SCORE_PLACES = 6


def forgery_cutoff(log: DataFrame, manifest: DataFrame, alarm_percent: int = 1) -> DataFrame:
    """Per model, how well its forgery score ranks forged above valid documents, and where to cut.

    The score is the probability of both forged classes.  ``auc`` is the share of (forged,
    valid) pairs in the right order, ties counting half.  ``cutoff`` is the smallest score
    that flags at most ``alarm_percent`` percent of the valid documents, and ``caught`` the
    share of forgeries it flags.

    No pairs are built: scorings are counted by rounded score first, so the running counts
    read at most a million rows a model, however long the log is."""
    probs = S.softmax("logits")
    judged = judged_scorings(log, manifest).select("model_id", "a", probs.alias("probs"))
    score = F.round(F.get("probs", F.lit(0)) + F.get("probs", F.lit(1)), SCORE_PLACES)
    counted = judged.groupBy("model_id", score.alias("score")).agg(
        F.count_if(F.col("a") < 2).alias("forged"), F.count_if(F.col("a") == 2).alias("valid"))
    from_top = Window.partitionBy("model_id").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("model_id")
    running = counted.select(
        "*", F.sum("forged").over(from_top).alias("forged_flagged"), F.sum("valid").over(from_top).alias("valid_flagged"),
        F.sum("valid").over(whole).alias("all_valid"))
    below = F.col("all_valid") - F.col("valid_flagged")
    allowed = 100 * F.col("valid_flagged") <= alarm_percent * F.col("all_valid")
    totals = running.groupBy("model_id").agg(
        F.sum("forged").alias("n_forged"), F.sum("valid").alias("n_valid"),
        F.sum(F.col("forged") * (below + F.col("valid") / 2)).alias("won"),
        F.min(F.when(allowed, F.col("score"))).alias("cutoff"),
        F.max(F.when(allowed, F.col("forged_flagged"))).alias("flagged"))
    both = (F.col("n_forged") > 0) & (F.col("n_valid") > 0)
    return totals.select(
        "model_id", "n_forged", "n_valid",
        F.when(both, F.col("won") / (F.col("n_forged").cast("double") * F.col("n_valid"))).alias("auc"),
        F.when(both, F.col("cutoff")).alias("cutoff"),
        F.when(both, F.col("flagged") / F.col("n_forged")).alias("caught"))


def forgery_cutoff_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forgery_cutoff(TB.score_log(spark, tables_dir), TB.image_manifest(spark, tables_dir))


# ---------------------------------------------------------------- confidences that match accuracy

COLDEST, HOTTEST = 0.1, 100.0
# How far a model's mean loss may stay above the smallest possible one.
LOSS_TOLERANCE = 1e-6
STEPS = 16
CALIBRATION = "model_id string, n bigint, temperature double, loss_before double, loss_after double"


def _loss_and_slope(sharpness: Column) -> tuple[Column, Column]:
    """A scoring's cross-entropy with its logits times ``sharpness``, and how fast that grows with it.

    ``up`` and ``down`` are the logits of the two wrong classes, less that of the true one."""
    up, down = F.col("up") * sharpness, F.col("down") * sharpness
    top = F.greatest(up, down, F.lit(0.0))
    weights = F.exp(up - top), F.exp(down - top), F.exp(-top)
    total = weights[0] + weights[1] + weights[2]
    return top + F.ln(total), (F.col("up") * weights[0] + F.col("down") * weights[1]) / total


def calibrate_models(log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per model, the temperature whose division of all logits gives the smallest mean loss.

    The mean loss is convex in 1 / temperature, so its slope changes sign once.  Every pass
    over the scorings takes the slope at a few places for all models at once and keeps the
    gap with the change, until the slope left bounds the loss that could still be saved.
    Only one row a model comes back from a pass.  A model whose loss never changes keeps
    temperature 1."""
    spark = log.sparkSession
    others = F.transform(F.filter(F.array(*[F.lit(k) for k in range(S.NUM_CLASSES)]), lambda k: k != F.col("a")),
                         lambda k: F.get(S.as_double("logits"), k) - F.get(S.as_double("logits"), F.col("a")))
    path = scratch_path(spark, "logit-gaps")
    judged_scorings(log, manifest).select("model_id", others.alias("gaps")).select(
        "model_id", F.get("gaps", F.lit(0)).alias("up"), F.get("gaps", F.lit(1)).alias("down")).write.parquet(path)
    gaps = spark.read.schema("model_id string, up double, down double").parquet(path)

    def at_each(places: dict, schema: str, *sums: Column) -> dict:
        """The averages of every model in ``places``, which gives each one's values for ``schema``."""
        rows = spark.createDataFrame([(model, *values) for model, values in places.items()], f"model string, {schema}")
        met = gaps.join(F.broadcast(rows), F.col("model_id").eqNullSafe(F.col("model")))
        return {r[0]: r[1:] for r in met.groupBy("model_id").agg(*sums).collect()}

    brackets = {r.model_id: (1 / HOTTEST, 1 / COLDEST) for r in gaps.select("model_id").distinct().collect()}
    chosen: dict = {}
    width = (F.col("high") - F.col("low")) / STEPS
    slopes = [F.avg(_loss_and_slope(F.col("low") + width * i)[1]) for i in range(STEPS + 1)]
    while brackets:
        found = at_each(brackets, "low double, high double", *slopes)
        for model, slope in found.items():
            low, high = brackets.pop(model)
            step = (high - low) / STEPS
            rising = next((i for i, s in enumerate(slope) if s >= 0), None)
            if not any(slope):
                chosen[model] = 1.0
            elif rising is None:
                chosen[model] = high
            elif rising == 0:
                chosen[model] = low
            else:
                near = min((rising - 1, rising), key=lambda i: abs(slope[i]))
                left, right = low + step * (rising - 1), low + step * rising
                # Next to each other, two numbers have no place between them.
                if abs(slope[near]) * step <= LOSS_TOLERANCE or step <= 1e-15:
                    chosen[model] = low + step * near
                else:
                    brackets[model] = (left, right)
    if not chosen:
        return spark.createDataFrame([], CALIBRATION)
    losses = at_each({m: (s,) for m, s in chosen.items()}, "sharpness double", F.count(F.lit(1)),
                     F.avg(_loss_and_slope(F.lit(1.0))[0]), F.avg(_loss_and_slope(F.col("sharpness"))[0]))
    rows = [(m, n, 1 / chosen[m], before, after) for m, (n, before, after) in losses.items()]
    return spark.createDataFrame(rows, CALIBRATION).select(
        "model_id", "n", "temperature", *[F.round(c, 6).alias(c) for c in ("loss_before", "loss_after")])


def with_temperatures(registry: DataFrame, calibration: DataFrame) -> DataFrame:
    """The model registry with each model's temperature, which loaded models then apply to their logits.

    A model that is not in ``calibration`` keeps the temperature it had."""
    new = calibration.select("model_id", F.col("temperature").alias("_new"))
    old = F.col("temperature") if "temperature" in registry.columns else F.lit(None).cast("double")
    joined = registry.join(F.broadcast(new), "model_id", "left")
    return joined.withColumn("temperature", F.coalesce("_new", old)).drop("_new").select(
        *registry.columns, *([] if "temperature" in registry.columns else ["temperature"]))


def calibrate_models_from_tables(spark: SparkSession, tables_dir: str, registry_path: str | None = None) -> DataFrame:
    """Calibrate every model in the log and store the registry with the temperatures."""
    found = calibrate_models(TB.score_log(spark, tables_dir), TB.image_manifest(spark, tables_dir))
    stored = with_temperatures(TB.model_registry(spark, tables_dir), found)
    stored.write.parquet(registry_path or scratch_path(spark, "calibrated-registry"))
    return found
