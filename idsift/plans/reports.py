"""Reports over the scoring log: prediction details, confusion counts, accuracy,
calibration, loss, quantiles and drift.

Each report is a function of DataFrames plus a ``*_from_tables(spark,
tables_dir)`` form that reads the stored tables.  Each ``*_SQL`` constant
states the same result in DuckDB SQL over the tables as views; the test suite
compares the two.

Plans use only built-in expressions and aggregate by low-cardinality keys
(model, run, class) with partial aggregation before every shuffle, so hot
keys such as the backfill run do not concentrate rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idsift.functions import scores as S
from idsift.plans.effective import (
    EFFECTIVE_SQL,
    SUCCESS_SQL,
    TRUTH_SQL,
    effective_scorings,
    successful_scorings,
    with_sql,
    with_truth,
)
from idsift.sources import tables as T

LOG_SQL = with_sql(EFFECTIVE_SQL, SUCCESS_SQL, TRUTH_SQL)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, 1))


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return T.score_log(spark, tables_dir), T.image_manifest(spark, tables_dir)


def judged_scorings(log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Successful effective scorings with a known true class (column a)."""
    return with_truth(successful_scorings(log), manifest).withColumnRenamed("actual_class_id", "a")


# ---------------------------------------------------------------- prediction rows

PREDICTION_DETAILS_SQL = LOG_SQL + """
SELECT ok.score_id, ok.model_id, ok.image_path,
       CASE truth.a WHEN 0 THEN 'crop_and_replace' WHEN 1 THEN 'font_issue' WHEN 2 THEN 'valid_id' END AS actual_class,
       CASE ok.p WHEN 0 THEN 'crop_and_replace' WHEN 1 THEN 'font_issue' WHEN 2 THEN 'Valid Id' ELSE 'Unknown' END AS pred_label,
       truth.a::INTEGER AS actual_class_id, ok.p::INTEGER AS pred_class_id,
       round(ok.conf, 2) AS pred_class_confidence,
       round(exp(z[1] - list_max(z)) * conf, 2) AS class_0_prob,
       round(exp(z[2] - list_max(z)) * conf, 2) AS class_1_prob,
       round(exp(z[3] - list_max(z)) * conf, 2) AS class_2_prob
FROM ok LEFT JOIN truth ON ok.image_path = truth.image_path
"""


def prediction_details(log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Nine report columns (plus score_id and model_id) for every successful
    scoring; the true class sits beside the prediction and the four scores are
    rounded half-up to 2 places."""
    ok = with_truth(successful_scorings(log), manifest, how="left")
    probs = S.softmax("logits")
    return ok.select(
        "score_id",
        "model_id",
        "image_path",
        S.class_label("actual_class_id", S.MANIFEST_CLASSES, None).alias("actual_class"),
        S.class_label("predicted_class").alias("pred_label"),
        F.col("actual_class_id").cast("int"),
        F.col("predicted_class").alias("pred_class_id"),
        S.round_half_up("confidence", 2).alias("pred_class_confidence"),
        *[S.round_half_up(F.get(probs, i), 2).alias(f"class_{i}_prob") for i in range(3)],
    )


def prediction_details_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction_details(*_tables(spark, tables_dir))


PREDICTION_RECORDS_SQL = LOG_SQL + """
SELECT ok.score_id, ok.image_path,
       CASE truth.a WHEN 0 THEN 'crop_and_replace' WHEN 1 THEN 'font_issue' WHEN 2 THEN 'valid_id' END AS actual_class,
       truth.a::INTEGER AS actual_class_id, ok.p::INTEGER AS predicted_class,
       round_even(ok.conf, 4) AS confidence,
       round_even(exp(z[1] - list_max(z)) * conf, 4) AS class_0_prob,
       round_even(exp(z[2] - list_max(z)) * conf, 4) AS class_1_prob,
       round_even(exp(z[3] - list_max(z)) * conf, 4) AS class_2_prob
FROM ok JOIN truth ON ok.image_path = truth.image_path
"""


def prediction_records(log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Eight-column records to 4 places (half-to-even) for successful scorings
    of images with a known true class."""
    ok = judged_scorings(log, manifest)
    probs = S.softmax("logits")
    return ok.select(
        "score_id",
        "image_path",
        S.class_label("a", S.MANIFEST_CLASSES, None).alias("actual_class"),
        F.col("a").alias("actual_class_id"),
        "predicted_class",
        S.round_half_even("confidence", 4).alias("confidence"),
        *[S.round_half_even(F.get(probs, i), 4).alias(f"class_{i}_prob") for i in range(3)],
    )


def prediction_records_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction_records(*_tables(spark, tables_dir))


def random_preview(predictions: DataFrame, n: int = 30, seed: int = 7, key: str = "score_id") -> DataFrame:
    """A seeded uniform sample of n rows chosen by a hash of (seed, key), so the
    choice does not depend on partitioning, retries or row order.  Planned as
    a top-k: each partition keeps its n best rows before anything moves."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    return predictions.orderBy(h, F.col(key)).limit(n)


def random_preview_from_tables(spark: SparkSession, tables_dir: str, n: int = 30, seed: int = 7) -> DataFrame:
    return random_preview(prediction_details_from_tables(spark, tables_dir), n, seed)


# ---------------------------------------------------------------- per-scoring functions

SOFTMAX_SQL = with_sql(EFFECTIVE_SQL) + """
SELECT score_id,
       list_transform(logits, lambda x: exp(x::DOUBLE - list_max(logits)::DOUBLE)
           / list_sum(list_transform(logits, lambda y: exp(y::DOUBLE - list_max(logits)::DOUBLE)))) AS probs
FROM eff
WHERE len(logits) > 0 AND list_bool_and(list_transform(logits, lambda x: x IS NOT NULL AND isfinite(x)))
"""


def _finite_effective(log: DataFrame) -> DataFrame:
    return effective_scorings(log).where(S.all_finite("logits"))


def softmax_probabilities(log: DataFrame) -> DataFrame:
    """Softmax of every effective scoring with non-empty finite logits, any length."""
    return _finite_effective(log).select("score_id", S.softmax("logits").alias("probs"))


def softmax_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return softmax_probabilities(T.score_log(spark, tables_dir))


TOP_CLASS_SQL = with_sql(EFFECTIVE_SQL) + """
SELECT score_id, (list_position(logits, list_max(logits)) - 1)::INTEGER AS predicted_class,
       1.0 / list_sum(list_transform(logits, lambda y: exp(y::DOUBLE - list_max(logits)::DOUBLE))) AS confidence
FROM eff
WHERE len(logits) > 0 AND list_bool_and(list_transform(logits, lambda x: x IS NOT NULL AND isfinite(x)))
"""


def top_class(log: DataFrame) -> DataFrame:
    """First index of the largest logit and its softmax probability."""
    return _finite_effective(log).select(
        "score_id", S.argmax("logits").alias("predicted_class"), S.top_probability("logits").alias("confidence")
    )


def top_class_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_class(T.score_log(spark, tables_dir))


CLASS_LABEL_SQL = with_sql(EFFECTIVE_SQL) + """
SELECT score_id, (list_position(logits, list_max(logits)) - 1)::INTEGER AS pred_class_id,
       CASE list_position(logits, list_max(logits)) - 1
           WHEN 0 THEN 'crop_and_replace' WHEN 1 THEN 'font_issue' WHEN 2 THEN 'Valid Id' ELSE 'Unknown' END AS pred_label
FROM eff
WHERE len(logits) > 0 AND list_bool_and(list_transform(logits, lambda x: x IS NOT NULL AND isfinite(x)))
"""


def class_labels(log: DataFrame) -> DataFrame:
    """Serving label of each predicted class id; 'Unknown' for ids without one."""
    return _finite_effective(log).select(
        "score_id", S.argmax("logits").alias("pred_class_id")
    ).withColumn("pred_label", S.class_label("pred_class_id"))


def class_label_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_labels(T.score_log(spark, tables_dir))


PROBABILITY_COLUMNS_SQL = with_sql(EFFECTIVE_SQL) + """
, sm AS (
    SELECT score_id,
           list_transform(logits, lambda x: exp(x::DOUBLE - list_max(logits)::DOUBLE)
               / list_sum(list_transform(logits, lambda y: exp(y::DOUBLE - list_max(logits)::DOUBLE)))) AS p
    FROM eff
    WHERE len(logits) > 0 AND list_bool_and(list_transform(logits, lambda x: x IS NOT NULL AND isfinite(x))))
SELECT score_id, p[1]::FLOAT AS class_0_prob, p[2]::FLOAT AS class_1_prob, p[3]::FLOAT AS class_2_prob FROM sm
"""


def probability_columns(log: DataFrame) -> DataFrame:
    """class_0_prob .. class_2_prob as single precision; null where the vector is shorter."""
    return softmax_probabilities(log).select("score_id", *S.probability_columns("probs"))


def probability_columns_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return probability_columns(T.score_log(spark, tables_dir))


ROUND_SCORE_SQL = with_sql(EFFECTIVE_SQL, SUCCESS_SQL) + """
, probs AS (
    SELECT score_id, unnest(range(3)) AS class_id,
           unnest(list_transform(z, lambda x: exp(x - list_max(z)) * conf)) AS prob
    FROM ok)
SELECT score_id, class_id::INTEGER AS class_id, prob, round(prob, 2) AS prob_2, round_even(prob, 4) AS prob_4 FROM probs
"""


def round_scores(log: DataFrame) -> DataFrame:
    """Each class probability unrounded, half-up to 2 places and half-even to 4."""
    ok = successful_scorings(log).select("score_id", S.softmax("logits").alias("p"))
    long = ok.select("score_id", F.posexplode("p").alias("class_id", "prob"))
    return long.select(
        "score_id",
        F.col("class_id").cast("int"),
        "prob",
        S.round_half_up("prob", 2).alias("prob_2"),
        S.round_half_even("prob", 4).alias("prob_4"),
    )


def round_score_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return round_scores(T.score_log(spark, tables_dir))


# ---------------------------------------------------------------- confusion counts

CONFUSION_PAIRWISE_SQL = LOG_SQL + """
SELECT model_id,
       count(*) FILTER (WHERE a = 1 AND p = 1) AS non_valid_ID_Type_true_positives,
       count(*) FILTER (WHERE a = 0 AND p = 1) AS non_valid_ID_Type_false_positives,
       count(*) FILTER (WHERE a = 0 AND p = 0) AS non_valid_ID_Type_true_negatives,
       count(*) FILTER (WHERE a = 1 AND p = 0) AS non_valid_ID_Type_false_negatives
FROM ok JOIN truth USING (image_path)
WHERE a IN (0, 1)
GROUP BY model_id
"""

PAIRWISE_PREFIX = "non_valid_ID_Type_"


def pairwise_cells(actual: str, predicted: str, positive: int = 1, negative: int = 0,
                   prefix: str = PAIRWISE_PREFIX) -> list[F.Column]:
    """Counts of the four (true, predicted) cells between two classes; other
    predictions land in no cell."""
    a, p = F.col(actual), F.col(predicted)
    return [
        _count_if((a == positive) & (p == positive)).alias(f"{prefix}true_positives"),
        _count_if((a == negative) & (p == positive)).alias(f"{prefix}false_positives"),
        _count_if((a == negative) & (p == negative)).alias(f"{prefix}true_negatives"),
        _count_if((a == positive) & (p == negative)).alias(f"{prefix}false_negatives"),
    ]


def confusion_pairwise(log: DataFrame, manifest: DataFrame, positive: int = 1, negative: int = 0) -> DataFrame:
    """Per model, crop-versus-font cells over scorings whose true class is one of the two."""
    kept = judged_scorings(log, manifest).where(F.col("a").isin(positive, negative))
    return kept.groupBy("model_id").agg(*pairwise_cells("a", "predicted_class", positive, negative))


def confusion_pairwise_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return confusion_pairwise(*_tables(spark, tables_dir))


CONFUSION_ONE_VS_REST_SQL = LOG_SQL + """
SELECT model_id,
       count(*) FILTER (WHERE a = 1 AND p = 1) AS true_positives,
       count(*) FILTER (WHERE a <> 1 AND p = 1) AS false_positives,
       count(*) FILTER (WHERE a <> 1 AND p <> 1) AS true_negatives,
       count(*) FILTER (WHERE a = 1 AND p <> 1) AS false_negatives
FROM ok JOIN truth USING (image_path)
GROUP BY model_id
"""


def one_vs_rest_cells(actual: str, predicted: str, positive: int = 1) -> list[F.Column]:
    """Every row lands in exactly one cell; comparisons are null-safe."""
    a_pos = F.col(actual).eqNullSafe(F.lit(positive))
    p_pos = F.col(predicted).eqNullSafe(F.lit(positive))
    return [
        _count_if(a_pos & p_pos).alias("true_positives"),
        _count_if(~a_pos & p_pos).alias("false_positives"),
        _count_if(~a_pos & ~p_pos).alias("true_negatives"),
        _count_if(a_pos & ~p_pos).alias("false_negatives"),
    ]


def confusion_one_vs_rest(log: DataFrame, manifest: DataFrame, positive: int = 1) -> DataFrame:
    return judged_scorings(log, manifest).groupBy("model_id").agg(
        *one_vs_rest_cells("a", "predicted_class", positive)
    )


def confusion_one_vs_rest_from_tables(spark: SparkSession, tables_dir: str, positive: int = 1) -> DataFrame:
    return confusion_one_vs_rest(*_tables(spark, tables_dir), positive=positive)


CONFUSION_MATRIX_FULL_SQL = LOG_SQL + """
, cells AS (
    SELECT model_id, a, p, count(*) AS n FROM ok JOIN truth USING (image_path) GROUP BY ALL),
models AS (SELECT DISTINCT model_id FROM cells),
grid AS (SELECT model_id, x AS a, y AS p FROM models, range(3) t(x), range(3) u(y))
SELECT grid.model_id, grid.a::INTEGER AS actual_class_id, grid.p::INTEGER AS predicted_class,
       coalesce(cells.n, 0) AS n
FROM grid LEFT JOIN cells USING (model_id, a, p)
"""


def matrix_long(grouped_counts: DataFrame, keys: Sequence[str], k: int = 3) -> DataFrame:
    """Unpivot c_<a>_<p> count columns into one row per cell."""
    pairs = ", ".join(f"{a}, {p}, c_{a}_{p}" for a in range(k) for p in range(k))
    return grouped_counts.select(
        *keys, F.expr(f"stack({k * k}, {pairs}) AS (actual_class_id, predicted_class, n)")
    ).select(*keys, F.col("actual_class_id").cast("int"), F.col("predicted_class").cast("int"), "n")


def cell_counts(actual: str, predicted: str, k: int = 3) -> list[F.Column]:
    return [
        _count_if((F.col(actual) == a) & (F.col(predicted) == p)).alias(f"c_{a}_{p}")
        for a in range(k)
        for p in range(k)
    ]


def confusion_matrix_full(log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Nine cells per model, zeros included: one aggregation pass with nine
    conditional counts, then an unpivot (no join against a cell grid)."""
    counts = judged_scorings(log, manifest).groupBy("model_id").agg(*cell_counts("a", "predicted_class"))
    return matrix_long(counts, ["model_id"])


def confusion_matrix_full_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return confusion_matrix_full(*_tables(spark, tables_dir))


PER_CLASS_PRECISION_RECALL_SQL = LOG_SQL + """
, j AS (SELECT model_id, a, p FROM ok JOIN truth USING (image_path)),
c AS (
    SELECT model_id, k::INTEGER AS class_id,
           count(*) FILTER (WHERE a = k AND p = k) AS tp,
           count(*) FILTER (WHERE a <> k AND p = k) AS fp,
           count(*) FILTER (WHERE a = k AND p <> k) AS fn
    FROM j, range(3) t(k) GROUP BY model_id, k)
SELECT model_id, class_id, tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall,
       CASE WHEN tp = 0 THEN NULL
            ELSE 2 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn))) END AS f1
FROM c
"""


def per_class_precision_recall(log: DataFrame, manifest: DataFrame, k: int = 3) -> DataFrame:
    """Precision, recall and F1 for every class at once from one pass of cell counts."""
    cells = matrix_long(
        judged_scorings(log, manifest).groupBy("model_id").agg(*cell_counts("a", "predicted_class", k)),
        ["model_id"],
        k,
    )
    c = cells.groupBy("model_id").agg(
        *[
            F.sum(F.when((F.col("actual_class_id") == j) & (F.col("predicted_class") == j), F.col("n"))).alias(f"tp{j}")
            for j in range(k)
        ],
        *[F.sum(F.when(F.col("predicted_class") == j, F.col("n"))).alias(f"pred{j}") for j in range(k)],
        *[F.sum(F.when(F.col("actual_class_id") == j, F.col("n"))).alias(f"act{j}") for j in range(k)],
    )
    rows = ", ".join(f"{j}, tp{j}, pred{j} - tp{j}, act{j} - tp{j}" for j in range(k))
    long = c.select("model_id", F.expr(f"stack({k}, {rows}) AS (class_id, tp, fp, fn)"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = F.when(tp + fp > 0, tp / (tp + fp))
    recall = F.when(tp + fn > 0, tp / (tp + fn))
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall))
    return long.select(
        "model_id",
        F.col("class_id").cast("int"),
        tp.cast("long").alias("tp"),
        fp.cast("long").alias("fp"),
        fn.cast("long").alias("fn"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
    )


def per_class_precision_recall_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_class_precision_recall(*_tables(spark, tables_dir))


# ---------------------------------------------------------------- accuracy, loss, calibration

ACCURACY_BY_RUN_SQL = LOG_SQL + """
SELECT run_id, model_id, count(*) AS n_scored, count(*) FILTER (WHERE a = p) AS n_correct,
       100.0 * count(*) FILTER (WHERE a = p) / count(*) AS accuracy
FROM ok JOIN truth USING (image_path)
GROUP BY run_id, model_id
"""


def accuracy_by_run(log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Percent of correct predictions per (run, model) over judged scorings."""
    return (
        judged_scorings(log, manifest)
        .groupBy("run_id", "model_id")
        .agg(F.count(F.lit(1)).alias("n_scored"), _count_if(F.col("a") == F.col("predicted_class")).alias("n_correct"))
        .withColumn("accuracy", 100.0 * F.col("n_correct") / F.col("n_scored"))
    )


def accuracy_by_run_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accuracy_by_run(*_tables(spark, tables_dir))


ACCURACY_SUMMARY_SQL = LOG_SQL + """
SELECT CASE grouping(run_id, model_id, day) WHEN 3 THEN 'run' WHEN 5 THEN 'model' WHEN 6 THEN 'day' ELSE 'total' END AS level,
       run_id, model_id, day, count(*) AS n_scored, count(*) FILTER (WHERE a = p) AS n_correct,
       100.0 * count(*) FILTER (WHERE a = p) / count(*) AS accuracy
FROM (SELECT *, scored_at::DATE AS day FROM ok JOIN truth USING (image_path))
GROUP BY GROUPING SETS ((run_id), (model_id), (day), ())
HAVING count(*) > 0
"""


def accuracy_summary(log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Accuracy per run, per model, per UTC day and in total, from one pass over the log.

    ``level`` names what a row stands for; the columns of the other levels are null.
    Scorings are counted by run, model and day first, so only those counts are repeated for
    the four levels."""
    right = (F.col("a") == F.col("predicted_class")).cast("long")
    day = F.to_date(F.to_utc_timestamp("scored_at", F.current_timezone())).alias("day")
    counts = judged_scorings(log, manifest).groupBy("run_id", "model_id", day).agg(
        F.count(F.lit(1)).alias("n"), F.sum(right).alias("right"))
    keys = [F.col(c) for c in ("run_id", "model_id", "day")]
    summed = counts.groupingSets([[key] for key in keys] + [[]], *keys).agg(
        F.grouping_id().alias("absent"), F.sum("n").alias("n_scored"), F.sum("right").alias("n_correct"))
    level = F.when(F.col("absent") == 3, "run").when(F.col("absent") == 5, "model").when(F.col("absent") == 6, "day").otherwise("total")
    return summed.where("n_scored > 0").select(
        level.alias("level"), *keys, "n_scored", "n_correct", (100.0 * F.col("n_correct") / F.col("n_scored")).alias("accuracy"))


def accuracy_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accuracy_summary(*_tables(spark, tables_dir))


CROSS_ENTROPY_BY_MODEL_SQL = LOG_SQL + """
SELECT model_id, count(*) AS n,
       avg(list_max(z) + ln(list_sum(list_transform(z, lambda x: exp(x - list_max(z))))) - z[a + 1]) AS mean_loss
FROM ok JOIN truth USING (image_path)
GROUP BY model_id
"""


def cross_entropy_by_model(log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Mean of logsumexp(z) - z[true class] per model, overflow-free."""
    j = judged_scorings(log, manifest).withColumn("loss", S.cross_entropy("logits", "a"))
    return j.groupBy("model_id").agg(F.count(F.lit(1)).alias("n"), F.avg("loss").alias("mean_loss"))


def cross_entropy_by_model_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cross_entropy_by_model(*_tables(spark, tables_dir))


CONFIDENCE_CALIBRATION_SQL = LOG_SQL + """
SELECT model_id, least(9, floor(10 * conf))::INTEGER AS bin, count(*) AS n,
       avg(conf) AS mean_confidence, avg(CASE WHEN a = p THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ok JOIN truth USING (image_path)
GROUP BY ALL
"""


def confidence_calibration(log: DataFrame, manifest: DataFrame, bins: int = 10) -> DataFrame:
    """Reliability table: per model and confidence decile, mean confidence and accuracy."""
    j = judged_scorings(log, manifest).withColumn(
        "bin", F.least(F.lit(bins - 1), F.floor(F.col("confidence") * bins)).cast("int")
    )
    return j.groupBy("model_id", "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg((F.col("a") == F.col("predicted_class")).cast("double")).alias("accuracy"),
    )


def confidence_calibration_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return confidence_calibration(*_tables(spark, tables_dir))


def epoch_metrics(steps: DataFrame) -> DataFrame:
    """Per-epoch history from per-row training steps (epoch, batch, loss, correct):
    the unweighted mean of batch mean losses and the row-weighted accuracy."""
    batches = steps.groupBy("epoch", "batch").agg(
        F.avg("loss").alias("batch_loss"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("correct").cast("long")).alias("correct"),
    )
    return batches.groupBy("epoch").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.sum("rows").alias("rows"),
        F.avg("batch_loss").alias("loss"),
        (100.0 * F.sum("correct") / F.sum("rows")).alias("accuracy"),
    )


# ---------------------------------------------------------------- top-k, quantiles, distinct

MOST_CONFIDENT_ERRORS_SQL = LOG_SQL + """
, errs AS (
    SELECT model_id, score_id, image_path, a, p, conf,
           row_number() OVER (PARTITION BY model_id ORDER BY conf DESC, score_id ASC) AS rk
    FROM ok JOIN truth USING (image_path) WHERE a <> p)
SELECT model_id, rk::INTEGER AS rank, score_id, image_path, a::INTEGER AS actual_class_id,
       p::INTEGER AS predicted_class, conf AS confidence
FROM errs WHERE rk <= 100
"""


def most_confident_errors(log: DataFrame, manifest: DataFrame, k: int = 100) -> DataFrame:
    """Per model, the k wrong predictions with the highest confidence.

    A ranking window with ``rank <= k`` is planned with a partial group limit
    below the shuffle, so each map task forwards at most k rows per model."""
    errs = judged_scorings(log, manifest).where(F.col("a") != F.col("predicted_class"))
    w = Window.partitionBy("model_id").orderBy(F.col("confidence").desc(), F.col("score_id").asc())
    return (
        errs.select(
            "model_id", "score_id", "image_path", F.col("a").alias("actual_class_id"), "predicted_class", "confidence"
        )
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("model_id", "rank", "score_id", "image_path", "actual_class_id", "predicted_class", "confidence")
    )


def most_confident_errors_from_tables(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return most_confident_errors(*_tables(spark, tables_dir), k=k)


def approx_confidence_quantiles(log: DataFrame, quantiles: Sequence[float] = (0.05, 0.25, 0.5, 0.75, 0.95),
                                accuracy: int = 10000) -> DataFrame:
    """One-pass approximate percentiles of confidence per (model, predicted class).

    ``percentile_approx`` keeps a mergeable quantile summary per group, built
    map-side and merged after the shuffle; relative rank error is 1/accuracy."""
    ok = successful_scorings(log)
    q = F.percentile_approx("confidence", list(quantiles), accuracy)
    names = [f"p{int(round(x * 100)):02d}" for x in quantiles]
    agg = ok.groupBy("model_id", "predicted_class").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("model_id", "predicted_class", "n", *[F.get("q", i).alias(nm) for i, nm in enumerate(names)])


def approx_confidence_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_confidence_quantiles(T.score_log(spark, tables_dir))


def approx_distinct_images(log: DataFrame, rsd: float = 0.003) -> DataFrame:
    """HyperLogLog++ estimate of distinct image paths per (run, model) and the
    exact row count; sketches merge across partitions, so no path set is ever
    gathered in one place."""
    return log.groupBy("run_id", "model_id").agg(
        F.approx_count_distinct("image_path", rsd).alias("images"), F.count(F.lit(1)).alias("rows")
    )


def approx_distinct_images_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_images(T.score_log(spark, tables_dir))


# ---------------------------------------------------------------- drift, failures, throughput

PREDICTION_MIX_BY_DAY_SQL = with_sql(EFFECTIVE_SQL, SUCCESS_SQL) + """
, d AS (
    SELECT model_id, date '1970-01-01' + (floor(epoch_us(scored_at) / 86400000000))::INTEGER AS day,
           p::INTEGER AS predicted_class, count(*) AS n
    FROM ok GROUP BY ALL)
SELECT model_id, day, predicted_class, n, n / sum(n) OVER (PARTITION BY model_id, day) AS share FROM d
"""


def utc_day(ts: str) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: str) -> F.Column:
    """Timestamp truncated to the UTC hour, whatever the session time zone."""
    micros = F.floor(F.unix_micros(F.col(ts)) / F.lit(3_600_000_000)) * F.lit(3_600_000_000)
    return F.timestamp_micros(micros.cast("long"))


def prediction_mix_by_day(log: DataFrame) -> DataFrame:
    """Daily count and share of each predicted class per model, by scoring day."""
    daily = (
        successful_scorings(log)
        .groupBy("model_id", utc_day("scored_at").alias("day"), "predicted_class")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return daily.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("model_id", "day")))


def prediction_mix_by_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction_mix_by_day(T.score_log(spark, tables_dir))


FAILURE_BREAKDOWN_SQL = with_sql(EFFECTIVE_SQL) + """
, e AS (
    SELECT model_id, lower(trim(backend)) AS backend,
           NOT coalesce(len(logits) = 3 AND isfinite(logits[1]) AND isfinite(logits[2]) AND isfinite(logits[3]), false) AS failed,
           coalesce(error, 'bad_logits') AS reason
    FROM eff),
g AS (SELECT model_id, backend, CASE WHEN failed THEN reason END AS reason, count(*) AS n FROM e GROUP BY ALL)
SELECT model_id, backend, reason, n AS failures, n / sum(n) OVER (PARTITION BY model_id, backend) AS share
FROM g QUALIFY reason IS NOT NULL
"""


def failure_breakdown(log: DataFrame) -> DataFrame:
    """Failed effective scorings per (model, normalised backend, reason) and their
    share of all scorings of that model and backend."""
    eff = effective_scorings(log).select(
        "model_id",
        F.lower(F.trim("backend")).alias("backend"),
        F.when(~S.valid_logits("logits"), F.coalesce(F.col("error"), F.lit("bad_logits"))).alias("reason"),
    )
    g = eff.groupBy("model_id", "backend", "reason").agg(F.count(F.lit(1)).alias("failures"))
    share = F.col("failures") / F.sum("failures").over(Window.partitionBy("model_id", "backend"))
    return g.withColumn("share", share).where(F.col("reason").isNotNull())


def failure_breakdown_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failure_breakdown(T.score_log(spark, tables_dir))


RUN_THROUGHPUT_SQL = """
WITH d AS (SELECT DISTINCT * FROM score_log),
s AS (
    SELECT run_id, score_id, count(*) AS rows, count(DISTINCT attempt) AS attempts,
           arg_max(logits IS NULL, attempt) AS last_failed, sum(latency_ms) AS latency,
           min(scored_at) AS first_scored, max(scored_at) AS last_scored
    FROM d GROUP BY run_id, score_id)
SELECT run_id, sum(rows)::BIGINT AS attempts, count(*) AS scorings,
       count(*) FILTER (WHERE attempts > 1) AS retried, count(*) FILTER (WHERE last_failed) AS failed,
       sum(latency) / 1000.0 AS worker_seconds,
       CASE WHEN sum(latency) = 0 THEN NULL
            ELSE (count(*) - count(*) FILTER (WHERE last_failed)) / (sum(latency) / 1000.0) END AS images_per_second,
       min(first_scored) AS first_scored, max(last_scored) AS last_scored
FROM s GROUP BY run_id
"""


def run_throughput(log: DataFrame) -> DataFrame:
    """Attempts, scorings, retries, failures and images per worker-second per run.

    Rows equal in (score_id, attempt) are copies, so de-duplicating on that
    pair (partially, before the shuffle) counts exact repeats once.  Then one
    row per (run, score_id) and a final fold per run."""
    distinct_rows = log.groupBy("run_id", "score_id", "attempt").agg(
        F.first("latency_ms").alias("latency_ms"),
        F.first(F.col("logits").isNull()).alias("failed"),
        F.first("scored_at").alias("scored_at"),
    )
    per_scoring = distinct_rows.groupBy("run_id", "score_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max_by("failed", "attempt").alias("last_failed"),
        F.sum("latency_ms").alias("latency"),
        F.min("scored_at").alias("first_scored"),
        F.max("scored_at").alias("last_scored"),
    )
    per_run = per_scoring.groupBy("run_id").agg(
        F.sum("rows").alias("attempts"),
        F.count(F.lit(1)).alias("scorings"),
        _count_if(F.col("rows") > 1).alias("retried"),
        _count_if(F.col("last_failed")).alias("failed"),
        (F.sum("latency") / 1000.0).alias("worker_seconds"),
        F.min("first_scored").alias("first_scored"),
        F.max("last_scored").alias("last_scored"),
    )
    ips = F.when(F.col("worker_seconds") != 0, (F.col("scorings") - F.col("failed")) / F.col("worker_seconds"))
    return per_run.select(
        "run_id", "attempts", "scorings", "retried", "failed", "worker_seconds",
        ips.alias("images_per_second"), "first_scored", "last_scored",
    )


def run_throughput_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_throughput(T.score_log(spark, tables_dir))


LATE_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM score_log),
x AS (
    SELECT run_id, (epoch_us(ingested_at) - epoch_us(scored_at)) / 1e6 AS delay,
           scored_at < max(scored_at) OVER (PARTITION BY run_id ORDER BY epoch_us(ingested_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ooo
    FROM d)
SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE delay > 3600) AS late_1h,
       count(*) FILTER (WHERE delay > 86400) AS late_1d, max(delay) AS max_delay_s,
       count(*) FILTER (WHERE ooo) AS out_of_order
FROM x GROUP BY run_id
"""


def late_arrivals(log: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """How late rows reach the log per run, and how many arrive out of order.

    A row is out of order when some row of its run ingested strictly earlier
    was scored later.  The running maximum is split in two levels so a large
    run is not sorted in one task: per (run, ingestion bucket) maxima are
    prefix-maxed over earlier buckets (a small table), and only rows of the
    same bucket are ordered together."""
    d = log.groupBy("score_id", "attempt").agg(
        F.first("run_id").alias("run_id"),
        F.first("scored_at").alias("scored_at"),
        F.first("ingested_at").alias("ingested_at"),
    )
    us = F.unix_micros
    d = d.select(
        "run_id",
        us(F.col("scored_at")).alias("s"),
        us(F.col("ingested_at")).alias("i"),
    ).withColumn("bucket", F.floor(F.col("i") / F.lit(bucket_seconds * 1_000_000)))
    bucket_max = d.groupBy("run_id", "bucket").agg(F.max("s").alias("bmax"))
    before = Window.partitionBy("run_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = bucket_max.select("run_id", "bucket", F.max("bmax").over(before).alias("prior_max"))
    within = Window.partitionBy("run_id", "bucket").orderBy("i").rangeBetween(Window.unboundedPreceding, -1)
    x = d.withColumn("within_max", F.max("s").over(within)).join(prior, ["run_id", "bucket"], "left")
    seen_max = F.greatest(F.col("within_max"), F.col("prior_max"))
    x = x.select("run_id", ((F.col("i") - F.col("s")) / 1e6).alias("delay"),
                 F.coalesce(F.col("s") < seen_max, F.lit(False)).alias("ooo"))
    return x.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("delay") > 3600).alias("late_1h"),
        _count_if(F.col("delay") > 86400).alias("late_1d"),
        F.max("delay").alias("max_delay_s"),
        _count_if(F.col("ooo")).alias("out_of_order"),
    )


def late_arrivals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrivals(T.score_log(spark, tables_dir))


# ---------------------------------------------------------------- current predictions

MODEL_DISAGREEMENT_SQL = with_sql(EFFECTIVE_SQL, SUCCESS_SQL) + """
, cur AS (
    SELECT image_path, model_id, arg_max(p, (scored_at, score_id)) AS cls, arg_max(conf, (scored_at, score_id)) AS cf
    FROM ok WHERE model_id IN ('lin128-v1', 'lin128-v2') GROUP BY image_path, model_id)
SELECT a.image_path, a.cls::INTEGER AS class_a, b.cls::INTEGER AS class_b, a.cf AS confidence_a, b.cf AS confidence_b
FROM cur a JOIN cur b ON a.image_path = b.image_path AND a.model_id = 'lin128-v1' AND b.model_id = 'lin128-v2'
WHERE a.cls <> b.cls
"""


def model_disagreement(log: DataFrame, model_a: str = "lin128-v1", model_b: str = "lin128-v2") -> DataFrame:
    """Images whose current predictions from two models differ.

    One aggregation by image picks each model's latest successful scoring
    (ties to the larger score_id) with ``max_by``; it runs partially before
    the shuffle, so a heavily re-scored image is folded map-side."""
    ok = successful_scorings(log).where(F.col("model_id").isin(model_a, model_b))
    order = F.struct("scored_at", "score_id")
    val = F.struct(F.col("predicted_class").alias("c"), F.col("confidence").alias("f"))
    cur = ok.groupBy("image_path").agg(
        F.max_by(val, F.when(F.col("model_id") == model_a, order)).alias("A"),
        F.max_by(val, F.when(F.col("model_id") == model_b, order)).alias("B"),
    )
    return cur.where(F.col("A").isNotNull() & F.col("B").isNotNull() & (F.col("A.c") != F.col("B.c"))).select(
        "image_path",
        F.col("A.c").alias("class_a"),
        F.col("B.c").alias("class_b"),
        F.col("A.f").alias("confidence_a"),
        F.col("B.f").alias("confidence_b"),
    )


def model_disagreement_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_disagreement(T.score_log(spark, tables_dir))


def class_matrix(df: DataFrame, actual: str, predicted: str, k: int = 3) -> DataFrame:
    """All k x k (actual, predicted) cells with their counts, zeros included."""
    return matrix_long(df.agg(*cell_counts(actual, predicted, k)), [], k)


def logits_confusion(df: DataFrame, logits: str = "logits", actual: str = "actual_class_id", k: int = 3) -> DataFrame:
    """Confusion cells of rows whose logits are k finite values, predicting the
    first largest; other rows are left out."""
    kept = df.where(S.valid_logits(logits, k)).withColumn("_p", S.argmax(logits))
    return class_matrix(kept, actual, "_p", k)


# ---------------------------------------------------------------- operations reports

def latency_by_backend(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per model and normalised backend: effective scorings, failures, mean
    latency and approximate median and 95th-percentile latency (mergeable
    quantile sketches, so no group's values are gathered in one place)."""
    eff = effective_scorings(log).select(
        "model_id", F.lower(F.trim("backend")).alias("backend"), "latency_ms",
        (~S.valid_logits("logits")).alias("failed"),
    )
    q = F.percentile_approx("latency_ms", [0.5, 0.95], accuracy)
    return eff.groupBy("model_id", "backend").agg(
        F.count(F.lit(1)).alias("scorings"),
        _count_if(F.col("failed")).alias("failures"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        q.alias("q"),
    ).select("model_id", "backend", "scorings", "failures", "mean_latency_ms",
             F.get("q", 0).alias("p50_latency_ms"), F.get("q", 1).alias("p95_latency_ms"))


def latency_by_backend_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latency_by_backend(T.score_log(spark, tables_dir))


WEEKLY_CLASS_DRIFT_SQL = with_sql(EFFECTIVE_SQL, SUCCESS_SQL) + """
, w AS (
    SELECT model_id,
           date_trunc('week', date '1970-01-01' + (floor(epoch_us(scored_at) / 86400000000))::INTEGER) AS week,
           p::INTEGER AS predicted_class, count(*) AS n
    FROM ok GROUP BY ALL),
s AS (SELECT *, n / sum(n) OVER (PARTITION BY model_id, week) AS share FROM w)
SELECT model_id, week::DATE AS week, predicted_class, n, share,
       lag(share) OVER (PARTITION BY model_id, predicted_class ORDER BY week) AS prev_share,
       share - lag(share) OVER (PARTITION BY model_id, predicted_class ORDER BY week) AS change
FROM s
"""


def weekly_class_drift(log: DataFrame) -> DataFrame:
    """Weekly share of each predicted class per model and its change from the
    class's previous week with predictions.  The windows run over the weekly
    counts (models x weeks x classes), never over log rows."""
    week = F.trunc(utc_day("scored_at"), "week")
    weekly = successful_scorings(log).groupBy("model_id", week.alias("week"), "predicted_class").agg(
        F.count(F.lit(1)).alias("n")
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("model_id", "week"))
    prev = F.lag("share").over(Window.partitionBy("model_id", "predicted_class").orderBy("week"))
    return (
        weekly.withColumn("share", share)
        .withColumn("prev_share", prev)
        .withColumn("change", F.col("share") - F.col("prev_share"))
    )


def weekly_class_drift_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_class_drift(T.score_log(spark, tables_dir))


# ---------------------------------------------------------------- run coverage

SCORE_RECONCILIATION_SQL = with_sql(EFFECTIVE_SQL) + """
, keys AS (
    SELECT DISTINCT image_path AS k FROM image_manifest WHERE image_path IS NOT NULL
    UNION
    SELECT DISTINCT substr(image_path, length('/data/idcheck/all_images/') + 1) FROM image_manifest
    WHERE starts_with(image_path, '/data/idcheck/all_images/')),
manifest_images AS (
    SELECT count(DISTINCT CASE WHEN starts_with(image_path, '/data/idcheck/all_images/')
                               THEN substr(image_path, length('/data/idcheck/all_images/') + 1)
                               ELSE image_path END) AS n
    FROM image_manifest WHERE image_path IS NOT NULL),
per_image AS (
    SELECT run_id, model_id, image_path, count(*) AS scorings, bool_or(k IS NOT NULL) AS listed
    FROM eff LEFT JOIN keys ON eff.image_path = keys.k
    GROUP BY ALL)
SELECT run_id, model_id, count(*) AS scored_images,
       count(*) FILTER (WHERE scorings > 1) AS repeated_images,
       count(*) FILTER (WHERE NOT listed) AS unlisted_images,
       (SELECT n FROM manifest_images) - count(*) FILTER (WHERE listed) AS unscored_manifest_images
FROM per_image GROUP BY run_id, model_id
"""


def score_reconciliation(log: DataFrame, manifest: DataFrame, root: str = T.SERVING_ROOT) -> DataFrame:
    """Per run and model: images scored, images scored more than once, scored
    images the manifest does not list, and manifest images the run never
    scored.  The last is the manifest's distinct image count minus the run's
    listed images, so no manifest x run pairs are ever formed; the manifest
    key set joins by path (broadcast only when Spark measures it small)."""
    rel = F.when(F.col("image_path").startswith(root), F.expr(f"substring(image_path, {len(root) + 1})"))
    m = manifest.where(F.col("image_path").isNotNull())
    keys = m.select(F.explode(F.array_distinct(F.filter(F.array("image_path", rel), lambda x: x.isNotNull())))
                    .alias("image_path")).distinct().withColumn("listed", F.lit(True))
    n_manifest = m.select(F.coalesce(rel, F.col("image_path")).alias("k")).distinct().count()
    per_image = (
        effective_scorings(log).groupBy("run_id", "model_id", "image_path").agg(F.count(F.lit(1)).alias("scorings"))
        .join(keys, "image_path", "left")
    )
    listed = F.coalesce(F.col("listed"), F.lit(False))
    return per_image.groupBy("run_id", "model_id").agg(
        F.count(F.lit(1)).alias("scored_images"),
        _count_if(F.col("scorings") > 1).alias("repeated_images"),
        _count_if(~listed).alias("unlisted_images"),
        (F.lit(n_manifest) - _count_if(listed)).alias("unscored_manifest_images"),
    )


def score_reconciliation_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_reconciliation(T.score_log(spark, tables_dir), T.image_manifest(spark, tables_dir))
