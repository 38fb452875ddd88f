"""Shared steps over the scoring log: the effective scoring per score_id and the
true class of each logged image.

Scoring workers append one row per attempt; a task that is re-run writes exact
copies, and a retry writes a second attempt of the same score_id.  The row
that counts for a score_id is the one with the largest attempt.  Every report
on the log starts from here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idsift.functions import scores as S
from idsift.sources.tables import SERVING_ROOT

# DuckDB form of the same two steps, shared by the report queries' SQL statements.
EFFECTIVE_SQL = """
eff AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY score_id ORDER BY attempt DESC) AS rn
        FROM score_log)
    WHERE rn = 1
)"""

SUCCESS_SQL = """
ok AS (
    SELECT *,
           list_transform(logits, lambda x: x::DOUBLE) AS z,
           list_position(logits, list_max(logits)) - 1 AS p,
           1.0 / (exp(logits[1]::DOUBLE - list_max(logits)::DOUBLE)
                + exp(logits[2]::DOUBLE - list_max(logits)::DOUBLE)
                + exp(logits[3]::DOUBLE - list_max(logits)::DOUBLE)) AS conf
    FROM eff
    WHERE len(logits) = 3 AND isfinite(logits[1]) AND isfinite(logits[2]) AND isfinite(logits[3])
)"""

TRUTH_SQL = """
truth AS (
    SELECT k AS image_path, min(actual_class_id) AS a
    FROM (
        SELECT image_path AS k, actual_class_id FROM image_manifest
        WHERE image_path IS NOT NULL AND actual_class_id IN (0, 1, 2)
        UNION ALL
        SELECT substr(image_path, length('/data/idcheck/all_images/') + 1) AS k, actual_class_id
        FROM image_manifest
        WHERE starts_with(image_path, '/data/idcheck/all_images/') AND actual_class_id IN (0, 1, 2)
    )
    GROUP BY k
    HAVING count(DISTINCT actual_class_id) = 1
)"""


def with_sql(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def effective_scorings(log: DataFrame) -> DataFrame:
    """Per score_id, the row with the largest attempt.

    Rows equal in (score_id, attempt) are copies, so any of them may be kept.
    ``row_number() <= 1`` lets Spark insert a partial group-limit before the
    shuffle, so repeated copies collapse map-side and a hot score_id does not
    pile up in one task.
    """
    w = Window.partitionBy("score_id").orderBy(F.col("attempt").desc())
    return log.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 1).drop("_rn")


def successful_scorings(log: DataFrame, k: int = S.NUM_CLASSES) -> DataFrame:
    """Effective scorings whose logits hold exactly k finite values, with the
    predicted class (first largest logit), its softmax probability and all
    probabilities in double precision."""
    eff = effective_scorings(log).where(S.valid_logits("logits", k))
    return eff.select(
        "*",
        S.argmax("logits").alias("predicted_class"),
        S.top_probability("logits").alias("confidence"),
    )


def truth_by_path(manifest: DataFrame, root: str | None = SERVING_ROOT) -> DataFrame:
    """The one distinct true class (0..2) of each path a log row may use.

    A log path L matches manifest rows whose image_path is L or root + L (only
    L when ``root`` is None).  A path listed with two different classes, or
    none in 0..2, has no truth.  The aggregation is partial per partition, so
    repeated manifest rows are folded before the shuffle.
    """
    m = manifest.where(F.col("image_path").isNotNull() & F.col("actual_class_id").isin(0, 1, 2))
    relative = F.lit(None).cast("string") if root is None else F.when(
        F.col("image_path").startswith(root), F.expr(f"substring(image_path, {len(root) + 1})")
    )
    keys = m.select(
        F.explode(F.array_distinct(F.filter(F.array(F.col("image_path"), relative), lambda x: x.isNotNull())))
        .alias("image_path"),
        "actual_class_id",
    )
    return (
        keys.groupBy("image_path")
        .agg(F.min("actual_class_id").alias("lo"), F.max("actual_class_id").alias("hi"))
        .where(F.col("lo") == F.col("hi"))
        .select("image_path", F.col("lo").cast("int").alias("actual_class_id"))
    )


def with_truth(scorings: DataFrame, manifest: DataFrame, how: str = "inner",
               root: str = SERVING_ROOT) -> DataFrame:
    """Attach actual_class_id by exact path.  Adaptive execution picks a
    broadcast join when the truth table is small at run time and splits
    skewed paths otherwise."""
    return scorings.join(truth_by_path(manifest, root), "image_path", how)


LOG_TABLE_COLUMNS = ("score_id BIGINT, run_id STRING, model_id STRING, backend STRING, image_path STRING, "
                     "attempt INT, logits ARRAY<FLOAT>, error STRING, latency_ms INT, scored_at TIMESTAMP, "
                     "ingested_at TIMESTAMP")


def write_bucketed_log(log: DataFrame, name: str, path: str, buckets: int) -> DataFrame:
    """Store the log once as a table bucketed and sorted by score_id.

    Reports read from it deduplicate per score_id without a shuffle: the
    bucketed scan already provides the partitioning the window needs, so a
    day of reports over a large log pays for one shuffle (this write) instead
    of one per report.  Choose ``buckets`` so a bucket holds a few hundred MB."""
    (
        log.write
        .option("path", path)
        .bucketBy(buckets, "score_id")
        .sortBy("score_id", "attempt")
        .saveAsTable(name)
    )
    return log.sparkSession.table(name)


def register_bucketed_log(spark, name: str, path: str, buckets: int) -> DataFrame:
    """Register a stored bucketed log in a new session's catalog."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({LOG_TABLE_COLUMNS}) USING parquet "
        f"CLUSTERED BY (score_id) SORTED BY (score_id, attempt) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
    )
    return spark.table(name)
