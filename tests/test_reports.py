"""Each scoring-log report against its DuckDB statement at sf0.01."""

from __future__ import annotations

import pytest

from idsift.plans import reports as R
from tests.compare import assert_same_rows, duck

CASES = [
    ("prediction_details", R.prediction_details_from_tables, R.PREDICTION_DETAILS_SQL),
    ("prediction_records", R.prediction_records_from_tables, R.PREDICTION_RECORDS_SQL),
    ("softmax", R.softmax_from_tables, R.SOFTMAX_SQL),
    ("top_class", R.top_class_from_tables, R.TOP_CLASS_SQL),
    ("class_label", R.class_label_from_tables, R.CLASS_LABEL_SQL),
    ("probability_columns", R.probability_columns_from_tables, R.PROBABILITY_COLUMNS_SQL),
    ("round_score", R.round_score_from_tables, R.ROUND_SCORE_SQL),
    ("confusion_pairwise", R.confusion_pairwise_from_tables, R.CONFUSION_PAIRWISE_SQL),
    ("confusion_one_vs_rest", R.confusion_one_vs_rest_from_tables, R.CONFUSION_ONE_VS_REST_SQL),
    ("confusion_matrix_full", R.confusion_matrix_full_from_tables, R.CONFUSION_MATRIX_FULL_SQL),
    ("per_class_precision_recall", R.per_class_precision_recall_from_tables, R.PER_CLASS_PRECISION_RECALL_SQL),
    ("accuracy_by_run", R.accuracy_by_run_from_tables, R.ACCURACY_BY_RUN_SQL),
    ("accuracy_summary", R.accuracy_summary_from_tables, R.ACCURACY_SUMMARY_SQL),
    ("cross_entropy_by_model", R.cross_entropy_by_model_from_tables, R.CROSS_ENTROPY_BY_MODEL_SQL),
    ("confidence_calibration", R.confidence_calibration_from_tables, R.CONFIDENCE_CALIBRATION_SQL),
    ("most_confident_errors", R.most_confident_errors_from_tables, R.MOST_CONFIDENT_ERRORS_SQL),
    ("prediction_mix_by_day", R.prediction_mix_by_day_from_tables, R.PREDICTION_MIX_BY_DAY_SQL),
    ("failure_breakdown", R.failure_breakdown_from_tables, R.FAILURE_BREAKDOWN_SQL),
    ("run_throughput", R.run_throughput_from_tables, R.RUN_THROUGHPUT_SQL),
    ("late_arrivals", R.late_arrivals_from_tables, R.LATE_ARRIVALS_SQL),
    ("model_disagreement", R.model_disagreement_from_tables, R.MODEL_DISAGREEMENT_SQL),
    ("weekly_class_drift", R.weekly_class_drift_from_tables, R.WEEKLY_CLASS_DRIFT_SQL),
    ("score_reconciliation", R.score_reconciliation_from_tables, R.SCORE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, folder, name, query, sql):
    tables = f"{data_root}/{folder}"
    places = 6 if name in ("cross_entropy_by_model",) else 9
    assert_same_rows(query(spark, tables), duck(tables), sql, places=places)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_quantiles_within_rank_error(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    con = duck(tables)
    exact = {
        (m, b): (n, f, mean, sorted(v))
        for m, b, n, f, mean, v in con.sql(
            "WITH eff AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY score_id "
            "ORDER BY attempt DESC) rn FROM score_log) WHERE rn = 1) "
            "SELECT model_id, lower(trim(backend)), count(*), count(*) FILTER (WHERE NOT coalesce(len(logits) = 3 "
            "AND isfinite(logits[1]) AND isfinite(logits[2]) AND isfinite(logits[3]), false)), avg(latency_ms), "
            "list(latency_ms) FROM eff GROUP BY ALL").fetchall()
    }
    got = R.latency_by_backend_from_tables(spark, tables).collect()
    assert {(r.model_id, r.backend) for r in got} == set(exact)
    for r in got:
        n, failures, mean, values = exact[(r.model_id, r.backend)]
        assert (r.scorings, r.failures) == (n, failures) and abs(r.mean_latency_ms - mean) < 1e-9
        for q, v in ((0.5, r.p50_latency_ms), (0.95, r.p95_latency_ms)):
            lo, hi = values.index(v), len(values) - 1 - values[::-1].index(v)
            target = q * n
            assert lo - max(1, 0.01 * n) <= target <= hi + 1 + max(1, 0.01 * n)


def test_bucketed_log_needs_no_shuffle_to_deduplicate(spark, sf01, scratch):
    from idsift.plans.effective import effective_scorings, register_bucketed_log, write_bucketed_log

    log = spark.read.parquet(f"{sf01}/score_log.parquet")
    table = write_bucketed_log(log, "score_log_bucketed_test", f"{scratch}/log", 8)
    plan = effective_scorings(table)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    manifest = spark.read.parquet(f"{sf01}/image_manifest.parquet")
    want = sorted(map(tuple, R.confusion_matrix_full(log, manifest).collect()))
    assert sorted(map(tuple, R.confusion_matrix_full(table, manifest).collect())) == want
    spark.sql("DROP TABLE IF EXISTS score_log_bucketed_again")
    again = register_bucketed_log(spark, "score_log_bucketed_again", f"{scratch}/log", 8)
    assert again.count() == log.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_ingest_and_current_predictions_match_sql(spark, data_root, folder):
    from idsift.plans import current as CU

    tables = f"{data_root}/{folder}"
    log = spark.read.parquet(f"{tables}/score_log.parquet")
    assert_same_rows(CU.ingest_score_log_from_tables(spark, tables), duck(tables), CU.INGEST_SCORE_LOG_SQL)
    assert_same_rows(CU.current_predictions(log).select(*CU.CURRENT_COLUMNS), duck(tables),
                     CU.UPSERT_CURRENT_PREDICTIONS_SQL)
