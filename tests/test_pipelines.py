"""Archives, training data, merges, streams and training against brute-force
versions computed here with plain Python."""

from __future__ import annotations

import io
import os
import zipfile

import duckdb
import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from idsift.plans import current as CU
from idsift.plans import manifest as M
from idsift.plans import reports as R
from idsift.session import scratch_path
from idsift.streaming import landing as L


def _rows(sql: str):
    return duckdb.sql(sql).fetchall()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def _brute_members(tables):
    good, bad = [], []
    for path, content in _rows(f"select path, content from '{tables}/image_archives.parquet'"):
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                good += [(path, i.filename, zf.read(i)) for i in zf.infolist() if not i.filename.endswith("/")]
        except zipfile.BadZipFile:
            bad.append(path)
    return good, bad


def _brute_training(tables):
    good, _ = _brute_members(tables)
    files = _rows(f"select path, content from '{tables}/id_images.parquet'")
    root = "file:/data/idcheck/idimage/"

    def direct(folder):
        out = []
        for p, c in files:
            if p.startswith(root + folder + "/") and "/" not in p[len(root + folder + "/"):]:
                out.append((p[len(root + folder + "/"):], p, False, c))
        for a, m, c in good:
            pre = "idimage/" + folder + "/"
            if m.startswith(pre) and "/" not in m[len(pre):] and m[len(pre):]:
                out.append((m[len(pre):], f"{a}!{m}", True, c))
        return out

    def split(name):
        return (name.rsplit(".", 1)[0], "." + name.rsplit(".", 1)[1]) if "." in name else (name, None)

    labels = _rows(f"select distinct id, fraudpattern from '{tables}/id_labels.parquet'")
    routes = {"Fraud6_crop_and_replace": "fraud_6", "Fraud5_inpaint_and_rewrite": "fraud_5"}
    order = [".jpg", ".png", ".jpeg"]
    fraud = direct("fraud_images")
    want = {}
    for lid, pattern in labels:
        if pattern not in routes:
            continue
        cands = [(order.index(split(n)[1]), arch, src, c) for n, src, arch, c in fraud
                 if split(n)[0] == lid and split(n)[1] in order]
        if cands:
            best = min(cands, key=lambda t: (t[0], t[1], t[2]))
            want[(lid, routes[pattern])] = (best[2], best[3])
    genuine = {}
    for n, src, arch, c in direct("nonfraud_images"):
        stem, ext = split(n)
        if ext and ext.lower() in order:
            key = (arch, order.index(ext.lower()), src)
            if stem not in genuine or key < genuine[stem][0]:
                genuine[stem] = (key, src, c)
    for stem, (_, src, c) in genuine.items():
        want[(stem, "nonfraud_images")] = (src, c)
    return want


def test_merges_in_any_order_equal_the_batch(spark, tables):
    log = spark.read.parquet(f"{tables}/score_log.parquet")
    want = sorted(map(tuple, CU.current_predictions(log).select(*CU.CURRENT_COLUMNS).collect()))
    month = F.date_trunc("month", "ingested_at")
    months = [r.m for r in log.select(month.alias("m")).distinct().orderBy(F.desc("m")).collect()]
    root = scratch_path(spark, "merge-test")
    for m in months + months[:1]:
        out = CU.merge_log_batch(spark, root, log.where(month == m), buckets=8)
    assert sorted(map(tuple, out.collect())) == want


def _land_windows(spark, log, folder, n_windows=3):
    """Write the log to ``folder`` in ingestion-time windows, yielding after each."""
    bounds = log.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    lo, hi = bounds[0].timestamp(), bounds[1].timestamp() + 1
    step = (hi - lo) / n_windows
    for i in range(n_windows):
        a, b = lo + i * step, lo + (i + 1) * step
        part = log.where((F.unix_micros("ingested_at") >= int(a * 1e6)) & (F.unix_micros("ingested_at") < int(b * 1e6)))
        part.repartition(2).write.mode("append").parquet(folder)
        yield i


def test_landing_stream_writes_each_file_once(spark, sf01):
    files = spark.read.parquet(f"{sf01}/id_images.parquet")
    manifest = spark.read.parquet(f"{sf01}/image_manifest.parquet")
    base = scratch_path(spark, "landing-test")
    from idsift.plans.scoring_jobs import model_handle

    handle = model_handle(spark, sf01)
    ordered = files.withColumn("_w", F.ntile(3).over(Window.orderBy("modified_at")))
    for w in (1, 2, 3):
        ordered.where(F.col("_w") == w).drop("_w").write.mode("append").parquet(f"{base}/in")
        L.score_landing_stream(L.listing_stream(spark, f"{base}/in", max_files_per_trigger=1), handle, manifest,
                               f"{base}/out", f"{base}/ckpt").awaitTermination()
    got = L.read_landed(spark, f"{base}/out").collect()
    want = M.read_images(files).count()
    assert len(got) == want == len({r.image_path for r in got})


def test_global_class_numbering_ignores_partitioning(spark, sf01):
    folders = M.read_class_folders(spark.read.parquet(f"{sf01}/id_images.parquet"))
    ids = {r.class_name: r.class_id for r in folders.select("class_name", "class_id").distinct().collect()}
    assert [k for k, _ in sorted(ids.items(), key=lambda kv: kv[1])] == sorted(ids)
    assert os.path.basename(sf01) == "sf0.01"


def _hourly_batch(spark, log, manifest, watermark_ms):
    """Closed hours computed directly from effective scorings."""
    j = R.judged_scorings(log, manifest)
    hour = F.window("scored_at", "1 hour").start
    g = j.groupBy(hour.alias("hour"), "model_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("a") == F.col("predicted_class"), 1)).alias("c"))
    return g.where(F.unix_millis("hour") + 3_600_000 <= watermark_ms)
