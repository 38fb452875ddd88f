"""Manifest and file-listing jobs: path resolution, existence checks, orphan
files, class folders, extension matching and label routing.

A file listing has the columns of a binary-file scan (path, modified_at,
length, content).  Joins against it project path and length only, so the
image bytes are never read for these jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idsift.functions import scores as S
from idsift.plans.indexing import global_index
from idsift.sources import tables as T

SERVING_ROOT = T.SERVING_ROOT
SERVING_URI = "file:" + SERVING_ROOT
TRAINING_URI = "file:" + T.TRAINING_ROOT
IMAGE_EXTENSIONS = ("png", "jpg", "jpeg")
# Extensions a class-folder image reader accepts (any letter case).
CLASS_FOLDER_EXTENSIONS = ("jpg", "jpeg", "png", "ppm", "bmp", "pgm", "tif", "tiff", "webp")

MANIFEST_COLUMNS = ["image_path", "actual_class", "actual_class_id"]


def has_extension(path: F.Column | str, extensions: Sequence[str]) -> F.Column:
    """True when the file name ends in one of the extensions, any letter case."""
    p = F.col(path) if isinstance(path, str) else path
    return F.lower(p).rlike(r"\.(" + "|".join(extensions) + r")$")


def manifest_file_key(manifest: DataFrame, root: str = SERVING_ROOT) -> F.Column:
    return S.file_uri(S.resolve_path(F.col("image_path"), root))


# ---------------------------------------------------------------- path resolution

RESOLVE_PATH_SQL = """
SELECT image_path,
       CASE WHEN starts_with(image_path, '/') THEN image_path ELSE '/data/idcheck/all_images/' || image_path END
           AS resolved_path
FROM image_manifest
"""


def resolve_paths(manifest: DataFrame, root: str = "/data/idcheck/all_images") -> DataFrame:
    return manifest.select("image_path", S.resolve_path("image_path", root).alias("resolved_path"))


def resolve_path_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_paths(T.image_manifest(spark, tables_dir))


FILTER_CLASSES_SQL = "SELECT * FROM image_manifest WHERE actual_class_id IN (0, 1)"


def filter_classes(manifest: DataFrame, ids: Sequence[int] = (0, 1)) -> DataFrame:
    """Keep rows whose true class id is in ``ids``; runs before any scoring so
    the filter reaches the scan."""
    return manifest.where(F.col("actual_class_id").isin(list(ids)))


def filter_classes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_classes(T.image_manifest(spark, tables_dir))


CLASS_INDEX_SQL = """
SELECT class_name, (row_number() OVER (ORDER BY class_name) - 1)::INTEGER AS class_id
FROM (SELECT DISTINCT actual_class AS class_name FROM image_manifest WHERE actual_class IS NOT NULL)
"""


def class_index(df: DataFrame, class_col: str = "actual_class") -> DataFrame:
    """Number distinct non-null class names from 0 in code-point order."""
    names = df.where(F.col(class_col).isNotNull()).select(F.col(class_col).alias("class_name")).distinct()
    return global_index(names, ["class_name"], "class_id").select(
        "class_name", F.col("class_id").cast("int")
    )


def class_index_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_index(T.image_manifest(spark, tables_dir))


# ---------------------------------------------------------------- existence joins

EXISTING_IMAGES_SQL = """
SELECT m.image_path, m.actual_class, m.actual_class_id, f.length
FROM image_manifest m JOIN id_images f
  ON f.path = 'file:' || CASE WHEN starts_with(m.image_path, '/') THEN m.image_path
                              ELSE '/data/idcheck/all_images/' || m.image_path END
"""

MISSING_IMAGES_SQL = """
SELECT m.image_path, m.actual_class, m.actual_class_id
FROM image_manifest m ANTI JOIN id_images f
  ON f.path = 'file:' || CASE WHEN starts_with(m.image_path, '/') THEN m.image_path
                              ELSE '/data/idcheck/all_images/' || m.image_path END
"""


def _keyed(manifest: DataFrame, root: str) -> DataFrame:
    return manifest.withColumn("_file", manifest_file_key(manifest, root))


def existing_images(manifest: DataFrame, files: DataFrame, root: str = SERVING_ROOT) -> DataFrame:
    """Manifest rows whose file exists, repeats kept, with the file's length."""
    listing = files.select(F.col("path").alias("_file"), "length")
    return _keyed(manifest, root).join(listing, "_file", "inner").select(*MANIFEST_COLUMNS, "length")


def missing_images(manifest: DataFrame, files: DataFrame, root: str = SERVING_ROOT) -> DataFrame:
    """Manifest rows with no file (null paths included)."""
    listing = files.select(F.col("path").alias("_file"))
    return _keyed(manifest, root).join(listing, "_file", "left_anti").select(*MANIFEST_COLUMNS)


def existing_images_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return existing_images(T.image_manifest(spark, tables_dir), T.id_images(spark, tables_dir))


def missing_images_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_images(T.image_manifest(spark, tables_dir), T.id_images(spark, tables_dir))


ORPHAN_FILES_SQL = """
SELECT substr(f.path, length('file:/data/idcheck/all_images/') + 1) AS image_path, f.length, f.modified_at
FROM id_images f
WHERE starts_with(f.path, 'file:/data/idcheck/all_images/')
  AND regexp_matches(lower(f.path), '\\.(png|jpg|jpeg)$')
  AND f.path NOT IN (
      SELECT 'file:' || CASE WHEN starts_with(image_path, '/') THEN image_path
                             ELSE '/data/idcheck/all_images/' || image_path END
      FROM image_manifest WHERE image_path IS NOT NULL)
"""


def serving_files(files: DataFrame, root_uri: str = SERVING_URI) -> DataFrame:
    """Image files (png/jpg/jpeg, any case) at any depth under the serving root."""
    return files.where(F.col("path").startswith(root_uri) & has_extension("path", IMAGE_EXTENSIONS))


def orphan_files(manifest: DataFrame, files: DataFrame, root: str = SERVING_ROOT) -> DataFrame:
    """Image files in the serving folder that no manifest row resolves to."""
    refs = _keyed(manifest, root).select(F.col("_file").alias("path")).where(F.col("path").isNotNull())
    candidates = serving_files(files.select("path", "length", "modified_at"), "file:" + root)
    return candidates.join(refs, "path", "left_anti").select(
        F.expr(f"substring(path, {len('file:' + root) + 1})").alias("image_path"), "length", "modified_at"
    )


def orphan_files_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_files(T.image_manifest(spark, tables_dir), T.id_images(spark, tables_dir))


READ_IMAGES_SQL = """
SELECT substr(path, length('file:/data/idcheck/all_images/') + 1) AS image_path, length, modified_at, content
FROM id_images
WHERE starts_with(path, 'file:/data/idcheck/all_images/') AND regexp_matches(lower(path), '\\.(png|jpg|jpeg)$')
"""


def read_images(files: DataFrame, root_uri: str = SERVING_URI) -> DataFrame:
    """Encoded image files under a root, at any depth, as (relative path, bytes)."""
    return serving_files(files, root_uri).select(
        F.expr(f"substring(path, {len(root_uri) + 1})").alias("image_path"), "length", "modified_at", "content"
    )


def read_images_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_images(T.id_images(spark, tables_dir))


# ---------------------------------------------------------------- class folders

READ_CLASS_FOLDERS_SQL = """
WITH f AS (
    SELECT path AS image_path, split_part(substr(path, length('file:/data/idcheck/idimage/') + 1), '/', 1) AS class_name,
           length
    FROM id_images
    WHERE starts_with(path, 'file:/data/idcheck/idimage/')
      AND strpos(substr(path, length('file:/data/idcheck/idimage/') + 1), '/') > 0
      AND NOT starts_with(substr(path, length('file:/data/idcheck/idimage/') + 1), '.')
      AND regexp_matches(lower(path), '\\.(jpg|jpeg|png|ppm|bmp|pgm|tif|tiff|webp)$')),
c AS (SELECT class_name, (row_number() OVER (ORDER BY class_name) - 1)::INTEGER AS class_id
      FROM (SELECT DISTINCT class_name FROM f))
SELECT image_path, class_name, class_id, length FROM f JOIN c USING (class_name)
"""


def read_class_folders(files: DataFrame, root_uri: str = TRAINING_URI) -> DataFrame:
    """Label each image by its first-level folder under the root.

    Loose files in the root and dot-folders are skipped; underscore folders
    count as classes.  Classes are numbered in code-point order of the folder
    names that hold at least one image."""
    rel = F.expr(f"substring(path, {len(root_uri) + 1})")
    f = files.select("path", "length").where(
        F.col("path").startswith(root_uri) & has_extension("path", CLASS_FOLDER_EXTENSIONS)
    ).select(
        F.col("path").alias("image_path"), rel.alias("_rel"), "length"
    ).where((F.instr(F.col("_rel"), "/") > 0) & ~F.col("_rel").startswith("."))
    f = f.select("image_path", F.split_part("_rel", F.lit("/"), F.lit(1)).alias("class_name"), "length")
    ids = class_index(f, "class_name")
    return f.join(ids, "class_name").select("image_path", "class_name", "class_id", "length")


def read_class_folders_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_class_folders(T.id_images(spark, tables_dir))


# ---------------------------------------------------------------- manifest validation

VALIDATE_MANIFEST_SQL = """
WITH g AS (
    SELECT image_path, actual_class, actual_class_id, count(*) AS n_rows
    FROM image_manifest GROUP BY ALL),
conflicts AS (
    SELECT image_path FROM image_manifest
    WHERE image_path IS NOT NULL AND actual_class_id IN (0, 1, 2)
    GROUP BY image_path HAVING count(DISTINCT actual_class_id) >= 2),
files AS (SELECT path FROM id_images),
p AS (
    SELECT g.*, 'null_path' AS problem FROM g WHERE image_path IS NULL
    UNION ALL
    SELECT g.*, 'bad_class_id' FROM g WHERE actual_class_id IS NULL OR actual_class_id NOT IN (0, 1, 2)
    UNION ALL
    SELECT g.*, 'conflicting_label' FROM g WHERE image_path IN (SELECT image_path FROM conflicts)
    UNION ALL
    SELECT g.*, 'missing_file' FROM g
    WHERE image_path IS NOT NULL AND ('file:' || CASE WHEN starts_with(image_path, '/') THEN image_path
                                     ELSE '/data/idcheck/all_images/' || image_path END) NOT IN (SELECT path FROM files))
SELECT image_path, actual_class, actual_class_id, problem, n_rows FROM p
"""


def manifest_problems(manifest: DataFrame, files: DataFrame, root: str = SERVING_ROOT) -> DataFrame:
    """Every problem of each distinct manifest row, with how many rows carry it.

    Repeated rows are folded first (partial aggregation), so the later steps
    see one row per distinct value; conflicts are found per path over that
    folded set."""
    g = manifest.groupBy(*MANIFEST_COLUMNS).agg(F.count(F.lit(1)).alias("n_rows"))
    valid_id = F.col("actual_class_id").isin(0, 1, 2)
    by_path = Window.partitionBy("image_path")
    g = g.withColumn("_lo", F.min(F.when(valid_id, F.col("actual_class_id"))).over(by_path)).withColumn(
        "_hi", F.max(F.when(valid_id, F.col("actual_class_id"))).over(by_path)
    )
    listing = files.select(F.col("path").alias("_file"), F.lit(True).alias("_exists"))
    g = g.withColumn("_file", manifest_file_key(g, root)).join(listing, "_file", "left")
    path_null = F.col("image_path").isNull()
    problems = F.array_compact(
        F.array(
            F.when(path_null, F.lit("null_path")),
            F.when(~F.coalesce(valid_id, F.lit(False)), F.lit("bad_class_id")),
            F.when(~path_null & (F.col("_lo") != F.col("_hi")), F.lit("conflicting_label")),
            F.when(~path_null & F.col("_exists").isNull(), F.lit("missing_file")),
        )
    )
    return g.select(*MANIFEST_COLUMNS, F.explode(problems).alias("problem"), "n_rows")


def validate_manifest_from_tables(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """List manifest problems and write them to a quarantine table."""
    from idsift.session import scratch_path

    problems = manifest_problems(T.image_manifest(spark, tables_dir), T.id_images(spark, tables_dir))
    out = quarantine_path or scratch_path(spark, "manifest-quarantine")
    write_quarantine(problems, out)
    return spark.read.parquet(out)


def clean_manifest(manifest: DataFrame, problems: DataFrame) -> DataFrame:
    """Manifest rows with no problem, to pass on to scoring (null-safe match)."""
    bad = problems.select(*MANIFEST_COLUMNS).distinct()
    cond = [manifest[c].eqNullSafe(bad[c]) for c in MANIFEST_COLUMNS]
    return manifest.join(bad, cond, "left_anti")


def write_quarantine(problems: DataFrame, path: str) -> None:
    problems.write.parquet(path)


# ---------------------------------------------------------------- training labels

# Label patterns routed to training class folders.
KNOWN_PATTERNS = {"Fraud6_crop_and_replace": "fraud_6", "Fraud5_inpaint_and_rewrite": "fraud_5"}

ROUTE_BY_PATTERN_SQL = """
SELECT DISTINCT id, isfraud, fraudpattern,
       CASE fraudpattern WHEN 'Fraud6_crop_and_replace' THEN 'fraud_6' ELSE 'fraud_5' END AS class_name
FROM id_labels WHERE fraudpattern IN ('Fraud6_crop_and_replace', 'Fraud5_inpaint_and_rewrite')
"""


def route_by_pattern(labels: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Map the known forgery patterns (exact text) to class folders; drop the rest."""
    mapping = mapping or KNOWN_PATTERNS
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    routed = labels.select("id", "isfraud", "fraudpattern", F.try_element_at(lookup, F.col("fraudpattern")).alias("class_name"))
    return routed.where(F.col("class_name").isNotNull()).distinct()


def route_by_pattern_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_by_pattern(T.id_labels(spark, tables_dir))


RESOLVE_EXTENSION_SQL = """
WITH c AS (
    SELECT l.id, f.path, e.ext AS extension, e.pri
    FROM (SELECT DISTINCT id FROM id_labels) l
    JOIN (VALUES ('.jpg', 1), ('.png', 2), ('.jpeg', 3)) e(ext, pri) ON true
    JOIN id_images f ON f.path = 'file:/data/idcheck/idimage/fraud_images/' || l.id || e.ext)
SELECT id, arg_min(path, pri) AS path, arg_min(extension, pri) AS extension FROM c GROUP BY id
"""

# Extensions tried for a labelled id, in order of preference.
EXTENSION_ORDER = (".jpg", ".png", ".jpeg")


def split_name(path: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    """(folder including the last '/', stem before the last dot, extension with the dot)."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    folder = F.expr("substring(path, 1, length(path) - length(regexp_extract(path, '([^/]*)$', 1)))")
    stem = F.when(F.instr(name, ".") > 0, F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)
    ext = F.when(F.instr(name, ".") > 0, F.regexp_extract(name, r"(\.[^.]*)$", 1))
    return folder, stem, ext


def resolve_extension(labels: DataFrame, files: DataFrame, folder_uri: str = TRAINING_URI + "fraud_images/",
                      order: Sequence[str] = EXTENSION_ORDER) -> DataFrame:
    """Match each labelled id to its file by trying the extensions in order.

    Files are filtered to the folder and the exact extensions first, so an
    unknown extension can never win; then each id keeps its best candidate."""
    folder, stem, ext = split_name(F.col("path"))
    pri = F.array_position(F.array(*[F.lit(e) for e in order]), ext)
    cands = (
        files.select("path")
        .where(F.col("path").startswith(folder_uri))
        .select("path", folder.alias("_folder"), stem.alias("id"), ext.alias("extension"), pri.alias("_pri"))
        .where((F.col("_folder") == folder_uri) & (F.col("_pri") > 0))
    )
    ids = labels.select("id").distinct()
    best = cands.join(ids, "id").groupBy("id").agg(F.min_by(F.struct("path", "extension"), "_pri").alias("b"))
    return best.select("id", "b.path", "b.extension")


def resolve_extension_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_extension(T.id_labels(spark, tables_dir), T.id_images(spark, tables_dir))
