"""URL filtering by site rules and, where none fits, by character language models.

The rules label the URLs they fit as allowed or blocked.  From these, two Markov
models over characters are trained, one for each label.  Each model smooths the
counts of a character after the two before it with those after one and after none,
so rare contexts lean on shorter ones.  A URL's score is the mean log-likelihood
difference per character; URLs below a calibrated score are blocked.

Characters fall into ``ALPHABET`` and one class for all others, and a run of digits
counts as one digit.  The models therefore have a fixed number of cells, whatever
the number of URLs, and scoring needs no join with the data.

A null URL or one without ``://`` has an empty host and path and fits no rule.
Null and empty URLs score zero and are allowed.  Repeated rows count each time.
Where a label has no URLs at all, everything without a rule is allowed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idsift.llm.shared import ascii_lower, bound, stored

ALPHABET = "abcdefghijklmnopqrstuvwxyz0/.-_?=&%:#"
# Symbol 0 is any other character; the last one stands before the first character.
SYMBOLS = len(ALPHABET) + 2
# Weight of the next shorter context, in observations.
SMOOTHING = 5.0
# Scores are calibrated in steps of this size.
STEP = 0.01


class Rule(NamedTuple):
    """Allows or blocks the URLs of ``site``, a host with its subdomains and the start of a path."""

    site: str
    verdict: str


RULES = (
    Rule("org/", "allow"),
    Rule("example.org/es/", "block"),
    Rule("example.org/en/1", "block"),
    Rule("com/fr/", "allow"),
    Rule("com/de/", "block"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``site`` and ``verdict``, or null."""
    fitting = []
    for rule in sorted(rules, key=lambda r: -len(r.site)):
        domain, slash, start = rule.site.partition("/")
        on_site = (host == domain) | host.endswith("." + domain)
        value = F.struct(F.lit(rule.site).alias("site"), F.lit(rule.verdict).alias("verdict"))
        fitting.append(F.when(on_site & path.startswith(slash + start), value))
    return F.coalesce(*fitting)


def cells(url: Column) -> Column:
    """For each character of a URL, the number of the model cell of it and the two before it."""
    text = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), "[0-9]+", "0")
    symbols = F.transform(F.array_remove(F.split(text, ""), ""), lambda c: F.instr(F.lit(ALPHABET), c))
    start = F.lit(SYMBOLS - 1)

    def number(s: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(2), F.size(s) - 1),
            lambda i: (F.get(s, i - 2) * SYMBOLS + F.get(s, i - 1)) * SYMBOLS + F.get(s, i),
        )

    return F.when(F.length(text) > 0, bound(F.concat(F.array(start, start), symbols), number))


def _log_likelihoods(grid: DataFrame, counts: str, name: str) -> DataFrame:
    """Add the smoothed log-probability of each cell's last character, from one column of counts."""

    def total(*context: str) -> Column:
        return F.sum(counts).over(Window.partitionBy(F.lit(0), *context))

    shares = (total("c") + 1) / (total() + SYMBOLS)
    after_one = (total("b", "c") + SMOOTHING * shares) / (total("b") + SMOOTHING)
    after_two = (F.col(counts) + SMOOTHING * after_one) / (total("a", "b") + SMOOTHING)
    return grid.withColumn(name, F.ln(after_two))


def train(labelled: DataFrame) -> DataFrame:
    """One row with the log-likelihood differences of all cells, from (cells, allowed, half).

    ``other_half_0`` and ``other_half_1`` come from the URLs outside that half only,
    ``weights`` from all.  The tables here have one row per cell at most."""
    one = labelled.select("allowed", "half", F.explode("cells").alias("cell"))
    groups = {(v, h): F.count(F.when((F.col("allowed") == v) & (F.col("half") == h), 1)) for v in (True, False) for h in (0, 1)}
    counts = one.groupBy("cell").agg(*[n.alias(f"n_{v}_{h}".lower()) for (v, h), n in groups.items()])
    cell = F.col("cell")
    grid = labelled.sparkSession.range(SYMBOLS**3).withColumnRenamed("id", "cell").join(counts, "cell", "left").fillna(0)
    grid = grid.select("*", F.floor(cell / SYMBOLS**2).alias("a"), F.floor(cell / SYMBOLS).cast("int").alias("ab"),
                       (cell % SYMBOLS).alias("c")).withColumn("b", F.col("ab") % SYMBOLS)
    grid = grid.withColumn("n_true", F.expr("n_true_0 + n_true_1")).withColumn("n_false", F.expr("n_false_0 + n_false_1"))
    for suffix in ("", "_0", "_1"):
        for label in ("true", "false"):
            grid = _log_likelihoods(grid, f"n_{label}{suffix}", f"p_{label}{suffix}")
    difference = F.struct(
        "cell",
        F.expr("p_true_1 - p_false_1").alias("other_half_0"),
        F.expr("p_true_0 - p_false_0").alias("other_half_1"),
        F.expr("p_true - p_false").alias("weights"),
    )
    model = grid.agg(F.array_sort(F.collect_list(difference)).alias("m"))
    return model.select("m.other_half_0", "m.other_half_1", "m.weights")


def score(url_cells: Column, weights: Column) -> Column:
    """Mean log-likelihood difference per character; zero without characters."""
    total = bound(weights, lambda w: F.aggregate(url_cells, F.lit(0.0), lambda sum_, cell: sum_ + F.get(w, cell)))
    return F.coalesce(F.try_divide(total, F.size(url_cells)), F.lit(0.0))


def calibrate(scored: DataFrame) -> float | None:
    """The score that best parts allowed from blocked URLs, given (allowed, score).

    It is the step below which the share of blocked URLs most exceeds that of allowed
    ones.  The scores are counted in steps, so few rows are compared."""
    steps = scored.groupBy(F.floor(F.col("score") / STEP).alias("step")).agg(
        F.count(F.when(F.col("allowed"), 1)).alias("allowed"), F.count(F.when(~F.col("allowed"), 1)).alias("blocked"))
    every = Window.partitionBy(F.lit(0))
    upto = every.orderBy("step")
    gain = (F.try_divide(F.sum("blocked").over(upto), F.sum("blocked").over(every))
            - F.try_divide(F.sum("allowed").over(upto), F.sum("allowed").over(every)))
    best = steps.select("step", gain.alias("gain")).where("gain is not null").orderBy(F.desc("gain"), "step").first()
    return (best.step + 1) * STEP if best else None


def judge(urls: DataFrame, url_column: str = "url", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per URL: ``row`` (its columns), ``host``, ``path``, ``rule``, ``score`` and ``verdict``.

    The threshold is calibrated on URLs that are scored by the half of the hosts they
    do not belong to; the verdicts use a model of all hosts."""
    url = F.col(f"`{url_column}`")
    host, path = host_and_path(url)
    row = F.struct(*[F.col(f"`{c}`") for c in urls.columns]).alias("row")
    parsed = urls.select(row, url.alias("url"), host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    labelled = parsed.where("rule is not null").select(
        (F.col("rule.verdict") == "allow").alias("allowed"),
        F.pmod(F.xxhash64("host"), F.lit(2)).cast("int").alias("half"),
        cells(F.col("url")).alias("cells"),
    )
    model = stored(train(labelled), "url-model")
    other = F.when(F.col("half") == 0, model.select("other_half_0").scalar()).otherwise(
        model.select("other_half_1").scalar())
    unseen = labelled.withColumn("weights", other)
    threshold = calibrate(unseen.select("allowed", score(F.col("cells"), F.col("weights")).alias("score")))
    judged = parsed.select("*", cells(F.col("url")).alias("cells"), model.select("weights").scalar().alias("weights"))
    judged = judged.withColumn("score", score(F.col("cells"), F.col("weights")))
    passes = F.lit(True) if threshold is None else (F.col("score") >= threshold) | (F.coalesce("url", F.lit("")) == "")
    by_model = F.when(passes, "allow").otherwise("block")
    return judged.select("row", "host", "path", "rule", "score", F.coalesce("rule.verdict", by_model).alias("verdict"))


def url_verdicts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict for the URL of every page."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet").select("page_id", "url")
    return judge(pages).select("row.page_id", "host", "path", F.col("rule.site").alias("rule"), "verdict", "score")
