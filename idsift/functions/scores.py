"""Column expressions over model outputs: validity, softmax, arg-max, labels, rounding.

All of these are built-in Spark expressions (higher-order array functions), so
they stay in the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Serving labels of output 0, 1, 2.
SERVING_LABELS = {0: "crop_and_replace", 1: "font_issue", 2: "Valid Id"}
# Manifest spelling of the true classes 0, 1, 2.
MANIFEST_CLASSES = {0: "crop_and_replace", 1: "font_issue", 2: "valid_id"}
UNKNOWN_LABEL = "Unknown"
NUM_CLASSES = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def all_finite(logits: Column | str) -> Column:
    """True when the vector is non-null, non-empty and every value is finite."""
    z = _col(logits)
    return z.isNotNull() & (F.size(z) > 0) & F.forall(z, _finite)


def valid_logits(logits: Column | str, k: int = NUM_CLASSES) -> Column:
    """A scoring succeeds when its logits hold exactly k finite values."""
    z = _col(logits)
    return F.coalesce(z.isNotNull() & (F.size(z) == k) & F.forall(z, _finite), F.lit(False))


def as_double(logits: Column | str) -> Column:
    return F.transform(_col(logits), lambda x: x.cast("double"))


def softmax(logits: Column | str) -> Column:
    """exp(z - max z) / sum exp(z - max z) in double precision; safe for +-1000."""
    z = as_double(logits)
    m = F.array_max(z)
    e = F.transform(z, lambda x: F.exp(x - m))
    total = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(e, lambda x: x / total)


def logsumexp(logits: Column | str) -> Column:
    z = as_double(logits)
    m = F.array_max(z)
    return m + F.log(F.aggregate(z, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))


def argmax(values: Column | str) -> Column:
    """Zero-based index of the first largest value (the first wins a tie)."""
    v = _col(values)
    return (F.array_position(v, F.array_max(v)) - 1).cast("int")


def top_probability(logits: Column | str) -> Column:
    """Largest softmax probability: 1 / sum exp(z - max z)."""
    z = as_double(logits)
    m = F.array_max(z)
    return F.lit(1.0) / F.aggregate(z, F.lit(0.0), lambda acc, x: acc + F.exp(x - m))


def cross_entropy(logits: Column | str, label: Column | str) -> Column:
    """logsumexp(z) - z[label], overflow-free in double precision."""
    z = as_double(logits)
    return logsumexp(logits) - F.get(z, _col(label))


def class_label(class_id: Column | str, labels: Mapping[int, str] | Column = SERVING_LABELS,
                default: str = UNKNOWN_LABEL) -> Column:
    """Label for a class id, or ``default`` when the id has none.

    ``labels`` is a literal mapping or an array column of names indexed from 0.
    """
    cid = _col(class_id)
    if isinstance(labels, Column):
        return F.coalesce(F.get(labels, cid), F.lit(default))
    lookup = F.create_map(*[x for k, v in sorted(labels.items()) for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, cid), F.lit(default))


def probability_columns(probs: Column | str, k: int = NUM_CLASSES, dtype: str = "float") -> list[Column]:
    """Spread a probability vector into class_<i>_prob columns (null when absent)."""
    p = _col(probs)
    return [F.get(p, i).cast(dtype).alias(f"class_{i}_prob") for i in range(k)]


def round_half_up(x: Column | str, places: int) -> Column:
    """Half away from zero, applied to the double value."""
    return F.round(_col(x).cast("double"), places)


def round_half_even(x: Column | str, places: int) -> Column:
    return F.bround(_col(x).cast("double"), places)


def resolve_path(path: Column | str, root: str) -> Column:
    """root + '/' + path, unless path is absolute; null stays null."""
    p = _col(path)
    return F.when(p.startswith("/"), p).otherwise(F.concat(F.lit(root.rstrip("/") + "/"), p))


def file_uri(path: Column | str) -> Column:
    """'file:' + path, as a binary-file listing names local files."""
    return F.concat(F.lit("file:"), _col(path))

