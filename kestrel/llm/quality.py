"""Document quality from a text classifier and from the sites that documents come from.

The classifier weighs a few measures of the text. Its evidence is then summed per section of a site,
per site and over everything, and each level is shrunk towards the one above: a section with few
documents says little beyond its site, a small site little beyond the average. A document's final
score joins its own evidence with that of its section.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.shingles import shingle_sets, text_bytes
from kestrel.session import job_folder, shared_folder
from kestrel.sources.tables import read_table

_SIGNS = np.isin(np.arange(256), list(b"#$%&*+/<=>@[\\]^_`{|}~!"))
_CAPITALS = np.isin(np.arange(256), list(range(65, 91)))
_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
N_MEASURES = 6
_SLICE_BYTES = 1 << 20  # texts are measured in groups of about this size; a longer text is one group


def text_measures(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of signs and capitals and their roots, distinct words, word length.

    An empty text has the measures of an ideal one but for its words, which count as none.
    """
    _, offsets = text_bytes(texts)
    parts, at = [np.empty((0, N_MEASURES))], 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _SLICE_BYTES, side="right")) - 1)
        parts.append(_slice_measures(texts.slice(at, to - at)))
        at = to
    return np.concatenate(parts)


def _slice_measures(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    sizes = np.diff(offsets)

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[offsets])

    blank = _BLANK[data]
    first = np.ones(len(data) + 1, bool)     # a text's first byte starts a word even after a letter
    first[1:-1] = blank[:-1]
    first[offsets] = True
    starts = first[:-1] & ~blank
    words = np.maximum(per_text(starts), 1)
    accented = np.zeros(len(data), bool)      # À to Þ are 0xC3 0x80 to 0xC3 0x9E
    accented[:-1] = (data[:-1] == 0xC3) & (data[1:] < 0x9F)
    size = np.maximum(sizes, 1)
    signs, capitals = per_text(_SIGNS[data]) / size, per_text(_CAPITALS[data] | accented) / size
    distinct = np.fromiter((len(s) for s in shingle_sets(texts, 1)), np.float64, len(texts))
    return np.stack([signs, np.sqrt(signs), capitals, np.sqrt(capitals), distinct / words,
                     np.minimum(per_text(~blank) / words, 40) / 10], axis=1)


def fit_logistic(measures: np.ndarray, labels: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Weights, the constant last, of a logistic regression fitted by Newton steps."""
    x = np.hstack([measures, np.ones((len(measures), 1))])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _measure_udf():
    @F.arrow_udf("array<double>")
    def measures(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_measures(texts)), pa.list_(pa.float64()))
    return measures


def train_classifier(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     label_col: str = "quality", sample_rows: int = 20_000) -> np.ndarray:
    """Classifier weights from at most ``sample_rows`` labelled documents, chosen by a hash of the id.

    Only that bounded sample reaches the driver. Without labels all weights are 0: no text is judged.
    """
    sample = (labels.where(F.col(label_col).isin(0, 1)).select(id_col, label_col)
              .orderBy(F.xxhash64(id_col), id_col).limit(sample_rows))
    rows = (docs.select(id_col, text_col).join(F.broadcast(sample), id_col)
            .select(_measure_udf()(F.col(text_col)).alias("measures"), label_col).collect())
    if not rows:
        return np.zeros(N_MEASURES + 1)
    return fit_logistic(np.array([r[0] for r in rows]), np.array([float(r[1]) for r in rows]))


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_posteriors(evidence: DataFrame, levels: list[str], value: str = "p", strength: float = 20.0) -> DataFrame:
    """One row per combination of ``levels``: ``rate``, its share of good documents after shrinking.

    The highest level (``levels[:1]``) is shrunk towards the overall mean and every further one
    towards the level above, as if ``strength`` more documents had been seen at that rate.
    """
    shared_folder(evidence.sparkSession)
    sums = evidence.groupBy(*levels).agg(F.sum(value).alias("good"), F.count(F.lit(1)).alias("seen")).checkpoint()
    overall = sums.agg((F.coalesce(F.sum("good"), F.lit(0.0)) + 0.5).alias("good"),
                       (F.coalesce(F.sum("seen"), F.lit(0)) + 1).alias("seen")).first()
    above = None
    for depth in range(1, len(levels) + 1):
        keys = levels[:depth]
        level = sums.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("seen").alias("seen"))
        if above is None:
            level = level.withColumn("prior", F.lit(overall["good"] / overall["seen"]))
        else:
            same = reduce(lambda a, b: a & b, [level[k].eqNullSafe(above[k]) for k in keys[:-1]])
            level = level.join(above, same).select(*[level[k] for k in keys], "good", "seen",
                                                   F.col("rate").alias("prior"))
        above = level.select(*keys, ((F.col("good") + strength * F.col("prior")) / (F.col("seen") + strength))
                             .alias("rate"))
    return above.withColumn("overall", F.lit(overall["good"] / overall["seen"]))


def score_quality(docs: DataFrame, labels: DataFrame, levels: list[str], id_col: str = "doc_id",
                  text_col: str = "text", sample_rows: int = 20_000, strength: float = 20.0,
                  site_weight: float = 0.5) -> DataFrame:
    """``docs`` with ``text_score``, ``site_rate`` and ``quality_score``, each from 0 (bad) to 1 (good).

    ``levels`` names the columns from site to section, such as ["host", "path"]; nulls in them are a
    site of their own. ``site_weight`` scales what a section's rate adds to a document's own evidence.
    Null and empty texts are scored like any other. Columns with one of the new names are replaced.
    """
    weights = train_classifier(docs, labels, id_col, text_col, sample_rows=sample_rows)

    @F.arrow_udf("double")
    def good(texts: pa.Array) -> pa.Array:
        score = np.clip(text_measures(texts) @ weights[:-1] + weights[-1], -12, 12)
        return pa.array(1 / (1 + np.exp(-score)))

    # a filter on the final score would otherwise have every text scored once more
    good = good.asNondeterministic()
    docs = docs.drop("text_score", "site_rate", "quality_score")
    scored = docs.withColumn("text_score", good(F.col(text_col)))
    evidence = scored.select(*[F.col(f"`{k}`").alias(f"level {i}") for i, k in enumerate(levels)],
                             F.col("text_score").alias("p"))
    folder = job_folder(docs.sparkSession, "site-posteriors", fresh=True)
    site_posteriors(evidence, [f"level {i}" for i in range(len(levels))], strength=strength).write.parquet(folder)
    sites = docs.sparkSession.read.parquet(folder)
    same = reduce(lambda a, b: a & b, [F.col(f"`{k}`").eqNullSafe(sites[f"level {i}"]) for i, k in enumerate(levels)])
    own, site, mean = _log_odds(F.col("text_score")), _log_odds(F.col("rate")), _log_odds(F.col("overall"))
    return scored.join(sites, same, "left").select(
        *[F.col(f"`{c}`") for c in docs.columns], "text_score", F.col("rate").alias("site_rate"),
        (1 / (1 + F.exp(-(own + site_weight * (site - mean))))).alias("quality_score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, with sources as sites and their languages as sections."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    scored = score_quality(docs, read_table(spark, data_dir, "labels"), ["source", "lang"]).drop("text")
    return scored.withColumn("keep", F.col("quality_score") >= 0.5)
