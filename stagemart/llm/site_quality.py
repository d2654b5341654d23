"""Document quality from a text classifier and what is known of the document's site.

A logistic regression on text measures gives each document's evidence. Hosts and the paths below them have
posteriors of their own: the mean evidence of their documents, shrunk toward the level above (path to host,
host to the corpus) the more, the fewer documents they have. How hard to shrink is read from the spread
between hosts. Evidence and path posterior add up on the log-odds scale.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagemart.llm.batches import map_texts
from stagemart.llm.quality_rules import measure
from stagemart.sources.store import shared_work_dir
from stagemart.sources.tables import scan_raw

TRAINING_ROWS = 200_000
KEEP = 0.5
_EDGE = 1e-4


def text_features(docs: DataFrame) -> DataFrame:
    """``doc_id, source, features``: shares of character classes, symbols, repeats and common words, and length."""

    def make():
        def run(batch):
            m = measure(batch.column("text"))
            words, size = np.maximum(m["n_words"], 1), np.maximum(m["characters"].sum(1, keepdims=True), 1)
            common = 1 - m["words"][:, -1] / words
            parts = [m["n_repeat_words"] / words, m["n_dup_lines"] / words, m["n_symbols"] / words, m["word_chars"] / words / 10, common, np.log1p(m["n_words"]) / 10]
            rows = np.hstack([m["characters"] / size, np.stack(parts, 1)])
            return {"doc_id": batch.column("doc_id"), "source": batch.column("source"), "features": list(rows)}

        return run

    return map_texts(docs, "doc_id long, source string, features array<double>", make, "source")


def _odds(p: Column) -> Column:
    p = F.greatest(F.lit(_EDGE), F.least(F.lit(1 - _EDGE), p))
    return F.log(p / (1 - p))


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, text_score, site_score, quality, kept`` for every row of ``docs(doc_id, text, source)``.

    ``labels(doc_id, quality)`` holds 0 or 1; a document labelled both ways or NULL is left out. The classifier
    learns from at most ``training_rows`` labelled documents (those with the least id hashes); everything else
    covers all documents. The host is ``source`` up to its first ``/``, the path is all of it; a NULL source
    is a site of its own. Without two kinds of labels, all documents have the same evidence of a half.
    """
    shared_work_dir(docs.sparkSession)
    features = text_features(docs).withColumn("path", F.coalesce("source", F.lit(""))).withColumn("host", F.split_part("path", F.lit("/"), F.lit(1)))
    features = features.select("doc_id", "host", "path", array_to_vector("features").alias("features")).checkpoint()
    agreed = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("high"))
    training = features.join(agreed.where("label = high").select("doc_id", F.col("label").cast("double").alias("label")), "doc_id")
    training = training.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows).checkpoint()
    if training.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(training)
        scored = model.transform(features).withColumn("text_score", vector_to_array("probability")[1])
    else:
        scored = features.withColumn("text_score", F.lit(0.5))
    scored = scored.select("doc_id", "host", "path", "text_score")

    paths = scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("text_score").alias("good")).checkpoint()
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n_host"), F.sum("good").alias("good_host"))
    prior = hosts.agg(F.sum("good_host") / F.sum("n_host"), F.var_pop(F.col("good_host") / F.col("n_host"))).first()
    mean = min(max(prior[0] if prior[0] is not None else 0.5, _EDGE), 1 - _EDGE)
    weight = min(max(mean * (1 - mean) / max(prior[1] or 0.0, 1e-6) - 1, 1.0), 10_000.0)  # documents the prior counts for
    host = (F.col("good_host") + weight * mean) / (F.col("n_host") + weight)
    sites = paths.join(hosts, "host").select("path", ((F.col("good") + weight * host) / (F.col("n") + weight)).alias("site_score"))
    odds = _odds(F.col("text_score")) + _odds(F.col("site_score")) - _odds(F.lit(mean))
    quality = 1 / (1 + F.exp(-odds))
    return scored.join(sites, "path").select("doc_id", "text_score", "site_score", quality.alias("quality"), (quality >= KEEP).alias("kept"))


def document_site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each of ``documents``, learned from ``labels``."""
    return score_quality(scan_raw(spark, folder, "documents"), scan_raw(spark, folder, "labels"))
