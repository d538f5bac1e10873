"""Document quality from the text and from its site, by hierarchical empirical Bayes.

A logistic classifier turns text statistics into evidence for each document.
Sites then adjust it: the mean quality of a host is shrunk towards the mean of
the corpus, and that of a path towards its host's. How strongly depends on how
much sites really differ, so a site with few documents hardly moves its prior.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.frames import saved

BLANK_RUN = r"[\x20\x09-\x0D]+"


def text_statistics(text: Column) -> Column:
    """Eight numbers that tell prose from fragments, symbols, shouting and repetition."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.char_length(text), F.lit(1))
    words = F.split(text, BLANK_RUN, -1)
    n_words = F.size(words)

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / chars

    return F.array(
        F.log1p(n_words),
        F.size(F.array_distinct(words)) / n_words,
        chars / n_words / 10,
        F.sqrt(share(r"[#*$%&|<>{}=_~^\\]")),
        F.sqrt(share(r"\p{Lu}")),
        F.sqrt(share(r"[!?]")),
        F.sqrt(share(r"\p{N}")),
        F.sqrt(share(r"\n")),
    ).cast("array<double>")


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(p / (1 - p))


@dataclass
class QualityModel:
    """A fitted classifier with the adjustments of all sites seen."""

    weights: list[float]
    intercept: float
    sites: DataFrame

    def evidence(self, statistics: Column) -> Column:
        """Log odds of good quality by the text alone."""
        terms = [F.get(statistics, i) * w for i, w in enumerate(self.weights)]
        return sum(terms, F.lit(self.intercept))

    def scored(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with ``host``, ``path`` and ``statistics``) with ``evidence``, ``site_shift`` and ``quality``, 0 to 1.

        Sites that the model has not seen shift nothing.
        """
        rows = rows.withColumn("evidence", self.evidence(F.col("statistics"))).drop("statistics")
        same = rows["host"].eqNullSafe(self.sites["site_host"]) & rows["path"].eqNullSafe(self.sites["site_path"])
        rows = rows.join(self.sites, same, "left").drop("site_host", "site_path")
        rows = rows.withColumn("site_shift", F.coalesce("site_shift", F.lit(0.0)))
        return rows.withColumn("quality", 1 / (1 + F.exp(-(F.col("evidence") + F.col("site_shift")))))


def _prior_strength(groups: DataFrame, mean: str) -> Column:
    """Documents that a prior counts for, from how far groups of one level differ beyond chance (method of moments)."""
    spread = F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col(mean)) ** 2)
    noise = F.sum(F.col(mean) * (1 - F.col(mean)))
    room = F.sum(F.col("n") * F.col(mean) * (1 - F.col(mean)))
    share = F.greatest((spread - noise) / F.greatest(room - noise, F.lit(1e-9)), F.lit(1e-4))
    return F.greatest(1 / share - 1, F.lit(1.0))


def fit(rows: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the classifier on all labelled rows, then the sites on all rows.

    ``rows`` has ``doc_id``, ``host``, ``path`` and ``statistics``; ``labels``
    has ``doc_id`` and ``quality`` (1 good, 0 poor; others are ignored). Without
    labels of both kinds every document gets even odds.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("id"), F.col("quality").cast("double").alias("label"))
    known = saved(rows.join(known, rows["doc_id"] == known["id"]).select("label", array_to_vector("statistics").alias("features")))
    n_features, weights, intercept = 8, [0.0] * 8, 0.0
    if known.select("label").distinct().count() == 2:
        fitted = LogisticRegression(regParam=1e-4, maxIter=60).fit(known)
        weights, intercept = [float(w) for w in fitted.coefficients], float(fitted.intercept)
    assert len(weights) == n_features
    model = QualityModel(weights, intercept, rows.sparkSession.createDataFrame([], "site_host string, site_path string, site_shift double"))

    odds = 1 / (1 + F.exp(-model.evidence(F.col("statistics"))))
    paths = saved(rows.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum(odds).alias("good")))
    total = paths.agg(F.sum("n"), F.sum("good")).first()
    prior = F.lit(total[1] / total[0] if total[0] else 0.5)
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn("prior", prior)
    strength = hosts.agg(_prior_strength(hosts, "prior")).first()[0] or 1.0
    hosts = hosts.select(F.col("host").alias("h"), ((F.col("good") + strength * prior) / (F.col("n") + strength)).alias("host_rate"))
    paths = paths.join(hosts, paths["host"].eqNullSafe(hosts["h"]))
    strength = paths.agg(_prior_strength(paths, "host_rate")).first()[0] or 1.0
    rate = (F.col("good") + strength * F.col("host_rate")) / (F.col("n") + strength)
    model.sites = saved(paths.select(F.col("host").alias("site_host"), F.col("path").alias("site_path"), (_log_odds(rate) - _log_odds(prior)).alias("site_shift")))
    return model
