"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other.  The probability of each earlier
category is a feature of the later ones.  While the chain is trained, those
probabilities come from models that have not seen the row (out of fold), so a
later model learns how far the earlier ones can be trusted on new text.
"""

from __future__ import annotations

import re
from functools import reduce

import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table, write_and_read

#: At most about this many labelled rows are used for fitting, chosen by a hash of their id.
LABELLED_ROWS = 12_000
#: Telling features kept for each category.
WORDS = 400
#: Lengths of the word beginnings that serve as features.
STEMS = (4, 5, 6)
FOLDS = 3
THRESHOLD = 0.5
_WORD = re.compile(r"\w+")


def features(text: str, known: frozenset[str] | None = None) -> list[str]:
    """The different words of a text and, marked by a star, how they begin; only ``known`` ones if given.

    Beginnings catch an insult in all its inflected forms.
    """
    words = set(_WORD.findall(text.lower()))
    found = words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))
    return sorted(found if known is None else found & known)


def features_of(text: Column, known: list[str] | None = None) -> Column:
    """``features`` of a column; a null text has none."""
    wanted = None if known is None else frozenset(known)

    @F.pandas_udf("array<string>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t, wanted))

    return found(F.coalesce(text, F.lit("")))


def telling_words(rows: DataFrame, categories: list[str], most: int = WORDS) -> list[str]:
    """The features whose presence differs most between the rows with and without each category."""
    totals = rows.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    found = rows.select(F.explode("words").alias("word"), *categories).groupBy("word").agg(
        F.count("*").alias("df"), *[F.sum(c).alias(c) for c in categories]).where("df >= 5")
    words: set[str] = set()
    for c in categories:
        n, n1 = totals["n"] or 0, totals[c] or 0
        if not 0 < n1 < n:
            continue
        p = F.col("df") / n
        z = (F.col(c) / n1 - (F.col("df") - F.col(c)) / (n - n1)) / F.sqrt(F.greatest(p * (1 - p), F.lit(1e-9)) * (1 / n1 + 1 / (n - n1)))
        words |= {r["word"] for r in found.orderBy(F.abs(z).desc(), "word").limit(most).collect()}
    return sorted(words)


class ToxicityChain:
    """A fitted chain: a vocabulary and one model for each category, in order."""

    def __init__(self, words: list[str], categories: list[str], models: list[LogisticRegressionModel | float]):
        self.words, self.categories, self.models = words, categories, models

    def score(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """``docs`` with ``p_<category>`` for every category; columns of that name are replaced.

        Every text is read whole.  A null or empty text has the probability of a
        text without telling words.
        """
        out = _presence(docs.withColumn("_words", features_of(F.col(text), self.words)), "_words", self.words)
        for i, (category, model) in enumerate(zip(self.categories, self.models)):
            out = _predict(_features(out, self.categories[:i]), model, f"p_{category}")
        return out.drop("_words", "_presence")


def _presence(rows: DataFrame, words: str, vocabulary: list[str]) -> DataFrame:
    model = CountVectorizerModel.from_vocabulary(vocabulary or [" "], inputCol=words, outputCol="_presence")
    return model.setBinary(True).transform(rows.drop("_presence"))


def _features(rows: DataFrame, earlier: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=["_presence", *[f"p_{c}" for c in earlier]], outputCol="_features").transform(rows)


def _fit(rows: DataFrame, category: str) -> LogisticRegressionModel | float:
    """A model, or the one probability there is when the rows hold a single class (0 without rows)."""
    seen = rows.agg(F.avg(category), F.min(category), F.max(category)).first()
    if seen[1] == seen[2]:
        return float(seen[0] or 0.0)
    return LogisticRegression(featuresCol="_features", labelCol=category, regParam=0.0002, maxIter=40,
                              standardization=False).fit(rows)


def _predict(rows: DataFrame, model: LogisticRegressionModel | float, name: str) -> DataFrame:
    if isinstance(model, float):
        return rows.withColumn(name, F.lit(model)).drop("_features")
    scored = model.setProbabilityCol("_probability").setRawPredictionCol("").setPredictionCol("").transform(rows)
    return scored.withColumn(name, vector_to_array("_probability")[1]).drop("_probability", "_features")


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], *, key: str = "doc_id", text: str = "text",
              labelled_rows: int = LABELLED_ROWS, folds: int = FOLDS) -> ToxicityChain:
    """Fit the chain on labelled documents; ``labels`` has ``key`` and a 0/1 column for each category.

    Rows with a null key or label are left out.  Without labelled rows, or when
    a category has one class only, its probability is constant.
    """
    spark = docs.sparkSession
    known = labels.select(key, *categories).dropna()
    share = labelled_rows / max(1, known.count())
    chosen = known.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)
    # The chosen labels are few by construction, so texts without one never leave the scan.
    rows = docs.select(key, text).join(F.broadcast(chosen), key)
    rows = rows.select(features_of(F.col(text)).alias("words"), *[F.col(c).cast("double").alias(c) for c in categories],
                       F.pmod(F.xxhash64(F.lit(1), key), F.lit(folds)).cast("int").alias("fold"))
    rows = write_and_read(spark, rows, "toxicity-labelled")
    words = telling_words(rows, categories)
    rows = _presence(rows, "words", words).drop("words").coalesce(spark.sparkContext.defaultParallelism).cache()
    models: list[LogisticRegressionModel | float] = []
    chained = rows
    for i, category in enumerate(categories):
        ready = _features(chained, categories[:i])
        models.append(_fit(ready, category))
        if i + 1 < len(categories):
            held_out = [_predict(ready.where(F.col("fold") == f), _fit(ready.where(F.col("fold") != f), category), f"p_{category}")
                        for f in range(folds)]
            chained = reduce(DataFrame.unionByName, held_out).cache()
            chained.count()
    rows.unpersist()
    chained.unpersist()
    return ToxicityChain(words, categories, models)


def label_columns(labels: DataFrame) -> DataFrame:
    """Low quality, then toxic: junk reads unlike prose, and the second model should know it."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("junk"), F.col("toxic"))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of each category for every document, and whether it is rejected as toxic."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    chain = fit_chain(docs, label_columns(read_table(spark, tables_dir, "labels")), ["junk", "toxic"])
    return chain.score(docs).select("doc_id", "p_junk", "p_toxic", (F.col("p_toxic") >= THRESHOLD).alias("toxic"))
