"""Labels for unlabelled texts and web pages, learned from labelled documents.

The classifier is a logistic regression over the words and symbols of a text,
weighted by how rare they are and scaled to length 1, so that long and short
texts compare.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents (at most) that the classifier learns from, chosen by hash, and hash buckets of words.
SAMPLE_LABELS, BUCKETS = 20_000, 1 << 16
#: Documents that must hold a word before it counts: rarer ones say nothing about other texts.
LEAST_DOCUMENTS = 10
#: Partitions of the sample.
PARTITIONS = 8


def words_and_symbols(text: Column) -> Column:
    """The words of a text in lower case; every symbol is a word of its own."""
    apart = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"([^\p{L}\p{N}\s])", " $1 ")
    return F.filter(F.split(apart, r"\s+"), lambda word: word != "")


def page_text(html: Column) -> Column:
    """What a page says: its markup without scripts, styles, menus, comments and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style|nav)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^>]*>", " ")


def learn_labels(docs: DataFrame, labels: DataFrame, is_bad: Column) -> PipelineModel | None:
    """A classifier of texts from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id`` and what ``is_bad`` reads).

    Labels that are null or name no document are ignored; a document with
    several labels counts with each.  Without any label there is no classifier.
    """
    known = labels.select(F.col("doc_id").alias("labelled"), is_bad.cast("double").alias("label")).dropna()
    sample = known.orderBy(F.xxhash64("labelled"), "labelled", "label").limit(SAMPLE_LABELS)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled"))
    hashing = HashingTF(numFeatures=BUCKETS, inputCol="words", outputCol="counts")
    counted = hashing.transform(texts.select("label", words_and_symbols(F.col("text")).alias("words"))).select("label", "counts")
    # The sample is bounded, however many tasks read the documents; every step of the regression runs once per partition.
    counted = counted.repartition(PARTITIONS).checkpoint()
    if counted.isEmpty():
        return None
    rarity = IDF(minDocFreq=LEAST_DOCUMENTS, inputCol="counts", outputCol="weighted").fit(counted)
    scale = Normalizer(inputCol="weighted", outputCol="features")
    regression = LogisticRegression(maxIter=60, regParam=1e-5, standardization=False).fit(scale.transform(rarity.transform(counted)))
    return PipelineModel([hashing, rarity, scale, regression])


def label_texts(texts: DataFrame, text: Column, classifier: PipelineModel | None) -> DataFrame:
    """The rows of ``texts`` as a struct ``row``, and ``bad``: the classifier's label, null for texts without words."""
    rows = texts.select(F.struct(*texts.columns).alias("row"), words_and_symbols(text).alias("words"))
    if classifier is None:
        return rows.select("row", F.lit(None).cast("boolean").alias("bad"))
    return classifier.transform(rows).select("row", F.when(F.size("words") > 0, F.col("prediction") == 1).alias("bad"))
