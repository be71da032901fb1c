"""Toxicity by a classifier chain: each category's model also sees the probabilities of the categories before it."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import drop_ids, read_documents, stage

#: Documents the models are fitted on, about so many at most: the labelled ones with the smallest hashes of their ids.
TRAINING_ROWS = 10_000
#: Words used as features, for each category those that tell its documents apart best.
WORDS_PER_CATEGORY = 500
#: Chi-squared statistic from which a word's dependence is not chance, among tens of thousands of words.
MIN_GAIN = 20.0
FOLDS = 3
THRESHOLD = 0.5
#: Categories in the order of the chain, each a condition on the labels. What
#: readers call junk comes first, as abusive pages often are.
CATEGORIES = {"junk": "quality = 0", "toxic": "toxic = 1"}


def _words(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")


def choose_words(rows: DataFrame, categories: dict[str, str]) -> list[str]:
    """The words whose presence depends most on a category, by the chi-squared statistic."""
    labels = list(categories)
    total = rows.agg(F.count("*").alias("n"), *(F.sum(n).alias(n) for n in labels)).first()
    seen = rows.select(*labels, F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).where("word != ''")
    counts = stage(seen.groupBy("word").agg(F.count("*").alias("df"), *(F.sum(n).alias(n) for n in labels)), "word_counts")
    chosen: set[str] = set()
    for name in labels:
        expected = F.col("df") * F.lit((total[name] or 0) / max(1, total["n"]))
        gain = F.try_divide(F.pow(F.col(name) - expected, 2), expected * (1 - F.col("df") / F.lit(total["n"] + 1.0)))
        best = counts.select("word", gain.alias("gain")).where(F.col("gain") >= MIN_GAIN).orderBy(F.desc("gain"), "word")
        chosen |= {r["word"] for r in best.limit(WORDS_PER_CATEGORY).collect()}
    return sorted(chosen)


def _word_vectors(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``docs`` (doc_id, text, ...) with the presence of the chosen words in place of the text."""
    words = CountVectorizerModel.from_vocabulary(vocabulary or [""], "all_words", "words", binary=True)
    return words.transform(docs.withColumn("all_words", _words(F.col("text")))).drop("text", "all_words")


def training_rows(docs: DataFrame, labels: DataFrame, categories: dict[str, str] = CATEGORIES) -> DataFrame:
    """Texts and 0/1 labels of a bounded sample of labelled documents, each with its fold."""
    known = labels.where(reduce(lambda a, b: a & b, (F.expr(c).isNotNull() for c in categories.values())))
    known = known.select("doc_id", *(F.expr(c).cast("double").alias(n) for n, c in categories.items())).where("doc_id is not null")
    share = min(1.0, TRAINING_ROWS / max(1, known.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    sample = stage(known.where(place < int(share * (1 << 20)) + 1).dropDuplicates(["doc_id"]), "label_sample")
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS))
    return stage(docs.select("doc_id", "text").join(sample, "doc_id").withColumn("fold", fold), "training_texts")


def _fit(rows: DataFrame, name: str, earlier: list[str]) -> PipelineModel:
    features = VectorAssembler(inputCols=["words", *(f"p_{x}" for x in earlier)], outputCol="features")
    model = LogisticRegression(labelCol=name, regParam=0.001, maxIter=25, rawPredictionCol="raw", probabilityCol="p", predictionCol="said")
    return Pipeline(stages=[features, model]).fit(rows)


def _predict(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    # A model that has only seen negative labels gives no second probability.
    out = model.transform(rows).withColumn(f"p_{name}", F.coalesce(F.get(vector_to_array("p"), F.lit(1)), F.lit(0.0)))
    return out.drop("features", "raw", "p", "said")


def fit_chain(rows: DataFrame, vocabulary: list[str], categories: dict[str, str] = CATEGORIES) -> dict[str, PipelineModel]:
    """One linear model per category, in order, on the presence of the words of ``vocabulary``.

    ``rows`` has doc_id, text, fold and a label per category. A later model is
    trained on probabilities that earlier models gave for documents they had not
    seen, as it will meet them in use: each fold is scored by models of the
    other folds, whose words are chosen from the other folds too. The model that
    scores new documents is fitted on all rows.
    """
    models: dict[str, PipelineModel] = {}
    if len(categories) > 1:
        chosen = [choose_words(rows.where(F.col("fold") != k), categories) for k in range(FOLDS)]
        folds = [stage(_word_vectors(rows, words), "fold_rows") for words in chosen]
    rows = stage(_word_vectors(rows, vocabulary), "training_rows")
    for name in categories:
        earlier, last = list(models), name == list(categories)[-1]
        models[name] = _fit(rows, name, earlier)
        if not last:
            scored = [
                _predict(_fit(own.where(F.col("fold") != k), name, earlier), own.where(F.col("fold") == k), name)
                for k, own in enumerate(folds)
            ]
            unseen = stage(reduce(DataFrame.unionByName, scored).select("doc_id", f"p_{name}"), "unseen_scores")
            rows, folds = rows.join(unseen, "doc_id"), [own.join(unseen, "doc_id") for own in folds]
    return models


def score(docs: DataFrame, labels: DataFrame, categories: dict[str, str] = CATEGORIES) -> DataFrame:
    """One row per row of ``docs``: doc_id and p_<category> for each category.

    Words count wherever they stand in the text, once each. Null and empty
    texts are scored as texts without words. Labels that are null or belong to
    no document are left out; without any usable label all probabilities are null.
    A category that all labelled documents have, or none, is certain for every document.
    """
    rows = training_rows(docs, labels, categories)
    if rows.isEmpty():
        return docs.select("doc_id", *(F.lit(None).cast("double").alias(f"p_{n}") for n in categories))
    share = rows.agg(*(F.avg(n).alias(n) for n in categories)).first().asDict()
    open_ = {n: c for n, c in categories.items() if 0 < share[n] < 1}
    vocabulary = choose_words(rows, open_)
    scored = _word_vectors(docs.select("doc_id", "text"), vocabulary)
    for name, model in fit_chain(rows, vocabulary, open_).items():
        scored = _predict(model, scored, name)
    return scored.select("doc_id", *((F.col(f"p_{n}") if n in open_ else F.lit(share[n]).alias(f"p_{n}")) for n in categories))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those whose probability of being toxic is at least ``threshold``."""
    return drop_ids(docs, stage(score(docs, labels).where(F.col("p_toxic") >= threshold).select("doc_id"), "toxic"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each category and the verdict for every document."""
    scored = score(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.withColumn("toxic", F.coalesce(F.col("p_toxic") >= THRESHOLD, F.lit(False)))
