"""Learning from recipe text with Spark ML: time imputation, difficulty rating, themes and word
vectors.

Features come from the words of name, description, ingredients and yield (hashed term
frequencies weighted by inverse document frequency) and, for time imputation, the site host.
Models are Spark ML estimators, trained distributed over the partitions of the labelled rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, HashingTF, IDF, Normalizer, OneHotEncoder, StringIndexer, VectorAssembler, Word2Vec
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mise.functions import difficulty_of, has_time, host_of, total_minutes, word_tokens

TEXT_COLUMNS = ["name", "description", "ingredients", "recipeYield"]
RECIPES_IN_TASK = 20_000
VOCABULARY = 4000
LEVEL_INDEX = {"easy": 0.0, "medium": 1.0, "hard": 2.0}


def text_words(df: DataFrame) -> DataFrame:
    """Rows with ``words``: the tokens of the recipe's text columns, and ``host``."""
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in TEXT_COLUMNS])
    return df.withColumn("words", word_tokens(text, stop_words=[])).withColumn("host", host_of(F.col("url")))


def held_out(df: DataFrame, share: float = 0.2, seed: int = 42) -> DataFrame:
    """Rows with ``holdout`` true for a seeded random ``share`` of urls (all rows of a url together)."""
    u = (F.xxhash64(F.col("url"), F.lit(seed)) % 1_000_000).cast("double")
    return df.withColumn("holdout", F.abs(u) / 1_000_000 < share)


def _text_stages(num_features: int):
    return [
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
    ]


def labelled_times(rows: DataFrame) -> DataFrame:
    """Rows with at least one time, labelled with their total minutes (NULL counted as 0)."""
    c = F.col
    return text_words(rows.where(has_time(c("cookTime"), c("prepTime")))).withColumn(
        "total", total_minutes(c("cookTime"), c("prepTime")).cast("double")
    )


def unknown_time_urls(rows: DataFrame) -> DataFrame:
    """One representative row per url all of whose rows have both times NULL."""
    c = F.col
    per_url = rows.groupBy("url").agg(
        F.bool_or(has_time(c("cookTime"), c("prepTime"))).alias("timed"),
        F.min(F.struct(*[c(x) for x in TEXT_COLUMNS])).alias("t"),
    )
    return text_words(per_url.where(~c("timed")).select("url", *[c(f"t.{x}").alias(x) for x in TEXT_COLUMNS]))


def _word_presence():
    """Which of the most common words a recipe has. The vocabulary is bounded by ``VOCABULARY``."""
    return CountVectorizer(inputCol="words", outputCol="tf", vocabSize=VOCABULARY, minDF=5.0, binary=True)


def fit_time_model(labelled: DataFrame) -> PipelineModel:
    """Ridge regression of the logarithm of total minutes on word presence and host.

    Times spread over orders of magnitude and the parts of a dish multiply rather than add, so the
    logarithm follows the words, and its centre is a median, which suits an absolute error.
    """
    stages = [
        _word_presence(),
        StringIndexer(inputCol="host", outputCol="host_ix", handleInvalid="keep"),
        OneHotEncoder(inputCol="host_ix", outputCol="host_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=["tf", "host_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_total", regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(labelled.withColumn("log_total", F.log1p("total")))


def predict_minutes(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predicted total minutes (>= 0) per row."""
    return model.transform(rows).withColumn("predicted_minutes", F.greatest(F.expm1("prediction"), F.lit(0.0)))


def impute_total_time(rows: DataFrame) -> DataFrame:
    """Predicted total minutes for every url whose rows all lack both times."""
    model = fit_time_model(labelled_times(rows))
    return predict_minutes(model, unknown_time_urls(rows)).select("url", F.col("predicted_minutes").cast("double"))


def time_model_quality(rows: DataFrame, share: float = 0.2, seed: int = 42) -> tuple[float, float]:
    """(model MAE, training-median MAE) on a held-out ``share`` of labelled urls."""
    data = held_out(labelled_times(rows), share, seed)
    train, test = data.where(~F.col("holdout")), data.where(F.col("holdout"))
    model = fit_time_model(train)
    median = train.agg(F.percentile("total", 0.5)).first()[0]
    scored = predict_minutes(model, test)
    m = scored.agg(
        F.avg(F.abs(F.col("predicted_minutes") - F.col("total"))).alias("model"),
        F.avg(F.abs(F.lit(median) - F.col("total"))).alias("median"),
    ).first()
    return float(m["model"]), float(m["median"])


def labelled_levels(rows: DataFrame) -> DataFrame:
    """Rows with a time, labelled with their difficulty level index."""
    c = F.col
    level = difficulty_of(total_minutes(c("cookTime"), c("prepTime")))
    mapping = F.create_map(*[x for k, v in LEVEL_INDEX.items() for x in (F.lit(k), F.lit(v))])
    return text_words(rows.where(has_time(c("cookTime"), c("prepTime")))).withColumn("label", mapping[level])


def fit_level_model(labelled: DataFrame) -> PipelineModel:
    """Multinomial logistic regression of the level on word presence."""
    stages = [_word_presence(), LogisticRegression(featuresCol="tf", labelCol="label", regParam=0.01)]
    return Pipeline(stages=stages).fit(labelled)


def _level_name(prediction):
    names = {v: k for k, v in LEVEL_INDEX.items()}
    expr = None
    for v, k in names.items():
        expr = F.when(prediction == v, F.lit(k)) if expr is None else expr.when(prediction == v, F.lit(k))
    return expr


def difficulty_classifier(rows: DataFrame) -> DataFrame:
    """Predicted difficulty for every url whose rows all lack both times."""
    model = fit_level_model(labelled_levels(rows))
    return model.transform(unknown_time_urls(rows)).select("url", _level_name(F.col("prediction")).alias("difficulty"))


def level_model_quality(rows: DataFrame, share: float = 0.2, seed: int = 42) -> tuple[float, float]:
    """(held-out accuracy, share of the most common level among held-out rows)."""
    data = held_out(labelled_levels(rows), share, seed)
    train, test = data.where(~F.col("holdout")), data.where(F.col("holdout"))
    model = fit_level_model(train)
    scored = model.transform(test)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    counts = test.groupBy("label").count().agg(F.max("count"), F.sum("count")).first()
    return float(acc), float(counts[0]) / float(counts[1])


def recipe_clusters(raw: DataFrame, k: int = 8, seed: int = 11, num_features: int = 1 << 16) -> DataFrame:
    """Cluster pages by idf-weighted ingredient words into ``k`` themes. One row per page with
    its cluster and the cluster's three most common words as its theme.

    A page's words are its distinct ingredient words over all its rows (collected per page, so
    bounded by the vocabulary, not by how many rows repeat the page).
    """
    docs = (
        raw.where(F.col("url").isNotNull() & F.col("ingredients").isNotNull())
        .select("url", F.explode(word_tokens(F.col("ingredients"))).alias("w"))
        .distinct()
        .groupBy("url")
        .agg(F.collect_list("w").alias("words"))
    )
    stages = _text_stages(num_features) + [
        Normalizer(inputCol="tfidf", outputCol="features"),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=30),
    ]
    assigned = Pipeline(stages=stages).fit(docs).transform(docs).select("url", "cluster", "words")
    counts = assigned.select("cluster", F.explode("words").alias("w")).groupBy("cluster", "w").count()
    rank = F.row_number().over(Window.partitionBy("cluster").orderBy(F.col("count").desc(), F.col("w")))
    themes = counts.withColumn("r", rank).where(F.col("r") <= 3).groupBy("cluster").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("r", "w"))), lambda s: s["w"]), " ").alias("theme")
    )
    return assigned.join(themes, "cluster", "left").select("url", F.col("cluster").cast("int"), "theme")


def ingredient_embeddings(raw: DataFrame, size: int = 32, min_count: int = 5, window: int = 5, seed: int = 3) -> DataFrame:
    """Word vectors of ingredient words learned from their co-occurrence in recipes (word2vec),
    one row per word that occurs at least ``min_count`` times.

    Every ``RECIPES_IN_TASK`` recipes are trained in a task of their own and the tasks' vectors are
    combined after each pass; more tasks take more passes to agree.
    """
    docs = raw.where(F.col("ingredients").isNotNull()).select(word_tokens(F.col("ingredients")).alias("words"))
    tasks = max(1, docs.count() // RECIPES_IN_TASK)
    model = Word2Vec(
        vectorSize=size, minCount=min_count, windowSize=window, seed=seed, inputCol="words", outputCol="v",
        numPartitions=tasks, maxIter=3 + tasks.bit_length(),
    ).fit(docs)
    from pyspark.ml.functions import vector_to_array

    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))
