"""MLlib models over the stored corpus: body-text language identification
and topical clustering.

Both use the same vectorization as the similarity operators (clean tokens,
feature hashing) and run as MLlib pipelines, so training and prediction are
distributed and the fitted models can be saved and reloaded.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import header as H
from quire.functions.text import clean_words, with_similarity_tokens

# Language labels the identifier learns, as written after trimming and
# lower-casing the declared value.
LANGUAGES = ["english", "french", "german", "spanish", "italian", "dutch"]

# A line of the text that starts with the language label.
LANGUAGE_LINE = r"(?:\A|(?<=\n))Language:[^\n]*"


def language_examples(books: DataFrame) -> DataFrame:
    """``file_name, words, label``: clean words of each non-NULL text with
    its ``Language:`` lines removed; ``label`` is the declared language when
    it is one of :data:`LANGUAGES`, else NULL."""
    declared = F.lower(F.trim(H.language("text")))
    text = books.filter(F.col("text").isNotNull())
    return text.select(
        "file_name",
        clean_words(F.regexp_replace("text", LANGUAGE_LINE, "")).alias("words"),
        F.when(declared.isin(LANGUAGES), declared).alias("label"),
    )


def fit_language_model(examples: DataFrame, num_features: int = 1 << 18, smoothing: float = 0.1) -> PipelineModel:
    """Multinomial naive Bayes over hashed word counts, trained on the
    labelled examples."""
    labelled = examples.filter(F.col("label").isNotNull())
    indexer = StringIndexer(inputCol="label", outputCol="label_index").setStringOrderType("alphabetAsc")
    pipeline = Pipeline(
        stages=[
            indexer,
            HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
            NaiveBayes(featuresCol="tf", labelCol="label_index", smoothing=smoothing, modelType="multinomial"),
        ]
    )
    return pipeline.fit(labelled)


def predict_language(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """``file_name, language`` for every example, labelled or not."""
    indexer = model.stages[0]
    tf, nb = model.stages[1], model.stages[2]
    scored = nb.transform(tf.transform(examples.select("file_name", "words")))
    to_name = IndexToString(inputCol="prediction", outputCol="language", labels=indexer.labels)
    return to_name.transform(scored).select("file_name", "language")


def tfidf_vectors(books: DataFrame, num_features: int = 2000) -> DataFrame:
    """``file_name, features``: L2-normalized hashed TF-IDF vectors, IDF fitted
    on ``books``."""
    tokens = with_similarity_tokens(books.select("file_name", "text"), "text", "tokens")
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features).transform(tokens)
    weighted = IDF(inputCol="tf", outputCol="tfidf").fit(tf).transform(tf)
    return Normalizer(inputCol="tfidf", outputCol="features", p=2.0).transform(weighted).select("file_name", "features")


def nonzero(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has a non-zero entry (cosine needs a direction)."""
    return vectors.filter(F.exists(F.unwrap_udt("features").values, lambda x: x != 0))


def cluster_books(vectors: DataFrame, k: int = 6, seed: int = 1, max_iter: int = 30):
    """Spherical k-means (cosine distance) over unit vectors; returns the
    fitted model and ``file_name, cluster``.  Books without any weighted term
    have no direction and get cluster -1; where all are such, as in a corpus of
    one book, there is no model (None)."""
    if nonzero(vectors).isEmpty():
        return None, vectors.select("file_name", F.lit(-1).alias("cluster"))
    km = KMeans(featuresCol="features", k=k, seed=seed, maxIter=max_iter, distanceMeasure="cosine")
    model = km.fit(nonzero(vectors))
    assigned = model.transform(nonzero(vectors)).select("file_name", F.col("prediction").cast("int").alias("cluster"))
    clusters = vectors.select("file_name").join(assigned, "file_name", "left").select(
        "file_name", F.coalesce("cluster", F.lit(-1)).alias("cluster")
    )
    return model, clusters
