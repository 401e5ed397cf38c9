"""The operators of this package applied to stored tables.

Each query takes ``(spark, folder)`` and works on whole tables of ``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.ball_tree import top_matches
from quire.llm.decontamination import contaminated
from quire.llm.lexical import ranked_search
from quire.llm.near_text import near_duplicates
from quire.llm.near_vectors import near_duplicate_vectors
from quire.llm.packing import pack_documents
from quire.llm.quality import score_quality, train_quality
from quire.llm.repeated_text import remove_repeats
from quire.llm.toxicity import Link, score_toxicity, train_toxicity
from quire.llm.url_filter import filter_urls, html_aliases
from quire.sources.tables import read_table

#: Sites and sections to allow or block; the longest rule that fits a URL decides.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` at a shingle similarity of 0.75."""
    return near_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` less later copies of passages of 50 words or more."""
    return remove_repeats(read_table(spark, folder, "documents", ["doc_id", "text"]))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents", ["doc_id", "text"]))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of ``documents`` that copy items of ``benchmark``."""
    return contaminated(read_table(spark, folder, "documents", ["doc_id", "text"]), read_table(spark, folder, "benchmark"))


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> list[Link]:
    """Toxicity in English, in other languages and in any, learned from
    ``labels(doc_id, toxic)`` of ``docs(doc_id, text, lang)``."""
    toxic, english = F.coalesce(F.col("toxic"), F.lit(0)), F.coalesce(F.col("lang") == "en", F.lit(False))
    # the language of a text is a category of its label here; scores don't see it
    kinds = {"toxic_english": F.when(english, toxic), "toxic_other": F.when(~english, toxic), "toxic": toxic}
    return train_toxicity(docs.select("doc_id", "text", "lang"), labels.select("doc_id", "toxic"), kinds)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, the probability of each kind of toxicity, and the verdict for ``documents``."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    chain = toxicity_chain(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs.drop("lang"), chain).drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of ``documents``; every fifth label by hash is held out of training."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "n_chars"])
    labels = read_table(spark, folder, "labels", ["doc_id", "quality"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    scores = score_quality(docs, train_quality(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow and block decisions on the URLs of ``pages``, shared by aliases that their HTML names."""
    pages = read_table(spark, folder, "pages", ["page_id", "url", "html"])
    return filter_urls(pages, URL_RULES, html_aliases(pages))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of ``embeddings`` of equal label at a cosine of 0.98 or more."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings", ["vec_id", "embedding", "label"]))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 ``documents`` that share most with each item of ``benchmark``, by weighted terms."""
    return ranked_search(read_table(spark, folder, "documents", ["doc_id", "text"]), read_table(spark, folder, "benchmark"))


#: What :func:`ranked_documents` returns, over views of both tables.
RANKED_DOCUMENTS_SQL = r"""
WITH docs AS (
  SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents WHERE text IS NOT NULL
),
items AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark WHERE item_id IS NOT NULL
),
stats AS (SELECT count(*) AS n, sum(len(terms))::BIGINT AS l FROM docs WHERE len(terms) > 0),
counts AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest(terms) AS term FROM docs) GROUP BY ALL),
weights AS (
  SELECT term, floor(1000 * ln((2 * n + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
  FROM counts, stats WHERE term IN (SELECT term FROM items) GROUP BY term, n
),
norms AS (SELECT doc_id, 50 + (50 * len(terms) * n) // l AS m FROM docs, stats WHERE len(terms) > 0),
scores AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * m)))::BIGINT AS score
  FROM items JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id) GROUP BY item_id, doc_id
),
ranked AS (SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score FROM scores WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 50
"""


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 ``embeddings`` with the highest inner products for every 50th of them."""
    return top_matches(read_table(spark, folder, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 50 == 0)


_WHOLE_VECTORS = """
  SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
"""

#: What :func:`nearest_embeddings` returns.
NEAREST_EMBEDDINGS_SQL = f"""
WITH vectors AS ({_WHOLE_VECTORS}),
scores AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
  FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
),
ranked AS (SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score FROM scores)
SELECT * FROM ranked WHERE rank <= 5
"""
