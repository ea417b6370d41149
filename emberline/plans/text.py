"""Text-mining and concept-analysis jobs bound to ``posts`` and ``stopwords``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import classify, lsa, search
from emberline.operators.text import TextModel, documents
from emberline.plans.tables import fresh_output, table

# Dates such as "Fri Aug 01 13:05:00 UTC 2025": month, day and year.
_POST_DATE = r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2}) ([0-9]{2}) (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [A-Z]{3,4} ([0-9]{4})\z"


def model(spark: SparkSession, folder: str, order: str = "rarest", size: int = 2000) -> TextModel:
    return TextModel(table(spark, folder, "posts"), table(spark, folder, "stopwords"), size=size, order=order)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).tokens


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).tf.select("doc_id", "term", "tf")


def document_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).df


def vocabulary_rarest(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder, "rarest").vocab


def vocabulary_frequent(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder, "frequent").vocab


def inverse_document_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).idf()


def index_terms(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).terms()


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).weights()


def tfidf_frequent(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder, "frequent").weights()


def document_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).vectors()


def search_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best posts for every query under which posts were collected."""
    posts, stopwords = table(spark, folder, "posts"), table(spark, folder, "stopwords")
    path = fresh_output(spark, "search_posts", folder)
    search.write_index(documents(posts), stopwords, path)
    return search.search_index(spark, path, posts.where("flag <> 'NO_QUERY'").select(posts["flag"].alias("query")), stopwords)


def trending_terms(spark: SparkSession, folder: str) -> DataFrame:
    """What posts of each day talk about more than before."""
    posts = table(spark, folder, "posts").dropDuplicates(["id"])
    written = F.concat_ws(" ", *(F.regexp_extract("date", _POST_DATE, k) for k in (1, 2, 3)))
    dated = posts.select(F.col("id").alias("doc_id"), "text", F.to_date(F.try_to_timestamp(written, F.lit("MMM dd yyyy"))).alias("day"))
    return search.rising_terms(dated.where("day is not null"), table(spark, folder, "stopwords"))


def factorise(spark: SparkSession, m: TextModel, k: int) -> lsa.Factorisation:
    weights = m.weights()
    return lsa.truncated_svd(spark, m.vectors(), m.terms(), weights, m.docs, k=k)


def svd_singular_values(spark: SparkSession, folder: str) -> DataFrame:
    return factorise(spark, model(spark, folder, "rarest"), 100).sigmas


def svd_term_weights(spark: SparkSession, folder: str) -> DataFrame:
    return factorise(spark, model(spark, folder, "frequent"), 4).term_weights


def svd_doc_weights(spark: SparkSession, folder: str) -> DataFrame:
    return factorise(spark, model(spark, folder, "frequent"), 4).doc_weights


def top_terms_per_concept(spark: SparkSession, folder: str) -> DataFrame:
    f = factorise(spark, model(spark, folder, "frequent"), 4)
    return lsa.top_terms_per_concept(f.term_weights, concepts=4, n=10)


def related_terms(spark: SparkSession, folder: str) -> DataFrame:
    """For every frequent term the ten terms used most like it."""
    return lsa.related_terms(spark, factorise(spark, model(spark, folder, "frequent"), 100).term_weights, n=10)


def top_docs_per_concept(spark: SparkSession, folder: str) -> DataFrame:
    f = factorise(spark, model(spark, folder, "frequent"), 4)
    return lsa.top_docs_per_concept(f.doc_weights, concepts=4, n=10)


def concept_report_tables(spark: SparkSession, posts: DataFrame, stopwords: DataFrame, order: str, k: int, n: int | None):
    m = TextModel(posts, stopwords, size=2000, order=order)
    f = factorise(spark, m, k)
    terms = lsa.top_terms_per_concept(f.term_weights, concepts=4, n=n)
    docs = lsa.top_docs_per_concept(f.doc_weights, concepts=4, n=n) if n is not None else lsa.rank_all_docs(
        f.doc_weights, concepts=4
    )
    return f, terms, docs


def concept_report_frequent_from(spark: SparkSession, posts: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Four leading concepts with their ten top terms and posts as ``", "`` lists."""
    _, terms, docs = concept_report_tables(spark, posts, stopwords, "frequent", 4, 10)
    return lsa.concept_lists(terms, docs)


def concept_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rank-100 factorisation over the rarest vocabulary, four concepts, all terms and posts ranked.

    One row per ranked item: ``concept, sigma, kind ('term' or 'doc'), pos,
    item, weight``. Items stay rows rather than one joined string per concept,
    so a concept's ranking of every post is never packed into a single value.
    """
    f, terms, docs = concept_report_tables(
        spark, table(spark, folder, "posts"), table(spark, folder, "stopwords"), "rarest", 100, None
    )
    sig = f.sigmas
    t = terms.select("concept", F.lit("term").alias("kind"), "pos", F.col("term").alias("item"), "weight")
    d = docs.select("concept", F.lit("doc").alias("kind"), "pos", F.col("doc_id").alias("item"), "weight")
    return t.unionByName(d).join(F.broadcast(sig), "concept").select(
        "concept", "sigma", "kind", "pos", "item", "weight"
    )


def sentiment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted polarity (0, 2 or 4) of every post, from a model fit on the labelled posts."""
    return classify.polarity_predictions(table(spark, folder, "posts"), table(spark, folder, "stopwords"))


# DuckDB SQL stating the expected results, over views named posts and stopwords.
_DOCS = "SELECT id AS doc_id, any_value(text) AS text FROM posts GROUP BY id"
_TOKENS = r"""
SELECT doc_id, list_filter(
         coalesce(regexp_split_to_array(lower(text), '[ \t\n\x0B\f\r]+'), []),
         lambda x: regexp_full_match(x, '[a-z]+|[0-9]+') AND NOT list_contains(s.stop, x)
       ) AS tokens
FROM docs, (SELECT coalesce(list(word), []) AS stop FROM stopwords) s
"""
_TF = """
SELECT doc_id, term, CAST(count(*) AS BIGINT) AS tf, any_value(len) AS len
FROM (SELECT doc_id, len(tokens) AS len, unnest(tokens) AS term FROM tokens) GROUP BY doc_id, term
"""
_BASE = f"WITH docs AS ({_DOCS}), tokens AS ({_TOKENS}), tf AS ({_TF}), "
_DF = "df AS (SELECT term, CAST(count(*) AS BIGINT) AS df FROM tf GROUP BY term)"
TOKENIZE_SQL = f"WITH docs AS ({_DOCS}) {_TOKENS}"
TERM_FREQUENCIES_SQL = _BASE + _DF + " SELECT doc_id, term, tf FROM tf"
DOCUMENT_FREQUENCIES_SQL = _BASE + _DF + " SELECT term, df FROM df"
VOCABULARY_RAREST_SQL = _BASE + _DF + ' SELECT term, df FROM df ORDER BY df, term COLLATE "C" LIMIT 2000'
VOCABULARY_FREQUENT_SQL = _BASE + _DF + ' SELECT term, df FROM df ORDER BY df DESC, term COLLATE "C" LIMIT 2000'
_IDF = (
    ', vocab AS (SELECT term, df FROM df ORDER BY df, term COLLATE "C" LIMIT 2000), '
    "n AS (SELECT count(*) AS n FROM docs), "
    "idf AS (SELECT term, df, ln(CAST(n.n // df AS DOUBLE)) AS idf FROM vocab, n)"
)
INVERSE_DOCUMENT_FREQUENCIES_SQL = _BASE + _DF + _IDF + " SELECT term, df, idf FROM idf"
INDEX_TERMS_SQL = (
    _BASE + _DF + _IDF + ' SELECT term, CAST(row_number() OVER (ORDER BY term COLLATE "C") - 1 AS INTEGER) AS term_id FROM vocab'
)
TFIDF_SQL = _BASE + _DF + _IDF + " SELECT doc_id, term, idf * tf / len AS weight FROM tf JOIN idf USING (term)"
TFIDF_FREQUENT_SQL = TFIDF_SQL.replace('ORDER BY df, term COLLATE "C" LIMIT 2000), n AS', 'ORDER BY df DESC, term COLLATE "C" LIMIT 2000), n AS')
# The word of each query is made like those of posts, so queries are tokenised as documents of their own.
_ASKED = "SELECT DISTINCT flag AS doc_id, flag AS text FROM posts WHERE flag <> 'NO_QUERY'"
SEARCH_POSTS_SQL = (
    _BASE + _DF + f""",
     asked AS (SELECT DISTINCT doc_id AS query, unnest(tokens) AS term FROM ({_TOKENS.replace("FROM docs", f"FROM ({_ASKED})")})),
     scores AS (SELECT query, doc_id, sum(ln(CAST((SELECT count(*) FROM docs) // df AS DOUBLE)) * tf / len) AS score
                FROM asked JOIN tf USING (term) JOIN df USING (term) GROUP BY query, doc_id)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY round(score, 6) DESC, CAST(doc_id AS HUGEINT) DESC) AS pos, doc_id, score
FROM scores QUALIFY pos <= 10
"""
)
TRENDING_TERMS_SQL = (
    _BASE + r"""
     parts AS (SELECT id AS doc_id, any_value(regexp_extract(date,
                 '^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2} [0-9]{2}) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [A-Z]{3,4} ([0-9]{4})$',
                 ['month', 'hour', 'year'])) AS d FROM posts GROUP BY id),
     days AS (SELECT doc_id, CAST(try_strptime(d.month || ' ' || d.year, '%b %d %Y') AS DATE) AS day FROM parts WHERE day IS NOT NULL),
     sizes AS (SELECT day, count(*) AS n, sum(count(*)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n0
               FROM days GROUP BY day),
     counts AS (SELECT term, day, count(*) AS posts, coalesce(sum(count(*)) OVER (PARTITION BY term ORDER BY day
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM tf JOIN days USING (doc_id) GROUP BY term, day),
     risen AS (SELECT *, posts / n - before / n0 AS rise FROM counts JOIN sizes USING (day) WHERE n0 IS NOT NULL)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY round(rise, 6) DESC, term COLLATE "C") AS pos, term, posts, rise
FROM risen WHERE round(rise, 6) > 0 QUALIFY pos <= 10
"""
)
