"""Review text feature queries: text statistics, sentiment, keywords, TF-IDF, cosine similarity and SVD."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions.keywords import GENRE_KEYWORDS, keyword_flags
from reelsift.functions.text import null_to_empty, text_features
from reelsift.operators.features import filter_to_known_movies
from reelsift.operators.keywords import find_keyword_matches
from reelsift.operators.sentiment import with_sentiment
from reelsift.operators.similarity import PairedCorpus, film_cosines
from reelsift.operators.svd import LatentSpace
from reelsift.operators.tfidf import Vocabulary, frequent_terms, with_vocabulary_places
from reelsift.plans.engineer import COSINES
from reelsift.queries.inputs import read_repartitioned
from reelsift.session import scratch_path
from reelsift.sources.json_files import parse_records
from reelsift.sources.schemas import REVIEW_FIELDS
from reelsift.sources.tables import read_table


def review_text_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length, word count, average word length and sentence count of each review."""
    text = F.col("review_text")
    text_stats = {"review_length": F.length(null_to_empty(text)), **text_features(text)}
    return (
        read_repartitioned(spark, data_dir, "reviews")
        .withColumns(text_stats)
        .select("review_id", *text_stats)
    )


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a lexicon-based sentiment score between -1 and 1 for each review."""
    scored = with_sentiment(
        read_repartitioned(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "sentiment_lexicon"),
    )
    return scored.select("review_id", "n_hits", "compound_sentiment_score")


def spoiler_keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which spoiler keywords appear in each review's text."""
    flags = keyword_flags(F.col("review_text"))
    return (
        read_repartitioned(spark, data_dir, "reviews")
        .withColumns(flags)
        .select("review_id", *flags)
    )


def genre_keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the genre keywords in each review, distinguishing whole-word from substring-only matches."""
    return find_keyword_matches(
        read_repartitioned(spark, data_dir, "reviews"), GENRE_KEYWORDS
    )


def top_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 most frequent terms in the reviews."""
    vocabulary = frequent_terms(read_repartitioned(spark, data_dir, "reviews"))
    return with_vocabulary_places(vocabulary).withColumnRenamed(
        "n_documents", "n_reviews"
    )


def review_tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's L2-normalized TF-IDF weights over the 5,000 most frequent terms."""
    reviews = read_repartitioned(spark, data_dir, "reviews")
    return Vocabulary.fit(reviews).weights(reviews, "review_id")


def tfidf_for_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for a batch of new reviews using a saved vocabulary fitted on the reviews table."""
    vocabulary_dir = scratch_path(spark, "vocabulary")
    Vocabulary.fit(read_repartitioned(spark, data_dir, "reviews")).save(
        spark, vocabulary_dir
    )
    new_reviews = parse_records(
        read_repartitioned(spark, data_dir, "review_lines"), REVIEW_FIELDS
    )
    return (
        Vocabulary.load(spark, vocabulary_dir)
        .weights(new_reviews, "line_no")
        .drop("tf")
    )


def review_plot_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's inverse document frequency in the combined corpus of reviews and plot summaries."""
    reviews, movies = (
        read_repartitioned(spark, data_dir, table) for table in ("reviews", "movies")
    )
    return PairedCorpus.of(
        filter_to_known_movies(reviews, movies), "review_text", movies, "plot_summary"
    ).idf()


def _compute_cosine_similarities(
    spark: SparkSession, data_dir: str, output_col: str
) -> DataFrame:
    reviews, movies = (
        read_repartitioned(spark, data_dir, table) for table in ("reviews", "movies")
    )
    review_text_col, movie_text_col = COSINES[output_col]
    return film_cosines(
        filter_to_known_movies(reviews, movies),
        review_text_col,
        movies,
        movie_text_col,
        output_col,
    )


def cosine_review_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity between each review's text and its movie's plot summary."""
    return _compute_cosine_similarities(spark, data_dir, "cosine_sim_review_plot")


def cosine_summary_synopsis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity between each review's summary and its movie's synopsis."""
    return _compute_cosine_similarities(spark, data_dir, "cosine_sim_summary_synopsis")


def review_text_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each review's TF-IDF vector to 100 components with truncated SVD."""
    _, projected = LatentSpace.fit_transform(
        read_repartitioned(spark, data_dir, "reviews").select(
            "review_id", "review_text"
        )
    )
    return projected
