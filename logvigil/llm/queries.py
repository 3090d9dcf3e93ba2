"""Queries that run each operator on the tables of a data directory with production settings."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logvigil.llm.corpus import select_id_and_text, read_corpus_table
from logvigil.llm.decontamination import find_contamination
from logvigil.llm.licenses import BASE_PHRASES, LICENSE_NOTICES, find_notices
from logvigil.llm.near_duplicates import near_duplicate_classes
from logvigil.llm.packing import cut_pieces, pack_pieces
from logvigil.llm.quality import DEFAULT_THRESHOLD, QualityModel, fit_quality_model
from logvigil.llm.repeats import remove_spans, mark_repeats
from logvigil.llm.search import quantise, top_k
from logvigil.llm.tokens import count_tokens

TOKEN_LIMIT = 512
NEIGHBOURS = 20
QUERY_STRIDE = 20


def load_sql_definition(name: str) -> str:
    """Load from the ``sql`` directory the DuckDB reference SQL that tests check a query against."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def is_held_out() -> Column:
    """Flag the 25% of documents whose labels are held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(spark: SparkSession, source: str) -> QualityModel:
    """Fit the quality classifier on all labelled documents that are not held out."""
    labels = read_corpus_table(spark, source, "labels").filter(~is_held_out())
    return fit_quality_model(read_corpus_table(spark, source, "documents"), labels)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality and classify it as good if the score is at least 0.7."""
    score = train_quality_model(spark, source).score(F.col("text"))
    return (
        select_id_and_text(read_corpus_table(spark, source, "documents"))
        .select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= DEFAULT_THRESHOLD).cast("int"))
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """List each document that contains a benchmark item, once per item."""
    docs, benchmark = (
        read_corpus_table(spark, source, t) for t in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def license_labels(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with its licence notices and the positions of base phrase matches.

    ``score`` is the similarity of the best-matching notice, or 0 if there is none.
    """
    docs = read_corpus_table(spark, source, "documents")
    notices = F.col("notices")
    base_matches = F.filter(notices, lambda notice: notice.template < len(BASE_PHRASES))

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    return find_notices(docs, BASE_PHRASES + LICENSE_NOTICES).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches.start).cast("long").alias("first_word"),
        F.array_max(base_matches.start).cast("long").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(notices).alias("labels"),
        F.coalesce(F.array_max(notices.similarity), F.lit(0.0)).alias("score"),
    )


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count tokens per document and flag documents over the limit."""
    counts = count_tokens(read_corpus_table(spark, source, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate class and flag all but the first in each class."""
    classes = near_duplicate_classes(read_corpus_table(spark, source, "documents"))
    return classes.withColumn(
        "is_duplicate", ~F.col("class_id").eqNullSafe(F.col("doc_id"))
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return the packed position of each document piece, with a checksum instead of token ids."""
    pieces = cut_pieces(docs).withColumn("ids_crc32", F.crc32("token_ids"))
    return pack_pieces(pieces.drop("token_ids"))


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return packing_layout(read_corpus_table(spark, source, "documents"))


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    vectors = quantise(read_corpus_table(spark, source, "embeddings"))
    return top_k(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each document repeats an earlier one, and hash the remaining text."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    n_removed = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return mark_repeats(
        select_id_and_text(read_corpus_table(spark, source, "documents"))
    ).select(
        "row.doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(remove_spans(text, F.col("spans")), 256).alias("kept_sha256"),
    )
