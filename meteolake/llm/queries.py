"""Queries that run each corpus operator on a full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.embedding_dedup import group_embeddings
from meteolake.llm.jaccard_join import group_similar_documents
from meteolake.llm.language import fit_language_model, identify_languages
from meteolake.llm.line_rules import RULES, clean_lines
from meteolake.llm.mixing import plan_mix
from meteolake.llm.packing import pack_documents, explode_pieces
from meteolake.llm.quality_classifier import fit_quality_model, score_quality
from meteolake.llm.token_counts import count_by_field, split_sentences
from meteolake.llm.token_files import read_token_files, write_token_files
from meteolake.llm.toxicity import fit_severity_model, grade_toxicity
from meteolake.sources.scratch import scratch_path

# Assign source weights 3, 1 and 2 round-robin, and sample 1.5x the corpus with at most two epochs per source.
STANDARD_MIX = {"weights": (3, 1, 2), "share": 1.5, "max_epochs": 2}


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out() -> Column:
    """Return a boolean column marking the one third of documents held out as the test split."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")


def line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove navigation, boilerplate and badly punctuated lines, and flag documents that retain enough text."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    removal_columns = ("removed_chars", *(f"{rule}_lines" for rule in RULES))
    cleaned_docs = clean_lines(read_corpus(spark, data_dir))
    return cleaned_docs.select(
        "doc_id", *count_columns, "base_failed", "kept", *removal_columns, "clean_text"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    documents = read_corpus(spark, data_dir)
    model = fit_language_model(documents.filter(~held_out()))
    return identify_languages(documents, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and token id checksum."""
    pieces = explode_pieces(
        pack_documents(read_corpus(spark, data_dir), window=1024, end_id=0)
    )
    return pieces.select(
        "doc_id", "start", "length", _checksum(), "doc_tokens", "sequence_id", "offset"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity and toxicity label, training on the grades in ``labels.toxic``."""
    documents = read_corpus(spark, data_dir)
    model = fit_severity_model(documents, read_corpus(spark, data_dir, "labels"))
    return grade_toxicity(documents, model).select(
        "doc_id", "severity", "grade", "toxic_probability", "toxic"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label into connected components at cosine similarity >= 0.98."""
    return group_embeddings(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.98, label_column="label"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using labels from the training split."""
    documents = read_corpus(spark, data_dir)
    model = fit_quality_model(
        documents, read_corpus(spark, data_dir, "labels").filter(~held_out())
    )
    return score_quality(documents, model).select(
        "doc_id", held_out(), "score", "predicted"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at Jaccard similarity >= 0.75 over five-word shingles."""
    return group_similar_documents(
        read_corpus(spark, data_dir), threshold=0.75, width=5
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, in total and per sentence."""
    counts = count_by_field(read_corpus(spark, data_dir), split_sentences("text"))
    return counts.select(
        "doc_id", "source", "n_tokens", "section_tokens", "n_crossing", "n_outside"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under the standard mix."""
    plan = plan_mix(read_corpus(spark, data_dir), **STANDARD_MIX)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to binary token files, read them back, and return each document's position and checksum."""
    output_dir = scratch_path(spark, "tokens")
    write_token_files(read_corpus(spark, data_dir), output_dir, end_id=2)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", _checksum()
    )


def _checksum() -> Column:
    return F.crc32("token_ids").alias("ids_crc32")
