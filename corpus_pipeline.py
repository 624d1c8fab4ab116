"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the corpus tables.
Its output is written to shared storage and read back, so losing an executor recomputes at most part of one stage.
Every stage except the last preserves its input columns. Empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.frames import stored
from meteolake.llm.jaccard_join import drop_near_duplicates
from meteolake.llm.line_rules import clean_lines
from meteolake.llm.mixing import mix_documents
from meteolake.llm.packing import pack_documents
from meteolake.llm.quality_classifier import fit_quality_model, score_quality
from meteolake.llm.queries import STANDARD_MIX, held_out, read_corpus


def apply_line_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules, including null and empty ones."""
    return _unwrap_with_text(
        clean_lines(_wrap_documents(docs)).filter("kept"), "clean_text"
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are classified as low quality or contain no words.

    The classifier is trained on the original labelled corpus because the line rules leave few negative examples.
    """
    model = fit_quality_model(
        read_corpus(spark, sf_dir),
        read_corpus(spark, sf_dir, "labels").filter(~held_out()),
    )
    return (
        score_quality(_wrap_documents(docs), model)
        .filter("predicted = 1")
        .select("document.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per group. Rows with no id or no words are kept."""
    return drop_near_duplicates(docs, threshold=0.75, width=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, repeat and truncate documents so each source, including null, meets its standard mix word budget."""
    return _unwrap_with_text(
        mix_documents(_wrap_documents(docs, "doc_id", "source"), **STANDARD_MIX), "text"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including repeated ones, and pack them into 1024-token sequences."""
    return pack_documents(docs, window=1024, end_id=0)


STAGES = [
    ("quality_rules", apply_line_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequences."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's inputs and nest the full row in a struct so its output columns cannot overwrite it."""
    return docs.select("text", *columns, F.struct("*").alias("document"))


def _unwrap_with_text(wrapped: DataFrame, text_column: str) -> DataFrame:
    document = F.col("document").withField("text", F.col(text_column))
    if "n_chars" in wrapped.schema["document"].dataType.names:
        document = document.withField("n_chars", F.length(text_column).cast("long"))
    return wrapped.select(document.alias("document")).select("document.*")
