"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All stages except packing preserve the
input columns, drop rows with a null `doc_id`, treat rows sharing a `doc_id` as one document and treat null text as
empty. They return empty output for empty input and do not truncate long texts.
"""

from pyspark.sql import DataFrame, SparkSession

from casaflow.llm.corpus import read_table
from casaflow.llm.decontamination import drop_contaminated
from casaflow.llm.line_templates import without_template_lines
from casaflow.llm.near_duplicates import drop_near_duplicates
from casaflow.llm.packing import pack_documents
from casaflow.llm.quality import drop_rejected
from casaflow.llm.queries import SEQUENCE_END_ID, WORD_TOKENIZER
from casaflow.llm.token_ids import resolve_tokenizer_path
from casaflow.scratch import materialised


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and all documents from hosts that mostly fail the quality rules."""
    return drop_rejected(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines and drop documents with no other lines.

    Each template is kept in its first document; otherwise an article with many near-duplicates would be lost entirely.
    """
    return without_template_lines(docs, keep_first=True)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack rows into 4,096-token sequences, returning each chunk's IDs and position."""
    return pack_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER), SEQUENCE_END_ID)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each stage's output in the shared directory."""
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = materialised(stage(spark, df, sf_dir), name)
    return df
