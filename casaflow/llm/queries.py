"""Queries that run each operator on a full table in a data directory. Large outputs are reduced to counts and hashes."""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from casaflow.llm.corpus import read_table, split_words
from casaflow.llm.decontamination import find_contamination
from casaflow.llm.line_templates import drop_template_lines
from casaflow.llm.main_text import extract_main_text, label_by_markup, train_extractor
from casaflow.llm.near_duplicates import Similarity, group_near_duplicates
from casaflow.llm.packing import pack_documents
from casaflow.llm.quality import judge_documents
from casaflow.llm.repeated_bytes import remove_repeated_bytes
from casaflow.llm.repeated_words import remove_repeated_words
from casaflow.llm.token_counts import count_tokens
from casaflow.llm.token_files import read_token_files, write_token_files
from casaflow.llm.token_ids import resolve_tokenizer_path
from casaflow.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 512
FILE_END_ID = 2
SEQUENCE_END_ID = 1


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text after training on common layouts and a sample of pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_extractor(label_by_markup(pages)))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% similarity on three-word shingles, and keep the first in each group."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"),
        Similarity(shingle_words=3, percent=85),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed `TOKEN_LIMIT`."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {TOKEN_LIMIT} AS over_limit"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through compressed token files and return token counts and checksums."""
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
        FILE_END_ID,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents that are short, repetitive or from hosts with high failure rates."""
    results = judge_documents(read_table(spark, data_dir, "documents"))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), SEQUENCE_END_ID
    ).drop("ids")


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and hash each document's remaining bytes."""
    cleaned = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    summary_exprs = ("bigint(size(spans)) AS n_spans", "sha2(kept, 256) AS kept_sha256")
    return cleaned.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)


def template_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the lines whose template recurs across documents."""
    cleaned = drop_template_lines(read_table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id",
        "text",
        "bigint(size(dropped_lines)) AS n_dropped_lines",
        "dropped_lines",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with at most 20% of its words edited."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 35-word passages and hash each document's remaining words."""
    cleaned = remove_repeated_words(read_table(spark, data_dir, "documents"))
    digest = f"sha2(array_join({split_words('text')}, ' '), 256) AS kept_sha256"
    return cleaned.selectExpr("doc_id", "n_words", "n_removed", digest)


QUERIES = (
    page_main_texts,
    quality_verdicts,
    template_line_removal,
    near_duplicate_groups,
    repeated_byte_removal,
    repeated_passage_removal,
    benchmark_contamination,
    document_token_counts,
    stored_token_ids,
    packed_pieces,
)


def load_reference_sql(query: Callable[[SparkSession, str], DataFrame]) -> str:
    """Load a query's brute-force DuckDB reference statement from `sql/`. Not every query has one."""
    return (files(__package__) / "sql" / f"{query.__name__}.sql").read_text(
        encoding="utf-8"
    )
