"""Read and write a corpus as compressed token files in ascending `doc_id` order.

Each task attempt writes its files (see `rans`) under unique names, and Spark commits a manifest of the files from
successful attempts. Readers only use the manifest, so executor loss or task retries cannot corrupt or duplicate data.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from casaflow import storage
from casaflow.frames import aggregate, with_columns
from casaflow.llm import rans
from casaflow.llm.arrays import pack_binary
from casaflow.llm.corpus import deduplicate_by_doc_id, slice_batches, texts
from casaflow.llm.token_ids import BATCH_BYTES, encoder
from casaflow.shipping import ship_package

_MANIFEST_SCHEMA = "part bigint, name string, first_doc_id bigint, last_doc_id bigint, n_tokens bigint, n_bytes bigint"

# Document ids, token counts per document, and the concatenated token ids.
EncodedBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe="/:@"))


def _coalesce_batches(
    encoded_batches: Iterable[EncodedBatch], file_tokens: int
) -> Iterator[EncodedBatch]:
    """Concatenate consecutive batches until they reach `file_tokens` tokens. The last result may be smaller."""
    buffer: list[EncodedBatch] = []
    for batch in encoded_batches:
        buffer.append(batch)
        if sum(len(token_ids) for _, _, token_ids in buffer) >= file_tokens:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _write_partition(
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def encode_batch(batch: pa.RecordBatch) -> EncodedBatch:
        token_ids, lengths = encoder(tokenizer_path).encode(batch["text"], end_id)
        return batch["doc_id"].to_numpy().copy(), lengths, token_ids

    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid4().hex
    files = _coalesce_batches(
        map(
            encode_batch,
            slice_batches(batches, "text", min(BATCH_BYTES, 2 * file_tokens)),
        ),
        file_tokens,
    )
    for file_no, (doc_ids, lengths, token_ids) in enumerate(files):
        name = f"tokens-{partition_id:07d}-{file_no:05d}-{attempt_id}.rans"
        content = rans.encode_file(doc_ids, lengths, token_ids)
        with file_system.open_output_stream(f"{path}/{name}") as stream:
            stream.write(content)
        entry = {
            "part": partition_id,
            "name": name,
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
        }
        yield pa.RecordBatch.from_pylist(
            [entry | {"n_tokens": len(token_ids), "n_bytes": len(content)}]
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 2_500_000,
) -> None:
    """Write each document's token ids, followed by `end_id`, to a new folder in files of about `file_tokens` tokens.

    Every executor must be able to read the tokenizer file and access the folder through `pyarrow.fs`. Rows with a null
    id are dropped and the rest are deduplicated by id (see `deduplicate_by_doc_id`). Empty input produces an empty
    manifest. Null or empty text is encoded as just `end_id`. Long texts are never truncated or split across files.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = storage.qualify_path(spark, folder)
    sorted_docs = (
        deduplicate_by_doc_id(texts(docs))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    manifest = sorted_docs.mapInArrow(
        partial(_write_partition, folder, tokenizer_path, end_id, file_tokens),
        _MANIFEST_SCHEMA,
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per token file, with the file's global token offset as `start`."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    # Pre-aggregate so that the single-partition window only processes one row per write task.
    partition_offsets = aggregate(
        manifest, ["part"], n_tokens="sum(n_tokens)"
    ).selectExpr("part", "sum(n_tokens) OVER (ORDER BY part) - n_tokens AS part_start")
    start_expr = "part_start + sum(n_tokens) OVER (PARTITION BY part ORDER BY first_doc_id) - n_tokens"
    return with_columns(
        manifest.join(partition_offsets, "part"), start=start_expr
    ).drop("part_start")


def _read_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with file_system.open_input_stream(f"{path}/{entry['name']}") as stream:
            token_file = rans.TokenFile(stream.read())
        yield pa.record_batch(
            {
                "doc_id": token_file.doc_ids,
                "start": entry["start"] + token_file.offsets[:-1],
                "n_tokens": np.diff(token_file.offsets),
                "ids": pack_binary(token_file.ids(), token_file.offsets),
            }
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `doc_id`, global token offset `start`, `n_tokens` and `ids` (little-endian 32-bit).

    A checksum mismatch in any file fails the job with `rans.CorruptTokenFileError`.
    """
    ship_package(spark)
    folder = storage.qualify_path(spark, folder)
    # Repartition explicitly: the manifest is tiny relative to the files it lists, so Spark must not size tasks by it.
    manifest = read_manifest(spark, folder).select("name", "start")
    manifest = manifest.repartition(2 * spark.sparkContext.defaultParallelism, "name")
    return manifest.mapInArrow(
        partial(_read_files, folder),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )
