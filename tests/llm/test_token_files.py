import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from casaflow.llm import queries, rans
from casaflow.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from casaflow.llm.token_files import read_manifest, read_token_files, write_token_files
from casaflow.llm.token_ids import ID_DTYPE, Encoder, resolve_tokenizer_path
from tests.llm.brute_force import encode_with_reference_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    index_texts,
    make_random_text,
    read_texts,
)


def make_skewed_ids(count: int) -> np.ndarray:
    return (np.random.default_rng(count).zipf(1.3, count) % 70_000).astype(ID_DTYPE)


def encode_single_document(ids: np.ndarray) -> bytes:
    return rans.encode_file(np.array([-7]), np.array([len(ids)]), ids)


def get_expected_token_layout(
    texts: dict[int, str],
) -> dict[int, tuple[int, int, bytes]]:
    ids = {
        doc_id: np.array([*tokens, 2], ID_DTYPE)
        for doc_id, tokens in encode_with_reference_tokenizer(
            WORD_TOKENIZER, texts
        ).items()
    }
    offsets = accumulate(map(len, ids.values()), initial=0)
    return {
        doc_id: (start, len(tokens), tokens.tobytes())
        for (doc_id, tokens), start in zip(ids.items(), offsets)
    }


@pytest.mark.parametrize("tokenizer", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_encoder_matches_reference_tokenizer_under_cache_eviction(tokenizer):
    encoder = Encoder(resolve_tokenizer_path(tokenizer), max_words=150)
    rng = random.Random(1)
    for _ in range(4):
        texts = [
            *EDGE_CASE_TEXTS,
            make_random_text(rng, 300),
            "long" * 30,
            "".join(rng.choices("".join(EDGE_CASE_TEXTS), k=2000)),
        ]
        expected = [
            [*tokens, 9]
            for tokens in encode_with_reference_tokenizer(
                tokenizer, index_texts(texts)
            ).values()
        ]
        ids, lengths = encoder.encode(pa.array(["skipped", *texts]).slice(1), end_id=9)
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected


@pytest.mark.parametrize(
    "count", [1, 15, 16, 17, rans.BLOCK_TOKENS, rans.BLOCK_TOKENS + 1, 100_003]
)
def test_token_file_round_trip(count):
    for ids in (
        make_skewed_ids(count),
        np.full(count, 5, ID_DTYPE),
        np.arange(count, dtype=ID_DTYPE),
    ):
        token_file = rans.TokenFile(encode_single_document(ids))
        assert (token_file.doc_ids.tolist(), token_file.offsets.tolist()) == (
            [-7],
            [0, count],
        )
        assert np.array_equal(token_file.ids(), ids)


def test_file_size_is_within_five_percent_of_entropy_bound():
    ids = make_skewed_ids(1_000_000) % 3000
    counts = np.unique(ids, return_counts=True)[1]
    assert (
        len(encode_single_document(ids))
        < 1.05 * -(counts * np.log2(counts / len(ids))).sum() / 8
    )


def test_corrupt_block_raises_and_other_blocks_remain_readable():
    ids = make_skewed_ids(4 * rans.BLOCK_TOKENS)
    # Deliberately corrupt the last block.
    content = bytearray(encode_single_document(ids))
    content[-2000] ^= 1
    token_file = rans.TokenFile(bytes(content))
    assert np.array_equal(token_file.ids(20_000, 40_000), ids[20_000:40_000])
    with pytest.raises(rans.CorruptTokenFileError):
        token_file.ids(len(ids) - 1)


def test_corrupt_header_or_truncated_file_raises():
    # Each variant is deliberately truncated or corrupted.
    content = encode_single_document(make_skewed_ids(5000))
    for corrupted in (
        b"",
        content[:50],
        content[:-400],
        content[:30] + b"\xff" + content[31:],
        b"X" + content[1:],
    ):
        with pytest.raises(rans.CorruptTokenFileError):
            rans.TokenFile(corrupted).ids()


def test_multi_file_round_trip_preserves_order_and_ignores_orphan_files(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    output_dir = tmp_path / "token files"
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        *(make_random_text(rng, rng.randint(1, 300)) for _ in range(80)),
    ]
    docs_df = make_documents(spark, texts).repartition(5)
    write_token_files(
        docs_df,
        str(output_dir),
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=2,
        file_tokens=2000,
    )
    paths = sorted(output_dir.glob("*.rans"))
    assert len(paths) == read_manifest(spark, str(output_dir)).count() > 8
    assert [
        doc_id for path in paths for doc_id in rans.TokenFile(path.read_bytes()).doc_ids
    ] == list(range(len(texts)))
    (output_dir / "tokens-0000000-00000-lost-attempt.rans").write_bytes(
        paths[0].read_bytes()
    )
    assert collect_by_id(
        read_token_files(spark, str(output_dir)), "start", "n_tokens", "ids"
    ) == get_expected_token_layout(index_texts(texts))


def test_stored_token_ids_match_reference_tokenizer(spark, sample_dir):
    expected = {
        doc_id: (start, n, zlib.crc32(ids))
        for doc_id, (start, n, ids) in get_expected_token_layout(
            read_texts(sample_dir)
        ).items()
    }
    assert (
        collect_by_id(
            queries.stored_token_ids(spark, sample_dir),
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )
