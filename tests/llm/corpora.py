"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from casaflow.llm.corpus import TABLE_SCHEMAS
from tests.support import create_dataframe, records

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ten",
    "sur",
    "é",
    "ño",
    "ber",
    "qui",
    "tha",
    "on",
    "ßa",
    "dre",
    "vu",
    "pol",
)

EDGE_CASE_TEXTS = (
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "no\u00a0break and\u2003em\u3000spaces\x85stay\x1cinside",
    "nul\x00byte \x00 \x00\x00",
    "cafe\u0301 ΟΔΟΣ İstanbul J\u030c ǅ",
    "👩\u200d👩\u200d👧 漢字かな交じり文。\n\n終わり",
    "it's they'll we've I'd 'r 'l ''s 'S",
    "<|endoftext|>a <|endoftext|>  <|startoftext|><|endoftext",
    "trailing   \n\n  leading\r\n\r\n",
)


def make_random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` random word substitutions, insertions or deletions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[position : position + n_deleted] = [make_random_text(rng, 1)] * n_inserted
    return " ".join(words)


def make_repetitive_corpus(seed: int) -> list[str | None]:
    """Generate texts with duplicates, near-duplicates, shared passages of varying length, periodic runs and unusual characters."""
    rng = random.Random(seed)
    passages = [
        make_random_text(rng, n_words)
        for n_words in (12, 13, 14, 18, 20, 34, 35, 36, 52, 90)
    ]
    article = make_random_text(rng, 150)
    texts = [
        f"{make_random_text(rng, rng.randint(0, 40))} {rng.choice(passages)}\n{make_random_text(rng, rng.randint(0, 40))}"
        for _ in range(150)
    ]
    texts += [apply_random_edits(rng, article, rng.randint(0, 6)) for _ in range(40)]
    texts += [" ".join(rng.choices("ab", weights=(12, 1), k=120)) for _ in range(20)]
    texts += [
        "x" * 99,
        "x" * 100,
        "x" * 101,
        "é" * 400,
        "ha " * 35,
        "ho " * 36,
        article.replace(" ", "\t\n"),
        None,
    ]
    texts += [
        f"{passage} between {passage}"
        for passage in (make_random_text(rng, 34), make_random_text(rng, 35))
    ]
    texts += [*EDGE_CASE_TEXTS, " ".join(EDGE_CASE_TEXTS) * 3]
    rng.shuffle(texts)
    return texts


def make_documents(spark, texts: Iterable[str | None], **columns) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    rows = [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    ]
    return create_dataframe(spark, TABLE_SCHEMAS["documents"], rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = """bucket bundle chosen component component_id content document dropped_lines end host ids item_id kept key
    leaks length line lines n_bytes n_edits n_rows n_tokens n_words offset piece rank spans start tokens words a.b"""
    return df.selectExpr(
        "*",
        *(f"'other' AS `{name}`" for name in names.split() if name not in df.columns),
    )


def read_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


def index_texts(texts: Iterable[str | None]) -> dict[int, str]:
    return {doc_id: text or "" for doc_id, text in enumerate(texts)}


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    rows = [tuple(row.values()) for row in records(df.selectExpr("doc_id", *columns))]
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] for row in rows}
