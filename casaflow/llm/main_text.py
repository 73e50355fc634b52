"""Extract the main text of web pages by labelling each page's leaf block sequence with a conditional random field."""

from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import partial
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame

from casaflow.frames import with_columns
from casaflow.llm.corpus import map_batches
from casaflow.llm.crf import ChainModel
from casaflow.llm.page_blocks import Block, extract_leaf_blocks
from casaflow.llm.page_layouts import generate_labelled_pages
from casaflow.scratch import materialised

BLOCK_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class TrainingConfig:
    """Training set limits: a uniform sample of up to `max_pages` input pages of at most `max_page_bytes` each, plus
    `n_layouts` synthetic pages from `page_layouts`."""

    max_pages: int = 200
    max_page_bytes: int = 200_000
    n_layouts: int = 500


def _sample_pages(pages: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample pages deterministically by content hash, pre-filtering so that few rows reach the final sort."""
    pages = pages.filter(f"octet_length(html) <= {config.max_page_bytes}")
    stride = pages.count() // (4 * config.max_pages + 1) + 1
    candidates = (
        with_columns(pages, draw="xxhash64(*)")
        .filter(f"pmod(draw, {stride}) = 0")
        .distinct()
    )
    return candidates.orderBy("draw").limit(config.max_pages).drop("draw")


def _extract_marked_article(html: str) -> str | None:
    if html.lower().count("<article") != 1:
        return None
    return (
        BLOCK_SEPARATOR.join(
            block.text
            for block in extract_leaf_blocks(html)
            if block.is_marked_as_article
        )
        or None
    )


def _extract_marked_articles(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.append_column(
        "main_text",
        pa.array(map(_extract_marked_article, batch["html"].to_pylist()), pa.string()),
    )


def label_by_markup(
    pages: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Label an unlabelled corpus, returning `html` and `main_text` for sampled pages with exactly one `<article>`."""
    sample = _sample_pages(pages.selectExpr("string(html) AS html"), config)
    labelled_pages = map_batches(
        sample, _extract_marked_articles, "html string, main_text string", column="html"
    )
    return materialised(labelled_pages.dropna(), "labelled-pages")


def _label_blocks(blocks: list[Block], main_text: str) -> list[int]:
    matcher = SequenceMatcher(
        None, [block.text for block in blocks], main_text.split(BLOCK_SEPARATOR)
    )
    labels = [0] * len(blocks)
    for start, _, length in matcher.get_matching_blocks():
        labels[start : start + length] = [1] * length
    return labels


def train_extractor(
    labelled_pages: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ChainModel:
    """Train the model on rows of `html` and `main_text`, the expected output of `extract_main_text`.

    Rows with nulls and duplicate rows are dropped. If none remain, the model is trained on synthetic layouts only.
    """
    sampled_rows = _sample_pages(
        labelled_pages.select("html", "main_text").dropna(), config
    ).collect()
    examples = [*sampled_rows, *generate_labelled_pages(config.n_layouts)]
    pages = [(extract_leaf_blocks(html), main_text) for html, main_text in examples]
    features = [[block.features for block in blocks] for blocks, _ in pages]
    return ChainModel.train(features, [_label_blocks(*page) for page in pages])


def predict_main_texts(model: ChainModel, pages: list[str]) -> list[str]:
    """Predict each page's main text by joining the blocks the model labels as content, in page order."""
    blocks = [extract_leaf_blocks(html) for html in pages]
    labels = model.decode([[block.features for block in page] for page in blocks])
    return [
        BLOCK_SEPARATOR.join(block.text for block in compress(*labelled))
        for labelled in zip(blocks, labels)
    ]


def _extract_batch(model: ChainModel, batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = pa.array(predict_main_texts(model, batch["html"].to_pylist()), pa.string())
    return batch.drop_columns("html").append_column("text", texts)


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Extract the article from each page's `html`, returning `page_id`, `url`, `text` and `n_chars`.

    Each input row produces one output row, even if its id or URL is null or duplicated. Empty input gives empty output.
    Null pages, empty pages and pages without an article yield empty text. Long, deeply nested and truncated pages are
    parsed in full. Blocks with tied label scores are excluded. Other columns are ignored.
    """
    columns = (
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "coalesce(string(html), '') AS html",
    )
    schema = "page_id bigint, url string, text string"
    texts = map_batches(
        pages.selectExpr(*columns),
        partial(_extract_batch, model),
        schema,
        column="html",
    )
    return with_columns(texts, n_chars="bigint(length(text))")
