"""Extract the main text of web pages with a recurrent block labeller (after Leonhardt, Anand and Khosla, 2020).

Each page is represented as a sequence of leaf blocks. A bidirectional LSTM reads each block's tag path and hashed
words, so every block is classified with the whole page as context. Extraction requires no shuffle.
"""

import random
from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length

from hirelake.llm.arrays import iter_shards
from hirelake.llm.corpus import repartition_if_small, read_corpus
from hirelake.llm.fitting import bounded_sample, fit_on_executor
from hirelake.llm.html_blocks import VECTOR_SIZE, vectorize_blocks, leaf_blocks
from hirelake.llm.html_examples import SyntheticPage, infer_labels_from_markup
from hirelake.llm.networks import (
    LSTM,
    Adam,
    Bidirectional,
    Weights,
    sigmoid,
    append_bias_feature,
)

STATE_SIZE = 24
RANDOM_PAGES = 2000
EPOCHS = 5
LEARNING_RATE = 0.02
BLOCKS_PER_UPDATE, BLOCKS_AT_A_TIME = 768, 8192


def fit_block_labeller(
    pages: DataFrame, max_pages: int = 400, max_page_bytes: int = 500_000, seed: int = 0
) -> Weights:
    """Train on a sample of at most ``max_pages`` pages of at most ``max_page_bytes`` each. No labels are needed."""
    sample = bounded_sample(pages.select("page_id", "html"), "page_id", max_pages)
    sample = sample.filter(octet_length("html") <= max_page_bytes).select("html")
    return fit_on_executor(sample, lambda table: train(table["html"].to_pylist(), seed))


def extract_main_text(pages: DataFrame, model: Weights) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for each row, with the main-text blocks in page order, one per line.

    ``text`` is empty if the HTML is null, empty or has no main text. Malformed markup is parsed on a best-effort
    basis, and long pages are never truncated. Rows are processed independently, so duplicate rows and null ids or
    URLs need no special handling. Empty input produces empty output, and other columns are ignored.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches, "html"):
            texts = pa.array(
                extract_text_batch(model, shard["html"].to_pylist()), pa.string()
            )
            yield shard.drop_columns("html").append_column("text", texts)

    inputs = pages.select(col("page_id").cast("long"), "url", "html")
    extracted = inputs.mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_text_batch(model: Weights, htmls: Sequence[str | None]) -> list[str]:
    pages = list(map(leaf_blocks, htmls))
    page_indices = [i for i, page in enumerate(pages) if page]
    vectors = vectorize_blocks([pages[i] for i in page_indices])
    texts = [""] * len(pages)
    for batch in _batch_by_length(vectors, BLOCKS_AT_A_TIME):
        bilstm = Bidirectional(LSTM, model, *_pad_pages([vectors[i] for i in batch]))
        for i, logits in zip(
            batch, (model["output"] @ append_bias_feature(bilstm.states)).T
        ):
            texts[page_indices[i]] = "\n".join(
                block.text for block in compress(pages[page_indices[i]], logits > 0)
            )
    return texts


def train(htmls: Sequence[str], seed: int) -> Weights:
    pages = list(map(leaf_blocks, htmls))
    rng = random.Random(seed)
    examples = [
        (page, labels) for page in pages if (labels := infer_labels_from_markup(page))
    ]
    words = [
        word for page in pages for block in page for word in block.text.split()
    ] or ["text"]
    examples += [
        (page.blocks, page.labels)
        for page in (SyntheticPage(words, rng) for _ in range(RANDOM_PAGES))
    ]
    vectors = vectorize_blocks([page for page, _ in examples])
    batches = list(_batch_by_length(vectors, BLOCKS_PER_UPDATE))

    model = Bidirectional.initial(
        LSTM, VECTOR_SIZE, STATE_SIZE, np.random.default_rng(seed)
    )
    model["output"] = np.zeros(2 * STATE_SIZE + 1, np.float32)
    optimiser = Adam(model)
    schedule = [
        batch for _ in range(EPOCHS) for batch in rng.sample(batches, len(batches))
    ]
    for step, batch in enumerate(schedule):
        inputs, mask = _pad_pages([vectors[i] for i in batch])
        labels, _ = _pad_pages([np.array(examples[i][1])[:, None] for i in batch])
        bilstm = Bidirectional(LSTM, model, inputs, mask)
        states = append_bias_feature(bilstm.states)
        d_logits = (
            (sigmoid(model["output"] @ states) - labels[:, 0])
            * mask
            / BLOCKS_PER_UPDATE
        )
        _, gradients = bilstm.backward(model["output"][:-1, None] * d_logits[:, None])
        gradients["output"] = np.einsum("tl,tfl->f", d_logits, states)
        optimiser.step(gradients, LEARNING_RATE * (1 - step / len(schedule)))
    return model


def _batch_by_length(
    pages: Sequence[np.ndarray], blocks_per_batch: int
) -> Iterator[list[int]]:
    """Yield batches of page indices, grouped by length, with about ``blocks_per_batch`` blocks after padding."""
    by_length = sorted(range(len(pages)), key=lambda i: -len(pages[i]))
    start = 0
    while start < len(pages):
        batch_size = max(1, blocks_per_batch // len(pages[by_length[start]]))
        yield by_length[start : start + batch_size]
        start += batch_size


def _pad_pages(pages: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the pages as a zero-padded batch, and a mask of the non-padding steps."""
    lengths = np.array([len(page) for page in pages])
    padded = np.zeros((lengths.max(), len(pages), pages[0].shape[1]), np.float32)
    for i, page in enumerate(pages):
        padded[: len(page), i] = page
    return padded.transpose(0, 2, 1), np.arange(lengths.max())[:, None] < lengths


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article, dropping menus, headers, footers, sidebars, notices, ads, forms and comments."""
    pages = read_corpus(spark, data_dir, "pages")
    return extract_main_text(repartition_if_small(pages), fit_block_labeller(pages))
