"""Extract the main text of web pages with a tree-structured conditional random field (CRF).

Each node in the page tree has a hidden state describing the text in its subtree: boilerplate, content or mixed.
Unary potentials link the state to the node's features and pairwise potentials link it to the parent's state, so a
short line in an article is kept while a long one in a comment thread is dropped. Sum-product message passing
computes the probability that each text block is content. The potentials are learned from labelled pages.
"""

from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, xxhash64

from tripflow.llm.batches import split_texts_by_bytes
from tripflow.llm.html_tree import Page, parse_page
from tripflow.llm.page_features import ROLE_IDS, extract_features, infer_role
from tripflow.llm.tables import text_or_empty
from tripflow.llm.tree_crf import TreeCrf
from tripflow.storage import files

MAX_TRAINING_PAGES = 1_000
BLOCK_SEPARATOR = "\n\n"

BOILERPLATE, MIXED, CONTENT = STATES = range(3)
_HTML_BATCH_BYTES = 2 << 20


def train_extractor(
    training_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> TreeCrf:
    """Fit the model on a deterministic pseudo-random sample of at most ``max_pages`` (html, main_text) rows.

    ``main_text`` holds the page's content blocks separated by blank lines, matching the extractor's output, and is
    empty for pages without content. Rows where it is null are skipped as unlabelled. Raises ValueError if there
    are no labelled rows.
    """
    labelled = training_pages.select(
        text_or_empty("html").alias("html"), "main_text"
    ).filter(col("main_text").isNotNull())
    sample = labelled.orderBy(xxhash64("html", "main_text")).limit(max_pages).collect()
    if not sample:
        raise ValueError("There are no labelled pages to learn from")
    pages = [parse_page(row.html) for row in sample]
    observations = extract_features(pages)
    block_counts = observations.forest.gather(
        np.array([bool(text) for page in pages for text in page.texts], np.int64)
    )
    content_counts = observations.forest.gather(
        np.concatenate(
            [
                _label_content_nodes(page, row.main_text)
                for page, row in zip(pages, sample)
            ]
        )
    )
    states = np.select(
        [content_counts == 0, content_counts == block_counts],
        [BOILERPLATE, CONTENT],
        MIXED,
    )
    return TreeCrf.fit(observations, states, len(STATES))


def save_extractor(spark: SparkSession, model: TreeCrf, path: str) -> None:
    """Write the model's potentials to a new JSON file."""
    files.write_json_atomic(
        spark,
        path,
        {"unary": model.unary.tolist(), "pairwise": model.pairwise.tolist()},
    )


def load_extractor(spark: SparkSession, path: str) -> TreeCrf:
    """Load the model from ``path``. Raises ValueError if it was trained on a different feature set."""
    weights = files.read_json(spark, path)
    observations = extract_features([parse_page("")])
    if (len(weights["unary"]), len(weights["pairwise"])) != (
        observations.feature_count,
        observations.edge_count,
    ):
        raise ValueError(
            f"The extractor at {path} was trained on other page features; train it again"
        )
    return TreeCrf(np.array(weights["unary"]), np.array(weights["pairwise"]))


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Add a ``main_text`` training label derived from each page's markup.

    For pages with exactly one ``<article>`` element, the label is that element's text, excluding descendants with
    a boilerplate role. All other pages get a null label.
    """

    @arrow_udf("string")
    def article_text_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            (_extract_article_text(parse_page(page.as_py())) for page in html),
            pa.string(),
        )

    return pages.withColumn(
        "main_text", article_text_udf(make_valid_utf8(text_or_empty("html")))
    )


def extract_main_text(pages: DataFrame, model: TreeCrf) -> DataFrame:
    """Extract the main content from the full ``html`` and add ``text`` and ``confidence`` columns.

    ``text`` contains the blocks with a content probability above 0.5, in document order and separated by blank
    lines, with character references decoded and whitespace collapsed. ``confidence`` is the mean probability of
    the predicted labels, weighted by character count. Null, empty and textless pages produce empty text with
    confidence 1. Rows are not dropped, merged or shuffled, existing columns with these names are overwritten, and
    empty input returns an empty result.
    """

    @arrow_udf("text string, confidence double")
    def extract(html: pa.Array) -> pa.Array:
        predictions = (
            row
            for chunk in split_texts_by_bytes(html, _HTML_BATCH_BYTES)
            for row in predict_main_texts(html[chunk].tolist(), model)
        )
        return pa.array(
            list(predictions),
            pa.struct([("text", pa.string()), ("confidence", pa.float64())]),
        )

    extracted = extract(make_valid_utf8(text_or_empty("html")))
    return pages.withColumns(
        {"text": extracted["text"], "confidence": extracted["confidence"]}
    )


def predict_main_texts(
    html: Iterable[str], model: TreeCrf
) -> Iterator[tuple[str, float]]:
    """Yield the main text and confidence for each page. Requires at least one page."""
    pages = list(map(parse_page, html))
    observations = extract_features(pages)
    probs_by_page = np.split(
        model.marginals(observations)[:, CONTENT], observations.forest.roots[1:]
    )
    for page, content_probs in zip(pages, probs_by_page):
        char_counts = np.fromiter(map(len, page.texts), np.int64)
        uncertainty = (
            np.minimum(content_probs, 1 - content_probs)
            @ char_counts
            / max(char_counts.sum(), 1)
        )
        yield BLOCK_SEPARATOR.join(
            compress(page.texts, (content_probs > 0.5) & (char_counts > 0))
        ), float(1 - uncertainty)


def _label_content_nodes(page: Page, main_text: str) -> np.ndarray:
    """Return a 0/1 mask of the nodes that make up ``main_text``, resolving duplicates by longest matching run."""
    text_nodes = [node for node, text in enumerate(page.texts) if text]
    target_blocks = [
        " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
    ]
    labels = np.zeros(len(page.texts), np.int64)
    for start, _, length in SequenceMatcher(
        None, page.blocks(), target_blocks, autojunk=False
    ).get_matching_blocks():
        labels[text_nodes[start : start + length]] = 1
    return labels


def _extract_article_text(page: Page) -> str | None:
    if page.tags.count("article") != 1:
        return None
    is_content = [False] * len(page.tags)
    for node, (parent, tag, attributes) in enumerate(
        zip(page.parents, page.tags, page.attributes)
    ):
        is_content[node] = tag == "article" or (
            is_content[parent] and infer_role(tag, attributes) <= ROLE_IDS["header"]
        )
    return BLOCK_SEPARATOR.join(filter(None, compress(page.texts, is_content)))
