"""Train the DOM node classifier and use it to extract each page's main text."""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.executors import Batches, map_batches
from clickledger.llm.arrays import pack, slice_batches, unpack
from clickledger.llm.html.boosting import Tree, fit_trees, log_odds
from clickledger.llm.html.dom import Node, parse
from clickledger.llm.html.features import (
    BOILERPLATE_HINTS,
    TAG_GROUPS,
    DomForest,
    node_features,
)
from clickledger.llm.html.layouts import composed_page
from clickledger.llm.sampling import bounded_sample

_LABELLED_SCHEMA = "html string, main_text string"
_SLICE_BYTES, _BYTES_PER_PAGE = 1 << 19, 256


def fit_extractor(
    labelled: DataFrame,
    max_pages: int = 2500,
    max_nodes_per_page: int = 300,
    num_trees: int = 100,
    depth: int = 6,
) -> list[Tree]:
    """Train a classifier on labelled pages (`html`, `main_text`) to predict whether a DOM node contains main text.

    A block is main text if it matches a line of `main_text`. Training uses at most `max_pages` distinct
    pages, sampled by hash, and at most `max_nodes_per_page` nodes per page. Nulls are treated as empty text.
    Raises `ValueError` if there are no pages.
    """
    sample = bounded_sample(
        labelled.select("html", "main_text").distinct(), "html", max_pages
    )
    repartitioned = sample.repartition(
        labelled.sparkSession.sparkContext.defaultParallelism
    )
    featurize = partial(_featurize_nodes, max_nodes=max_nodes_per_page)
    nodes = map_batches(
        repartitioned, featurize, "features binary, label boolean"
    ).toArrow()
    if not len(nodes):
        raise ValueError("There are no labelled pages")
    nodes = nodes.sort_by([("features", "ascending"), ("label", "ascending")])
    features = unpack(nodes["features"].combine_chunks(), np.float32)[0].reshape(
        len(nodes), -1
    )
    return fit_trees(features, nodes["label"].to_numpy(), num_trees, depth)


def extract_main_text(pages: DataFrame, trees: list[Tree]) -> DataFrame:
    """Return `page_id`, `url` and the main `text`, one block per line, for each page (`page_id`, `url`, `html`).

    Pages that are null, empty or have no main text yield empty text. There is no limit on page length or
    depth, and malformed markup is repaired. Each input row produces one output row, regardless of id and URL.
    Other columns are ignored, and empty input returns no rows.
    """

    def extract(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html", _SLICE_BYTES, _BYTES_PER_PAGE):
            forest = DomForest(list(map(parse, batch["html"].to_pylist())))
            logits = log_odds(trees, node_features(forest)).tolist()
            texts = []
            for start, stop in pairwise(forest.offsets):
                selected_nodes = decode(forest.nodes[start:stop], logits[start:stop])
                texts.append(
                    "\n".join(node.text for node in selected_nodes if node.text)
                )
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    typed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.col("html").cast("string"),
    )
    return map_batches(typed_pages, extract, "page_id long, url string, text string")


def decode(nodes: list[Node], logits: list[float]) -> list[Node]:
    """Select the nodes that maximise the total log-odds, subject to tree constraints.

    Every selected node's parent must be selected, and every selected element must have a selected child.
    A bottom-up pass computes each subtree's best score, and a top-down pass recovers the selection.
    """
    scores = list(logits)
    child_gains = [0.0] * len(nodes)
    best_child = [None] * len(nodes)
    for index in reversed(range(len(nodes))):
        if nodes[index].tag:
            best_child_score = (
                -np.inf if best_child[index] is None else scores[best_child[index]]
            )
            scores[index] += child_gains[index] or best_child_score
        if index:
            parent = nodes[index].parent
            child_gains[parent] += max(scores[index], 0.0)
            if (
                best_child[parent] is None
                or scores[index] >= scores[best_child[parent]]
            ):
                best_child[parent] = index
    is_selected = [scores[0] > 0]
    for index, node in enumerate(nodes[1:], 1):
        is_selected.append(
            is_selected[node.parent]
            and (scores[index] > 0 or best_child[node.parent] == index)
        )
    return [node for node, selected in zip(nodes, is_selected) if selected]


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return `html` and `main_text` for pages whose markup identifies the main text unambiguously.

    A page qualifies if it has exactly one `article` element, which contains a headline and most of the
    page's text, and consists only of body text and sections marked as boilerplate.
    """

    def label(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html", _SLICE_BYTES):
            texts = pa.array(
                map(_extract_article_by_markup, batch["html"].to_pylist()), pa.string()
            )
            yield batch.append_column("main_text", texts).drop_null()

    return map_batches(
        pages.select(F.col("html").cast("string")), label, _LABELLED_SCHEMA
    )


def generate_synthetic_pages(spark: SparkSession, num_pages: int) -> DataFrame:
    """Generate `num_pages` synthetic training pages (`html`, `main_text`) with varied layouts."""

    def generate(batches: Batches) -> Batches:
        for batch in batches:
            html, main_text = zip(*map(composed_page, batch["id"].to_pylist()))
            yield pa.record_batch({"html": html, "main_text": main_text})

    return map_batches(spark.range(num_pages), generate, _LABELLED_SCHEMA)


def _extract_article_by_markup(html: str | None) -> str | None:
    page = DomForest([parse(html)])
    in_article = (page.above(page.flags["article_tag"]) > 0) & (
        page.above(page.any_of(BOILERPLATE_HINTS)) == 0
    )
    is_ambiguous = ~page.any_of(TAG_GROUPS) | (2 * page.link_chars > page.chars)
    has_valid_article = (
        page.flags["article_tag"].sum() == 1
        and page.flags["headline"][in_article].any()
        and 2 * page.chars[in_article].sum() > page.chars.sum()
        and not is_ambiguous[in_article].any()
    )
    blocks = (
        node.text
        for node, inside in zip(page.nodes, in_article)
        if inside and node.text
    )
    return "\n".join(blocks) if has_valid_article else None


def _featurize_nodes(batches: Batches, max_nodes: int) -> Batches:
    for batch in slice_batches(batches, "html", _SLICE_BYTES):
        for row in batch.to_pylist():
            page, main_blocks = DomForest([parse(row["html"])]), set(
                (row["main_text"] or "").split("\n")
            ) - {""}
            labels = page.below([node.text in main_blocks for node in page.nodes]) > 0
            sampled_indices = np.random.default_rng(0).permutation(len(labels))[
                :max_nodes
            ]
            features = node_features(page)[sampled_indices]
            offsets = np.arange(len(sampled_indices) + 1) * features.shape[1]
            yield pa.record_batch(
                {
                    "features": pack(features.ravel(), offsets),
                    "label": labels[sampled_indices],
                }
            )
