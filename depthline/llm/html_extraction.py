"""Main-text extraction using wrapper induction.

Each host's pages are aligned with its most common DOM tree, whose nodes are called slots. Slots
with nearly constant text are treated as template, and slots that vary as content. Counts are
computed with Spark aggregations, so a host can have any number of pages.
"""

import json
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.llm.batches import make_text_udf
from depthline.llm.dom import Node, align_trees, parse_page
from depthline.llm.expressions import null_to_empty, expand_struct
from depthline.llm.page_regions import Regions, extract_content_blocks, find_regions
from depthline.llm.urls import url_host
from depthline.operators.joins import join_lookup
from depthline.sources.workspace import stage

_OUTLINE_TYPE = pa.struct({"tree": pa.string(), "values": pa.list_(pa.int64())})


def induce_wrappers(
    pages: DataFrame, min_pages: int = 3, min_fraction: float = 0.8
) -> DataFrame:
    """Infer a wrapper for each `host` in `url`: its `model` tree as JSON and its `template` slots.

    A slot is part of the template if it has the same text on at least `min_pages` pages and on at
    least `min_fraction` of the pages where it is non-empty. All pages are used, but duplicates
    count once. Ties for the most common tree go to the one whose JSON sorts last. Pages without a
    host are excluded.
    """
    host_pages = pages.select(_host(), null_to_empty("html").alias("html")).filter(
        F.col("host") != ""
    )
    outline = make_text_udf(lambda: _build_outlines, _OUTLINE_TYPE)(F.col("html"))
    outlines = stage(
        expand_struct(host_pages, outline).drop("html").distinct(), "page-outlines"
    ).rows

    tree_counts = outlines.groupBy("host", "tree").count()
    models = tree_counts.groupBy("host").agg(
        F.max(F.struct("count", "tree")).tree.alias("model")
    )
    slots = make_text_udf(_make_aligner, pa.list_(pa.int32()))(
        F.col("tree"), F.col("model")
    )
    slot_values = (
        _join_host_columns(outlines, models, "values")
        .withColumn("slots", slots)
        .select(
            "host", F.inline(F.arrays_zip("slots", "values")).alias("slot", "value")
        )
        .filter((F.col("slot") >= 0) & F.col("value").isNotNull())
    )
    return (
        slot_values.groupBy("host", "slot", "value")
        .count()
        .groupBy("host", "slot")
        .agg(F.max("count").alias("n_same"), F.sum("count").alias("n_filled"))
        .filter(
            (F.col("n_same") >= min_pages)
            & (F.col("n_same") >= min_fraction * F.col("n_filled"))
        )
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("slot")).alias("template"))
        .join(models, "host")
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from the full `html` of each row.

    `wrappers` is the output of `induce_wrappers` and is inferred from `pages` by default. Template
    slots and boilerplate detected by `page_regions` are removed. Character references are decoded,
    whitespace within each block is collapsed, and blocks are joined by a space in document order.

    Null, empty or contentless HTML yields an empty string, and malformed HTML is parsed on a
    best-effort basis. Pages with no wrapper for their host, such as those with a null URL, are
    processed using only their own markup. Duplicate rows and null `page_id` values are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers
    host_pages = pages.select(
        "page_id", "url", _host(), null_to_empty("html").alias("html")
    )
    text = make_text_udf(_make_extractor, pa.string())(
        F.col("html"), F.col("model"), F.col("template")
    )
    joined = _join_host_columns(
        host_pages, wrappers.select("host", "model", "template"), "page_id"
    )
    return joined.select("page_id", "url", text.alias("text"))


def _host() -> Column:
    return url_host(null_to_empty("url")).alias("host")


def _join_host_columns(
    df: DataFrame, host_models: DataFrame, salt_col: str
) -> DataFrame:
    """Left join `host_models` on `host`, using a broadcast join if small, else a salted join."""
    staged = stage(
        host_models, "host-models", metrics={"bytes": F.avg(F.octet_length("model"))}
    )
    row_bytes = 256 + 2 * int(staged.metrics["bytes"] or 0)
    return join_lookup(df, staged, ["host"], salt_col, "left", row_bytes)


def _build_outlines(sources: pa.Array) -> pa.Array:
    """Return each page's tree as JSON and a text hash per node (null for nodes without text)."""
    outlines = []
    for page in map(parse_page, sources.to_pylist()):
        text_hashes = [None] * len(page.tree)
        for node, text in page.blocks:
            text_hashes[node] = (
                xxhash.xxh3_64_intdigest(text.encode(), text_hashes[node] or 0) >> 1
            )
        outlines.append((json.dumps(page.tree), text_hashes))
    return pa.array(outlines, _OUTLINE_TYPE)


def _deserialize_tree(tree_json: str) -> tuple[Node, ...]:
    return tuple(Node(*fields) for fields in json.loads(tree_json))


def _make_aligner() -> Callable[[pa.Array, pa.Array], pa.Array]:
    @lru_cache(maxsize=1024)
    def align(tree: str, model: str) -> list[int]:
        return align_trees(_deserialize_tree(tree), _deserialize_tree(model))

    return lambda trees, models: pa.array(
        list(map(align, trees.to_pylist(), models.to_pylist()))
    )


def _make_extractor() -> Callable[..., pa.Array]:
    @lru_cache(maxsize=1024)
    def classify(
        tree: tuple[Node, ...], model: str | None, template: frozenset[int]
    ) -> tuple[Regions, list[bool]]:
        slots = align_trees(tree, _deserialize_tree(model) if model else tree)
        return find_regions(tree), [slot in template for slot in slots]

    def extract_text(source: str, model: str | None, template: list[int] | None) -> str:
        page = parse_page(source)
        regions, is_template = classify(page.tree, model, frozenset(template or ()))
        return " ".join(extract_content_blocks(page, regions, is_template))

    return lambda *columns: pa.array(
        list(map(extract_text, *(c.to_pylist() for c in columns)))
    )
