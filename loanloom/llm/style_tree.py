"""Extract the main text of web pages with site style trees (Yi, Liu and Li, 2003).

Each page is parsed once into text blocks, which are materialized. A host's pages are then merged into one tree, where
containers with the same path share a node. Templates repeat their layout and text across pages, so have low entropy:

- A node's presentation importance is the entropy of its child layouts.
- A block's importance is its self-information: the negative log of the fraction of the node's pages that contain it.
- A node's content importance is the length-weighted mean importance of its blocks.

Pages with the same nodes share a shape. Each shape is scored once (see `pruning`), and its low-importance subtrees and
blocks are removed from every page with that shape.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import let
from loanloom.llm.batches import annotate, annotate_batches, decode, private_name
from loanloom.llm.dom import Container, Page, stable_hash
from loanloom.llm.lookups import broadcast_if_small
from loanloom.llm.markup import BOILERPLATE_WEIGHT
from loanloom.llm.pruning import LOW_IMPORTANCE, TEMPLATE_SHARE, score_nodes
from loanloom.operators.joins import salted_join
from loanloom.storage.workspace import Materialize, Workspace, eager_shuffle_cleanup

# Cap on the entropy log base (the node's page count), so that a template scores the same on any larger host.
FULL_VARIETY = 16

_DOM_SCHEMA = """dom struct<
    shape: long,
    digest: long,
    nodes: array<struct<
        node: long, parent: int, tag: string, credit: double, title: int, mould: long,
        length: long, links: long, layout: long, is_record: boolean
    >>,
    blocks: array<struct<owner: int, text: string, labelled: int>>
>"""
_NODE_SCORES_SCHEMA = "verdicts array<struct<importance: double, by_entropy: double, template: array<long>>>"


def extract_host(url: str) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if it has no host."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def _index_text_containers(page: Page) -> dict[Container, int]:
    """Assign an index to the root and to every container with text in its subtree."""
    included = {page.containers[0]}
    for container in reversed(page.containers):
        if container.texts or container in included:
            included.update((container, container.parent))
    return {
        container: index
        for index, container in enumerate(
            filter(included.__contains__, page.containers)
        )
    }


def _content_digest(page: Page) -> int:
    """Hash the candidate main-text blocks, so that duplicates of an article match even if their ads differ."""
    boilerplate = set()
    for container in page.containers:
        if (
            container.parent in boilerplate
            or container.credit <= BOILERPLATE_WEIGHT * (not container.holds_title)
        ):
            boilerplate.add(container)
    return stable_hash(
        "\n".join(
            block.text for block in page.blocks if block.container not in boilerplate
        )
    )


def _to_dom_row(page: Page) -> tuple:
    """Convert a page to a `dom` struct. Labels (e.g. headings) point to the block they label, others to themselves."""
    indices = _index_text_containers(page)
    label_targets = list(range(len(page.blocks)))
    for i in reversed(range(len(page.blocks) - 1)):
        block, next_container = page.blocks[i], page.blocks[i + 1].container
        if block.is_label and block.container in (
            next_container,
            next_container.parent,
        ):
            label_targets[i] = label_targets[i + 1]
    styles = [
        (
            node.key,
            indices.get(node.parent),
            node.tag,
            node.credit,
            node.title,
            node.mould,
        )
        for node in indices
    ]
    metrics = [
        (
            node.length,
            node.link_characters,
            stable_hash(str(node.layout)),
            node.is_record,
        )
        for node in indices
    ]
    shape = stable_hash(
        str([(*style, bool(node.texts)) for style, node in zip(styles, indices)])
    )
    blocks = [
        (indices[block.container], block.text, target)
        for block, target in zip(page.blocks, label_targets)
    ]
    return (
        shape,
        _content_digest(page),
        [style + stats for style, stats in zip(styles, metrics)],
        blocks,
    )


def _parse_batch(pages: list[bytes], hosts: list[bytes | None]) -> Iterator[tuple]:
    for html, host in zip(map(decode, pages), hosts):
        yield (_to_dom_row(Page(html, decode(host) if host else html)),)


def parse_pages(
    pages: DataFrame,
    *,
    url: str = "url",
    html: str = "html",
    work_dir: str | None = None
) -> DataFrame:
    """Replace the `html` column with `dom`, the page's containers and blocks, and materialize the result.

    Null pages are treated as empty. A page whose URL has no host is treated as its own site.
    """
    parsed = annotate(
        pages, html, _DOM_SCHEMA, lambda: _parse_batch, extract_host(url).cast("binary")
    )
    return Workspace(pages.sparkSession, work_dir).materialize(
        parsed.drop(*{html} - {"dom"})
    )


def _node_importance(information: Column) -> Column:
    page_count = F.col("pages")
    normalized = F.try_divide(
        information, F.log(F.least(page_count, F.lit(FULL_VARIETY)))
    )
    return F.when(page_count > 1, F.least(normalized, F.lit(1.0))).otherwise(1.0)


def _aggregate_nodes(outlines: DataFrame) -> DataFrame:
    count = F.col("count")
    is_record = F.col("is_record")
    aggregations = {
        "count": F.count("*"),
        "length": F.sum("length"),
        "links": F.sum("links"),
        "as_record": F.count_if(is_record),
        "with_twins": F.count(is_record),
    }
    return (
        outlines.select(F.inline("nodes"))
        .groupBy("node", "layout")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .groupBy("node")
        .agg(
            F.sum(count).alias("pages"),
            *((F.sum(name) / F.sum(count)).alias(name) for name in ("length", "links")),
            F.try_divide(F.sum("as_record"), F.sum("with_twins")).alias("records"),
            (F.log(F.sum(count)) - F.sum(count * F.log(count)) / F.sum(count)).alias(
                "presentation"
            ),
        )
        .withColumn("presentation", F.round(_node_importance(F.col("presentation")), 9))
    )


def _build_style_tree(parsed: DataFrame, materialize: Materialize) -> DataFrame:
    def hash_block(block: Column) -> Column:
        node = F.col("dom.nodes")[block["owner"]]["node"]
        text = block["text"]
        return F.struct(
            node.alias("node"),
            F.xxhash64(text).alias("block"),
            F.length(text).alias("characters"),
        )

    outline = F.struct(
        "dom.nodes", F.transform("dom.blocks", hash_block).alias("blocks")
    )
    page_key = F.xxhash64(F.col("dom.nodes")[0]["node"], "dom.digest").alias("page")
    deduped = (
        parsed.select(page_key, outline.alias("outline"))
        .groupBy("page")
        .agg(F.max("outline").alias("outline"))
    )
    outlines = materialize(deduped.select("page", "outline.*"))
    nodes = materialize(_aggregate_nodes(outlines))
    doc_freq = F.col("holders")
    page_count = F.col("pages")
    # Sort first so that each page's blocks can be deduplicated in one linear pass, however many there are.
    unique = let(
        F.sort_array("blocks"),
        lambda arr: F.filter(arr, lambda x, i: ~x.eqNullSafe(F.get(arr, i - 1))),
    )
    blocks = (
        outlines.select(F.inline(unique))
        .groupBy("node", "block", "characters")
        .agg(F.count("*").alias("holders"))
    )
    template_block = F.when(
        doc_freq > TEMPLATE_SHARE * page_count,
        F.struct("block", doc_freq.alias("pages")),
    )
    redundant_length = F.sum(
        F.col("characters")
        * doc_freq
        / page_count
        * (1 - _node_importance(F.log(page_count / doc_freq)))
    )
    # Blocks that appear on only one page have maximum importance, so they can be left out of the join.
    repeat_stats = (
        salted_join(
            blocks.filter(doc_freq > 1),
            nodes.select("node", page_count),
            ["node"],
            "inner",
        )
        .groupBy("node")
        .agg(
            redundant_length.alias("dull_length"),
            F.sort_array(F.collect_list(template_block)).alias("repeated"),
        )
    )
    content_importance = F.round(
        1 - F.coalesce(F.try_divide("dull_length", "length"), F.lit(0.0)), 9
    )
    return (
        nodes.join(repeat_stats, "node", "left")
        .withColumn("content", content_importance)
        .drop("dull_length")
    )


def learn_site_styles(parsed: DataFrame, *, work_dir: str | None = None) -> DataFrame:
    """Build a style tree for each host in the parsed pages. The result is materialized and reusable for later crawls.

    Each `node` has its number of `pages`, its `presentation` and `content` importance, the blocks `repeated` on nearly
    all its pages, the mean `length` of its text and `links`, and how often it is an item in a list of `records`.
    Duplicate pages are counted once.
    """
    workspace = Workspace(parsed.sparkSession, work_dir)
    with eager_shuffle_cleanup(workspace.spark), workspace.scratch() as materialize:
        return workspace.materialize(_build_style_tree(parsed, materialize))


def _classify_blocks_by_shape(parsed: DataFrame, styles: DataFrame) -> DataFrame:
    # A node missing from the style trees is scored as if its page were the only one on the site.
    page_node = F.col("own")
    defaults = {
        "pages": 1,
        "length": page_node["length"],
        "links": page_node["links"],
        "records": page_node["is_record"].eqNullSafe(True).cast("double"),
        "presentation": 1.0,
        "content": 1.0,
        "repeated": [],
    }
    stats = {
        name: F.coalesce(name, F.lit(default)) for name, default in defaults.items()
    }
    stats["length"] = F.when(
        page_node["length"] > 0, F.greatest(stats["length"], F.lit(1.0))
    ).otherwise(0.0)
    node = F.struct(
        "own.parent", "own.tag", "own.credit", "own.title", "own.mould", *stats
    )
    shapes = (
        parsed.groupBy("dom.shape")
        .agg(F.max("dom.nodes").alias("nodes"))
        .select("shape", F.posexplode("nodes").alias("number", "own"))
        .join(styles, page_node["node"] == F.col("node"), "left")
        .withColumns(stats)
        .groupBy("shape")
        .agg(
            F.sort_array(F.collect_list(F.struct("number", node.alias("node"))))[
                "node"
            ].alias("nodes")
        )
    )

    def score_batch(nodes: pa.ListArray) -> Iterator[list]:
        yield [[score_nodes(shape.as_py()) for shape in nodes]]

    return annotate_batches(
        shapes, _NODE_SCORES_SCHEMA, lambda: score_batch, F.col("nodes")
    ).drop("nodes")


def extract_main_text(
    parsed: DataFrame, styles: DataFrame, *, work_dir: str | None = None
) -> DataFrame:
    """Replace `dom` with `text`, `n_removed_blocks` and `n_template_blocks` (the number removed by entropy alone).

    The text consists of the retained blocks in page order, joined by blank lines, with character references decoded
    and whitespace collapsed. A heading is retained with the block it introduces. Null or empty pages produce an empty
    string. Pages whose host is not in `styles` are scored on their own markup only.
    """
    shape_col, scores_col, flags_col = map(
        private_name, ("shape", "verdicts", "judged")
    )
    shape_scores = Workspace(parsed.sparkSession, work_dir).materialize(
        _classify_blocks_by_shape(parsed, styles)
    )
    lookup = broadcast_if_small(
        shape_scores, F.size("verdicts") + F.size(F.flatten("verdicts.template"))
    )

    def classify_block(block: Column) -> Column:
        score = F.col(scores_col)[block["owner"]]
        is_low_entropy = (score["by_entropy"] < LOW_IMPORTANCE) | F.array_contains(
            score.template, F.xxhash64(block.text)
        )
        return F.struct(
            (score["importance"] >= LOW_IMPORTANCE).alias("in_branch"),
            is_low_entropy.alias("is_dull"),
        )

    def is_retained(block: Column, index: Column) -> Column:
        flags = F.col(flags_col)[index]
        target_flags = F.col(flags_col)[block["labelled"]]
        return flags["in_branch"] & (
            ~flags["is_dull"] | (target_flags["in_branch"] & ~target_flags["is_dull"])
        )

    def is_template(block: Column, index: Column) -> Column:
        return F.col(flags_col)[index]["is_dull"] & ~is_retained(block, index)

    retained_blocks = F.filter("dom.blocks", is_retained)
    output_columns = {
        "text": F.array_join(retained_blocks["text"], "\n\n"),
        "n_removed_blocks": (F.size("dom.blocks") - F.size(retained_blocks)).cast(
            "long"
        ),
        "n_template_blocks": F.size(F.filter("dom.blocks", is_template)).cast("long"),
    }
    scored = parsed.join(
        lookup.toDF(shape_col, scores_col), F.col("dom.shape") == F.col(shape_col)
    )
    scored = scored.withColumn(flags_col, F.transform("dom.blocks", classify_block))
    return scored.withColumns(output_columns).drop(
        "dom", shape_col, scores_col, flags_col
    )
