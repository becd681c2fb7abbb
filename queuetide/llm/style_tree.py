"""Extract the main text of web pages using a style tree for each site.

A host's DOMs are merged by grouping their nodes on a path hash, so the tree is a table and a host of any size is only
aggregated, never collected. Pages with the same nodes share a *layout*. Branches are classified once per layout using
site-wide statistics, and the resulting content mask is joined back to the pages.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    log,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)

from queuetide.llm.batches import (
    to_ragged_bytes,
    chunk_slices,
    temp_column_name,
    text_or_empty,
    with_computed_columns,
)
from queuetide.llm.page_outline import PageOutline, fingerprint
from queuetide.llm.style_importance import (
    PruningThresholds,
    StyleNode,
    main_content_mask,
)
from queuetide.operators.skew import lookup_join
from queuetide.session import materialize

HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"

# Broadcast the content masks up to this size to avoid shuffling the pages.
MAX_BROADCAST_BYTES = 64 << 20

MAX_BATCH_BYTES = 1 << 20

_OUTLINE_TYPE = """struct<
    layout: long,
    nodes: array<struct<key: long, parent: int, tag: string, names: string, role: string, style: long>>,
    features: array<struct<key: long, feature: long, chars: long, plain_chars: long>>,
    blocks: array<struct<node: int, text: string>>
>"""


def extract_main_text(
    pages: DataFrame,
    thresholds: PruningThresholds = PruningThresholds(),
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Replace ``html_col`` with ``text``, the page's main content, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace is collapsed, and blocks are joined in page order. A null or empty
    page yields empty text, and malformed markup is parsed best-effort. A page whose URL is null or has no host is
    treated as its own site. Duplicate rows count as separate pages and get the same text; if all pages of a site are
    identical, all branches are equally important. Other columns pass through unless an output column has the same name.
    """
    outline_col = temp_column_name()
    mask_col = temp_column_name()
    host = nullif(regexp_extract(lower(url_col), HOST, 1), lit(""))
    site = coalesce(host, concat(lit("/"), xxhash64(html_col)))
    source = struct(site.alias("site"), text_or_empty(html_col).alias("html"))
    parsed = materialize(
        with_computed_columns(
            pages, source, f"{outline_col} {_OUTLINE_TYPE}", _parse_outlines
        ).drop(html_col),
        "outlines",
        "zstd",
    )
    outlines = parsed.select(f"{outline_col}.*")

    masks = materialize(
        _classify_layout_nodes(outlines, _build_style_trees(outlines), thresholds),
        "layouts",
    )
    (estimated_bytes,) = masks.agg(F.sum(F.size("kept") + 64)).first()
    mask_structs = masks.select(struct("*").alias(mask_col))
    if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES:
        mask_structs = broadcast(mask_structs)
    joined = parsed.join(
        mask_structs, col(outline_col)["layout"] == col(mask_col)["layout"]
    )
    blocks = F.filter(
        col(outline_col)["blocks"], lambda block: col(mask_col)["kept"][block["node"]]
    )
    extracted = joined.withColumn("text", array_join(blocks["text"], " ")).drop(
        outline_col, mask_col
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _parse_outlines(pages: pa.StructArray) -> Iterator[list]:
    for chunk in chunk_slices(to_ragged_bytes(pages.field("html"))[1], MAX_BATCH_BYTES):
        yield [
            [
                _serialize_outline(PageOutline(**page))
                for page in pages[chunk].to_pylist()
            ]
        ]


def _serialize_outline(page: PageOutline) -> tuple:
    """Build an outline row. A node's style is its child sequence; its features are its distinct text blocks."""
    nodes = [
        (
            node.key,
            node.parent,
            node.tag,
            node.names,
            node.role,
            fingerprint(node.children),
        )
        for node in page.nodes
    ]
    chars, plain_chars = Counter(), Counter()
    for block in page.blocks:
        feature = page.nodes[block.node].key, fingerprint(block.text)
        chars[feature] += len(block.text)
        plain_chars[feature] += block.plain_chars
    features = [
        (*feature, size, plain_chars[feature]) for feature, size in chars.items()
    ]
    layout = fingerprint([node.key for node in page.nodes])
    return layout, nodes, features, [(block.node, block.text) for block in page.blocks]


def _build_style_trees(outlines: DataFrame) -> DataFrame:
    """Build the style trees of all sites by aggregating style and text entropy statistics per node ``key``."""
    n = col("count")
    styles = outlines.select(inline("nodes")).groupBy("key", "style").count()
    style_stats = styles.groupBy("key").agg(
        F.sum(n).alias("pages"),
        count("*").alias("styles"),
        F.sum(n * log(n)).alias("style_repeats"),
    )
    char_sums = [F.sum(name).alias(name) for name in ("chars", "plain_chars")]
    features = (
        outlines.select(inline("features"))
        .groupBy("key", "feature")
        .agg(count("*").alias("count"), *char_sums)
    )
    text_stats = features.groupBy("key").agg(
        *char_sums, F.sum(col("plain_chars") * log(n)).alias("text_repeats")
    )
    return style_stats.join(text_stats, "key", "left").fillna(
        0, ["chars", "plain_chars", "text_repeats"]
    )


def _classify_layout_nodes(
    outlines: DataFrame, trees: DataFrame, thresholds: PruningThresholds
) -> DataFrame:
    """Compute the ``kept`` node mask for each ``layout``. Each group is bounded by the node count of one page."""
    exploded = outlines.select("layout", posexplode("nodes").alias("place", "node"))
    nodes = exploded.select("layout", "place", "node.*").drop("style").distinct()
    enriched = lookup_join(nodes, trees, ["key"], "inner")
    node = struct(*enriched.drop("layout", "place", "key").columns).alias("node")
    layouts = enriched.groupBy("layout").agg(
        sort_array(collect_list(struct("place", node)))["node"].alias("nodes")
    )

    def compute_masks(batch: pa.ListArray) -> Iterator[list]:
        yield [
            [
                main_content_mask(
                    [StyleNode(**stats) for stats in layout.as_py()], thresholds
                )
                for layout in batch
            ]
        ]

    return with_computed_columns(
        layouts, col("nodes"), "kept array<boolean>", compute_masks
    ).drop("nodes")
