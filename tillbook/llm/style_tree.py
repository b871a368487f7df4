"""Main text extraction from web pages using the site style tree of Yi, Liu and Li (2003).

The DOM trees of all pages of a host are merged by path. A merged node is important if its style or content varies
across pages, whereas boilerplate repeats both. The merge is an aggregation by host, path and feature, so a host of any
size is distributed across all tasks and no task ever holds a whole site tree in memory.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from tillbook.llm.dom import Page
from tillbook.llm.frames import wrap_rows, unwrap_rows, store
from tillbook.operators.skew import join_lookup
from tillbook.sources.storage import scratch_folder

# Per-style decay of the weight given to a node's content and children. The remainder goes to its style diversity.
_ATTENUATION = 0.9
_PAGE_SCHEMA = (
    "struct<article long, paths array<long>, parents array<long>, styles array<long>, chars array<long>, "
    "credits array<double>, in_article array<boolean>, owners array<long>, blocks array<string>>"
)
_PAGE_BATCH_SIZE = 500


def extract_main_text(
    pages: DataFrame, min_importance_ratio: float = 0.5, trust_markup: bool = True
) -> DataFrame:
    """Replace the `html` column with each page's main `text`, overwriting any existing `text` column.

    Subtrees are pruned if their importance is below `min_importance_ratio` times the page's highest text importance.
    Entropy alone cannot detect reader comments, which differ on every page, or the boilerplate of a single-page site.
    With `trust_markup`, importance is therefore also weighted by tags and class names; see `dom.Page.credits`.

    Text blocks have their whitespace collapsed and are joined by blank lines. Null or empty HTML yields an empty
    string. Pages whose `url` is null or has no host are grouped into one site. Duplicate articles are counted once, so
    they are not mistaken for boilerplate.
    """
    parsed = store(
        wrap_rows(pages, site=_site_key(), page=_parse_html(trust_markup)).withColumn(
            "carried", _drop_html()
        )
    )
    parsed = parsed.withColumn("layout", xxhash64("site", "page.paths"))
    with scratch_folder(pages.sparkSession) as folder:
        layouts = parsed.select("layout", "site", "page.paths").distinct()
        nodes = layouts.select(
            "layout", "site", posexplode("paths").alias("place", "path")
        )
        nodes = join_lookup(
            nodes, store(build_site_style_trees(parsed), folder), ["site", "path"]
        )
        node_stats = struct(
            "place",
            "site_articles",
            "articles",
            "n_styles",
            "style_entropy",
            "text_entropy",
        )
        layout_stats = store(
            nodes.groupBy("layout").agg(
                sort_array(collect_list(node_stats)).alias("merged")
            )
        )

    @arrow_udf("array<boolean>")
    def content_mask_udf(*columns: pa.Array) -> pa.Array:
        rows = ((value.as_py() for value in values) for values in zip(*columns))
        return pa.array(
            [select_content_nodes(*row, min_importance_ratio) for row in rows],
            pa.list_(pa.bool_()),
        )

    classified = join_lookup(parsed, layout_stats, ["layout"])
    classified = classified.withColumn(
        "kept", content_mask_udf("page.parents", "page.chars", "page.credits", "merged")
    )
    content_blocks = F.filter(
        "page.blocks", lambda _, i: col("kept")[col("page.owners")[i]]
    )
    return unwrap_rows(classified, text=array_join(content_blocks, "\n\n"))


def build_site_style_trees(parsed: DataFrame) -> DataFrame:
    """Compute node statistics per `site` and `path`, with entropies in nats.

    `style_entropy` is the entropy of the node's `n_styles` styles across its `articles`. `text_entropy` is the entropy
    of a block's distribution across articles, as a length-weighted mean over the node's distinct blocks; it is 0 if no
    block repeats. `site_articles`, the site's distinct article count, is set only on the root.
    """
    styles = inline(arrays_zip("page.paths", "page.styles")).alias("path", "style")
    occurrences = parsed.select("site", "page.article", styles).groupBy(
        "site", "path", "style"
    )
    occurrences = occurrences.agg(count_distinct("article").alias("uses"))
    style_stats = occurrences.groupBy("site", "path").agg(
        F.sum("uses").alias("articles"),
        count("*").alias("n_styles"),
        (log(F.sum("uses")) - F.sum(col("uses") * log("uses")) / F.sum("uses")).alias(
            "style_entropy"
        ),
    )

    def build_block_feature(node_index: Column, block: Column) -> Column:
        # Mask digits so dates and counters don't make boilerplate look unique. In a marked article they are content.
        masked = when(col("page.in_article")[node_index], block).otherwise(
            regexp_replace(block, "[0-9]+", "0")
        )
        return struct(col("page.paths")[node_index], xxhash64(masked), length(block))

    features = inline(
        zip_with("page.owners", "page.blocks", build_block_feature)
    ).alias("path", "block", "length")
    occurrences = parsed.select("site", "page.article", features).groupBy(
        "site", "path", "block"
    )
    occurrences = occurrences.agg(
        count_distinct("article").alias("uses"), F.min("length").alias("length")
    )
    mean_entropy = F.sum(log("uses") * col("length")) / F.sum("length")
    text_stats = occurrences.groupBy("site", "path").agg(
        mean_entropy.alias("text_entropy")
    )
    roots = parsed.groupBy("site", col("page.paths")[0].alias("path"))
    roots = roots.agg(count_distinct("page.article").alias("site_articles"))
    return style_stats.join(text_stats, ["site", "path"], "left").join(
        roots, ["site", "path"], "left"
    )


def select_content_nodes(
    parents: Sequence[int],
    chars: Sequence[int],
    weights: Sequence[float],
    node_stats: Sequence[dict],
    min_ratio: float,
) -> list[bool]:
    """Return a mask of the page nodes whose text is kept, given their `node_stats` from the site style tree.

    A subtree's composite importance combines its style diversity with the mean importance of its own text and its
    children. A subtree is pruned if neither it nor any descendant is important. Within a retained subtree, the text
    between child nodes is scored separately as content.
    """
    max_entropy = math.log(max(node_stats[0]["site_articles"], 2))
    text_scores = [
        weight * (1 - (node["text_entropy"] or 0) / max_entropy)
        for weight, node in zip(weights, node_stats)
    ]
    threshold = min_ratio * max(
        (score for score, size in zip(text_scores, chars) if size), default=0
    )
    sizes = list(chars)
    weighted_sums = [score * size for score, size in zip(text_scores, chars)]
    is_content = [False] * len(parents)
    for i in reversed(range(len(parents))):
        if not sizes[i]:
            continue
        node = node_stats[i]
        style_score = (
            node["style_entropy"] / math.log(node["articles"])
            if node["articles"] > 1
            else 1.0
        )
        subtree_weight = _ATTENUATION ** node["n_styles"]
        composite = (1 - subtree_weight) * style_score * weights[
            i
        ] + subtree_weight * weighted_sums[i] / sizes[i]
        is_leaf = sizes[i] == chars[i]
        is_content[i] = (
            weights[i] > 0 and max(text_scores[i], composite * is_leaf) >= threshold
        )
        if i:
            sizes[parents[i]] += sizes[i]
            weighted_sums[parents[i]] += composite * sizes[i]
    return is_content


def _site_key() -> Column:
    host = regexp_extract(
        lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)", 1
    )
    return xxhash64(coalesce(host, lit("")))


def _drop_html() -> Column:
    return col("carried").dropFields("html")


def _parse_html(trust_markup: bool) -> Column:
    def parse_page(html: str | None) -> dict:
        page = Page(html or "")
        longest_index = max(range(len(page.nodes)), key=lambda i: page.nodes[i].chars)
        return {
            "article": _hash(
                [
                    text
                    for node_index, text in page.blocks
                    if node_index == longest_index
                ]
            ),
            "paths": [node.path for node in page.nodes],
            "parents": [node.parent for node in page.nodes],
            "styles": [_hash(node.style) for node in page.nodes],
            "chars": [node.chars for node in page.nodes],
            "credits": page.credits() if trust_markup else [1.0] * len(page.nodes),
            "in_article": [trust_markup and node.in_article for node in page.nodes],
            "owners": [node_index for node_index, _ in page.blocks],
            "blocks": [text for _, text in page.blocks],
        }

    @arrow_udf(_PAGE_SCHEMA)
    def parse_pages_udf(batch: pa.Array) -> pa.Array:
        arrow_type = pa.scalar(parse_page("sample")).type
        chunks = (
            batch[start : start + _PAGE_BATCH_SIZE].to_pylist()
            for start in range(0, len(batch), _PAGE_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [pa.array(map(parse_page, chunk), arrow_type) for chunk in chunks]
        )

    return parse_pages_udf("html")


def _hash(texts: Sequence[str]) -> int:
    return xxh3_64_intdigest("\n".join(texts).encode()) >> 1
