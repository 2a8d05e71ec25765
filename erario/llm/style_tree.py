"""Main-text extraction with a site style tree (Yi, Liu and Li, 2003).

The block trees of a host's pages are merged: elements on the same path become one node. A node's
importance is its entropy across pages, measured on layout for a presentation node and on text for
a content node. Low-importance branches are treated as the site's template and removed from each
page.

Trees are merged by aggregating hashes per node, so a host of any size is spread over all tasks
without shuffling pages. Entropy cannot detect boilerplate that differs on every page, such as ads
and reader comments, or any boilerplate on a host with few pages. Those cases rely on page markup.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from erario.llm import batches
from erario.llm.html_blocks import Element, Page
from erario.operators.projection import unique_column_name
from erario.operators.skew import lookup_join
from erario.sources.workspace import IterationCheckpointer, materialize

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"0" * 9)
# An element's own text is a child content node, whose path is the element's with this bit flipped.
CONTENT = 1
ROOT = 0
# A feature is a text block, or a node's layout with its subtree's character count. ``digest``
# hashes the host and full HTML; ``page`` is shared by all pages with the same article text.
FEATURE_SCHEMA = """
    host long, digest long, page long, node long, parent long,
    is_layout boolean, feature long, chars long
"""
RESULT_SCHEMA = "text string, n_chars long, n_blocks long, n_template_blocks long"


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for classifying a branch as template.

    A node is scored if it appears on at least ``min_pages`` distinct pages, regardless of host
    size; rarer nodes count as fully important. A branch is template if its importance is below
    ``max_importance`` and its share of the host's varying content is below ``max_information``.
    ``attenuation`` weights a node's children against its own layout, once per distinct layout.
    """

    min_pages: int = 4
    max_importance: float = 0.5
    max_information: float = 0.2
    attenuation: float = 0.9


def extract_text(pages: DataFrame, rules: TemplateRules = TemplateRules()) -> DataFrame:
    """Add the main ``text`` of each row's full ``html``, joining blocks with a single space.

    Also adds ``n_chars``, ``n_blocks`` and ``n_template_blocks``. Null or empty HTML yields an
    empty string. A page whose ``url`` is null or has no host is not assigned to a site.
    Pages with the same article count once, so duplicates do not cause it to be treated as template.
    Article titles are always kept. See the package documentation for other edge cases.
    """

    def prune_pages(htmls, templates):
        pairs = zip(htmls.to_pylist(), templates.to_pylist())
        return list(
            zip(*(_prune(Page(html), template or []) for html, template in pairs))
        )

    features = materialize(_build_feature_table(pages))
    branches = _find_template_branches(_score_nodes(features, rules), rules)
    template_nodes = lookup_join(
        features.filter("is_layout"), branches, ["host", "node"], "left_semi"
    )
    templates = template_nodes.groupBy("digest").agg(
        F.collect_set("node").alias("paths")
    )
    template_col = unique_column_name(pages, "template")
    joined = batches.join_lookup(pages, _page_digest(), templates, template_col)
    inputs = [batches.sanitize_text("html"), template_col]
    return batches.with_computed(joined, inputs, prune_pages, RESULT_SCHEMA).drop(
        template_col
    )


def build_style_trees(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return the scored nodes of all hosts, each with its own ``importance`` from 0 to 1.

    For a node on ``m`` pages, importance is the base-``m`` entropy of its layouts or, for a content
    node, one minus the mean base-``m`` entropy of its text blocks across pages.
    """
    return _score_nodes(_build_feature_table(pages), rules)


def _build_feature_table(pages: DataFrame) -> DataFrame:
    inputs = pages.select(batches.sanitize_text("html"), _host_hash(), _page_digest())
    pages_with_host = inputs.toDF("html", "host", "digest").dropna(subset="host")
    return batches.flat_map_chunks(pages_with_host, _features_of_pages, FEATURE_SCHEMA)


def _score_nodes(features: DataFrame, rules: TemplateRules) -> DataFrame:
    if rules.min_pages < 2:
        raise ValueError("a node can only be judged on two or more pages")
    n = F.col("n")
    chars = F.col("chars")
    is_layout = F.col("is_layout")
    nodes = materialize(
        features.groupBy("host", "node", "parent", "is_layout", "feature", "page")
        .agg(F.max("chars").alias("chars"))
        .groupBy("host", "node", "parent", "is_layout", "feature")
        .agg(F.count("*").alias("n"), F.sum("chars").alias("chars"))
        .groupBy("host", "node", "parent")
        .agg(
            F.sum(F.when(is_layout, n)).alias("n_pages"),
            F.count_if(is_layout).alias("n_layouts"),
            F.sum(F.when(is_layout, chars)).alias("chars"),
            F.sum(F.when(is_layout, n * F.ln(n))).alias("layout_sum"),
            F.sum(F.when(~is_layout, chars * F.ln(n))).alias("text_sum"),
        )
        .filter(F.col("n_pages") >= rules.min_pages)
    )
    mean_log_count = F.coalesce(
        F.col("text_sum") / chars, F.col("layout_sum") / F.col("n_pages")
    )
    return (
        nodes.withColumn("importance", F.round(1 - mean_log_count / F.ln("n_pages"), 9))
        .withColumn("is_content", F.col("text_sum").isNotNull())
        .drop("layout_sum", "text_sum")
    )


def _host_hash() -> Column:
    host = F.lower(F.regexp_extract(F.col("url").cast("string"), HOST_PATTERN, 1))
    return F.when(host != "", F.xxhash64(host))


def _page_digest() -> Column:
    return F.xxhash64(_host_hash(), batches.sanitize_text("html"))


def _extract_page_features(page: Page) -> Iterator[tuple[int, ...]]:
    """Yield the page's ``FEATURE_SCHEMA`` rows, without ``host`` and ``digest``."""
    article_hash = xxh3_64_intdigest(
        " ".join(block.text for block in page.article_blocks()).encode()
    )
    parents = {ROOT: ROOT}
    children = defaultdict(set)
    chars = defaultdict(int)
    seen = set()
    for block in page.blocks:
        path = block.element.path
        feature = xxh3_64_intdigest(block.text.encode().translate(DIGITS_TO_ZERO), path)
        if feature not in seen:
            seen.add(feature)
            parents[path ^ CONTENT] = path
            chars[path ^ CONTENT] += len(block.text)
            yield article_hash, path ^ CONTENT, path, False, feature, len(block.text)
    element_parents = {
        element.path: element.parent.path for element in page.elements[1:]
    }
    parents |= element_parents
    for node in [*chars, *reversed(element_parents), ROOT]:
        if chars[node]:
            yield article_hash, node, parents[node], True, sum(
                children[node]
            ) % 2**64, chars[node]
            children[parents[node]].add(node)
            chars[parents[node]] += chars[node]


def _features_of_pages(
    htmls: pa.Array, hosts: pa.Array, digests: pa.Array
) -> batches.Columns:
    features = [list(_extract_page_features(Page(html))) for html in htmls.to_pylist()]
    rows = np.array(
        [row for page_rows in features for row in page_rows], np.uint64
    ).reshape(-1, 6)
    page_idx = np.repeat(np.arange(len(features)), list(map(len, features)))
    return hosts.take(page_idx), digests.take(page_idx), *rows.view(np.int64).T.copy()


def _find_template_branches(nodes: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the ``host`` and ``node`` of each template branch."""
    branches = _aggregate_branches(_compute_node_contributions(nodes, rules))
    roots = branches.filter(F.col("node") == ROOT).select(
        "host", F.col("information").alias("all")
    )
    # Round so that floating-point summation order cannot affect the threshold comparisons.
    importance = F.round(F.col("weighted") / F.col("chars"), 9)
    information_share = F.round(F.try_divide("information", "all"), 9)
    candidates = lookup_join(
        branches.filter(importance < rules.max_importance), roots, ["host"], "inner"
    )
    return candidates.filter(information_share < rules.max_information).select(
        "host", "node"
    )


def _compute_node_contributions(nodes: DataFrame, rules: TemplateRules) -> DataFrame:
    """Compute each node's own contribution to its branch's ``information`` and ``weighted``.

    ``weighted`` is the branch's importance times its character count. The children's ``weighted``
    values contribute to it scaled by the node's ``weight``.
    """
    chars = F.col("chars")
    importance = F.col("importance")
    is_content = F.col("is_content")
    has_parent = F.col("node") != ROOT
    by_parent = nodes.filter(has_parent).groupBy("host", F.col("parent").alias("node"))
    child_totals = by_parent.agg(F.sum("chars").alias("judged_chars"))
    unscored_chars = F.greatest(chars - F.zeroifnull("judged_chars"), F.lit(0))
    weight = F.when(is_content, 0.0).otherwise(F.pow(rules.attenuation, "n_layouts"))
    return nodes.join(child_totals, ["host", "node"], "left").select(
        *("host", "node", "chars"),
        F.when(has_parent, F.col("parent")).alias("ancestor"),
        weight.alias("weight"),
        ((1 - weight) * importance * chars + weight * unscored_chars).alias("weighted"),
        F.when(is_content, importance * chars)
        .otherwise(unscored_chars)
        .alias("information"),
    )


def _aggregate_branches(contributions: DataFrame) -> DataFrame:
    """Aggregate ``weighted`` and ``information`` bottom-up for nodes reachable from a root.

    Uses pointer jumping: each iteration adds a node's sums to its ``ancestor``, then points the node
    at that ancestor's ancestor. The levels covered double, so depth ``d`` takes ``log2(d)`` iterations.
    ``factor`` is the product of the weights above a node, up to and including its ancestor's.
    """
    ancestor = F.col("ancestor")
    checkpointer = IterationCheckpointer()
    pending_count_expr = F.count(ancestor)

    def with_ancestors(nodes, *columns):
        ancestors = nodes.select("host", "node", F.struct(*columns)).toDF(
            "host", "ancestor", "above"
        )
        joined = lookup_join(nodes, ancestors, ["host", "ancestor"])
        return joined.filter(ancestor.isNull() | F.col("above").isNotNull())

    initial_nodes = with_ancestors(contributions, "weight").withColumn(
        "factor", F.col("above.weight")
    )
    nodes, n_pending = checkpointer.store_and_measure(
        initial_nodes.drop("above", "weight"), pending_count_expr
    )
    while n_pending:
        descendant_sums = nodes.groupBy("host", ancestor.alias("node")).agg(
            F.sum(F.col("factor") * F.col("weighted")).alias("more_weighted"),
            F.sum("information").alias("more_information"),
        )
        joined = with_ancestors(nodes, "ancestor", "factor").join(
            descendant_sums, ["host", "node"], "left"
        )
        next_nodes = joined.select(
            *("host", "node", "chars", "above.ancestor"),
            (F.col("factor") * F.col("above.factor")).alias("factor"),
            (F.col("weighted") + F.zeroifnull("more_weighted")).alias("weighted"),
            (F.col("information") + F.zeroifnull("more_information")).alias(
                "information"
            ),
        )
        nodes, n_pending = checkpointer.store_and_measure(
            next_nodes, pending_count_expr
        )
    return nodes


def _prune(page: Page, template_paths: list[int]) -> tuple[str, int, int, int]:
    paths, removed = {path % 2**64 for path in template_paths}, set()
    for element in page.elements:
        # Articles do not inherit removal, since a rare one may be nested in a template branch.
        if element.path in paths or (
            element.parent in removed and not element.tag.is_article
        ):
            removed.add(element)
    removed |= {element for element in page.elements if element.path ^ CONTENT in paths}
    text = " ".join(
        block.text
        for block in page.article_blocks()
        if block.element not in removed or _is_title(block.element)
    )
    return (
        text,
        len(text),
        len(page.blocks),
        sum(block.element in removed for block in page.blocks),
    )


def _is_title(element: Element) -> bool:
    if element.tag.name != "h1":
        return False
    container = (
        element.parent.parent if element.parent.tag.is_header else element.parent
    )
    return container.tag.is_article
