"""Extract the main text of web pages using wrappers inferred from all pages of each host.

Tasks first pre-aggregate pages by host and shape. The distinct shapes of each layout are then
aligned in buckets (the ``share`` column), and each host's buckets are merged. Shapes that do not
fit a wrapper start a new one, so every page contributes to exactly one wrapper, which is later used
to extract it. Inference never shuffles raw pages, large hosts are spread across many tasks, and
results are independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.arrays import Batches, rebatch
from starloom.llm.article import MIN_TEMPLATE_VISITS, find_article_blocks
from starloom.llm.corpus import stored, sanitize_text
from starloom.llm.wrappers import (
    Term,
    dumps,
    generalise,
    infer_wrapper,
    loads,
    exceeds_growth_limit,
    hash_label_paths,
    read_page,
    hash_page_shape,
)
from starloom.operators.joins import (
    lookup_join,
    skew_aware_join,
    semi_join_keys,
    without_keys,
)

_SHAPES_PER_SHARE = 512
_SHAPES_PER_WRAPPER = 2**16
# Size limits apply only once a wrapper has this many pages, which it needs to detect static content.
_MIN_PAGES = 16
_SHAPES_PER_BATCH = 1024
_MAX_BATCH_BYTES = 2**20
_HASHES_TYPE = pa.list_(pa.int64())
_SHAPE_WRAPPERS_SCHEMA = pa.schema(
    {"host": pa.string(), "shape": pa.int64(), "wrapper": pa.string()}
)
_SHAPES_SCHEMA = pa.schema(
    [*_SHAPE_WRAPPERS_SCHEMA, ("pages", pa.int64()), ("paths", _HASHES_TYPE)]
)
_CLUSTERS_SCHEMA = pa.schema(
    [
        *_SHAPE_WRAPPERS_SCHEMA,
        ("shapes", _HASHES_TYPE),
        ("outline", _HASHES_TYPE),
        ("is_full", pa.bool_()),
    ]
)


class _Cluster(NamedTuple):
    """A wrapper, the page shapes merged into it, and the outline of the first shape."""

    wrapper: Term
    shapes: list[int]
    outline: list[int] | None

    def plus(self, other: _Cluster) -> _Cluster:
        merged = generalise(self.wrapper, other.wrapper)
        return _Cluster(merged, self.shapes + other.shapes, self.outline)


def extract_host(url_col: str) -> Column:
    """Extract the lowercase host from a URL column, or null if there is none."""
    host = F.regexp_extract(
        url_col, r"^\s*(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return F.nullif(F.lower(host), F.lit("")).alias("host")


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a ``wrapper`` per ``host`` and ``cluster`` from all pages matching its ``shapes``.

    ``wrapper`` and ``shapes`` are JSON strings. A host has a single cluster unless its pages are
    too varied for one wrapper.
    """
    shapes = _with_layouts(
        _distinct_shapes(pages.select(extract_host("url"), _sanitized_html()))
    )
    partial_clusters = _merge_clusters_by_layout(
        shapes.withColumn("shapes", F.array("shape"))
    )
    clusters = _merge_clusters_by_layout(
        partial_clusters.withColumn("share", F.when(F.col("is_full"), F.col("shape")))
    )
    return clusters.selectExpr(
        "host", "shape AS cluster", "to_json(shapes) AS shapes", "wrapper"
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the article ``text`` extracted from ``html``.

    The text contains the headline and article blocks, one per line, with entities decoded and
    whitespace collapsed. It is empty if there is no article or ``html`` is null. ``wrappers`` may
    come from an earlier crawl; by default they are inferred from ``pages``. Each page is fully
    aligned with the wrapper that includes its shape, falling back to its host's nearest wrapper.
    Pages without a host or wrapper are extracted on their own. Duplicate rows are preserved, and
    other columns are ignored.
    """
    should_infer = wrappers is None
    wrappers = stored(infer_wrappers(pages) if should_infer else wrappers, "wrappers")
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        extract_host("url"),
        _sanitized_html(),
    )
    multi_cluster_hosts = (
        wrappers.groupBy("host").count().where("count > 1").select("host")
    )
    if multi_cluster_hosts.isEmpty():
        return _extract_with_wrappers(rows, wrappers, ["host"])
    # Computing a page's shape takes an extra parse, so only do it for hosts with multiple clusters.
    host_results = _extract_with_wrappers(
        without_keys(rows, multi_cluster_hosts),
        without_keys(wrappers, multi_cluster_hosts),
        ["host"],
    )
    rows = semi_join_keys(rows, multi_cluster_hosts)
    wrappers = semi_join_keys(wrappers, multi_cluster_hosts)
    exploded_shapes = F.explode(F.from_json("shapes", "array<long>"))
    cluster_lookup = wrappers.select("host", exploded_shapes.alias("shape"), "cluster")
    if not should_infer:
        unseen_shapes = without_keys(
            _distinct_shapes(rows), cluster_lookup.drop("cluster")
        )
        cluster_lookup = cluster_lookup.unionByName(
            _find_nearest_clusters(unseen_shapes, wrappers)
        )
    shape_udf = F.udf(
        lambda html: hash_page_shape(read_page(html, numbered=False)[0]), "long"
    )
    with_shape = rows.withColumn("shape", shape_udf("text"))
    with_cluster = lookup_join(
        with_shape, stored(cluster_lookup, "routes"), ["host", "shape"]
    )
    return host_results.unionByName(
        _extract_with_wrappers(with_cluster, wrappers, ["host", "cluster"])
    )


def _sanitized_html() -> Column:
    return sanitize_text("html").alias("text")


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _rows_to_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    while chunk := list(islice(rows, _SHAPES_PER_BATCH)):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk), schema.types)), schema=schema
        )


def _distinct_shapes(pages: DataFrame) -> DataFrame:
    """Aggregate by ``host`` and ``shape`` into a ``wrapper``, ``pages`` count and ``paths``."""

    def merge_partials(batches: Batches) -> Iterator[tuple]:
        for key, group in groupby(_rows(batches), itemgetter("host", "shape")):
            wrapper = infer_wrapper(loads(row["wrapper"]) for row in group)
            yield *key, dumps(wrapper), wrapper.visits, hash_label_paths(wrapper)

    pages_with_host = pages.select("host", "text").where("host IS NOT NULL")
    partials = pages_with_host.mapInArrow(
        _aggregate_shapes, from_arrow_schema(_SHAPE_WRAPPERS_SCHEMA)
    )
    sorted_partials = partials.repartition("host", "shape").sortWithinPartitions(
        "host", "shape"
    )
    shapes = sorted_partials.mapInArrow(
        lambda batches: _rows_to_batches(merge_partials(batches), _SHAPES_SCHEMA),
        from_arrow_schema(_SHAPES_SCHEMA),
    )
    return stored(shapes, "shapes")


def _aggregate_shapes(batches: Batches) -> Batches:
    def compute_partials() -> Iterator[tuple[str, int, str]]:
        wrappers: dict[tuple[str, int], Term] = {}
        for batch in rebatch(batches, _MAX_BATCH_BYTES):
            for host, html in zip(batch["host"].to_pylist(), batch["text"].to_pylist()):
                page, _ = read_page(html, numbered=False)
                key = host, hash_page_shape(page)
                wrappers[key] = (
                    generalise(wrappers[key], page) if key in wrappers else page
                )
            if len(wrappers) > _SHAPES_PER_BATCH:
                yield from ((*key, dumps(wrapper)) for key, wrapper in wrappers.items())
                wrappers.clear()
        yield from ((*key, dumps(wrapper)) for key, wrapper in wrappers.items())

    return _rows_to_batches(compute_partials(), _SHAPE_WRAPPERS_SCHEMA)


def _with_layouts(shapes: DataFrame) -> DataFrame:
    """Add a ``share`` bucket key that groups shapes by layout, and an ``outline`` sort key.

    The outline lists a shape's paths by descending frequency within the host, excluding those too
    rare to belong to a template. The last path identifies the layout. Layouts with many shapes are
    salted across multiple buckets.
    """
    paths = shapes.select("host", "shape", "pages", F.explode("paths").alias("path"))
    path_counts = paths.groupBy("host", "path").agg(
        F.sum("pages").alias("seen"), F.count("*").alias("n")
    )
    frequent_paths = path_counts.where(F.col("seen") >= MIN_TEMPLATE_VISITS)
    ranked = F.sort_array(
        F.collect_list(F.struct("seen", "path", "n")), asc=False
    ).alias("ranked")
    layouts = (
        skew_aware_join(paths, frequent_paths, ["host", "path"])
        .groupBy("host", "shape")
        .agg(ranked)
    )
    rarest = F.element_at("ranked", -1)
    bucket_key = F.xxhash64(
        rarest["path"], F.pmod("shape", F.ceil(rarest["n"] / _SHAPES_PER_SHARE))
    )
    return skew_aware_join(shapes, layouts, ["host", "shape"], "left").select(
        *_SHAPE_WRAPPERS_SCHEMA.names,
        bucket_key.alias("share"),
        F.col("ranked.path").alias("outline"),
    )


def _merge_clusters_by_layout(clusters: DataFrame) -> DataFrame:
    """Merge clusters per host and bucket within size limits, keying each by its first shape."""

    def merge_groups(batches: Batches) -> Iterator[tuple]:
        for (host, _), group in groupby(_rows(batches), itemgetter("host", "share")):
            parsed = (
                _Cluster(loads(row["wrapper"]), row["shapes"], row["outline"])
                for row in group
            )
            for (wrapper, shapes, outline), is_full in _merge_adjacent_clusters(parsed):
                yield host, shapes[0], dumps(wrapper), shapes, outline, is_full

    partitioned = clusters.repartition("host", "share")
    return partitioned.sortWithinPartitions(
        "host", "share", "outline", "shape"
    ).mapInArrow(
        lambda batches: _rows_to_batches(merge_groups(batches), _CLUSTERS_SCHEMA),
        from_arrow_schema(_CLUSTERS_SCHEMA),
    )


def _merge_adjacent_clusters(
    clusters: Iterator[_Cluster],
) -> Iterator[tuple[_Cluster, bool]]:
    """Merge adjacent clusters, splitting at size limits, and flag whether any limit was hit."""
    previous, current = None, next(clusters)
    for cluster in clusters:
        merged = current.plus(cluster)
        exceeds_limit = exceeds_growth_limit(merged.wrapper, current.wrapper)
        exceeds_limit |= len(merged.shapes) > _SHAPES_PER_WRAPPER
        if exceeds_limit and current.wrapper.visits >= _MIN_PAGES:
            if previous:
                yield previous, True
            previous, current = current, cluster
        else:
            current = merged
    if not previous:
        yield current, False
    elif current.wrapper.visits < _MIN_PAGES:
        yield previous.plus(current), True
    else:
        yield from ((previous, True), (current, True))


def _find_nearest_clusters(shapes: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Match each shape to a ``cluster`` on the shared path that occurs in the fewest clusters."""
    paths_udf = F.udf(lambda wrapper: hash_label_paths(loads(wrapper)), "array<long>")
    cluster_paths = wrappers.select(
        "host", "cluster", F.explode(paths_udf("wrapper")).alias("path")
    )
    candidate = F.struct(
        F.count("*").alias("n"), F.min("cluster").alias("cluster")
    ).alias("choice")
    shape_paths = shapes.select("host", "shape", F.explode("paths").alias("path"))
    candidates = skew_aware_join(
        shape_paths,
        cluster_paths.groupBy("host", "path").agg(candidate),
        ["host", "path"],
    )
    return candidates.groupBy("host", "shape").agg(
        F.min("choice")["cluster"].alias("cluster")
    )


def _extract_with_wrappers(
    pages: DataFrame, wrappers: DataFrame, join_keys: list[str]
) -> DataFrame:
    joined = lookup_join(pages, wrappers.select(*join_keys, "wrapper"), join_keys)
    return joined.mapInArrow(
        _extract_text_batches, "page_id BIGINT, url STRING, text STRING"
    )


def _extract_text_batches(batches: Batches) -> Batches:
    load_wrapper = lru_cache(maxsize=128)(loads)

    def extract_text(html: str, wrapper: str | None) -> str:
        page, blocks = read_page(html)
        aligned = generalise(load_wrapper(wrapper), page) if wrapper else page
        return "\n".join([blocks[index] for index in find_article_blocks(aligned)])

    for batch in rebatch(batches, _MAX_BATCH_BYTES, max_rows=256):
        texts = map(
            extract_text, batch["text"].to_pylist(), batch["wrapper"].to_pylist()
        )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
