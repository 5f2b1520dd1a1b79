"""Extract the main text of web pages using wrappers inferred from all pages of the same host.

Each task aligns its input pages by host and layout. Only these partial wrappers are shuffled, and
they are merged in two stages, so a layout can have any number of pages. The layouts of a host are
then aligned so that rare layouts benefit from the others, and the result is pruned to the part that
each layout's pages can fill. Finally, each page is aligned with its layout's wrapper, and the text
in the article's slots is extracted.
"""

from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from sensorlake.llm.corpus import make_row_udf, to_valid_text, values
from sensorlake.llm.main_region import find_main_blocks
from sensorlake.llm.markup import layout_of, parse_page
from sensorlake.llm.url_filter import extract_host
from sensorlake.llm.wrappers import (
    Node,
    WrapperPruner,
    align,
    from_json,
    generalise,
    to_json,
)
from sensorlake.operators.lookup import join_lookup

_WRAPPER_SCHEMA = "host string, layout string, wrapper string"
_KEYS = ["host", "layout"]
_BUCKETS_PER_LAYOUT = 256
_WRAPPERS_PER_BATCH = 256


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer ``host``, ``layout`` and a JSON ``wrapper`` from the ``url`` and ``html`` of all pages with a host.

    Every page contributes, regardless of its size or the number of layouts on its host.
    """
    pages_with_host = pages.select(
        extract_host(col("url")).alias("host"), to_valid_text("html")
    ).filter("host != ''")
    wrappers = pages_with_host.mapInArrow(_align_pages, _WRAPPER_SCHEMA)
    salt = pmod(xxhash64("wrapper"), lit(_BUCKETS_PER_LAYOUT))
    for keys, merge_fn in (
        ([*_KEYS, salt], _align_wrappers),
        (_KEYS, _align_wrappers),
        (["host"], _merge_host_layouts),
    ):
        wrappers = (
            wrappers.repartition(*keys)
            .sortWithinPartitions(*_KEYS, "wrapper")
            .mapInArrow(merge_fn, _WRAPPER_SCHEMA)
        )
    return wrappers


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for every row, including duplicates.

    Character references are decoded, and blocks are joined in page order with whitespace collapsed
    to single spaces. Null or empty HTML yields an empty string. A page with no host, or no wrapper
    for its layout, is extracted using only its own markup.

    Args:
        wrappers: Output of ``infer_wrappers``. Inferred from ``pages`` by default.
    """
    pages_with_host = pages.select(
        "page_id",
        "url",
        extract_host(col("url")).alias("host"),
        to_valid_text("html").alias("html"),
    )
    keyed_df = pages_with_host.withColumn(
        "layout", make_row_udf(layout_of, "string")("html")
    )
    joined_df = join_lookup(
        keyed_df, infer_wrappers(pages) if wrappers is None else wrappers, _KEYS, "left"
    )
    return joined_df.select(
        "page_id",
        "url",
        make_row_udf(main_text, "string")("html", "wrapper").alias("text"),
    )


def main_text(source: str, wrapper: str | None = None) -> str:
    page, texts = parse_page(source)
    aligned = align(from_json(wrapper), page) if wrapper else page
    return " ".join(texts[block] for block in find_main_blocks(aligned))


def _align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wrappers: dict[tuple[str, str], Node] = {}
        for host, source in zip(*map(values, batch.columns)):
            page, _ = parse_page(source, keep_blocks=False)
            if page.children:
                key = host, layout_of(source)
                wrappers[key] = align(wrappers[key], page) if key in wrappers else page
        yield from _to_record_batches(iter(wrappers.items()))


def _align_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each layout's wrappers in one streaming pass. Input must be sorted by host and layout."""
    return _to_record_batches(
        (key, generalise(from_json(wrapper) for *_, wrapper in layout_rows))
        for key, layout_rows in groupby(_iter_rows(batches), key=lambda row: row[:2])
    )


def _merge_host_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge all wrappers of a host, then prune the result to each of its layouts."""

    def iter_merged_wrappers() -> Iterator[tuple[tuple[str, str], Node]]:
        for host, host_rows in groupby(_iter_rows(batches), key=lambda row: row[0]):
            _, layouts, wrappers = zip(*host_rows)
            pruner = WrapperPruner(generalise(map(from_json, wrappers)))
            yield from (
                ((host, layout), pruner.within(set(layout.split(" "))))
                for layout in layouts
            )

    return _to_record_batches(iter_merged_wrappers())


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*map(values, batch.columns)))


def _to_record_batches(
    wrappers: Iterator[tuple[tuple[str, str], Node]],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(wrappers, _WRAPPERS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_KEYS, key), wrapper=to_json(node)) for key, node in chunk]
        )
