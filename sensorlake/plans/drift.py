"""Schema drift: profile the attributes the firmware sends and promote them to typed columns."""

import operator
from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    count,
    count_distinct,
    element_at,
    explode,
    inline,
    lit,
    map_keys,
    map_values,
    reverse,
    struct,
    transform,
    when,
)

from sensorlake.functions import payload, stock_layout
from sensorlake.functions.evaluation import evaluate_once, bind_once
from sensorlake.operators.decode import VIEW_FIELDS, payload_text
from sensorlake.operators.records import deduplicate_records
from sensorlake.schemas import ARRIVAL_COLUMN, RECORD_KEY
from sensorlake.session import new_scratch_path
from sensorlake.sources.datasets import load
from sensorlake.sources.lake import arrival_date_partitioning
from sensorlake.sources.table import Table


class AttributeSpec(NamedTuple):
    """The JSON path of a payload attribute and the function that converts it to a typed column."""

    path: tuple[str, ...]
    typed: Callable[[Column], Column]


def _parse_number(value: Column) -> Column:
    return payload.as_double(value, quoted=False)


NEWER_ATTRIBUTES = {
    "battery": AttributeSpec(("battery",), _parse_number),
    "firmware": AttributeSpec(("firmware",), payload.as_string),
    "latitude": AttributeSpec(("gps", "lat"), _parse_number),
    "longitude": AttributeSpec(("gps", "lon"), _parse_number),
}


def _payload_signature(json_text: Column) -> Column:
    """Return a struct of a JSON object's member names (``names``) and type tags (``marks``), in source order."""

    def build_signature(members: Column) -> Column:
        type_tags = transform(map_values(members), payload.type_mark)
        return struct(map_keys(members).alias("names"), type_tags.alias("marks"))

    return bind_once(payload.parse_all_members(json_text), build_signature)


def attribute_census(log: DataFrame) -> DataFrame:
    """Return record count, producer count and first/last seen times per top-level attribute and JSON type.

    Each producer uses only a few payload layouts, so records are pre-aggregated by layout and only
    the layouts are exploded into members. The stock firmware's layout is known and skips parsing.
    """
    json_text = payload_text()
    is_stock = col("is_stock")
    records = deduplicate_records(
        log.withColumn(
            "is_stock", stock_layout.matches_layout(json_text, further_members=False)
        ),
        ARRIVAL_COLUMN,
        "partition_key",
        is_stock,
        when(~is_stock, _payload_signature(json_text)).alias("layout"),
    )
    layout = when(
        is_stock, _payload_signature(lit(stock_layout.SAMPLE_PAYLOAD))
    ).otherwise(col("layout"))
    # Index from the end so that the last occurrence of a duplicate key determines the type.
    last_index = -array_position(reverse("names"), col("name")).cast("int")
    return (
        records.groupBy("partition_key", is_stock, "layout")
        .agg(
            count("*").alias("records"),
            F.min(ARRIVAL_COLUMN).alias("first"),
            F.max(ARRIVAL_COLUMN).alias("last"),
        )
        .select("*", inline(array(layout)))
        .withColumn("name", explode(array_distinct("names")))
        .groupBy(
            payload.as_string(col("name")).alias("attribute"),
            payload.json_type(element_at("marks", last_index)).alias("json_type"),
        )
        .agg(
            F.sum("records").alias("record_count"),
            count_distinct("partition_key").alias("key_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn("in_view", col("attribute").isin(*VIEW_FIELDS))
    )


def with_attributes(
    view: DataFrame, attributes: Mapping[str, AttributeSpec]
) -> DataFrame:
    """Add one typed column per attribute, parsing ``raw_payload`` only once.

    Parsing is skipped for payloads that contain neither an attribute name nor an escape sequence
    that could encode one.
    """

    def extract_attribute(attribute: AttributeSpec) -> Column:
        value = payload.get_member(col("members"), attribute.path[0])
        for name in attribute.path[1:]:
            value = payload.get_member(
                payload.parse_nested_members(value, [name]), name
            )
        return attribute.typed(value)

    top_level_keys = sorted({attribute.path[0] for attribute in attributes.values()})
    json_text = col("raw_payload")
    needs_parsing = reduce(
        operator.or_, map(json_text.contains, [*top_level_keys, "\\"])
    )
    members = when(
        needs_parsing, payload.parse_named_members(json_text, top_level_keys)
    )
    return view.withColumn("members", evaluate_once(members)).select(
        *view.columns,
        *(
            extract_attribute(attribute).alias(name)
            for name, attribute in attributes.items()
        )
    )


def write_widened_view(
    view: DataFrame,
    path: str,
    attributes: Mapping[str, AttributeSpec] = NEWER_ATTRIBUTES,
) -> Table:
    """Write ``view`` with the added attribute columns to ``path``, overwriting any previous output."""
    widened = with_attributes(view, attributes)
    table = Table(view.sparkSession, path, widened.schema, arrival_date_partitioning())
    table.overwrite(widened)
    return table


def payload_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the attributes and value types in the log, with their producer counts and first-seen times.

    Returns one row per top-level attribute and JSON type. ``in_view`` indicates whether the hot view
    has a column for the attribute.
    """
    return attribute_census(load(spark, data_dir, "sensor_log"))


def view_promote_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add battery, firmware and position columns to the hot view and backfill them for existing rows.

    Returns one row per stored row. A new column is null unless the payload contains the attribute
    with the expected JSON type.
    """
    view = load(spark, data_dir, "stored_telemetry")
    widened_table = write_widened_view(view, new_scratch_path(spark, "widened-view"))
    return widened_table.read().select(*RECORD_KEY, "sensor_id", *NEWER_ATTRIBUTES)
