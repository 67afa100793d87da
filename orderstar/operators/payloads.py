"""Which fields landed records carry, and of which JSON type, from load to load."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELD_COUNTS = "entity string, load_id bigint, path string, json_type string, records bigint"
JSON_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def json_fields(text: str | None) -> set[tuple[str, str]] | None:
    """Path and type of every value inside a JSON object; None for any other text.

    Keys are joined by dots and ``[]`` stands for the elements of an array. Of a
    key repeated within one object the last value counts.
    """
    try:
        record = json.loads(text or "", parse_int=float, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(record, dict):
        return None
    found, waiting = set(), list(record.items())
    while waiting:
        path, value = waiting.pop()
        found.add((path.encode("utf-8", "replace").decode(), JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            waiting += [(f"{path}.{key}", inner) for key, inner in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", inner) for inner in value]
    return found


def field_counts(feed: DataFrame) -> DataFrame:
    """Lines by ``entity``, ``load_id``, ``path`` and ``json_type``; the row without a path counts all JSON objects.

    Lines are counted within each batch before they are shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for entity, load_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                fields = json_fields(text)
                counts[entity, load_id, None, None] += fields is not None
                counts.update((entity, load_id, *field) for field in fields or ())
            rows = [(*key, n) for key, n in counts.items()]
            columns = zip(*rows, strict=True) if rows else [()] * 5
            types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["entity", "load_id", "path", "json_type", "records"])

    counted = feed.select("entity", "load_id", "payload").mapInArrow(count, FIELD_COUNTS)
    return counted.groupBy("entity", "load_id", "path", "json_type").agg(F.sum("records").alias("records"))


def payload_drift(counts: DataFrame) -> DataFrame:
    """Per load, each field and type that occurred so far, with its records and their share of the load's objects.

    A field that is gone has 0 records; a load without any JSON object has no
    share. ``counts`` come from ``field_counts`` and are read twice, so pass a written table.
    """
    loads = counts.filter(F.col("path").isNull()).groupBy("entity").agg(
        F.collect_list(F.struct("load_id", F.col("records").alias("objects"))).alias("loads"))
    fields = counts.filter(F.col("path").isNotNull()).groupBy("entity", "path", "json_type").agg(
        F.min("load_id").alias("first"), F.map_from_entries(F.collect_list(F.struct("load_id", "records"))).alias("by_load"))
    # One row per entity, with an element per load.
    listed = fields.join(F.broadcast(loads), "entity").select(
        "entity", "path", "json_type", "by_load",
        F.explode(F.filter("loads", lambda load: load["load_id"] >= F.col("first"))).alias("load"))
    records = F.coalesce(F.try_element_at("by_load", F.col("load.load_id")), F.lit(0))
    return listed.select("entity", "load.load_id", "path", "json_type", records.alias("records"),
                         F.when(F.col("load.objects") > 0, records / F.col("load.objects")).alias("share"))
