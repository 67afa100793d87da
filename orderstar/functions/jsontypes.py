"""Strict reading of texts that should be one JSON object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A JSON object's text opens with "{"; only these blanks may stand before it.
OBJECT_OPEN_PATTERN = r"^[ \t\n\r]*\{"
STRICT_JSON = {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_json_object(df: DataFrame, text: str, fields: str, out: str) -> DataFrame:
    """Add ``out``: the ``fields`` (DDL) of a text that is exactly one JSON object, else NULL.

    The parser stops after the first value, so the text is put into an array
    with a field behind it: text after the object then breaks the whole.
    """
    whole = F.concat(F.lit('{"value":['), F.col(text), F.lit('],"end":1}'))
    parsed = df.withColumn("_json", F.from_json(
        whole, f"value array<struct<{fields}>>, end int, _corrupt string", STRICT_JSON))
    good = (F.col("_json._corrupt").isNull() & (F.col("_json.end") == 1) & (F.size("_json.value") == 1)
            & F.col(text).rlike(OBJECT_OPEN_PATTERN))
    return parsed.withColumn(out, F.when(good, F.get("_json.value", F.lit(0)))).drop("_json")
