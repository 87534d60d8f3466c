"""Reading tables kept as CSV files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BYTE_ORDER_MARK = "﻿"


def read_csv_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Load UTF-8 CSV files with a header row, each with or without a byte order mark.

    Quoted cells may hold commas, line breaks and doubled quotes. An empty cell is
    null and a quoted empty one is empty text; nothing else is read as null, and
    no white space is trimmed. Columns are found by name and cast to ``schema``;
    a missing column or a value of another type is an error. Without a schema every
    column is text.
    """
    text = (
        spark.read.option("header", True).option("encoding", "UTF-8").option("multiLine", True)
        .option("quote", '"').option("escape", '"').option("maxCharsPerColumn", -1)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        # The parser turns empty cells into this text and then into nulls, so no cell may hold it.
        .option("nullValue", uuid.uuid4().hex).option("emptyValue", "")
        .option("mode", "FAILFAST").csv(path)
    )
    text = text.toDF(*[c.removeprefix(BYTE_ORDER_MARK) for c in text.columns])
    if schema is None:
        return text
    fields = T.StructType.fromDDL(schema).fields
    return text.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in fields])
