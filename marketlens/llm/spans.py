"""Marked ranges of texts: kind, start and end in code points, end exclusive."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import text_slices

_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))
_SPARK = "array<struct<kind:string,start:bigint,end:bigint,base:boolean>>"


def with_spans(documents: DataFrame, find: Callable[[str], list[tuple[str, int, int, bool]]], text: str = "text") -> DataFrame:
    """Adds the column ``spans`` with what ``find`` returns for each text; a null text counts as empty."""
    documents = documents.drop("spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _ in text_slices(batch, text):
                found = [[dict(zip(("kind", "start", "end", "base"), s)) for s in find(t)] if t else [] for t in rows.column(text).to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, _ARROW)], names=[*rows.schema.names, "spans"])

    return documents.mapInArrow(run, documents.selectExpr("*", f"cast(array() as {_SPARK}) as spans").schema)


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def span_report(found: DataFrame, kinds: Sequence[str], key: str = "doc_id") -> DataFrame:
    """Per document the number of base spans of each kind, their digest, and all spans."""
    base = F.filter("spans", lambda s: s.base)
    counts = [F.expr(f"cast(size(filter(spans, s -> s.base and s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in kinds]
    return found.select(key, *counts, F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))
