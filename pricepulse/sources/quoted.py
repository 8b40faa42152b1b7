"""Quoted delimited files whose fields may hold line breaks, read by many tasks.

A line break ends a record only outside quotes, and whether a place is inside
depends on all quotes before it.  So the quotes of each block of a file are
counted first; running sums then tell for every block whether it begins inside
a quoted field.  With that, each task cuts its own blocks into records, and
only the few records that cross a block border are put together afterwards.
Where the quotes of every line pair up, each line is a record, and none of this is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pricepulse.session import stored
from pricepulse.sources.delimited import apply_schema

PIECES = "record string, file string, start long, continues boolean, opens boolean"


class UnpairedQuotesError(ValueError):
    """Raised when a file's quotes do not pair up, so that its records cannot be told apart."""


def _quotes(quote: str) -> Column:
    """How many quotes a line holds."""
    return F.length("value") - F.length(F.replace("value", F.lit(quote), F.lit("")))


def _blocks_begun_inside(lines: DataFrame, quote: str) -> set[tuple[str, int]]:
    """The blocks that begin inside a quoted field; there is at most one entry per line break in quotes at a border."""
    blocks = lines.groupBy("file", "start").agg(F.sum(_quotes(quote)).alias("quotes"))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    whole = F.sum("quotes").over(Window.partitionBy("file"))
    odd = (blocks.select("file", "start", (F.coalesce(before, F.lit(0)) % 2).alias("inside"), (whole % 2).alias("unpaired"))
           .where("inside = 1 OR unpaired = 1").collect())
    for row in odd:
        if row["unpaired"]:
            raise UnpairedQuotesError(f"the quotes in {row['file']} do not pair up")
    return {(row["file"], row["start"]) for row in odd}


def _block_records(lines: pa.Array, inside: bool, quote: str) -> tuple[pa.Array, list[str]]:
    """The records that end in ``lines``, the first of which may have begun before, and the lines left over."""
    after = (np.cumsum(pc.count_substring(lines, quote).to_numpy(zero_copy_only=False)) + inside) % 2
    ends = np.flatnonzero(after == 0) + 1
    offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
    left = lines.slice(int(ends[-1]) if len(ends) else 0)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n"), left.to_pylist()


def _without_line_ends(records: DataFrame) -> DataFrame:
    return records.select(F.regexp_replace("record", "\r$", "").alias("record")).where("record <> ''")


def quoted_records(spark: SparkSession, path: str, quote: str = '"') -> DataFrame:
    """The records of quoted text files (a file, folder or glob) as column ``record``, empty ones left out.

    Quotes inside a quoted field must be doubled and no other field may hold
    one; a file whose quotes do not pair up raises :class:`UnpairedQuotesError`.
    If a field holds a line break, the records are stored once in the shared work area.
    """
    plain = spark.read.option("lineSep", "\n").text(path)
    if plain.where(_quotes(quote) % 2 == 1).isEmpty():
        return _without_line_ends(plain.select(F.col("value").alias("record")))
    place = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    lines = plain.select("value", *place)
    begun_inside = spark.sparkContext.broadcast(_blocks_begun_inside(lines, quote))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, pending, continues = None, [], False

        def piece(records: list[str] | pa.Array, first: bool, opens: bool) -> pa.RecordBatch:
            n = len(records)
            crossing = np.zeros(n, dtype=bool)
            crossing[:1] = first
            edge = crossing | opens
            return pa.RecordBatch.from_arrays([
                pa.array(records, pa.string()), pa.array([block[0] if e else None for e in edge], pa.string()),
                pa.array([block[1] if e else None for e in edge], pa.int64()), pa.array(crossing), pa.array([opens] * n)],
                names=["record", "file", "start", "continues", "opens"])

        for batch in batches:
            values, files, starts = batch.columns
            keys = pc.binary_join_element_wise(starts.cast(pa.string()), files, " ").dictionary_encode().indices.to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                key = files[int(a)].as_py(), starts[int(a)].as_py()
                if key != block:
                    if pending:
                        yield piece(["\n".join(pending)], continues, True)
                    block, pending, continues = key, [], key in begun_inside.value
                inside = bool(pending) or continues
                records, left = _block_records(values.slice(a, b - a), inside, quote)
                if len(records):
                    if pending:
                        first = "\n".join([*pending, records[0].as_py()])
                        records = pa.concat_arrays([pa.array([first], pa.string()), records.slice(1)])
                    yield piece(records, continues, False)
                    pending, continues = left, False
                else:
                    pending += left
        if pending:
            yield piece(["\n".join(pending)], continues, True)

    pieces = stored(lines.mapInArrow(cut, PIECES), "records")
    crossing = pieces.where("continues OR opens")
    order = Window.partitionBy("file").orderBy("start", F.desc("continues"))
    joined = (crossing.withColumn("number", F.sum(F.when(F.col("continues"), 0).otherwise(1)).over(order))
              .groupBy("file", "number").agg(F.sort_array(F.collect_list(F.struct("start", "record"))).alias("parts"))
              .select(F.array_join("parts.record", "\n").alias("record")))
    records = pieces.where("NOT continues AND NOT opens").select("record").unionByName(joined)
    return _without_line_ends(records)


def read_quoted(spark: SparkSession, path: str, schema: StructType, sep: str = ";", quote: str = '"',
                **options: str) -> DataFrame:
    """Read headerless files with quoted fields into ``schema``, like :func:`~pricepulse.sources.read_delimited`.

    Gives the rows that a ``multiLine`` read gives, but a large file is read by
    several tasks.  See :func:`quoted_records` for what the quotes must be like.
    """
    text = StructType([StructField(f"_c{i}", StringType()) for i in range(len(schema.fields))])
    fields = F.from_csv("record", text.toDDL(), {"sep": sep, "quote": quote, "escape": quote, **options})
    return apply_schema(quoted_records(spark, path, quote).select(fields.alias("_r")).select("_r.*"), schema)
