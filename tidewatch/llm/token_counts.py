"""Count tokens per document in flat, unindexed token files.

Each file is a sequence of fixed-width token ids, with a separator id after each document. Files
are split into blocks, and each block is searched for separators independently in one vectorised
comparison. A prefix scan then gives each block the number of preceding documents and the end
offset of the last one, which resolves documents that cross block boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.stores import open_file
from tidewatch.operators.running import cumulative_max, running, total
from tidewatch.plans.scratch import materialize

BLOCKS_PER_TASK = 16


def list_token_files(
    spark: SparkSession, path: str, *, through_spark: bool = False
) -> DataFrame:
    """List the ``path`` and ``length`` of files matching a path or glob, for ``count_tokens``.

    By default tasks read only their own blocks, so files can be any size. For storage that PyArrow
    cannot open, ``through_spark`` adds each file's ``content``, which Spark limits to 2 GB.
    """
    files = spark.read.format("binaryFile").load(path)
    columns = [F.col("_metadata.file_path").alias("path"), "length"]
    return (
        files.select(*columns, "content") if through_spark else files.select(*columns)
    )


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Return each document's ``path``, ``number``, ``start``, ``n_tokens`` and ``terminated``.

    ``number`` is the zero-based document index within the file, ``start`` is a token offset, and
    ``n_tokens`` excludes the separator. Consecutive separators produce an empty document, and a
    document may span any number of blocks. Tokens after a file's last separator form a document
    that is not ``terminated``; a trailing partial token is ignored. Empty files, rows with a null
    path or length, and empty input produce no rows. A file listed twice is read once. Other columns
    are ignored, except for a binary ``content``, which is used instead of the file when non-null.
    """
    token_bytes = np.dtype(dtype).itemsize
    if block_tokens < 1 or not np.iinfo(dtype).min <= separator <= np.iinfo(dtype).max:
        raise ValueError(
            "blocks need a token, and the separator must fit the token type"
        )

    def find_doc_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                path, file_tokens, offset, data = (
                    column[i].as_py() for column in batch.columns
                )
                n_tokens = min(block_tokens, file_tokens - offset)
                data = data or _read(path, offset * token_bytes, n_tokens * token_bytes)
                tokens = np.frombuffer(data, dtype, n_tokens)
                ends = offset + np.flatnonzero(tokens == separator)
                if offset + n_tokens == file_tokens and tokens[-1] != separator:
                    ends = np.append(ends, file_tokens)
                yield batch.slice(i, 1).set_column(3, "ends", pa.array([ends]))

    blocks = _split_into_blocks(files, token_bytes, block_tokens)
    boundaries = blocks.mapInArrow(
        find_doc_ends, "path string, size long, first long, ends array<long>"
    )
    ends = F.col("ends")
    scanned = running(
        materialize(
            boundaries.filter(F.size(ends) > 0).dropDuplicates(["path", "first"])
        ),
        ["path"],
        ["first"],
        {
            "earlier": total(F.size(ends)).before(),
            "last_end": cumulative_max(F.array_max(ends)).before(),
        },
    )
    start = F.coalesce(F.get(ends, F.col("index") - 1), "last_end", F.lit(-1)) + 1
    return scanned.select("*", F.posexplode(ends).alias("index", "end")).select(
        "path",
        (F.coalesce("earlier", F.lit(0)) + F.col("index")).alias("number"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        (F.col("end") < F.col("size")).alias("terminated"),
    )


def _split_into_blocks(
    files: DataFrame, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Return each block's file path, file size in tokens, token offset and bytes, if provided."""
    has_content = ("content", "binary") in files.dtypes
    content = F.col("content") if has_content else F.lit(None).cast("binary")
    files = files.select(
        "path", F.expr(f"length div {token_bytes}").alias("size"), content.alias("data")
    )
    files = files.filter(F.col("path").isNotNull() & (F.col("size") > 0))
    offsets = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(block_tokens))
    ).alias("first")
    if has_content:
        data = F.substring(
            "data", F.col("first") * token_bytes + 1, block_tokens * token_bytes
        )
        return files.select("*", offsets).select(
            "path", "size", "first", data.alias("data")
        )
    blocks = materialize(files.distinct().select("path", "size", offsets, "data"))
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return blocks.repartition(max(parallelism, blocks.count() // BLOCKS_PER_TASK))


def _read(path: str, offset: int, size: int) -> bytes:
    with open_file(path) as file:
        return file.read_at(size, offset)
