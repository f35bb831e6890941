"""Store a corpus as one entropy-coded stream of token ids, ordered by document id.

    <path>/frames/shard=00000/...   frames in stream order, partitioned by shard
    <path>/frequencies/...          frequency table shared by all blocks; written last as a completion marker

A frame holds consecutive complete documents: the stream offset `start`, `n_ids`, the documents' `keys` and
`lengths`, and the encoded `blocks` (see `rans`). Parquet is only the container. It lets Spark commit the
files exactly once on any file system, and skip to an offset using the column statistics of `start`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemill.filesystem import Location, join
from ridemill.llm import ragged, rans, words
from ridemill.llm.batches import Columns, map_batches, map_text_batches
from ridemill.llm.byte_bpe import encoder_per_worker
from ridemill.llm.frames import select_id_and_text
from ridemill.scratch import materialize

# A frame is about 1 MB, so Parquet must check page and row group sizes after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
_BLOCKS_FIELD = (
    "blocks array<struct<n_ids: int, checkpoints: binary, words: binary, crc32: long>>"
)
_HEADER_COLUMNS = ("shard", "start", "n_ids", "keys", "lengths")


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    *,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each full text using the `tokenizer` definition, append `end_id`, and write a new store.

    A null or empty text is stored as just `end_id`, and duplicate rows are kept. Null ids sort first; ties
    on id are broken by text hash. An empty input produces an empty store. The texts are shuffled once
    and tokenized once, and the frequency table is built from all their token ids.
    """
    spark = docs.sparkSession
    Location(spark, path).require_unused()
    frames_df = materialize(
        _tokenized_frames(
            select_id_and_text(docs, id_col, text_col), tokenizer, end_id
        ),
        _LARGE_ROW_WRITE_OPTIONS | {"compression": "zstd"},
    )
    counts_df = (
        frames_df.selectExpr("inline(histogram)")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    frequencies = rans.scale_frequencies(_to_token_count_array(counts_df))

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        coder = rans.Coder(frequencies)
        for frame in _iter_single_row_batches(batches):
            data = frame["ids"][0].as_buffer()
            ids = np.frombuffer(data, f"<u{len(data) // frame['n_ids'][0].as_py()}")
            yield {name: frame[name] for name in _HEADER_COLUMNS} | {
                "blocks": [coder.encode(ids)]
            }

    with_offsets_df = _with_global_offsets(frames_df).select(*_HEADER_COLUMNS, "ids")
    encoded_df = map_batches(
        with_offsets_df,
        encode_frames,
        f"{with_offsets_df.select(*_HEADER_COLUMNS).schema.toDDL()}, {_BLOCKS_FIELD}",
    )
    writer = encoded_df.sortWithinPartitions("shard", "start").write.options(
        compression="none", **_LARGE_ROW_WRITE_OPTIONS
    )
    # Spark only writes the schema of an empty table when it is unpartitioned.
    (
        writer if frames_df.select("shard").isEmpty() else writer.partitionBy("shard")
    ).parquet(join(path, "frames"))
    frequency_table = pa.table(
        {"token": np.flatnonzero(frequencies), "n": frequencies[frequencies > 0]}
    )
    spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
        join(path, "frequencies")
    )


def read_token_store(
    spark: SparkSession,
    path: str,
    *,
    first: int = 0,
    stop: int | None = None,
    id_col: str = "doc_id",
) -> DataFrame:
    """Read each document's id, stream offset `start`, `n_tokens`, and `token_ids` (little-endian 32-bit integers).

    If `first` or `stop` is set, only documents overlapping that range of the stream are returned, and
    only their frames are decoded. A corrupt block fails the job with `CorruptBlockError`.
    """
    frequencies = _to_token_count_array(spark.read.parquet(join(path, "frequencies")))
    frames_df = spark.read.parquet(join(path, "frames"))

    def filter_to_range(df: DataFrame, length_col: str) -> DataFrame:
        df = df.filter(F.col("start") + F.col(length_col) > first)
        return df if stop is None else df.filter(F.col("start") < stop)

    def decode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        coder = rans.Coder(frequencies)
        for frame in _iter_single_row_batches(batches):
            ids = coder.decode(
                [rans.Block(**block) for block in frame["blocks"][0].as_py()]
            )
            offsets = ragged.lengths_to_offsets(frame["lengths"].flatten().to_numpy())
            yield {
                "id": frame["keys"].flatten(),
                "start": frame["start"][0].as_py() + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": words.from_bytes(ids, 4 * offsets).cast(pa.large_binary()),
            }

    id_type = frames_df.schema["keys"].dataType.elementType.simpleString()
    schema = f"id {id_type}, start long, n_tokens long, token_ids binary"
    return filter_to_range(
        map_batches(filter_to_range(frames_df, "n_ids"), decode_frames, schema),
        "n_tokens",
    ).withColumnRenamed("id", id_col)


def _tokenized_frames(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Sort and tokenize documents into frames with uncompressed ids, a histogram, and a shard-relative `start`."""
    get_encoder = encoder_per_worker(docs.sparkSession, tokenizer)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        start = 0
        for batch in batches:
            ids, offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            counts = np.bincount(ids)
            histogram = pa.StructArray.from_arrays(
                [np.flatnonzero(counts), counts[counts > 0]], ["token", "n"]
            )
            yield {
                "shard": [f"{batch['shard'][0].as_py():05}"],
                "start": [start],
                "n_ids": [len(ids)],
                "keys": _as_one_list(batch["id"]),
                "lengths": _as_one_list(np.diff(offsets) + 1),
                "ids": [
                    ids.astype("<u2" if len(counts) <= 1 << 16 else "<u4").tobytes()
                ],
                "histogram": _as_one_list(histogram),
            }
            start += len(ids)

    # Use the input partition id as the last range key to limit skew: heavily duplicated rows stay as
    # distributed as they were in the input.
    sorted_df = (
        docs.withColumns({"tie": F.xxhash64("text"), "origin": F.spark_partition_id()})
        .repartitionByRange("id", "tie", "origin")
        .sortWithinPartitions("id", "tie")
        .select("id", "text", F.spark_partition_id().alias("shard"))
    )
    schema = (
        f"shard string, start long, n_ids long, keys array<{docs.schema['id'].dataType.simpleString()}>, "
        "lengths array<long>, ids binary, histogram array<struct<token: long, n: long>>"
    )
    return map_text_batches(sorted_df, tokenize, schema)


def _with_global_offsets(frames_df: DataFrame) -> DataFrame:
    """Add the token count of all preceding shards to each frame's `start`. There is one shard per shuffle partition."""
    shard_sizes_df = frames_df.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    running_total = F.sum("size").over(Window.orderBy(F.col("shard").cast("int")))
    shard_offsets_df = shard_sizes_df.select(
        "shard", (running_total - F.col("size")).alias("shift")
    )
    return frames_df.join(F.broadcast(shard_offsets_df), "shard").withColumn(
        "start", F.expr("start + shift")
    )


def _to_token_count_array(counts_df: DataFrame) -> np.ndarray:
    """Collect column `n` into a dense array indexed by `token`. Its length is bounded by the vocabulary size."""
    table = counts_df.toArrow()
    dense = np.zeros(table["token"].to_numpy().max(initial=0) + 1, np.int64)
    dense[table["token"].to_numpy()] = table["n"].to_numpy()
    return dense


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _as_one_list(values: np.ndarray | pa.Array) -> pa.Array:
    return ragged.to_arrow(values, np.array([0, len(values)]))
