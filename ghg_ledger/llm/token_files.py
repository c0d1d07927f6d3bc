"""Store a corpus as binary files of token ids, with random access to individual tokens.

A folder holds ``ids/*.dac`` files, each containing whole documents as directly addressable codes, and the Parquet
table ``index``, which locates each document's ids. Only files referenced by the index are valid: a retried task
writes under new names, and the index is committed last.
"""

import json
import string
import uuid
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ghg_ledger.llm import addressable_codes, arrays
from ghg_ledger.llm.addressable_codes import AddressableCodes, FileWords
from ghg_ledger.llm.batches import (
    split_batches,
    limit_arrow_batch_size,
    broadcast_model,
)
from ghg_ledger.llm.frames import store, sanitize_text
from ghg_ledger.llm.segments import SegmentCache, build_byte_pair_table, look_up_pairs
from ghg_ledger.sources.folders import Folder, resolve_arrow_path

_TEXT_BYTES_PER_BATCH = 5 << 19
_TEXT_BYTES_PER_CALL = 1 << 13
_TOKENS_PER_READ = 1 << 17
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


class ByteLevelEncoder:
    """Wraps a byte-level BPE from the tokenizers library with a cache, so each distinct word is encoded only once."""

    def __init__(self, path: str, cache: SegmentCache | None = None):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(self._tokenizer.to_str())
        required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        matches_whitespace = any(
            t["lstrip"] or t["rstrip"] or t["content"].split() != [t["content"]]
            for t in spec["added_tokens"]
        )
        if (
            spec["normalizer"]
            or matches_whitespace
            or not required.items() <= (spec["pre_tokenizer"] or {}).items()
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        self._token_bytes = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        for token, token_id in spec["model"]["vocab"].items():
            self._token_bytes[token_id] = len(token)
        for token in spec["added_tokens"]:
            self._token_bytes[token["id"]] = len(token["content"].encode())
        # The pre-tokenizer always splits where whitespace follows non-whitespace or punctuation follows a letter.
        self._separable = np.zeros((256, 256), bool)
        self._separable[33:, list(b" \n")] = True
        self._separable[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
        self._separable &= ~build_byte_pair_table(
            token["content"] for token in spec["added_tokens"]
        )
        self._memo = cache or SegmentCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the library's token ids for each text, with no special tokens added."""
        data, offsets = arrays.flatten_bytes(texts)
        split_mask = look_up_pairs(self._separable, data)
        non_ascii_splits = np.flatnonzero(split_mask & np.roll(data > 127, 1))
        split_mask[non_ascii_splits] = ~np.isin(
            data[non_ascii_splits - 2], _WIDE_SPACE_BYTES
        )
        return self._memo.encode(data, offsets, split_mask, self._encode_segments)

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        sizes = pc.binary_length(segments).to_numpy()
        id_chunks = []
        for chunk in arrays.slice_by_size(sizes, _TEXT_BYTES_PER_CALL):
            words = [segments[chunk].to_pylist()]
            (encoding,) = self._tokenizer.encode_batch_fast(
                words, is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_chunks)
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[ids])
        return arrays.list_array(
            ids, np.searchsorted(token_offsets, arrays.lengths_to_offsets(sizes))
        )


def open_token_file(uri: str) -> AddressableCodes:
    """Open a token file for on-demand reads, using a memory map if it is local and byte-range reads otherwise."""
    filesystem, path = resolve_arrow_path(uri)
    if not isinstance(filesystem, pyarrow.fs.LocalFileSystem):
        return AddressableCodes(FileWords(filesystem.open_input_file(path)))
    with pa.memory_map(path) as file:
        return AddressableCodes(file.read_buffer())


def _write_partition(
    encoder: Broadcast,
    ids_uri: str,
    end_id: int,
    tokens_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def write_file(name: str, id_chunks: list[np.ndarray]) -> None:
        filesystem, path = resolve_arrow_path(f"{ids_uri}/{name}")
        with filesystem.open_output_stream(path, compression=None) as file:
            file.write(addressable_codes.encode(np.concatenate(id_chunks)))

    attempt_id, file_start, n_buffered, id_chunks = uuid.uuid4().hex[:12], 0, 0, []
    for batch in split_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
        name = f"part-{batch['partition'][0].as_py():06d}-{file_start:012d}-{attempt_id}.dac"
        encoded = encoder.value.encode(batch["text"])
        ids = np.insert(
            encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[1:], end_id
        )
        id_chunks.append(ids.astype(np.min_scalar_type(ids.max())))
        counts = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        offsets = n_buffered + arrays.lengths_to_offsets(counts)[:-1]
        locations = {
            "n_tokens": counts,
            "file": [name] * len(batch),
            "offset": offsets,
            "start": file_start + offsets,
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "partition": batch["partition"], **locations}
        )
        n_buffered += len(ids)
        if n_buffered >= tokens_per_file:
            write_file(name, id_chunks)
            file_start, n_buffered, id_chunks = file_start + n_buffered, 0, []
    if id_chunks:
        write_file(name, id_chunks)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    tokens_per_file: int = 1 << 23,
) -> None:
    """Encode each text, append ``end_id``, and write all ids in ascending ``doc_id`` order to a new ``folder``.

    A null or empty text produces only ``end_id``. Rows are not deduplicated; ties on ``doc_id`` are ordered by
    text hash, and null ids sort first. Other columns are ignored, and an empty table produces an empty index.
    A file is rolled over after the batch of documents that brings it to at least ``tokens_per_file`` tokens.
    """
    spark = docs.sparkSession
    if Folder(spark, f"{folder}/index").exists():
        raise FileExistsError(f"{folder} already holds token files")
    limit_arrow_batch_size(spark)
    ids_uri = Folder(spark, f"{folder}/ids").create().uri
    encoder = broadcast_model(spark, ByteLevelEncoder(tokenizer_path))
    # The last sort key acts as a salt, letting a heavily duplicated row span several tasks.
    sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    ordered = (
        texts.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    written = ordered.select(
        "doc_id", "text", F.spark_partition_id().alias("partition")
    ).mapInArrow(
        partial(_write_partition, encoder, ids_uri, end_id, tokens_per_file),
        "doc_id long, partition int, n_tokens long, file string, offset long, start long",
    )
    locations = store(written, "token-places")
    preceding = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    offsets = locations.groupBy("partition").agg(
        F.zeroifnull(F.sum(F.sum("n_tokens")).over(preceding)).alias("shift")
    )
    start = (F.col("shift") + F.col("start")).alias("start")
    index = locations.join(F.broadcast(offsets), "partition").select(
        "doc_id", start, "n_tokens", "file", "offset"
    )
    index.write.parquet(f"{folder}/index")


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` in the corpus, ``n_tokens``, ``file`` and ``offset`` in the file."""
    return spark.read.parquet(f"{folder}/index")


def _read_per_file(
    df: DataFrame,
    folder: str,
    reader: Callable[[AddressableCodes, pa.RecordBatch], pa.Array],
    column: str,
    dtype: str,
) -> DataFrame:
    """Add ``column`` by applying ``reader`` to each row's ``file``, opening every file only once."""
    ids_uri = Folder(df.sparkSession, f"{folder}/ids").uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_file = codes = None
        for batch in batches:
            for file in pc.unique(batch["file"]).to_pylist():
                if file != current_file:
                    current_file = file
                    codes = open_token_file(f"{ids_uri}/{file}")
                file_rows = batch.filter(pc.equal(batch["file"], file))
                for chunk in arrays.slice_by_size(
                    file_rows["n_tokens"].to_numpy(), _TOKENS_PER_READ
                ):
                    yield file_rows[chunk].append_column(
                        column, reader(codes, file_rows[chunk])
                    )

    # Set the partition count explicitly: the index is tiny compared with the token data, so its size is misleading.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = df.repartition(n_partitions, "file").sortWithinPartitions(
        "file", "offset"
    )
    return partitioned.mapInArrow(
        read_partition, f"{df.schema.toDDL()}, {column} {dtype}"
    )


def _read_document_tokens(codes: AddressableCodes, places: pa.RecordBatch) -> pa.Array:
    counts = places["n_tokens"].to_numpy()
    positions = arrays.ranges(places["offset"].to_numpy(), counts)
    chunks = np.array_split(positions, -(-len(positions) // _TOKENS_PER_READ))
    ids = np.concatenate([codes.take(chunk).astype("<u4") for chunk in chunks])
    return arrays.binary_array(
        ids.view(np.uint8), arrays.lengths_to_offsets(counts) * ids.itemsize
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` as little-endian 32-bit integers."""
    return _read_per_file(
        read_token_index(spark, folder), folder, _read_document_tokens, "ids", "binary"
    ).drop("file", "offset")


def look_up_tokens(requests: DataFrame, folder: str) -> DataFrame:
    """Return the ``token_id`` for each requested ``doc_id`` and zero-based ``position`` that exists in the files."""
    locations = requests.select("doc_id", "position").join(
        read_token_index(requests.sparkSession, folder), "doc_id"
    )
    in_bounds = locations.filter("position >= 0 AND position < n_tokens")
    lookups = in_bounds.withColumns(
        {"offset": F.col("offset") + F.col("position"), "n_tokens": F.lit(1)}
    )

    def read_token_ids(codes: AddressableCodes, rows: pa.RecordBatch) -> pa.Array:
        return pa.array(codes.take(rows["offset"].to_numpy()), pa.int64())

    return _read_per_file(lookups, folder, read_token_ids, "token_id", "long").select(
        "doc_id", "position", "token_id"
    )
