"""Store token ids as Arrow stream files of fixed-length sequences, which a trainer can memory-map for zero-copy reads.

A folder contains ``part-<n>.arrows`` files, range-partitioned by ``doc_id``, and ``index``, a Parquet table that lists
them. The index is committed last, so a folder without it is incomplete. Each row of a file is one sequence:

- ``input_ids`` and ``attention_mask``: fixed-size lists. Documents are packed contiguously and may cross sequence
  boundaries. Only a file's last sequence is padded, with the end-of-sequence (EOS) id and a false mask.
- ``doc_ids`` and ``doc_ends``: the documents that end in the sequence, and the position after each one's EOS id. These
  are needed because the EOS id may also occur as a regular token.

Executors access the folder through ``pyarrow.fs``, so it can be on a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import to_list_array, lengths_to_offsets, pieces
from tillbook.llm.chunks import ChunkEncoder, is_joinable
from tillbook.llm.frames import select_id_and_text
from tillbook.llm.vocabulary import load_tokenizer
from tillbook.llm.workers import prepare_workers
from tillbook.storage import files

_INDEX_COLUMNS = "file string, sequences bigint, tokens bigint"
_CHUNKS_PER_CALL = 256


class LibraryEncoder(ChunkEncoder):
    """Encodes chunks with the ``tokenizers`` library, on the task's own thread."""

    def __init__(self, tokenizer_path: str):
        super().__init__()
        self._tokenizer = load_tokenizer(tokenizer_path)
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        # Concatenate chunks where possible to amortise the library's fixed overhead per text.
        joinable = list(map(is_joinable, chunks))
        joined_ids = self._in_calls(self._as_one_text, list(compress(chunks, joinable)))
        separate_ids = self._in_calls(
            self._one_by_one,
            [chunk for chunk, can_join in zip(chunks, joinable) if not can_join],
        )
        return [next(joined_ids if can_join else separate_ids) for can_join in joinable]

    def _in_calls(self, encode: Callable, chunks: list[str]) -> Iterator[bytes]:
        """Encode in batches and yield each chunk's ids as bytes. ``encode`` returns flat ids and per-chunk offsets."""
        for batch_start in range(0, len(chunks), _CHUNKS_PER_CALL):
            ids, offsets = encode(chunks[batch_start : batch_start + _CHUNKS_PER_CALL])
            packed = np.array(ids, self.dtype).tobytes()
            yield from [
                packed[start:end]
                for start, end in pairwise((offsets * self.dtype.itemsize).tolist())
            ]

    def _as_one_text(self, chunks: list[str]) -> tuple[list[int], np.ndarray]:
        encoded = self._tokenizer.encode("".join(chunks), add_special_tokens=False)
        return encoded.ids, np.searchsorted(
            [start for start, _ in encoded.offsets],
            lengths_to_offsets(list(map(len, chunks))),
        )

    def _one_by_one(self, chunks: list[str]) -> tuple[list[int], np.ndarray]:
        encoded = self._tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        return encoded.ids, np.searchsorted(
            encoded.word_ids, np.arange(len(chunks) + 1)
        )


@dataclass(frozen=True)
class _SequenceLayout:
    sequence_length: int
    end_id: int
    id_type: type

    def sequences(
        self, ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray
    ) -> pa.RecordBatch:
        """Split token ids into fixed-length sequences, pad the last one, and record which documents end in each."""
        length = self.sequence_length
        padded_ids = np.pad(
            ids.astype(self.id_type),
            (0, -len(ids) % length),
            constant_values=self.end_id,
        )
        sequence_indices, eos_positions = np.divmod(doc_ends - 1, length)
        doc_counts = np.bincount(sequence_indices, minlength=len(padded_ids) // length)
        return pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(padded_ids, length),
                "attention_mask": pa.FixedSizeListArray.from_arrays(
                    np.arange(len(padded_ids)) < len(ids), length
                ),
                "doc_ids": to_list_array(doc_ids, doc_counts),
                "doc_ends": to_list_array(
                    (eos_positions + 1).astype(np.int32), doc_counts
                ),
            }
        )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    file_count: int | None = None,
) -> None:
    """Tokenize the documents, append the EOS id ``end_id`` to each, and write them to a new folder in ``doc_id`` order.

    Each task writes one file. ``file_count`` caps the number of files; by default Spark chooses it. Rows are not
    deduplicated, and long documents span sequences. A null or empty text produces only the EOS id. Null ids sort last,
    and ties are broken by text hash. Other columns are ignored. Empty input produces an empty index.
    """
    if sequence_length < 1 or not 0 <= end_id < 2**31:
        raise ValueError(
            "the sequence length must be positive, and the end id fit 31 bits"
        )
    spark = documents.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    prepare_workers(spark)
    encoder = LibraryEncoder(tokenizer_path)
    layout = _SequenceLayout(
        sequence_length,
        end_id,
        np.uint16 if max(encoder.largest_id, end_id) < 2**16 else np.uint32,
    )

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    partitioned = select_id_and_text(documents).repartitionByRange(
        *([file_count] if file_count else []), *sort_keys
    )
    write_partition = partial(
        _write_file, folder, spark.sparkContext.broadcast(encoder), layout
    )
    partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, _INDEX_COLUMNS
    ).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``sequences`` and ``tokens`` counts per ``file``, adding running totals over the preceding files."""
    # An unpartitioned window is fine here: there is only one row per file.
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    running_totals = {
        f"{name}_before": F.coalesce(F.sum(name).over(preceding_files), F.lit(0))
        for name in ("sequences", "tokens")
    }
    return spark.read.parquet(f"{folder}/index").withColumns(running_totals)


def read_documents(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each stored document's ``doc_id``, global token offset ``start``, and ``token_ids`` including the EOS id.

    With ``as_bytes``, the ids are returned as one binary value of little-endian 32-bit integers instead of an array.
    """
    prepare_workers(spark)
    folder = files.qualify_path(spark, folder)
    index = read_index(spark, folder)
    schema = f"doc_id bigint, start bigint, token_ids {'binary' if as_bytes else 'array<int>'}"
    return index.repartition(max(1, index.count())).mapInArrow(
        partial(_read_files, folder, as_bytes), schema
    )


class TokenFile:
    """Provides random access to the sequences in one file. Files on a mounted disk are memory-mapped."""

    def __init__(self, location: str):
        filesystem, path = _resolve_filesystem(location)
        with filesystem.open_input_file(path) as source:
            self.table = pa.ipc.open_stream(source).read_all()

    def __len__(self) -> int:
        return len(self.table)

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of the file."""
        return (
            self.table["input_ids"][index].values.to_numpy(),
            self.table["attention_mask"][index].values,
        )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(use_mmap=True), location.removeprefix("file:")
    scheme, _, path = location.partition("://")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{quote(path, safe='/:@')}"
    )


def _write_file(
    folder: str,
    encoder: Broadcast,
    layout: _SequenceLayout,
    documents: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a unique temporary file and then rename it, so that task retries are idempotent."""
    batches = _pack_sequences(documents, encoder.value, layout)
    if (first_batch := next(batches, None)) is None:
        return
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    file_name = f"part-{TaskContext.get().partitionId():08d}.arrows"
    temp_path = f"{path}/.{uuid.uuid4().hex}.tmp"
    sequence_count = token_count = 0
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            sequence_count += len(batch)
            token_count += batch["attention_mask"].values.true_count
    filesystem.move(temp_path, f"{path}/{file_name}")
    yield pa.record_batch(
        {"file": [file_name], "sequences": [sequence_count], "tokens": [token_count]}
    )


def _pack_sequences(
    documents: Iterable[pa.RecordBatch], encoder: ChunkEncoder, layout: _SequenceLayout
) -> Iterator[pa.RecordBatch]:
    """Yield batches of packed sequences. Leftover tokens carry over to the next batch and are padded at the end."""
    ids = np.zeros(0, np.int32)
    doc_ids = pa.array([], pa.int64())
    doc_ends = np.zeros(0, np.int64)
    for batch in chain.from_iterable(map(pieces, documents)):
        new_ids, lengths = encoder.encode(batch["text"])
        doc_ends = np.concatenate([doc_ends, len(ids) + np.cumsum(lengths + 1)])
        ids = np.concatenate(
            [ids, np.insert(new_ids, np.cumsum(lengths), layout.end_id)]
        )
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        if flush_length := len(ids) - len(ids) % layout.sequence_length:
            doc_count = np.searchsorted(doc_ends, flush_length, "right")
            yield layout.sequences(
                ids[:flush_length], doc_ids[:doc_count], doc_ends[:doc_count]
            )
            ids = ids[flush_length:]
            doc_ids = doc_ids[doc_count:]
            doc_ends = doc_ends[doc_count:] - flush_length
    if len(ids):
        yield layout.sequences(ids, doc_ids, doc_ends)


def _read_files(
    folder: str, as_bytes: bool, index: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in index):
        start = entry["tokens_before"]
        for doc_ids, ids, lengths in _unpack_documents(f"{folder}/{entry['file']}"):
            token_ids = (
                _to_binary_array(ids, lengths)
                if as_bytes
                else to_list_array(ids, lengths)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": start + lengths_to_offsets(lengths)[:-1],
                    "token_ids": token_ids,
                }
            )
            start += len(ids)


def _unpack_documents(
    location: str,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, flat token ids and token counts of the documents that end in each batch."""
    filesystem, path = _resolve_filesystem(location)
    buffered_ids = np.zeros(0, "<i4")
    with filesystem.open_input_file(path) as source:
        for batch in pa.ipc.open_stream(source):
            sequence_starts = (
                pc.list_parent_indices(batch["doc_ends"]).to_numpy()
                * batch["input_ids"].type.list_size
            )
            doc_ends = (
                len(buffered_ids)
                + sequence_starts
                + batch["doc_ends"].values.to_numpy()
            )
            ids = np.concatenate(
                [buffered_ids, batch["input_ids"].values.to_numpy().astype("<i4")]
            )
            ids, buffered_ids = np.split(ids, [doc_ends.max(initial=0)])
            yield batch["doc_ids"].values, ids, np.diff(doc_ends, prepend=0)


def _to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = pa.array(lengths_to_offsets(lengths) * ids.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(ids)]
    )
