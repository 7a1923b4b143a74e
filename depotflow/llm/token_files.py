"""Store a corpus as one stream of token ids, ordered by ``doc_id``, in compressed, seekable files.

The output folder holds the files and a Parquet ``manifest`` that records each file's start offset
in the stream. Spark commits the manifest last, so files from failed attempts are never read.
Documents never span files. Each file has the following little-endian layout:

================  ===========================================================================
blocks            token ids, in the patched frame-of-reference blocks of ``depotflow.llm.pfor``
block index       each block's start offset, then the last block's end offset (8 bytes each)
document ids      each document's ``doc_id`` (8 bytes); documents with a null id come first
document index    each document's token offset, then the total token count (8 bytes each)
footer            the number of blocks, documents and null document ids (8 bytes each),
                  then the magic bytes ``PFORIDS1``
================  ===========================================================================
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm import arrays, batches, pfor, shared_files, tokenizing
from depotflow.operators.ranking import with_running_total
from depotflow.sources import files

FILE_TOKENS = 1 << 27
_READ_TOKENS = 1 << 20
_MAGIC_BYTES = b"PFORIDS1"
_FOOTER = struct.Struct("<qqq8s")

Documents = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    end_id: int = tokenizing.END_ID,
    percentile: float = pfor.PERCENTILE,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, write the token ids, and return the manifest.

    Null and empty texts encode to just ``end_id``, and long texts are not truncated. Every row is
    written, ordered by ``doc_id`` (nulls first) with ties broken by text hash. Other columns are
    not stored. A task rolls over to a new file once the current one reaches ``file_tokens`` tokens.
    Raises ``FileExistsError`` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    manifest_path = files.join_path(folder, "manifest")
    if files.exists(spark, manifest_path):
        raise FileExistsError(f"{folder} already holds token files")
    root_uri = files.to_uri(spark, folder)
    tokenizer_broadcast = tokenizing.broadcast_tokenizer(spark, tokenizer)

    def write_partition(record_batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = tokenizing.encoder_for(tokenizer_broadcast.value)
        partition_id = TaskContext.get().partitionId()
        encoded = (
            (batch["doc_id"], *encoder.encode(batch["text"], end_id))
            for batch in batches.slice_batches(record_batches)
        )
        for file_index, first_batch in zip(count(), encoded):
            file_name = (
                f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.pfor"
            )
            with shared_files.create(f"{root_uri}/{file_name}") as stream:
                stats = _write_file(
                    stream, chain([first_batch], encoded), percentile, file_tokens
                )
            yield [[value] for value in (partition_id, file_index, file_name, *stats)]

    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    file_stats = batches.map_batches(
        texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        write_partition,
        "part int, number int, file string, n_documents long, n_tokens long, n_bytes long",
    )
    manifest = with_running_total(
        file_stats, F.col("n_tokens"), ["part", "number"], "stop"
    )
    start = (F.col("stop") - F.col("n_tokens")).alias("start")
    manifest.select("file", start, "n_documents", "n_tokens", "n_bytes").write.parquet(
        manifest_path
    )
    return spark.read.parquet(manifest_path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    root_uri = files.to_uri(spark, folder)

    def read_partition(manifest_batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for entry in chain.from_iterable(
            batch.to_pylist() for batch in manifest_batches
        ):
            with shared_files.open_file(f"{root_uri}/{entry['file']}") as source:
                reader = TokenFile(source)
                for start, stop in pairwise(
                    arrays.run_bounds(reader.bounds[:-1] // _READ_TOKENS)
                ):
                    bounds = reader.bounds[start : stop + 1]
                    lengths = np.diff(bounds)
                    ids = tokenizing.id_bytes(
                        reader.ids(bounds[0], bounds[-1]), lengths
                    )
                    yield [
                        reader.doc_ids[start:stop],
                        entry["start"] + bounds[:-1],
                        lengths,
                        ids,
                    ]

    manifest = spark.read.parquet(files.join_path(folder, "manifest"))
    partitioned = manifest.repartitionByRange(max(manifest.count(), 1), "start")
    ddl = "doc_id long, start long, n_tokens long, ids binary"
    return batches.map_batches(partitioned, read_partition, ddl)


class TokenFile:
    """Random-access token file reader. Document ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = max(source.size() - _FOOTER.size, 0)
        footer = source.read_at(_FOOTER.size, footer_offset)
        if not footer.endswith(_MAGIC_BYTES):
            raise ValueError("not a complete token file")
        n_blocks, n_docs, n_null_ids, _ = _FOOTER.unpack(footer)
        index_size = 8 * (n_blocks + 2 * n_docs + 2)
        tables = np.frombuffer(
            source.read_at(index_size, footer_offset - index_size), "<i8"
        )
        self._block_starts, doc_ids, self.bounds = np.split(
            tables, [n_blocks + 1, -n_docs - 1]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        stop = min(stop, self.bounds[-1])
        start = min(start, stop)
        first_block = start // pfor.BLOCK
        offsets = self._block_starts[first_block : -(-stop // pfor.BLOCK) + 1]
        data = np.frombuffer(
            self._source.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        base_offset = first_block * pfor.BLOCK
        return pfor.decode(data, offsets[:-1] - offsets[0])[
            start - base_offset : stop - base_offset
        ]


def _write_file(
    stream: pa.NativeFile,
    encoded: Iterable[Documents],
    percentile: float,
    file_tokens: int,
) -> tuple[int, int, int]:
    """Write batches until ``file_tokens`` is reached; return document, token and byte counts."""
    block_sizes, doc_ids, lengths = [], [], []

    def write_blocks(ids: np.ndarray) -> None:
        data, sizes = pfor.encode(ids, percentile)
        stream.write(data)
        block_sizes.append(sizes)

    buffer, n_tokens = np.zeros(0, np.uint32), 0
    for batch_doc_ids, ids, batch_lengths in encoded:
        doc_ids.append(batch_doc_ids.to_pylist())
        lengths.append(batch_lengths)
        buffer = np.concatenate([buffer, ids])
        full_blocks, buffer = np.split(buffer, [len(buffer) - len(buffer) % pfor.BLOCK])
        write_blocks(full_blocks)
        if (n_tokens := n_tokens + len(ids)) >= file_tokens:
            break
    write_blocks(buffer)

    all_doc_ids = pa.array(chain.from_iterable(doc_ids), pa.int64())
    block_starts = arrays.offsets(np.concatenate(block_sizes))
    bounds = arrays.offsets(np.concatenate(lengths))
    for table in (block_starts, pc.fill_null(all_doc_ids, 0).to_numpy(), bounds):
        stream.write(table.astype("<i8"))
    stream.write(
        _FOOTER.pack(
            len(block_starts) - 1,
            len(all_doc_ids),
            all_doc_ids.null_count,
            _MAGIC_BYTES,
        )
    )
    return len(all_doc_ids), n_tokens, stream.tell()
