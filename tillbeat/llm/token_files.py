"""Store a tokenized corpus as flat binary files that a trainer can memory-map.

The corpus is one stream of token IDs in document order, split into parts of three headerless little-endian files:

- ``<stem>.tokens``: token IDs, as uint16 if the vocabulary fits and uint32 otherwise;
- ``<stem>.offsets``: the uint64 start offset of each document within the part, followed by the final end offset;
- ``<stem>.doc_ids``: int64 document IDs, where the first ``null_ids`` entries represent null.

The manifest records each part's global ``first_document`` and ``first_token`` offsets. These are prefix sums of the
per-part counts, so all parts can be written in parallel and each text is tokenized only once.
"""

from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tillbeat.llm.corpus import select_id_and_text, read_corpus
from tillbeat.llm.numbering import document_order, sort_globally
from tillbeat.llm.shared_files import (
    SharedFolder,
    resolve_uri,
    manifest_path,
    unique_stem,
    resolve_output_uri,
)
from tillbeat.llm.tasks import Batches, map_batches, slice_bounds, slice_batches
from tillbeat.llm.tokenizing import SharedTokenizer
from tillbeat.llm.words import buffers_to_strings, lengths_to_offsets
from tillbeat.sources.scratch import new_scratch_path

_PART_SCHEMA = "part int, stem string, id_bytes int, documents bigint, null_ids bigint, tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs: DataFrame, output_dir: str, end_id: int, tokenizer_path: str | None = None
) -> None:
    """Tokenize each text, append ``end_id`` and write the token IDs to ``output_dir`` in ascending ``doc_id`` order.

    A null or empty text yields only ``end_id``. Null IDs sort first, ties on ID are broken by a hash of the text, and
    rows are not deduplicated. Texts are never truncated, other columns are ignored, and empty input yields an empty
    manifest.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer.load(spark, tokenizer_path)
    write_part = partial(
        _write_part, resolve_output_uri(spark, output_dir), tokenizer, end_id
    )
    sorted_df = sort_globally(select_id_and_text(docs), document_order()).select(
        "row.*"
    )
    # Safe to collect: each task returns at most one row.
    manifest = (
        map_batches(sorted_df, write_part, _PART_SCHEMA).toArrow().sort_by("part")
    )
    for offset_col, count_col in {
        "first_document": "documents",
        "first_token": "tokens",
    }.items():
        manifest = manifest.append_column(
            offset_col,
            pa.array(lengths_to_offsets(manifest[count_col].to_numpy())[:-1]),
        )
    spark.createDataFrame(manifest).coalesce(1).write.parquet(manifest_path(output_dir))


def _write_part(
    address: str, tokenizer: SharedTokenizer, end_id: int, batches: Batches
) -> Batches:
    slices = slice_batches(batches, "text")
    first_slice = next(slices, None)
    if first_slice is None:
        return
    folder = SharedFolder(address)
    encoder = tokenizer.encoder()
    part_id = TaskContext.get().partitionId()
    stem = unique_stem(part_id)
    id_bytes = 2 if max(encoder.id_count - 1, end_id) < 1 << 16 else 4
    n_documents = n_null_ids = n_tokens = 0
    with (
        folder.create(f"{stem}.tokens") as token_file,
        folder.create(f"{stem}.offsets") as offset_file,
        folder.create(f"{stem}.doc_ids") as id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_slice], slices):
            token_ids, offsets = encoder.encode(batch["text"], end_id)
            token_file.write(token_ids.astype(f"<u{id_bytes}"))
            offset_file.write((n_tokens + offsets[1:]).astype("<u8"))
            id_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            n_documents += batch.num_rows
            n_null_ids += batch["doc_id"].null_count
            n_tokens += len(token_ids)
    metadata = {
        "part": pa.array([part_id], pa.int32()),
        "stem": [stem],
        "id_bytes": pa.array([id_bytes], pa.int32()),
    }
    yield pa.record_batch(
        {
            **metadata,
            "documents": [n_documents],
            "null_ids": [n_null_ids],
            "tokens": [n_tokens],
        }
    )


@dataclass(frozen=True)
class TokenPart:
    """Random-access reader for one part. On a mounted file system, its arrays are views of the memory-mapped files."""

    offsets: np.ndarray
    doc_ids: np.ndarray
    token_file: pa.NativeFile
    id_bytes: int

    @classmethod
    def open(cls, address: str, stem: str, id_bytes: int) -> "TokenPart":
        """Open the part described by a manifest row. Does not require a Spark session."""
        folder = SharedFolder(address)
        with (
            folder.open(f"{stem}.offsets") as offset_file,
            folder.open(f"{stem}.doc_ids") as id_file,
        ):
            offsets, doc_ids = (
                np.frombuffer(file.read_buffer(file.size()), "<i8")
                for file in (offset_file, id_file)
            )
        return cls(offsets, doc_ids, folder.open(f"{stem}.tokens"), id_bytes)

    def ids(self, start_doc: int, end_doc: int) -> np.ndarray:
        """Read the token IDs of this part's documents in the index range ``[start_doc, end_doc)``."""
        start = int(self.offsets[start_doc])
        stop = int(self.offsets[end_doc])
        self.token_file.seek(start * self.id_bytes)
        token_bytes = self.token_file.read_buffer((stop - start) * self.id_bytes)
        return np.frombuffer(token_bytes, f"<u{self.id_bytes}", stop - start)


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token files as one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is always encoded as little-endian uint32, regardless of the width on disk.
    """
    manifest_df = spark.read.parquet(manifest_path(input_dir))
    repartitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return map_batches(
        repartitioned_df,
        partial(_read_parts, resolve_uri(spark, input_dir)),
        _DOCUMENT_SCHEMA,
    )


def _read_parts(address: str, batches: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        part = TokenPart.open(address, entry["stem"], entry["id_bytes"])
        with part.token_file:
            for start, end in slice_bounds(np.diff(part.offsets)):
                offsets = part.offsets[start : end + 1]
                token_bytes = part.ids(start, end).astype("<u4").view(np.uint8)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            part.doc_ids[start:end],
                            mask=np.arange(start, end) < entry["null_ids"],
                        ),
                        "start": entry["first_token"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": buffers_to_strings(
                            token_bytes, 4 * (offsets - offsets[0]), pa.large_binary()
                        ).cast(pa.binary()),
                    }
                )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents as token files, then read them back and report each one's offset, length and checksum."""
    scratch_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus(spark, data_dir, "documents"), scratch_dir, end_id, tokenizer_path
    )
    return read_token_files(spark, scratch_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
