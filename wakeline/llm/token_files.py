"""Read and write a tokenized corpus as seekable Zstandard files, sorted by document id.

A Parquet manifest lists the files. Each task attempt writes uniquely named files and Spark commits
the manifest rows of only one attempt, so orphaned files from a lost executor are never read.
The folder may be on any shared storage that ``pyarrow.fs`` supports.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.batches import iter_text_chunks, sanitize_utf8
from wakeline.llm.seekable import SeekableReader, SeekableWriter
from wakeline.llm.tokenizer import TokenEncoder
from wakeline.scaling.ordered import OrderedGroups, with_offsets
from wakeline.scaling.workspace import materialize
from wakeline.sources.versions import VersionedFolder, qualify_path

Batches = Iterator[pa.RecordBatch]

FILES_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint"
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
WRITE_BUFFER_BYTES = 1 << 20


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(f"s3:{location}" if scheme == "s3a" else uri)


@dataclass(frozen=True)
class TokenFiles:
    """A committed version of a tokenized corpus.

    Documents are read as ``doc_id``, ``start`` (the token offset in the corpus), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers). A corrupt frame fails the read.
    """

    spark: SparkSession
    path: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenFiles:
        """Open the latest committed version in ``folder``."""
        return cls(spark, VersionedFolder(spark, folder).require_current().path)

    def manifest(self) -> DataFrame:
        """Return one row per file, with its document id range, counts and ``start`` offset."""
        return self.spark.read.schema(f"{FILES_SCHEMA}, start bigint").parquet(
            f"{self.path}/manifest"
        )

    def read(self) -> DataFrame:
        """Read all documents."""
        return self._read(self.manifest().select("file", "start"), selective=False)

    def lookup(self, requests: DataFrame, doc_id: str = "doc_id") -> DataFrame:
        """Look up documents by the ids in ``requests``, decompressing only the matches.

        Requested ids are deduplicated; null and unknown ids return no rows.
        """
        file_boundaries = self.manifest().select(
            F.col("first_doc_id").alias("doc_id"),
            F.lit(False).alias("is_request"),
            F.struct("file", "start").alias("opened"),
        )
        lookup_ids = (
            requests.select(F.col(doc_id).cast("bigint").alias("doc_id"))
            .dropna()
            .distinct()
        )
        merged = file_boundaries.unionByName(
            lookup_ids.withColumn("is_request", F.lit(True)), True
        )
        merged = materialize(merged.withColumn("corpus", F.lit(0)))
        ids_with_file = (
            OrderedGroups.of(merged, ["corpus"], ["doc_id", "is_request"])
            .with_last_known(holder=F.col("opened"))
            .where(F.col("is_request") & F.col("holder").isNotNull())
        )
        return self._read(
            ids_with_file.rows().select("holder.*", "doc_id"), selective=True
        )

    def _read(self, read_requests: DataFrame, selective: bool) -> DataFrame:
        uri = qualify_path(self.spark, self.path)

        def read_partition(batches: Batches) -> Batches:
            filesystem, root = _resolve_filesystem(uri)
            rows = (row for batch in batches for row in batch.to_pylist())
            for (filename, start), requests in groupby(
                rows, lambda row: (row["file"], row["start"])
            ):
                with filesystem.open_input_file(f"{root}/{filename}") as file:
                    reader = SeekableReader(file)
                    frames = np.arange(len(reader.doc_ids))
                    if selective:
                        lookup_ids = np.fromiter(
                            (row["doc_id"] for row in requests), np.int64
                        )
                        frames = frames[np.isin(reader.doc_ids, lookup_ids)]
                    yield from _read_document_batches(reader, frames, start)

        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        by_file = read_requests.repartition(n_partitions, "file").sortWithinPartitions(
            "file"
        )
        return by_file.mapInArrow(read_partition, DOCUMENTS_SCHEMA)


def _read_document_batches(
    reader: SeekableReader, frames: np.ndarray, file_start: int
) -> Batches:
    for chunk, documents in reader.read(frames):
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[chunk],
                "start": file_start + reader.starts[chunk],
                "n_tokens": [len(ids) for ids in documents],
                "ids": [ids.astype("<u4").tobytes() for ids in documents],
            }
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    docs_per_file: int = 250_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> TokenFiles:
    """Tokenize each text in full, append ``end_id``, and write a new version to ``folder``.

    Requires one range shuffle. A null or empty text is stored as just ``end_id``. Rows with
    duplicate ids are all written to the same file, sorted by text. Rows with a null id are dropped
    because they cannot be looked up. Empty input gives an empty manifest. Other columns are ignored.
    """
    shared_encoder = TokenEncoder.on_workers(tokenizer_path)

    def tokenize_batches(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                ids = shared_encoder.get().encode_documents(texts, end_id)
                yield from zip(batch["doc_id"][rows].to_pylist(), ids.rows())

    def write_partition(uri: str, batches: Batches) -> Batches:
        filesystem, root = _resolve_filesystem(uri)
        prefix = f"tokens-{TaskContext.get().partitionId():06d}"
        attempt_id = uuid.uuid4().hex[:12]
        by_id = groupby(tokenize_batches(batches), lambda document: document[0])
        for file_index, first_group in enumerate(by_id):
            filename = f"{prefix}-{file_index:04d}-{attempt_id}.zst"
            id_bytes = 2 if max(shared_encoder.get().n_ids - 1, end_id) <= 0xFFFF else 4
            filesystem.create_dir(root)
            with filesystem.open_output_stream(
                f"{root}/{filename}", None, WRITE_BUFFER_BYTES
            ) as stream:
                writer = SeekableWriter(stream, id_bytes)
                for _, documents in chain(
                    [first_group], islice(by_id, docs_per_file - 1)
                ):
                    for document in documents:
                        writer.add(*document)
                writer.finish()
            yield pa.record_batch(
                {
                    "file": [filename],
                    "first_doc_id": [writer.doc_ids[0]],
                    "last_doc_id": [writer.doc_ids[-1]],
                    "n_docs": [len(writer.doc_ids)],
                    "n_tokens": [writer.n_tokens],
                }
            )

    sorted_docs = (
        docs.select(F.col(doc_id).cast("bigint"), sanitize_utf8(text))
        .toDF("doc_id", "text")
        .where(F.col("doc_id").isNotNull())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    with VersionedFolder(docs.sparkSession, folder).new_version(
        end_id=end_id
    ) as version_path:
        version_uri = qualify_path(docs.sparkSession, version_path)
        file_stats = sorted_docs.mapInArrow(
            partial(write_partition, version_uri), FILES_SCHEMA
        )
        manifest = with_offsets(file_stats, ["first_doc_id"], start=F.col("n_tokens"))
        manifest.write.parquet(f"{version_path}/manifest")
    return TokenFiles(docs.sparkSession, version_path)
