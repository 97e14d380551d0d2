"""Binary storage for a tokenised corpus, with random access to any token.

A corpus folder contains ``segments/*.dac``, each a sequence of segments in the
``addressable_codes`` format, and the Parquet table ``manifest``, which records each segment's
location and documents. Each task attempt writes its own file, and only the attempts that Spark
accepts are added to the manifest, so a lost executor cannot corrupt a corpus.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.llm.addressable_codes import Segment, encode_segment
from tallywatch.llm.batches import (
    Batches,
    Ragged,
    offsets_from_sizes,
    map_batches,
    iter_slices,
    text_bytes,
)
from tallywatch.llm.corpus import document_key
from tallywatch.llm.pretokens import (
    encode_together,
    require_byte_level,
    split_pretokens,
)
from tallywatch.llm.shuffles import materialise
from tallywatch.llm.vocabularies import (
    ID_COLUMNS,
    Vocabulary,
    concat_token_ids,
    id_columns,
)
from tallywatch.operators.running import with_running_totals
from tallywatch.session import get_shuffle_partitions
from tallywatch.sources.folders import exists, frees_scratch, qualify_path

SEGMENT_TEXT_BYTES = 4 * 2**20

# Bin size, in tokens, for the range join between positions and segments.
_LOOKUP_RANGE = 2**20


@frees_scratch
def write_token_files(
    documents: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0
) -> None:
    """Encode each text, append ``end_id``, and write the ids to ``folder`` ordered by ``doc_id``.

    ``tokenizer_file`` is a byte-level ``tokenizers`` file. ``folder`` must be accessible to PyArrow
    on every executor and must not already contain a corpus.

    A null or empty text encodes to just the end id, and long texts are not truncated. Null document
    ids sort last, ties are broken by text hash, and duplicate rows are kept. Empty input gives an
    empty corpus. Other columns are ignored.
    """
    spark = documents.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds a corpus already")
    vocabulary = Vocabulary(spark, tokenizer_file)
    require_byte_level(vocabulary)
    sorted_documents = (
        documents.select(
            F.col("doc_id").cast("long"), "text", document_key().alias("key")
        )
        .select("doc_id", text_bytes().alias("text"), "key.*")
        .repartitionByRange("id", "text_hash")
        .sortWithinPartitions("id", "text_hash")
        .select("doc_id", "text")
    )
    segments = materialise(
        map_batches(
            sorted_documents,
            partial(_write_partition, vocabulary, end_id, qualify_path(spark, folder)),
            "part int, file string, offset long, n_tokens long,"
            " doc_ids array<long>, lengths array<long>",
        )
    )
    start = F.col("running_n_tokens") - F.col("n_tokens")
    with_running_totals(segments, [], ["part", "offset"], ["n_tokens"]).select(
        "file", "offset", start.alias("start"), "n_tokens", "doc_ids", "lengths"
    ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens``, ``ids`` and ``id_bytes``.

    ``start`` is the document's token offset in the corpus. ``id_bytes`` holds the ids, including
    the end id, as unsigned little-endian 32-bit integers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    return map_batches(
        manifest.repartition(get_shuffle_partitions(spark), "start"),
        partial(_read_segments, qualify_path(spark, folder)),
        f"doc_id long, start long, {ID_COLUMNS}",
    )


def tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the token ``id`` at each distinct ``position`` without decoding other tokens.

    Null and out-of-range positions are dropped.
    """
    spark = positions.sparkSession
    position = F.col("position")
    start = F.col("start")
    n_tokens = F.col("n_tokens")
    bins = F.sequence(
        F.floor(start / _LOOKUP_RANGE), F.floor((start + n_tokens - 1) / _LOOKUP_RANGE)
    )
    segments = spark.read.parquet(f"{folder}/manifest").withColumn(
        "range", F.explode(bins)
    )
    token_locations = (
        positions.select(position.cast("long"))
        .distinct()
        .withColumn("range", F.floor(position / _LOOKUP_RANGE))
        .join(segments, "range")
        .filter(position.between(start, start + n_tokens - 1))
        .sortWithinPartitions("position")
        .select("file", "offset", "start", "position")
    )
    look_up = partial(_look_up_tokens, qualify_path(spark, folder))
    return map_batches(token_locations, look_up, "position long, id long")


def _write_partition(
    vocabulary: Vocabulary, end_id: int, folder: str, batches: Batches
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    file_name = f"segments/{partition_id:06d}-{uuid.uuid4().hex}.dac"
    file_system, root = _resolve_filesystem(folder)
    with ExitStack() as stack:
        file = None
        for doc_ids, ids in _encode_batches(vocabulary, end_id, batches):
            if file is None:
                file_system.create_dir(f"{root}/segments")
                file = stack.enter_context(
                    file_system.open_output_stream(f"{root}/{file_name}")
                )
            offset = file.tell()
            file.write(encode_segment(ids.values))
            yield pa.record_batch(
                {
                    "part": pa.array([partition_id], pa.int32()),
                    "file": [file_name],
                    "offset": [offset],
                    "n_tokens": [len(ids.values)],
                    "doc_ids": pa.array([doc_ids.to_pylist()], pa.list_(pa.int64())),
                    "lengths": pa.array([ids.sizes.tolist()], pa.list_(pa.int64())),
                }
            )


def _encode_batches(
    vocabulary: Vocabulary, end_id: int, batches: Batches
) -> Iterator[tuple[pa.Array, Ragged]]:
    encoder = vocabulary.encoder()
    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        for rows in iter_slices(texts, SEGMENT_TEXT_BYTES):
            pretokens, offsets = split_pretokens(texts[rows])
            packed = encoder.encode_cached(
                pretokens.dictionary, partial(encode_together, encoder)
            )
            ids = concat_token_ids(packed.take(pretokens.indices), offsets)
            terminated_ids = np.insert(ids.values, ids.bounds[1:], end_id)
            yield batch["doc_id"][rows], Ragged(
                terminated_ids, offsets_from_sizes(ids.sizes + 1)
            )


def _read_segments(folder: str, batches: Batches) -> Batches:
    file_system, root = _resolve_filesystem(folder)
    for row in _rows(batches):
        with file_system.open_input_file(f"{root}/{row['file']}") as file:
            values = Segment(file.read_at, row["offset"]).read(0, row["n_tokens"])
        ids = Ragged(values, offsets_from_sizes(row["lengths"]))
        doc_ids = pa.array(row["doc_ids"], pa.int64())
        starts = row["start"] + ids.bounds[:-1]
        yield pa.record_batch({"doc_id": doc_ids, "start": starts, **id_columns(ids)})


def _look_up_tokens(folder: str, batches: Batches) -> Batches:
    file_system, root = _resolve_filesystem(folder)
    by_segment = groupby(
        _rows(batches), lambda row: (row["file"], row["offset"], row["start"])
    )
    for (file_name, offset, start), rows in by_segment:
        positions = [row["position"] for row in rows]
        with file_system.open_input_file(f"{root}/{file_name}") as file:
            segment = Segment(file.read_at, offset)
            ids = [segment[position - start] for position in positions]
        yield pa.record_batch({"position": positions, "id": ids})


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield from batch.slice(i, 1).to_pylist()


def _resolve_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else folder)
