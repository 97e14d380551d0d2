"""BPE encoding via a lookup table of distinct words, and decoding via a vocabulary lookup.

Each distinct word is tokenised once. The most frequent words, which make up most of the text and
all of the hot keys, use a broadcast join. Only rare words go through a shuffle join.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tallywatch.llm.batches import (
    Batches,
    to_binary_array,
    offsets_from_sizes,
    to_list_array,
    map_batches,
    rebatch_by_group,
)
from tallywatch.llm.corpus import (
    document_key,
    split_at_spaces,
    text_or_empty,
    join_document_results,
)
from tallywatch.llm.shuffles import materialise
from tallywatch.llm.vocabularies import (
    ID_COLUMNS,
    Vocabulary,
    concat_token_ids,
    id_columns,
)
from tallywatch.schema import INTEGER, STRING, build_schema
from tallywatch.sources.folders import frees_scratch
from tallywatch.sources.tables import create_literal_dataframe

# Limits on the broadcast part of a word table: number of words and bytes per word.
COMMON_WORDS = 2**18
COMMON_WORD_BYTES = 32

_CHUNK_SIZE = 16


@dataclass(frozen=True)
class WordTable:
    """A lookup table from each distinct ``word`` to its ``packed`` ids, split by frequency."""

    common: DataFrame
    rare: DataFrame

    @classmethod
    def of(
        cls, documents: DataFrame, tokenizer_file: str, common_words: int = COMMON_WORDS
    ) -> "WordTable":
        """Count and encode the words of ``documents``. The tokenizer must drop whitespace."""
        vocabulary = Vocabulary(documents.sparkSession, tokenizer_file)
        probe = vocabulary.encoder().encode(
            [b" one  two,\tthree\n", b"one", b"two,", b"three"]
        )
        if probe[0].tolist() != probe.values[probe.bounds[1] :].tolist():
            raise ValueError(
                "this needs a tokenizer that encodes words apart from white space"
            )
        words = documents.select(F.explode(_split_words()).alias("word"))
        counts = (
            words.groupBy("word")
            .count()
            .withColumn("word", F.col("word").cast("binary"))
        )
        encoded_words = materialise(
            map_batches(
                counts,
                partial(_encode_words, vocabulary),
                "word binary, count long, packed binary",
            ).withColumn("word", F.col("word").cast("string"))
        )
        is_short = F.octet_length("word") <= COMMON_WORD_BYTES
        is_common = is_short & (
            F.col("count")
            > _rare_word_threshold(encoded_words.filter(is_short), common_words)
        )
        common, rare = (
            encoded_words.filter(condition).drop("count")
            for condition in (is_common, ~is_common)
        )
        return cls(materialise(common), rare)

    @frees_scratch
    def encode(self, documents: DataFrame) -> DataFrame:
        """Encode all or a subset of the documents this table was built from. See :func:`encode`."""
        by_position = F.sort_array(F.collect_set(F.struct("position", "packed")))
        rare_words = (
            documents.select(document_key().alias("document"), "text")
            .select("document", F.posexplode(_split_words()).alias("position", "word"))
            .join(F.broadcast(self.common.select("word")), "word", "left_anti")
            .join(self.rare, "word")
            .select("document", "position", "packed")
            # The join spreads a document across partitions, so map-side aggregation would not help.
            .repartition("document")
            .groupBy("document")
            .agg(by_position["packed"].alias("rare"))
        )
        texts = join_document_results(
            documents.select("doc_id", "text"),
            materialise(rare_words),
            lambda result: {"rare": result["rare"]},
        )
        document_words = texts.select(
            F.col("doc_id").cast("long"), "rare", _split_words().alias("words")
        )
        chunks = _join_elements(document_words, "words", self.common)
        return map_batches(chunks, _assemble_ids, f"doc_id long, {ID_COLUMNS}")


@frees_scratch
def encode(
    documents: DataFrame, tokenizer_file: str, common_words: int = COMMON_WORDS
) -> DataFrame:
    """Encode each document, returning ``doc_id``, ``n_tokens``, ``ids`` and ``id_bytes``.

    The ids match those from encoding the full text with the ``tokenizers`` file without adding
    special tokens. ``id_bytes`` holds them as unsigned little-endian 32-bit integers.
    ``common_words`` limits the broadcast size and does not affect the result.

    Null, empty or blank texts have no tokens, and long texts are not truncated. Rows with a null or
    duplicate ``doc_id`` are each encoded from their own text. Empty input gives empty output. Other
    columns are ignored.
    """
    return WordTable.of(documents, tokenizer_file, common_words).encode(documents)


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace ``ids`` with ``decoded``: the space-separated tokens, including special tokens.

    This matches ``tokenizers`` when the file configures no decoder. Null and unknown ids are
    skipped, and a null or empty array gives an empty string. No shuffle is needed. Other columns
    pass through, except that an existing ``decoded`` column is replaced.
    """
    spark = encoded.sparkSession
    tokenizer = Vocabulary(spark, tokenizer_file).encoder().tokenizer
    if tokenizer.decoder is not None:
        raise ValueError("this needs a tokenizer whose pieces are decoded as they are")
    rows = [
        (token_id, f" {token}") for token, token_id in tokenizer.get_vocab().items()
    ]
    token_lookup = materialise(
        create_literal_dataframe(spark, rows, build_schema(id=INTEGER, piece=STRING))
    )
    chunks = _join_elements(encoded.drop("decoded"), "ids", token_lookup)
    text_chunks = chunks.withColumn("values", F.concat_ws("", "values"))
    schema = build_schema(
        encoded.drop("decoded", "ids").schema.toNullable(), decoded=STRING
    )
    return map_batches(text_chunks, partial(_assemble_texts, schema.names), schema)


def _split_words() -> Column:
    """Split the text on spaces and newlines. The tokenizer drops any other whitespace itself."""
    return split_at_spaces(F.replace(text_or_empty(), F.lit("\n"), F.lit(" ")))


def _rare_word_threshold(word_counts: DataFrame, max_words: int) -> int:
    """Return a frequency that at most ``max_words`` words exceed, using a log-scale histogram."""
    histogram = word_counts.groupBy(F.floor(8 * F.log2("count"))).agg(
        F.max("count"), F.count("*")
    )
    remaining = max_words
    for _, max_count, n_words in sorted(histogram.collect(), reverse=True):
        remaining -= n_words
        if remaining < 0:
            return max_count
    return 0


def _join_elements(df: DataFrame, array_col: str, lookup: DataFrame) -> DataFrame:
    """Left join each element of ``array_col`` to a broadcastable key-value ``lookup``.

    Sending a row to a Python worker costs far more than a lookup, so arrays are split into chunks
    and each slot of a chunk is joined to the same broadcast table. A row's chunks stay adjacent and
    ordered, so they can be reassembled without a shuffle. The result has each chunk's ``position``
    and ``values``, followed by the passthrough columns, which are populated only at position 0.
    """
    passthrough_schema = df.drop(array_col).schema
    aliases = [f"carried_{i}" for i in range(len(passthrough_schema))]
    rename_map = dict(zip(passthrough_schema.names, aliases, strict=True)) | {
        array_col: "keys"
    }
    n_keys = F.zeroifnull(F.array_size("keys"))
    chunk_start = F.col("position") * _CHUNK_SIZE
    positions = F.sequence(F.lit(0), ((n_keys - 1) / _CHUNK_SIZE).cast("int"))
    chunks = (
        df.toDF(*map(rename_map.get, df.columns))
        .withColumn("position", F.explode(positions))
        .withColumn("length", F.least(n_keys - chunk_start, F.lit(_CHUNK_SIZE)))
        .withColumns(
            {
                f"key_{slot}": F.get("keys", chunk_start + slot)
                for slot in range(_CHUNK_SIZE)
            }
        )
    )
    for slot in range(_CHUNK_SIZE):
        slot_lookup = F.broadcast(lookup.toDF(f"key_{slot}", f"value_{slot}"))
        chunks = chunks.join(slot_lookup, f"key_{slot}", "left")

    def keep_in_first_chunk(name: str, data_type: DataType) -> Column:
        # Use empty arrays: Spark takes quadratic time to write consecutive null arrays to Arrow.
        placeholder = F.array() if isinstance(data_type, ArrayType) else None
        return (
            F.when(F.col("position") == 0, F.col(name))
            .otherwise(placeholder)
            .alias(name)
        )

    values = F.slice(
        F.array(*[f"value_{slot}" for slot in range(_CHUNK_SIZE)]), 1, F.col("length")
    )
    passthrough_cols = map(
        keep_in_first_chunk, aliases, [field.dataType for field in passthrough_schema]
    )
    return chunks.select("position", values.alias("values"), *passthrough_cols)


def _passthrough_columns(batch: pa.RecordBatch, offsets: np.ndarray) -> list[pa.Array]:
    """Return the passthrough columns of the rows that :func:`_join_elements` split into chunks."""
    return [column.take(offsets[:-1]) for column in batch.columns[2:]]


def _encode_words(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for batch in batches:
        packed = to_binary_array(vocabulary.encoder().encode(batch["word"].to_pylist()))
        yield pa.record_batch(
            {"word": batch["word"], "count": batch["count"], "packed": packed}
        )


def _assemble_ids(batches: Batches) -> Batches:
    """Assemble each document's ids, filling common-word lookup misses with rare-word ids in order."""
    for batch, offsets in rebatch_by_group(batches):
        doc_ids, rare_ids = _passthrough_columns(batch, offsets)
        common_ids, rare_ids = (
            column.flatten().cast(pa.binary()) for column in (batch["values"], rare_ids)
        )
        if common_ids.null_count != len(rare_ids):
            raise ValueError("the word table was made from other documents")
        packed = pc.replace_with_mask(common_ids, common_ids.is_null(), rare_ids)
        ids = concat_token_ids(
            packed, offsets_from_sizes(batch["values"].value_lengths())[offsets]
        )
        yield pa.record_batch({"doc_id": doc_ids, **id_columns(ids)})


def _assemble_texts(names: list[str], batches: Batches) -> Batches:
    for batch, offsets in rebatch_by_group(batches):
        space_prefixed = pc.binary_join(
            to_list_array(batch["values"].cast(pa.string()), offsets), ""
        )
        yield pa.record_batch(
            [
                *_passthrough_columns(batch, offsets),
                pc.utf8_slice_codeunits(space_prefixed, 1),
            ],
            names,
        )
