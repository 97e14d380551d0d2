"""Tokenizer file loading, and per-worker encoders that are cached across tasks."""

import json
import os
from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallywatch.llm.batches import (
    Ragged,
    to_binary_array,
    offsets_from_sizes,
    as_byte_view,
)

# Token ids are exchanged and hashed as unsigned little-endian 32-bit integers.
ID = np.dtype("<u4")
ID_COLUMNS = "n_tokens long, ids array<int>, id_bytes binary"

# Maximum entries in each of a worker's two cache generations, and maximum size of a cached piece.
CACHED_PIECES = 250_000
CACHED_PIECE_BYTES = 48

_PIECES_PER_CALL = 2048
_CACHE = pa.schema({"piece": pa.binary(), "ids": pa.binary()})


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "name the folder with the tokenizer files, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


class Vocabulary:
    """A ``tokenizers`` JSON file, read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )

    def settings(self) -> dict:
        return json.loads(self._definition.value)

    def encoder(self) -> "Encoder":
        """Return the current process's cached encoder for this tokenizer."""
        return _get_encoder(self._definition.value)


class Encoder:
    """Encodes pieces of text independently, without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        # Spark allocates one core per task, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._recent = self._older = _CACHE.empty_table()

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """The byte length of each token of a byte-level tokenizer, indexed by token id."""
        vocab = self.tokenizer.get_vocab()
        sizes = np.zeros(max(vocab.values()) + 1, np.int32)
        sizes[list(vocab.values())] = list(map(len, vocab))
        for token_id, added_token in self.tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        return sizes

    def encode(self, pieces: Sequence[bytes]) -> Ragged:
        """Return each piece's token ids. Invalid UTF-8 is treated as the replacement character."""
        ids = []
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            texts = [
                piece.decode(errors="replace")
                for piece in pieces[start : start + _PIECES_PER_CALL]
            ]
            encodings = self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        return Ragged(
            np.fromiter(chain.from_iterable(ids), ID),
            offsets_from_sizes(list(map(len, ids))),
        )

    def encode_cached(
        self,
        pieces: Sequence[bytes] | pa.BinaryArray,
        encode_misses: Callable[[pa.BinaryArray], Ragged] | None = None,
    ) -> pa.BinaryArray:
        """Return each piece's packed token ids, using a bounded cache of recently used pieces.

        ``encode_misses`` is an optional faster equivalent of :meth:`encode` for cache misses.
        """
        dict_encoded = pa.array(pieces, pa.binary()).dictionary_encode()
        distinct = dict_encoded.dictionary
        recent_indices, recent_ids = _look_up_cached(self._recent, distinct)
        remaining_indices = np.delete(np.arange(len(distinct)), recent_indices)
        older_indices, older_ids = _look_up_cached(
            self._older, distinct.take(remaining_indices)
        )
        miss_indices = np.delete(remaining_indices, older_indices)
        misses = distinct.take(miss_indices)
        encoded = (
            encode_misses(misses) if encode_misses else self.encode(misses.to_pylist())
        )

        order = np.empty(len(distinct), np.int64)
        order[
            np.concatenate(
                [recent_indices, remaining_indices[older_indices], miss_indices]
            )
        ] = np.arange(len(order))
        packed = pa.concat_arrays(
            [*recent_ids.chunks, *older_ids.chunks, to_binary_array(encoded)]
        ).take(order)
        cacheable_indices = remaining_indices[
            as_byte_view(distinct).sizes[remaining_indices] <= CACHED_PIECE_BYTES
        ]
        self._remember(
            pa.table([distinct, packed], schema=_CACHE).take(
                cacheable_indices[:CACHED_PIECES]
            )
        )
        return packed.take(dict_encoded.indices)

    def _remember(self, entries: pa.Table) -> None:
        if len(self._recent) + len(entries) > CACHED_PIECES:
            self._older, self._recent = self._recent, entries
        else:
            self._recent = pa.concat_tables([self._recent, entries]).combine_chunks()


def concat_token_ids(packed: pa.BinaryArray, offsets: np.ndarray) -> Ragged:
    """Concatenate the packed ids of each group of consecutive pieces delimited by ``offsets``."""
    byte_view = as_byte_view(packed)
    return Ragged(byte_view.values.view(ID), byte_view.bounds[offsets] // ID.itemsize)


def id_columns(ids: Ragged) -> dict[str, pa.Array]:
    """Build the ``ID_COLUMNS``: the token count, the ids as integers, and the ids as packed bytes."""
    return {
        "n_tokens": pa.array(ids.sizes, pa.int64()),
        "ids": ids.signed().to_arrow(),
        "id_bytes": to_binary_array(ids),
    }


def _look_up_cached(
    cache: pa.Table, pieces: pa.BinaryArray
) -> tuple[np.ndarray, pa.ChunkedArray]:
    """Return the indices and packed ids of the cache hits in ``pieces``, which must be distinct."""
    indices = pc.index_in(cache["piece"], value_set=pieces)
    return indices.drop_null().to_numpy(), cache["ids"].filter(indices.is_valid())


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)
