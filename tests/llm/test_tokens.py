"""Tests for token counts, token files and word-table encoding against the tokenizers library."""

from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywatch.llm import token_files, vocabularies, word_bpe
from tallywatch.llm.addressable_codes import CHUNK_WIDTHS, Segment, encode_segment
from tallywatch.llm.pretokens import encode_together, split_pretokens
from tallywatch.llm.token_counts import count_tokens, frequent_pretokens
from tallywatch.llm.token_files import read_token_files, tokens_at, write_token_files
from tests.comparing import assert_same_rows
from tests.llm.corpora import collect_results, documents, make_edge_case_rows, words

_FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0 　.,!'\")a1sé日à", "ll", "<|endoftext|>", "  "]


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(_FRAGMENTS) | st.text(max_size=2)).map("".join))
)
def test_pretokenization_preserves_token_ids(byte_ids, texts):
    pretokens, offsets = split_pretokens(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    for i, text in enumerate(texts):
        doc_pretokens = pretokens[offsets[i] : offsets[i + 1]].to_pylist()
        assert [
            token for pretoken in doc_pretokens for token in byte_ids(pretoken.decode())
        ] == byte_ids(text)


@pytest.fixture(scope="module")
def byte_vocabulary(spark, byte_file) -> vocabularies.Vocabulary:
    return vocabularies.Vocabulary(spark, byte_file)


# Random bytes are inserted to simulate corrupted text.
_PIECES = st.lists(st.sampled_from(_FRAGMENTS).map(str.encode), max_size=4).map(
    b"".join
)
_CORRUPTED_PIECES = st.tuples(_PIECES, st.binary(max_size=3), _PIECES).map(b"".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(_PIECES) | st.lists(_PIECES | _CORRUPTED_PIECES))
def test_batch_encoding_matches_individual_encoding(byte_vocabulary, byte_ids, pieces):
    actual = encode_together(byte_vocabulary.encoder(), pa.array(pieces, pa.binary()))
    assert actual.to_arrow().to_pylist() == [
        byte_ids(piece.decode(errors="replace")) for piece in pieces
    ]


def test_unseen_words_are_batched_and_tokenized_once(
    byte_vocabulary, byte_ids, monkeypatch
):
    encoder = byte_vocabulary.encoder()
    text = "é<|endoftext|> " + " ".join(words("unseen", 2000))
    encode_spy = MagicMock(wraps=encoder.encode)
    monkeypatch.setattr(encoder, "encode", encode_spy)
    batch = pa.record_batch({"doc_id": [1], "text": [text.encode()]})
    actual = token_files._encode_batches(byte_vocabulary, 0, [batch] * 2)
    assert [ids.values.tolist() for _, ids in actual] == [[*byte_ids(text), 0]] * 2
    first_call_size, second_call_size = (
        len(call.args[0]) for call in encode_spy.call_args_list
    )
    assert 0 < first_call_size < 50 and second_call_size == 0


@pytest.mark.parametrize("frequent", [None, []], ids=["both tiers", "caches only"])
def test_token_counts(spark, byte_file, byte_ids, frequent):
    result = count_tokens(
        documents(spark, make_edge_case_rows(), clashing=True), byte_file, frequent
    )
    assert_same_rows(
        collect_results(result, ["n_bytes", "n_tokens"]),
        [
            (*row, len((row[1] or "").encode()), len(byte_ids(row[1])))
            for row in make_edge_case_rows()
        ],
    )


def test_finds_most_frequent_pretokens_across_partitions(spark):
    rows = [(n, f"start{n} the of the, of the rare{n}") for n in range(30)]
    assert frequent_pretokens(documents(spark, rows), most=3) == [b" the", b" of", b","]


def test_worker_cache_is_bounded_and_returns_correct_ids(
    spark, byte_file, byte_ids, monkeypatch
):
    monkeypatch.setattr(vocabularies, "CACHED_PIECES", 10)
    encoder = vocabularies.Vocabulary(spark, byte_file).encoder()
    for start in range(0, 60, 4):
        pretokens = words("cache", 100)[start : start + 16]
        actual = encoder.encode_cached([pretoken.encode() for pretoken in pretokens])
        assert actual.to_pylist() == [
            packed(byte_ids(pretoken)) for pretoken in pretokens
        ]
    assert len(encoder._recent) + len(encoder._older) <= 20


def test_rejects_incompatible_tokenizer(spark, byte_file, word_file):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), word_file)
    with pytest.raises(ValueError, match="white space"):
        word_bpe.encode(documents(spark, []), byte_file)


@pytest.mark.parametrize("widths", [CHUNK_WIDTHS, (8, 8, 8, 8), (4,) * 8])
@pytest.mark.parametrize("count", [0, 1, 512, 20_001])
def test_segment_supports_random_access_with_bounded_reads(widths, count):
    rng = np.random.default_rng(count)
    ids = (rng.integers(0, 2**32, count) >> rng.integers(0, 33, count)).astype(
        np.uint32
    )
    buffer = b"offset" + encode_segment(ids, widths)
    read_sizes = []

    def read_at(size: int, offset: int) -> bytes:
        read_sizes.append(size)
        return buffer[offset : offset + size]

    segment = Segment(read_at, len(b"offset"))
    assert np.array_equal(segment.read(0, count), ids)
    assert np.array_equal(
        segment.read(count // 3, count // 2), ids[count // 3 :][: count // 2]
    )
    for index in range(count - 1, -1, -37):
        read_sizes.clear()
        assert segment[index] == ids[index] and sum(read_sizes) <= 70 * len(widths)
    with pytest.raises(IndexError):
        segment.read(count, 1)


def test_token_files_round_trip_in_doc_id_order(
    spark, as_if_large, byte_file, byte_ids, tmp_path
):
    corpus = documents(spark, make_edge_case_rows(), clashing=True)
    output_dir = str(tmp_path)
    write_token_files(corpus, byte_file, output_dir, end_id=50256)
    (tmp_path / "segments" / "000000-lost-attempt.dac").write_bytes(b"half a file")
    rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert_same_rows(
        [(row.doc_id, row.ids) for row in rows],
        [(doc_id, [*byte_ids(text), 50256]) for doc_id, text in make_edge_case_rows()],
    )
    non_null_ids = sorted(
        doc_id for doc_id, _ in make_edge_case_rows() if doc_id is not None
    )
    assert [row.doc_id for row in rows] == [*non_null_ids, None, None]

    stream = []
    for row in rows:
        assert (row.start, row.n_tokens) == (len(stream), len(row.ids))
        assert row.id_bytes == packed(row.ids)
        stream += row.ids
    valid_positions = [0, *range(len(stream) - 1, 0, -997)]
    positions_df = spark.createDataFrame(
        [*valid_positions, 0, None, -1, len(stream)], "long"
    ).toDF("position")
    assert_same_rows(
        tokens_at(positions_df, output_dir).collect(),
        [(pos, stream[pos]) for pos in valid_positions],
    )


def test_does_not_overwrite_existing_corpus(spark, byte_file, tmp_path):
    (tmp_path / "manifest").mkdir()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "text")]), byte_file, str(tmp_path))


@pytest.mark.parametrize("common_words", [0, 200, 10**6])
def test_word_table_round_trip(
    spark, as_if_large, word_file, word_round_trip, common_words
):
    def make_expected_row(doc_id: int | None, text: str | None) -> tuple:
        ids, decoded = word_round_trip(text)
        return doc_id, len(ids), packed(ids), ids, decoded

    corpus = documents(spark, make_edge_case_rows(), clashing=True)
    table = word_bpe.WordTable.of(corpus, word_file, common_words)
    assert table.common.count() <= common_words
    result = word_bpe.decode(
        table.encode(corpus).selectExpr("*", "ids AS copy"), word_file
    )
    assert_same_rows(
        result.collect(), [make_expected_row(*row) for row in make_edge_case_rows()]
    )


def test_decoding_skips_null_and_unknown_ids(spark, word_file, word_round_trip):
    ids, decoded = word_round_trip("two words")
    rows = [(None, 1, "old"), ([], 2, "old"), ([None, -1, *ids, 10**6], None, "old")]
    encoded = spark.createDataFrame(
        rows, "ids array<int>, position int, decoded string"
    )
    result = word_bpe.decode(encoded, word_file).select("position", "decoded")
    assert_same_rows(result.collect(), [(1, ""), (2, ""), (None, decoded)])
