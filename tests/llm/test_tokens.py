"""Tests for token encoding, counting, storage and packing against the tokenizer libraries."""

import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpus import (
    create_documents_df,
    library_ids,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tillroll.llm import packing, queries, token_store
from tillroll.llm.kernels.direct_codes import DirectCodes
from tillroll.llm.kernels.id_cache import IdCache
from tillroll.llm.token_counts import LengthTable, count_tokens, fit_length_table
from tillroll.llm.tokenizer import Tokenizer, tokenizer_path

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000▁"
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"aB1.,'sΣİßàíЯé\u0301語😀",
    "  ",
    "<|endoftext|>",
    "<s>",
]


@cache
def loaded(name):
    return Tokenizer(tokenizer_path(name))


@cache
def pieces_library():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(PIECES))


def expected_ids(text, name):
    return (
        pieces_library().encode(text or "")
        if name == PIECES
        else library_ids(text, name)
    )


def unpack_ids(id_bytes):
    return np.frombuffer(id_bytes, "<u4").tolist()


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", [WORDS, BYTES, PIECES])
@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_pretoken_encoding_matches_full_text_encoding(name, texts):
    assert loaded(name).is_separable and loaded(name).takes_plain_words == (
        name == WORDS
    )
    encoded = loaded(name).encode(pa.array(texts), 7).to_arrow().to_pylist()
    assert encoded == [expected_ids(text, name) + [7] for text in texts]


def test_non_separable_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    hf_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(BYTES))
    hf_tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    hf_tokenizer.save(path := str(tmp_path / "prefixed.json"))
    assert not Tokenizer(path).is_separable
    ids = Tokenizer(path).encode(pa.array(["one\ntwo three"]), 0).values.tolist()
    assert ids == hf_tokenizer.encode("one\ntwo three").ids + [0]


def test_full_cache_returns_correct_ids_and_retains_hot_keys():
    id_cache = IdCache(size_bytes=200, highest_id=50_000)
    cache_misses = []

    def encode(pretokens):
        cache_misses.extend(pretokens.to_pylist())
        return loaded(WORDS).encode_pretokens(pretokens)

    for i in range(100):
        words = ["the", f"the{i}", "the\0", "1234567890", "a" * (i % 30 + 1)]
        actual = id_cache.look_up(pa.array(words), encode).to_arrow().to_pylist()
        assert actual == list(map(library_ids, words))
    assert cache_misses.count("the") == 1


def test_length_table_lookup_has_no_false_positives():
    keys = pa.array([f" w{i}" for i in range(500)])
    table = LengthTable.of(keys, np.arange(500))
    lengths = table.look_up(keys)
    assert ((lengths == np.arange(500)) | (lengths == -1)).all() and (
        lengths >= 0
    ).mean() > 0.8
    assert (table.look_up(pa.array([f" v{i}" for i in range(500)])) == -1).all()


@pytest.mark.parametrize("name", [PIECES, BYTES])
def test_count_tokens_handles_edge_cases_with_small_length_table(spark, name):
    documents_df = create_documents_df(spark, make_edge_case_rows())
    path = tokenizer_path(name)
    table = fit_length_table(documents_df, path, entries=50)
    assert table.look_up(pa.array([" ab"])).tolist() == [1]
    counts_df = count_tokens(documents_df, path, table)
    expected = [
        (i, len((t or "").encode()), len(expected_ids(t, name)))
        for i, t in make_edge_case_rows()
    ]
    assert Counter(collect_rows(counts_df)) == Counter(expected)


def test_counts_corpus_tokens_without_shuffle(spark, small_dir):
    counts_df = queries.token_counts(spark, small_dir)
    assert "Exchange" not in get_physical_plan(counts_df)
    sizes = [
        (i, len(t.encode()), len(expected_ids(t, PIECES)))
        for i, t in read_table_rows(small_dir)
    ]
    assert sorted(collect_rows(counts_df)) == sorted(
        (*row, row[2] > 4096) for row in sizes
    )


@pytest.mark.parametrize(
    "alphabet, size", [(1, 1), (200, 513), (50_000, 4096), (300_000, 200_000)]
)
def test_direct_codes_support_random_access_and_full_decode(alphabet, size):
    ids = np.random.default_rng(size).integers(0, alphabet, size).astype("<u4")
    codes = DirectCodes.from_record(DirectCodes.encode(ids).to_record())
    positions = np.random.default_rng(0).permutation(size)
    assert (codes.at(positions) == ids[positions]).all() and (
        codes.decode() == ids
    ).all()


def test_direct_codes_use_under_two_bytes_per_token():
    ids = np.array(library_ids(generate_text(1, 20_000)), "<u4")
    codes = DirectCodes.encode(ids)
    assert codes.alphabet.nbytes + sum(
        a.nbytes for a in chain(*codes.levels)
    ) < 1.6 * len(ids)


def test_token_store_orders_edge_case_rows_and_supports_point_lookups(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rows = make_edge_case_rows() + [(n, generate_text(n, n)) for n in range(10, 40)]
    store_dir = str(tmp_path / "store")
    token_store.write_token_store(
        create_documents_df(spark, rows), store_dir, tokenizer_path(WORDS), 2
    )
    rows.sort(key=lambda row: zlib.crc32((row[1] or "").encode()))
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0))
    ids = [library_ids(text) + [2] for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)
    stored_rows = collect_rows(
        token_store.read_token_store(spark, store_dir).orderBy("start")
    )
    assert [(*row[:3], unpack_ids(row[3])) for row in stored_rows] == [
        (doc_id, start, len(tokens), tokens)
        for (doc_id, _), start, tokens in zip(rows, starts, ids)
    ]

    flat_ids = list(chain(*ids))
    valid_positions = [*range(0, len(flat_ids) - 1, 97), len(flat_ids) - 1]
    positions_df = spark.createDataFrame(
        zip([*valid_positions, 0, -1, len(flat_ids), None]), "position long"
    )
    assert sorted(collect_rows(token_store.lookup_tokens(positions_df, store_dir))) == [
        (n, flat_ids[n]) for n in valid_positions
    ]
    with pytest.raises(AnalysisException):
        token_store.write_token_store(
            create_documents_df(spark, rows), store_dir, tokenizer_path(WORDS), 2
        )


def test_token_store_round_trips_corpus(spark, small_dir):
    ids = {
        doc_id: library_ids(text) + [2]
        for doc_id, text in sorted(read_table_rows(small_dir))
    }
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (i, start, len(tokens), checksum(tokens))
        for (i, tokens), start in zip(ids.items(), starts)
    ]
    assert sorted(collect_rows(queries.stored_tokens(spark, small_dir))) == expected


@pytest.mark.parametrize("length", [7, 2048])
def test_packed_sequences_are_full_and_preserve_all_documents(spark, configure, length):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    packed_df = packing.pack_sequences(
        create_documents_df(spark, make_edge_case_rows()),
        tokenizer_path(WORDS),
        1,
        length,
    )
    sequences = sorted(collect_rows(packed_df), key=lambda row: row[0])
    documents = []
    assert [row[:2] for row in sequences[:-1]] == [
        (n, length) for n in range(len(sequences) - 1)
    ]
    for _, n_tokens, ids, pieces in sequences:
        offsets = list(accumulate((piece["length"] for piece in pieces), initial=0))
        assert offsets == [*(piece["offset"] for piece in pieces), n_tokens]
        for piece in pieces:
            if piece["start"] == 0:
                documents.append((piece["doc_id"], piece["doc_tokens"], []))
            assert (piece["doc_id"], piece["start"]) == (
                documents[-1][0],
                len(documents[-1][2]),
            )
            documents[-1][2].extend(
                unpack_ids(ids)[piece["offset"] :][: piece["length"]]
            )
    expected = [
        (doc_id, (*library_ids(text), 1)) for doc_id, text in make_edge_case_rows()
    ]
    assert Counter((doc_id, tuple(ids)) for doc_id, _, ids in documents) == Counter(
        expected
    )
    assert all(total == len(ids) for _, total, ids in documents)


@pytest.mark.parametrize("text, padding", [("a b c", 0), ("a b c d", 11)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, text, padding):
    documents_df = create_documents_df(spark, [(1, text)])
    last_sequence = packing.pack_sequences(
        documents_df, tokenizer_path(WORDS), 1, 16, pad_id=300
    ).first()
    assert unpack_ids(last_sequence.ids) == library_ids(text) + [1] + [300] * padding


def test_packed_pieces_cover_each_token_exactly_once(spark, small_dir):
    ids = {
        doc_id: library_ids(text) + [1] for doc_id, text in read_table_rows(small_dir)
    }
    token_counts = Counter()
    pieces = sorted(queries.packed_pieces(spark, small_dir).collect())
    for doc_id, start, length, crc, total, *_ in pieces:
        assert (start, total) == (token_counts[doc_id], len(ids[doc_id]))
        assert crc == checksum(ids[doc_id][start : start + length])
        token_counts[doc_id] += length
    assert token_counts == {doc_id: len(tokens) for doc_id, tokens in ids.items()}


def test_empty_input_produces_no_tokens(spark, tmp_path):
    empty_df = create_documents_df(spark, [])
    path = tokenizer_path(WORDS)
    store_dir = str(tmp_path / "store")
    token_store.write_token_store(empty_df, store_dir, path, 2)
    assert token_store.read_token_store(spark, store_dir).collect() == []
    assert count_tokens(empty_df, path).collect() == []
    assert packing.pack_sequences(empty_df, path, 1).collect() == []
