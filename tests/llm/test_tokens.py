"""Tests for token encoding, decoding, counting and sharding against the tokenizers library."""

import hashlib
import io
import json
import os
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from afterbell.llm import queries
from afterbell.llm.tokens import bpe, chunks, counts, shards, varbyte
from afterbell.llm.tokens.prefix_trie import TrieEncoder, build_trie
from afterbell.llm.tokens.rank_merge import RankMerger
from afterbell.llm.tokens.shard_format import Block, ShardWriter, read_blocks
from afterbell.llm.tokens.vocabulary import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    random_sentence,
    make_documents_df,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    random_sentence(1),
    random_sentence(1),
    random_sentence(2, words=400_000),
]
parametrize_tokenizers = pytest.mark.parametrize(
    "name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER]
)
load_vocabulary = cache(Vocabulary.load)


@cache
def built(kind, name):
    return kind(load_vocabulary(name))


@cache
def library_ids(name, text):
    return (
        built(Vocabulary.library, name).encode(text or "", add_special_tokens=False).ids
    )


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def load_tokenizer_json(name):
    return json.loads(
        Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    )


@parametrize_tokenizers
def test_encode_and_decode_match_library(spark, name):
    result_df = bpe.decode(
        bpe.encode(documents(spark, TEXTS), load_vocabulary(name)),
        load_vocabulary(name),
    )
    decode = built(Vocabulary.library, name).decode
    for row, text in zip(sorted(result_df.collect()), TEXTS, strict=True):
        ids = library_ids(name, text)
        assert (row.n_tokens, row.ids) == (len(ids), pack_token_ids(ids))
        assert row.text == decode(ids, skip_special_tokens=False)


@parametrize_tokenizers
def test_token_counts_match_library(spark, name):
    rows = sorted(
        counts.count_tokens(documents(spark, TEXTS), load_vocabulary(name)).collect()
    )
    assert [row[1:] for row in rows] == [
        (len((text or "").encode()), len(library_ids(name, text))) for text in TEXTS
    ]


@parametrize_tokenizers
@settings(deadline=None)
@given(words=st.lists(st.text("aehint=-0", min_size=1, max_size=30), max_size=40))
def test_trie_encoder_and_rank_merger_match_bpe_model(name, words):
    model = built(Vocabulary.library, name).model
    expected = {word: [token.id for token in model.tokenize(word)] for word in words}
    assert dict(built(TrieEncoder, name).encode(words)) == expected
    assert built(RankMerger, name).count(words).tolist() == [
        len(expected[word]) for word in words
    ]


@parametrize_tokenizers
@settings(deadline=None, max_examples=300)
@given(
    parts=st.lists(
        st.sampled_from([*"as'T1.<|é \n\xa0\u2003\u0301", "<|endoftext|>"]) | st.text()
    )
)
def test_chunking_preserves_token_ids(name, parts):
    text = "".join(parts)
    mapper = chunks.ChunkMapper(
        load_vocabulary(name),
        lambda batch: [pack_token_ids(library_ids(name, chunk)) for chunk in batch],
        pa.binary(),
    )
    assert mapper.joined(pa.array(["", text, text]))[1].as_py() == pack_token_ids(
        library_ids(name, text)
    )


@parametrize_tokenizers
@settings(deadline=None)
@given(text=st.from_regex(r"[ \n]?[A-Za-z\xc0-\xff]+", fullmatch=True))
def test_pre_tokenizer_matches_library_for_plain_words(name, text):
    tokenizer = built(Vocabulary.library, name)
    normalized = (
        tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    )
    expected = [
        word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
    ]
    assert built(Vocabulary.pre_tokenizer, name)(text) == expected


def test_trie_shares_common_prefix_nodes():
    ten_node = {"": "ten", "t": ("t", {"": "tent"})}
    tea_node = {"": "tea"}
    assert build_trie(["tent", "tea", "ten"]) == {
        "t": ("te", {"n": ("n", ten_node), "a": ("a", tea_node)})
    }


def test_cache_eviction_preserves_results(monkeypatch):
    monkeypatch.setattr(chunks, "_MEMO_BYTES", 100)
    length_mapper = chunks.ChunkMapper(
        load_vocabulary(queries.BYTE_TOKENIZER),
        lambda batch: [len(chunk) for chunk in batch],
        pa.int64(),
    )
    for seed in (1, 2, 1):
        assert length_mapper.summed(pa.array([random_sentence(seed)])).tolist() == [
            len(random_sentence(seed))
        ]


def test_decode_skips_unknown_ids_and_overwrites_text_column(spark):
    rows = [(pack_token_ids([64, 4_000_000_000, 65]), "old"), (None, "old")]
    encoded_df = spark.createDataFrame(rows, "ids binary, text string")
    decoded_df = bpe.decode(encoded_df, load_vocabulary(queries.BYTE_TOKENIZER))
    assert [row.text for row in decoded_df.collect()] == ["ab", ""]


def test_context_dependent_tokenizer_skips_chunking(spark):
    config = load_tokenizer_json(queries.BYTE_TOKENIZER)
    config["pre_tokenizer"]["add_prefix_space"] = True
    vocabulary = Vocabulary(json.dumps(config))
    expected = vocabulary.library().encode("one,two\nthree").ids
    assert bpe.encode(
        documents(spark, ["one,two\nthree"]), vocabulary
    ).first().ids == pack_token_ids(expected)


def test_rejects_unsupported_tokenizer_configs():
    config = load_tokenizer_json(queries.BYTE_TOKENIZER)
    config["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="after those of its parts"):
        Vocabulary(json.dumps(config))
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary(json.dumps(config))


def test_varbyte_stores_lengths_in_control_bytes_and_values_in_data_bytes():
    control, data = varbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 255]))
    assert control == bytes([0b11_10_01_00, 0])
    assert data == bytes([*range(1, 11), 255, 0, 0, 0])


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_varbyte_round_trip(values):
    encoded = varbyte.encode(np.array(values, np.uint32))
    assert varbyte.decode(*encoded, len(values)).tolist() == values


def test_shards_store_contiguous_token_stream_ordered_by_doc_id(spark, tmp_path):
    name = queries.WORD_TOKENIZER
    path = str(tmp_path / "with space")
    rows = [(50 - 7 * i, text, None) for i, text in enumerate(TEXTS)]
    rows += [rows[3], (None, "no id", None)]
    shards.write_shards(
        make_documents_df(spark, rows), load_vocabulary(name), path, end_id=1
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    ids_per_doc = [[*library_ids(name, text), 1] for _, text, _ in rows]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row[0], next(offsets), len(ids), pack_token_ids(ids))
        for row, ids in zip(rows, ids_per_doc)
    ]
    assert (
        sorted(shards.read_shards(spark, path).collect(), key=lambda row: row.start)
        == expected
    )
    with pytest.raises(FileExistsError):
        shards.write_shards(
            make_documents_df(spark, rows), load_vocabulary(name), path, end_id=1
        )


def test_most_frequent_id_has_rank_zero_and_corruption_fails_checksum(spark, tmp_path):
    name = queries.WORD_TOKENIZER
    shards.write_shards(
        documents(spark, ["zebra " * 1000]), load_vocabulary(name), str(tmp_path), 1
    )
    (shard_path,) = tmp_path.glob("*.ids")
    content = shard_path.read_bytes()
    assert np.frombuffer(content[4:16], "<u4").tolist() == [
        2,
        *library_ids(name, "zebra"),
        1,
    ]
    assert len(content) < 1.35 * 1001
    shard_path.write_bytes(content[:-1] + b"\x01")
    with pytest.raises(PythonException, match="checksum"):
        shards.read_shards(spark, str(tmp_path)).collect()


def test_rejects_truncated_shard():
    file = io.BytesIO()
    ShardWriter(file, np.array([70_000])).write(
        Block(pa.array([1]), np.array([70_000]), [0, 1])
    )
    assert next(read_blocks(io.BufferedReader(io.BytesIO(file.getvalue())))).ids == [
        70_000
    ]
    with pytest.raises(ValueError, match="cut off"):
        list(read_blocks(io.BufferedReader(io.BytesIO(file.getvalue()[:-1]))))


def test_empty_input_returns_no_rows(spark, tmp_path):
    docs_df = documents(spark, [])
    vocabulary = load_vocabulary(queries.WORD_TOKENIZER)
    shards.write_shards(docs_df, vocabulary, str(tmp_path), end_id=1)
    assert shards.read_shards(spark, str(tmp_path)).collect() == []
    assert bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).collect() == []
    assert counts.count_tokens(docs_df, vocabulary).collect() == []


def test_token_queries_match_library_on_sample_data(spark, sample_dir):
    docs_df = queries.table(spark, sample_dir, "documents")
    texts = column(docs_df, "text")
    ids_per_doc = [library_ids(queries.WORD_TOKENIZER, text) for text in texts]
    assert column(queries.bpe_round_trip(spark, sample_dir), "ids_sha256") == [
        hashlib.sha256(pack_token_ids(ids)).hexdigest() for ids in ids_per_doc
    ]
    shards_df = queries.token_shards(spark, sample_dir)
    assert column(shards_df, "ids_crc32") == [
        zlib.crc32(pack_token_ids([*ids, 1])) for ids in ids_per_doc
    ]
    assert column(shards_df, "start") == [
        0,
        *accumulate(len(ids) + 1 for ids in ids_per_doc[:-1]),
    ]
    assert column(queries.token_counts(spark, sample_dir), "over_limit") == [
        len(library_ids(queries.BYTE_TOKENIZER, text)) > 512 for text in texts
    ]
