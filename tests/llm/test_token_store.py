from __future__ import annotations

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from labmeter.llm import queries, token_ids
from labmeter.llm.token_ids import build_text_encoder, tokenizer_file
from labmeter.llm.token_store import OrcLayout, TokenStore
from tests.builders import configured
from tests.compare import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    needs_tokenizers,
    random_text,
)

pytestmark = needs_tokenizers

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_STRINGS = [
    *"aZé́ÀßÿΣİ×1.,!' \t\n\x0b\x1c\x85 　\0品😀",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    " J\u030c",
]
TEXTS = (
    st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join)
    | st.text()
    | st.text(st.characters(max_codepoint=255))
)


@pytest.fixture(scope="module")
def tokenizers() -> dict[str, Tokenizer]:
    return {name: Tokenizer.from_file(tokenizer_file(name)) for name in (WORDS, BYTES)}


@pytest.fixture(scope="module")
def wordwise():
    return build_text_encoder(Path(tokenizer_file(WORDS)).read_text(encoding="utf-8"))


def rows_scanned(df) -> int:
    """Run the query and return the number of rows decoded by the token file scan, before Spark's post-scan filter."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@settings(deadline=None, max_examples=1_000, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_reference_tokenizer(tokenizers, wordwise, texts):
    expected = [
        tokenizers[WORDS].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert wordwise(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


def test_encoder_handles_cache_collisions_and_long_shared_prefixes(
    tokenizers, monkeypatch
):
    monkeypatch.setattr(token_ids, "_CACHE_SLOTS", 16)
    encode = build_text_encoder(tokenizers[WORDS].to_str())
    for text in [
        random_text(1),
        random_text(1),
        "internationalist",
        "internationalists",
        "zqxjzqxjzqxjzqxj",
    ] * 2:
        assert encode(pa.array([text])).to_pylist() == [
            tokenizers[WORDS].encode(text).ids
        ]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_edge_case_rows_are_stored_in_id_order_with_contiguous_offsets(
    spark, tmp_path, tokenizers, name
):
    store = TokenStore.write(
        make_documents(spark, EDGE_CASE_ROWS),
        str(tmp_path),
        tokenizer_file(name),
        end_id=2,
    )
    offsets, doc_ids, token_counts, ids = zip(
        *collect_sorted(store.read(), "start", "doc_id", "n_tokens", "ids")
    )
    encode = tokenizers[name].encode
    expected = [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(zip(doc_ids, ids)) == sort_rows(expected)
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    assert token_counts == tuple(map(len, ids)) and offsets == (
        0,
        *accumulate(token_counts[:-1]),
    )


def test_orc_reads_use_row_index_bloom_filter_and_stripe_parallelism(spark, tmp_path):
    docs = make_documents(spark, [(2 * i, random_text(i, 30)) for i in range(20_000)])
    layout = OrcLayout(stripe_bytes=50_000, false_positive_rate=0.001)
    store = TokenStore.write(docs, str(tmp_path), tokenizer_file(WORDS), None, layout)
    files = [orc.ORCFile(file) for file in tmp_path.glob("tokens/*.orc")]
    assert {(file.row_index_stride, file.file_version) for file in files} == {
        (1_000, "0.12")
    }
    assert sum(file.nstripes for file in files) > len(files)

    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "20k",
        },
    ):
        assert collect_sorted(store.look_up([4_444, 4_445]), "doc_id") == [(4_444,)]
        assert 0 < rows_scanned(store.look_up([4_444])) <= 1_000
        # This odd ID is absent but within a row group's min/max range, so only the Bloom filter can rule it out.
        assert rows_scanned(store.look_up([4_445])) == 0
        assert store.read().selectExpr("spark_partition_id()").distinct().count() > len(
            files
        )


def test_empty_input_writes_empty_store(spark, tmp_path):
    assert (
        TokenStore.write(
            make_documents(spark, []), str(tmp_path), tokenizer_file(WORDS), 2
        )
        .read()
        .collect()
        == []
    )


def test_sample_corpus_checksums_match_reference_tokenizer(spark, samples, tokenizers):
    expected, offset = [], 0
    for doc_id, text in collect_sorted(
        queries.read_table(spark, samples / "sf0.01", "documents"), "doc_id", "text"
    ):
        ids = np.array(
            [*tokenizers[WORDS].encode(text, add_special_tokens=False).ids, 2],
            dtype="<u4",
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            collect_sorted(queries.stored_tokens(spark, samples / "sf0.01")) == expected
        )
