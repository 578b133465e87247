"""Test token files and prefix counts against the tokenizer library's encoding of full texts."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lendmill.llm import pfor, queries
from lendmill.llm.token_counts import (
    PrefixCounter,
    token_count,
    truncate,
    with_prefix_counts,
)
from lendmill.llm.token_files import TokenFiles
from lendmill.llm.tokenizer import Encoder, read_tokenizer
from tests.compare import values
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    to_row_counter,
    make_corpus_df,
    make_docs,
    read_sample_column,
)

EOS_TOKEN_ID = 2

# Special cases of the pre-tokenizer's split pattern, concatenated at random to build test inputs.
FRAGMENTS = [
    *" \n\t\r'.,!-<|>1ée日🙂  \u0085\x1c",
    "  ",
    "'re",
    "'ll",
    "'s",
    "the",
    "ing",
    "<|endoftext|>",
]
TRICKY_TEXTS = [
    "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 25)) for seed in range(400)
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("percentile", [0, 50, 90, 100])
def test_pfor_round_trips_at_every_bit_width(percentile):
    rng = np.random.default_rng(percentile)
    for bit_width in range(33):
        numbers = rng.integers(
            2**bit_width, size=rng.integers(1, 400), dtype=np.uint64
        ).astype(np.uint32)
        numbers[rng.random(len(numbers)) < 0.03 * (bit_width % 2)] = 2**32 - 1
        assert (
            pfor.decode(*pfor.encode(numbers, percentile))[: len(numbers)].tolist()
            == numbers.tolist()
        )


def test_pfor_stores_outlier_as_exception_and_decodes_blocks_independently():
    numbers = 1_000_000 + np.arange(256, dtype=np.uint32) % 8
    numbers[200] += 2**18
    data, offsets = pfor.encode(numbers)
    three_bit_block_size = pfor.HEADER_DTYPE.itemsize + 128 * 3 // 8
    assert np.diff(offsets, append=len(data)).tolist() == [
        three_bit_block_size,
        three_bit_block_size + 3,
    ]
    assert pfor.decode(data, offsets[1:]).tolist() == numbers[128:].tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    definition = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    ids, offsets = Encoder(definition).encode(pa.array(TRICKY_TEXTS))
    expected = Tokenizer.from_str(definition).encode_batch(
        TRICKY_TEXTS, add_special_tokens=False
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_token_files_store_all_rows_in_order_and_support_range_reads(
    spark, tmp_path, as_on_a_cluster, encode
):
    docs = [*make_docs(TRICKY_TEXTS[:60]), *EDGE_CASE_DOCS]
    files = TokenFiles(spark, str(tmp_path))
    files.write(make_corpus_df(spark, docs), EOS_TOKEN_ID)

    def read_tokens(start: int, end: int) -> list[int]:
        return [
            token
            for _, ids in values(files.tokens(start, end), "start", "ids")
            for token in ids
        ]

    expected = Counter((doc.doc_id, (*encode(doc.text), EOS_TOKEN_ID)) for doc in docs)
    assert (
        Counter((row.doc_id, tuple(row.ids)) for row in files.sequences().collect())
        == expected
    )
    all_tokens = read_tokens(0, 10**9)
    doc_index = values(files.documents(), "start", "n_tokens", "doc_id")
    assert (
        Counter(
            (doc_id, tuple(all_tokens[start : start + size]))
            for start, size, doc_id in doc_index
        )
        == expected
    )
    assert [doc_id for _, _, doc_id in doc_index] == [None] * 3 + sorted(
        doc.doc_id for doc in docs if doc.doc_id
    )
    assert read_tokens(130, len(all_tokens) - 300) == all_tokens[130:-300]


def test_file_report_returns_offsets_and_checksums(spark, data_root, encode):
    folder = str(data_root / "sf0.001")
    expected = Counter()
    start = 0
    for doc_id, text in sorted(read_sample_column(folder, "documents", "text").items()):
        ids = np.array([*encode(text), EOS_TOKEN_ID], "<u4")
        expected[doc_id, start, len(ids), zlib.crc32(ids)] += 1
        start += len(ids)
    assert to_row_counter(queries.token_file_contents(spark, folder)) == expected


def test_prefix_counts_match_reencoding_each_prefix(encode):
    texts = [
        *TRICKY_TEXTS,
        "=" * 300,
        "internationalization's  \n\n unbelievably",
        "a<|endoftext|><|endoftext|> b",
    ]
    counts = PrefixCounter(read_tokenizer()).count(pa.array(texts)).to_pylist()
    assert counts == [
        [len(encode(text[:end])) for end in range(len(text) + 1)] for text in texts
    ]


def test_token_count_matches_full_text_encoding_for_edge_cases(spark, encode):
    counts_df = with_prefix_counts(make_corpus_df(spark, EDGE_CASE_DOCS)).select(
        "doc_id", token_count()
    )
    assert to_row_counter(counts_df) == Counter(
        (doc.doc_id, len(encode(doc.text))) for doc in EDGE_CASE_DOCS
    )


def test_truncation_keeps_longest_prefix_within_budget(spark, encode):
    docs = make_docs([None, *TRICKY_TEXTS[:40], "one two three four international"])
    budget = 5
    doc_prefixes = [
        [text[:end] for end in range(len(text) + 1)]
        for text in (doc.text or "" for doc in docs)
    ]
    expected = [
        max((prefix for prefix in prefixes if len(encode(prefix)) <= budget), key=len)
        for prefixes in doc_prefixes
    ]
    truncated_df = truncate(with_prefix_counts(make_corpus_df(spark, docs)), budget)
    assert [
        text for _, text in sorted(to_row_counter(truncated_df, "doc_id", "text"))
    ] == expected


def test_prefix_counts_reject_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_prefix_counts(
            make_corpus_df(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )


def test_budget_report_counts_every_document(spark, data_root, encode):
    folder = str(data_root / "sf0.001")
    texts = read_sample_column(folder, "documents", "text")
    sizes = [
        (doc_id, len((text or "").encode()), len(encode(text)))
        for doc_id, text in texts.items()
    ]
    report = to_row_counter(
        queries.token_budgets(spark, folder),
        "doc_id",
        "n_bytes",
        "n_tokens",
        "over_limit",
    )
    assert report == Counter((*size, size[2] > 512) for size in sizes)


def test_empty_corpus_has_no_tokens(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    files.write(make_corpus_df(spark, []), EOS_TOKEN_ID)
    assert (
        files.documents().collect()
        == with_prefix_counts(make_corpus_df(spark, [])).collect()
        == []
    )
