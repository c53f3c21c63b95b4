"""Tests that streaming encoding and decoding match the `tokenizers` library."""

from __future__ import annotations

import hashlib
import json
import os
import random
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwork.llm import queries, stages
from shelfwork.llm.bpe import Transducer, decode_stream, compute_lookahead_bound
from shelfwork.llm.tokenization import Codec, encode_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, sample
from tests.support import assert_rows, plan_of, sample_dir

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "'s",
    "'",
    "re",
    "İ",
]
FRAGMENTS += [
    "Σ",
    "é",
    "́",
    "à",
    "12",
    "!",
    ".",
    ",",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
    "".join
)


def read_tokenizer_definition(filename: str) -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    definition = read_tokenizer_definition(request.param)
    return Codec(definition), tokenizers.Tokenizer.from_str(definition)


def assert_tokenizers_agree(tokenizer_pair, texts):
    codec, reference = tokenizer_pair
    ids = [reference.encode(text or "", add_special_tokens=False).ids for text in texts]
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == ids
    assert codec.decode(encoded).to_pylist() == reference.decode_batch(
        ids, skip_special_tokens=False
    )


@given(st.lists(TEXTS, max_size=5))
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
def test_codec_matches_reference_on_arbitrary_text(both, texts):
    assert_tokenizers_agree(both, texts)


def test_codec_matches_reference_on_latin_characters_in_context(both):
    assert_tokenizers_agree(
        both, [f"{c} a{c}B {c}{c}, e{c}." for c in map(chr, range(0x300))]
    )


def test_codec_matches_reference_on_edge_cases_and_words_longer_than_window(both):
    rng = random.Random(0)
    alphabets = ["etaoinshr", "ab", "=-*", "漢字的一", "aB3+/'", "ér"]
    long_words = ["".join(rng.choices(alphabet, k=12_000)) for alphabet in alphabets]
    assert_tokenizers_agree(
        both,
        [
            *EDGE_CASE_TEXTS,
            *long_words,
            "a" * 20_001,
            " " * 3000 + "x",
            "ab " * 300_000,
        ],
    )


@pytest.mark.parametrize("seed", range(30))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 12:
        pair = rng.choice(tokens[:6]), rng.choice(tokens)
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = {token: n for n, token in enumerate(tokens)}
    text = "".join(rng.choices(tokens, k=3000))
    transducer = Transducer(vocabulary, merges)
    streamed_ids = []
    transducer.window = transducer.lookahead + max(map(len, tokens))
    for chunk in batched(text, rng.randint(1, 50)):
        streamed_ids += transducer.feed("".join(chunk))
        assert len(transducer.pending) <= transducer.window
    expected_tokens = tokenizers.models.BPE(vocabulary, merges).tokenize(text)
    assert streamed_ids + transducer.finish() == [token.id for token in expected_tokens]


def test_lookahead_bound_accounts_for_merge_chains():
    chain = [("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    assert compute_lookahead_bound(chain) == 4
    assert compute_lookahead_bound(chain[::-1]) == 1
    with pytest.raises(ValueError, match="before it is made"):
        compute_lookahead_bound([("ab", "c"), ("a", "b")])


def test_decode_stream_buffers_incomplete_utf8_sequences():
    token_bytes = np.array([bytes([byte]) for byte in range(256)], object)
    blocks = [np.array([byte]) for byte in "a€".encode() + b"\xe2"]
    assert list(decode_stream(blocks, token_bytes, b"")) == ["a", "", "", "€", "", "�"]


def test_decode_matches_reference_on_random_ids(both):
    codec, reference = both
    rng = random.Random(0)
    id_lists = [
        [rng.randrange(rng.choice([256, 60_000])) for _ in range(20)]
        for _ in range(200)
    ]
    expected = reference.decode_batch(id_lists, skip_special_tokens=False)
    assert codec.decode(pa.array([*id_lists, None, [None, -5]])).to_pylist() == [
        *expected,
        "",
        "",
    ]


def test_rejects_unsupported_pre_tokenizer():
    definition = json.loads(read_tokenizer_definition("byte_bpe_50k.json"))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="not supported"):
        Codec(json.dumps(definition)).check()


def test_token_id_column_decodes_to_readable_text(spark):
    tokenizer = stages.load_default_tokenizer(spark)
    docs = make_documents(
        spark, [(None, "Déjà  VU!"), (None, "Déjà  VU!"), (1, None), (2, "")]
    )
    decoded_col = tokenizer.decode("token_ids", readable=True)
    assert_rows(
        encode_documents(docs, tokenizer).select("doc_id", decoded_col, "size"),
        [(None, "déjà vu ! ", "mine")] * 2 + [(1, "", "mine"), (2, "", "mine")],
    )


def test_sample_round_trips_with_one_encoding_pass_and_no_shuffle(spark):
    reference = tokenizers.Tokenizer.from_str(
        read_tokenizer_definition(stages.TOKENIZER_FILE)
    )
    expected = []
    for doc_id, text in sample(spark, "documents", "doc_id", "text"):
        ids = reference.encode(text, add_special_tokens=False).ids
        outputs = (
            np.array(ids, "<u4"),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(output).hexdigest() for output in outputs),
            )
        )
    round_trips_df = queries.token_round_trips(spark, sample_dir("sf0.001"))
    assert_rows(round_trips_df, expected)
    docs = queries.read_table(spark, sample_dir("sf0.001"), "documents")
    encoded_df = stages.encode_tokens(spark, docs, "unused")
    metadata_by_id = {
        row[0]: row for row in sample(spark, "documents", *docs.drop("text").columns)
    }
    assert_rows(
        encoded_df.drop("token_ids"),
        [(*metadata_by_id[row[0]], row[1], row[3]) for row in expected],
    )
    for plan in map(plan_of, (round_trips_df, encoded_df)):
        assert plan.count("(text#") == 1 and "Exchange" not in plan
