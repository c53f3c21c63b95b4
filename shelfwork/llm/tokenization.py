"""Encode and decode text using a byte-level BPE file from the `tokenizers` library.

The library is used only for normalization and pre-tokenization, so that its Unicode tables apply.
Merging and decoding use the streaming implementations in `bpe`. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession

from shelfwork import files
from shelfwork.llm.arrays import strings_from_offsets, utf8_bytes
from shelfwork.llm.bpe import Transducer, decode_stream
from shelfwork.llm.frames import vectorized, with_computed_columns

_CHUNK_CACHE_SIZE = 100_000
_WORD_CACHE_SIZE = 200_000
_MAX_CACHED_LENGTH = 40
_SLICE_CHARACTERS = 4096
_END_OF_LATIN = 0x250
# Three non-combining letters followed by a fourth mark a position guaranteed to be inside a word.
_PLAIN_LETTER = "[A-Za-z一-龥]"
_INSIDE_WORD = re.compile(f"{_PLAIN_LETTER}{{3}}(?={_PLAIN_LETTER})")
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
_PROBE_TEXT = "It's  12345 o'clock.\n\n CaFé,\tdéjà-vu!\r\n" + "abc" * _SLICE_CHARACTERS


class Tokenizer:
    """Broadcasts a tokenizer file to the executors and exposes it as column functions."""

    def __init__(self, spark: SparkSession, path: str):
        definition = files.read_text(spark, path)
        Codec(definition).check()
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, text: Column | str) -> Column:
        """Encode the full text without adding special tokens. Null or empty text yields no ids."""
        get_codec = self._worker_codec()
        return vectorized(lambda texts: get_codec().encode(texts), "array<int>")(text)

    def decode(self, ids: Column | str, readable: bool = False) -> Column:
        """Decode token ids to text, including special tokens. Null and unknown ids are skipped.

        If the tokenizer file has no decoder, the token strings are joined with spaces. With
        `readable`, their underlying bytes are decoded instead and end-of-word suffixes become spaces.
        """
        get_codec = self._worker_codec()
        return vectorized(
            lambda id_lists: get_codec().decode(id_lists, readable), "string"
        )(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single UDF, returning a struct of `token_ids` and `decoded`."""
        get_codec = self._worker_codec()

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = get_codec().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, get_codec().decode(ids)], ["token_ids", "decoded"]
            )

        return vectorized(encode_and_decode, "token_ids array<int>, decoded string")(
            text
        )

    def _worker_codec(self) -> Callable[[], Codec]:
        broadcast = self._shared

        def get_codec() -> Codec:
            # Workers reuse broadcast values across tasks, so the codec's chunk cache persists too.
            if "codec" not in broadcast.value:
                broadcast.value["codec"] = Codec(broadcast.value["definition"])
            return broadcast.value["codec"]

        return get_codec


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a `token_ids` column with the encoded text, replacing any existing column of that name.

    Each text is encoded independently and without truncation. Duplicate rows are preserved, and
    empty input produces empty output.
    """
    return with_computed_columns(docs, token_ids=tokenizer.encode("text"))


class Codec:
    """Executor-side tokenizer that converts between Arrow arrays of texts and of token id lists."""

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        model = config["model"]
        if model["type"] != "BPE" or not set(_byte_alphabet()) <= set(model["vocab"]):
            raise ValueError("only byte-level BPE tokenizers are supported")
        merges = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        self._word_end = model.get("end_of_word_suffix") or ""
        self._transducer = Transducer(model["vocab"], merges, self._word_end)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._ids = model["vocab"] | self._added
        self._has_decoder = config["decoder"] is not None

        empty_vocab_config = {**config, "model": {**model, "vocab": {}, "merges": []}}
        preprocessor = tokenizers.Tokenizer.from_str(
            json.dumps(empty_vocab_config | {"added_tokens": []})
        )
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._plain_symbols = self._learn_plain_symbols()
        letters = "".join(map(chr, self._plain_symbols)).replace(" ", "")
        self._is_plain = re.compile(
            f" ?[{letters}]{{1,{_MAX_CACHED_LENGTH}}}"
        ).fullmatch
        self._common_chunks: dict[str, bytes] = {}
        # Caching a bound method would create a reference cycle, keeping stale codecs alive on workers.
        encode_word = partial(_encode_word, self._transducer)
        self._encode_short_word = lru_cache(_WORD_CACHE_SIZE)(encode_word)
        self._spellings: dict[bool, tuple[np.ndarray, np.ndarray]] = {}

    def check(self) -> None:
        """Reject unsupported tokenizer settings by comparing with the library on a probe text."""
        reference = tokenizers.Tokenizer.from_str(self._definition)
        reference.no_truncation()
        reference.no_padding()
        probe = " a ".join([_PROBE_TEXT, *self._added, ""])
        expected_ids = reference.encode(probe, add_special_tokens=False).ids
        expected_text = reference.decode(expected_ids, skip_special_tokens=False)
        encoded = self.encode(pa.array([probe]))
        if encoded.to_pylist() != [expected_ids] or self.decode(
            encoded
        ).to_pylist() != [expected_text]:
            raise ValueError(
                "this tokenizer's way of splitting or decoding is not supported"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Split texts into chunks at word boundaries and encode each distinct chunk once."""
        data, offsets = utf8_bytes(texts)
        boundaries = _chunk_offsets(data, offsets)
        chunks = strings_from_offsets(data, boundaries).dictionary_encode()
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False)
        packed = [
            self._common_chunks.get(chunk) or self._encode_chunk(chunk)
            for chunk in distinct
        ]
        self._remember(distinct, packed, np.bincount(chunks.indices.to_numpy()))
        ids, id_offsets = utf8_bytes(
            pa.array(packed, pa.large_binary()).take(chunks.indices)
        )
        text_offsets = id_offsets[np.searchsorted(boundaries, offsets)] // 4
        return pa.ListArray.from_arrays(
            text_offsets.astype(np.int32), ids.view(np.int32)
        )

    def decode(self, id_lists: pa.Array, readable: bool = False) -> pa.Array:
        """Decode each list of token ids to text."""
        as_bytes = readable or self._has_decoder
        if as_bytes not in self._spellings:
            self._spellings[as_bytes] = self._spell(as_bytes)
        token_bytes, is_token = self._spellings[as_bytes]
        # The last entry of each lookup table is a sentinel for unknown ids.
        ids = id_lists.flatten().fill_null(-1).to_numpy().clip(-1, len(token_bytes) - 1)
        ends = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        separator = b"" if as_bytes else b" "
        texts = [
            "".join(
                decode_stream([sequence[is_token[sequence]]], token_bytes, separator)
            )
            for sequence in np.split(ids, ends)[:-1]
        ]
        return pa.array(texts, pa.string())

    def _learn_plain_symbols(self) -> dict[int, str]:
        """Map a leading space and each Latin letter to the symbols the library produces for them.

        These letters are non-combining, so most words can be preprocessed by table lookup instead.
        """
        ((with_space, _),), ((without_space, _),) = (
            self._split(self._normalize(probe)) for probe in (" a", "a")
        )
        symbols = {ord(" "): with_space.removesuffix(without_space)}
        for letter in filter(str.isalpha, map(chr, range(_END_OF_LATIN))):
            if len(words := self._split(self._normalize(letter))) == 1:
                symbols[ord(letter)] = words[0][0]
        return symbols

    def _remember(
        self, chunks: np.ndarray, packed: list[bytes], counts: np.ndarray
    ) -> None:
        if len(self._common_chunks) > _CHUNK_CACHE_SIZE:
            self._common_chunks.clear()
        for i in np.flatnonzero(counts > 2).tolist():
            if len(chunks[i]) <= _MAX_CACHED_LENGTH:
                self._common_chunks[chunks[i]] = packed[i]

    def _encode_chunk(self, chunk: str) -> bytes:
        """Encode a chunk to token ids packed as 32-bit integers."""
        packed = []
        for piece in self._added_pattern.split(chunk):
            if piece in self._added:
                packed.append(array("i", [self._added[piece]]))
            elif self._is_plain(piece):
                packed.append(
                    self._encode_short_word(piece.translate(self._plain_symbols))
                )
            elif len(piece) <= _MAX_CACHED_LENGTH:
                for word, _ in self._split(self._normalize(piece)):
                    packed.append(self._encode_short_word(word))
            else:
                packed += (array("i", ids) for ids in self._stream(piece))
        return b"".join(packed)

    def _stream(self, text: str) -> Iterator[list[int]]:
        """Yield the token ids of an arbitrarily long text, one slice at a time."""
        for text_slice in _slice_long_text(text):
            ids = []
            # The first word of a slice continues the last word of the previous slice.
            for word_index, (word, _) in enumerate(
                self._split(self._normalize(text_slice))
            ):
                if word_index:
                    ids += self._transducer.finish()
                ids += self._transducer.feed(word)
            yield ids
        yield self._transducer.finish()

    def _spell(self, as_bytes: bool) -> tuple[np.ndarray, np.ndarray]:
        """Build lookup tables indexed by token id: the bytes to decode and whether the id is valid."""
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(_byte_alphabet())}
        token_bytes = np.full(max(self._ids.values()) + 2, b"", object)
        for token, token_id in self._ids.items():
            if as_bytes and token not in self._added:
                stem = token.removesuffix(self._word_end)
                token_bytes[token_id] = bytes(map(symbol_to_byte.get, stem)) + b" " * (
                    stem != token
                )
            else:
                token_bytes[token_id] = token.encode()
        return token_bytes, token_bytes.astype(bool)


def _encode_word(transducer: Transducer, symbols: str) -> bytes:
    return array("i", transducer.feed(symbols) + transducer.finish()).tobytes()


def _byte_alphabet() -> list[str]:
    """Return each byte's symbol: itself if visible in Latin-1, else the next code point from U+0100."""
    remapped = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries, whitespace starts, and periods or commas after a-z."""
    is_boundary = np.zeros(len(data) + 1, bool)
    space_offsets = 2 + np.flatnonzero(
        ((data[2:] == 32) | (data[2:] == 10)) & (data[1:-1] > 32)
    )
    is_boundary[space_offsets] = (data[space_offsets - 1] < 128) | ~np.isin(
        data[space_offsets - 2], _MULTIBYTE_SPACE_BYTES
    )
    punct_offsets = 1 + np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[punct_offsets] = (data[punct_offsets - 1] >= ord("a")) & (
        data[punct_offsets - 1] <= ord("z")
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _slice_long_text(text: str) -> Iterator[str]:
    """Split a long text without spaces into slices, always splitting in the middle of a word."""
    start = 0
    while match := _INSIDE_WORD.search(text, start + _SLICE_CHARACTERS):
        yield text[start : match.end()]
        start = match.end()
    yield text[start:]
