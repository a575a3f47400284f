"""Encode whole texts as token ids using a vocabulary file from the `tokenizers` library.

In tables, a sequence of token ids is stored as a binary value of little-endian unsigned 32-bit
integers.
"""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fabgauge.llm.arrays import (
    slice_by_total_size,
    sizes_to_offsets,
    from_binary_array,
    from_list_array,
    concat_ranges,
    to_list_array,
    to_string_array,
)
from fabgauge.llm.words import match_byte_class, chunk_text_batches

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_BYTES_PER_CALL = 2**9
_MAX_CACHE_BYTES = 2**24
# Bytes that cannot start a UTF-8 whitespace character or an added token.
_WORD_START_PATTERN = r"[^\x00-\x20<\xC2\xE1-\xE3]"
# Pre-tokenization never splits Latin, Greek or Cyrillic letters with an optional leading space.
_SINGLE_WORD_PATTERN = r"^ ?[^\PL\x{500}-\x{10FFFF}]+$"
# This byte never occurs in valid UTF-8, so no BPE merge can cross it.
_SEPARATOR_BYTE = 0xFF

EncodedBatch = tuple[np.ndarray, np.ndarray]


def get_default_vocabulary() -> str:
    """Return the path of the default byte-level BPE vocabulary under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def _build_byte_level_alphabet() -> dict[int, int]:
    """Map the space and non-printable bytes to code points from U+0100, as byte-level BPE does.

    All other bytes keep their Latin-1 code point.
    """
    non_printable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {byte: 256 + index for index, byte in enumerate(non_printable)}


def _find_fragment_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets where byte-level pre-tokenization always splits, regardless of context.

    These are before a space that precedes a word, on both sides of a newline that precedes a word,
    and between a letter and punctuation.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_word_start = match_byte_class(data[1:], _WORD_START_PATTERN)
    is_boundary[:-2] = match_byte_class(data[:-1], r"[ \n]") & is_word_start
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= (data[:-1] == ord("\n")) & is_word_start
    is_boundary[1:-1] |= match_byte_class(data[:-1], "[A-Za-z]") & match_byte_class(
        data[1:], "[.,;:!?]"
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether a tokenizer is plain byte-level BPE, for which `_FragmentEncoder` is exact."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "dropout",
        "ignore_merges",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and [token for token in model["vocab"] if chr(_SEPARATOR_BYTE) in token]
        == [chr(_SEPARATOR_BYTE)]
        and all(
            token["content"].startswith("<")
            and not set(token["content"]) & set(" \n.,;:!?")
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> EncodedBatch:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
    )
    return ids, sizes_to_offsets([len(encoding) for encoding in encodings])


class _FragmentEncoder:
    """Encodes each distinct text fragment once and keeps the results in a size-bounded cache."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def __call__(self, texts: pa.Array) -> EncodedBatch:
        data, text_offsets = from_binary_array(texts)
        fragment_offsets = _find_fragment_offsets(data, text_offsets)
        fragments = to_string_array(data, fragment_offsets).dictionary_encode()
        ids, id_offsets = from_list_array(self._look_up(fragments.dictionary))
        indices = fragments.indices.to_numpy()
        sizes = np.diff(id_offsets)[indices]
        return (
            ids[concat_ranges(id_offsets[indices], sizes)],
            sizes_to_offsets(sizes)[fragment_offsets.searchsorted(text_offsets)],
        )

    def _look_up(self, fragments: pa.Array) -> pa.ListArray:
        # Look up the cached keys in the incoming fragments to build the hash table on the smaller side.
        matches = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        is_word = np.asarray(
            pc.match_substring_regex(fragments.take(misses), _SINGLE_WORD_PATTERN), bool
        )
        words = fragments.take(misses[is_word])
        non_words = fragments.take(misses[~is_word])
        cache_indices[np.append(misses[is_word], misses[~is_word])] = len(
            self._known
        ) + np.arange(len(misses))
        encoded = (self._encode_words(words), _encode_texts(self._tokenizer, non_words))
        ids = pa.concat_arrays(
            [self._known_ids, *(to_list_array(*batch) for batch in encoded)]
        )
        if ids.nbytes + self._known.nbytes + fragments.nbytes <= _MAX_CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, words, non_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> EncodedBatch:
        """Encode words in batches directly with the BPE model, as they need no pre-tokenization."""
        data, offsets = from_binary_array(words)
        delimited = np.insert(data, offsets[1:], _SEPARATOR_BYTE).tobytes()
        text = delimited.decode("latin-1").translate(_build_byte_level_alphabet())
        model = self._tokenizer.model
        offsets = offsets + np.arange(len(offsets))
        chunks = slice_by_total_size(np.diff(offsets), _BYTES_PER_CALL)
        token_lists = (
            model.tokenize(text[offsets[chunk.start] : offsets[chunk.stop]])
            for chunk in chunks
        )
        ids = np.array(
            [token.id for tokens in token_lists for token in tokens], TOKEN_ID_DTYPE
        )
        separator_indices = np.flatnonzero(
            ids == model.token_to_id(chr(_SEPARATOR_BYTE))
        )
        return np.delete(ids, separator_indices), np.append(
            0, separator_indices - np.arange(len(separator_indices))
        )


def _load_encoder(
    tokenizer_json: str, use_fragment_encoder: bool
) -> Callable[[pa.Array], EncodedBatch]:
    # Default to single-threaded tokenization because Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _FragmentEncoder(tokenizer)
        if use_fragment_encoder
        else partial(_encode_texts, tokenizer)
    )


class Vocabulary:
    """A tokenizer file that is read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        tokenizer_json = Path(path or get_default_vocabulary()).read_text(
            encoding="utf-8"
        )
        self._by_fragment = _is_plain_byte_level_bpe(json.loads(tokenizer_json))
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def encode(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield document ids, token ids and token offsets for each chunk of `doc_id` and `text`.

        `end_id` is appended to each text; no other special tokens are added.
        """
        for chunk in chunk_text_batches(batches):
            # Workers reuse broadcast values across tasks, so cache the loaded encoder there.
            worker_cache = self._shared.value
            if "encoder" not in worker_cache:
                worker_cache["encoder"] = _load_encoder(
                    worker_cache["definition"], self._by_fragment
                )
            ids, offsets = worker_cache["encoder"](chunk["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield chunk[
                "doc_id"
            ].to_numpy().copy(), terminated_ids, offsets + np.arange(len(offsets))
