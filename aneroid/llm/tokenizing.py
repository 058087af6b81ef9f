"""Text tokenization using a vocabulary file from the ``tokenizers`` library."""

import hashlib
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import PurePath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from aneroid.llm.files import open_input
from aneroid.llm.words import Ragged, sizes_to_offsets

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Bytes of text to encode per slice, and bytes of words to keep in each worker's cache.
SLICE_BYTES = 2**22
_REMEMBERED_BYTES = 2**25

_WORDS_PER_CALL = 1024
_ID_LISTS = pa.large_list(pa.uint32())

# CLIP's pre-tokenizer pattern. Its matches never contain whitespace.
_WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_DROP_BLANKS = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PIECES},
    "behavior": "Removed",
    "invert": True,
}
_BYTES = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

# Plain words consist of Latin-1 letters and printable ASCII other than "<", which starts the
# special tokens. Normalizing a plain word only lowercases each letter.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN_WORD = re.compile(f"[!-;=-~{_LETTERS}]+")
_PLAIN_PIECES = re.compile(
    _WORD_PIECES.replace(r"\p{L}", _LETTERS).replace(r"\p{N}", "0-9")
)

# A byte-level vocabulary maps unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SPELLING = [
    0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte
    for byte in range(0x100)
]


def _flatten_stage(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether encoding whitespace-separated words individually always gives the same ids."""
    splitters = [
        [_DROP_BLANKS],
        [{"type": "Whitespace"}],
        [{"type": "WhitespaceSplit"}],
    ]
    normalizers = _flatten_stage(config["normalizer"], "normalizers")
    return (
        _flatten_stage(config["pre_tokenizer"], "pretokenizers")[:1] in splitters
        and all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and not any(
            map(str.isspace, "".join(t["content"] for t in config["added_tokens"]))
        )
    )


def _has_simple_preprocessing(config: dict) -> bool:
    """Return whether plain words are only lowercased and split before byte-level encoding."""
    return (
        _flatten_stage(config["pre_tokenizer"], "pretokenizers")
        == [_DROP_BLANKS, _BYTES]
        and {"type": "Lowercase"} in _flatten_stage(config["normalizer"], "normalizers")
        and all("<" in token["content"] for token in config["added_tokens"])
    )


def _encode_per_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return each text's token ids, calling ``encode_words`` on the distinct words only."""
    words = pc.ascii_split_whitespace(texts)
    distinct = words.values.dictionary_encode()
    ids = encode_words(distinct.dictionary).take(distinct.indices)
    return pa.LargeListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Normalize "Word," to "word ,", which has the same token ids, to reduce cache misses."""
    normalized = pc.utf8_lower(words)
    for punctuation in ".,":
        normalized = pc.replace_substring(normalized, punctuation, f" {punctuation}")
    return pc.if_else(
        pc.match_substring_regex(words, f"^[{_LETTERS}]+[.,]?$"), normalized, words
    )


def _to_byte_level(piece: str) -> str:
    return piece.encode().decode("latin-1").translate(_BYTE_SPELLING)


class _Encoder:
    """Tokenizer wrapper that caches token ids per word when doing so cannot change the output."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = _supports_per_word_encoding(config)
        self._plain = _has_simple_preprocessing(config)
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        texts = texts.cast(pa.large_string()).fill_null("")
        if not self._by_word:
            encode = self._tokenizer.encode
            ids = [
                encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
            ]
            return Ragged(
                np.fromiter(chain(*ids), np.uint32),
                sizes_to_offsets(list(map(len, ids))),
            )
        ids = _encode_per_word(
            texts, self._through_base_forms if self._plain else self._recall
        )
        return Ragged(ids.values.to_numpy(), ids.offsets.to_numpy())

    def _through_base_forms(self, words: pa.Array) -> pa.Array:
        return _encode_per_word(_normalize_words(words), self._recall)

    def _forget(self) -> None:
        self._words = pa.chunked_array([], pa.large_string())
        self._ids = pa.array([], _ID_LISTS)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the cached token ids of distinct ``words``, encoding and caching any misses."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        ids = [
            self._encode_words(misses.slice(start, _WORDS_PER_CALL).to_pylist())
            for start in range(0, len(misses), _WORDS_PER_CALL)
        ]
        self._words = pa.chunked_array([*self._words.chunks, misses])
        pa.default_memory_pool().release_unused()
        self._ids = pa.concat_arrays([self._ids, *ids])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode words, passing plain words directly to the model to skip offset tracking."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        fallback_indices = []
        for word in words:
            if self._plain and _PLAIN_WORD.fullmatch(word):
                pieces = (
                    [word.lower()]
                    if word.isalpha()
                    else _PLAIN_PIECES.findall(word.lower())
                )
                if not word.isascii():
                    pieces = [_to_byte_level(piece) for piece in pieces]
                ids.append([token.id for piece in pieces for token in tokenize(piece)])
            else:
                fallback_indices.append(len(ids))
                ids.append([])
        encoded = self._tokenizer.encode(
            [words[i] for i in fallback_indices],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        for token, word in zip(encoded.ids, encoded.word_ids, strict=True):
            ids[fallback_indices[word]].append(token)
        return pa.array(ids, _ID_LISTS)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer broadcast to executors. ``version`` combines the file stem and content hash."""

    version: str
    highest_id: int
    definition: Broadcast = field(compare=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Read a tokenizer file, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
        path = path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"
        with open_input(path) as source:
            content = source.read()
        version = f"{PurePath(path).stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        highest_id = max(Tokenizer.from_str(content.decode()).get_vocab().values())
        return cls(version, highest_id, spark.sparkContext.broadcast(content.decode()))

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode texts without truncating or adding special tokens. Null text yields no ids."""
        return _load_encoder(self).encode(texts)


@lru_cache(maxsize=2)
def _load_encoder(vocabulary: Vocabulary) -> _Encoder:
    return _Encoder(vocabulary.definition.value)
