"""Run subword tokenization as two separate stages: split texts into pre-tokens, then pre-tokens into subword pieces."""

from __future__ import annotations

import re
import string
from abc import ABC, abstractmethod
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trackwatch.llm.texts import SPACE, split_at_offsets, flatten_to_bytes

# Sentinel for any added token, which always counts as one piece. Real pre-tokens are never empty.
_ADDED_TOKEN_MARKER = ""
# Byte classes for finding split points. Any byte that can start UTF-8 whitespace is treated as possible whitespace.
_OTHER, _LETTER, _STOP, _MAY_BE_BLANK, _SPACE = range(5)
# SentencePiece encodes spaces as this symbol, and treats a literal occurrence in the input as a space.
_SPACE_MARKER = "\u2581".encode()
_PROBE_TEXT = "It's a  test,\n of 1234 cafés \t(and ΣΟΦΟΣ) . 東京 x.y...\n\nEnd"


class PreTokenFrequencies(NamedTuple):
    """Per-text indices into the ``pre_tokens`` dictionary, with their occurrence counts."""

    pre_tokens: pa.Array
    entry: pa.ListArray
    frequency: pa.ListArray


class Splitter(ABC):
    """A tokenizer whose subword pieces never cross pre-token boundaries."""

    @abstractmethod
    def count(self, text: str) -> int:
        """Return the token count of the full text, as computed by the underlying tokenizer library."""

    @abstractmethod
    def pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of subword pieces in each pre-token."""

    @abstractmethod
    def _entries(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the pre-token dictionary, the dictionary index of each occurrence, and each text's bounds in those indices."""

    def frequencies(self, texts: pa.Array) -> PreTokenFrequencies:
        """Count the occurrences of each pre-token in each text. ``texts`` must not contain nulls."""
        pre_tokens, indices, bounds = self._entries(texts)
        # Arrow's memory pool would otherwise retain the freed hash tables, which dominate worker memory.
        pa.default_memory_pool().release_unused()
        counts_per_text = [
            np.array(np.unique(part, return_counts=True), np.int32)
            for part in np.split(indices, bounds[1:-1])
        ]
        offsets = np.cumsum(
            [0, *(counts.shape[1] for counts in counts_per_text)], dtype=np.int32
        )
        return PreTokenFrequencies(
            pre_tokens,
            *(
                pa.ListArray.from_arrays(offsets, row)
                for row in np.hstack(counts_per_text)
            ),
        )

    def agrees_on(self, text: str) -> bool:
        """Return whether the piece counts of the text's pre-tokens sum to ``count(text)``."""
        pre_tokens, indices, counts = self.frequencies(pa.array([text]))
        return np.dot(
            self.pieces(pre_tokens).take(indices.values), counts.values
        ) == self.count(text)


def load_splitter(tokenizer_file: str) -> Splitter:
    """Load a splitter from a SentencePiece ``.model`` file, or otherwise from a ``tokenizers`` JSON file.

    Raises ``ValueError`` if pieces span spaces or punctuation in a probe text, which rules out counting by pre-token.
    """
    path = Path(tokenizer_file)
    if path.suffix == ".model":
        splitter = _SentencePieceSplitter(
            SentencePieceProcessor(model_proto=path.read_bytes())
        )
        is_supported = splitter.agrees_on(_PROBE_TEXT)
    else:
        tokenizer = Tokenizer.from_str(path.read_text(encoding="utf-8"))
        splitter = _JsonSplitter(tokenizer)
        is_supported = tokenizer.pre_tokenizer is not None and splitter.agrees_on(
            " ".join([_PROBE_TEXT, *splitter.added, _PROBE_TEXT])
        )
    if not is_supported:
        raise ValueError(
            f"the tokenizer in {tokenizer_file} does not split texts at spaces and punctuation"
        )
    return splitter


class _JsonSplitter(Splitter):
    """Splits texts into roughly word-sized fragments so that each distinct fragment is pre-tokenized only once."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self.added = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._added_pattern = re.compile(
            "|".join(map(re.escape, reversed(self.added))) or "(?!)"
        )

    def count(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def pieces(self, pre_tokens: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        return pa.array(
            [
                1 if pre_token == _ADDED_TOKEN_MARKER else len(tokenize(pre_token))
                for pre_token in pre_tokens.to_pylist()
            ],
            pa.int64(),
        )

    def _pre_tokens(self, fragments: list[str]) -> Iterator[list[str]]:
        normalizer = self._tokenizer.normalizer
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        normalize = str if normalizer is None else normalizer.normalize_str
        for parts in map(self._added_pattern.split, fragments):
            yield [
                pre_token
                for part in parts
                for pre_token, _ in pre_tokenize(normalize(part))
            ] + [_ADDED_TOKEN_MARKER] * (len(parts) - 1)

    def _entries(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        data, text_offsets = flatten_to_bytes(texts)
        split_points = _find_split_points(data, text_offsets)
        fragments = split_at_offsets(data, split_points).dictionary_encode()
        unique_fragments = fragments.dictionary.cast(pa.large_string())
        batch_size = 4096
        batches = (
            unique_fragments[start : start + batch_size].to_pylist()
            for start in range(0, len(unique_fragments) + 1, batch_size)
        )
        pre_token_lists = pa.concat_arrays(
            [
                pa.array(self._pre_tokens(batch), pa.list_(pa.string()))
                for batch in batches
            ]
        )
        pre_tokens = pre_token_lists.values.dictionary_encode()
        index_lists = pa.ListArray.from_arrays(
            pre_token_lists.offsets, pre_tokens.indices
        ).take(fragments.indices)
        bounds = index_lists.offsets.to_numpy()[
            np.searchsorted(split_points, text_offsets)
        ]
        return pre_tokens.dictionary, index_lists.values.to_numpy(), bounds


class _SentencePieceSplitter(Splitter):
    """Splits texts into pre-tokens that consist of a run of spaces plus the text up to the next run."""

    def __init__(self, processor: SentencePieceProcessor) -> None:
        self._processor = processor
        self._leads_with_space = processor.normalize("a") != "a"

    def count(self, text: str) -> int:
        return len(self._processor.encode(text))

    def pieces(self, pre_tokens: pa.Array) -> pa.Array:
        # Spaces are tokenized differently at the start of a text, so prepend a dummy word and subtract its count.
        prefix_count = self.count("a")
        texts = pre_tokens.to_pylist()
        counts = [
            (
                self.count(f"a{text}") - prefix_count
                if text.startswith(" ")
                else self.count(text)
            )
            for text in texts
        ]
        return pa.array(counts, pa.int64())

    def _entries(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        data, text_offsets = flatten_to_bytes(texts)
        if self._leads_with_space:
            non_empty = np.diff(text_offsets) > 0
            data = np.insert(data, text_offsets[:-1][non_empty], SPACE)
            text_offsets = text_offsets + np.append(0, np.cumsum(non_empty))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == SPACE)
            & (data[:-1] != SPACE)
            & (data[:-1] != _SPACE_MARKER[-1])
        )
        is_boundary[text_offsets] = True
        split_points = np.flatnonzero(is_boundary)
        pre_tokens = split_at_offsets(data, split_points).dictionary_encode()
        return (
            pre_tokens.dictionary.cast(pa.string()),
            pre_tokens.indices.to_numpy(),
            np.searchsorted(split_points, text_offsets),
        )


def _find_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that no pre-token spans: text starts, before a word's leading space, and before its trailing punctuation."""
    class_table = np.full(256, _OTHER, np.uint8)
    class_table[list(string.ascii_letters.encode())], class_table[list(b".,;:!?")] = (
        _LETTER,
        _STOP,
    )
    class_table[[*range(SPACE), 0xC2, 0xE1, 0xE2, 0xE3]], class_table[SPACE] = (
        _MAY_BE_BLANK,
        _SPACE,
    )
    classes = np.frombuffer(data.tobytes().translate(class_table.tobytes()), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (classes[:-1] == _SPACE) & (classes[1:] < _MAY_BE_BLANK)
    is_boundary[1:-1] |= (classes[:-1] == _LETTER) & (classes[1:] == _STOP)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
