"""Tokenize documents and split them into chunks that fit a training sequence."""

import json
import os
import re
from functools import cached_property, lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from touchline.llm.batches import Batches, map_batches, slices
from touchline.llm.words import text_or_empty

# Words are deduplicated within each text batch, then passed to the tokenizer one word batch at a time.
TEXT_BATCH_BYTES = 4 << 20
WORD_BATCH_BYTES = 4096

# The byte-level BPE pre-tokenization pattern, and the bytes that map to their own code points in the
# vocabulary. All other bytes map to code points starting at 256.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

SPACE_BYTE = 0x20
# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class ByteLevelEncoder:
    """A byte-level BPE tokenizer that encodes each distinct word of a batch only once.

    Byte-level BPE always starts a new token at a space followed by a non-whitespace character, so
    splitting texts there and encoding the parts independently produces the same token ids.

    The vocabulary is loaded into `tiktoken`, which produces the same ids as `tokenizers` five times as fast.
    It handles very long words and runs of spaces poorly, so those fall back to `tokenizers`.
    """

    def __init__(self, tokenizer_json: str, special_strings: bool):
        self._definition = tokenizer_json
        self._special_strings = special_strings
        config = json.loads(tokenizer_json)
        unprintable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
            chr(256 + i): byte for i, byte in enumerate(unprintable_bytes)
        }
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ordinary_tokens = {
            token: rank
            for token, rank in config["model"]["vocab"].items()
            if token not in special_tokens
        }
        ranks = {
            bytes(map(char_to_byte.get, token)): rank
            for token, rank in ordinary_tokens.items()
        }
        self._encoding = Encoding(
            "byte-level",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._token_bytes = np.zeros(self._encoding.n_vocab, np.int32)
        for token, rank in (ordinary_tokens | special_tokens).items():
            self._token_bytes[rank] = len(token)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text."""
        text_offsets, data = _get_offsets_and_bytes(texts)
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[:-2] = _is_word_start(data[:-1], data[1:])
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries).astype(np.int32)
        parts = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        ).dictionary_encode()
        token_ids = self._encode_parts(parts.dictionary).take(parts.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(np.searchsorted(boundaries, text_offsets)),
            token_ids.values,
        )

    def _encode_parts(self, parts: pa.StringArray) -> pa.ListArray:
        """Encode each run of parts in a single call, then map tokens back to parts by byte length."""
        offsets, data = _get_offsets_and_bytes(parts)
        part_starts = offsets[:-1]
        can_concatenate = (np.diff(offsets) > 1) & _is_word_start(
            data[part_starts], data.take(part_starts + 1, mode="clip")
        )
        run_starts = part_starts[
            ~can_concatenate
            | (np.diff(part_starts // WORD_BATCH_BYTES, prepend=-1) > 0)
        ]
        runs = (
            data[start:end].tobytes().decode()
            for start, end in pairwise([*run_starts, len(data)])
        )
        token_ids = np.fromiter(
            chain.from_iterable(map(self._encode_run, runs)), np.uint32
        )
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[token_ids]), offsets, side="right"
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), token_ids)

    def _encode_run(self, run: str) -> list[int]:
        if len(run) > 2 * WORD_BATCH_BYTES:
            return self._tokenizer.encode_batch_fast([run], add_special_tokens=False)[
                0
            ].ids
        allowed_special = "all" if self._special_strings else set()
        return self._encoding.encode(
            run, allowed_special=allowed_special, disallowed_special=()
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = not self._special_strings
        return tokenizer


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_token_id: int,
    special_strings: bool = False,
) -> DataFrame:
    """Tokenize each text, append `eos_token_id` and split the result into chunks of `max_length` tokens.

    Returns (doc_id, piece, start, length, ids). Only longer documents are split, and only their first chunk
    may be short. `start` is the chunk's token offset in the document, and `ids` holds little-endian uint32
    values. Special token strings are encoded as ordinary text unless `special_strings` is set.

    A null or empty text yields just `eos_token_id`. Each row is a separate document, even if its id is
    null or duplicated. Columns other than doc_id and text are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    _validate_byte_level_tokenizer(json.loads(tokenizer_json))
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slices(
                np.diff(_get_offsets_and_bytes(batch["text"])[0]), TEXT_BATCH_BYTES
            ):
                tokens = _get_encoder(broadcast_json.value, special_strings).encode(
                    batch["text"][row_slice]
                )
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice], tokens, max_length, eos_token_id
                )

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")),
        tokenize_batches,
        CHUNK_SCHEMA,
    )


def _build_chunk_batch(
    doc_ids: pa.Array, tokens: pa.ListArray, max_length: int, eos_token_id: int
) -> pa.RecordBatch:
    doc_offsets = tokens.offsets.to_numpy().astype(np.int64)
    token_ids = np.insert(
        tokens.values.to_numpy(), doc_offsets[1:], eos_token_id
    ).astype("<u4", copy=False)
    doc_lengths = np.diff(doc_offsets) + 1
    chunk_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
    )
    ends = (
        doc_lengths[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * max_length
    )
    starts = np.maximum(ends - max_length, 0)
    byte_offsets = np.append(0, np.cumsum(ends - starts) * token_ids.itemsize).astype(
        np.int32
    )
    packed_ids = pa.Array.from_buffers(
        pa.binary(),
        len(doc_indices),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
    )
    columns = [
        doc_ids.take(doc_indices),
        chunk_indices.astype(np.int32),
        starts,
        ends - starts,
        packed_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _validate_byte_level_tokenizer(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens = config["added_tokens"]
    model = config["model"]
    has_unsupported_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or not re.fullmatch("[!-~]+", token["content"])
        for token in added_tokens
    )
    if (
        not is_plain_byte_level
        or has_unsupported_tokens
        or any(config.get(step) for step in ("normalizer", "truncation", "padding"))
    ):
        raise ValueError(
            "the tokenizer must be a plain byte-level one, whose tokens spell the text exactly"
        )
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merge_ids != sorted(set(merge_ids)) or not all(
        token["special"] for token in added_tokens
    ):
        raise ValueError(
            "the tokenizer's ids must follow the order of its merges, with only special tokens added"
        )


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str, special_strings: bool) -> ByteLevelEncoder:
    return ByteLevelEncoder(tokenizer_json, special_strings)


def _is_word_start(current_bytes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
    mask = (current_bytes == SPACE_BYTE) & (next_bytes > SPACE_BYTE)
    for lead_byte in UNICODE_SPACE_LEAD_BYTES:
        mask &= next_bytes != lead_byte
    return mask


def _get_offsets_and_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = texts.cast(pa.string()).buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
