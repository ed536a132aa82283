"""Tokenize texts or prompt-response pairs into token ids."""

import json
import os
from collections.abc import Sequence
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airlag.llm.relational import text_or_empty
from airlag.llm.tasks import as_bytes, decode_utf8, map_batches

ID_BYTES = 4

# Pre-tokenization pattern that byte-level BPE applies before merging.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LONG_RUN_CHARACTERS = 1000


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_level_ranks(definition: dict) -> dict[bytes, int] | None:
    """Return the vocabulary as tiktoken ranks, or None unless it is plain byte-level BPE with ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_plain_byte_level = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }.items() <= pre_tokenizer.items()
    if (
        not is_plain_byte_level
        or definition.get("normalizer")
        or not all(token["special"] for token in definition["added_tokens"])
    ):
        return None
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        return None
    printable_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped_bytes = [byte for byte in range(256) if byte not in printable_bytes]
    to_latin1 = {256 + index: byte for index, byte in enumerate(remapped_bytes)}
    special_tokens = {token["content"] for token in definition["added_tokens"]}
    ordinary_tokens = (
        (token, rank)
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    )
    return {
        token.translate(to_latin1).encode("latin-1"): rank
        for token, rank in ordinary_tokens
    }


def _has_long_run(text: str) -> bool:
    blocks = (
        text[start : start + _LONG_RUN_CHARACTERS]
        for start in range(0, len(text) - _LONG_RUN_CHARACTERS, _LONG_RUN_CHARACTERS)
    )
    return any(" " not in block or block.isspace() for block in blocks)


class Encoder:
    """Encodes text using a `tokenizers` definition. Special token strings are treated as ordinary text.

    Plain byte-level BPE uses tiktoken, which produces the same ids five times as fast. Texts with very
    long words or whitespace runs fall back to `tokenizers`, because tiktoken is slow or fails on them.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        ranks = _byte_level_ranks(config)
        # Special tokens are never emitted, but if none are registered, tiktoken's search for them stops at every byte.
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._fast = ranks and tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> bytes:
        """Return the token ids packed as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if self._fast and not _has_long_run(text):
            ids = self._fast.encode_to_numpy(text, disallowed_special=())
        else:
            ids = self._general.encode(text, add_special_tokens=False).ids
        return np.asarray(ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def _worker_encoder(definition: Broadcast) -> Encoder:
    return Encoder(definition.value)


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int = 0,
    prompt: str | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return one example per row: `doc_id`, packed `ids`, the `prompt_tokens` count and the passthrough columns in `carried`.

    `ids` holds the tokens of the `prompt` column, if given, followed by those of `text` and then `eos_token_id`.
    Nulls are treated as empty. The tokenizer file only needs to exist on the driver.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eos_bytes = eos_token_id.to_bytes(ID_BYTES, "little")

    def encode_batch(batch: pa.RecordBatch) -> dict:
        encoder = _worker_encoder(definition)
        encoded_prompts, encoded_texts = (
            list(map(encoder.encode, decode_utf8(batch[name])))
            for name in ("prompt", "text")
        )
        return {
            **{name: batch[name] for name in ("doc_id", *carried)},
            "ids": [
                prompt_ids + text_ids + eos_bytes
                for prompt_ids, text_ids in zip(encoded_prompts, encoded_texts)
            ],
            "prompt_tokens": [
                len(prompt_ids) // ID_BYTES for prompt_ids in encoded_prompts
            ],
        }

    prompt_col = (
        (text_or_empty(prompt) if prompt else F.lit("")).cast("binary").alias("prompt")
    )
    input_df = as_bytes(
        docs.select("doc_id", "text", prompt_col, *carried), "prompt", *carried
    )
    passthrough_ddl = "".join(
        f", `{name}` {dtype}" for name, dtype in input_df.select(*carried).dtypes
    )
    return map_batches(
        input_df,
        encode_batch,
        f"doc_id long, ids binary, prompt_tokens long{passthrough_ddl}",
        "text",
    )
