"""Tokenize documents and split the token ids into chunks that fit in a training sequence."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from tokenizers import Tokenizer

from sensorlake.llm.corpus import limit_arrow_batch_size, make_row_udf, to_valid_text

# Pre-tokenization pattern that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PIECES_TYPE = "array<struct<piece: int, start: long, length: long, ids: binary>>"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int = 0
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split into chunks of at most ``max_tokens``.

    Only a document's first chunk can be shorter than ``max_tokens``. A null or empty text yields the
    single chunk ``[end_id]``. Every row gets its own chunks, even if its id is duplicated or null.

    Args:
        tokenizer_path: Path to a ``tokenizers`` file. It only needs to be readable from the driver.

    Returns:
        ``doc_id``, the zero-based chunk index ``piece``, ``start`` within the document, ``length``,
        and ``ids`` as little-endian unsigned 32-bit integers.
    """
    encode = _broadcast_encoder(docs.sparkSession, tokenizer_path)

    def encode_chunks(text: str) -> list[tuple]:
        ids = np.append(encode(text), end_id).astype("<u4")
        ends = range((len(ids) - 1) % max_tokens + 1, len(ids) + 1, max_tokens)
        bounds = zip([0, *ends], ends)
        return [
            (i, start, end - start, ids[start:end].tobytes())
            for i, (start, end) in enumerate(bounds)
        ]

    return limit_arrow_batch_size(docs).select(
        "doc_id", inline(make_row_udf(encode_chunks, _PIECES_TYPE)(to_valid_text()))
    )


def _broadcast_encoder(spark: SparkSession, path: str) -> Callable[[str], np.ndarray]:
    """Return an encode function that matches ``tokenizers`` output without adding special tokens.

    The tokenizer is broadcast so that each worker loads the vocabulary only once.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    tiktoken_bc = spark.sparkContext.broadcast(
        _to_tiktoken(json.loads(tokenizer.to_str()))
    )

    def encode_with_tokenizers(text: str) -> np.ndarray:
        return np.array(
            tokenizer_bc.value.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def encode_with_tiktoken(text: str) -> np.ndarray:
        try:
            return tiktoken_bc.value.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on a run of about a million characters of the same class.
            return encode_with_tokenizers(text)

    return encode_with_tiktoken if tiktoken_bc.value else encode_with_tokenizers


def _to_tiktoken(spec: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE tokenizer to ``tiktoken`` (several times faster), or return None."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    is_supported = (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer["use_regex"]
        and not (
            pre_tokenizer["add_prefix_space"]
            or model["continuing_subword_prefix"]
            or model["end_of_word_suffix"]
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )
    if not is_supported:
        return None
    merge_ids = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    if merge_ids != sorted(merge_ids):
        return None
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    # The vocabulary represents space and non-printable Latin-1 bytes as code points starting at U+0100.
    byte_decoder = dict(
        enumerate((b for b in range(256) if b == 32 or not chr(b).isprintable()), 256)
    )
    ranks = {
        t.translate(byte_decoder).encode("latin-1"): i
        for t, i in model["vocab"].items()
        if t not in special_tokens
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
