"""Token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

from pyspark import Broadcast
from pyspark.sql import SparkSession

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def broadcast_ranks(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a vocabulary's rank file (under 1 MB) to the executors.

    ``path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR`` names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=2)
def encoding(ranks: bytes):
    """The encoder of a rank file's content, built once in each worker process.

    ``encode`` with ``allowed_special="all"`` gives the end-of-text string its single id,
    ``encode_ordinary`` treats it as ordinary text.
    """
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "corpus",
        pat_str=SPLIT,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens={"<|endoftext|>": 50256},
    )
