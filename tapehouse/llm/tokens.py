"""Tokenization with a pretrained tokenizer, so that batches are packed by a model's actual token counts."""

import base64
from collections.abc import Callable, Iterator
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import register_pickle_by_value
from tapehouse.llm.corpus import text_or_empty

register_pickle_by_value(__name__)

# The usual pre-tokenization regex for byte-level BPE. A .tiktoken rank file does not include one.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_VOCABULARY_BYTES = 128 << 20


def token_ids(
    spark: SparkSession, path: str, split_pattern: str = BYTE_LEVEL_PATTERN
) -> Column:
    """Encode the full ``text`` column as token ids using the vocabulary file at ``path``.

    The file extension determines the format: ``.json`` (tokenizers), ``.model`` (sentencepiece) or
    ``.tiktoken`` (BPE ranks, applied to the matches of ``split_pattern``). The file can be on any file
    system that Spark reads. It is broadcast, so executors only need the library for that format.

    Null and empty texts produce no tokens. No special tokens are added, and any that appear in the
    input are encoded as ordinary text. Truncation and padding settings in the file are ignored.
    """
    extension = PurePosixPath(path).suffix
    if extension not in (".json", ".model", ".tiktoken"):
        raise ValueError(f"{path} is not a .json, .model or .tiktoken vocabulary")
    files = spark.read.format("binaryFile").load(path)
    vocabulary_file = files.filter(F.col("length") <= MAX_VOCABULARY_BYTES).first()
    if vocabulary_file is None:
        raise ValueError(f"{path} is empty or too large to be a vocabulary")
    vocabulary = spark.sparkContext.broadcast(bytes(vocabulary_file.content))

    @F.arrow_udf("array<int>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _load_tokenizer(extension, vocabulary.value, split_pattern)
        for texts in batches:
            yield pa.array(
                [np.array(encode(text.as_py()), np.int32) for text in texts],
                pa.list_(pa.int32()),
            )

    return tokenize(text_or_empty())


def _load_tokenizer(
    extension: str, vocabulary: bytes, split_pattern: str
) -> Callable[[str], list[int]]:
    """Return the encode function for a vocabulary. The libraries are optional, so each is imported lazily."""
    if extension == ".model":
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=vocabulary).encode
    if extension == ".tiktoken":
        import tiktoken

        entries = map(bytes.split, vocabulary.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        encoding = tiktoken.Encoding(
            extension, pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return encoding.encode_ordinary

    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
