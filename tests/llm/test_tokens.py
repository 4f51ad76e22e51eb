"""Round-trip tests for token IDs. Set ``TOKENIZER_DIR`` to a directory of published vocabularies."""

import os

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tapehouse.llm.packing import collate_batches, pack_batches
from tapehouse.llm.tokens import token_ids
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents

TEXTS = [*EDGE_CASE_TEXTS, "a text that names <|endoftext|> and </s>"]


@pytest.fixture
def folder() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


def encode_texts(spark, path: str, texts: list[str | None]) -> list[list[int]]:
    rows = collect_by_doc_id(
        documents(spark, texts).select("doc_id", token_ids(spark, path).alias("ids"))
    )
    return [rows[doc_id].ids for doc_id in range(len(texts))]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "byte_bpe_50k.tiktoken"])
def test_byte_level_ids_decode_to_original_text(spark, folder, name):
    decoder = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    assert decoder.decode_batch(encode_texts(spark, f"{folder}/{name}", TEXTS)) == [
        text or "" for text in TEXTS
    ]


def test_sentencepiece_ids_match_reference_library(spark, folder):
    path = f"{folder}/piece_bpe_32k.model"
    assert encode_texts(spark, path, TEXTS) == SentencePieceProcessor(path).encode(
        [text or "" for text in TEXTS]
    )


def test_ignores_tokenizer_truncation_setting(spark, folder, tmp_path):
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    untruncated_ids = tokenizer.encode("one two three four").ids
    tokenizer.enable_truncation(2)
    tokenizer.save(f"{tmp_path}/short.json")
    assert encode_texts(spark, f"{tmp_path}/short.json", ["one two three four"]) == [
        untruncated_ids
    ]


def test_packed_batches_preserve_all_tokens_in_order(spark, folder):
    path = f"{folder}/byte_bpe_50k.tiktoken"
    docs = documents(spark, TEXTS)
    ids_col = token_ids(spark, path)
    sequences = pack_batches(
        docs, max_length=512, token_budget=8192, tokens=F.size(ids_col)
    )
    batches = dict(collate_batches(docs, sequences, ids_col, padding=-1).collect())

    reconstructed_ids = [[] for _ in TEXTS]
    for span in sequences.dropna().orderBy("first_token").collect():
        padded_ids = batches[span.batch_id][span.slot]
        assert padded_ids[span.n_tokens :] == [-1] * (
            span.padded_length - span.n_tokens
        )
        reconstructed_ids[span.doc_id] += padded_ids[: span.n_tokens]
    assert reconstructed_ids == encode_texts(spark, path, TEXTS)


def test_rejects_unknown_vocabulary_format(spark):
    with pytest.raises(ValueError, match="vocabulary"):
        token_ids(spark, "words.txt")
