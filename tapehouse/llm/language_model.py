"""Score texts with a hidden Markov language model trained on the corpus itself.

States emit symbols: each frequent word has its own symbol, and all other words are hashed into
buckets by suffix. A word's probability given its symbol comes from its exact count, so the model
covers the whole vocabulary. The number of frequent words is unbounded, so the emission matrix
grows with the corpus.

The vocabulary also grows with the corpus and is never broadcast. Instead, texts are
dictionary-encoded per block, and only the block dictionaries are joined with the corpus counts.
Even the most frequent word therefore contributes just one row per block to the join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import register_pickle_by_value
from tapehouse.llm.arrays import chunk_slices, split_batches, run_offsets
from tapehouse.llm.corpus import deduplicate_by_id, text_or_empty
from tapehouse.llm.hmm import SYMBOL, fit_baum_welch
from tapehouse.operators.ranking import with_rank
from tapehouse.operators.skew import spread
from tapehouse.sources.scratch import materialize, eager_shuffle_cleanup

register_pickle_by_value(__name__)

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
_SMOOTHING_COUNT = 0.5
_SUFFIX_CHARS = 3

_BLOCK_BYTES = 16 << 20
_PAGE_TOKENS = 1 << 15

_PAGE_SCHEMA = (
    "doc_ids array<long>, trains array<boolean>, lengths array<long>, codes binary"
)
_DICTIONARY_SCHEMA = "code int, token string, count long"
_SEQUENCE_SCHEMA = (
    "doc_id long, trains boolean, n_tokens long, n_known long, log_counts double, log_shares double, "
    "sequence binary"
)


def score_texts(
    docs_df: DataFrame,
    trains: Column | None = None,
    states: int = 16,
    iterations: int = 8,
    frequent_words: int = 8192,
    suffix_buckets: int = 4096,
    min_count: int = 16,
) -> DataFrame:
    """Score all documents with a model trained on the rows where ``trains`` is true (default: all).

    Tokens are the ASCII-lowercased words plus one end-of-text token. The result has ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two
    log10 probabilities of the whole text: ``base_score`` under a unigram model with add-half
    smoothing, and ``score`` under the hidden Markov model, with its per-token ``perplexity``.

    A word gets its own emission probabilities if it occurs at least ``min_count`` times in training,
    or if it is among the top ``frequent_words`` and occurs at least twice. The rest are too rare to
    estimate per state.

    A null or empty text has only the end-of-text token, and a null ``trains`` is treated as false.
    Duplicate texts are each counted and get the same score. Frequency ties are broken alphabetically
    when assigning symbols. Ids are handled as in ``deduplicate_by_id``, other columns are ignored,
    and empty input returns no rows.
    """
    if suffix_buckets < 1 or min_count < 1:
        raise ValueError("the model needs an ending, and a min_count of at least 1")
    is_train = F.lit(True) if trains is None else F.coalesce(trains, F.lit(False))
    texts_df = deduplicate_by_id(
        docs_df.select(
            F.col("doc_id").cast("long"),
            text_or_empty().alias("text"),
            is_train.alias("trains"),
        )
    )
    encoded_df = materialize(
        texts_df.mapInArrow(
            _encode_blocks,
            f"block long, page struct<{_PAGE_SCHEMA}>, entry struct<{_DICTIONARY_SCHEMA}>",
        )
    )
    pages_df = encoded_df.select("block", "page.*").filter("codes IS NOT NULL")
    entries_df = encoded_df.select("block", "entry.*").filter("token IS NOT NULL")

    with eager_shuffle_cleanup(docs_df.sparkSession):
        vocabulary_df = _build_vocabulary(
            entries_df, frequent_words, suffix_buckets, min_count
        )
    symbol_stats_df = (
        vocabulary_df.filter("count > 0")
        .groupBy("symbol")
        .agg(F.sum("count"), F.count("*"))
    )
    symbols, *totals = (
        column.to_numpy() for column in symbol_stats_df.toArrow().columns
    )
    token_counts, vocab_sizes = np.zeros(
        (2, symbols.max(initial=suffix_buckets - 1) + 1), dtype=np.int64
    )
    token_counts[symbols], vocab_sizes[symbols] = totals
    # Each suffix bucket also reserves probability mass for out-of-vocabulary words.
    smoothed_counts = token_counts + _SMOOTHING_COUNT * (
        vocab_sizes + (np.arange(len(vocab_sizes)) < suffix_buckets)
    )

    with eager_shuffle_cleanup(docs_df.sparkSession):
        dictionaries_df = materialize(
            entries_df.drop("count").join(vocabulary_df, "token").drop("token")
        )
        sequences_df = materialize(
            spread(pages_df, "block")
            .groupBy("block")
            .cogroup(
                spread(
                    dictionaries_df.withColumnRenamed("block", "owner"), "owner"
                ).groupBy("owner")
            )
            .applyInArrow(
                lambda pages, dictionary: _pages_to_sequences(
                    pages, dictionary, smoothed_counts
                ),
                _SEQUENCE_SCHEMA,
            )
        )
    model = fit_baum_welch(
        sequences_df.filter("trains"),
        smoothed_counts / smoothed_counts.sum(),
        states,
        iterations,
    )

    unigram_total = float(
        token_counts.sum() + _SMOOTHING_COUNT * (vocab_sizes.sum() + 1)
    )
    score = model.log10_likelihood(docs_df.sparkSession, F.col("sequence")) + F.col(
        "log_shares"
    )
    return sequences_df.select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(int(token_counts.sum())).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(unigram_total))).alias(
            "base_score"
        ),
        score.alias("score"),
    ).withColumn("perplexity", F.pow(10, -F.col("score") / F.col("n_tokens")))


def _build_vocabulary(
    entries_df: DataFrame, frequent_words: int, suffix_buckets: int, min_count: int
) -> DataFrame:
    """Return every ``token`` with its training ``count`` and assigned ``symbol``."""
    counts_df = materialize(
        entries_df.groupBy("token").agg(F.sum("count").alias("count"))
    )
    is_candidate = F.col("count") >= min(2, min_count)
    order_by = [F.desc("count"), "token"]
    ranked_df = with_rank(
        counts_df.filter(is_candidate).withColumn("all", F.lit(True)), ["all"], order_by
    )
    has_own_symbol = (F.col("count") >= min_count) | (F.col("rank") <= frequent_words)
    suffix_symbol = F.pmod(
        F.hash(F.right("token", F.lit(_SUFFIX_CHARS))), F.lit(suffix_buckets)
    )
    symbol = (
        F.when(has_own_symbol, F.col("rank") + suffix_buckets - 1)
        .otherwise(suffix_symbol)
        .cast("int")
    )
    rare_df = counts_df.filter(~is_candidate).withColumn("symbol", suffix_symbol)
    return ranked_df.select("token", "count", symbol.alias("symbol")).union(rare_df)


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block of texts, yielding its token pages and then its dictionary entries."""
    for block in split_batches(batches, _BLOCK_BYTES):
        tokens, lengths = _tokenize(block["text"])
        codes, offsets = tokens.indices.to_numpy(), np.append(0, np.cumsum(lengths))
        doc_ids, is_train = block["doc_id"].to_numpy(), block["trains"].to_numpy(
            zero_copy_only=False
        )
        pages = [
            (
                doc_ids[page],
                is_train[page],
                lengths[page],
                _compress_codes(codes[offsets[page.start] : offsets[page.stop]]),
            )
            for page in chunk_slices(lengths, _PAGE_TOKENS)
        ]
        counts = np.bincount(
            codes[np.repeat(is_train, lengths)], minlength=len(tokens.dictionary)
        )
        struct_arrays = {
            "page": pa.StructArray.from_arrays(
                list(map(pa.array, zip(*pages))),
                ["doc_ids", "trains", "lengths", "codes"],
            ),
            "entry": pa.StructArray.from_arrays(
                [np.arange(len(counts), dtype=np.int32), tokens.dictionary, counts],
                ["code", "token", "count"],
            ),
        }
        for rows in struct_arrays.values():
            columns = {
                name: array if array is rows else pa.nulls(len(rows), array.type)
                for name, array in struct_arrays.items()
            }
            yield pa.record_batch({"block": np.full(len(rows), doc_ids[0]), **columns})


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened, dictionary-encoded tokens and the token count of each text."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    # Splitting yields the empty end-of-text token after trailing whitespace, and for an empty text.
    tokens = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(
            texts, _END_TOKEN, pc.if_else(pc.equal(texts, ""), "", " ")
        )
    )
    return (
        tokens.flatten().dictionary_encode(),
        tokens.value_lengths().to_numpy().astype(np.int64),
    )


def _pages_to_sequences(
    pages: pa.Table, dictionary: pa.Table, smoothed_counts: np.ndarray
) -> pa.Table:
    """Convert one block's pages to a symbol sequence and summed token statistics per document."""
    dictionary = dictionary.sort_by("code")
    counts = dictionary["count"].to_numpy()
    symbols = dictionary["symbol"].to_numpy().astype(SYMBOL)
    log_counts = np.log10(counts + _SMOOTHING_COUNT)
    token_stats = {
        "n_known": np.sign(counts),
        "log_counts": log_counts,
        "log_shares": log_counts - np.log10(smoothed_counts[symbols]),
    }
    tables = []
    for page in pages.to_pylist():
        lengths = np.array(page["lengths"])
        codes, offsets = _decompress_codes(page["codes"], lengths.sum()), run_offsets(
            lengths
        )
        doc_stats = {
            name: np.add.reduceat(values[codes], offsets)
            for name, values in token_stats.items()
        }
        sequences = [
            sequence.tobytes() for sequence in np.split(symbols[codes], offsets[1:])
        ]
        metadata = {
            "doc_id": page["doc_ids"],
            "trains": page["trains"],
            "n_tokens": lengths,
        }
        tables.append(pa.table({**metadata, **doc_stats, "sequence": sequences}))
    return pa.concat_tables(tables).combine_chunks()


def _compress_codes(codes: np.ndarray) -> bytes:
    """Byte-shuffle and compress codes. Most are small, so their high bytes compress well when grouped."""
    return pa.compress(
        codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _decompress_codes(compressed: bytes, num_codes: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 4 * num_codes, "zstd"), np.uint8
    ).reshape(4, -1)
    return byte_planes.T.ravel().view("<i4")
