"""Entity resolution across tickers, CIKs and company names."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import with_pushdown_barrier
from tapehouse.functions.identifiers import extract_accession_number
from tapehouse.operators.companies import distinct_ticker_ciks
from tapehouse.operators.components import group_by_shared_links
from tapehouse.operators.fuzzy import find_fuzzy_matches
from tapehouse.operators.joins import join_lookup, with_size_statistics
from tapehouse.sources.scratch import materialize

# Shorter names produce too many false positives at an edit distance of two.
MIN_NAME_LENGTH = 10


def issuer_lineage(*sources: DataFrame) -> DataFrame:
    """Return every ticker and CIK pair in the sources, with a stable ``issuer_id``.

    Pairs that share a ticker or a CIK belong to the same issuer, which links share classes, symbol
    changes and reorganizations. The identifier is the issuer's smallest CIK.
    """
    pairs = reduce(
        DataFrame.unionByName, (source.select("ticker", "cik") for source in sources)
    )
    edges = materialize(
        distinct_ticker_ciks(pairs).filter(
            (F.col("ticker") != "") & (F.col("cik") != "")
        )
    )
    issuers = group_by_shared_links(edges, member="cik", link="ticker").toDF(
        "cik", "issuer_id", "num_ciks"
    )
    issuer_pairs = materialize(
        join_lookup(edges, with_size_statistics(issuers), ["cik"])
    )
    ticker_counts = issuer_pairs.groupBy("issuer_id").agg(
        F.count_distinct("ticker").alias("num_tickers")
    )
    return join_lookup(
        issuer_pairs, with_size_statistics(ticker_counts), ["issuer_id"]
    ).select("ticker", "cik", "issuer_id", "num_tickers", "num_ciks")


def find_co_filer_groups(filing_index: DataFrame) -> DataFrame:
    """Group filers into connected components, linked directly or transitively by joint filings."""
    accession = F.nullif(extract_accession_number("filename"), F.lit(""))
    return group_by_shared_links(
        filing_index.withColumn("accession", accession), member="cik", link="accession"
    )


def unmapped_filer_matches(filing_index: DataFrame, companies: DataFrame) -> DataFrame:
    """Fuzzy-match filers missing from the company map to mapped companies by name.

    Names are normalized to lowercase ASCII letters and digits, and match within two edits.
    """
    filer_names = filing_index.select("cik", "company_name").distinct()
    mapped_ciks = companies.select("cik").distinct()
    filer_keys = materialize(
        _build_name_keys(filer_names.join(mapped_ciks, "cik", "left_anti"))
    )
    company_keys = _build_name_keys(companies.select("cik", "title").dropna())
    matches = find_fuzzy_matches(
        filer_keys.select("key").distinct(), company_keys.select("key").distinct()
    )
    return (
        matches.join(filer_keys.toDF("cik", "left"), "left")
        .join(company_keys.toDF("mapped_cik", "right"), "right")
        .groupBy("cik", "mapped_cik")
        .agg(F.min("distance").alias("distance"))
    )


def _build_name_keys(names: DataFrame) -> DataFrame:
    key = with_pushdown_barrier(F.lower(F.regexp_replace("name", "[^A-Za-z0-9]+", "")))
    return (
        names.toDF("cik", "name")
        .select("cik", key.alias("key"))
        .filter(F.length("key") >= MIN_NAME_LENGTH)
        .distinct()
    )
