"""Parse the text of stored filings. All transformations are narrow and need no shuffle."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Filing markup: the document's start and end tags, the tags around its body, and the pattern
# for item headings such as "Item 1A."
FILING_START = "<FILING>"
FILING_END = "</FILING>"
BODY_START = "<TEXT>"
BODY_END = "</TEXT>"
ITEM_HEADING_PATTERN = r"Item ([0-9]+[A-Z]?)\."

RISK_TERMS = ("going concern", "material weakness", "impairment", "restatement")

_WHITESPACE_CHARS = r" \t\r\n"
_WORD_CHARACTER = "[A-Za-z0-9]"


def content_state() -> Column:
    """Classify ``content`` as ``ok``, ``truncated``, ``not_a_filing`` (an error page) or ``blank``."""
    content = F.col("content")
    completeness = F.when(content.contains(FILING_END), "ok").otherwise("truncated")
    return (
        F.when(content.startswith(FILING_START), completeness)
        .when(content.rlike(f"[^{_WHITESPACE_CHARS}]"), "not_a_filing")
        .otherwise("blank")
    )


def filing_sections(filings: DataFrame) -> DataFrame:
    """Split filings into one row per item heading, with the text up to the next heading or body end.

    CRLF line endings are normalized to LF; the text is otherwise unchanged.
    """
    # Pad both ends with a newline so that the first and last lines need no special handling.
    padded = F.concat(F.lit("\n"), "content", F.lit("\n"))
    text = F.concat(F.replace(padded, F.lit("\r\n"), F.lit("\n")), F.lit(BODY_END))
    raw_sections = F.posexplode(F.split(text, rf"\n(?={ITEM_HEADING_PATTERN})")).alias(
        "section_no", "piece"
    )

    end_marker = f"\n{BODY_END}\n"
    section = F.substring_index(F.concat("piece", F.lit(end_marker)), end_marker, 1)
    heading_text = F.substr("title", F.instr("title", ".") + 1)
    return (
        filings.select("ticker", "accession", raw_sections)
        .filter(F.col("section_no") > 0)
        .withColumn("section", section)
        .withColumn("title", F.substring_index("section", "\n", 1))
        .select(
            "ticker",
            "accession",
            "section_no",
            F.regexp_extract("title", ITEM_HEADING_PATTERN, 1).alias("item_no"),
            F.trim(heading_text).alias("heading"),
            F.substr("section", F.length("title") + 2).alias("section_text"),
        )
    )


def count_term_mentions(
    filings: DataFrame, terms: Iterable[str] = RISK_TERMS
) -> DataFrame:
    """Count whole-word matches of each term in each filing, ignoring ASCII case.

    A space in a term matches any run of whitespace, so a match may span lines.
    """
    counts = [
        F.struct(F.lit(term), F.regexp_count("content", F.lit(_term_pattern(term))))
        for term in dict.fromkeys(terms)
    ]
    term_counts = F.array(*counts).cast("array<struct<term: string, mentions: bigint>>")
    return (
        filings.select("*", F.inline(term_counts))
        .filter(F.col("mentions") > 0)
        .select("ticker", "accession", "term", "filing_date", "mentions")
    )


def _term_pattern(term: str) -> str:
    if not term.split():
        raise ValueError("a term must not be blank")
    first_word, *remaining_words = map(re.escape, term.split())
    # Put the lookbehind after the first word so it runs only on a match, not at every position.
    prefix = f"{first_word}(?<!{_WORD_CHARACTER}{first_word})"
    return (
        "(?i)"
        + f"[{_WHITESPACE_CHARS}]+".join([prefix, *remaining_words])
        + f"(?!{_WORD_CHARACTER})"
    )
