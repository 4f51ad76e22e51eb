"""Normalization of tickers, filer identifiers (CIKs) and filing accession numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# SEC conventions: the zero-padded CIK width and the base URL of the filing archive.
CIK_WIDTH = 10
ARCHIVE_URL = "https://www.sec.gov/Archives/"


def normalize_ticker(ticker: Column | str) -> Column:
    """Lowercase and trim a ticker for use as a join key. Only spaces are trimmed, not tabs."""
    return F.lower(F.trim(ticker))


def pad_cik(cik: Column) -> Column:
    """Left-pad ``cik`` with zeros. Unlike a plain ``lpad``, this does not truncate longer values."""
    return F.lpad(cik, F.greatest(F.length(cik), F.lit(CIK_WIDTH)), "0")


def extract_accession_number(filename: Column | str) -> Column:
    """Extract the accession number: the last path segment, with every ``.txt`` removed."""
    return F.replace(F.substring_index(filename, "/", -1), F.lit(".txt"), F.lit(""))


def document_url(filename: Column | str) -> Column:
    """Build the download URL for a filename from the filing index."""
    return F.concat(F.lit(ARCHIVE_URL), filename)
