"""Research datasets and models derived from the stored prices and filings."""
