"""Keys, domains, ranks and defaults shared by every job."""

from __future__ import annotations

# Extraction methods in preference order: a lower rank wins when one figure
# arrives by several methods, and the two best-ranked methods are compared.
METHOD_RANK = {"manual": 1, "xbrl_api": 2, "pdf_table": 3}
METHODS = tuple(METHOD_RANK)

PERIOD_KEY = ("company_id", "fiscal_year", "fiscal_period")
METRIC_KEY = PERIOD_KEY + ("metric_name",)
FACT_KEY = METRIC_KEY + ("extraction_method",)
DOCUMENT_KEY = ("company_id", "source_url", "content_hash")

DEFAULT_TOLERANCE_PCT = 0.5
DEFAULT_CURRENCY = "USD"
DEFAULT_AS_OF = "2027-01-01T00:00:00Z"
STALE_AFTER_DAYS = 100

# Fact status after a comparison of its metric key's first two sources.
STATUS_FROM_COMPARISON = {
    "match": "validated_match",
    "mismatch": "validated_mismatch",
}
STATUS_OTHERWISE = "flagged_suspicious"
UNVALIDATED = "unvalidated"
FLAGGED_STALE = "flagged_stale"

# Row layout of the fact store.
FACT_COLUMNS = (
    "company_id",
    "fiscal_year",
    "fiscal_period",
    "metric_name",
    "extraction_method",
    "metric_value",
    "unit",
    "currency",
    "raw_id",
    "ingest_seq",
    "retrieved_at",
    "validation_status",
    "is_current",
)

# Statement text: a word token is a run of letters, digits and underscore; the
# text between tokens is kept as gap tokens so that joining all tokens gives
# the text back unchanged.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+"
WORD_CHARACTER = r"[\p{L}\p{N}_]"
REPAIRABLE_TOKEN = r"^[A-Za-z]+$"

# White space as Python's str.isspace() defines it: ASCII controls 9-13 and
# 28-31, space, NEL, NBSP and the Unicode space separators.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

WHITE_SPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# An accounting amount: optional '(', optional '$', spaces, optional '-', a
# digit, then digits or thousands commas, an optional fraction, optional ')'.
AMOUNT_PATTERN = r"\(?\$?" + WHITE_SPACE_CLASS + r"*-?\d[\d,]*(?:\.\d+)?\)?"

CORRECTION_METHOD = "curated_dictionary"
FIRST_CORRECTIONS_SHOWN = 15

# Ligatures that PDF extraction drops from words.
LIGATURES = ("fi", "fl", "ff", "ffi")
