"""Small hand-built inputs for unit tests.  All companies, figures and texts
here are made up for the tests."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc

FILINGS_SCHEMA = ("raw_id BIGINT, company_id BIGINT, source_type STRING, source_url STRING, retrieved_at TIMESTAMP, "
                  "http_status INT, local_path STRING, fiscal_year INT, fiscal_period STRING, body STRING")
BATCH_SCHEMA = ("ingest_seq BIGINT, run_id BIGINT, company_id BIGINT, raw_id BIGINT, fiscal_year INT, "
                "fiscal_period STRING, metric_name STRING, metric_value DOUBLE, unit STRING, currency STRING, "
                "extraction_method STRING, retrieved_at TIMESTAMP")
ISSUER_SCHEMA = "company_id BIGINT, ticker STRING, company_name STRING, cik STRING, sector STRING, added_at TIMESTAMP"


def ts(y, m, d, hh=0, mm=0):
    return dt.datetime(y, m, d, hh, mm, tzinfo=UTC)


def filing(raw_id, body, company_id=1, source_type="sec_10k_pdf", year=2025, url=None, when=None, period="FY"):
    return (raw_id, company_id, source_type, url or f"https://example.test/{company_id}/{raw_id}",
            when or ts(2026, 1, 1), 200, f"raw/{raw_id}", year, period, body)


def batch(seq, company_id, metric, value, method="manual", year=2025, period="FY", raw_id=1, unit="USD_thousands",
          currency="USD", run_id=1, when=None):
    return (seq, run_id, company_id, raw_id, year, period, metric, value, unit, currency, method,
            when or ts(2026, 1, 1))


def issuer(company_id, ticker, cik=None, added=None, name=None, sector="Industrials"):
    return (company_id, ticker, name or f"Company {company_id}", cik, sector, added)
