"""Tests for parsing and applying the header feed. The malformed payloads are synthetic."""

from datetime import date

import pytest

from tests.helpers import create_raw_df, texts
from tillhouse.operators.key_ranges import build_key_range_filter
from tillhouse.plans import quarantine

PAYLOADS = {
    "2024-02-29 23:59:59,-1,007,-0.0040,5": "ok",
    "1900-01-01 00:00:00,,,,": "ok",
    "2025-01-01 00:00:00,999999999,1,99999999999999.9999,999999999999999999": "ok",
    None: "bad_shape",
    "": "bad_shape",
    "2025-01-01 00:00:00,1,1,1": "bad_shape",
    "2025-01-01 00:00:00,1,1,1,1,": "bad_shape",
    ",1,1,1,1": "bad_date",
    "2025-02-29 00:00:00,x,1,1,1": "bad_date",
    "1899-12-31 00:00:00,1,1,1,1": "bad_date",
    "2025-01-01 24:00:00,1,1,1,1": "bad_date",
    "2025-01-01 00:00:60,1,1,1,1": "bad_date",
    "2025-01-01T00:00:00,1,1,1,1": "bad_date",
    "2025-01-01 00:00:00,+1,1,1,1": "bad_number",
    "2025-01-01 00:00:00,1234567890,1,1,1": "bad_number",
    "2025-01-01 00:00:00,1,٣,1,1": "bad_number",
    "2025-01-01 00:00:00,1,1,1.,1": "bad_number",
    "2025-01-01 00:00:00,1,1,1.23456,1": "bad_number",
    "2025-01-01 00:00:00,1,1, 1,1": "bad_number",
    "2025-01-01 00:00:00,1,1,1,1\n": "bad_number",
}


def night(spark, day, *records):
    """Build one nightly feed batch from (record_no, document_id, month of 2025, sequence) tuples."""
    payload_template = "2025-{:02}-15 00:00:00,0,1,1,{}"
    rows = [
        (record_no, date(2025, 7, day), document_id, payload_template.format(*fields))
        for record_no, document_id, *fields in records
    ]
    return create_raw_df(spark, "pos_document_feed", *rows)


def month(number):
    return date(2025, number, 1)


def test_redelivered_batch_overwrites_its_accepted_and_quarantined_rows(spark, folder):
    quarantine.ingest_feed(
        folder, night(spark, 1, (1, 1, 13, 1)).union(night(spark, 2, (2, 1, 13, 1)))
    )
    result = quarantine.ingest_feed(folder, night(spark, 2, (2, 1, 1, 1)))
    assert texts(result.accepted, "record_no") == [(2,)]
    assert texts(result.quarantined, "payload", "status") == [
        ("2025-13-15 00:00:00,0,1,1,1", "bad_date")
    ]
