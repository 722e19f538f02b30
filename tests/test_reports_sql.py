"""Ledger, library, order and firm reports against their reference SQL."""

from __future__ import annotations

import pytest

from bursar.plans import crm, ledger, library, orders
from tests.oracle import assert_matches

CASES = [
    (ledger.ledger_latest_activity, ledger.LATEST_ACTIVITY_SQL, False),
    (ledger.ledger_daily_commission, ledger.DAILY_COMMISSION_SQL, False),
    (ledger.ledger_daily_commission_as_written, ledger.DAILY_COMMISSION_AS_WRITTEN_SQL, False),
    (ledger.ledger_busy_streaks, ledger.BUSY_STREAKS_SQL, True),
    (ledger.ledger_busy_streaks_as_written, ledger.BUSY_STREAKS_AS_WRITTEN_SQL, True),
    (ledger.client_monthly_turnover, ledger.MONTHLY_TURNOVER_SQL, False),
    (ledger.client_running_total, ledger.RUNNING_TOTAL_SQL, False),
    (library.library_titles_under, library.TITLES_UNDER_SQL, True),
    (library.library_living_authors, library.LIVING_AUTHORS_SQL, True),
    (library.library_living_authors_as_written, library.LIVING_AUTHORS_AS_WRITTEN_SQL, False),
    (library.library_dearest_books, library.DEAREST_BOOKS_SQL, True),
    (library.library_loans_by_genre, library.LOANS_BY_GENRE_SQL, False),
    (library.library_loans_by_genre_as_written, library.LOANS_BY_GENRE_AS_WRITTEN_SQL, False),
    (library.library_section_occupancy, library.SECTION_OCCUPANCY_SQL, False),
    (library.library_free_sections, library.FREE_SECTIONS_SQL, False),
    (library.library_free_sections_as_written, library.FREE_SECTIONS_AS_WRITTEN_SQL, False),
    (orders.outlier_days_report, orders.OUTLIER_DAYS_SQL, True),
    (orders.customer_amount_stats, orders.CUSTOMER_AMOUNT_STATS_SQL, False),
    (crm.crm_greeting_counts, crm.GREETING_COUNTS_SQL, False),
    (crm.crm_greeting_counts_as_written, crm.GREETING_COUNTS_AS_WRITTEN_SQL, False),
    (crm.crm_order_list, crm.ORDER_LIST_SQL, True),
    (crm.crm_birthday_discount, crm.BIRTHDAY_DISCOUNT_SQL, False),
    (crm.crm_top_firms, crm.TOP_FIRMS_SQL, False),
    (crm.crm_top_firms_as_written, crm.TOP_FIRMS_AS_WRITTEN_SQL, False),
    (crm.crm_top_buyers, crm.TOP_BUYERS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_matches_sql(spark, request, job, sql, ordered, which):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), sql, data_dir, ordered=ordered)
