"""Scheduled jobs: builds, monthly runs, backfills and incremental refreshes."""
