"""Structured Streaming jobs over the repayment, card and intake feeds.

``installments`` (deduplication, daily totals, late arrivals, client state, merged instalments),
``cards`` (delinquency alerts) and ``intake_stream`` (validation), all built on the file
sources and result tables of ``common``.
"""
