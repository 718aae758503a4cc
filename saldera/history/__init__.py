"""Ledger change history. Incremental exports add new documents and resend existing ones in full.

In this package, ``exports`` has the raw ledger schema plus a positive ``export_no``; the base ledger is export 0.
A delivery consists of all lines of one document in one export.
"""
