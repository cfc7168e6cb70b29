"""Composite jobs: the reconciliation, its reports, audits and reviews."""
