"""Composed queries: reports, profiles, audits and jobs built from the operators."""
