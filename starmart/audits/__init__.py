"""Audits of source data quality and of data lost during loads."""
