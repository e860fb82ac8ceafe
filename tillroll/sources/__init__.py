"""Readers: snapshot tables, typed files, landed file bodies and workbooks."""
