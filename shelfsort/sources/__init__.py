"""Readers and writers: tables, files, workbooks, stores and run artifacts."""
