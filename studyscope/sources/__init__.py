"""Readers of the raw inputs and writers of clean tables, reports and database exports."""
