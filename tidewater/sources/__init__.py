"""Readers for the stored tables and raw delimited shipment files, and writers."""
