"""Readers for the publishers' source data. They return only allow-listed columns."""
