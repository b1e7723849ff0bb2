"""Readers for attack history, the raw JSON feed and the line feeds."""
