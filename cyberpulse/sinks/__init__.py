"""Publishing results: keyed JSON, changelogs, delimited text, staged tables."""
