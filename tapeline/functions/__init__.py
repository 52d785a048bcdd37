"""Column helpers: time parsing, payload decoding, percentages and sortable open keys."""
