"""DataFrame operators: scans, frames, windows, joins, patterns and alerts."""
