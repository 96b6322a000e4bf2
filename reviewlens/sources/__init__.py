"""Table sources, raw review-line parsing and result sinks."""
