"""Column expressions shared by the jobs."""

from reviewlens.functions.expressions import (
    DECIMAL_PATTERN,
    WHOLE_PATTERN,
    helpful_votes,
    helpfulness_parses,
    round5,
    tokens,
    total_votes,
)
