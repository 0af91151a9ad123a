"""Column expressions shared by every job."""

from termrank.functions.text import (
    LINE_BREAKS,
    QUERY_BLANKS,
    WORD_WITH_BLANKS,
    explode_terms,
    normal_query,
    query_piece_count,
    query_pieces,
    terms_array,
)
from termrank.functions.values import NUMBER, is_number, parse_number, value_text

__all__ = [
    "LINE_BREAKS",
    "NUMBER",
    "QUERY_BLANKS",
    "WORD_WITH_BLANKS",
    "explode_terms",
    "is_number",
    "normal_query",
    "parse_number",
    "query_piece_count",
    "query_pieces",
    "terms_array",
    "value_text",
]
