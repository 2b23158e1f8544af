"""Column expressions shared by the jobs: lenient parsing and title folding."""

from cinelake.functions.parsing import (
    is_header,
    movie_id_of_header,
    rating_value,
    strict_date,
    whole_number,
)
from cinelake.functions.text import fold_title, identity_name, nfc

__all__ = [
    "is_header",
    "movie_id_of_header",
    "rating_value",
    "strict_date",
    "whole_number",
    "fold_title",
    "identity_name",
    "nfc",
]
