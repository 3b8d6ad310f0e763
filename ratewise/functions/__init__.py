"""Column expressions shared by the operators; all evaluate inside the JVM."""

from ratewise.functions.ratings import is_blank, parse_rating, valid_star
from ratewise.functions.hashing import split_bucket
from ratewise.functions.vectors import dot

__all__ = ["is_blank", "parse_rating", "valid_star", "split_bucket", "dot"]
