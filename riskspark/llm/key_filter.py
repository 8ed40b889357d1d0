"""The key filters of the generic operators, under the name the text jobs use."""

from ..operators.key_filter import with_likely_keys, with_row_numbers

__all__ = ["with_likely_keys", "with_row_numbers"]
