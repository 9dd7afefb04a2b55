"""Expressions for parsing the text format of vertex and edge lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Edge list format: token separators, the comment prefix and the two sign tokens.
SEPARATORS = " \t,"
COMMENT_PREFIX = "%"
FRIEND_TOKEN = "+1"
FOE_TOKEN = "-1"

_GAP = f"[{SEPARATORS}]"
_TEXT = f"[^{SEPARATORS}]"
# A cast alone would accept padding, and "$" would accept a trailing Unicode line separator.
_ID_PATTERN = r"\A[+-]?[0-9]+\z"
# Up to 18 digits always fit in a 64-bit integer.
_PLAIN_EDGE_PATTERN = rf"\A[0-9]{{1,18}}{_GAP}[0-9]{{1,18}}{_GAP}{_TEXT}"
_SIGN_FIELD_PATTERN = rf"\A{_TEXT}*{_GAP}{_TEXT}*{_GAP}+{_TEXT}"


def parse_id(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer, or return null if invalid."""
    return F.when(text.rlike(_ID_PATTERN), text.try_cast("long"))


def is_comment(line: Column) -> Column:
    """Return whether an edge line starts with the comment prefix, with no leading whitespace."""
    return line.startswith(COMMENT_PREFIX)


def is_plain_edge(line: Column) -> Column:
    """Run a fast-path check that accepts nearly all valid edge lines and no malformed ones."""
    return line.rlike(_PLAIN_EDGE_PATTERN)


def has_sign_field(line: Column) -> Column:
    """Return whether an edge line has a non-empty token anywhere after the second token."""
    return line.rlike(_SIGN_FIELD_PATTERN)


def leading_tokens(line: Column, count: int) -> list[Column]:
    """Return the first ``count`` tokens of a line, which must have at least that many.

    Consecutive separators are not collapsed. This operates on the line's bytes instead of using
    ``split``, which would compile its regex for every row.
    """
    separator, *other_separators = SEPARATORS
    for other in other_separators:
        line = F.replace(line, F.lit(other), F.lit(separator))
    prefixes = (
        F.substring_index(line, separator, length) for length in range(1, count + 1)
    )
    return [F.substring_index(prefix, separator, -1) for prefix in prefixes]


def decode_sign(token: Column) -> Column:
    """Return true for the friend token. Any other token, including ``1``, means foe."""
    return token == FRIEND_TOKEN


def encode_sign(is_friend: Column) -> Column:
    """Return the canonical token for a sign."""
    return F.when(is_friend, FRIEND_TOKEN).otherwise(FOE_TOKEN)
