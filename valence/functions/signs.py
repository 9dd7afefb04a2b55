"""Expressions for friend/foe edge signs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sign_name(is_friend: str = "is_friend") -> Column:
    """Map a Boolean column to ``friend`` or ``foe``, preserving nulls."""
    return F.when(F.col(is_friend), "friend").when(~F.col(is_friend), "foe")


def friend_foe_ratio(friends: str, foes: str) -> Column:
    """Return the friend-to-foe ratio if both counts are positive, otherwise null."""
    return F.when((F.col(friends) > 0) & (F.col(foes) > 0), F.try_divide(friends, foes))
