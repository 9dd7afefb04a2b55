"""Skew-aware joins of group attributes to member rows, where one group may dominate the corpus."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valence.operators.skew import SALT_COLUMN, HotKeys
from valence.scratch import ScratchTable

_GROUP = "_group"


class GroupTable(ScratchTable):
    """A materialized table with one row per ``keys`` value and its member count in column ``size``.

    The counts identify hot keys, whose groups are too large for one task. Hot keys are tracked by
    hash, so the broadcast cost does not depend on key type or length.
    """

    def __init__(
        self,
        groups_df: DataFrame,
        label: str,
        keys: Sequence[str],
        size: str,
        **metrics: Column
    ):
        super().__init__(groups_df, label, largest=F.max(size), **metrics)
        self._keys = list(keys)
        max_size = self.metrics["largest"] or 0
        self._large = HotKeys.by_load(
            self._hashed(self.rows), size, [_GROUP], at_most=max_size
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_GROUP, F.xxhash64(*self._keys))

    def join(
        self,
        members_df: DataFrame,
        attributes_df: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Inner- or left-join members to group attributes on the group keys, salting hot keys.

        The materialized rows are not read, so this also works after they have been discarded.
        """
        join_keys = [*self._keys, *also_on]
        if not self._large:
            return members_df.join(attributes_df, join_keys, how)
        salted_df = self._large.deal(
            self._hashed(members_df), [_GROUP], copies=True
        ).drop(_GROUP)
        replicated_df = self._large.copy(self._hashed(attributes_df), [_GROUP]).drop(
            _GROUP
        )
        return salted_df.join(replicated_df, [*join_keys, SALT_COLUMN], how).drop(
            SALT_COLUMN
        )
