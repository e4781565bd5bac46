"""Model state: a table of user vectors and a table of item vectors."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from metricrank.operators.skew import lookup_join, estimate_row_bytes


@dataclass(frozen=True)
class Factors:
    """User and item vectors in one embedding space, where closer means a stronger preference.

    Attributes:
        users: ``(user_id, features, grad_sq_sum)``, one row per user.
        items: ``(item_id, features, grad_sq_sum)``, one row per item.
        rank: The embedding dimension.
        n_users: The number of users, if known. Lets joins skip measuring the table size.
        n_items: The number of items, if known. Used in the same way.

    ``grad_sq_sum`` is the optimizer's running sum of squared gradient norms. It is only required
    for training and saving.
    """

    users: DataFrame
    items: DataFrame
    rank: int
    n_users: int | None = None
    n_items: int | None = None

    @classmethod
    def from_stacked(
        cls,
        stacked: DataFrame,
        rank: int,
        n_users: int | None = None,
        n_items: int | None = None,
    ) -> Factors:
        """Split a ``(side, id, features, grad_sq_sum)`` table into user and item tables."""
        users, items = (
            stacked.filter(f"side = '{side}'").selectExpr(
                f"id AS {side}_id", "features", "grad_sq_sum"
            )
            for side in ("user", "item")
        )
        return cls(users, items, rank, n_users, n_items)

    def stacked(self) -> DataFrame:
        """Union users and items into one ``(side, id, features, grad_sq_sum)`` table."""
        users, items = (
            table.selectExpr(
                f"'{side}' AS side", f"{side}_id AS id", "features", "grad_sq_sum"
            )
            for side, table in (("user", self.users), ("item", self.items))
        )
        return users.unionByName(items)

    def with_users(self, users: DataFrame) -> Factors:
        """Return a copy with the user vectors replaced."""
        return replace(self, users=users, n_users=None)

    def join_vectors(
        self,
        df: DataFrame,
        side: str,
        output_col: str,
        key: str | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Add user or item vectors as ``output_col``, joining on ``key`` (default ``<side>_id``)."""
        table, n_rows = (
            (self.users, self.n_users) if side == "user" else (self.items, self.n_items)
        )
        key = key or f"{side}_id"
        vectors = table.selectExpr(f"{side}_id AS {key}", f"features AS {output_col}")
        return lookup_join(
            df,
            vectors,
            [key],
            how,
            n_rows and n_rows * estimate_row_bytes(self.rank + 1),
        )
