"""Apply deletion requests across all stores that contain user data."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, lit

from habitline.functions.text import split_fields
from habitline.jobs.click_store import ClickStore
from habitline.jobs.incremental import ActivityStore, UserRegistry
from habitline.sources.scratch import materialize
from habitline.sources.stored_table import StoredTable
from habitline.sources.upkeep import erase


class UserStores:
    """Tables containing user data: clicks, quarantine, history, and optional activity and users."""

    def __init__(
        self,
        clicks: ClickStore,
        activity: ActivityStore | None = None,
        users: UserRegistry | None = None,
    ):
        uid, one = col("uid"), lit(1)
        # Each entry is (store name, table, uid expression, number of records per row).
        self._parts: list[tuple[str, StoredTable, Column, Column]] = [
            ("clicks", clicks.clicks, uid, one),
            ("quarantine", clicks.quarantine, split_fields(col("line"))[0], one),
            *[("history", table, uid, one) for table in clicks.history_tables()],
        ]
        if activity:
            self._parts.append(("activity", activity.table, uid, bit_count("day_mask")))
        if users:
            self._parts.append(("users", users.table, uid, one))
        for _, table, _, _ in self._parts:
            if not table.exists():
                raise FileNotFoundError(f"there is no table at {table.path}")

    def erase(self, requests: DataFrame) -> dict[str, int]:
        """Erase every requested ``uid`` and return the number of records erased per store.

        Handles any number of requests. A rerun, including after an interruption, erases whatever
        remains. Stale files hold the data until removed by :meth:`remove_replaced` or manually.
        """
        uids = materialize(requests.select("uid").distinct())
        erased_counts = dict.fromkeys((name for name, *_ in self._parts), 0)
        for name, table, uid, record_count in self._parts:
            erased_counts[name] += erase(table, uids, uid, record_count)
        return erased_counts

    def remove_replaced(self) -> list[str]:
        """Delete stale files written by this process and return the remaining stale directories."""
        return [
            stale_dir
            for _, table, _, _ in self._parts
            for stale_dir in table.remove_replaced()
        ]

    def inventory(self) -> DataFrame:
        """Return record counts per store and user as ``(store, uid, n_rows)``."""
        count_dfs = [
            table.read().select(
                lit(name).alias("store"), uid.alias("uid"), record_count.alias("n")
            )
            for name, table, uid, record_count in self._parts
        ]
        combined = reduce(DataFrame.union, count_dfs)
        return combined.groupBy("store", "uid").agg(F.sum("n").alias("n_rows"))
