"""One refresh's view of the sources: the seven relations the board and cards need.

The relations come from two sources, telephony and workforce/HR, each read
under the declared table schemas.  A refresh extracts them once and both of its
outputs read that same extract; ``materialize`` writes it to the shared folder
so it is neither re-read from changing sources nor lost with an executor.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.config import DEFAULT_AS_OF
from switchboard.operators import relations as R
from switchboard.session import stage_with_path

# The relations in the order a refresh reads them: five from telephony, two from workforce/HR.
RELATION_NAMES = ("agents_connected", "agents_on_call", "user_directory", "last_activity",
                  "user_operations", "agents_paused", "person_directory")


@dataclass(frozen=True)
class Extract:
    agents_connected: DataFrame
    agents_on_call: DataFrame
    user_directory: DataFrame
    last_activity: DataFrame
    user_operations: DataFrame
    paused_records: DataFrame  # agents_paused plus each clock record's created_at
    person_directory: DataFrame
    staged: tuple = ()  # folders holding the relations once materialized

    @property
    def agents_paused(self) -> DataFrame:
        return self.paused_records.drop("created_at")

    def relation(self, name: str) -> DataFrame:
        return getattr(self, name)

    def materialize(self) -> "Extract":
        """Write every relation to the shared folder and read it back from there.

        The seven writes are independent Spark jobs and are submitted together,
        so the scheduler runs them side by side.
        """
        names = [f.name for f in fields(self) if f.name != "staged"]
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            staged = list(pool.map(lambda name: stage_with_path(getattr(self, name), name), names))
        return Extract(**{name: df for name, (df, _) in zip(names, staged)},
                       staged=tuple(path for _, path in staged))

    def row_counts(self) -> DataFrame:
        """One row per relation: its name and number of rows (repeats included)."""
        parts = [self.relation(name).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(name).alias("relation"), "row_count") for name in RELATION_NAMES]
        return reduce(DataFrame.unionByName, parts)


def extract(telephony, workforce, as_of=DEFAULT_AS_OF) -> Extract:
    """The seven relations at ``as_of`` from a telephony and a workforce/HR source (``Tables``)."""
    return Extract(
        agents_connected=R.agents_connected(telephony.usersv2),
        agents_on_call=R.agents_on_call(telephony.calls, telephony.transfers, telephony.campaigns,
                                        telephony.operations, as_of),
        user_directory=R.user_directory(telephony.usersv2),
        last_activity=R.last_activity(telephony.calls, telephony.transfers, as_of),
        user_operations=R.user_operations(telephony.operation_user, telephony.operations),
        paused_records=R.paused_records(workforce.ciu, workforce.schedule_types, workforce.schedule,
                                        workforce.candidates, as_of),
        person_directory=R.person_directory(workforce.candidates),
    )


# Row counts of the seven relations, as DuckDB SQL over the raw tables.
EXTRACT_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS relation, count(*) AS row_count FROM ({sql}) r"
    for name, sql in [("agents_connected", R.AGENTS_CONNECTED_SQL), ("agents_on_call", R.AGENTS_ON_CALL_SQL),
                      ("user_directory", R.USER_DIRECTORY_SQL), ("last_activity", R.LAST_ACTIVITY_SQL),
                      ("user_operations", R.USER_OPERATIONS_SQL), ("agents_paused", R.AGENTS_PAUSED_SQL),
                      ("person_directory", R.PERSON_DIRECTORY_SQL)])
