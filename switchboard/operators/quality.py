"""Data-quality checks over the raw sources: broken references, shared and
duplicated identifiers, repeated clock records, and the key and hour-text rules
that decide which rows are quarantined before a refresh.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.functions.clock import is_valid_hour
from switchboard.sources.parquet import Tables

# Every reference between source tables: (referring table, column, target table, target key).
REFERENCES = (
    ("calls", "user_id", "usersv2", "id"),
    ("transfers", "user_id", "usersv2", "id"),
    ("operation_user", "user_id", "usersv2", "id"),
    ("calls", "campaign_id", "campaigns", "id"),
    ("transfers", "call_id", "calls", "id"),
    ("campaigns", "operation_id", "operations", "id"),
    ("operation_user", "operation_id", "operations", "id"),
    ("usersv2", "rrhh_id", "candidates", "id"),
    ("schedule", "user_id", "candidates", "id"),
    ("ciu", "schedule_id", "schedule", "id"),
    ("ciu", "schedule_type_id", "schedule_types", "id"),
    ("schedule", "schedule_type_id", "schedule_types", "id"),
)

# Tables whose ``id`` must be present and unique.
KEYED_TABLES = ("usersv2", "calls", "campaigns", "operations", "schedule", "schedule_types", "candidates")

# Hour-of-day text columns that must be exactly HH:MM:SS when present.
HOUR_COLUMNS = (("schedule", "hour_start"), ("schedule", "hour_end"),
                ("ciu", "hour_start"), ("ciu", "hour_end"))


def orphan_transfers(transfers: DataFrame, calls: DataFrame, usersv2: DataFrame) -> DataFrame:
    """Transfers pointing at a missing call or a missing receiving account, with their copies."""
    known_calls = calls.select(F.col("id").alias("call_id"), F.lit(True).alias("_call"))
    known_users = usersv2.select(F.col("id").alias("user_id"), F.lit(True).alias("_user"))
    per_pair = transfers.groupBy("call_id", "user_id").agg(F.count(F.lit(1)).alias("copies"))
    flagged = (per_pair.join(known_calls, "call_id", "left").join(known_users, "user_id", "left")
               .withColumn("problems", F.array_compact(F.array(
                   F.when(F.col("_call").isNull(), F.lit("missing_call")),
                   F.when(F.col("user_id").isNotNull() & F.col("_user").isNull(), F.lit("missing_account"))))))
    return flagged.select("call_id", "user_id", F.explode("problems").alias("problem"), "copies")


ORPHAN_TRANSFERS_SQL = """
WITH p AS (SELECT call_id, user_id, count(*) AS copies FROM transfers GROUP BY ALL),
f AS (
  SELECT p.*, c.id IS NULL AS no_call, p.user_id IS NOT NULL AND u.id IS NULL AS no_user
  FROM p LEFT JOIN calls c ON p.call_id = c.id LEFT JOIN usersv2 u ON p.user_id = u.id
)
SELECT call_id, user_id, 'missing_call' AS problem, copies FROM f WHERE no_call
UNION ALL
SELECT call_id, user_id, 'missing_account', copies FROM f WHERE no_user
"""


def dangling_references(t) -> DataFrame:
    """One row per reference between source tables: rows, NULL rows, rows and values pointing nowhere.

    Each referring table is scanned once: its reference columns are stacked
    into ``(reference, target, value)`` rows and reduced to distinct values with
    row counts (a map-side partial aggregation).  One join against the tagged
    keys of all targets then finds the values that point nowhere.
    """
    by_table: dict[str, list] = {}
    for table, column, target, key in REFERENCES:
        by_table.setdefault(table, []).append((column, target))
    stacked = [t[table].select(F.explode(F.array(*[
        F.struct(F.lit(f"{table}.{column}").alias("reference"), F.lit(target).alias("target"),
                 F.col(column).cast("long").alias("v")) for column, target in refs])).alias("r")).select("r.*")
        for table, refs in by_table.items()]
    per_value = (reduce(DataFrame.unionByName, stacked)
                 .groupBy("reference", "target", "v").agg(F.count(F.lit(1)).alias("n")))
    targets = {(target, key) for _, _, target, key in REFERENCES}
    keys = reduce(DataFrame.unionByName, [
        t[target].select(F.lit(target).alias("target"), F.col(key).cast("long").alias("v"))
        for target, key in sorted(targets)]).where(F.col("v").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    dangling = F.col("v").isNotNull() & F.col("_hit").isNull()
    found = (per_value.join(keys, ["target", "v"], "left")
            .groupBy("reference")
            .agg(F.sum("n").cast("long").alias("rows"),
                 F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_rows"),
                 F.coalesce(F.sum(F.when(dangling, F.col("n"))), F.lit(0)).cast("long").alias("dangling_rows"),
                 F.count_if(dangling).alias("dangling_values")))
    # References of an empty table have no rows to group, but are reported as well.
    names = t.calls.sparkSession.createDataFrame([(f"{table}.{column}",) for table, column, _, _ in REFERENCES], "reference string")
    return names.join(found, "reference", "left").na.fill(0)


DANGLING_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}.{column}' AS reference, count(*) AS rows,
       count(*) FILTER (WHERE r.{column} IS NULL) AS null_rows,
       count(*) FILTER (WHERE r.{column} IS NOT NULL AND k.{key} IS NULL) AS dangling_rows,
       count(DISTINCT r.{column}) FILTER (WHERE r.{column} IS NOT NULL AND k.{key} IS NULL) AS dangling_values
FROM {table} r LEFT JOIN (SELECT DISTINCT {key} FROM {target}) k ON r.{column} = k.{key}"""
    for table, column, target, key in REFERENCES)


def _shared(df: DataFrame, key: str, member: str, count_name: str, ids_name: str) -> DataFrame:
    """Keys held by two or more rows, with the rows' ``member`` values. Most keys are held once, so they are counted first."""
    shared = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(key).isNotNull() & (F.col(count_name) >= 2))
    return (df.join(shared, key).groupBy(key, count_name).agg(F.sort_array(F.collect_list(member)).alias(ids_name)))


def shared_documents(usersv2: DataFrame) -> DataFrame:
    """Documents (exactly as stored) held by two or more phone accounts."""
    return _shared(usersv2, "document", "id", "accounts", "account_ids")


SHARED_DOCUMENTS_SQL = """
SELECT document, count(*) AS accounts, list_sort(list(id)) AS account_ids
FROM usersv2 WHERE document IS NOT NULL GROUP BY document HAVING count(*) >= 2
"""


def shared_hr_keys(usersv2: DataFrame, candidates: DataFrame) -> DataFrame:
    """HR person keys used by two or more phone accounts, and whether that person exists."""
    people = candidates.select(F.col("id").alias("rrhh_id"), F.lit(True).alias("_person"))
    return (_shared(usersv2, "rrhh_id", "id", "accounts", "account_ids")
            .join(people, "rrhh_id", "left")
            .select("rrhh_id", "accounts", "account_ids",
                    F.coalesce(F.col("_person"), F.lit(False)).alias("person_exists")))


SHARED_HR_KEYS_SQL = """
SELECT u.rrhh_id, count(*) AS accounts, list_sort(list(u.id)) AS account_ids,
       EXISTS (SELECT 1 FROM candidates p WHERE p.id = u.rrhh_id) AS person_exists
FROM usersv2 u WHERE u.rrhh_id IS NOT NULL GROUP BY u.rrhh_id HAVING count(*) >= 2
"""


def duplicate_hr_documents(candidates: DataFrame) -> DataFrame:
    """Document numbers (exactly as stored) carried by two or more HR person records."""
    return _shared(candidates, "id_number", "id", "persons", "person_ids")


DUPLICATE_HR_DOCUMENTS_SQL = """
SELECT id_number, count(*) AS persons, list_sort(list(id)) AS person_ids
FROM candidates WHERE id_number IS NOT NULL GROUP BY id_number HAVING count(*) >= 2
"""


def duplicate_clock_records(ciu: DataFrame) -> DataFrame:
    """Clock records submitted two or more times with identical contents (NULL equal to NULL)."""
    return (ciu.groupBy(*ciu.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


DUPLICATE_CLOCK_RECORDS_SQL = """
SELECT schedule_id, schedule_type_id, date_start, hour_start, date_end, hour_end, created_at, count(*) AS copies
FROM ciu GROUP BY ALL HAVING count(*) >= 2
"""


# --- source validation and quarantine --------------------------------------------

def _key_violations(df: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``id`` is NULL or appears on more than one row."""
    repeated = (df.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("id", F.lit(True).alias("_repeated")))
    return (df.join(repeated, "id", "left")
            .where(F.col("id").isNull() | F.col("_repeated").isNotNull())
            .drop("_repeated"))


def _hour_violation(column: str):
    return F.col(column).isNotNull() & ~is_valid_hour(F.col(column))


def _raw_row(df: DataFrame) -> F.Column:
    """The row as JSON, with its NULL fields and microseconds."""
    return F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})


def quarantine(t) -> DataFrame:
    """Rows breaking the key or hour rule: the raw row as JSON plus table, column and problem.

    A row breaking several rules appears once per broken rule.
    """
    parts = []
    for table in KEYED_TABLES:
        bad = _key_violations(t[table])
        parts.append(bad.select(F.lit(table).alias("table_name"), F.lit("id").alias("column_name"),
                                F.lit("key").alias("problem"), _raw_row(t[table]).alias("raw_row")))
    for table, column in HOUR_COLUMNS:
        df = t[table]
        parts.append(df.where(_hour_violation(column)).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit("hour_format").alias("problem"), _raw_row(df).alias("raw_row")))
    return reduce(DataFrame.unionByName, parts)


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """Per table, column and rule: how many raw rows break it (only where some do)."""
    return (quarantined.groupBy("table_name", "column_name", "problem")
            .agg(F.count(F.lit(1)).alias("bad_rows")))


def validate_sources(t) -> DataFrame:
    """``quarantine_summary`` of the rows of ``t`` that break a rule."""
    return quarantine_summary(quarantine(t))


VALIDATE_SOURCES_SQL = "\nUNION ALL\n".join(
    [f"""SELECT '{table}' AS table_name, 'id' AS column_name, 'key' AS problem, count(*) AS bad_rows
FROM {table} WHERE id IS NULL OR id IN (SELECT id FROM {table} GROUP BY id HAVING count(*) > 1)
HAVING count(*) > 0""" for table in KEYED_TABLES]
    + [f"""SELECT '{table}', '{column}', 'hour_format', count(*) FROM {table}
WHERE {column} IS NOT NULL AND NOT regexp_full_match({column}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
HAVING count(*) > 0""" for table, column in HOUR_COLUMNS])


def clean_tables(t):
    """The source tables with every rule-breaking row removed (the rest unchanged)."""
    return Tables(t.spark, None, {name: passing_rows(t, name) for name in (*KEYED_TABLES, "transfers",
                                                                            "operation_user", "ciu")})


def passing_rows(t, table: str) -> DataFrame:
    """The rows of ``table`` that keep both rules, unchanged."""
    df = t[table]
    if table in KEYED_TABLES:
        df = df.join(_key_violations(df).select("id").distinct(), "id", "left_anti").where(F.col("id").isNotNull())
        df = df.select(*t[table].columns)
    for tab, column in HOUR_COLUMNS:
        if tab == table:
            df = df.where(~F.coalesce(_hour_violation(column), F.lit(False)))
    return df
