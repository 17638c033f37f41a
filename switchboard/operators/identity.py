"""Grouping phone accounts and HR records that belong to the same person.

Accounts and people are linked by the HR key and by equal document text; the
groups are the connected components of those links, followed transitively.
Components are found with the alternating large-star / small-star algorithm
(Kiveris et al., "Connected Components in Map Reduce and Beyond", SoCC 2014),
which needs a logarithmic number of rounds of joins and aggregations, and cuts
the lineage after every round by writing the edges to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.session import discard, stage_with_path

ACCOUNT, PERSON = "account", "person"


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _normalized(edges: DataFrame) -> DataFrame:
    return (edges.where(F.col("u") != F.col("v"))
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of each node to the smallest node of its closed neighbourhood."""
    both = _undirected(edges)
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _normalized(both.where(F.col("v") > F.col("u")).join(smallest, "u")
                       .select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    spokes = edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _normalized(spokes.unionByName(smallest.select("u", F.col("m").alias("v"))))


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node is either the end of links or has one link, to a smaller node without any of its own."""
    roles = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up")),
                                           F.struct(F.col("v").alias("node"), F.lit(0).alias("up")))).alias("end"))
    return roles.groupBy("end.node").agg(F.sum("end.up").alias("up"), F.count(F.lit(1)).alias("n")).where("up > 0 AND n > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``u``, ``v``, long).

    ``component`` is the smallest node id of the node's component.  Each round's
    edge set is written to the shared folder, so a lost executor costs at most
    one round and the plan never grows with the number of rounds; a round's
    folder is deleted once the next round is written.
    """
    spark = edges.sparkSession
    current, current_path = stage_with_path(_normalized(edges), "components")
    while not _is_settled(current):
        nxt, nxt_path = stage_with_path(_small_star(_large_star(current)), "components")
        discard(spark, [current_path])
        current, current_path = nxt, nxt_path
    return (_undirected(current).groupBy("u")
            .agg(F.least(F.min("v"), F.col("u")).alias("component"))
            .withColumnRenamed("u", "node"))


def _node(kind: str, key: str):
    # Accounts and people share one id space: even ids for accounts, odd for people.
    return F.col(key) * 2 + (0 if kind == ACCOUNT else 1)


def person_identity_groups(usersv2: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every account and person record with the group it belongs to.

    Links: an account to the person its HR key names (when that person exists),
    and any two records carrying the same document text.  Records sharing a
    document are linked to the smallest of them rather than pairwise, so a
    document shared by many records adds one link per record.
    """
    accounts = usersv2.select(F.lit(ACCOUNT).alias("member_kind"), F.col("id").alias("member_id"),
                              _node(ACCOUNT, "id").alias("node"), "rrhh_id", F.col("document").alias("doc"))
    people = candidates.select(F.lit(PERSON).alias("member_kind"), F.col("id").alias("member_id"),
                               _node(PERSON, "id").alias("node"), F.col("id_number").alias("doc"))
    members = accounts.select("member_kind", "member_id", "node").unionByName(
        people.select("member_kind", "member_id", "node"))

    hr_links = (accounts.where(F.col("rrhh_id").isNotNull())
                .join(people.select(F.col("member_id").alias("rrhh_id"), F.col("node").alias("v")), "rrhh_id")
                .select(F.col("node").alias("u"), "v"))
    holders = (accounts.select("doc", "node").unionByName(people.select("doc", "node"))
               .where(F.col("doc").isNotNull()))
    hubs = holders.groupBy("doc").agg(F.min("node").alias("v"))
    doc_links = holders.join(hubs, "doc").where(F.col("node") != F.col("v")).select(F.col("node").alias("u"), "v")

    components = connected_components(hr_links.unionByName(doc_links))
    labelled = (members.join(components, "node", "left")
                .withColumn("component", F.coalesce(F.col("component"), F.col("node"))))
    groups = labelled.groupBy("component").agg(
        F.min(F.when(F.col("member_kind") == ACCOUNT, F.col("member_id"))).alias("group_account_id"),
        F.min(F.when(F.col("member_kind") == PERSON, F.col("member_id"))).alias("group_person_id"),
        F.count(F.lit(1)).alias("group_size"))
    return labelled.join(groups, "component").select(
        "member_kind", "member_id", "group_account_id", "group_person_id", "group_size")


def account_link_repair(usersv2: DataFrame, candidates: DataFrame) -> DataFrame:
    """For accounts whose HR key is missing or points at nobody, the person with the same document, if there is just one.

    Documents are compared by their digits alone. ``matches`` counts the records that match; several leave the account
    undecided.
    """
    def digits(document: str):
        return F.regexp_replace(document, "[^0-9]", "")

    people = (candidates.select(digits("id_number").alias("_digits"), "id").where("_digits != ''")
              .groupBy("_digits").agg(F.count(F.lit(1)).alias("found"), F.min("id").alias("person")))
    # Accounts without digits match nothing; their own id keeps them from meeting in one task.
    own = F.coalesce(F.nullif(digits("document"), F.lit("")), F.concat(F.lit("account "), F.col("id").cast("string")))
    return (usersv2.join(candidates.select(F.col("id").alias("rrhh_id")), "rrhh_id", "left_anti").withColumn("_digits", own)
            .join(people, "_digits", "left")
            .select("id", "rrhh_id", "document", F.coalesce("found", F.lit(0)).alias("matches"), F.when(F.col("found") == 1, F.col("person")).alias("person_id")))


ACCOUNT_LINK_REPAIR_SQL = """
WITH people AS (
  SELECT regexp_replace(id_number, '[^0-9]', '', 'g') AS digits, count(*) AS found, min(id) AS person
  FROM candidates GROUP BY 1 HAVING digits <> ''
)
SELECT u.id, u.rrhh_id, u.document, coalesce(found, 0) AS matches, CASE WHEN found = 1 THEN person END AS person_id
FROM usersv2 u LEFT JOIN people ON regexp_replace(u.document, '[^0-9]', '', 'g') = digits
WHERE u.rrhh_id IS NULL OR u.rrhh_id NOT IN (SELECT id FROM candidates)
"""
