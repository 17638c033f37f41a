"""Identity groups against a plain union-find over the same links."""

from collections import defaultdict

from switchboard.operators.identity import connected_components, person_identity_groups
from switchboard.sources.parquet import load_tables


def union_find_groups(accounts, people):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    person_ids = {p.id for p in people}
    by_doc = defaultdict(list)
    for a in accounts:
        find(("account", a.id))
        if a.rrhh_id is not None and a.rrhh_id in person_ids:
            union(("account", a.id), ("person", a.rrhh_id))
        if a.document is not None:
            by_doc[a.document].append(("account", a.id))
    for p in people:
        find(("person", p.id))
        if p.id_number is not None:
            by_doc[p.id_number].append(("person", p.id))
    for members in by_doc.values():
        for m in members[1:]:
            union(members[0], m)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    out = {}
    for members in groups.values():
        acc = [i for k, i in members if k == "account"]
        per = [i for k, i in members if k == "person"]
        for kind, i in members:
            out[(kind, i)] = (min(acc) if acc else None, min(per) if per else None, len(members))
    return out


def test_groups_match_union_find(spark, data_root):
    for extract in ("odd", "sf0.01"):
        t = load_tables(spark, f"{data_root}/{extract}")
        want = union_find_groups(t.usersv2.collect(), t.candidates.collect())
        got = {(r.member_kind, r.member_id): (r.group_account_id, r.group_person_id, r.group_size)
               for r in person_identity_groups(t.usersv2, t.candidates).collect()}
        assert got == want


def test_components_of_a_long_chain(spark):
    # A path 0-1-2-...-199 is one component whatever the edge order.
    edges = spark.createDataFrame([(i + 1, i) for i in range(199)][::-1], "u long, v long")
    rows = connected_components(edges).collect()
    assert len(rows) == 200 and {r.component for r in rows} == {0}


def test_separate_components(spark):
    edges = spark.createDataFrame([(1, 2), (3, 4), (4, 5), (10, 10)], "u long, v long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3}
