from tests.conftest import data_dir
from touchline.operators.components import connected_components
from touchline.plans import marketing as jobs


def test_components_match_union_find(spark):
    rows = spark.read.parquet(data_dir("sf0.001") + "/touches.parquet").where("is_deleted = 'False'").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        for node in (("lead", r.lead_id), ("account", r.account_id)):
            if node[1] is not None:
                parent.setdefault(node, node)
        if r.lead_id is not None and r.account_id is not None:
            a, b = find(("lead", r.lead_id)), find(("account", r.account_id))
            if a != b:
                parent[a] = b
    want = {}
    for node in parent:
        want.setdefault(find(node), set()).add(node)
    want_groups = sorted(sorted(g) for g in want.values())
    got, sizes = {}, {}
    for r in jobs.touch_entity_components(spark, data_dir("sf0.001")).collect():
        got.setdefault(r.component_id, set()).add((r.node_type, r.node_id))
        sizes[r.component_id] = r.component_size
    got_groups = sorted(sorted(g) for g in got.values())
    assert got_groups == want_groups
    for gid, members in got.items():
        assert gid == min(i for _, i in members)
        assert sizes[gid] == len(members)


def test_long_chain_and_hub(spark):
    # made-up links: a chain of 200 nodes, a hub with 300 neighbours, a loop
    links = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 301)] + [(5000, 5000)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(201)}, **{1000 + i: 1000 for i in range(301)}, 5000: 5000}
