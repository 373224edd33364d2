"""Component labels by propagation equal a plain union-find over the same links."""

from __future__ import annotations

from pagesift.operators.clusters import connected_labels


def union_find(nodes, members):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = {}
    for url, key in members:
        by_key.setdefault(key, []).append(url)
    for urls in by_key.values():
        for u in urls[1:]:
            a, b = find(urls[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_long_chains_hubs_and_lone_pages(spark):
    # A chain whose smallest URL sits at the far end, so the label has to
    # travel the whole chain; a hub key shared by many pages; lone pages.
    chain = [f"p{n:03d}" for n in range(40, 0, -1)]
    members = [(chain[i], f"link{i}") for i in range(len(chain) - 1)]
    members += [(chain[i + 1], f"link{i}") for i in range(len(chain) - 1)]
    hub = [f"h{n:02d}" for n in range(15)]
    members += [(u, "hub") for u in hub] + [("h07", "bridge"), ("z99", "bridge")]
    nodes = sorted(set(chain) | set(hub) | {"z99", "lone1", "lone2"})
    got = connected_labels(
        spark.createDataFrame([(n,) for n in nodes], "detail_url string"),
        spark.createDataFrame(members, "detail_url string, key string"),
    )
    assert {r.detail_url: r.label for r in got.collect()} == union_find(nodes, members)
