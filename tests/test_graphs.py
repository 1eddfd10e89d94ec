"""Check graph algorithms against brute-force implementations on pathological graphs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import pairwise

from pyspark.sql.functions import expr, spark_partition_id

from ledgerloom.operators.graphs import page_rank as ranking
from ledgerloom.operators.graphs.merging import connected_components
from ledgerloom.operators.graphs.numbering import assign_node_ids, to_compact_bytes
from ledgerloom.operators.graphs.paths import find_roots, shortest_paths, longest_paths
from ledgerloom.operators.graphs.sizing import ROWS_PER_TASK, scale_partitions
from ledgerloom.plans.graph.payments import detect_payment_communities
from ledgerloom.plans.graph.tracing import find_peel_chains, taint
from ledgerloom.schemas import BTC_VIN, BTC_VOUT, KNOWN_ADDRESSES
from tests.support import assert_rows_equal, create_df, stages_run


def generate_random_edges(
    seed: int, num_nodes: int, max_edges: int
) -> set[tuple[int, int]]:
    rng = random.Random(seed)
    return {
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(max_edges)
    }


def group_nodes_by_label(node_labels) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def test_connected_components_on_long_chain_large_group_and_hub(spark):
    chain = [
        (edge_id, node) for edge_id in range(1999) for node in (edge_id, edge_id + 1)
    ]
    large_group = [(-1, node) for node in range(3000, 4000)] * 2
    hub = [(node, member) for node in range(5001, 5500) for member in (5000, node)]
    labels_df = connected_components(
        create_df(
            spark, "group int, node int", [*chain, *large_group, *hub, (-2, 9999)]
        )
    )
    assert group_nodes_by_label(labels_df.collect()) == set(
        map(frozenset, [range(2000), range(3000, 4000), range(5000, 5500)])
    )


def test_find_roots_excludes_cycles_and_their_descendants(spark):
    edges = [(node + 1, node) for node in range(100)] + [
        (200, 201),
        (201, 202),
        (202, 200),
        (203, 202),
        (300, 300),
    ]
    assert_rows_equal(
        find_roots(create_df(spark, "node int, parent int", edges)),
        [(node, 0, node) for node in range(1, 101)],
    )


def test_shortest_paths_match_breadth_first_search(spark):
    edges = generate_random_edges(1, 300, 420) | set(
        pairwise([0, *range(1000, 2500), 7])
    )
    seeds = {0: "b", 1: "a", 2: "c", 9999: "alone"}
    expected, frontier, hops = [], seeds, 0
    while frontier:
        expected += [(node, hops, origin) for node, origin in frontier.items()]
        visited = {node for node, _, _ in expected}
        candidates = [
            (frontier[src], dst)
            for src, dst in edges
            if src in frontier and dst not in visited
        ]
        sorted_candidates = sorted(candidates, reverse=True)
        frontier, hops = {dst: origin for origin, dst in sorted_candidates}, hops + 1
    paths_df = shortest_paths(
        create_df(spark, "src int, dst int", edges),
        create_df(spark, "node int, origin string", seeds.items()),
    )
    assert_rows_equal(paths_df, expected)


def test_longest_paths_match_topological_sort(spark):
    dag_edges = {
        (100 + min(edge), 100 + max(edge))
        for edge in generate_random_edges(2, 30, 50)
        if edge[0] != edge[1]
    }
    subgraphs = [
        generate_random_edges(3, 60, 70) | {(5, 5)},
        dag_edges,
        {*pairwise(range(1000, 1100)), (1000, 1099)},
    ]
    subgraphs.append(
        {(a, b) for a in range(2000, 2007) for b in range(2000, 2009) if a != b}
        | {(1050, 2000)}
    )
    parents = defaultdict(set)
    for src, dst in set().union(*subgraphs):
        parents[dst].add(src)
    depth = {
        src: 0 for sources in parents.values() for src in sources if src not in parents
    }
    while ready := [
        node for node in parents if node not in depth and parents[node] <= depth.keys()
    ]:
        depth |= {
            node: 1 + max(depth[parent] for parent in parents[node]) for node in ready
        }

    edges_df = create_df(spark, "src int, dst int", set().union(*subgraphs))
    assert_rows_equal(
        longest_paths(edges_df), [(node, depth.get(node)) for node in parents]
    )


def test_longest_paths_compute_full_depth_of_deep_dag(spark):
    edges_df = spark.range(2, 200_000).selectExpr(
        "explode(array(id - 1, id - 2)) as src", "id as dst"
    )
    assert_rows_equal(
        longest_paths(edges_df).groupBy(expr("node - depth")).count(), [(1, 199_998)]
    )


def test_page_rank_matches_power_iteration(spark):
    rng = random.Random(4)
    nodes = range(50)
    iterations = 7
    senders, receivers = (
        [
            (group, node)
            for group in range(16)
            for node in rng.sample(range(45), rng.choice([1, 2, 12]))
        ]
        for _ in range(2)
    )
    edges = {
        (src, dst)
        for group, src in senders
        for other, dst in receivers
        if group == other and src != dst
    }
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    scores = [1 / len(nodes)] * len(nodes)
    for _ in range(iterations):
        contributions = [
            sum(scores[node] for node in nodes if not out_degree[node]) / len(nodes)
        ] * len(nodes)
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = [0.15 / len(nodes) + 0.85 * value for value in contributions]

    membership_dfs = [
        create_df(spark, "group int, node bigint", members)
        for members in (senders, receivers)
    ]
    ranks_df = ranking.page_rank(
        create_df(spark, "node bigint", zip(nodes)), *membership_dfs, iterations
    )
    assert_rows_equal(
        ranks_df,
        [(node, scores[node], in_degree[node], out_degree[node]) for node in nodes],
    )


def test_page_rank_avoids_materializing_all_pairs_of_large_group(spark):
    num_nodes = 50_000
    nodes_df = spark.range(num_nodes).toDF("node")
    members_df = nodes_df.selectExpr("0 as group", "node")
    ranks_df = ranking.page_rank(nodes_df, members_df, members_df, iterations=1)
    metrics_df = ranks_df.selectExpr(
        "round(score, 12)", "incoming", "outgoing"
    ).distinct()
    assert_rows_equal(metrics_df, [(1 / num_nodes, num_nodes - 1, num_nodes - 1)])


def test_hub_routing_bounds_edge_count_for_large_overlapping_groups(spark):
    members = [
        (bit, node)
        for node in range(1024)
        for bit in range(11)
        if bit == 10 or node >> bit & 1
    ]
    members_df = create_df(spark, "group int, node bigint", members)
    assert ranking.route_through_hubs(members_df, members_df)[1].count() == 2 * 1024


def test_taint_is_value_weighted_and_stops_at_spend_limit(spark):
    outputs = [
        ("t0", Decimal(1), "thief", 0),
        ("clean", Decimal(3), "shop", 0),
        ("clean", Decimal(0), "thief", 1),
    ]
    outputs += [(f"t{hop}", Decimal(4), "mule", 0) for hop in range(1, 5)]
    inputs = [
        ("clean", "t1", 0),
        ("clean", "t1", 1),
        *((f"t{hop}", f"t{hop + 1}", 0) for hop in range(4)),
    ]
    known_addresses_df = create_df(
        spark, KNOWN_ADDRESSES, [("thief", None, "theft")] * 2
    )
    taint_df = taint(
        create_df(spark, BTC_VIN, inputs),
        create_df(spark, BTC_VOUT, outputs),
        known_addresses_df,
        spends=3,
    )
    assert_rows_equal(
        taint_df.select("txid", "taint"),
        [("t0", 1.0), ("clean", 1.0), ("t1", 0.25), ("t2", 0.25), ("t3", 0.25)],
    )


def test_peel_chain_follows_larger_output_until_double_spend(spark):
    outputs = [
        (f"p{n}", Decimal(val), "a", index)
        for n in range(7)
        for index, val in enumerate((1, 99 - n))
    ]
    outputs += [
        ("side", Decimal(val), "a", index) for index, val in enumerate(("0.1", "0.9"))
    ]
    inputs = [(f"p{n - 1}", f"p{n}", 1) for n in range(7)] + [
        ("p1", "side", 0),
        ("p3", "rival", 1),
    ]
    chains_df = find_peel_chains(
        create_df(spark, BTC_VIN, inputs), create_df(spark, BTC_VOUT, outputs)
    )
    assert_rows_equal(chains_df, [("p0", "p3", 4, 4, 96), ("p4", "p6", 3, 3, 93)])


def test_detects_planted_communities_despite_shared_hub(spark):
    rng = random.Random(6)
    clusters = range(8)
    size = 25

    def sample_address(cluster: int) -> str:
        return f"{cluster}-{rng.randrange(size)}"

    payments = [
        (sample_address(cluster), sample_address(cluster))
        for cluster in clusters
        for _ in range(8 * size)
    ]
    payments += [
        (sample_address(rng.choice(clusters)), sample_address(rng.choice(clusters)))
        for _ in range(60)
    ]
    payments += [
        (f"{cluster}-{n}", "exchange") for cluster in clusters for n in range(size)
    ]
    outputs = [
        (f"{prefix}{n}", Decimal(1), addr, 0)
        for n, pair in enumerate(payments)
        for prefix, addr in zip("ft", pair)
    ]
    outputs += [("t0", Decimal(0), "nonstandard", 1), ("gift", Decimal(1), "loner", 0)]
    inputs = [(f"f{n}", f"t{n}", 0) for n in range(len(payments))] + [
        ("lost", "gift", 0)
    ]

    communities_df = detect_payment_communities(
        create_df(spark, BTC_VIN, inputs), create_df(spark, BTC_VOUT, outputs)
    )
    by_address = {row.addr: row for row in communities_df.collect()}
    assert tuple(by_address["loner"]) == ("loner", "loner", 1, 0, None)
    assert "nonstandard" not in by_address
    assert by_address["exchange"].inside_share < 0.2
    best_matches = [
        Counter(
            by_address[f"{cluster}-{n}"].community_id for n in range(size)
        ).most_common(1)[0]
        for cluster in clusters
    ]
    assert len({community for community, _ in best_matches}) == len(clusters)
    assert sum(count for _, count in best_matches) >= 0.95 * len(clusters) * size


def test_community_detection_bounds_shuffle_and_output_bytes(spark, as_on_a_cluster):
    # The hashes and addresses are synthetic.
    rng = random.Random(7)
    txids, addresses = (
        [rng.randbytes(size).hex() for _ in range(count)]
        for size, count in ((32, 4000), (30, 8000))
    )
    outputs = [
        (txid, Decimal(1), rng.choice(addresses), n) for txid in txids for n in range(3)
    ]
    inputs = [(rng.choice(txids), txid, n) for txid in txids for n in range(2)]
    with stages_run(spark) as stages:
        actual = detect_payment_communities(
            create_df(spark, BTC_VIN, inputs), create_df(spark, BTC_VOUT, outputs)
        ).collect()
    assert sorted(row.addr for row in actual) == sorted(
        {addr for _, _, addr, _ in outputs}
    )
    groups = group_nodes_by_label((row.addr, row.community_id) for row in actual)
    assert {(row.community_id, row.community_size) for row in actual} == {
        (min(group), len(group)) for group in groups
    }
    text_bytes = 124 * len(outputs) + 128 * len(inputs)
    assert (
        sum(stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages)
        < 8 * text_bytes
    )


def test_ordered_node_ids_preserve_sort_order(spark, as_on_a_cluster):
    names = [str(number) for number in range(500)] + [
        "",
        "A",
        "a",
        "é",
        "Ａ",
        "\U0001f600",
    ]
    node_ids_df = assign_node_ids(
        create_df(spark, "name string", zip(names * 2)), "name", in_order=True
    )
    assert [row.name for row in node_ids_df.orderBy("node").collect()] == sorted(names)


def test_compact_byte_encoding_has_no_collisions(spark):
    strings = [
        "",
        "0",
        "00",
        "a",
        "0a",
        "0A",
        "61",
        "ab",
        "AB",
        "ab ",
        "\x00",
        "\x01",
        "01",
        "é",
        "c3a9",
    ]
    keys = [
        key
        for (key,) in create_df(spark, "text string", zip([*strings, None]))
        .select(to_compact_bytes("text"))
        .collect()
    ]
    assert len(set(keys)) == len(strings) + 1 and None in keys


def test_scale_partitions_adds_partitions_and_preserves_stricter_config(
    spark, as_on_a_cluster
):
    original_conf = spark.conf.getAll
    with scale_partitions(spark, 40 * ROWS_PER_TASK):
        assert spark.range(9).repartition("id").rdd.getNumPartitions() >= 40
        assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert spark.conf.getAll == original_conf


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(2000).selectExpr("id div 2000 as hub", f"id as {column}")
        for column in ("src", "dst")
    )
    partition_counts = (
        ranking._salted_join(left_df, right_df, ["hub"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(count for _, count in partition_counts) == 2000**2
    assert max(count for _, count in partition_counts) < 4 * ROWS_PER_TASK
