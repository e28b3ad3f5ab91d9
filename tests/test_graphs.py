import logging
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    at,
    get_executed_plan,
    create_df,
    rows,
    run_sql,
    settings,
    stay,
)
from wardlight.networks import care, persons, queries
from wardlight.networks.expected_sql import HOSPITAL_MOVES
from wardlight.operators import pagerank
from wardlight.operators.communities import communities
from wardlight.operators.components import connected_components, relabel_edges
from wardlight.operators.lookup import BROADCAST_BYTES_SETTING
from wardlight.sources import scratch
from wardlight.sources.tables import read_tables

SHUFFLE_ONLY_CONF = {
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.files.minPartitionNum": "16",
}


def exact_pagerank(nodes, edges):
    node_index = {node: index for index, node in enumerate(nodes)}
    num_nodes = len(nodes)
    adjacency = np.zeros((num_nodes, num_nodes))
    for source, destination in edges:
        adjacency[node_index[destination], node_index[source]] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(num_nodes) - 0.85 * adjacency / adjacency.sum(axis=0),
                np.full(num_nodes, 0.15 / num_nodes),
            ),
        )
    )


def modularity(edges, community):
    internal_weight, volume = 0, Counter()
    for a, b, weight in edges:
        internal_weight += 2 * weight * (community[a] == community[b])
        volume[community[a]] += weight
        volume[community[b]] += weight
    return internal_weight / volume.total() - sum(
        (degree_sum / volume.total()) ** 2 for degree_sum in volume.values()
    )


def test_connected_components_with_long_chain_star_and_isolated_nodes(spark):
    edges = [
        *pairwise(range(500)),
        *((700, leaf) for leaf in range(500, 700)),
        (701, 701),
        (3, 2),
    ]
    components_df = connected_components(
        spark.range(703).toDF("node"), spark.createDataFrame(edges, "a long, b long")
    )
    expected = [(node, 0, 500) for node in range(500)] + [
        (node, 500, 201) for node in range(500, 701)
    ]
    assert rows(components_df) == [*expected, (701, 701, 1), (702, 702, 1)]


def test_giant_component_is_spread_across_partitions(spark):
    nodes_df = spark.range(3000, numPartitions=16).toDF("node")
    with settings(spark, SHUFFLE_ONLY_CONF):
        components_df = connected_components(
            nodes_df, nodes_df.filter("node < 2000").selectExpr("node as a", "7L as b")
        )
        partitioned_rows = rows(
            components_df.select("node", "component", "size", spark_partition_id())
        )
    expected = [(node, 0, 2000) for node in range(2000)] + [
        (node, node, 1) for node in range(2000, 3000)
    ]
    assert [row[:3] for row in partitioned_rows] == expected
    assert max(Counter(row[3] for row in partitioned_rows[:2000]).values()) < 1000


def test_hub_edges_remain_spread_across_partitions(spark):
    edges_df = spark.range(1, 2001, numPartitions=16).selectExpr("id as a", "0L as b")
    with settings(spark, SHUFFLE_ONLY_CONF):
        relabeled_df = relabel_edges(
            edges_df, spark.range(2001).selectExpr("id", "id + 5")
        )
        partitioned_rows = rows(relabeled_df.select("a", "b", spark_partition_id()))
    assert [row[:2] for row in partitioned_rows] == [
        (leaf + 5, 5) for leaf in range(1, 2001)
    ]
    assert max(Counter(row[2] for row in partitioned_rows).values()) < 1000


def test_pagerank_with_sharded_hub_cycle_and_dangling_nodes(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "_EDGES_PER_SHARD", 8)
    edges = [
        *((0, leaf) for leaf in range(1, 60)),
        *((leaf, 0) for leaf in range(1, 30)),
        *pairwise(range(59, 66)),
    ]
    edges += [(65, 62), (1, 2), (1, 2)]
    weighted_edges = [(*edge, count) for edge, count in Counter(edges).items()]
    edges_df = spark.createDataFrame(weighted_edges, "a long, b long, weight long")
    scores = dict(rows(pagerank.pagerank(spark.range(70).toDF("node"), edges_df)))
    assert scores == pytest.approx(exact_pagerank(range(70), edges), rel=1e-3)


@pytest.mark.parametrize("tables", ["medium_folder", "odd_folder"])
def test_hospital_flow_rank_matches_exact_solution_within_tolerance(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    hospitals = [
        row[0] for row in rows(run_sql("SELECT hospital_id FROM hospital", folder))
    ]
    scores = dict(rows(queries.hospital_flow_rank(spark, folder)))
    assert scores == pytest.approx(
        exact_pagerank(hospitals, rows(run_sql(HOSPITAL_MOVES, folder))), rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_detects_planted_communities_despite_placeholder_patient_and_doctor(spark):
    rng = random.Random(1)
    teams = [range(start, start + 6) for start in (10, 20, 30, 40)]
    visits = [
        (patient, doctor)
        for patient in range(1, 400)
        for doctor in rng.sample(teams[patient % 4], 3)
    ]
    visits += [(0, rng.choice(rng.choice(teams))) for _ in range(600)] + [
        (patient, 99) for patient in range(1, 400, 3)
    ]
    admissions = [
        stay(
            admission_id,
            patient_id=patient,
            doctor_id=doctor,
            date_of_admission=at(rng.randrange(300)),
        )
        for admission_id, (patient, doctor) in enumerate(visits)
    ]
    doctors = [doctor for team in teams for doctor in team] + [98, 99]
    communities_df = care.detect_doctor_communities(
        create_df(spark, "admission", admissions),
        spark.range(400).toDF("patient_id"),
        create_df(
            spark, "doctor", [(doctor, f"Doctor {doctor}") for doctor in doctors]
        ),
    )
    community = dict(rows(communities_df, "doctor_id", "community_id"))
    assert [{community[doctor] for doctor in team} for team in teams] == [
        {10},
        {20},
        {30},
        {40},
    ]
    assert community[98] == 98


def test_modularity_never_decreases_and_exceeds_hospital_baseline(
    spark, medium_folder, caplog
):
    edges = rows(
        care.build_handover_edges(
            *read_tables(spark, medium_folder, "admission", "patient", "doctor")
        )
    )
    with caplog.at_level(logging.DEBUG, "wardlight.operators.communities"):
        community = dict(
            rows(
                queries.doctor_communities(spark, medium_folder),
                "doctor_id",
                "community_id",
            )
        )
    modularity_history = [
        entry.args[-1] for entry in caplog.records if entry.name.endswith("communities")
    ]
    assert modularity_history == sorted(modularity_history)
    assert modularity(edges, community) == pytest.approx(modularity_history[-1])
    main_hospital = dict(
        rows(
            run_sql(
                "SELECT doctor_id, mode(hospital_id) FROM admission GROUP BY 1",
                medium_folder,
            )
        )
    )
    assert modularity_history[-1] > modularity(edges, main_hospital)


@pytest.mark.parametrize(
    "query", [queries.hospital_flow_rank, queries.doctor_communities]
)
def test_empty_graphs(spark, empty_folder, query):
    assert query(spark, empty_folder).isEmpty()


def test_patient_linkage_matches_brute_force(spark):
    rng = random.Random(2)
    prefixes = ["", "", "x" * 61, "y" * 300]
    patients = [
        (
            patient_id,
            rng.choice(prefixes) + "".join(rng.choices("ab😀", k=rng.randint(1, 5))),
            rng.randrange(9),
            "Male",
            "O+",
        )
        for patient_id in range(300)
    ]

    def is_within_one_edit(longer, shorter):
        offset = 1 - len(longer) + len(shorter)
        return offset >= 0 and any(
            longer[:i] == shorter[:i] and longer[i + 1 :] == shorter[i + offset :]
            for i in range(len(longer))
        )

    clusters = {row[0]: {row[0]} for row in patients}
    for left, right in combinations(sorted(patients, key=lambda row: -len(row[1])), 2):
        if abs(left[2] - right[2]) <= 1 and is_within_one_edit(left[1], right[1]):
            merged = clusters[left[0]] | clusters[right[0]]
            clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (patient_id, min(members), len(members))
        for patient_id, members in clusters.items()
    ]
    assert (
        rows(persons.link_patients(create_df(spark, "patient", patients))) == expected
    )


def test_community_detection_sweeps_do_not_broadcast_nodes(spark, monkeypatch):
    plans, write_table = [], scratch._write_table

    def capture_plan(folder, df):
        if "hope" in df.columns:
            plans.append(get_executed_plan(df))
        return write_table(folder, df)

    monkeypatch.setattr(scratch, "_write_table", capture_plan)
    community = dict(
        rows(
            communities(
                spark.range(2).selectExpr(
                    "2 * id as a", "2 * id + 1 as b", "1L as weight"
                )
            )
        )
    )
    assert community[0] == community[1] != community[2] == community[3]
    assert plans
    assert not any("Broadcast" in plan for plan in plans)
