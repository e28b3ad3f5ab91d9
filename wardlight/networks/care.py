"""Hospital and doctor graphs built from each patient's consecutive admissions.

Only patients, hospitals and doctors present in the supplied dimension tables are included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from wardlight.operators.communities import communities
from wardlight.operators.components import connected_components, assign_component_ids
from wardlight.operators.ordered import group_sum, lag
from wardlight.operators.pagerank import pagerank
from wardlight.operators.timeline import with_timeline_windows, with_timeline_slices
from wardlight.reports.patients import hospital_moves
from wardlight.sources.scratch import materialize

# Edge weight budget per patient, distributed across their doctor handovers.
_WEIGHT_PER_PATIENT = 1_000_000


def _count_hospital_moves(
    admission: DataFrame, patient: DataFrame, hospital: DataFrame
) -> DataFrame:
    return (
        hospital_moves(
            with_timeline_slices(admission).join(hospital, "hospital_id", "semi")
        )
        .join(patient, "patient_id", "semi")
        .groupBy(col("from_hospital_id").alias("a"), col("to_hospital_id").alias("b"))
        .agg(count("*").alias("weight"))
    )


def find_hospital_networks(
    admission: DataFrame,
    patient: DataFrame,
    hospital: DataFrame,
    threshold_divisor: int = 10,
) -> DataFrame:
    """Assign each hospital to a network, identified by its lowest hospital id.

    Two hospitals are linked if the moves between them make up at least ``1 / threshold_divisor`` of each
    hospital's total inbound and outbound moves. Networks are the connected components of these links.
    """
    pair_counts = materialize(
        _count_hospital_moves(admission, patient, hospital)
        .groupBy(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .agg(F.sum("weight").alias("moves"))
    )
    endpoints = pair_counts.selectExpr("explode(array(a, b)) as node", "moves")
    traffic = materialize(
        endpoints.groupBy("node").agg(F.sum("moves").alias("traffic"))
    )
    edges = (
        pair_counts.join(traffic.toDF("a", "traffic_a"), "a")
        .join(traffic.toDF("b", "traffic_b"), "b")
        .filter(f"moves * {threshold_divisor} >= greatest(traffic_a, traffic_b)")
    )
    return connected_components(
        hospital.selectExpr("hospital_id as node"), edges
    ).selectExpr(
        "node as hospital_id", "component as network_id", "size as network_size"
    )


def compute_hospital_centrality(
    admission: DataFrame, patient: DataFrame, hospital: DataFrame
) -> DataFrame:
    """Compute each hospital's PageRank in the patient flow graph, to within 0.1% of the exact score."""
    scores = pagerank(
        hospital.selectExpr("hospital_id as node"),
        _count_hospital_moves(admission, patient, hospital),
    )
    return scores.withColumnRenamed("node", "hospital_id")


def build_handover_edges(
    admission: DataFrame, patient: DataFrame, doctor: DataFrame
) -> DataFrame:
    """Build an edge (a, b, weight) for each handover of a patient from one doctor to another.

    The edges connect all of a patient's doctors, but their count scales with admissions rather than doctor pairs.
    Weights are normalized per patient, so a placeholder patient seen by every doctor does not merge communities.
    """
    measures = {"previous_doctor_id": lag("doctor_id"), "stays": group_sum(lit(1))}
    return (
        with_timeline_windows(
            with_timeline_slices(admission).join(doctor, "doctor_id", "semi"), measures
        )
        .filter("previous_doctor_id != doctor_id")
        .join(patient, "patient_id", "semi")
        .selectExpr(
            "previous_doctor_id as a",
            "doctor_id as b",
            f"ceil({_WEIGHT_PER_PATIENT} / stays) as weight",
        )
    )


def detect_doctor_communities(
    admission: DataFrame, patient: DataFrame, doctor: DataFrame
) -> DataFrame:
    """Assign each doctor to a community, identified by its lowest id. Doctors who share no patients are singletons."""
    assignments = communities(build_handover_edges(admission, patient, doctor))
    return assign_component_ids(
        doctor.withColumnRenamed("doctor_id", "node"), assignments
    ).selectExpr(
        "node as doctor_id",
        "doctor_name",
        "component as community_id",
        "size as community_size",
    )
