"""Entity resolution for source ids and applications that refer to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.operators.components import connected_components
from coverlake.operators.joins import lookup_join, union_all
from coverlake.operators.rows import all_not_null


def resolve_identity_groups(patients: DataFrame) -> DataFrame:
    """Return each ``source_patient_id`` with the minimum id and size of its identity group.

    Two ids are linked if they were staged with the same full name and birth date. An id can have several names,
    so name changes and re-registrations link ids transitively. Groups are connected components, with no depth limit.
    """
    identities = patients.filter(
        all_not_null(["source_patient_id", "last_name", "first_name", "dob"])
    ).selectExpr(
        "source_patient_id AS a",
        "struct(last_name, first_name, middle_initial, dob) AS person",
    )
    # Link each of a person's ids to their minimum id, which connects them without generating all pairs.
    min_ids = (
        identities.groupBy("person")
        .agg(F.min("a").alias("b"), F.max("a").alias("highest"))
        .filter("b < highest")
    )
    components = connected_components(
        lookup_join(identities, min_ids, "person")
        .select("a", "b")
        .filter("a <> b")
        .distinct()
    )

    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    group_members = lookup_join(components, groups, "component").withColumnRenamed(
        "node", "source_patient_id"
    )
    patient_ids = (
        patients.select("source_patient_id")
        .filter("source_patient_id IS NOT NULL")
        .distinct()
    )
    return patient_ids.join(group_members, "source_patient_id", "left").selectExpr(
        "source_patient_id",
        "coalesce(group_id, source_patient_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def find_returning_applicants(quotes: DataFrame, members: DataFrame) -> DataFrame:
    """Find valid applications that match an existing member or an earlier application on name and birth date.

    Every policy creates a new member, so these are the records to merge. Each application appears once, with its
    match counts and first matches, regardless of how many records share the name.
    """
    match_key = ["last_name", "first_name", "dob"]
    valid_quotes = quotes.filter("reject_reason IS NULL").select(
        *match_key, "submitted_at", "application_id"
    )
    member_keys = members.select(
        "cust_last_name", "cust_first_name", "cust_dob", "member_id"
    ).toDF(*match_key, "member_id")
    submission_order = F.when(
        F.isnotnull("application_id"), F.struct("submitted_at", "application_id")
    )
    matches = (
        union_all([valid_quotes, member_keys], fill_missing=True)
        .groupBy(*match_key)
        .agg(
            F.count("member_id").alias("matching_members"),
            F.min("member_id").alias("first_member_id"),
            F.count("application_id").alias("applications"),
            F.min(submission_order)["application_id"].alias("first_application_id"),
        )
        .filter("applications > 0 AND applications + matching_members > 1")
    )
    returning = lookup_join(valid_quotes, matches, match_key).filter(
        "matching_members > 0 OR application_id <> first_application_id"
    )
    return returning.drop(*match_key, "submitted_at")
