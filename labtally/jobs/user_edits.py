"""Apply logged PUT, PATCH and DELETE requests to the user table.

Requests need not be replayed one by one. A user's last PUT or DELETE supersedes all earlier
requests, and after it only the last PATCH of each field matters. One aggregation finds both.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.operators.joins import lookup_join
from labtally.scratch import materialize, scratch_scope
from labtally.sinks.stored_table import KeyedTable
from labtally.sinks.warehouse import Warehouse
from labtally.sources.tables import read_table, read_users

EDITABLE_FIELDS = ("name", "email", "signup_date")
VERBS = ("PUT", "PATCH", "DELETE")


def _rejection_reason() -> Column:
    unknown_verb = F.col("verb").isNull() | ~F.col("verb").isin(*VERBS)
    return F.when(F.col("user_id").isNull(), "missing_user").when(
        unknown_verb, "unknown_verb"
    )


def get_rejected_requests(edits: DataFrame) -> DataFrame:
    """Return the distinct invalid requests, each with its rejection `reason`."""
    return (
        edits.withColumn("reason", _rejection_reason())
        .dropna(subset="reason")
        .distinct()
    )


def compute_net_changes(edits: DataFrame) -> DataFrame:
    """Collapse each user's requests into a single request with the same net effect.

    Requests are ordered by `edited_at`, then `edit_id`.
    """
    sort_key = F.struct("edited_at", "edit_id").alias("made")
    is_patch = F.col("verb") == "PATCH"
    last_patches = [
        F.max(
            F.when(is_patch & F.col(field).isNotNull(), F.struct(sort_key, field))
        ).alias(field)
        for field in EDITABLE_FIELDS
    ]
    last_reset = F.max(
        F.when(~is_patch, F.struct(sort_key, "verb", *EDITABLE_FIELDS))
    ).alias("reset")

    def resolve_field(field: str) -> Column:
        patch, reset = F.col(field), F.col("reset")
        use_patch = reset.isNull() | (patch["made"] > reset["made"])
        return F.when(use_patch, patch[field]).otherwise(reset[field]).alias(field)

    verb = F.coalesce("reset.verb", F.lit("PATCH")).alias("verb")
    return (
        edits.filter(_rejection_reason().isNull())
        .groupBy("user_id")
        .agg(last_reset, *last_patches)
        .select("user_id", verb, *map(resolve_field, EDITABLE_FIELDS))
    )


def merge_edits(edits: DataFrame, users: KeyedTable, rejects: KeyedTable) -> None:
    """Apply a request log to `users`, writing only the affected users.

    PUT replaces all rows for an id or inserts it, PATCH writes its non-null values to every
    existing row for the id, and DELETE removes them all.
    """
    with scratch_scope(users.spark):
        rejects.upsert(get_rejected_requests(edits))
        net_changes = materialize(compute_net_changes(edits))
        puts, patches, deletes = (
            net_changes.filter(F.col("verb") == verb) for verb in VERBS
        )
        patches = patches.select("user_id", F.struct(*EDITABLE_FIELDS).alias("patch"))
        patched = lookup_join(users.read(), patches, "user_id").select(
            "user_id",
            *[
                F.coalesce(F.col("patch")[field], field).alias(field)
                for field in EDITABLE_FIELDS
            ]
        )
        users.upsert(puts.drop("verb").unionByName(patched), deleted=deletes)


def apply_user_edits(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply the logged requests to the stored user table, and return that table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    users = warehouse.keyed("lab_users", ["user_id"])
    if not users.exists():
        users.replace(read_users(spark, data_dir))
    rejects = warehouse.keyed("rejected_edits", ["edit_id"], unique=True)
    merge_edits(read_table(spark, data_dir, "user_edits"), users, rejects)
    return users.read()
