"""Compound usage statistics: per compound, by month, and by chemical composition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.functions.formulas import atoms, composition, is_formula
from labtally.functions.lists import concat_sorted, tokens
from labtally.functions.run_times import (
    mean_run_time,
    merge_totals,
    aggregate_run_totals,
)
from labtally.functions.times import truncate_to_month
from labtally.operators.features import drop_null_users
from labtally.operators.joins import lookup_join
from labtally.operators.ordering import add_group_row_number
from labtally.operators.task_size import small_tasks
from labtally.operators.usage import (
    build_basket_members,
    get_compound_names,
    explode_compound_uses,
)
from labtally.scratch import materialize
from labtally.sources.tables import read_compounds, read_experiments


def build_compound_features(experiments: DataFrame, compounds: DataFrame) -> DataFrame:
    """Return one row per used or registered compound. Top-user ties go to the smallest id."""
    sort_key = F.struct((-F.col("experiment_count")).alias("negated"), "user_id")
    top_user = F.min(F.when(F.col("user_id").isNotNull(), sort_key))["user_id"]
    usage = (
        explode_compound_uses(experiments, "user_id", "experiment_run_time")
        .groupBy("compound_id", "user_id")
        .agg(*aggregate_run_totals())
        .groupBy("compound_id")
        .agg(
            top_user.alias("top_user_id"),
            F.count("user_id").alias("user_count"),
            *merge_totals()
        )
    )
    return (
        get_compound_names(compounds)
        .withColumn("registered", F.lit(True))
        .join(usage, "compound_id", "full")
        .fillna({"registered": False, "experiment_count": 0, "user_count": 0})
        .select(
            "compound_id",
            "registered",
            "compound_name",
            "experiment_count",
            "user_count",
            mean_run_time().alias("avg_experiment_run_time"),
            "top_user_id",
        )
    )


def compound_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each compound's experiment count, mean run time and top user."""
    return build_compound_features(
        read_experiments(spark, data_dir), read_compounds(spark, data_dir)
    )


def rank_compounds_by_month(experiments: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each month's `top_n` most used compounds with their previous-month count and rank."""
    month = truncate_to_month("started_at").alias("month")
    counts = (
        explode_compound_uses(experiments.dropna(subset="started_at"), month)
        .groupBy("month", "compound_id")
        .agg(F.count("*").alias("experiment_count"))
    )
    ranked = add_group_row_number(
        counts, ["month"], [F.desc("experiment_count"), "compound_id"], "rank"
    )
    ranked = ranked.select("month", "rank", "compound_id", "experiment_count")
    previous_month = ranked.select(
        F.add_months("month", 1).alias("month"),
        "compound_id",
        F.col("experiment_count").alias("previous_count"),
        F.col("rank").alias("previous_rank"),
    )
    return (
        ranked.filter(F.col("rank") <= top_n)
        .join(previous_month, ["month", "compound_id"], "left")
        .fillna({"previous_count": 0})
        .select(*ranked.columns, "previous_count", "previous_rank")
    )


def monthly_top_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's 20 most used compounds with their previous-month count and rank."""
    return rank_compounds_by_month(read_experiments(spark, data_dir))


def _get_valid_formulas(compounds: DataFrame) -> DataFrame:
    formula = F.col("compound_structure")
    return compounds.filter(
        F.col("compound_id").isNotNull() & is_formula(formula)
    ).select(F.col("compound_id").alias("item"), formula.alias("formula"))


def group_isomers(experiments: DataFrame, compounds: DataFrame) -> DataFrame:
    """Group compound ids that share a composition and count the experiments using any of them."""
    with small_tasks(experiments, compounds):
        return materialize(_compute_isomer_usage(experiments, compounds))


def _compute_isomer_usage(experiments: DataFrame, compounds: DataFrame) -> DataFrame:
    compositions = materialize(
        _get_valid_formulas(compounds)
        .select("item", composition(F.col("formula")).alias("composition"))
        .distinct()
    )
    groups = (
        compositions.groupBy("composition")
        .agg(
            F.count("*").alias("compound_count"),
            concat_sorted("item").alias("compound_ids"),
        )
        .filter(F.col("compound_count") > 1)
    )
    isomers = lookup_join(
        compositions, groups.select("composition"), "composition", "semi"
    )
    basket_members = build_basket_members(experiments, items=F.array_distinct(tokens()))
    usage = (
        lookup_join(basket_members, isomers, "item")
        .select("composition", "basket", "weight")
        .distinct()
        .groupBy("composition")
        .agg(F.sum("weight").alias("experiment_count"))
    )
    return groups.join(usage, "composition", "left").fillna({"experiment_count": 0})


def isomer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of compounds with the same atoms, regardless of notation, and their usage."""
    return group_isomers(
        read_experiments(spark, data_dir), read_compounds(spark, data_dir)
    )


def build_element_profiles(experiments: DataFrame, compounds: DataFrame) -> DataFrame:
    """Count compounds, experiments and total atoms per user and element.

    If a compound has several valid formulas, the lexicographically smallest is used.
    """
    elements = materialize(
        _get_valid_formulas(compounds)
        .groupBy("item")
        .agg(F.min("formula").alias("formula"))
        .select("item", F.inline(atoms(F.col("formula"))))
    )
    basket_members = build_basket_members(drop_null_users(experiments), per=["user_id"])
    compound_usage = basket_members.groupBy("user_id", "item").agg(
        F.sum("weight").alias("weight")
    )
    compound_totals = (
        lookup_join(compound_usage, elements, "item")
        .groupBy("user_id", "element")
        .agg(
            F.count("*").alias("compound_count"),
            F.sum(F.col("weight") * F.col("atoms")).alias("atom_count"),
        )
    )
    experiment_counts = _count_rows_per_element(basket_members, elements)
    return compound_totals.join(experiment_counts, ["user_id", "element"]).select(
        "user_id", "element", "compound_count", "experiment_count", "atom_count"
    )


def _count_rows_per_element(
    basket_members: DataFrame, elements: DataFrame
) -> DataFrame:
    """Count each user's experiment rows that contain each element in at least one compound.

    Elements are encoded as 64-bit masks, so a basket shuffles one row per word, not per element.
    """
    # Safe to collect: one uppercase and one optional lowercase letter give at most 702 symbols.
    symbols = sorted(
        row.element for row in elements.select("element").distinct().collect()
    )
    symbol_array = F.lit(symbols).cast("array<string>")
    bit_index = (F.array_position(symbol_array, F.col("element")) - 1).cast("int")
    masks = (
        elements.withColumn("number", bit_index)
        .groupBy("item", F.shiftright("number", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, number % 64)")).alias("mask"))
    )
    return (
        lookup_join(basket_members, materialize(masks), "item")
        .groupBy("user_id", "basket", "weight", "word")
        .agg(F.bit_or("mask").alias("mask"))
        .groupBy("user_id", "word", "mask")
        .agg(F.sum("weight").alias("weight"))
        .select("*", F.posexplode(F.slice(symbol_array, F.col("word") * 64 + 1, 64)))
        .filter(F.bit_get("mask", "pos") == 1)
        .groupBy("user_id", F.col("col").alias("element"))
        .agg(F.sum("weight").alias("experiment_count"))
    )


def user_element_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each user by the chemical elements in the compounds they use."""
    return build_element_profiles(
        read_experiments(spark, data_dir), read_compounds(spark, data_dir)
    )
