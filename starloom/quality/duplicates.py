"""Entity resolution for customers registered under multiple customer ids."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import named
from starloom.functions.text import UNKNOWN, normalize_text
from starloom.operators.frames import union_by_name
from starloom.operators.graphs import connected_components, link_to_min_node
from starloom.operators.joins import skew_aware_join
from starloom.operators.similarity import find_similar_texts
from starloom.plans.cleansing import cleanse_customer_values
from starloom.plans.dataset import Dataset
from starloom.plans.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS
from starloom.plans.star import customer_members
from starloom.quality.rules import EARLIEST_BIRTHDATE
from starloom.sources.scratch import materialize

MAX_NAME_EDITS = 2
SURVIVORSHIP_TEXT_COLUMNS = (
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
)


def _build_customer_identities(data: Dataset) -> DataFrame:
    """Return the ``id`` and ``name`` of customers with a full name, per plausible ``birthdate``."""
    full_name = F.lower(F.concat_ws(" ", "cst_firstname", "cst_lastname"))
    customers = data.cleansed(CUSTOMERS).filter(
        "cst_firstname != '' AND cst_lastname != ''"
    )
    birthdates = (
        data.cleansed(DEMOGRAPHICS)
        .filter(F.col("bdate") >= EARLIEST_BIRTHDATE)
        .selectExpr("cid AS cst_key", "bdate AS birthdate")
        .distinct()
    )
    joined = skew_aware_join(customers, birthdates, ["cst_key"])
    identities = joined.select(
        F.col("cst_id").alias("id"), "birthdate", full_name.alias("name")
    )
    return materialize(identities, "identities")


def _attach_customer_ids(name_pairs: DataFrame, identities: DataFrame) -> DataFrame:
    """Join each name pair to all matching customer ids, as ``id_a`` and ``id_b``."""
    for side in ("a", "b"):
        id_lookup = identities.selectExpr(
            "birthdate", f"name AS text_{side}", f"id AS id_{side}"
        )
        name_pairs = skew_aware_join(
            name_pairs, id_lookup, ["birthdate", f"text_{side}"]
        )
    return name_pairs


def customer_duplicate_pairs(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Find customer pairs with the same birth date and a name edit distance of at most two."""
    identities = _build_customer_identities(Dataset.open(spark, source_dir, as_of))
    duplicate_names = (
        identities.groupBy("birthdate", "name").count().filter("count > 1")
    )
    exact_matches = duplicate_names.selectExpr(
        "birthdate", "name AS text_a", "name AS text_b", "0 AS distance"
    )
    fuzzy_matches = find_similar_texts(identities, "birthdate", "name", MAX_NAME_EDITS)
    pairs = _attach_customer_ids(
        exact_matches.unionByName(fuzzy_matches), identities
    ).filter("distance > 0 OR id_a < id_b")
    return pairs.select(
        F.least("id_a", "id_b").alias("customer_id_a"),
        F.greatest("id_a", "id_b").alias("customer_id_b"),
        "distance",
    ).distinct()


def _build_identity_clusters(data: Dataset) -> DataFrame:
    """Return each ``cst_id`` with its ``master_id`` and ``cluster_size``.

    Ids that share a customer number, or a name and birth date, are linked to a single hub id
    rather than pairwise.
    """
    records = data.raw(CUSTOMERS).dropna(subset=["cst_id"])
    customer_numbers = records.select(
        F.col("cst_id").alias("id"), normalize_text("cst_key").alias("number")
    )
    number_edges = link_to_min_node(
        customer_numbers.filter("number != ''"), ["number"], "id"
    )

    identities = _build_customer_identities(data)
    name_edges = link_to_min_node(identities, ["birthdate", "name"], "id")
    fuzzy_matches = find_similar_texts(identities, "birthdate", "name", MAX_NAME_EDITS)
    fuzzy_edges = _attach_customer_ids(fuzzy_matches, name_edges.filter("id = hub"))

    edge_dfs = [
        number_edges,
        name_edges,
        fuzzy_edges.selectExpr("id_a AS id", "id_b AS hub"),
    ]
    components = connected_components(
        union_by_name(df.select("id", "hub") for df in edge_dfs), "id", "hub"
    )
    components = components.toDF("cst_id", "master_id")
    cluster_sizes = components.groupBy("master_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    customers = records.select("cst_id").distinct().join(components, "cst_id", "left")
    customers = customers.withColumn("master_id", F.coalesce("master_id", "cst_id"))
    return skew_aware_join(customers, cluster_sizes, ["master_id"], "left").fillna(
        {"cluster_size": 1}
    )


def customer_identity_clusters(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Map each customer id to the smallest id in its identity cluster, with the cluster size.

    Ids match if they ever shared a customer number or form a duplicate pair. Matching is
    transitive.
    """
    return _build_identity_clusters(Dataset.open(spark, source_dir, as_of))


def customer_golden_records(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Build one golden record per identity cluster from each attribute's latest known value.

    Superseded records are included. Blank text, ``N/A`` and placeholder birth dates are treated as
    unknown. Ties on creation time are broken by the highest id, then the highest value.
    """
    data = Dataset.open(spark, source_dir, as_of)
    raw = data.raw(CUSTOMERS).withColumn("made_at", F.col("cst_create_date"))
    sources = {table: data.cleansed(table) for table in (DEMOGRAPHICS, LOCATIONS)}
    sources[CUSTOMERS] = cleanse_customer_values(raw)
    records = customer_members(sources.get, keep=["made_at"])

    is_known = {
        col: ~F.trim(col).isin("", UNKNOWN) for col in SURVIVORSHIP_TEXT_COLUMNS
    }
    is_known["birthdate"] = F.col("birthdate") >= EARLIEST_BIRTHDATE
    survivorship_aggs = {
        col: F.max(F.when(condition, F.struct("made_at", "customer_id", col)))[col]
        for col, condition in is_known.items()
    }
    clusters = _build_identity_clusters(data).withColumnRenamed("cst_id", "customer_id")
    return (
        skew_aware_join(records, clusters, ["customer_id"])
        .groupBy("master_id", "cluster_size")
        .agg(*named(survivorship_aggs), F.min("create_date").alias("customer_since"))
    )
