"""Entity resolution: find the accounts that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, inline, lit, struct

from tillbeat.functions.text import folded
from tillbeat.operators.components import with_component
from tillbeat.operators.near_text import find_one_edit_pairs
from tillbeat.operators.pairs import expand_member_pairs
from tillbeat.operators.skew import skew_join
from tillbeat.plans import sales
from tillbeat.sources.scratch import materialize
from tillbeat.sources.tables import read_table, read_tables


def build_contact_edges(customers: DataFrame) -> DataFrame:
    """Link each account to the lowest account ID sharing its email, and the lowest sharing its street and zipcode.

    An address shared by a million accounts therefore produces a million edges rather than one per pair.
    """
    email = struct(folded("customer_email").alias("contact"), lit("").alias("zipcode"))
    address = struct(
        folded("customer_street").alias("contact"),
        folded("customer_zipcode").alias("zipcode"),
    )
    contacts = materialize(
        customers.select("customer_id", inline(array(email, address))).dropna()
    )
    shared_contacts = (
        contacts.groupBy("contact", "zipcode")
        .agg(F.min("customer_id").alias("other"), count("*").alias("accounts"))
        .filter("accounts > 1")
    )
    return skew_join(contacts, shared_contacts, ["contact", "zipcode"]).selectExpr(
        "customer_id AS node", "other"
    )


def group_linked_accounts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Assign each account to its connected component of shared contacts, and flag groups that never ordered."""
    buyers = sales.get_distinct_buyers(orders).withColumn("ordered", lit(True))
    accounts = customers.select("customer_id").join(buyers, "customer_id", "left")
    members = with_component(accounts, "customer_id", build_contact_edges(customers))
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_size"),
        (count("ordered") == 0).alias("group_inactive"),
    )
    return skew_join(members.drop("ordered"), groups, ["component"]).drop("component")


def find_similar_names(customers: DataFrame) -> DataFrame:
    """Return all pairs of accounts in the same zipcode whose full names are equal or one edit apart.

    Accounts with the same zipcode and name are matched as one group, and only matched groups are
    expanded, so every generated pair appears in the result.
    """
    full_name = concat(folded("customer_fname"), lit(" "), folded("customer_lname"))
    accounts = customers.select(
        col("customer_id").alias("member"),
        folded("customer_zipcode").alias("zipcode"),
        full_name.alias("name"),
    )
    accounts = materialize(accounts.dropna())
    groups = materialize(
        accounts.groupBy("zipcode", "name").agg(
            F.min("member").alias("group"), count("*").alias("size")
        )
    )

    exact_matches = groups.filter("size > 1").selectExpr(
        "group", "size", "group AS other_group", "size AS other_size"
    )
    fuzzy_matches = find_one_edit_pairs(
        groups, key="group", scope="zipcode", text="name"
    ).select(exact_matches.columns)
    matches = exact_matches.withColumn("name_distance", lit(0)).union(
        fuzzy_matches.withColumn("name_distance", lit(1))
    )
    pairs = expand_member_pairs(
        matches, skew_join(accounts, groups, ["zipcode", "name"])
    )
    return pairs.selectExpr(
        "member AS customer_id", "other_member AS other_customer_id", "name_distance"
    )


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by shared email or address to distinguish inactive customers from unused secondary accounts."""
    return group_linked_accounts(
        *read_tables(spark, data_dir, "retail_customers", "retail_orders")
    )


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely duplicate accounts: those with the same zipcode and names at most one edit apart."""
    return find_similar_names(read_table(spark, data_dir, "retail_customers"))
