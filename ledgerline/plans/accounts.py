"""Customers that belong together, across accounts and sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.pricing import REVENUE_STATUSES
from ledgerline.operators.components import connected_components
from ledgerline.plans.history import landed_customers
from ledgerline.plans.latest import latest_in_eur, latest_parents
from ledgerline.session import shared_dir

# Kinds of nodes.  Customers come first, so the smallest node of a group is always one of them.
CUSTOMER, NAMED, HOLDING = range(3)


def _node(kind: int, site: Column, name: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), site.alias("entity"), name.alias("name"))


def account_links(customers: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` from each customer to what it shares with others: a holding, or an id named on its site.

    Customers are never paired with each other, so a holding of n customers gives n links.  An id
    that customers name as parent or root is linked to the customer that has it, if there is one.
    Null, blank and unreadable values give no link.
    """
    site, customer = F.col("entity"), _node(CUSTOMER, F.col("entity"), F.col("id")).alias("a")
    relations = F.array(*[F.get_json_object("relationship", f"$.{field}") for field in ("parent_id", "root_id")])
    named = customers.select("entity", "id", F.explode(relations).alias("name")).where(F.col("name").rlike(r"\S"))
    owners = customers.join(named.select("entity", F.col("name").alias("id")).distinct(), ["entity", "id"], "left_semi")
    holdings = customers.where(F.col("cf_holding_id").rlike(r"\S"))
    return (named.select(customer, _node(NAMED, site, F.col("name")).alias("b"))
            .unionByName(owners.select(customer, _node(NAMED, site, F.col("id")).alias("b")))
            .unionByName(holdings.select(customer, _node(HOLDING, F.lit(""), F.col("cf_holding_id")).alias("b"))))


def group_accounts(customers: DataFrame) -> DataFrame:
    """Each customer (``entity``, ``customer_id``) with the first customer of its group; alone, that is itself."""
    found = connected_components(account_links(customers)).where(F.col("node.kind") == CUSTOMER).select(
        F.col("node.entity").alias("entity"), F.col("node.name").alias("id"), "component")
    return customers.join(found, ["entity", "id"], "left").select(
        "entity", F.col("id").alias("customer_id"), F.coalesce("component.entity", "entity").alias("group_entity"),
        F.coalesce("component.name", "id").alias("group_customer_id"))


def account_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every live customer with its group, its current ARR and that of the whole group, in EUR cents.

    Customers belong together if a chain of shared holdings, parents or roots connects them.
    """
    shared_dir(spark)
    feed = landed_customers(spark, base_dir).select(
        "entity", "id", "cf_holding_id", "relationship", "deleted", F.col("updated_at").alias("updated_epoch"),
        "resource_version", "landed_at")
    customers = latest_parents(feed).select("entity", "id", "cf_holding_id", "relationship").checkpoint()
    revenue = (latest_in_eur(spark, base_dir).where(F.col("status").isin(REVENUE_STATUSES))
               .groupBy("entity", "customer_id").agg(F.sum("ARR_EUR").alias("arr_eur")))
    members = (group_accounts(customers).join(revenue, ["entity", "customer_id"], "left")
               .fillna(0.0, subset=["arr_eur"]).checkpoint())
    group = ["group_entity", "group_customer_id"]
    totals = members.groupBy(*group).agg(F.count("*").alias("group_customers"), F.sum("arr_eur").alias("group_arr_eur"))
    return members.join(totals, group).select("entity", "customer_id", *group, "group_customers", "arr_eur", "group_arr_eur")
