"""Customer entity resolution: ids that share an email or a phone belong to one person.

The customer export is read as a bipartite graph between customer ids and
contact values (normalised emails and phone digits).  Connected components
come from iterative minimum-label propagation: each round, every contact
takes the smallest label of its ids and every id the smallest label of its
contacts.  A round is two aggregations (combined map-side, so a contact
shared by very many ids stays cheap) and two joins; labels are checkpointed
each round so lineage stays short and lost executors recompute one round.
The loop ends when a round changes no label; the number of rounds grows with
the longest chain of links, not with the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions import digits_only, null_if_missing, strip_space, surrogate_key
from stellate.operators.components import connected_components
from stellate.sources import read_retail


def contact_edges(customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, contact) links: trimmed lower-case emails and phone digits."""
    ids = customers.where(F.col("CustomerID").isNotNull())
    # Exports pad some tokens, so a missing value may only show after trimming.
    email = F.lower(null_if_missing(strip_space(F.col("Email"))))
    phone = digits_only(F.col("Phone"))
    edges = ids.select(F.col("CustomerID").alias("customer_id"), F.array(
        F.when(email != "", F.concat(F.lit("e:"), email)),
        F.when(phone != "", F.concat(F.lit("p:"), phone))).alias("contacts"))
    return edges.select("customer_id", F.explode("contacts").alias("contact")) \
        .where(F.col("contact").isNotNull()).distinct()


def resolve_customers(customers: DataFrame) -> DataFrame:
    """customer_id, entity_id (smallest id of its group) and entity_size for every non-null id."""
    nodes = customers.where(F.col("CustomerID").isNotNull()).select(F.col("CustomerID").alias("node")).distinct()
    links = contact_edges(customers).withColumnsRenamed({"customer_id": "node", "contact": "link"})
    labels = connected_components(nodes, links).withColumnRenamed("node", "customer_id")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("entity_size"))
    return labels.join(sizes, "label").select("customer_id", F.col("label").alias("entity_id"), "entity_size")


def customer_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    return resolve_customers(read_retail(spark, root)["customers"])


def merge_entities(customers: DataFrame, entities: DataFrame) -> DataFrame:
    """One row per entity with all attributes of its latest export row, nulls included.

    ``entities`` gives the entity of each customer id (:func:`resolve_customers`).
    The latest row is found by an aggregate, so that an entity with very many
    rows is reduced before the shuffle.
    """
    attributes = [F.col(source).alias(name) for source, name in {
        "CustomerID": "customer_id", "FirstName": "first_name", "LastName": "last_name", "Email": "email", "Phone": "phone_number",
        "Address": "address", "City": "city", "Country": "country", "Age": "age", "Gender": "gender"}.items()]
    rows = customers.join(entities, customers["CustomerID"] == entities["customer_id"]).drop("customer_id")
    latest = rows.groupBy("entity_id").agg(F.max(F.struct("_ord", *attributes)).alias("latest"), F.max("entity_size").alias("customer_ids"),
                                           F.count(F.lit(1)).alias("export_rows"))
    return latest.select(surrogate_key("dim_customer_entity", F.col("entity_id")).alias("customer_key"), "entity_id", "latest.*",
                         "customer_ids", "export_rows").drop("_ord")


def customer_entity_merge(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension with one row per resolved person."""
    customers = read_retail(spark, root)["customers"]
    return merge_entities(customers, resolve_customers(customers))
