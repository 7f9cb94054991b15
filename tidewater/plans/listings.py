"""Listings behind the application screens: messages, vessels, recipients, sorted tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.ranking import positions
from tidewater.sources.tables import read_table, with_vessel


def _names(users: DataFrame, id_col: str, name_col: str) -> DataFrame:
    return users.select(F.col("id").alias(id_col), F.concat_ws(" ", "prenom", "nom").alias(name_col))


def message_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with sender and recipient names and the ports of the shipment they refer to."""
    users = read_table(spark, data_dir, "app_users")
    ships = read_table(spark, data_dir, "shipments").select(
        F.col("id").alias("shipment_id"), "port_chargement", "port_dechargement"
    )
    m = read_table(spark, data_dir, "messages")
    return (
        m.join(_names(users, "expediteur_id", "expediteur"), "expediteur_id", "left")
        .join(_names(users, "destinataire_id", "destinataire"), "destinataire_id", "left")
        .join(ships, "shipment_id", "left")
        .select("id", "contenu", "date_envoi", "lu", "expediteur_id", "expediteur", "destinataire_id", "destinataire",
                "shipment_id", "port_chargement", "port_dechargement")
    )


def inbox(spark: SparkSession, data_dir: str, user_id: int) -> DataFrame:
    """Messages to or from one user, newest first."""
    rows = message_listing(spark, data_dir)
    return rows.filter((F.col("expediteur_id") == user_id) | (F.col("destinataire_id") == user_id)).orderBy(
        F.col("date_envoi").desc(), F.col("id").desc()
    )


def user_inbox(spark: SparkSession, data_dir: str, user_id: int | None = None) -> DataFrame:
    """Each user's messages, or those of ``user_id`` only, numbered from the newest on.

    A few users send most messages, so positions don't come from one window per user.
    """
    messages = read_table(spark, data_dir, "messages")
    if user_id is not None:
        messages = messages.filter((F.col("expediteur_id") == user_id) | (F.col("destinataire_id") == user_id))
    sides = messages.select("*", F.explode(F.array_distinct(F.array("expediteur_id", "destinataire_id"))).alias("user_id"))
    if user_id is not None:
        sides = sides.filter(F.col("user_id") == user_id)
    sent = F.col("user_id") == F.col("expediteur_id")
    sides = sides.withColumns({"sent": sent, "other_user_id": F.when(sent, F.col("destinataire_id")).otherwise(F.col("expediteur_id"))})
    placed = positions(sides.withColumnRenamed("id", "message_id"), ["user_id"], [F.col("date_envoi").desc(), F.col("message_id").desc()])
    ships = read_table(spark, data_dir, "shipments").select(F.col("id").alias("shipment_id"), "port_chargement", "port_dechargement", "etd")
    return (
        placed.join(_names(read_table(spark, data_dir, "app_users"), "other_user_id", "other_name"), "other_user_id", "left")
        .join(ships, "shipment_id", "left")
        .select("user_id", "message_id", "position", "sent", "other_user_id", "other_name", "contenu", "date_envoi", "lu",
                "shipment_id", "port_chargement", "port_dechargement", "etd")
    )


def conversation(spark: SparkSession, data_dir: str, user_id: int, other_id: int) -> DataFrame:
    """Both directions of one pair of users, oldest first."""
    rows = message_listing(spark, data_dir)
    pair = ((F.col("expediteur_id") == user_id) & (F.col("destinataire_id") == other_id)) | (
        (F.col("expediteur_id") == other_id) & (F.col("destinataire_id") == user_id)
    )
    return rows.filter(pair).orderBy("date_envoi", "id")


def vessel_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessels by carrier then name, with their number of live shipments."""
    ships = read_table(spark, data_dir, "shipments").filter(F.col("deleted_at").isNull())
    counts = ships.groupBy(F.col("vessel_id").alias("id")).agg(F.count(F.lit(1)).alias("n_shipments"))
    v = read_table(spark, data_dir, "vessel_registry")
    return v.join(counts, "id", "left").select(
        "id", "carrier", "nom", F.coalesce(F.col("n_shipments"), F.lit(0)).cast("long").alias("n_shipments")
    ).orderBy("carrier", "nom")


def recipients(spark: SparkSession, data_dir: str, user_id: int) -> DataFrame:
    """Active users other than ``user_id`` one can write to, by role then name."""
    users = read_table(spark, data_dir, "app_users")
    roles = read_table(spark, data_dir, "user_roles").select(F.col("id").alias("role_id"), "nom_role")
    return (
        users.filter((F.col("statut") == "actif") & (F.col("id") != user_id))
        .join(roles, "role_id", "left")
        .select("id", "prenom", "nom", "login", "nom_role")
        .orderBy("nom_role", "nom", "prenom", "id")
    )


def message_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user the active people they can write to, by role and name.

    People are put in order once; a user's own place is then skipped.
    """
    users = read_table(spark, data_dir, "app_users")
    roles = read_table(spark, data_dir, "user_roles").select(F.col("id").alias("role_id"), "nom_role")
    people = users.filter("statut = 'actif'").join(roles, "role_id")
    place = F.row_number().over(Window.orderBy("nom_role", "nom", "id"))  # accounts, not events: a small table
    people = people.select(F.col("id").alias("recipient_id"), "login", "prenom", "nom", "nom_role", place.alias("place"))
    own = people.select(F.col("recipient_id").alias("user_id"), F.col("place").alias("own"))
    writers = users.select(F.col("id").alias("user_id")).join(own, "user_id", "left")
    pairs = writers.join(people, F.col("user_id") != F.col("recipient_id"))
    position = F.col("place") - F.when(F.col("own") < F.col("place"), 1).otherwise(0)
    return pairs.select("user_id", position.cast("int").alias("position"), "recipient_id", "login", "prenom", "nom", "nom_role")


def sorted_nulls_last(df: DataFrame, column: str, ascending: bool = True) -> DataFrame:
    """A table sorted on any column, nulls last in both directions."""
    c: Column = F.col(column)
    return df.orderBy(c.asc_nulls_last() if ascending else c.desc_nulls_last())


def live_shipment_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live, non-cancelled shipments with carrier and vessel (the base listing)."""
    ships = read_table(spark, data_dir, "shipments").filter(
        F.col("deleted_at").isNull() & (F.col("shipment_status") != "Cancelled")
    )
    return with_vessel(ships, read_table(spark, data_dir, "vessel_registry"), "left")
