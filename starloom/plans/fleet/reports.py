"""Reports over the loaded fleet tables, which have unique ids and referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_sub,
    expr,
    sort_array,
    struct,
)

from starloom.functions.money import PAY_SUM_TYPE
from starloom.functions.text import display_name
from starloom.operators.components import connected_components
from starloom.operators.joins import join_parent_columns, lookup, union_all
from starloom.operators.windows import next_row, with_window_measures, with_group_totals
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import TableProvider


def equipment_register(fleet: TableProvider) -> DataFrame:
    """Return equipment enriched with station, type, model, manufacturer and pilot names."""
    stations = fleet.read("station")
    types = fleet.read("equipment_type")
    manufacturers = fleet.read("manufacturer")
    organisations = fleet.read("organisation")
    models = join_parent_columns(
        fleet.read("model"), "manufacturer_id", manufacturers, "id", maker="name"
    )
    pilots = join_parent_columns(
        fleet.read("pilot"), "organisation_id", organisations, "id", employer="name"
    )
    pilots = pilots.withColumn("name", display_name("first_name", "last_name"))

    df = fleet.read("equipment").withColumnRenamed("id", "equipment_id")
    df = join_parent_columns(df, "home_station_id", stations, "id", home_station="name")
    df = join_parent_columns(
        df, "current_station_id", stations, "id", current_station="name"
    )
    df = join_parent_columns(df, "equipment_type_id", types, "id", type_name="name")
    df = join_parent_columns(
        df, "model_id", models, "id", model_name="name", manufacturer_name="maker"
    )
    df = join_parent_columns(
        df, "pilot_id", pilots, "id", pilot_name="name", organisation_name="employer"
    )
    return df.selectExpr(
        "equipment_id",
        "serial_number",
        "manufactured_at",
        "home_station",
        "current_station",
        "home_station_id != current_station_id AS is_away",
        "type_name",
        "model_name",
        "manufacturer_name",
        "pilot_name",
        "organisation_name",
    )


def station_occupancy(fleet: TableProvider) -> DataFrame:
    """Derive equipment and technician counts per station and flag stations over capacity."""
    equipment = fleet.read("equipment")
    assignments = union_all(
        [
            equipment.selectExpr("home_station_id AS station_id", "true AS home"),
            equipment.selectExpr(
                "current_station_id AS station_id",
                "true AS current",
                "home_station_id != current_station_id AS visiting",
            ),
            fleet.read("technician").selectExpr("station_id", "true AS technician"),
        ]
    )
    counts = [count_if(flag).alias(f"{flag}_count") for flag in assignments.columns[1:]]
    stations = fleet.read("station").selectExpr(
        "id AS station_id", "name AS station_name", "max_capacity"
    )
    occupancy_df = stations.join(
        assignments.groupBy("station_id").agg(*counts), "station_id", "left"
    )
    return occupancy_df.fillna(0).withColumn(
        "over_capacity", expr("current_count > max_capacity")
    )


def repair_summary(fleet: TableProvider) -> DataFrame:
    """Aggregate repairs by model and component manufacturer, with the most frequent fault."""
    df = fleet.read("repair")
    for parent, column in {
        "equipment": "model_id",
        "component": "manufacturer_id",
        "technician": "station_id",
        "repair_description": "description",
    }.items():
        df = join_parent_columns(
            df, f"{parent}_id", fleet.read(parent), "id", **{column: column}
        )
    group_cols = ["model_id", "manufacturer_id"]
    repairs = materialize(
        df.select(*group_cols, "equipment_id", "station_id", "description")
    )

    totals = repairs.groupBy(group_cols).agg(
        count("*").alias("repair_count"),
        count_distinct("equipment_id").alias("equipment_count"),
        count_distinct("station_id").alias("station_count"),
    )
    most_frequent = F.min(struct(-col("count"), "description"))["description"]
    description_counts = repairs.groupBy(*group_cols, "description").count()
    top_descriptions = description_counts.groupBy(group_cols).agg(
        most_frequent.alias("top_description")
    )
    return lookup(totals, top_descriptions, group_cols, nulls_match=True)


def pilot_address_history(fleet: TableProvider) -> DataFrame:
    """Return pilot addresses with validity periods, each ending the day before the next starts."""
    pilot_addresses = fleet.read("pilot_address").selectExpr(
        "id AS link_id", "pilot_id", "address_id", "start_date"
    )
    periods = with_window_measures(
        pilot_addresses,
        ["pilot_id"],
        ["start_date", "link_id"],
        following=next_row("start_date"),
    )
    address_cols = {name: name for name in ("street", "city", "province", "postal")}
    end_date = date_sub("following.start_date", 1).alias("end_date")
    history_df = join_parent_columns(
        periods, "address_id", fleet.read("address"), "id", **address_cols
    )
    return history_df.select(
        "link_id", "pilot_id", "address_id", *address_cols, "start_date", end_date
    )


def pilot_directory(fleet: TableProvider) -> DataFrame:
    """Return each pilot's phones, current address, and account, equipment and repair totals.

    Each child table is aggregated to one row per pilot first to avoid join fan-out.
    """
    phone_numbers = array_join(sort_array(collect_list("number")), ",").alias(
        "phone_numbers"
    )
    phones = fleet.read("phone").groupBy("pilot_id").agg(phone_numbers)

    latest_address_id = F.max(struct("start_date", "id", "address_id"))[
        "address_id"
    ].alias("address_id")
    addresses = fleet.read("pilot_address").groupBy("pilot_id").agg(latest_address_id)
    addresses = join_parent_columns(
        addresses,
        "address_id",
        fleet.read("address"),
        "id",
        city="city",
        postal="postal",
    )

    pilot_accounts = (
        fleet.read("pilot_account").select("pilot_id", "account_id").distinct()
    )
    accounts = (
        join_parent_columns(
            pilot_accounts, "account_id", fleet.read("account"), "id", balance="balance"
        )
        .groupBy("pilot_id")
        .agg(
            count("*").alias("account_count"),
            F.sum("balance").cast(PAY_SUM_TYPE).alias("balance"),
        )
    )

    repair_counts = fleet.read("repair").groupBy("equipment_id").count()
    equipment = (
        join_parent_columns(
            fleet.read("equipment"),
            "id",
            repair_counts,
            "equipment_id",
            repairs="count",
        )
        .groupBy("pilot_id")
        .agg(
            count("*").alias("equipment_count"), F.sum("repairs").alias("repair_count")
        )
    )

    df = fleet.read("pilot").withColumnRenamed("id", "pilot_id")
    df = join_parent_columns(
        df, "organisation_id", fleet.read("organisation"), "id", employer="name"
    )
    for child_df in (phones, addresses, accounts, equipment):
        df = df.join(child_df, "pilot_id", "left")
    return df.selectExpr(
        "pilot_id",
        "first_name",
        "last_name",
        "employer AS organisation_name",
        "phone_numbers",
        "city",
        "postal",
        "account_count",
        "balance AS account_balance",
        "equipment_count",
        "repair_count",
    ).fillna(0)


def account_groups(fleet: TableProvider) -> DataFrame:
    """Group accounts connected by shared pilots, so that no balance is double-counted.

    Each of a pilot's accounts is linked to their minimum account id rather than pairwise, which
    gives the same connected components with one edge per pilot-account pair.
    """
    pilot_accounts = materialize(
        fleet.read("pilot_account").select("pilot_id", "account_id").distinct()
    )
    pilots = pilot_accounts.groupBy("pilot_id").agg(F.min("account_id").alias("lowest"))
    components = connected_components(
        lookup(pilot_accounts, pilots, ["pilot_id"]), "account_id", "lowest"
    )

    # Count each pilot once, under their minimum account id.
    pilot_counts = pilots.groupBy("lowest").agg(count("*").alias("pilots"))
    accounts = fleet.read("account").selectExpr("id AS account_id", "balance")
    accounts = join_parent_columns(
        accounts, "account_id", components, "node", component="component"
    )
    accounts = join_parent_columns(
        accounts, "account_id", pilot_counts, "lowest", pilots="pilots"
    )
    accounts = accounts.fillna(0, "pilots")
    grouped_df = accounts.withColumn("group_id", coalesce("component", "account_id"))
    aggregates = {
        "account_count": count("*"),
        "pilot_count": F.sum("pilots"),
        "group_balance": F.sum("balance").cast(PAY_SUM_TYPE),
    }
    totals_df = with_group_totals(materialize(grouped_df), ["group_id"], **aggregates)
    return totals_df.select("account_id", "group_id", *aggregates)
