"""Schema of the fleet tables: types, lengths, defaults, keys and check constraints."""

from starloom.operators.constraints.declaration import (
    Field,
    FieldType,
    Schema,
    Table,
    foreign_key,
    primary_key,
    text,
)

# Text lengths are in code points; "sin" is a social insurance number.
FLEET = Schema(
    Table(
        "station",
        primary_key(),
        text("name", 50, required=True, unique=True),
        Field("max_capacity", FieldType.INT, required=True, at_least=0),
    ),
    Table("organisation", primary_key(), text("name", 75, required=True)),
    Table("equipment_type", primary_key(), text("name", 50, required=True)),
    Table("manufacturer", primary_key(), text("name", 75, required=True)),
    Table("repair_description", primary_key(), text("description", 100, required=True)),
    Table(
        "account",
        primary_key(),
        text("number", 15, required=True, unique=True),
        Field("balance", FieldType.MONEY, required=True, default="0"),
        Field(
            "open_date",
            FieldType.DATE,
            required=True,
            defaults_to_today=True,
            at_most_today=True,
        ),
    ),
    Table(
        "address",
        primary_key(),
        text("street", 50),
        text("city", 50, default="London"),
        text("province", 50, default="Ontario"),
        text("postal", 6),
    ),
    Table(
        "pilot",
        primary_key(),
        text("first_name", 50, required=True),
        text("last_name", 50, required=True),
        text("certificate", 75, required=True),
        text("sin", 9, required=True, unique=True),
        Field("birth_date", FieldType.DATE, required=True, at_most_today=True),
        foreign_key("organisation_id", "organisation"),
    ),
    Table(
        "model",
        primary_key(),
        text("name", 75, required=True),
        foreign_key("manufacturer_id", "manufacturer"),
    ),
    Table(
        "technician",
        primary_key(),
        text("first_name", 50, required=True),
        text("last_name", 50, required=True),
        text("sin", 9, required=True, unique=True),
        Field("hourly_rate", FieldType.MONEY, required=True, default="19", at_least=19),
        foreign_key("station_id", "station", required=True),
    ),
    Table(
        "component",
        primary_key(),
        text("name", 50, required=True),
        foreign_key("manufacturer_id", "manufacturer", required=True),
        Field("serial_number", FieldType.INT, required=True, unique=True),
    ),
    Table(
        "equipment",
        primary_key(),
        foreign_key("home_station_id", "station", required=True),
        foreign_key("current_station_id", "station", required=True),
        foreign_key("pilot_id", "pilot"),
        foreign_key("equipment_type_id", "equipment_type"),
        text("marking", 75),
        foreign_key("model_id", "model"),
        text("serial_number", 50, required=True, unique=True),
        Field("manufactured_at", FieldType.TIME),
    ),
    Table(
        "phone",
        primary_key(),
        foreign_key("pilot_id", "pilot", required=True),
        text("number", 10, required=True, unique=True),
        text("type", 50, required=True, default="Mobile"),
    ),
    Table(
        "pilot_account",
        primary_key(),
        foreign_key("pilot_id", "pilot", required=True),
        foreign_key("account_id", "account", required=True),
        Field("start_date", FieldType.DATE, required=True),
    ),
    Table(
        "pilot_address",
        primary_key(),
        foreign_key("pilot_id", "pilot", required=True),
        foreign_key("address_id", "address", required=True),
        Field("start_date", FieldType.DATE, required=True),
    ),
    Table(
        "repair",
        primary_key(),
        foreign_key("technician_id", "technician", required=True),
        foreign_key("equipment_id", "equipment", required=True),
        foreign_key("repair_description_id", "repair_description", required=True),
        foreign_key("component_id", "component", required=True),
    ),
)

# The most common lookup column for each table.
LOOKUP_COLUMNS = {
    "phone": "pilot_id",
    "equipment": "pilot_id",
    "pilot_account": "pilot_id",
    "pilot_address": "pilot_id",
    "repair": "equipment_id",
}
