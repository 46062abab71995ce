"""The schema of the two staff tables, and the names of related warehouse tables."""

from starloom.operators.constraints.declaration import (
    Field,
    FieldType,
    Schema,
    Table,
    foreign_key,
    primary_key,
    text,
)

DEPARTMENTS = "departments"
EMPLOYEES = "employees"
REJECTED_DEPARTMENTS = "refused_departments"
REJECTED_EMPLOYEES = "refused_employees"
REQUEST_OUTCOMES = "request_outcomes"
REJECTED_REQUESTS = "refused_requests"

# Column definitions with maximum lengths, value bounds and placeholder defaults.
STAFF = Schema(
    Table(
        "department",
        primary_key("department_id"),
        text("department_name", 50),
        text(
            "department_desc", 150, required=True, default="Dept. Desc to be determined"
        ),
    ),
    Table(
        "employee",
        primary_key("employee_id"),
        foreign_key("department_id", "department"),
        foreign_key("manager_id", "employee"),
        text("first_name", 50),
        text("last_name", 50),
        Field("salary", FieldType.MONEY, at_least=0),
        Field("commission", FieldType.MONEY, at_least=0),
        text("file_folder", 256, default="ToBeCreated"),
    ),
)
