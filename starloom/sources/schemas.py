"""DDL schemas for the operational source tables. Each table's first column is its ID."""

SALES_SCHEMAS = {
    "order_headers": """
        order_id bigint, order_date date, customer_id bigint, salesperson_id bigint,
        entered_at timestamp_ntz""",
    "order_lines": """
        order_line_id bigint, order_id bigint, item_id bigint, quantity int,
        unit_price decimal(18,2), tax_rate decimal(18,3), entered_at timestamp_ntz""",
    "customer_snapshots": """
        customer_id bigint, snapshot_date date, customer_name string, category_id bigint,
        delivery_city_id bigint, postal_city_id bigint""",
    "stock_item_snapshots": """
        item_id bigint, snapshot_date date, item_name string, brand string, item_size string,
        color_id bigint, supplier_id bigint""",
    "supplier_snapshots": """
        supplier_id bigint, snapshot_date date, supplier_name string, phone string, fax string,
        website string, category_id bigint""",
    "people_snapshots": """
        person_id bigint, snapshot_date date, full_name string, preferred_name string,
        logon_name string, phone string, fax string, email string, is_salesperson boolean""",
    "place_snapshots": """
        place_id bigint, snapshot_date date, place_kind string, place_name string,
        state_code string, formal_name string, parent_id bigint""",
    "code_lists": "code_id bigint, list_name string, code_name string",
}

STAFF_SCHEMAS = {
    "departments": "department_id bigint, department_name string, department_desc string",
    "employees": """
        employee_id bigint, department_id bigint, manager_id bigint, first_name string,
        last_name string, salary decimal(19,4), commission decimal(19,4), file_folder string""",
    "staff_requests": """
        request_id bigint, request_kind string, department_name string, department_desc string,
        first_name string, last_name string, manager_first_name string, manager_last_name string,
        salary decimal(19,4), commission decimal(19,4), file_folder string,
        omitted array<string>""",
}

FLEET_SCHEMAS = {
    "fleet_records": """
        record_id bigint, batch_id bigint, entity string, entered_at timestamp_ntz,
        payload string""",
}

SCHEMAS = SALES_SCHEMAS | STAFF_SCHEMAS | FLEET_SCHEMAS
