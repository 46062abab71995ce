"""DuckDB SQL for the fleet checks and reports, based on one row per record and declared field."""

from starloom.operators.constraints.declaration import Field, Table
from starloom.plans.fleet.schema import FLEET


def _field_declaration_sql(table: Table, field: Field) -> str:
    values = (
        table.name,
        field.name,
        field.kind.name,
        field.max_length,
        field.required,
        field.unique,
        field.default,
        field.defaults_to_today,
        field.at_least,
        field.at_most_today,
        field.parent,
    )
    return (
        f"({', '.join('NULL' if value is None else repr(value) for value in values)})"
    )


_DECLARATIONS = ", ".join(
    _field_declaration_sql(table, field) for table in FLEET for field in table.fields
)

WITH_CELLS = rf"""
WITH RECURSIVE declared(entity, field, kind, max_length, required, is_unique, fallback, from_today,
                        at_least, not_future, parent) AS (VALUES {_DECLARATIONS}),
readable AS MATERIALIZED (
    FROM fleet_records
    WHERE entity IN (SELECT entity FROM declared) AND try(json_type(payload)) = 'OBJECT'),
supplied AS (
    SELECT record_id, declared.*, entered_at::DATE AS today,
           NOT list_contains(json_keys(payload), field) AS omitted,
           if(omitted, if(from_today, today::VARCHAR, fallback),
              rtrim(json_extract_string(payload, field), ' ')) AS value
    FROM readable JOIN declared USING (entity)),
typed AS (
    SELECT *, CASE kind
        WHEN 'TEXT' THEN length(value) <= max_length
        WHEN 'INT' THEN regexp_full_match(value, '-?\d+') AND try_cast(value AS INT) IS NOT NULL
        WHEN 'ID' THEN regexp_full_match(value, '-?\d+') AND try_cast(value AS BIGINT) IS NOT NULL
        WHEN 'MONEY' THEN regexp_full_match(value, '-?\d{{1,15}}(\.\d{{1,4}})?')
        WHEN 'DATE' THEN length(value) = 10 AND try_cast(value AS DATE)::VARCHAR = value
        WHEN 'TIME' THEN length(value) = 19 AND try_cast(value AS TIMESTAMP)::VARCHAR = value
        END IS NOT TRUE AND value IS NOT NULL AS misfit
    FROM supplied),
cells AS MATERIALIZED (
    SELECT *, CASE WHEN misfit THEN NULL
                   WHEN kind IN ('INT', 'ID') THEN try_cast(value AS BIGINT)::VARCHAR
                   ELSE value END AS compared,
           (NOT misfit AND (try_cast(value AS DECIMAL(19, 4)) < at_least
                            OR not_future AND try_cast(value AS DATE) > today)) IS TRUE AS fails
    FROM typed),
shared AS (
    SELECT *, count(*) OVER (PARTITION BY entity, field, compared) AS sharers
    FROM cells WHERE (field = 'id' OR is_unique) AND compared IS NOT NULL QUALIFY sharers > 1),
dangling AS (
    FROM cells c WHERE parent IS NOT NULL AND compared IS NOT NULL AND NOT EXISTS (
        FROM cells p WHERE p.field = 'id' AND p.entity = c.parent AND p.compared = c.compared)),
broken AS (
    SELECT record_id, entity, field, 'type' AS rule FROM cells WHERE misfit
    UNION ALL SELECT record_id, entity, field, if(required, 'not_null', 'primary_key')
              FROM cells WHERE value IS NULL AND (required OR field = 'id')
    UNION ALL SELECT record_id, entity, field, 'condition' FROM cells WHERE fails
    UNION ALL SELECT record_id, entity, field, if(is_unique, 'unique', 'primary_key') FROM shared
    UNION ALL SELECT record_id, entity, field, 'foreign_key' FROM dangling
    UNION ALL SELECT record_id, 'all', 'payload', 'readable'
              FROM fleet_records ANTI JOIN readable USING (record_id)),
alone AS (
    SELECT record_id, r.entity, entered_at,
           CASE WHEN count(field) = 0 THEN 'unreadable' WHEN bool_or(misfit) THEN 'type'
                WHEN bool_or(value IS NULL AND (required OR field = 'id')) THEN 'not_null'
                WHEN bool_or(fails) THEN 'condition' END AS fault
    FROM fleet_records r LEFT JOIN cells USING (record_id) GROUP BY ALL)
"""

DEFAULTED_FIELDS = f"""{WITH_CELLS}
SELECT record_id, entity, field, value AS field_value, omitted AS was_omitted
FROM cells WHERE fallback IS NOT NULL OR from_today
"""

MISSING_VALUES = f"""{WITH_CELLS}
SELECT record_id, entity, field, if(omitted, 'omitted', 'explicit') AS cause
FROM cells WHERE required AND value IS NULL
"""

TYPE_VIOLATIONS = f"""{WITH_CELLS}
SELECT record_id, entity, field, if(kind = 'TEXT', 'too_long', 'invalid') AS problem,
       value AS field_value
FROM cells WHERE misfit
UNION ALL
SELECT record_id, entity, if(known, 'payload', 'entity'), if(known, 'unreadable', 'unknown'), NULL
FROM (SELECT *, entity IN (SELECT entity FROM declared) AS known FROM alone)
WHERE fault = 'unreadable'
"""

PRIMARY_KEY_VIOLATIONS = f"""{WITH_CELLS}
SELECT record_id, entity, try_cast(compared AS BIGINT) AS row_id, 'repeated' AS problem, sharers
FROM shared WHERE field = 'id'
UNION ALL
SELECT record_id, entity, NULL, 'null', NULL FROM cells WHERE field = 'id' AND value IS NULL
"""

UNIQUE_VIOLATIONS = f"""{WITH_CELLS}
SELECT record_id, entity, field, compared AS field_value, sharers FROM shared WHERE is_unique
"""

ORPHANS = f"""{WITH_CELLS}
SELECT record_id, entity, field, parent AS parent_entity, try_cast(compared AS BIGINT) AS missing_id
FROM dangling
"""

CHECK_VIOLATIONS = f"""{WITH_CELLS}
SELECT entity, record_id AS source_id, field, try_cast(value AS DECIMAL(19, 4)) AS number_value,
       if(not_future, try_cast(value AS DATE), NULL) AS date_value
FROM cells WHERE fails
UNION ALL SELECT 'employee', employee_id, 'salary', salary, NULL FROM employees WHERE salary < 0
UNION ALL SELECT 'employee', employee_id, 'commission', commission, NULL
          FROM employees WHERE commission < 0
"""

RULE_AUDIT = f"""{WITH_CELLS},
rules AS (
    SELECT entity, field,
           unnest(['type', if(field = 'id', 'primary_key', NULL), if(required, 'not_null', NULL),
                   if(is_unique, 'unique', NULL), if(parent IS NOT NULL, 'foreign_key', NULL),
                   if(at_least IS NOT NULL OR not_future, 'condition', NULL)]) AS rule,
           (SELECT count(*) FROM readable r WHERE r.entity = declared.entity) AS checked
    FROM declared
    UNION ALL SELECT 'all', 'payload', 'readable', count(*) FROM fleet_records)
SELECT entity, rule, field, checked, count(record_id) AS violations
FROM rules LEFT JOIN broken USING (entity, rule, field) WHERE rule IS NOT NULL GROUP BY ALL
"""

BATCH_STATUSES = f"""{WITH_CELLS}
SELECT batch_id, count(*) AS record_count,
       count(*) FILTER (record_id IN (SELECT record_id FROM broken)) AS bad_count,
       if(bool_or(record_id IN (SELECT record_id FROM broken)), 'refused', 'written') AS status,
       if(bool_or(record_id IN (SELECT record_id FROM broken)), 0, count(*)) AS stored_count
FROM fleet_records GROUP BY batch_id
"""


def _loaded_table_cte(table: Table) -> str:
    columns = ", ".join(
        f"max(value) FILTER (field = '{field.name}')::{field.kind.spark_type.removesuffix('_ntz')}"
        f' AS "{field.name}"'
        for field in table.fields
    )
    return f"""{table.name} AS (
    SELECT {columns} FROM cells JOIN statuses USING (record_id, entity)
    WHERE entity = '{table.name}' AND status = 'loaded' GROUP BY record_id)"""


WITH_LOADED_TABLES = f"""{WITH_CELLS},
sound AS MATERIALIZED (
    FROM cells SEMI JOIN (FROM alone WHERE fault IS NULL) USING (record_id)
    WHERE compared IS NOT NULL),
repeats AS (
    SELECT record_id FROM sound WHERE field = 'id' OR is_unique
    QUALIFY record_id > min(record_id) OVER (PARTITION BY entity, field, compared)),
links AS MATERIALIZED (
    SELECT c.record_id, p.record_id AS parent_record
    FROM sound c
    LEFT JOIN (FROM sound ANTI JOIN repeats USING (record_id) WHERE field = 'id') p
           ON p.entity = c.parent AND p.compared = c.compared
    WHERE c.parent IS NOT NULL),
cut_off AS (
    SELECT record_id FROM links WHERE parent_record IS NULL
    UNION SELECT links.record_id FROM links JOIN cut_off ON parent_record = cut_off.record_id),
statuses AS MATERIALIZED (
    SELECT record_id, entity,
           CASE WHEN fault IS NOT NULL THEN fault WHEN record_id IN (FROM repeats) THEN 'duplicate'
                WHEN record_id IN (FROM cut_off) THEN 'foreign_key' ELSE 'loaded' END AS status
    FROM alone),
{", ".join(map(_loaded_table_cte, FLEET))}
"""

RECORD_STATUSES = f"{WITH_LOADED_TABLES} FROM statuses"

GENERATED_IDS = rf"""
WITH supplied_ids AS (
    SELECT *, entity IN {FLEET.names} AND try(json_type(payload)) = 'OBJECT' AS is_readable,
           (is_readable AND NOT list_contains(try(json_keys(payload)), 'id')) IS TRUE AS id_drawn,
           if(is_readable, try(rtrim(json_extract_string(payload, 'id'), ' ')), NULL) AS id_text,
           if(regexp_full_match(id_text, '-?\d+'), try_cast(id_text AS BIGINT), NULL) AS given
    FROM main.fleet_records),
numbered AS MATERIALIZED (
    SELECT *, greatest(max(given) OVER (PARTITION BY entity), 0)::HUGEINT
              + count(*) FILTER (id_drawn) OVER (PARTITION BY entity ORDER BY record_id) AS drawn
    FROM supplied_ids),
fleet_records AS (
    SELECT record_id, batch_id, entity, entered_at,
           if(id_drawn, try(json_merge_patch(payload, json_object('id', drawn::VARCHAR)))::VARCHAR,
              payload) AS payload
    FROM numbered)
SELECT record_id, entity, if(id_drawn, try_cast(drawn AS BIGINT), given) AS row_id, id_drawn, status
FROM numbered JOIN ({RECORD_STATUSES}) USING (record_id, entity)
"""

PILOT_DIRECTORY = f"""{WITH_LOADED_TABLES},
homes AS (
    SELECT pilot_id, city, postal FROM pilot_address l JOIN address ON address.id = address_id
    QUALIFY row_number() OVER (PARTITION BY pilot_id ORDER BY start_date DESC, l.id DESC) = 1),
held AS (
    SELECT DISTINCT pilot_id, account_id, balance
    FROM pilot_account JOIN account ON account.id = account_id)
SELECT p.id AS pilot_id, first_name, last_name, o.name AS organisation_name,
       (SELECT string_agg(number, ',' ORDER BY number) FROM phone WHERE pilot_id = p.id)
           AS phone_numbers,
       city, postal,
       (SELECT count(*) FROM held WHERE pilot_id = p.id) AS account_count,
       (SELECT coalesce(sum(balance), 0) FROM held WHERE pilot_id = p.id) AS account_balance,
       (SELECT count(*) FROM equipment WHERE pilot_id = p.id) AS equipment_count,
       (SELECT count(*) FROM repair JOIN equipment e ON e.id = equipment_id WHERE pilot_id = p.id)
           AS repair_count
FROM pilot p
LEFT JOIN organisation o ON o.id = organisation_id
LEFT JOIN homes ON homes.pilot_id = p.id
"""

TYPED_ACCOUNTS = f"{WITH_LOADED_TABLES} FROM account"

EQUIPMENT_REGISTER = f"""{WITH_LOADED_TABLES}
SELECT e.id AS equipment_id, serial_number, manufactured_at, home.name AS home_station,
       here.name AS current_station, home.id <> here.id AS is_away, t.name AS type_name,
       model.name AS model_name, m.name AS manufacturer_name,
       first_name || ' ' || last_name AS pilot_name, o.name AS organisation_name
FROM equipment e
JOIN station home ON home.id = home_station_id
JOIN station here ON here.id = current_station_id
LEFT JOIN equipment_type t ON t.id = equipment_type_id
LEFT JOIN model ON model.id = model_id
LEFT JOIN manufacturer m ON m.id = manufacturer_id
LEFT JOIN pilot ON pilot.id = pilot_id
LEFT JOIN organisation o ON o.id = organisation_id
"""

STATION_OCCUPANCY = f"""{WITH_LOADED_TABLES}
SELECT *, current_count > max_capacity AS over_capacity
FROM (SELECT id AS station_id, name AS station_name, max_capacity,
             (SELECT count(*) FROM equipment WHERE home_station_id = s.id) AS home_count,
             (SELECT count(*) FROM equipment WHERE current_station_id = s.id) AS current_count,
             (SELECT count(*) FROM equipment WHERE current_station_id = s.id
                 AND home_station_id <> current_station_id) AS visiting_count,
             (SELECT count(*) FROM technician t WHERE t.station_id = s.id) AS technician_count
      FROM station s)
"""

REPAIR_SUMMARY = f"""{WITH_LOADED_TABLES},
described AS (
    SELECT model_id, manufacturer_id, equipment_id, station_id, description,
           count(*) OVER (PARTITION BY model_id, manufacturer_id, description) AS alike
    FROM repair
    JOIN equipment ON equipment.id = equipment_id
    JOIN component ON component.id = component_id
    JOIN technician ON technician.id = technician_id
    JOIN repair_description ON repair_description.id = repair_description_id)
SELECT model_id, manufacturer_id, count(*) AS repair_count,
       count(DISTINCT equipment_id) AS equipment_count, count(DISTINCT station_id) AS station_count,
       first(description ORDER BY alike DESC, description) AS top_description
FROM described GROUP BY ALL
"""

ADDRESS_PERIODS = f"""{WITH_LOADED_TABLES}
SELECT l.id AS link_id, pilot_id, address_id, street, city, province, postal, start_date,
       lead(start_date) OVER (PARTITION BY pilot_id ORDER BY start_date, l.id) - 1 AS end_date
FROM pilot_address l JOIN address ON address.id = address_id
"""

ACCOUNT_GROUPS = f"""{WITH_LOADED_TABLES},
held AS MATERIALIZED (SELECT DISTINCT pilot_id, account_id FROM pilot_account),
labels(account_id, group_id) USING KEY (account_id) AS (
    SELECT id, id FROM account
    UNION ALL
    SELECT held.account_id, min(offer)
    FROM (SELECT pilot_id, min(group_id) AS offer
          FROM labels JOIN held USING (account_id) GROUP BY ALL)
    JOIN held USING (pilot_id)
    JOIN recurring.labels known ON known.account_id = held.account_id AND offer < known.group_id
    GROUP BY held.account_id),
totals AS (
    SELECT group_id, count(*) AS account_count, sum(balance) AS group_balance
    FROM labels JOIN account ON id = account_id GROUP BY group_id),
crews AS (
    SELECT group_id, count(DISTINCT pilot_id) AS pilot_count
    FROM labels LEFT JOIN held USING (account_id) GROUP BY group_id)
SELECT account_id, group_id, account_count, pilot_count, group_balance
FROM labels JOIN totals USING (group_id) JOIN crews USING (group_id)
"""
